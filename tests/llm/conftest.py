import os
from pathlib import Path

import pytest

from ratefold.llm import components, rows, simhash, words


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
