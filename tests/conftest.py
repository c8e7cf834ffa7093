import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ratefold import build_session
from ratefold.operators import lookup
from ratefold.sources.tables import Tables
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def awkward(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)
