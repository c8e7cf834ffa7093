"""Check that peak memory for a very long text is a small multiple of its size plus a constant."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from ratefold.llm import (
    decontamination,
    language,
    licenses,
    quality,
    simhash,
    toxicity,
    words,
)
from tests.llm import made_up


def judge_quality(texts: pa.Array) -> None:
    batch = quality._TokenizedBatch(texts)
    batch.counts()
    batch.features()


def find_benchmark(texts: pa.Array) -> None:
    items = pa.table({"item_id": ["1"], "text": [made_up.prose(1, 100)]})
    empty_spans = pa.array([[{"start": 0, "end": 0}], []])[1:]
    decontamination._BenchmarkIndex(items, 10).scan(texts, empty_spans, pa.array([[]]))


def learn_toxicity(texts: pa.Array) -> None:
    toxicity._window_design_matrix(texts, np.arange(3))
    list(toxicity.generate_counterfactuals(texts.to_pylist()))


STEPS = {
    "quality": judge_quality,
    "language": language.LanguageModel(
        ["a", "b"], np.zeros(2), np.zeros((1 << 12, 2))
    ).predict,
    "simhash": lambda texts: simhash._fingerprints(texts, 3),
    "toxicity": toxicity.ToxicityModel(np.arange(3), np.zeros(5)).probabilities,
    "toxicity fit": learn_toxicity,
    "licenses": licenses.LicenseScanner(licenses.TEMPLATES, 0.8).scan,
    "decontamination": find_benchmark,
}


def measure_peak_bytes(step: Callable[[pa.Array], object], text: str) -> int:
    texts = pa.array([text])
    tracemalloc.start()
    try:
        step(texts)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", STEPS)
def test_peak_memory_grows_under_ten_bytes_per_input_byte(monkeypatch, name):
    monkeypatch.setattr(words, "SLICE_BYTES", 30_000)
    monkeypatch.setattr(decontamination, "WORDS_PER_STEP", 10_000)
    text = made_up.prose(1, 10_000) * 6
    growth = measure_peak_bytes(STEPS[name], text * 2) - measure_peak_bytes(
        STEPS[name], text
    )
    assert growth < 10 * len(text.encode())
