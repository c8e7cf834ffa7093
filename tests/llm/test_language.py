import math
import random
import re
import string

import pyarrow as pa
import pytest

from ratefold.llm import language, words
from ratefold.sources.tables import create_small_df
from tests.llm import made_up

EXAMPLE_SCHEMA = "text string, lang string"
SENTENCES = [
    ("The weather is fine and the children are playing outside.", "en"),
    ("Nothing would have happened without them.", "en"),
    ("Das Wetter ist schön und die Kinder spielen draußen.", "de"),
    ("Погода хорошая, и дети играют на улице.", "ru"),
    ("Sin etiqueta", None),
    (None, "de"),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        create_small_df(spark, SENTENCES, EXAMPLE_SCHEMA), hash_bits=22
    )


def ngrams(text: str | None) -> list[str]:
    tokens = re.findall(r"[^\W\d_]+", (text or "").lower())
    padded = f" {' '.join(tokens)} " if tokens else ""
    return [
        padded[i : i + n]
        for n in language.NGRAM_ORDERS
        for i in range(len(padded) - n + 1)
    ]


def test_prediction_uses_full_text(spark, model):
    text = "the children " * 2_000 + "die Kinder spielen " * 50_000
    result_df = language.identify_language(
        made_up.make_documents_df(spark, [text]), model
    )
    assert result_df.first().lang_pred == "de"


def test_breaks_ties_alphabetically(spark):
    fitted = language.fit_language_model(
        create_small_df(spark, [("a", "zz"), ("a", "aa")], EXAMPLE_SCHEMA)
    )
    row = language.identify_language(
        made_up.make_documents_df(spark, ["a"]), fitted
    ).first()
    assert (row.lang_pred, row.lang_score) == ("aa", 0.5)


def test_empty_tables(spark, model):
    untrained = language.fit_language_model(create_small_df(spark, [], EXAMPLE_SCHEMA))
    docs_df = made_up.make_documents_df(spark, ["word"])
    assert language.identify_language(docs_df, untrained).first().lang_pred == "und"
    assert language.identify_language(docs_df.limit(0), model).collect() == []


def make_synthetic_text(lang_id: int, seed: int) -> str:
    """Generate text in a synthetic language whose syllable set is determined by `lang_id`."""
    lang_rng = random.Random(lang_id)
    text_rng = random.Random(f"{lang_id}/{seed}")
    syllables = [
        "".join(lang_rng.choices(string.ascii_lowercase, k=3)) for _ in range(12)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(40))


@pytest.mark.parametrize(
    ("max_matrix_bytes", "hash_bits"), [(256 << 20, 18), (8 << 20, 13)]
)
def test_fits_200_languages_within_memory_budget(spark, max_matrix_bytes, hash_bits):
    train_df, holdout_df = (
        create_small_df(
            spark,
            [(make_synthetic_text(n, seed), f"x{n}") for n in range(200)],
            EXAMPLE_SCHEMA,
        )
        for seed in range(2)
    )
    fitted = language.fit_language_model(
        train_df.coalesce(2), max_matrix_bytes=max_matrix_bytes
    )
    assert (
        fitted.hash_bits == hash_bits
        and fitted.log_probabilities.nbytes <= max_matrix_bytes
    )
    predictions = language.identify_language(holdout_df.coalesce(1), fitted).collect()
    assert len(predictions) == 200 and all(
        row.lang_pred == row.lang for row in predictions
    )


def test_results_are_independent_of_slice_and_batch_sizes(spark, monkeypatch):
    train_df = create_small_df(spark, SENTENCES, EXAMPLE_SCHEMA).coalesce(1)
    texts = pa.array([*made_up.EDGE_CASE_TEXTS, "in", "die"])
    baseline = language.fit_language_model(train_df, hash_bits=12)
    labels, posteriors = baseline.predict(texts)
    monkeypatch.setattr(words, "SLICE_BYTES", 1)
    monkeypatch.setattr(language, "NGRAMS_PER_TALLY", 50)
    monkeypatch.setattr(language, "CELLS_PER_STEP", 5)
    sliced = language.fit_language_model(train_df, hash_bits=12)
    assert (sliced.log_probabilities == baseline.log_probabilities).all()
    assert sliced.predict(texts)[0] == labels
    assert sliced.predict(texts)[1] == pytest.approx(posteriors, rel=1e-9)


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="max_matrix_bytes"):
        language.fit_language_model(
            create_small_df(spark, SENTENCES, EXAMPLE_SCHEMA), max_matrix_bytes=2**15
        )
