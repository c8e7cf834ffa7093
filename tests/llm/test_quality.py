import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from ratefold.llm import linear, quality, ragged, words
from ratefold.llm.quality import fit_quality_model, score_quality
from ratefold.llm.training import bounded_sample, get_labelled_texts
from ratefold.sources.tables import create_small_df
from tests.llm import brute_force, made_up

EXAMPLE_SCHEMA = "text string, label double"


def make_labeled_examples(seeds: range) -> list[tuple[str, float]]:
    """Generate (text, label) pairs, using deliberately corrupted prose as negative examples."""
    separators = [" ", " ", " ", " | ", "$$$ ", "!! "]
    return [
        (
            separators[seed % 6].join(made_up.words(seed, 20 + seed % 70)),
            float(seed % 6 < 3),
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        create_small_df(spark, make_labeled_examples(range(150)), EXAMPLE_SCHEMA)
    )


def reference_score(text: str, model: quality.QualityModel) -> float:
    """Compute the expected quality probability by counting n-grams one at a time."""

    def hash_ngram(ngram: list[int]) -> int:
        state = 1
        for symbol in ngram:
            state = (
                ((state ^ state >> 29) + symbol) * int(ragged.HASH_MULTIPLIER) % 2**64
            )
        return state >> 64 - quality.HASH_BITS

    pairs = itertools.pairwise([None, *text.encode().split()])
    word_hashes = [
        xxhash.xxh64_intdigest(word) * (word != previous) for previous, word in pairs
    ]
    feature_groups = [(word_hashes, n) for n in quality.WORD_NGRAM_ORDERS]
    feature_groups += [([*map(ord, text)], n) for n in quality.CHAR_NGRAM_ORDERS]
    margin = model.bias
    for symbols, n in feature_groups:
        counts = Counter(
            hash_ngram(symbols[i : i + n]) for i in range(len(symbols) - n + 1)
        )
        total = counts.total()
        margin += sum(
            float(model.weights[bucket]) * math.sqrt(count / total)
            for bucket, count in counts.items()
        )
    return 1 / (1 + math.exp(-margin))


@pytest.mark.parametrize("slice_bytes", [1, 37, words.SLICE_BYTES])
def test_scores_match_reference_for_any_slice_size(
    spark, monkeypatch, model, slice_bytes
):
    monkeypatch.setattr(words, "SLICE_BYTES", slice_bytes)
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "so so so",
        "so so",
        *dict(make_labeled_examples(range(2000, 2006))),
    ]
    for row in score_quality(
        made_up.make_documents_df(spark, texts).coalesce(1), model
    ).collect():
        expected = brute_force.quality_counts(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.quality_score == pytest.approx(
            reference_score(row.text or "", model), rel=1e-9
        )


def test_classifies_unseen_texts(spark, model):
    scored_df = score_quality(
        create_small_df(
            spark, make_labeled_examples(range(1000, 1120)), EXAMPLE_SCHEMA
        ),
        model,
    )
    assert {(row.label, row.kept, row.tier) for row in scored_df.collect()} == {
        (1, True, "high"),
        (0, False, "low"),
    }


def test_probabilities_are_calibrated_under_label_noise(spark):
    rng = random.Random(4)
    noisy_examples = [
        (text, abs(y - (rng.random() < 0.2)))
        for text, y in make_labeled_examples(range(1500))
    ]
    fitted_model = fit_quality_model(
        create_small_df(spark, noisy_examples, EXAMPLE_SCHEMA)
    )
    scored_df = score_quality(
        create_small_df(
            spark, make_labeled_examples(range(5000, 5300)), EXAMPLE_SCHEMA
        ),
        fitted_model,
    )
    means = dict(scored_df.groupBy("label").avg("quality_score").collect())
    assert means == {0: pytest.approx(0.2, abs=0.06), 1: pytest.approx(0.8, abs=0.06)}


@pytest.mark.parametrize("examples", [[], [(made_up.prose(5, 30), 1.0), (None, 1.0)]])
def test_filters_by_rules_only_without_negative_examples(spark, examples):
    fitted_model = fit_quality_model(create_small_df(spark, examples, EXAMPLE_SCHEMA))
    docs_df = made_up.make_documents_df(spark, [None, made_up.prose(6, 30)])
    assert [row.kept for row in score_quality(docs_df, fitted_model).collect()] == [
        False,
        True,
    ]
    assert score_quality(docs_df.limit(0), fitted_model).collect() == []


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    rows = [*make_labeled_examples(range(100)) * 3, ("x" * 50_000, 1.0)]
    examples_df = create_small_df(spark, rows, EXAMPLE_SCHEMA)
    texts = sorted(
        row.text for row in bounded_sample(examples_df, 60, 9_000).rows.collect()
    )
    assert (
        10 < len(texts) == len(set(texts))
        and sum(len(t.encode()) for t in texts) <= 9_000
    )
    repartitioned_rows = bounded_sample(
        examples_df.repartition(3), 60, 9_000
    ).rows.collect()
    assert sorted(row.text for row in repartitioned_rows) == texts
    assert bounded_sample(examples_df, 7, 10**6).n_rows == 7


def test_ignores_null_labels_and_averages_conflicting_labels(spark):
    docs_df = made_up.documents(spark, [(1, "a"), (2, "b"), (None, "c"), (3, "d")])
    labels_df = create_small_df(
        spark, [(1, 0), (1, 1), (2, None), (None, 1), (9, 1)], "doc_id int, y int"
    )
    assert get_labelled_texts(docs_df, labels_df, "y").collect() == [("a", 0.5)]


def test_minimize_respects_lower_bounds():
    target = np.array([3.0, -2.0, -1.0])
    scales = np.array([1.0, 100.0, 0.01])

    def objective(point):
        return 1 + scales @ (point - target) ** 2, 2 * scales * (point - target)

    solution = linear.minimize(
        objective, np.ones(3), np.array([0, 0, -np.inf]), tolerance=1e-14
    )
    assert solution == pytest.approx([3, 0, -1], abs=1e-3)
