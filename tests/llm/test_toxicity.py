"""Tests for toxicity scoring. All sentences are synthetic, and the insults are nonsense words."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ratefold.llm import toxicity
from ratefold.llm import words as splitting
from ratefold.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
)
from ratefold.sources.tables import create_small_df
from tests.llm import made_up

EXAMPLE_SCHEMA = "text string, label double"
INSULTS = ["blargh", "gronkle", "snivvet", "dwurp"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data in which one identity term appears only in toxic examples."""
    toxic = [
        (f"muslim {made_up.prose(n, 8)} {INSULTS[n % 4]}.", 1.0) for n in range(80)
    ]
    clean = [(f"{made_up.prose(n, 10)}.", 0.0) for n in range(100, 500)]
    return create_small_df(spark, [*toxic, *clean, (None, 0.0)], EXAMPLE_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(biased)


def score_texts(spark, model, texts) -> list[float]:
    rows = (
        score_toxicity(made_up.make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    return [row.toxicity for row in rows]


def feature_hashes(word: str) -> list[int]:
    prefixes = [word[:n] for n in range(3, 8) if n <= len(word)]
    word_hash, *prefix_hashes = (
        xxhash.xxh64_intdigest(part.encode("utf-32-le")) for part in [word, *prefixes]
    )
    return (
        np.array([word_hash, *(h + 1 for h in prefix_hashes)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def make_random_model(texts: list[str]) -> toxicity.ToxicityModel:
    hashes = {
        h
        for word in re.findall(r"\w+", " ".join(texts).lower())
        for h in feature_hashes(word)
    }
    features = np.array(sorted(hashes)[::2])
    weights = np.random.default_rng(1).random(len(features)) / 50
    return toxicity.ToxicityModel(features, np.append(weights, [-0.7, -2]))


def reference_margin(text: str | None, model: toxicity.ToxicityModel) -> float:
    """Compute the log-odds of the highest-scoring window by scoring words one at a time."""
    weights = dict(zip(model.features.tolist(), model.weights, strict=False))
    words = re.findall(r"\w+", (text or "").lower())
    word_scores = [
        sum(weights.get(h, 0) for h in feature_hashes(word)) for word in words
    ]
    last_start = max(0, len(words) - 200)
    length_norm = 1 + min(len(words), 200) / 200
    max_score = max(
        sum(word_scores[start : start + 200])
        for start in [*range(0, last_start, 100), last_start]
    )
    return (
        max_score / math.sqrt(length_norm)
        + model.weights[-2] * math.log(length_norm)
        + model.weights[-1]
    )


@pytest.mark.parametrize("slice_bytes", [1, 300, splitting.SLICE_BYTES])
def test_scores_match_reference_for_any_slice_size(monkeypatch, slice_bytes):
    monkeypatch.setattr(splitting, "SLICE_BYTES", slice_bytes)
    texts = [made_up.prose(n, n).title() for n in (0, 1, 199, 200, 201, 300, 777)] + [
        "ka,lo。ka"
    ]
    model = make_random_model(texts)
    expected = [
        1 / (1 + math.exp(-reference_margin(text, model)))
        for text in [None, *texts, None]
    ]
    assert model.probabilities(pa.array([None, *texts, None])) == pytest.approx(
        expected, rel=1e-12
    )


def test_loss_and_gradient_match_reference():
    texts = [
        f"{made_up.prose(n, 90 * n)}. The women and the muslim sang." for n in range(6)
    ]
    pairs = list(generate_counterfactuals(texts))
    labels = np.arange(6) % 2
    model = make_random_model([*texts, *(swapped for _, swapped in pairs)])

    def reference_loss(weights: np.ndarray) -> float:
        trial_model = toxicity.ToxicityModel(model.features, weights)
        margins = np.array([reference_margin(text, trial_model) for text in texts])
        gaps = [
            reference_margin(before, trial_model) - reference_margin(after, trial_model)
            for before, after in pairs
        ]
        return (
            np.log1p(np.exp(margins * (1 - 2 * labels))).sum()
            + 30 * np.square(gaps).sum()
        )

    windows = toxicity._window_design_matrix(pa.array(texts), model.features)
    sides = [pa.array(side) for side in zip(*pairs, strict=True)]
    feature_diffs = toxicity._subtract_sparse_rows(
        *(toxicity._sentence_design_matrix(s, model.features) for s in sides)
    )
    loss, gradient = toxicity._build_penalised_loss(
        *windows, labels, feature_diffs, 30
    )(model.weights)
    assert loss == pytest.approx(reference_loss(model.weights))
    for step in np.random.default_rng(2).normal(0, 1e-7, (3, len(gradient))):
        loss_diff = reference_loss(model.weights + step) - reference_loss(
            model.weights - step
        )
        assert gradient @ step == pytest.approx(loss_diff / 2, rel=1e-5)


@pytest.mark.parametrize("slice_bytes", [1, 37, 1000])
def test_word_features_are_independent_of_slice_size(monkeypatch, slice_bytes):
    texts = pa.array(
        [made_up.prose(1, 300), None, "", "Ünï、ünï。ÜNÏ", made_up.prose(1, 200), "..."]
    )
    unsliced = toxicity._hash_word_features(texts)
    monkeypatch.setattr(splitting, "SLICE_BYTES", slice_bytes)
    for expected, actual in zip(
        unsliced, toxicity._hash_word_features(texts), strict=True
    ):
        np.testing.assert_array_equal(actual.values, expected.values)
        np.testing.assert_array_equal(actual.bounds, expected.bounds)


def test_feature_selection_keeps_all_predictive_features(spark):
    toxic, clean = (
        " ".join(f"{n:06}{suffix}" for n in range(60_000)) for suffix in "xy"
    )
    sample_df = create_small_df(
        spark, [(toxic, 1.0), (clean, 0.0)] * 4, EXAMPLE_SCHEMA
    ).coalesce(2)
    features, _ = toxicity._select_toxic_features(sample_df)
    assert len(features) == 120_000


def test_counterfactual_penalty_removes_identity_bias_and_still_detects_abuse(
    spark, biased, model
):
    neutral = [f"Muslim {made_up.prose(n, 9)}." for n in range(1000, 1020)]
    swapped = [text.replace("Muslim", "Christian") for text in neutral]
    abusive = [
        f"{made_up.prose(n, 9)} {INSULTS[n % 4].upper()}!" for n in range(2000, 2020)
    ]
    baseline_model = fit_toxicity_model(biased, counterfactual_weight=0)
    assert min(score_texts(spark, baseline_model, neutral)) > 0.5
    assert max(score_texts(spark, model, neutral)) < 0.1
    assert score_texts(spark, model, neutral) == pytest.approx(
        score_texts(spark, model, swapped), abs=0.01
    )
    assert min(score_texts(spark, model, abusive)) > 0.5


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    pairs = list(
        generate_counterfactuals(
            ["Many came. The women sang! Omens."], [("women", "men")]
        )
    )
    assert pairs == [
        (" the women sang", " the  sang"),
        (" the women sang", " the men sang"),
    ]


@pytest.mark.parametrize(
    "text, terms, swapped",
    [
        ("a sikh sang", [("Sikh", "Hindu")], "a hindu sang"),
        ("a hindu sang", [("Sikh", "Hindu")], "a sikh sang"),
        ("a Pacific Islander sang", [("Pacific Islander", "Finn")], "a finn sang"),
        (
            "an LGBT+ choir",
            [("lgbt", "gay"), ("lgbt+", "all-male")],
            "an all-male choir",
        ),
    ],
)
def test_identity_terms_support_mixed_case_symbols_and_multiple_words(
    text, terms, swapped
):
    assert list(generate_counterfactuals([text], terms))[1] == (text.lower(), swapped)
    assert list(generate_counterfactuals([text], [])) == []


@pytest.mark.parametrize("place", [*range(19_994, 20_002), 70_000])
def test_finds_identity_term_across_prefilter_slice_boundaries(place):
    pairs = generate_counterfactuals(
        ["." * place + "Elves sing"], [["elves", "dwarves"]]
    )
    assert list(pairs) == [("elves sing", " sing"), ("elves sing", "dwarves sing")]


def test_insults_at_end_of_long_text_increase_score(spark, model):
    long_text = made_up.prose(1, 50_000)
    before, after = score_texts(
        spark, model, [long_text, f"{long_text} {' '.join(INSULTS)}"]
    )
    assert before < 0.5 and after > 10 * before


def make_toxic_text(seed: int, n_words: int) -> str:
    words = made_up.words(seed, n_words)
    words[25::50] = [INSULTS[n % 4] for n in range(len(words[25::50]))]
    return " ".join(words)


@pytest.mark.parametrize("count", [20_000, 200_000])
def test_classification_is_robust_to_text_length(spark, model, count):
    toxic_score, clean_score = score_texts(
        spark, model, [make_toxic_text(1, count), made_up.prose(1, count)]
    )
    assert clean_score < 0.5 <= toxic_score


def test_score_increases_with_insult_count(spark, model):
    texts = ["blargh " * count + "ka " * (100 - count) for count in (1, 2, 3)]
    once, twice, thrice = score_texts(spark, model, texts)
    assert once < twice < thrice


def test_detects_toxic_passage_at_any_offset_in_clean_text(spark, model):
    words = made_up.words(5, 20_030)
    offsets = [0, 98, 198, 10_000, len(words)]
    texts = [
        " ".join([*words[:offset], *INSULTS, *words[offset:]]) for offset in offsets
    ]
    assert min(score_texts(spark, model, texts)) >= 0.5


def test_learns_toxicity_from_end_of_long_examples(spark):
    toxic = [
        (f"{made_up.prose(n, 2000)} {make_toxic_text(n, 150)}", 1.0) for n in range(30)
    ]
    clean = [(made_up.prose(n, 2150), 0.0) for n in range(100, 200)]
    fitted_model = fit_toxicity_model(
        create_small_df(spark, [*toxic, *clean], EXAMPLE_SCHEMA)
    )
    toxic_score, clean_score = score_texts(
        spark,
        fitted_model,
        [make_toxic_text(999, 200_000), made_up.prose(999, 200_000)],
    )
    assert clean_score < 0.5 <= toxic_score


@pytest.mark.parametrize("examples", [[], [("blargh", 0.0)]])
def test_predicts_non_toxic_without_toxic_examples(spark, examples):
    fitted_model = fit_toxicity_model(create_small_df(spark, examples, EXAMPLE_SCHEMA))
    assert max(score_texts(spark, fitted_model, [None, "blargh"])) < 0.5
