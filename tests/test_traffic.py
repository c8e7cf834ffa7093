"""Tests that shuffle bytes per rating stay bounded regardless of the number of models or steps."""

from pathlib import Path

from ratefold.models import evaluation, tuning
from ratefold.models.fitting import Variant, fit, fit_family, uniform_penalties
from ratefold.models.regression import FeatureRegression
from ratefold.operators.materialize import checkpoint
from tests.traffic import make_dense_examples, measure_shuffle_bytes_per_rating


def test_regression_shuffles_examples_once(spark):
    examples = make_dense_examples(spark)
    assert (
        measure_shuffle_bytes_per_rating(spark, lambda: FeatureRegression.fit(examples))
        < 30
    )


def test_backtest_does_not_shuffle_effects_with_ratings(spark):
    examples = make_dense_examples(spark)

    def run_backtest():
        evaluation.run_yearly_backtest(examples).collect()

    assert measure_shuffle_bytes_per_rating(spark, run_backtest) < 30


def test_penalty_search_partitions_ratings_once(spark):
    train = make_dense_examples(spark)

    def search_penalties():
        tuning.search_per_factor(
            train, train.where("rating_id < 100"), grid=[0, 5], min_gain=1
        )

    assert measure_shuffle_bytes_per_rating(spark, search_penalties) < 30


def test_penalty_grid_does_not_shuffle_effects_with_ratings(spark):
    examples = make_dense_examples(spark)
    variants = [Variant(uniform_penalties(penalty)) for penalty in range(11)]

    def evaluate_grid():
        evaluation.evaluate_family(fit_family(examples, variants), examples)

    assert measure_shuffle_bytes_per_rating(spark, evaluate_grid) < 40
