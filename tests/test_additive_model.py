import itertools

import pandas as pd
import pytest

from ratefold.models import evaluation, tuning
from ratefold.models.additive import FACTORS, GENRES, MOVIE, USER, AdditiveModel, Factor
from ratefold.models.examples import Examples
from ratefold.models.fitting import Variant, fit, fit_family, uniform_penalties
from ratefold.operators.features import get_movie_levels
from ratefold.queries import experiments, modelling
from ratefold.sources.tables import create_small_df
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.made_up import write_tables
from tests.plain_model import COLUMNS, PlainModel, to_pandas

SCHEMA = "user_id bigint, movie_id bigint, rating double"
TRAIN = [
    (1, 10, 5),
    (1, 20, 3),
    (2, 10, 4),
    (2, None, 2),
    (3, 10, 4.5),
    (3, 20, 2.5),
    (3, 9, None),
]
TEST = [(1, None, 3), (2, 20, 2.5), (3, None, 1.5)]


def make_examples(spark, rows):
    return Examples.of_ratings(create_small_df(spark, rows, SCHEMA))


def fit_two_factor_model(spark, penalty):
    return fit(make_examples(spark, TRAIN), penalty, [MOVIE, USER])


@pytest.fixture
def examples(awkward):
    return Examples.of_ratings(awkward.ratings, get_movie_levels(awkward.movies))


@pytest.fixture(scope="module")
def train_and_validation(spark, awkward_dir):
    experiment = experiments.create_experiment(spark, awkward_dir)
    return to_pandas(experiment.train), to_pandas(experiment.validation)


@pytest.mark.parametrize(
    "penalty, predictions, rmse",
    [(0, [19 / 8, 5 / 2, 15 / 8], 0.420813), (1, [3, 8 / 3, 8 / 3], 0.680414)],
)
def test_fit_matches_hand_computed_values(spark, penalty, predictions, rmse):
    model = fit_two_factor_model(spark, penalty)
    scored_df = model.predict(make_examples(spark, TEST))
    assert (model.mu, model.n_fitted) == (3.5, 6)
    assert [
        row.pred for row in scored_df.orderBy("user_id").collect()
    ] == pytest.approx(predictions)
    assert evaluation.summarize_errors(scored_df).first().rmse == pytest.approx(
        rmse, abs=1e-6
    )


def test_unseen_level_has_zero_effect_or_is_counted_as_unscored(spark):
    model = fit_two_factor_model(spark, penalty=0)
    test_set = make_examples(spark, [*TEST, (1, 0, 4)])
    cold_start_df = (
        model.predict(test_set).where("is_cold").select("movie_id", "pred", "n_unseen")
    )
    assert collect_sorted_tuples(cold_start_df) == [(0, 31 / 8, 1)]
    strict_metrics = evaluation.summarize_errors(
        model.predict(test_set, unseen="null")
    ).first()
    assert strict_metrics == (4, 1, None, pytest.approx(0.420813, abs=1e-6))


def test_rescoring_overwrites_existing_columns(spark):
    test_set = make_examples(spark, TEST)
    old_model = fit_two_factor_model(spark, 0)
    new_model = fit_two_factor_model(spark, 1)
    expected_df = new_model.residuals(test_set)
    rescored_df = new_model.residuals(Examples(old_model.residuals(test_set)))
    assert sorted(rescored_df.columns) == sorted(expected_df.columns)
    assert_same_rows(rescored_df.select(*expected_df.columns), expected_df)


def test_any_column_can_be_a_factor(spark):
    df = create_small_df(
        spark, [("tv", 5), ("tv", 4), ("phone", 3)], "device string, rating double"
    )
    device = Factor("device", "b_device", "Device")
    model = fit(Examples.of_ratings(df), penalty=0, factors=[device], mu=3)
    assert collect_sorted_tuples(model.effects()) == [
        ("device", "phone", 1, 0.0),
        ("device", "tv", 2, 1.5),
    ]


@pytest.mark.parametrize("factors", [FACTORS, [GENRES, USER], [USER, GENRES]], ids=str)
def test_deferred_movie_join_matches_prejoined_fit(examples, factors):
    prejoined_model = fit(Examples(examples.joined()), factors=factors)
    assert_same_rows(
        fit(examples, factors=factors).summary(), prejoined_model.summary()
    )


def test_fit_family_matches_separate_fits(examples):
    penalties = [(0, 0, 0, 0, 0), (3, 3, 3, 3, 3), (3, 3, 9, 0, 1)]
    family = fit_family(examples, [Variant(dict(zip(FACTORS, p))) for p in penalties])
    pdf = to_pandas(examples)
    expected = [PlainModel(pdf).sweep(p).rmse(pdf) for p in penalties]
    assert evaluation.evaluate_family(family, examples).rmses == pytest.approx(
        expected, abs=1e-12
    )
    assert family.effects[USER].slots == [0, 1, 1]


def test_single_rating_gives_empty_holdout_metrics(spark, tmp_path):
    folder = write_tables(tmp_path, {"ratings": [(1, 1, 1, 4.0, 0)]})
    assert collect_sorted_tuples(experiments.final_holdout_rmse(spark, folder)) == [
        (0, None, None, 0, None)
    ]


def test_rejects_negative_penalty(examples):
    with pytest.raises(ValueError, match="penalties"):
        fit_family(examples, [Variant(uniform_penalties(-1))])


def test_model_save_load_round_trip(spark, examples, tmp_path):
    model = fit(examples, penalty=2.5)
    model.save(str(tmp_path))
    loaded = AdditiveModel.load(spark, str(tmp_path))
    assert (loaded.mu, loaded.penalties) == (model.mu, uniform_penalties(2.5))
    assert collect_sorted_tuples(loaded.summary()) == collect_sorted_tuples(
        model.summary()
    )


@pytest.mark.parametrize(
    "rmses, best", [([0.9, 0.8 + 1e-13, 0.8], 1), ([None, 0.7], 1), ([None, None], 0)]
)
def test_rmse_ties_resolve_to_smallest_penalty(rmses, best):
    assert tuning.find_best_index(rmses) == best


def test_penalty_search_finds_coordinate_wise_minimum(
    spark, awkward_dir, train_and_validation
):
    train, validation = train_and_validation
    *best_penalties, rmse = experiments.per_factor_lambda_search(
        spark, awkward_dir
    ).first()

    def compute_rmse(penalties):
        return PlainModel(train).sweep(penalties).rmse(validation)

    assert rmse == pytest.approx(compute_rmse(best_penalties), abs=1e-12)
    assert rmse <= min(compute_rmse([penalty] * 5) for penalty in range(11)) + 1e-9
    for i, penalty in itertools.product(range(5), range(11)):
        assert (
            compute_rmse([*best_penalties[:i], penalty, *best_penalties[i + 1 :]])
            > rmse - 1e-5
        )


def reference_learning_curve(train, validation, n_sweeps):
    model = PlainModel(train)
    for sweep in range(1, n_sweeps + 1):
        model.sweep([5] * 5)
        penalty = 5 * sum((effects**2).sum() for effects in model.effects.values())
        objective = (model.errors(train) ** 2).sum() + penalty
        rmses = model.rmse(train), model.rmse(validation)
        yield pytest.approx((sweep, *rmses, objective), rel=1e-11)


def test_backfit_curve_matches_reference_model(
    spark, awkward_dir, train_and_validation
):
    curve = collect_sorted_tuples(experiments.backfit_rmse_curve(spark, awkward_dir))
    assert curve == list(reference_learning_curve(*train_and_validation, n_sweeps=10))


def test_joint_ridge_effects_converge_to_fixed_point(spark, awkward_dir, examples):
    summary = (
        modelling.joint_ridge_effects(spark, awkward_dir).fillna("<null>").toPandas()
    )
    by_factor = {
        factor: group.set_index("level") for factor, group in summary.groupby("factor")
    }
    model = PlainModel(to_pandas(examples))
    model.effects = {column: by_factor[column].effect for column in COLUMNS}
    assert by_factor["mu"].effect.item() == pytest.approx(
        model.train.rating.mean(), abs=1e-12
    )
    for column in COLUMNS:
        assert (
            by_factor[column].n.to_dict()
            == model.train[column].value_counts().to_dict()
        )
        deltas = model.refitted(column, penalty=5) - model.effects[column]
        assert pd.notna(deltas).all() and deltas.abs().max() < 0.01
