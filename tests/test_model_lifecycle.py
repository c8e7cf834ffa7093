"""Tests for separate train, score and refresh runs, and for gain confidence intervals."""

import math

import pytest

from ratefold import cli
from ratefold.models import evaluation
from ratefold.models.additive import AdditiveModel
from ratefold.operators import splits
from ratefold.plans import staged
from ratefold.plans.outputs import Outputs
from ratefold.queries import (
    experiments_sql,
    jobs_sql,
    modelling,
    modelling_sql,
    profiling_sql,
    upkeep_sql,
)
from ratefold.sources.tables import create_small_df
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.made_up import run_sql


@pytest.fixture(scope="module")
def study(spark, awkward_dir, tmp_path_factory) -> Outputs:
    output_dir = str(tmp_path_factory.mktemp("study"))
    cli.main(["store", "--tables", awkward_dir, "--output", output_dir])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(splits, "stratified_draw", None)
        cli.main(["train", "--output", output_dir])
    return Outputs(spark, output_dir)


def test_training_builds_leaderboard_from_stored_splits(study, awkward_dir):
    expected = run_sql(awkward_dir, experiments_sql.LEADERBOARD)
    assert_same_rows(study.table("leaderboard").read(), expected)


def test_release_date_audit_covers_only_dev_split(study, awkward_dir):
    holdout_df = study.table("splits").read().where("split = 'holdout'")
    holdout_ids = {row.rating_id for row in holdout_df.collect()}
    pre_release_rows = run_sql(
        awkward_dir, profiling_sql.RATED_BEFORE_RELEASE
    ).to_pylist()
    dev_rows = sorted(
        tuple(row.values())
        for row in pre_release_rows
        if row["rating_id"] not in holdout_ids
    )
    assert 6 < len(dev_rows) < len(pre_release_rows)
    assert collect_sorted_tuples(study.table("rated_before_release").read()) == dev_rows
    assert (
        collect_sorted_tuples(study.table("first_rated_before_release").read())
        == dev_rows[:6]
    )


def test_scoring_is_idempotent(study, awkward_dir):
    for _ in range(2):
        cli.main(["score", "--tables", awkward_dir, "--output", study.folder])
    expected = run_sql(awkward_dir, jobs_sql.TUNED_MODEL_PREDICTIONS)
    assert_same_rows(study.table("answers").read(), expected)


@pytest.mark.parametrize("label", ["'test'", "'dev'", "if(rating > 3, split, NULL)"])
def test_training_rejects_invalid_split_labels_before_writing(
    spark, study, tmp_path, label
):
    relabelled_df = (
        study.table("splits").read().selectExpr("* EXCEPT (split)", f"{label} AS split")
    )
    outputs = Outputs(spark, str(tmp_path))
    outputs.write("splits", lambda: relabelled_df, ["split"])
    with pytest.raises(ValueError, match="split labels"):
        staged.train(outputs)
    assert [folder.name for folder in tmp_path.iterdir()] == ["splits"]


def test_failed_refresh_preserves_old_model_and_can_be_retried(
    spark, awkward_dir, tmp_path
):
    modelling.fit_regularized(spark, awkward_dir, str(tmp_path))
    old_model_path = f"{tmp_path}/model"
    new_outputs = Outputs(spark, f"{tmp_path}/next")
    command = [
        "refresh",
        "--tables",
        awkward_dir,
        "--model",
        old_model_path,
        "--output",
        new_outputs.folder,
    ]

    def failing_save(*_):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(AdditiveModel, "save", failing_save)
        cli.main(command)
    assert not new_outputs.table("model").exists()

    cli.main(command)
    old_summary_df = AdditiveModel.load(spark, old_model_path).summary()
    assert_same_rows(old_summary_df, run_sql(awkward_dir, modelling_sql.MODEL_SUMMARY))
    changes_df = new_outputs.table("effect_changes").read()
    assert_same_rows(changes_df, run_sql(awkward_dir, jobs_sql.EFFECT_CHANGES))
    catalog_df = new_outputs.table("catalog").read().drop("edited_at")
    assert_same_rows(catalog_df, run_sql(awkward_dir, upkeep_sql.UPSERTED_CATALOG))


def test_gain_standard_errors_are_clustered_by_user(spark):
    # Predicting 3 instead of 2 reduces squared error by 2 * rating - 5: 3, 5, -3 and -1 (mean 1).
    rows = [(1, 4.0), (1, 5.0), (2, 1.0), (None, 2.0)]
    scored_df = create_small_df(spark, rows, "user_id bigint, rating double")
    se = math.sqrt((6**2 + 4**2 + 2**2) * 3 / 2) / 4
    (actual,) = collect_sorted_tuples(evaluation.gain_intervals(scored_df, ["2", "3"]))
    assert actual == pytest.approx((1, 4, 3, 1.0, se, 1 - 1.96 * se, 1 + 1.96 * se))

    single_user_df = evaluation.gain_intervals(
        scored_df.where("user_id = 1"), ["2", "3"]
    )
    assert collect_sorted_tuples(single_user_df) == [(1, 2, 1, 4.0, None, None, None)]
