"""Tests for streaming jobs, using three out-of-order batches with crashes injected in between."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from ratefold.queries import modelling, upkeep_sql
from ratefold.sources.delimited import read_movies
from ratefold.sources.files import Folder
from ratefold.sources.tables import SCHEMAS
from ratefold.streaming import ratings, scoring
from tests import made_up
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def fitted(spark, awkward_dir):
    return modelling.fit_production_model(spark, awkward_dir)


@pytest.fixture
def check(spark, awkward_dir, tmp_path):
    """Return a helper that checks a job against reference SQL after pre/post-commit crashes."""
    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    input_dir.mkdir()
    original_publish = Folder.publish_text

    def crash_before_commit(folder, name, text):
        if "batch_id" in text:
            raise OSError("stopped")
        original_publish(folder, name, text)

    def crash_after_commit(folder, name, text):
        original_publish(folder, name, text)
        if '"batch_id": 1' in text:
            raise OSError("stopped")

    def run_and_verify(table_name, start_stream, expected_sql):
        rows = made_up.make_edge_case_tables()[table_name]
        random.Random(2).shuffle(rows)

        def run_batch(batch_id):
            if table_name == "rating_lines":
                made_up.write_lines(
                    input_dir / f"{batch_id}.dat",
                    [line for (line,) in rows[batch_id::3]],
                )
                return start_stream(str(input_dir), table_path).result()
            made_up.write_table(
                input_dir / f"{batch_id}.parquet", table_name, rows[batch_id::3]
            )
            stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(
                str(input_dir)
            )
            return start_stream(stream_df, table_path).result()

        for batch_id, failing_publish in enumerate(
            [crash_before_commit, crash_after_commit]
        ):
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(Folder, "publish_text", failing_publish)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    run_batch(batch_id)
        expected = made_up.run_sql(awkward_dir, expected_sql)
        assert_same_rows(run_batch(2).select(expected.column_names), expected)

    return run_and_verify


def test_lines_are_ingested_exactly_once(spark, awkward, check):
    movies = read_movies(spark, awkward.unpack_lines("movie_lines"))

    def start_stream(input_dir, table_path):
        return ratings.ingest_lines(input_dir, movies, table_path)

    check("rating_lines", start_stream, upkeep_sql.INGESTED_LINES)


def test_movie_stats_count_events_exactly_once(check):
    check("rating_feed", ratings.follow_movie_stats, upkeep_sql.FEED_MOVIE_STATS)


def test_duplicates_are_dropped_before_rocksdb_state_store(spark, awkward, tmp_path):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        stream_job = ratings.follow_movie_stats(
            awkward.stream("rating_feed"), str(tmp_path)
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    stream_job.result()
    (progress,) = stream_job.query.recentProgress
    (dedupe_state,) = (s for s in progress.stateOperators if s.operatorName == "dedupe")
    assert dedupe_state.customMetrics["numDroppedDuplicateRows"] == 0
    assert dedupe_state.customMetrics["rocksdbPutCount"] > 0


def test_late_events_update_their_event_time_month(check):
    check("rating_feed", ratings.follow_monthly_ratings, upkeep_sql.FEED_BY_MONTH)


def test_late_event_does_not_overwrite_newer_rating(check):
    check("rating_feed", ratings.follow_rating_matrix, upkeep_sql.FEED_MATRIX)


def test_requests_are_scored_exactly_once(check, fitted):
    def start_stream(requests_df, table_path):
        return scoring.start_request_scoring(
            requests_df, fitted.model, fitted.levels, table_path
        )

    check("score_requests", start_stream, upkeep_sql.REQUEST_PREDICTIONS)


def test_daily_errors_accumulate_across_batches(check, fitted):
    def start_stream(events_df, table_path):
        return scoring.start_daily_error_stream(
            events_df, fitted.model, fitted.levels, table_path
        )

    check("rating_feed", start_stream, upkeep_sql.DAILY_ERRORS)


def test_user_effects_update_incrementally_from_fitted_model(check, fitted):
    def start_stream(events_df, table_path):
        return scoring.start_user_effect_stream(events_df, fitted.model, table_path)

    check("rating_feed", start_stream, upkeep_sql.UPDATED_USER_EFFECTS)


@pytest.mark.parametrize("job", ["movie stats", "matrix", "user effects"])
def test_micro_batch_writes_only_affected_keys(spark, fitted, tmp_path, job):
    input_dir = str(tmp_path / "inbox")
    table_path = str(tmp_path / "table")
    for batch_id, step in enumerate([1, 200, 200]):
        id_exprs = [
            f"{batch_id} * 20000 + id AS event_id",
            "id AS user_id",
            "id AS movie_id",
        ]
        events_df = spark.range(batch_id, 20_000, step, 1).selectExpr(
            *id_exprs, "3D AS rating", "1L AS ts"
        )
        events_df.write.mode("append").parquet(input_dir)
    reader = spark.readStream.schema(SCHEMAS["rating_feed"]).option(
        "maxFilesPerTrigger", 1
    )
    start_stream = {
        "movie stats": ratings.follow_movie_stats,
        "matrix": ratings.follow_rating_matrix,
        "user effects": lambda df, path: scoring.start_user_effect_stream(
            df, fitted.model, path
        ),
    }[job]
    stream_job = start_stream(reader.parquet(input_dir), table_path)
    assert (
        stream_job.result().count() == stream_job.table.manifest(1).n_written >= 20_000
    )
    assert [stream_job.table.manifest(version).n_written for version in (2, 3)] == [
        100,
        100,
    ]
