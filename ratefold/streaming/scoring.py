"""Streaming jobs that serve and monitor a fitted model.

Scoring runs per micro-batch, so lookups can check table sizes and salt hot keys as in any batch
job. Daily totals are merged into a small stored table and committed together with the batch id.
Per-user totals are too large for that approach and are kept in Spark's state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.functions.dates import to_utc_date
from ratefold.functions.statistics import to_sql_double
from ratefold.models.additive import MOVIE, USER, AdditiveModel
from ratefold.models.examples import Examples
from ratefold.operators.lookup import count_by_key, lookup
from ratefold.operators.materialize import Measured, cached
from ratefold.operators.matrix import filter_by_keys
from ratefold.sources.stored import ChangeLog, KeyedTable, StoredTable
from ratefold.streaming.ratings import distinct_events
from ratefold.streaming.sink import (
    AVAILABLE_NOW,
    StreamHandle,
    Trigger,
    start_table_stream,
)


def start_request_scoring(
    requests: DataFrame,
    model: AdditiveModel,
    levels: Measured,
    path: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamHandle:
    """Start a stream that scores each request and appends its `request_id` and `pred`."""
    table = StoredTable(requests.sparkSession, path)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = model.predict(Examples.of_requests(batch_df, levels))
        table.append(predictions.select("request_id", "pred"), batch_id=batch_id)

    return start_table_stream(requests, table, score_batch, trigger)


def start_daily_error_stream(
    feed: DataFrame,
    model: AdditiveModel,
    levels: Measured,
    path: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamHandle:
    """Start a stream that upserts error metrics and cold-start counts per UTC arrival day."""
    table = KeyedTable(feed.sparkSession, path, ["received_day"])
    received_day = to_utc_date(F.unix_seconds("received_at")).alias("received_day")

    def aggregate_errors(events: DataFrame) -> DataFrame:
        return (
            model.residuals(Examples.of_ratings(events, levels))
            .groupBy(received_day)
            .agg(
                F.expr("count(*) AS n"),
                F.expr("count_if(is_cold) AS n_cold"),
                F.expr("sum(residual) AS error_sum"),
                F.expr("sum(residual * residual) AS squared_error_sum"),
            )
        )

    metric_exprs = [
        "sqrt(squared_error_sum / n) AS rmse",
        "error_sum / n AS mean_error",
    ]
    events = distinct_events(feed, "user_id", "movie_id", "ts", "received_at")
    return start_table_stream(
        events,
        table,
        _make_incremental_writer(table, aggregate_errors, metric_exprs),
        trigger,
    )


def start_user_effect_stream(
    feed: DataFrame,
    model: AdditiveModel,
    path: str,
    trigger: Trigger = AVAILABLE_NOW,
    backlog: DataFrame | None = None,
) -> StreamHandle:
    """Start a stream that incrementally updates the model's user effects between refits.

    The global mean and movie effects stay fixed. The rating log is not reread, because each user's
    residual sum can be recovered from the fitted effect and its count. These totals seed the state
    in the first micro-batch; later micro-batches write only the users with new ratings.

    If the movie effects are too large to broadcast, hot movie keys are salted across tasks. Key
    counts cannot be computed ahead of time on a stream, so pass the events received so far as the
    static DataFrame `backlog` to detect hot movies that the log doesn't reveal. The backlog is
    counted on each start, only if the join needs a shuffle, and does not affect the results.
    """
    spark = feed.sparkSession
    penalty = to_sql_double(model.penalties[USER])
    table = ChangeLog(spark, path, ["user_id"])
    seed_table = StoredTable(spark, f"{path}/fitted")
    if not seed_table.exists():
        seed_exprs = [
            "n AS n_log",
            "0L AS n_feed",
            f"effect * ({penalty} + n) AS residual_sum",
        ]
        seed_table.replace(model.tables[USER].rows.selectExpr("user_id", *seed_exprs))
    log_totals = spark.readStream.schema(seed_table.read().schema).parquet(
        *seed_table.data_folders()
    )

    events = distinct_events(feed, "user_id", "movie_id")
    residual_expr = (
        f"rating - {to_sql_double(model.mu)} - nvl(effect, 0) AS residual_sum"
    )
    feed_residuals = _with_movie_effects(
        events, model.tables[MOVIE], backlog
    ).selectExpr("user_id", "0L AS n_log", "1L AS n_feed", residual_expr)
    user_effects = (
        log_totals.union(feed_residuals)
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_log", "n_feed", "residual_sum")))
        .selectExpr("*", f"residual_sum / ({penalty} + n_log + n_feed) AS effect")
    )
    return start_table_stream(user_effects, table, table.upsert, trigger)


def _with_movie_effects(
    events: DataFrame, movie_effects: Measured, backlog: DataFrame | None
) -> DataFrame:
    """Join movie effects to `events`, salting movie ids that are hot in the log or the backlog."""
    counts = movie_effects.rows.select("movie_id", "n")
    if backlog is not None:
        combined_counts = counts.union(count_by_key(backlog, "movie_id"))
        counts = combined_counts.groupBy("movie_id").agg(F.max("n").alias("n"))
    return lookup(events, movie_effects, "movie_id", key_counts=counts)


def _make_incremental_writer(
    table: KeyedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    metric_exprs: list[str],
) -> Callable[..., None]:
    """Return a writer that adds each batch's totals to `table` and recomputes `metric_exprs`."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as events, cached(aggregate(events.rows)) as batch_totals:
            totals = batch_totals.rows
            if table.exists():
                bucket_df = table.read_buckets_of(totals)
                stored = filter_by_keys(bucket_df, batch_totals, table.keys).select(
                    *totals.columns
                )
                sums = (
                    F.sum(name).alias(name) for name in totals.drop(*table.keys).columns
                )
                totals = totals.union(stored).groupBy(*table.keys).agg(*sums)
            table.upsert(totals.selectExpr("*", *metric_exprs), batch_id=batch_id)

    return merge_batch
