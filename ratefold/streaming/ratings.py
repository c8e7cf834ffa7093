"""Streaming jobs that maintain tables from the rating feed and incoming rating files.

The feed has no bound on lateness or redelivery, so no watermark is set, as it would drop events.
Events are deduplicated by `event_id`, which is the only field kept in state for each event.

Running aggregates are kept in Spark's state store, which emits only the keys updated in each
micro-batch. Tables that grow with the feed write just those rows, so the cost of a micro-batch is
proportional to its size.
"""

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.functions.dates import SECONDS_PER_DAY, extract_date_parts
from ratefold.operators.features import rated
from ratefold.operators.lookup import lookup
from ratefold.operators.materialize import checkpoint
from ratefold.operators.matrix import USER_MOVIE_KEYS, get_latest_ratings
from ratefold.operators.profile import entity_stats, totals_by
from ratefold.sources.delimited import LINE_SCHEMA, RATING_LAYOUT, parse_lines
from ratefold.sources.stored import ChangeLog, KeyedTable, StoredTable
from ratefold.streaming.sink import (
    AVAILABLE_NOW,
    StreamHandle,
    Trigger,
    start_table_stream,
)

# Size of each task's event id cache. It is prime so that evenly spaced ids use all the slots.
DEDUP_STATE_SIZE = 1_048_573


def distinct_events(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate rated events by `event_id`, selecting the id, the rating and `columns`.

    Spark's streaming deduplication has no map-side step, so a burst of duplicates of one event
    would be shuffled to a single task. To avoid that skew, each task first does a best-effort
    deduplication of its own partition.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Initialize each slot with an id that hashes to another slot, to avoid false cache hits.
        seen_ids = np.arange(1, DEDUP_STATE_SIZE + 1)
        for batch in batches:
            ids, first_indices = np.unique(batch["event_id"], return_index=True)
            is_new = seen_ids[ids % DEDUP_STATE_SIZE] != ids
            seen_ids[ids % DEDUP_STATE_SIZE] = ids
            yield batch.take(first_indices[is_new])

    events = rated(feed).select("event_id", "rating", *columns)
    locally_deduplicated = events.mapInArrow(deduplicate_partition, events.schema)
    return locally_deduplicated.dropDuplicates(["event_id"])


def ingest_lines(
    source_dir: str,
    movies: DataFrame,
    path: str,
    trigger: Trigger = AVAILABLE_NOW,
    **options: Any,
) -> StreamHandle:
    """Stream text files from `source_dir`, parse each line, join its movie and append the result.

    `options`, such as `maxBytesPerTrigger`, are passed to the file source.
    """
    spark = movies.sparkSession
    table = StoredTable(spark, path)
    catalog = checkpoint(movies)
    lines = spark.readStream.options(**options).schema(LINE_SCHEMA).text(source_dir)

    def append_batch(ratings: DataFrame, batch_id: int) -> None:
        table.append(lookup(ratings, catalog, "movie_id"), batch_id=batch_id)

    return start_table_stream(
        parse_lines(lines, RATING_LAYOUT).select(*RATING_LAYOUT),
        table,
        append_batch,
        trigger,
    )


def follow_movie_stats(
    feed: DataFrame, path: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamHandle:
    """Start a stream that upserts the rating count and mean per movie."""
    table = ChangeLog(feed.sparkSession, path, ["movie_id"])
    stats = entity_stats(
        totals_by(distinct_events(feed, "movie_id"), "movie_id"), "movie_id"
    )
    return start_table_stream(stats, table, table.upsert, trigger)


def follow_monthly_ratings(
    feed: DataFrame, path: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamHandle:
    """Start a stream that upserts monthly rating stats. Late events update their rating month."""
    month_columns = extract_date_parts()
    table = KeyedTable(feed.sparkSession, path, list(month_columns))
    is_late = F.unix_micros("received_at") > (F.col("ts") + SECONDS_PER_DAY) * 1_000_000
    monthly_stats = (
        distinct_events(feed.where("ts IS NOT NULL"), "ts", "received_at")
        .withColumns(month_columns)
        .groupBy(*month_columns)
        .agg(
            F.count("*").alias("n_rating"),
            F.avg("rating").alias("mean_rating"),
            F.count_if(is_late).alias("n_late"),
        )
    )
    return start_table_stream(monthly_stats, table, table.upsert, trigger)


def follow_rating_matrix(
    feed: DataFrame, path: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamHandle:
    """Start a stream that upserts the latest rating for each user and movie.

    No deduplication is needed because a redelivered event cannot change a maximum.
    """
    table = ChangeLog(feed.sparkSession, path, USER_MOVIE_KEYS)
    latest_ratings = get_latest_ratings(feed, "event_id").drop("n_versions")
    return start_table_stream(latest_ratings, table, table.upsert, trigger)
