"""Merge corrections and new ratings into stored tables.

A merge upserts only rows that are newer than the stored ones. Merges are idempotent and independent
of batch order, so they can be interrupted at any point and rerun.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.operators.materialize import cached
from ratefold.operators.matrix import (
    USER_MOVIE_KEYS,
    get_latest_ratings,
    filter_newer_rows,
)
from ratefold.operators.ordering import get_latest_rows
from ratefold.sources.stored import KeyedTable

EDIT_RECENCY_COLUMNS = ("edited_at", "edit_id")


class RatingMatrixTable(KeyedTable):
    """The latest rating per user and movie. `event_id` is null for ratings from the log."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, USER_MOVIE_KEYS)

    def load_log(self, ratings: DataFrame) -> None:
        null_event_id = F.lit(None).cast("bigint").alias("event_id")
        self.replace(
            get_latest_ratings(ratings).select(
                *USER_MOVIE_KEYS, null_event_id, "rating", "ts"
            )
        )

    def merge_events(self, events: DataFrame, **properties: Any) -> None:
        """Upsert events. Timestamp ties prefer events over log rows, then the highest event id."""
        latest = get_latest_ratings(events, "event_id").drop("n_versions")
        _upsert_newer_rows(self, latest, ["ts", "event_id"], properties)


class CatalogTable(KeyedTable):
    """The current title and genres of each movie. `edit_id` is null for unedited movies."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["movie_id"])

    def load_movies(self, movies: DataFrame) -> None:
        self.replace(_with_null_edit_columns(movies))

    def merge_edits(self, edits: DataFrame, **properties: Any) -> None:
        """Upsert the latest edit per movie, overwriting both title and genres, even with nulls."""
        latest = get_latest_rows(
            _filter_valid_edits(edits), self.keys, EDIT_RECENCY_COLUMNS
        )
        _upsert_newer_rows(self, latest, EDIT_RECENCY_COLUMNS, properties)


def apply_catalog_edits(movies: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the rows a `CatalogTable` would hold after merging the edits, for a single write."""
    return get_latest_rows(
        _with_null_edit_columns(movies).union(_filter_valid_edits(edits)),
        ["movie_id"],
        EDIT_RECENCY_COLUMNS,
    )


def _with_null_edit_columns(movies: DataFrame) -> DataFrame:
    null_edit_columns = ["bigint(NULL) AS edit_id", "timestamp(NULL) AS edited_at"]
    return movies.selectExpr("movie_id", "title", "genres", *null_edit_columns)


def _filter_valid_edits(edits: DataFrame) -> DataFrame:
    valid_edits = edits.where("movie_id IS NOT NULL")
    return valid_edits.select("movie_id", "title", "genres", "edit_id", "edited_at")


def _upsert_newer_rows(
    table: KeyedTable,
    updates: DataFrame,
    recency_columns: Sequence[str],
    properties: dict[str, Any],
) -> None:
    if not table.exists():
        table.replace(updates, **properties)
        return
    with cached(updates) as batch:
        existing = table.read_buckets_of(batch.rows)
        table.upsert(
            filter_newer_rows(batch, existing, table.keys, recency_columns),
            **properties
        )
