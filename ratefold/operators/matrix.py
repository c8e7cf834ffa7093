"""Build the long-format user-movie matrix and select rows to upsert into latest-value tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.operators.lookup import join_null_safe, lookup_unskewed
from ratefold.operators.materialize import Measured
from ratefold.operators.ordering import get_latest_rows

USER_MOVIE_KEYS = ("user_id", "movie_id")


def get_latest_ratings(ratings: DataFrame, id_column: str = "rating_id") -> DataFrame:
    """Deduplicate to the latest rating per user and movie, counting candidates in `n_versions`.

    Null timestamps sort as oldest, and ties are broken by the highest ID.
    """
    valid_ratings = ratings.dropna(subset=[*USER_MOVIE_KEYS, "rating"]).select(
        *USER_MOVIE_KEYS, id_column, "rating", "ts"
    )
    return get_latest_rows(
        valid_ratings, USER_MOVIE_KEYS, ["ts", id_column], n_versions=F.count("*")
    )


def filter_newer_rows(
    updates: Measured,
    target: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the updates that have a new key or are newer than `target` by `version_columns`.

    Both sides must have one row per key. A small set of updates is broadcast to filter the target
    without shuffling it.
    """
    version = F.struct(*version_columns)
    current_versions = filter_by_keys(target, updates, keys).select(
        *keys, version.alias("_stored")
    )
    joined = join_null_safe(updates.rows, current_versions, keys, "left")
    return joined.where(F.isnull("_stored") | (version > F.col("_stored"))).drop(
        "_stored"
    )


def filter_by_keys(
    df: DataFrame, key_table: Measured, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a uniquely keyed table whose key appears in `key_table` (a semi-join)."""
    return lookup_unskewed(
        df, key_table.view(key_table.rows.select(*keys)), keys, "left_semi"
    )
