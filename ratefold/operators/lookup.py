"""Many-to-one lookup joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.operators.materialize import Measured, checkpoint
from ratefold.session import heap_bytes as _heap_bytes

BROADCAST_SETTING = "spark.ratefold.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# The driver holds several copies of a table while collecting, hashing and serializing it, and
# concurrent jobs each broadcast several tables.
HEAP_BYTES_PER_BROADCAST_BYTE = 40
# Divisor applied to the broadcast limit for jobs with dozens of lookups.
LONG_JOB_DIVISOR = 10

# A key with more rows than this is hot, and is split into salt buckets of about this many rows.
ROWS_PER_SLICE = 10_000
MAX_SLICES = 100_000
# Caps the broadcast list of hot keys. A key beyond the cap has at most 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000


def lookup(
    rows: DataFrame,
    table: Measured,
    on: str | Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to the lookup `table` using null-safe key equality.

    A table that is known to be small is broadcast, so `rows` is not shuffled. Otherwise both
    sides are shuffled, and hot keys are salted to spread their rows across tasks.

    `how` is 'left', 'inner', 'left_semi' or 'left_anti'. `key_counts` holds each key and its
    approximate row count `n`; passing it avoids an extra scan to detect hot keys.
    """
    keys = _as_list(on)
    if not fits_broadcast(table):
        hot_keys = find_hot_keys(
            count_by_key(rows, *keys) if key_counts is None else key_counts, keys
        )
        if hot_keys.n_rows > 0:
            left = with_salt(rows, hot_keys, keys)
            right = replicate_per_salt(table.rows, hot_keys, keys)
            return join_null_safe(left, right, [*keys, "_salt"], how).drop("_salt")
    return lookup_unskewed(rows, table, keys, how)


def lookup_unskewed(
    rows: DataFrame, table: Measured, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `lookup`, for input that cannot be skewed, such as an aggregate by the join key."""
    right = F.broadcast(table.rows) if fits_broadcast(table) else table.rows
    return join_null_safe(rows, right, _as_list(on), how)


def lookup_each(
    rows: DataFrame, tables: Mapping[str, Measured], how: str = "left"
) -> DataFrame:
    """Perform a star join, with one lookup table per key column of `rows`."""
    joined = rows
    for key, table in tables.items():
        joined = lookup(joined, table, key, how, count_by_key(rows, key))
    return joined


def fits_broadcast(table: Measured) -> bool:
    """Return whether broadcast joins are enabled and the table is within the broadcast limit."""
    spark = table.rows.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return table.n_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(_default_broadcast_limit(spark)))
    )


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast limit for a job with dozens of lookups, unless it is set explicitly.

    Every broadcast passes through the driver and stays in its memory until garbage collected.
    """
    if spark.conf.get(BROADCAST_SETTING, None) is not None:
        yield
        return
    spark.conf.set(
        BROADCAST_SETTING, _default_broadcast_limit(spark) // LONG_JOB_DIVISOR
    )
    try:
        yield
    finally:
        spark.conf.unset(BROADCAST_SETTING)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    if len(keys) == 1 and dict(left.dtypes)[keys[0]] in ("int", "bigint"):
        # Spark hashes a single integer key several times faster than the composite key of `<=>`.
        template = "coalesce({0}, 0) = coalesce({1}, 0) AND nvl2({0}, {1} IS NOT NULL, {1} IS NULL)"
    else:
        template = "{0} <=> {1}"
    condition = " AND ".join(
        template.format(f"`{key}`", f"`{aliases[key]}`") for key in keys
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def count_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the row count `n` for each key."""
    return rows.groupBy(*keys).agg(F.expr("count(*) AS n"))


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], rows_per_slice: int | None = None
) -> Measured:
    """Return the top keys with over `rows_per_slice` rows and their salt counts (`_slices`)."""
    rows_per_slice = rows_per_slice or ROWS_PER_SLICE
    hot_keys = (
        key_counts.where(F.col("n") > rows_per_slice)
        .orderBy(F.desc("n"))
        .limit(MAX_HOT_KEYS)
    )
    n_slices = F.least(F.ceil(F.col("n") / rows_per_slice), F.lit(MAX_SLICES))
    return checkpoint(hot_keys.select(*keys, n_slices.alias("_slices")))


def with_salt(rows: DataFrame, hot_keys: Measured, keys: Sequence[str]) -> DataFrame:
    """Add a `_salt` column: a value in [0, `_slices`) for hot keys, and 0 for all others."""
    salt = F.coalesce(F.pmod(_row_hash(rows, keys), F.col("_slices")), F.lit(0))
    joined = join_null_safe(rows, F.broadcast(hot_keys.rows), keys, "left")
    return joined.withColumn("_salt", salt).drop("_slices")


def replicate_per_salt(
    table: DataFrame, hot_keys: Measured, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per `_salt` value that `with_salt` can assign to its key."""
    salts = F.expr("explode(sequence(0L, coalesce(_slices, 1) - 1))")
    joined = join_null_safe(table, F.broadcast(hot_keys.rows), keys, "left")
    return joined.withColumn("_salt", salts).drop("_slices")


def _default_broadcast_limit(spark: SparkSession) -> int:
    return min(
        DEFAULT_BROADCAST_BYTES, _heap_bytes(spark) // HEAP_BYTES_PER_BROADCAST_BYTE
    )


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _row_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a hash that spreads the rows of a key and is deterministic across task retries.

    One non-key ID column distinguishes most rows, and the input partition ID also separates exact
    duplicates in different partitions.
    """
    id_columns = [
        name for name, dtype in rows.dtypes if dtype == "bigint" and name not in keys
    ]
    return F.xxhash64(F.spark_partition_id(), *id_columns[:1])
