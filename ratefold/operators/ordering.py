"""Order-dependent operations that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratefold.operators.lookup import lookup
from ratefold.operators.materialize import checkpoint, stage
from ratefold.session import clamp_task_count

# Sorting or generating more rows than this is split across tasks.
ROWS_PER_TASK = 250_000

SortKeys = Sequence[Column | str]


def get_top_k_rows(
    df: DataFrame, k: int, order_by: SortKeys, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    Spark limits each group to `k` rows in every map task, so skewed groups shuffle little data.
    """
    if not by:
        return with_rank(df.orderBy(*order_by).limit(k), order_by, n_rows=k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the highest `version_columns` for each key. Nulls sort lowest.

    Uses an aggregate instead of a window so that rows are deduplicated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    sort_columns = [
        *version_columns,
        *(name for name in value_columns if name not in version_columns),
    ]
    aggregated = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_columns)).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(
        *keys, *(f"_latest.{name}" for name in value_columns), *aggregates
    )


def with_rank(df: DataFrame, order_by: SortKeys, *, n_rows: int) -> DataFrame:
    """Add a global 1-based `rank`. `n_rows` is an upper bound on the input row count."""
    ranked = with_running_total(df, "rank", F.lit(1), order_by, n_rows=n_rows)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def with_running_total(
    df: DataFrame,
    output_column: str,
    weight: Column,
    order_by: SortKeys,
    by: Sequence[str] = (),
    *,
    n_rows: int,
) -> DataFrame:
    """Add the cumulative sum of `weight` within each group, including the current row.

    `n_rows` is an upper bound on the input row count. Input too large for one task is
    range-partitioned; each partition is summed independently, then offset by the totals of the
    preceding partitions.
    """
    n_partitions = clamp_task_count(df.sparkSession, n_rows / ROWS_PER_TASK)
    partitioned = df.repartitionByRange(n_partitions, *by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    local_sum = F.sum(weight).over(_cumulative_window([*by, "_range"], order_by))
    if n_partitions == 1:
        return partitioned.withColumn(output_column, local_sum).drop("_range")

    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = stage(partitioned).rows
    totals = partitioned.groupBy(*by, "_range").agg(F.sum(weight).alias("_total"))
    preceding_sum = F.sum("_total").over(_cumulative_window(by, ["_range"])) - F.col(
        "_total"
    )
    offsets = checkpoint(
        totals.select(*by, "_range", preceding_sum.alias("_shift")).where("_shift != 0")
    )
    joined = lookup(partitioned, offsets, [*by, "_range"])
    return joined.withColumn(
        output_column, local_sum + F.coalesce("_shift", F.lit(0))
    ).drop("_range", "_shift")


def repeat_rows(
    df: DataFrame, output_column: str, first: Column, last: Column
) -> DataFrame:
    """Repeat each row per integer in [`first`, `last`], splitting long ranges across tasks."""
    chunk_starts = F.explode(F.sequence(first, last, F.lit(ROWS_PER_TASK)))
    chunks = df.where(first <= last).withColumn("_start", chunk_starts)
    # Fix the partition count: chunks are tiny before exploding, so AQE would coalesce them.
    repartitioned = chunks.repartition(
        clamp_task_count(df.sparkSession), *chunks.columns
    )
    numbers = F.sequence("_start", F.least(F.col("_start") + (ROWS_PER_TASK - 1), last))
    return repartitioned.withColumn(output_column, F.explode(numbers)).drop("_start")


def _cumulative_window(by: Sequence[str], order_by: SortKeys) -> WindowSpec:
    window = Window.partitionBy(*by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
