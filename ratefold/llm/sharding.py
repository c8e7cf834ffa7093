"""Split an ordered table into contiguous shards of nearly equal byte size.

A running total over the whole table would run in a single task. Instead, rows are range-partitioned
and each partition computes local prefix sums. The per-partition totals then give each partition's
base offset, which converts the local sums to global ones. The total byte range is divided evenly
among the shards, and each row is assigned to the shard that contains its midpoint.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm import ragged
from ratefold.llm.rows import flatten_struct
from ratefold.operators.lookup import lookup
from ratefold.operators.materialize import checkpoint, stage
from ratefold.sources.stored import StoredTable
from ratefold.sources.tables import create_small_df

# Storage overhead per record in addition to its text: an id and a length.
RECORD_OVERHEAD_BYTES = 16


def record_size(text_col: str = "text") -> Column:
    """Return the text's UTF-8 length in bytes (0 for null) plus the per-record overhead."""
    return (
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
        + RECORD_OVERHEAD_BYTES
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Assign each row to one of `n_shards` contiguous shards, in `order_by` order. Adds:

    - `size`: defaults to `record_size`. Null or negative sizes count as 0;
    - `byte_offset`: the total size of all preceding rows;
    - `shard` and `slot`: the zero-based shard id and the gapless, zero-based row index within it.

    A shard's size differs from the mean by at most the size of the largest row. Rows are never
    split, so shards can be empty if a row is larger than a shard or there are fewer rows than
    shards. To interleave sources, order by a hash of the id; to keep identical texts adjacent,
    order by a hash of the text.

    Null keys sort first. Ties are broken by a content hash and duplicate rows get consecutive
    positions, so the result does not depend on input partitioning. Empty input yields empty output.
    Existing columns with these four names are overwritten.

    Rows are shuffled once, with all their columns. To compute only the assignment, drop the text
    column and pass a precomputed `size`.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    prefix_sums = stage(
        _partition_prefix_sums(docs, order_by, record_size() if size is None else size)
    ).rows
    partition_offsets, total_bytes = _compute_partition_offsets(prefix_sums)
    offset_expr = "base_bytes + before.n_bytes"
    # Use decimal arithmetic because bytes times shards can overflow 64 bits.
    shard_expr = f"CAST(2 * ({offset_expr}) + size AS decimal(20)) * {n_shards} div {2 * max(total_bytes, 1)}"
    sharded_df = prefix_sums.join(F.broadcast(partition_offsets), "part").selectExpr(
        "row",
        "size",
        f"{offset_expr} AS byte_offset",
        f"int(least({shard_expr}, {n_shards - 1})) AS shard",
        "base_rows + before.n_rows AS rank",
    )
    shard_stats_df = sharded_df.groupBy("shard").agg(
        F.min("rank").alias("first"), F.count("*").alias("n")
    )
    shard_stats = checkpoint(shard_stats_df)
    joined_df = lookup(
        sharded_df, shard_stats, "shard", "inner", key_counts=shard_stats.rows
    )
    new_cols = ["size", "byte_offset", "shard", "rank - first AS slot"]
    return flatten_struct(joined_df.selectExpr("row", *new_cols), "row")


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Atomically write the output of `assign_shards` to `path` as Parquet, partitioned by shard.

    Returns an index with each written `shard`'s `byte_offset`, `n_rows` and `n_bytes`.
    Rows are already clustered by shard, so no further shuffle is needed, and a large shard is
    written by multiple tasks.
    """
    sharded_df = assign_shards(docs, n_shards, order_by, size).sortWithinPartitions(
        "shard", "slot"
    )
    written_df = StoredTable(docs.sparkSession, path).replace(
        sharded_df, ["shard"], n_shards=n_shards
    )
    return written_df.groupBy("shard").agg(
        F.min("byte_offset").alias("byte_offset"),
        F.count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
    )


def read_shard(
    spark: SparkSession, path: str, shard: int, from_slot: int = 0
) -> DataFrame:
    """Read one shard written by `write_shards`. To resume, pass the first unread slot as `from_slot`.

    Only that shard's partition is scanned, and Parquet skips row groups before `from_slot`. Rows
    are returned unsorted; sort by `slot` to restore their order. A shard with no rows yields an
    empty DataFrame, and an out-of-range shard id raises `ValueError`.
    """
    table = StoredTable(spark, path)
    manifest = table.manifest()
    df = table.read(manifest.version)
    if shard not in range(n_shards := manifest.properties["n_shards"]):
        raise ValueError(f"{path} has the shards 0 to {n_shards - 1}, not {shard}")
    return df.where((F.col("shard") == shard) & (F.col("slot") >= from_slot))


def _partition_prefix_sums(
    docs: DataFrame, order_by: Sequence[Column | str], size: Column
) -> DataFrame:
    """Return each `row` with its `size`, partition id (`part`) and local prefix sums (`before`)."""

    @F.arrow_udf("n_bytes bigint, n_rows bigint")
    def exclusive_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        n_bytes = n_rows = 0
        for sizes in batches:
            offsets = n_bytes + ragged.lengths_to_bounds(sizes.to_numpy())
            yield ragged.to_struct_array(
                n_bytes=offsets[:-1], n_rows=n_rows + np.arange(len(sizes))
            )
            n_bytes, n_rows = offsets[-1], n_rows + len(sizes)

    hashable_cols = (f"`{name}`" for name, dtype in docs.dtypes if "map<" not in dtype)
    # The input partition id is the final sort key, so exact duplicates spread out and avoid skew.
    sort_exprs = [*order_by, F.xxhash64(*hashable_cols), F.spark_partition_id()]
    sort_keys = [f"key_{i}" for i in range(len(sort_exprs))]
    keyed_df = docs.select(
        F.struct("*"), F.greatest(size.cast("bigint"), F.lit(0)), *sort_exprs
    )
    sorted_df = (
        keyed_df.toDF("row", "size", *sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    prefix_sums_col = exclusive_prefix_sums.asNondeterministic()("size").alias("before")
    return sorted_df.select(
        "row", "size", F.spark_partition_id().alias("part"), prefix_sums_col
    )


def _compute_partition_offsets(prefix_sums: DataFrame) -> tuple[DataFrame, int]:
    """Return each partition's starting byte and row offsets, and the total size in bytes."""
    totals = (
        prefix_sums.groupBy("part")
        .agg(F.sum("size"), F.count("*"))
        .toArrow()
        .sort_by("part")
    )
    partition_ids, *aggregates = (column.to_numpy() for column in totals.columns)
    byte_offsets, row_offsets = (
        ragged.lengths_to_bounds(values).tolist() for values in aggregates
    )
    records = zip(
        partition_ids.tolist(), byte_offsets[:-1], row_offsets[:-1], strict=True
    )
    schema = "part int, base_bytes bigint, base_rows bigint"
    return create_small_df(prefix_sums.sparkSession, records, schema), byte_offsets[-1]
