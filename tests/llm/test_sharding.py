import itertools
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratefold.llm import sharding
from ratefold.llm.sharding import assign_shards, read_shard, write_shards
from ratefold.sources.stored import StoredTable
from tests.llm import made_up

COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(autouse=True)
def many_partitions_and_batches(spark):
    spark.conf.set(COALESCE_SETTING, "false")
    spark.conf.set(BATCH_SIZE_SETTING, "7")
    yield
    spark.conf.unset(COALESCE_SETTING)
    spark.conf.unset(BATCH_SIZE_SETTING)


def expected_shard_positions(
    sizes: list[int], n_shards: int
) -> list[tuple[int, int, int]]:
    """Compute each row's (offset, shard, slot) from a single running total of sizes."""
    shard_counts, positions = Counter(), []
    for size, end in zip(sizes, itertools.accumulate(sizes), strict=True):
        shard = min(n_shards - 1, (2 * end - size) * n_shards // (2 * sum(sizes) or 1))
        positions.append((end - size, shard, shard_counts[shard]))
        shard_counts[shard] += 1
    return positions


def collect_in_shard_order(sharded_df) -> list:
    return sharded_df.orderBy("shard", "slot").collect()


def test_assignment_of_null_ids_ties_and_duplicates_is_independent_of_partitioning(
    spark,
):
    rows = [
        (None, "a"),
        (None, "bb"),
        (1, "c"),
        (1, "dd"),
        (1, None),
        *[(2, "copy")] * 40,
    ]
    docs_df = made_up.documents(spark, rows).withColumn("tags", F.expr("map('a', 1)"))
    actual, repartitioned_rows = (
        collect_in_shard_order(assign_shards(docs_df.repartition(n), 5)) for n in (1, 6)
    )
    assert actual == repartitioned_rows and Counter(
        row[:2] for row in actual
    ) == Counter(rows)
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row[-3:] for row in actual] == expected_shard_positions(
        [row.size for row in actual], 5
    )


def test_duplicate_rows_do_not_skew_partitions(spark):
    duplicates_df = spark.range(0, 4_000, 1, 8).selectExpr(
        "7L AS doc_id", "'copy' AS text"
    )
    prefix_sums_df = sharding._partition_prefix_sums(
        duplicates_df, ["doc_id"], sharding.record_size()
    )
    assert max(Counter(row.part for row in prefix_sums_df.collect()).values()) <= 1_000


def test_oversized_document_is_not_split_and_leaves_empty_shards(spark):
    actual = collect_in_shard_order(
        assign_shards(made_up.make_documents_df(spark, ["a", "é" * 2_000_000, "b"]), 9)
    )
    assert [(row.size, row.shard, row.slot) for row in actual] == [
        (17, 0, 0),
        (4_000_016, 4, 0),
        (17, 8, 0),
    ]


def test_supports_custom_sort_order_and_size_column(spark):
    sizes = [10**17, None, 3 * 10**17, -5, 10**17, 0]
    df = spark.createDataFrame(
        list(enumerate(sizes[::-1])), "number int, weight bigint"
    )
    actual = collect_in_shard_order(
        assign_shards(df, 100_000, [-F.col("number")], F.col("weight"))
    )
    assert [row.weight for row in actual] == sizes
    assert [row[-3:] for row in actual] == expected_shard_positions(
        [max(size or 0, 0) for size in sizes], 100_000
    )


def test_write_shards_round_trips_documents(spark, tmp_path):
    texts = [made_up.prose(n, 30) for n in range(200)]
    index = (
        write_shards(made_up.make_documents_df(spark, texts), str(tmp_path), 4)
        .sort("shard")
        .collect()
    )
    (data_dir,) = StoredTable(spark, str(tmp_path)).data_folders()
    shards = [
        spark.read.parquet(str(shard_dir)).sort("slot").collect()
        for shard_dir in sorted(Path(data_dir).glob("shard=*"))
    ]
    assert [row.text for rows in shards for row in rows] == texts
    assert index == [
        (shard, rows[0].byte_offset, len(rows), sum(row.size for row in rows))
        for shard, rows in enumerate(shards)
    ]


def test_empty_input_produces_no_shards(spark, tmp_path):
    docs_df = made_up.make_documents_df(spark, [])
    assert (
        assign_shards(docs_df, 3).collect()
        == write_shards(docs_df, str(tmp_path), 3).collect()
        == []
    )
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(docs_df, 0)


def test_read_shard_resumes_from_slot_with_partition_pruning(spark, tmp_path, capsys):
    # The last text is more than twice the target shard size, so some shards are empty.
    texts = [*(f"text {n}" for n in range(10)), "x" * 700]
    write_shards(made_up.make_documents_df(spark, texts), str(tmp_path), 4)
    remaining_df = read_shard(spark, str(tmp_path), 0, from_slot=7)
    assert [row.text for row in remaining_df.sort("slot").collect()] == texts[7:10]
    remaining_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PartitionFilters: [isnotnull(shard" in plan
        and "GreaterThanOrEqual(slot,7)" in plan
    )
    assert read_shard(spark, str(tmp_path), 1).collect() == []
    with pytest.raises(ValueError, match="0 to 3"):
        read_shard(spark, str(tmp_path), 4)
