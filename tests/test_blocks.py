"""Test that block-partitioned rows are not reshuffled, regardless of the joined table's width."""

import pytest
from ratefold.models.fitting import fit
from ratefold.operators.blocks import BLOCK_COLUMN, BlockedRows
from ratefold.operators.features import get_movie_levels
from ratefold.operators.materialize import stage
from tests.compare import collect_sorted_tuples
from tests.plain_model import to_pandas
from tests.traffic import (
    N_RATINGS,
    make_dense_ratings,
    measure_shuffle_bytes_per_rating,
)


def test_join_on_partition_key_shuffles_lookup_table_once(spark):
    df = make_dense_ratings(spark).selectExpr("rating_id AS user_id")
    effects_sql = ", ".join(f"xxhash64(user_id, {i}) / 1e19" for i in range(11))
    lookup_table = stage(df.selectExpr("user_id", f"array({effects_sql}) AS effects"))
    with BlockedRows(df, "user_id", lookup_table.n_rows) as blocks:

        def run_join():
            joined_df = blocks.lookup(blocks.rows, lookup_table, "user_id")
            assert joined_df.where("effects IS NOT NULL").count() == lookup_table.n_rows

        assert measure_shuffle_bytes_per_rating(spark, run_join) < 140


def test_replicating_lookup_table_shuffles_little_more_than_join_keys(spark):
    df = make_dense_ratings(spark).selectExpr(
        "user_id", "pmod(xxhash64(rating_id), 20000) AS key"
    )
    text_sql = "sha2(string(pmod(xxhash64(id), 300)), 256) AS text"
    lookup_table = stage(spark.range(20_000).selectExpr("id AS key", text_sql))
    with BlockedRows(df, "user_id", N_RATINGS) as blocks:
        n_replicas = blocks.rows.select("key", BLOCK_COLUMN).distinct().count()

        def run_join():
            joined_df = blocks.lookup(blocks.rows, lookup_table, "key")
            assert joined_df.where("text IS NOT NULL").count() == N_RATINGS

        bytes_per_replica = (
            measure_shuffle_bytes_per_rating(spark, run_join) * N_RATINGS / n_replicas
        )
        assert bytes_per_replica < 25 + 60 * lookup_table.n_rows / n_replicas
