import pytest
from pyspark.sql import functions as F

from ratefold.operators import lookup as lookups
from ratefold.operators.lookup import lookup
from ratefold.operators.materialize import cached, checkpoint, measure, stage
from ratefold.sources.tables import create_small_df
from tests.compare import collect_sorted_tuples

KEYS = [7] * 400 + [None] * 200 + [0, 0, 1, 2, 99]
VALUES = {7: "hot", None: "null", 0: "zero", 1: "one", 50: "unused"}


@pytest.fixture
def rows(spark):
    return create_small_df(spark, enumerate(KEYS), "id bigint, key bigint")


@pytest.fixture
def table(spark):
    return measure(create_small_df(spark, VALUES.items(), "key bigint, value string"))


def test_broadcasts_only_tables_within_size_threshold(spark, rows, table):
    assert lookups.fits_broadcast(table)
    spark.conf.set(lookups.BROADCAST_SETTING, table.n_bytes - 1)
    try:
        assert not lookups.fits_broadcast(table)
    finally:
        spark.conf.unset(lookups.BROADCAST_SETTING)


@pytest.mark.parametrize("keep", [measure, checkpoint, stage])
def test_size_estimate_includes_strings_and_nested_types(spark, keep):
    df = spark.range(10).selectExpr(
        "repeat('é', 500) AS text",
        "array_repeat(1D, 100) AS numbers",
        "array(named_struct('names', array(repeat('x', 300)))) AS nested",
        "map(id, repeat('y', 200)) AS mapped",
    )
    measured = keep(df, longest=F.max(F.length("text")))
    assert (measured.n_rows, measured.rows.count(), measured.metrics) == (
        10,
        10,
        {"longest": 500},
    )
    assert 23_000 < measured.n_bytes < 26_000


def test_cached_unpersists_on_exit(rows):
    with cached(rows) as cached_table:
        assert cached_table.n_rows == len(KEYS) and rows.is_cached
    assert not rows.is_cached
