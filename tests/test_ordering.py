import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratefold.operators.ordering import get_latest_rows, get_top_k_rows
from ratefold.sources.tables import create_small_df
from tests.compare import get_physical_plan, collect_sorted_tuples


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_k_df = get_top_k_rows(
        spark.range(100).selectExpr("id % 2 AS parity", "id"), 2, ["id"], ["parity"]
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_physical_plan(top_k_df)
    )
    assert collect_sorted_tuples(top_k_df) == [
        (0, 0, 1),
        (0, 2, 2),
        (1, 1, 1),
        (1, 3, 2),
    ]


def test_get_latest_rows_treats_null_timestamp_as_oldest(spark):
    rows = [(1, "a", None, 9), (1, None, -5, 1), (1, "c", -5, 0), (None, "d", None, 3)]
    df = create_small_df(spark, rows, "key int, value string, ts int, id int")
    latest_df = get_latest_rows(df, ["key"], ["ts", "id"], n=F.count("*"))
    assert collect_sorted_tuples(latest_df) == [
        (None, "d", None, 3, 1),
        (1, None, -5, 1, 3),
    ]
