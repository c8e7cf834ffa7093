import pytest

from ratefold.llm.training import bounded_sample, get_labelled_texts
from ratefold.operators.lookup import BROADCAST_SETTING
from ratefold.sources.tables import create_small_df
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.llm import made_up


@pytest.fixture
def small_broadcasts(spark):
    limits = {BROADCAST_SETTING: "10000", "spark.sql.autoBroadcastJoinThreshold": "1"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    yield
    for name in limits:
        spark.conf.unset(name)


def test_downsamples_labels_over_broadcast_limit_to_avoid_shuffle(
    spark, small_broadcasts
):
    docs_df = spark.range(5_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 AS odd")

    def has_shuffle(df) -> bool:
        return any(
            "Exchange hashpartitioning" in line for line in get_physical_plan(df)
        )

    sampled_df = get_labelled_texts(docs_df, labels_df, "odd", max_labels=200)
    assert has_shuffle(
        get_labelled_texts(docs_df, labels_df, "odd")
    ) and not has_shuffle(sampled_df)
    rows = collect_sorted_tuples(sampled_df)
    assert 150 < len(rows) < 250 and all(int(text) % 2 == label for text, label in rows)
    assert (
        collect_sorted_tuples(
            get_labelled_texts(docs_df, labels_df.repartition(3), "odd", max_labels=200)
        )
        == rows
    )


def test_ignores_null_labels_and_averages_labels_per_document(spark):
    docs_df = made_up.documents(spark, [(1, "a"), (2, None), (3, "c"), (None, "d")])
    rows = [(1, 0), (1, 1), (2, 1), (3, None), (None, 1), (4, 1)]
    labels_df = create_small_df(spark, rows, "doc_id bigint, toxic int")
    assert collect_sorted_tuples(get_labelled_texts(docs_df, labels_df, "toxic")) == [
        (None, 1.0),
        ("a", 0.5),
    ]


@pytest.mark.parametrize(
    "max_rows, max_bytes, n_drawn", [(7, 999, 7), (99, 20, 5), (99, 999, 30)]
)
def test_sample_is_distinct_and_respects_row_and_byte_limits(
    spark, max_rows, max_bytes, n_drawn
):
    examples_df = spark.range(300).selectExpr(
        "string(1000 + id % 30) AS text", "1D AS label"
    )
    texts = [
        row.text
        for row in bounded_sample(examples_df, max_rows, max_bytes).rows.collect()
    ]
    assert len(texts) == len(set(texts)) == n_drawn
