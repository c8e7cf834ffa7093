"""Synthetic texts and DataFrames for tests. Contains no real content."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.sources.tables import create_small_df

SYLLABLES = "ka lo mi ru ste van zor pé ñu 語 the ing or".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "12 + 3 = 15 !!!",
    "nul\x00byte and\x1cseparators\x85and\xa0spaces of　all kinds",
    "İstanbul ẞ ΣΑΣ ǅ 👩‍👩‍👧 é 日本語のテキスト",
    "a" * 700,
    "again and " * 90,
    "line\n\nline\nline\r\n \n \nline",
]

# Column names that operators use internally, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "bucket payload bytes start n key row task root doc_hash _salt _slices".split()
)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string")


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
