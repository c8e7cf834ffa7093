"""Readers for headerless `::`-delimited rating and movie exports. Bad lines never fail a job."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratefold.functions import parsing
from ratefold.operators.lookup import count_by_key, lookup
from ratefold.operators.materialize import checkpoint, stage
from ratefold.operators.ordering import repeat_rows, with_running_total

Layout = Mapping[str, Callable[[Column], Column]]

LINE_SCHEMA = "line string"
RATING_LAYOUT: Layout = {
    "user_id": parsing.parse_integer,
    "movie_id": parsing.parse_integer,
    "rating": parsing.parse_decimal,
    "ts": parsing.parse_epoch_seconds,
}
MOVIE_LAYOUT: Layout = {
    "movie_id": parsing.parse_integer,
    "title": parsing.parse_text,
    "genres": parsing.parse_text,
}

# The key columns of `rating_id`, and the maximum rows per key to number in a single task.
RATING_KEY_COLUMNS = ("user_id", "movie_id", "ts")
HOT_KEY_THRESHOLD = 10_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file, folder or glob into a single `line` column."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def parse_lines(
    lines: DataFrame, layout: Layout, separator: str = parsing.SEPARATOR
) -> DataFrame:
    """Parse the leading fields of each line using `layout`, and include `line` and `n_fields`."""
    split_df = lines.select(
        "line", parsing.split_fields("line", separator).alias("fields")
    )
    fields = (
        parse(F.get("fields", position)).alias(name)
        for position, (name, parse) in enumerate(layout.items())
    )
    return split_df.select("line", F.size("fields").alias("n_fields"), *fields)


def read_delimited(
    spark: SparkSession, path: str, layout: Layout, separator: str = parsing.SEPARATOR
) -> DataFrame:
    """Read one typed row per line. Missing fields are null and extra fields are ignored."""
    return parse_lines(read_lines(spark, path), layout, separator).select(*layout)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read movies with a valid id, deduplicated by keeping each id's first line in byte order."""
    parsed = parse_lines(read_lines(spark, path), MOVIE_LAYOUT).where(
        "movie_id IS NOT NULL"
    )
    deduplicated = parsed.groupBy("movie_id").agg(F.min("line").alias("line"))
    return parse_lines(deduplicated, MOVIE_LAYOUT).select(*MOVIE_LAYOUT)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read one rating per line and assign a `rating_id` that is independent of line order."""
    return with_rating_id(stage(read_delimited(spark, path, RATING_LAYOUT)).rows)


def with_rating_id(ratings: DataFrame) -> DataFrame:
    """Add a 'user-movie-ts' `rating_id`, suffixing duplicates '-2', '-3' by ascending rating."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit("NA"))
        for name in RATING_KEY_COLUMNS
    ]
    suffix = F.when(F.col("occurrence") > 1, F.col("occurrence").cast("string"))
    rating_id = F.concat_ws("-", *parts, suffix).alias("rating_id")
    return _with_occurrence_number(ratings.select(*RATING_LAYOUT)).select(
        rating_id, *RATING_LAYOUT
    )


def _with_occurrence_number(ratings: DataFrame) -> DataFrame:
    """Add an `occurrence` column that numbers the rows within each rating key.

    Most keys have very few rows and are numbered with a window function. Empty lines, malformed
    lines and bulk duplicates create hot keys. To avoid skew, their rows are counted per rating
    value and then expanded back into numbered rows.
    """
    order = [F.asc_nulls_last("rating")]
    row_number = F.row_number().over(
        Window.partitionBy(*RATING_KEY_COLUMNS).orderBy(*order)
    )
    hot_counts = count_by_key(ratings, *RATING_KEY_COLUMNS).where(
        F.col("n") > HOT_KEY_THRESHOLD
    )
    hot_keys = checkpoint(hot_counts)
    if hot_keys.n_rows == 0:
        return ratings.withColumn("occurrence", row_number)

    regular_df = lookup(
        ratings, hot_keys, RATING_KEY_COLUMNS, "left_anti", hot_keys.rows
    )
    skewed_df = lookup(
        ratings, hot_keys, RATING_KEY_COLUMNS, "left_semi", hot_keys.rows
    )
    value_counts = checkpoint(count_by_key(skewed_df, *RATING_KEY_COLUMNS, "rating"))
    running_totals = with_running_total(
        value_counts.rows,
        "last",
        F.col("n"),
        order,
        RATING_KEY_COLUMNS,
        n_rows=value_counts.n_rows,
    )
    numbered = repeat_rows(
        running_totals, "occurrence", F.expr("last - n + 1"), F.col("last")
    )
    return regular_df.withColumn("occurrence", row_number).unionByName(
        numbered.drop("n", "last")
    )
