"""Validate and parse the raw exports, then split off the hold-out set and store the splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.operators import splits
from ratefold.operators.features import with_release_year, with_time_features
from ratefold.operators.lookup import count_by_key, lookup
from ratefold.operators.materialize import checkpoint, measure
from ratefold.operators.sampling import with_hash_buckets
from ratefold.operators.splits import HOLDOUT_SEED, VALIDATION_SEED, Split
from ratefold.plans.outputs import Outputs
from ratefold.sources import delimited
from ratefold.sources.delimited import MOVIE_LAYOUT, RATING_LAYOUT
from ratefold.sources.tables import create_small_df


def prepare_dev_and_holdout(
    ratings_path: str, movies_path: str, outputs: Outputs
) -> tuple[DataFrame, DataFrame]:
    """Write and return `ratings`, partitioned into dev and hold-out, and `movies`."""
    spark = outputs.spark
    movies = outputs.write("movies", lambda: delimited.read_movies(spark, movies_path))

    def split_ratings() -> DataFrame:
        parsed = delimited.read_ratings(spark, ratings_path)
        ratings = with_hash_buckets(parsed, HOLDOUT_SEED)
        labelled = splits.holdout_split(ratings)
        movie_counts = count_by_key(ratings.rows, "movie_id")
        enriched = lookup(
            labelled, measure(movies), "movie_id", key_counts=movie_counts
        )
        return enriched.select(*parsed.columns, "title", "genres", "split")

    return outputs.write("ratings", split_ratings, ["split"]), movies


def store_splits(ratings: DataFrame, movies: DataFrame, outputs: Outputs) -> DataFrame:
    """Write all ratings with their features as `splits`: train, validation, dropped and holdout."""
    bucketed = with_hash_buckets(ratings, HOLDOUT_SEED, VALIDATION_SEED)
    holdout_split = Split.for_holdout(bucketed)
    holdout = holdout_split.testable().withColumn("split", F.lit("holdout"))
    labelled = splits.validation_split(holdout_split.rest_and_cold()).unionByName(
        holdout
    )
    enriched = with_time_features(
        labelled.select(*ratings.columns, "split"),
        checkpoint(with_release_year(movies)),
        count_by_key(bucketed.rows, "movie_id"),
    )
    return outputs.write("splits", lambda: enriched, ["split"])


def summarize_splits(splits_df: DataFrame) -> DataFrame:
    """Return the row, distinct user, distinct movie and title counts and mean rating per split.

    A null user or movie id counts as one distinct value.
    """
    grouping_sets = [["split", "user_id"], ["split", "movie_id"]]
    stats_by_id = splits_df.groupingSets(
        grouping_sets, "split", "user_id", "movie_id"
    ).agg(
        F.expr("grouping(movie_id) = 0 AS is_movie"),
        F.expr("count(*) AS n"),
        F.expr("count(title) AS n_titled"),
        F.expr("count(rating) AS n_rated"),
        F.expr("sum(rating) AS total"),
    )
    return stats_by_id.groupBy("split").agg(
        F.expr("sum(n) FILTER (WHERE is_movie) AS n_rows"),
        F.expr("count_if(NOT is_movie) AS n_users"),
        F.expr("count_if(is_movie) AS n_movies"),
        F.expr("sum(n_titled) FILTER (WHERE is_movie) AS n_titled"),
        F.expr("try_divide(sum(total), sum(n_rated)) AS mean_rating"),
    )


def validate_lines(ratings_path: str, movies_path: str, outputs: Outputs) -> DataFrame:
    """Write the invalid lines of both files to `quarantine`, and count all lines by status."""
    spark = outputs.spark
    lines_by_source = {
        "ratings": delimited.read_lines(spark, ratings_path),
        "movies": delimited.read_lines(spark, movies_path),
    }
    quarantine = outputs.write(
        "quarantine", lambda: find_invalid_lines(**lines_by_source)
    )
    invalid_counts = count_by_key(quarantine, "source", "status").collect()
    # Derive the valid counts by subtraction to avoid parsing every line a second time.
    valid_counts = [
        (
            source,
            "ok",
            lines.count()
            - sum(row.n for row in invalid_counts if row.source == source),
        )
        for source, lines in lines_by_source.items()
    ]
    schema = "source string, status string, n bigint"
    return create_small_df(spark, [*invalid_counts, *valid_counts], schema).where(
        "n > 0"
    )


def find_invalid_lines(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each invalid raw `line` with its `source` and its first failed check as `status`."""
    movie_fields = delimited.parse_lines(movies, MOVIE_LAYOUT)
    movie_counts = checkpoint(
        count_by_key(movie_fields.where("movie_id IS NOT NULL"), "movie_id")
    )
    rating_checks = {
        "field_count": F.col("n_fields") != len(RATING_LAYOUT),
        **{f"bad_{field}": F.isnull(field) for field in RATING_LAYOUT},
        "unknown_movie": F.isnull("n"),
    }
    movie_checks = {
        "field_count": F.col("n_fields") != len(MOVIE_LAYOUT),
        "bad_movie_id": F.isnull("movie_id"),
        "repeated_movie_id": F.col("n") > 1,
    }

    def filter_invalid(
        source: str, fields: DataFrame, checks: dict[str, Column]
    ) -> DataFrame:
        status = F.coalesce(
            *(F.when(is_invalid, name) for name, is_invalid in checks.items())
        )
        checked = lookup(fields, movie_counts, "movie_id").select(
            F.lit(source).alias("source"), status.alias("status"), "line"
        )
        return checked.where("status IS NOT NULL")

    rating_fields = delimited.parse_lines(ratings, RATING_LAYOUT)
    return filter_invalid("ratings", rating_fields, rating_checks).union(
        filter_invalid("movies", movie_fields, movie_checks)
    )
