"""Approximate queries for very large rating logs."""

from pyspark.sql import DataFrame, SparkSession

from ratefold.operators import sampling, sketches, splits
from ratefold.sources.tables import Tables

HEAVY_HITTER_SHARE = 1 / 500


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user, movie and user-movie pair counts, and the resulting sparsity."""
    return sketches.estimate_dataset_profile(Tables(spark, data_dir).ratings)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the ratings and of the per-user and per-movie counts and means."""
    return sketches.estimate_rating_quantiles(Tables(spark, data_dir).ratings)


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per year and overall."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_genre_audience(tables.ratings, tables.movies)


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter movies and users in the log, with estimated row counts."""
    id_columns = {"movie": "movie_id", "user": "user_id"}
    return sketches.find_frequent_ids(
        Tables(spark, data_dir).ratings, id_columns, HEAVY_HITTER_SHARE
    )


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a seeded sample of about 10% of the rows per rating value, stable as the log grows."""
    is_sampled = sampling.stable_sample_flag(splits.HOLDOUT_SHARE, splits.HOLDOUT_SEED)
    return Tables(spark, data_dir).ratings.select(
        "rating_id", is_sampled.alias("drawn")
    )
