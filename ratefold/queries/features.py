"""Queries that add derived feature columns to ratings and movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.functions import catalog, dates
from ratefold.operators import features, profile
from ratefold.sources.tables import Tables

GENRE_PATTERN = "Horror"


def examples(tables: Tables) -> DataFrame:
    """Return each rating with all the factor columns used by the models."""
    return features.with_time_features(
        tables.ratings, features.get_movie_levels(tables.movies)
    )


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie's title and genres to each rating; both are null for unknown movies."""
    tables = Tables(spark, data_dir)
    return features.enrich(tables.ratings, tables.movies)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with its year and month, the movie's release year and age when rated."""
    return examples(Tables(spark, data_dir)).select(
        *("rating_id", "user_id", "movie_id", "rating", "genres"),
        *("rating_year", "rating_month", "release_year", "years_difference"),
    )


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's release year and list of genres."""
    return Tables(spark, data_dir).movies.select(
        "movie_id",
        catalog.release_year().alias("release_year"),
        catalog.genre_list().alias("genre_list"),
    )


def filter_by_genre(
    spark: SparkSession, data_dir: str, pattern: str = GENRE_PATTERN
) -> DataFrame:
    """Return the ratings of movies whose genre string matches a regular expression."""
    tables = Tables(spark, data_dir)
    return features.filter_by_genre(tables.ratings.drop("ts"), tables.movies, pattern)


def genre_presence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating by whether its movie has each of two contrasting genres."""
    tables = Tables(spark, data_dir)
    ratings = tables.ratings.select("rating_id", "movie_id")
    return features.enrich(ratings, features.genre_labels(tables.movies)).drop(
        "movie_id"
    )


def attach_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie's rating count and mean to each rating."""
    return profile.with_movie_stats(
        Tables(spark, data_dir).ratings.drop("user_id", "ts")
    )


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (user, movie, rating) triples without nulls, the usual input of other recommenders."""
    return (
        Tables(spark, data_dir).ratings.select("user_id", "movie_id", "rating").dropna()
    )


def centred_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the global mean and its deviation from that mean."""
    ratings = Tables(spark, data_dir).ratings
    mu = ratings.agg(F.avg("rating")).scalar().alias("mu")
    return ratings.select("rating_id", "rating", mu).selectExpr(
        "*", "rating - mu AS deviation"
    )


def rating_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of each rating as a TIMESTAMP_NTZ in UTC."""
    rated_at = F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, ts)"
    )
    return Tables(spark, data_dir).ratings.select(
        "rating_id", rated_at.alias("rated_at")
    )


def rating_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC year and month of each rating."""
    date_parts = dates.extract_date_parts()
    return (
        Tables(spark, data_dir)
        .ratings.withColumns(date_parts)
        .select("rating_id", *date_parts)
    )


def age_when_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie's age in calendar years at the time of each rating."""
    return examples(Tables(spark, data_dir)).select("rating_id", "years_difference")


def ratings_since_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings made in or after the movie's release year, excluding unknown years."""
    valid_ratings = profile.filter_valid_age(examples(Tables(spark, data_dir)))
    return valid_ratings.select("rating_id", "movie_id", "rating", "years_difference")


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title with the release year parsed from it, for auditing the catalogue."""
    return features.with_release_year(Tables(spark, data_dir).movies).drop("genres")


def genre_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each genre string into its raw tokens with their 1-based positions."""
    tokens = F.posexplode(catalog.genre_list()).alias("index", "piece")
    exploded = Tables(spark, data_dir).movies.select("movie_id", tokens)
    return exploded.selectExpr("movie_id", "index + 1 AS position", "piece")


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between movies and their distinct named genres."""
    genre = F.explode(catalog.parse_named_genres()).alias("genre")
    return Tables(spark, data_dir).movies.select("movie_id", genre)


def genre_matches(
    spark: SparkSession, data_dir: str, genre: str = GENRE_PATTERN
) -> DataFrame:
    """Flag whether `genre` matches each movie's genre string as a regex and as an exact token."""
    return Tables(spark, data_dir).movies.select(
        "movie_id",
        F.col("genres").rlike(genre).alias("as_pattern"),
        F.array_contains(catalog.genre_list(), genre).alias("as_piece"),
    )


def movie_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each movie by whether it has each of two contrasting genres."""
    return features.genre_labels(Tables(spark, data_dir).movies)
