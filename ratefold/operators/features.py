"""Enrich ratings with movie catalog attributes and time features.

Titles and genre strings are parsed once per movie before the join, rather than once per rating.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.functions.catalog import (
    CONTRASTING_GENRES,
    genre_presence_columns,
    release_year,
)
from ratefold.functions.dates import extract_date_parts, movie_age
from ratefold.operators.lookup import lookup, lookup_unskewed
from ratefold.operators.materialize import Measured, checkpoint, measure


def rated(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null rating, which are excluded from all means and models."""
    return ratings.where("rating IS NOT NULL")


def enrich(ratings: DataFrame, movies: DataFrame, how: str = "left") -> DataFrame:
    """Join `movies` to the ratings. By default, unmatched ratings are kept with null columns."""
    return lookup(ratings, measure(movies), "movie_id", how)


def enrich_small(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Like `enrich` for a small input, pre-filtering the catalog to avoid shuffling all of it."""
    checkpointed = checkpoint(df)
    movie_ids = checkpointed.view(checkpointed.rows.select("movie_id").distinct())
    matched_movies = lookup_unskewed(movies, movie_ids, "movie_id", "left_semi")
    return checkpointed.rows.join(matched_movies, "movie_id", "left")


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add `release_year`, parsed from the end of the title."""
    return movies.withColumn("release_year", release_year())


def get_movie_levels(movies: DataFrame) -> Measured:
    """Checkpoint the movie features used by the models: genre string and release year."""
    return checkpoint(
        with_release_year(movies).select("movie_id", "genres", "release_year")
    )


def with_movie_levels(
    df: DataFrame, movie_levels: Measured, movie_counts: DataFrame | None = None
) -> DataFrame:
    """Join `movie_levels` and add the movie's age as of each row's `rating_year`."""
    joined = lookup(df, movie_levels, "movie_id", key_counts=movie_counts)
    return joined.withColumn("years_difference", movie_age())


def with_time_features(
    ratings: DataFrame, movie_levels: Measured, movie_counts: DataFrame | None = None
) -> DataFrame:
    """Add the rating year and month, the `movie_levels` columns and the movie's age when rated."""
    return with_movie_levels(
        ratings.withColumns(extract_date_parts()), movie_levels, movie_counts
    )


def filter_by_genre(ratings: DataFrame, movies: DataFrame, pattern: str) -> DataFrame:
    """Return ratings of movies whose genre string contains a match for the regex `pattern`."""
    matched_movies = movies.where(F.col("genres").rlike(pattern)).select(
        "movie_id", "genres"
    )
    return enrich(ratings, matched_movies, "inner")


def genre_labels(
    movies: DataFrame, genre_names: Sequence[str] = CONTRASTING_GENRES
) -> DataFrame:
    """Return an 'X' or 'No X' label per movie for each genre in `genre_names`."""
    labels = genre_presence_columns(genre_names)
    return movies.withColumns(labels).select("movie_id", *labels)
