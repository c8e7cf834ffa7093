"""Per-genre statistics. A rating counts toward every genre of its movie.

Ratings are aggregated by distinct genre string before the strings are split and exploded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.functions.catalog import (
    CONTRASTING_GENRES,
    NO_GENRE,
    parse_genres,
    parse_named_genres,
)
from ratefold.functions.statistics import comparison_key
from ratefold.operators.features import genre_labels
from ratefold.operators.lookup import lookup
from ratefold.operators.materialize import checkpoint
from ratefold.operators.profile import roll_up_totals
from ratefold.operators.ranking import with_rank_by_value

# Length of the genre name prefix used as the join key before the full name is compared.
MATCH_PREFIX_LENGTH = 24


def vocabulary(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rated movies and distinct genre combinations for each genre."""
    combinations = (
        movies.join(movie_totals, "movie_id", "left_semi").groupBy("genres").count()
    )
    return (
        combinations.withColumn("genre", F.explode(parse_genres()))
        .groupBy("genre")
        .agg(F.expr("sum(count) AS n_movies"), F.expr("count(*) AS n_combinations"))
    )


def genre_means(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count and mean per genre under two matching rules.

    `n_rating` and `mean_rating` use substring matching, so 'Horror' includes 'Folk-Horror'.
    `n_token` and `mean_token` require an exact token match.
    """
    combinations = checkpoint(
        roll_up_totals(movie_totals.join(movies, "movie_id"), "genres")
    ).rows
    tokens = combinations.withColumn("piece", F.explode(parse_genres()))
    contained_names = checkpoint(
        _find_contained_names(tokens.select("piece").distinct())
    )
    matches = (
        lookup(tokens, contained_names, "piece")
        .withColumn("genre", F.explode("names"))
        .groupBy("genres", "n", "total", "genre")
        .agg(F.expr("bool_or(piece = genre) AS whole"))
    )
    return matches.groupBy("genre").agg(
        F.expr("sum(n) AS n_rating"),
        F.expr("sum(total) / sum(n) AS mean_rating"),
        F.expr("sum(n) FILTER (WHERE whole) AS n_token"),
        F.expr(
            "sum(total) FILTER (WHERE whole) / sum(n) FILTER (WHERE whole) AS mean_token"
        ),
    )


def rank_genres(means: DataFrame) -> DataFrame:
    """Rank the output of `genre_means` by mean rating (1 is lowest), excluding `NO_GENRE`."""
    genres = checkpoint(
        means.where(F.col("genre") != NO_GENRE).select("genre", "mean_rating")
    )
    return with_rank_by_value(genres, "mean_rating", "genre")


def yearly_stats(movie_year_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the count, mean and share of the year's ratings per genre and rating year."""
    joined = movie_year_totals.where("rating_year IS NOT NULL").join(
        movies, "movie_id", "left"
    )
    combinations = checkpoint(roll_up_totals(joined, "genres", "rating_year")).rows
    year_counts = checkpoint(
        combinations.groupBy("rating_year").agg(F.expr("sum(n) AS n_of_year"))
    )
    exploded = combinations.withColumn("genre", F.explode(parse_named_genres()))
    return lookup(
        roll_up_totals(exploded, "genre", "rating_year"), year_counts, "rating_year"
    ).selectExpr(
        "genre",
        "rating_year",
        "n AS n_rating",
        "total / n AS mean_rating",
        "n / n_of_year AS share_of_year",
    )


def facet_means(
    movie_totals: DataFrame,
    movies: DataFrame,
    genre_names: Sequence[str] = CONTRASTING_GENRES,
) -> DataFrame:
    """Return the distinct movie means for each presence/absence combination of `genre_names`."""
    labels = genre_labels(movies, genre_names)
    facet_columns = labels.drop("movie_id").columns
    return (
        movie_totals.join(labels, "movie_id", "left")
        .groupBy(*facet_columns, comparison_key("total / n"))
        .agg(F.expr("min(total / n) AS average_rating"))
        .select(*facet_columns, "average_rating")
    )


def _find_contained_names(tokens: DataFrame) -> DataFrame:
    """Map each distinct token (`piece`) to the tokens it contains (`names`), including itself.

    Exploding each token into its short substrings turns the containment check into an equi-join,
    which avoids a cross join.
    """
    prefixes = tokens.selectExpr(
        "piece AS name", f"left(piece, {MATCH_PREFIX_LENGTH}) AS fragment"
    )
    substrings = tokens.selectExpr(
        "piece",
        f"""explode(array_distinct(flatten(transform(
            sequence(1, length(piece)),
            start -> transform(sequence(1, {MATCH_PREFIX_LENGTH}), size -> substr(piece, start, size))
        )))) AS fragment""",
    )
    return (
        substrings.join(prefixes, "fragment")
        .where("contains(piece, name)")
        .groupBy("piece")
        .agg(F.collect_list("name").alias("names"))
    )
