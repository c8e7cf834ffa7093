"""The exploratory analysis job: builds the tables for the dev set's charts and statistics."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.functions.catalog import NO_GENRE
from ratefold.operators import genres, profile
from ratefold.operators.distributions import density, marginal_histograms
from ratefold.operators.profile import level_stats, roll_up_totals, totals_by
from ratefold.operators.smoothing import rating_trend
from ratefold.plans.outputs import Outputs

RATING_COLUMNS = ("rating_id", "user_id", "movie_id", "rating", "ts")


def explore(
    dev: DataFrame, movies: DataFrame, outputs: Outputs
) -> dict[str, DataFrame]:
    """Write the exploration tables and return them by name.

    The ratings are pre-aggregated into a few tables of totals, and nearly everything else is
    derived from those. Tables in the same `write_all` batch are independent of each other.
    """
    dev = dev.select(*RATING_COLUMNS)
    tables = outputs.write_all(
        {
            "movie_year_totals": lambda: totals_by(dev, "movie_id", "rating_year"),
            "user_totals": lambda: totals_by(dev, "user_id"),
            "rating_by_month": lambda: level_stats(
                totals_by(dev, "rating_month"), "rating_month"
            ),
            "sizes": lambda: profile.dataset_profile(dev, movies),
            "rated_before_release": lambda: profile.rated_before_release(dev, movies),
        }
    )

    movie_year_totals = tables["movie_year_totals"]
    user_totals = tables["user_totals"]
    movie_totals = outputs.write(
        "movie_totals", lambda: roll_up_totals(movie_year_totals, "movie_id")
    )
    tables["movie_totals"] = movie_totals
    tables |= outputs.write_all(
        {
            "genre_pair_density": lambda: facet_density(movie_totals, movies),
            "genre_means": lambda: genres.genre_means(movie_totals, movies),
            "movie_histograms": lambda: marginal_histograms(movie_totals),
            "user_histograms": lambda: marginal_histograms(user_totals),
            "profile": lambda: _append_long_tail_stats(
                tables["sizes"], profile.summarize_long_tail(movie_totals)
            ),
            "rating_by_year": lambda: level_stats(
                roll_up_totals(movie_year_totals, "rating_year"), "rating_year"
            ),
            "rating_by_release_year": lambda: profile.stats_by_release_year(
                movie_totals, movies
            ),
            "rating_by_age": lambda: profile.stats_by_age(movie_year_totals, movies),
        }
    )

    release_year_stats = tables["rating_by_release_year"]
    age_stats = tables["rating_by_age"]
    return tables | outputs.write_all(
        {
            "release_year_trend": lambda: rating_trend(
                release_year_stats, "release_year"
            ),
            "age_trend": lambda: rating_trend(age_stats, "years_difference"),
            "genre_ranking": lambda: genres.rank_genres(tables["genre_means"]),
            "statistics": lambda: _combine_statistics(tables),
        }
    )


def facet_density(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the density of distinct movie means with and without two contrasting genres."""
    means_df = genres.facet_means(movie_totals, movies).dropna()
    return density(means_df, "average_rating", by=["genre_1", "genre_2"])


def _append_long_tail_stats(
    profile_df: DataFrame, long_tail_df: DataFrame
) -> DataFrame:
    shares_df = long_tail_df.withColumnRenamed("n_movies", "n_rated_movies").select(
        F.struct("*")
    )
    return profile_df.withColumn("shares", shares_df.scalar()).select(
        *profile_df.columns, "shares.*"
    )


def _combine_statistics(tables: dict[str, DataFrame]) -> DataFrame:
    """Union all counts and means in long format: `section`, `level`, `n` and `mean_rating`."""
    overall_totals = roll_up_totals(tables["movie_totals"], F.lit("all").alias("all"))
    sections = {
        "all": level_stats(overall_totals, "`all`"),
        "movie_id": level_stats(tables["movie_totals"], "movie_id"),
        "user_id": level_stats(tables["user_totals"], "user_id"),
        "genre": tables["genre_means"].where(F.col("genre") != NO_GENRE),
        "rating_year": tables["rating_by_year"],
        "rating_month": tables["rating_by_month"],
        "release_year": tables["rating_by_release_year"],
        "years_difference": tables["rating_by_age"],
    }
    section_dfs = (
        stats.selectExpr(
            f"'{name}' AS section",
            f"string(`{name}`) AS level",
            "n_rating AS n",
            "mean_rating",
        )
        for name, stats in sections.items()
    )
    return functools.reduce(DataFrame.union, section_dfs)
