"""Queries that profile ratings by movie, user, genre and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.functions.statistics import percentage
from ratefold.operators import genres, profile
from ratefold.operators.distributions import marginal_histograms
from ratefold.operators.materialize import checkpoint
from ratefold.operators.profile import totals_by
from ratefold.operators.smoothing import rating_trend
from ratefold.plans.explore import facet_density
from ratefold.sources.tables import Tables


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings joined with their movie metadata."""
    tables = Tables(spark, data_dir)
    return profile.preview(tables.ratings, tables.movies)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, user, movie and genre combination counts, the rating range and sparsity."""
    tables = Tables(spark, data_dir)
    return profile.dataset_profile(tables.ratings, tables.movies)


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of empty cells in the user-movie matrix."""
    return dataset_profile(spark, data_dir).select("missing_cells", "sparsity")


def genre_combination_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct genre strings in the ratings, i.e. the levels of the genre effect."""
    return dataset_profile(spark, data_dir).select("n_genre_combinations")


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of all ratings."""
    return Tables(spark, data_dir).ratings.selectExpr(
        "count(rating) AS n", "avg(rating) AS mu"
    )


def rating_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating value's count and percentage, rounded to one decimal place."""
    counts = totals_by(Tables(spark, data_dir).ratings, "rating").drop("total")
    return counts.withColumn(
        "pct", percentage(F.col("n"), counts.agg(F.sum("n")).scalar())
    )


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of rating year, month and release year, and the maximum movie age."""
    tables = Tables(spark, data_dir)
    return profile.feature_ranges(tables.ratings, tables.movies)


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per movie."""
    return profile.entity_stats(
        totals_by(Tables(spark, data_dir).ratings, "movie_id"), "movie_id"
    )


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per user."""
    return profile.entity_stats(
        totals_by(Tables(spark, data_dir).ratings, "user_id"), "user_id"
    )


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's log10 rating count and mean rating for the popularity chart."""
    log_count = F.log10("number_of_ratings").alias("log10_count")
    return movie_stats(spark, data_dir).select("movie_id", log_count, "average_rating")


def long_tail_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of movies with under 100 ratings, mean of movie means and global mean."""
    return profile.summarize_long_tail(
        totals_by(Tables(spark, data_dir).ratings, "movie_id")
    )


def mean_of_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-movie means, weighting each movie equally regardless of rating count."""
    return long_tail_share(spark, data_dir).select("n_movies", "mean_of_movie_means")


def count_mean_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between log rating count and mean rating for movies and users."""
    ratings = Tables(spark, data_dir).ratings
    return profile.count_mean_correlation(
        totals_by(ratings, "movie_id"), totals_by(ratings, "user_id")
    )


def user_engagement_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics for light, regular and heavy users."""
    return profile.engagement_tiers(
        totals_by(Tables(spark, data_dir).ratings, "user_id")
    )


def rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per rating year."""
    totals = totals_by(Tables(spark, data_dir).ratings, "rating_year")
    return profile.level_stats(totals, "rating_year")


def rating_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per calendar month, across all years."""
    totals = totals_by(Tables(spark, data_dir).ratings, "rating_month")
    return profile.level_stats(totals, "rating_month")


def rating_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per movie release year."""
    tables = Tables(spark, data_dir)
    return profile.stats_by_release_year(
        totals_by(tables.ratings, "movie_id"), tables.movies
    )


def rating_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean by movie age at the time of rating."""
    tables = Tables(spark, data_dir)
    return profile.stats_by_age(
        totals_by(tables.ratings, "movie_id", "rating_year"), tables.movies
    )


def negative_age_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings dated before the movie's release year."""
    tables = Tables(spark, data_dir)
    return profile.rated_before_release(tables.ratings, tables.movies)


def negative_age_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pre-release ratings per movie to tell wrong release years from bad timestamps."""
    tables = Tables(spark, data_dir)
    return profile.movies_rated_before_release(tables.ratings, tables.movies)


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct individual genres of the rated movies."""
    tables = Tables(spark, data_dir)
    return genres.vocabulary(totals_by(tables.ratings, "movie_id"), tables.movies)


def genre_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per individual genre."""
    tables = Tables(spark, data_dir)
    return genres.genre_means(totals_by(tables.ratings, "movie_id"), tables.movies)


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by mean rating in ascending order."""
    return genres.rank_genres(genre_mean_rating(spark, data_dir))


def genre_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per genre and rating year."""
    tables = Tables(spark, data_dir)
    return genres.yearly_stats(
        totals_by(tables.ratings, "movie_id", "rating_year"), tables.movies
    )


def distinct_facet_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movie means, faceted by membership in two contrasting genres."""
    tables = Tables(spark, data_dir)
    return genres.facet_means(totals_by(tables.ratings, "movie_id"), tables.movies)


def genre_facet_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of movie means, faceted by membership in two contrasting genres."""
    tables = Tables(spark, data_dir)
    return facet_density(totals_by(tables.ratings, "movie_id"), tables.movies)


def movie_marginal_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of log rating count and mean rating across movies."""
    totals = checkpoint(totals_by(Tables(spark, data_dir).ratings, "movie_id"))
    return marginal_histograms(totals.rows)


def user_marginal_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of log rating count and mean rating across users."""
    totals = checkpoint(totals_by(Tables(spark, data_dir).ratings, "user_id"))
    return marginal_histograms(totals.rows)


def release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed mean rating by release year, with a 95% confidence band."""
    return rating_trend(rating_by_release_year(spark, data_dir), "release_year")


def age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed mean rating by movie age, with a 95% confidence band."""
    return rating_trend(rating_by_age(spark, data_dir), "years_difference")
