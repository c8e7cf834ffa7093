"""Rating counts and means by movie, user and time.

Most functions take *totals*: a table with the rating count `n` and sum `total` per key. Totals
support map-side aggregation and can be rolled up, so the catalog is joined to them instead of to
the raw ratings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.functions.dates import extract_date_parts, movie_age
from ratefold.functions.statistics import correlation, percentage
from ratefold.operators.features import enrich, enrich_small, rated, with_release_year
from ratefold.operators.lookup import lookup
from ratefold.operators.materialize import checkpoint
from ratefold.operators.quantiles import exact_quantiles

LONG_TAIL_THRESHOLD = 100
PREVIEW_ROWS = 6


def totals_by(ratings: DataFrame, *keys: str) -> DataFrame:
    """Count and sum non-null ratings by key, deriving `rating_year` or `rating_month` if needed."""
    date_columns = {
        name: part for name, part in extract_date_parts().items() if name in keys
    }
    grouped = rated(ratings).withColumns(date_columns).groupBy(*keys)
    return grouped.agg(F.expr("count(*) AS n"), F.expr("sum(rating) AS total"))


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate totals by coarser keys."""
    return totals.groupBy(*keys).agg(
        F.expr("sum(n) AS n"), F.expr("sum(total) AS total")
    )


def entity_stats(totals: DataFrame, entity_column: str) -> DataFrame:
    """Convert per-movie or per-user totals to `number_of_ratings` and `average_rating`."""
    return totals.selectExpr(
        entity_column, "n AS number_of_ratings", "total / n AS average_rating"
    )


def level_stats(totals: DataFrame, *keys: str) -> DataFrame:
    """Convert totals per period, age or genre to `n_rating` and `mean_rating`."""
    return totals.selectExpr(*keys, "n AS n_rating", "total / n AS mean_rating")


def stats_by_release_year(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating stats per release year, grouping undated and unknown movies under null."""
    joined = movie_totals.join(with_release_year(movies), "movie_id", "left")
    return level_stats(roll_up_totals(joined, "release_year"), "release_year")


def stats_by_age(movie_year_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating stats by movie age when rated, excluding ratings dated before release."""
    valid_totals = filter_valid_age(_with_age(movie_year_totals, movies))
    return level_stats(
        roll_up_totals(valid_totals, "years_difference"), "years_difference"
    )


def filter_valid_age(df: DataFrame) -> DataFrame:
    """Keep rows where the movie's age when rated is known and non-negative."""
    return df.where("years_difference >= 0")


def with_movie_stats(ratings: DataFrame) -> DataFrame:
    """Add each movie's rating count and mean to its rows.

    Uses a join because a window would send all rows of a popular movie to a single task.
    """
    stats = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("number_of_ratings"),
        F.avg("rating").alias("average_rating"),
    )
    return lookup(ratings, checkpoint(stats), "movie_id")


def preview(
    ratings: DataFrame, movies: DataFrame, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the `n_rows` ratings with the lowest IDs, with movie titles and genres."""
    first_ratings = ratings.orderBy("rating_id").limit(n_rows)
    return enrich_small(first_ratings, movies).select(
        *ratings.columns, "title", "genres"
    )


def dataset_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a one-row summary with exact counts, the rating range and sparsity.

    Null counts as one distinct user, movie and genre combination. Sparsity is based on rows
    rather than distinct user-movie pairs, so duplicate ratings lower it.
    """
    min_max_aggs = [
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    ]
    per_movie = ratings.groupBy("movie_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(rating) AS min_rating"),
        F.expr("max(rating) AS max_rating"),
    )
    per_combination = (
        per_movie.join(movies, "movie_id", "left")
        .groupBy("genres")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_movies"),
            *min_max_aggs,
        )
    )
    n_users = ratings.select("user_id").distinct().groupBy().count().scalar()
    summary = per_combination.agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        n_users.alias("n_users"),
        F.expr("coalesce(sum(n_movies), 0) AS n_movies"),
        F.expr("count(*) AS n_genre_combinations"),
        *min_max_aggs,
    )
    return summary.selectExpr(
        "*",
        "try_multiply(n_users, n_movies) - n_rows AS missing_cells",
        "1 - try_divide(n_rows, double(n_users) * n_movies) AS sparsity",
    )


def summarize_long_tail(
    movie_totals: DataFrame, threshold: int = LONG_TAIL_THRESHOLD
) -> DataFrame:
    """Count rarely rated movies and report the mean of movie means alongside the global mean."""
    n_long_tail = F.count_if(F.col("n") < threshold)
    return movie_totals.agg(
        F.expr("count(*) AS n_movies"),
        n_long_tail.alias("n_long_tail"),
        percentage(n_long_tail, F.count("*")).alias("long_tail_pct"),
        F.expr("avg(total / n) AS mean_of_movie_means"),
        F.expr("sum(total) / sum(n) AS global_mean"),
    )


def count_mean_correlation(
    movie_totals: DataFrame, user_totals: DataFrame
) -> DataFrame:
    """Correlate log rating count with mean rating for all movies, popular movies and users."""

    def summarize_population(name: str, condition: Column) -> Column:
        corr = correlation(
            F.when(condition, F.log10("n")), F.when(condition, F.expr("total / n"))
        )
        return F.struct(
            F.lit(name).alias("population"),
            F.count_if(condition).alias("n"),
            corr.alias("correlation"),
        )

    include_all = F.lit(True)
    is_popular = F.col("n") > LONG_TAIL_THRESHOLD
    movie_stats = F.array(
        summarize_population("movies", include_all),
        summarize_population("popular_movies", is_popular),
    )
    user_stats = F.array(summarize_population("users", include_all))
    combined = movie_totals.agg(movie_stats.alias("rows")).union(
        user_totals.agg(user_stats)
    )
    return combined.select(F.inline("rows"))


def engagement_tiers(user_totals: DataFrame) -> DataFrame:
    """Summarize user count, rating count and the distribution of user means per activity tier."""
    n = F.col("n")
    tier = (
        F.when(n < 100, "under_100")
        .when(n < 1000, "100_to_999")
        .otherwise("1000_or_more")
    )
    users = checkpoint(
        user_totals.select(tier.alias("tier"), n, F.expr("total / n AS mean"))
    ).rows
    summary = users.groupBy("tier").agg(
        F.expr("count(*) AS n_users"),
        F.expr("sum(n) AS n_ratings"),
        F.expr("avg(mean) AS mean_of_means"),
        F.expr("stddev_samp(mean) AS sd_of_means"),
    )
    medians = exact_quantiles(users, "mean", {"median_of_means": 0.5}, by=["tier"])
    return summary.join(medians, "tier").select(
        "tier",
        "n_users",
        "n_ratings",
        "mean_of_means",
        "median_of_means",
        "sd_of_means",
    )


def feature_ranges(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the overall ranges of the time features, for setting axes and spotting bad dates."""

    def build_min_max(min_column: str, max_column: str, feature: str) -> list[Column]:
        return [
            F.min(min_column).alias(f"min_{feature}"),
            F.max(max_column).alias(f"max_{feature}"),
        ]

    date_parts = extract_date_parts()
    per_movie = (
        ratings.withColumns(date_parts)
        .groupBy("movie_id")
        .agg(
            *(
                column
                for part in date_parts
                for column in build_min_max(part, part, part)
            )
        )
    )
    return per_movie.join(with_release_year(movies), "movie_id", "left").agg(
        *(
            column
            for part in date_parts
            for column in build_min_max(f"min_{part}", f"max_{part}", part)
        ),
        *build_min_max("release_year", "release_year", "release_year"),
        F.max(movie_age("max_rating_year")).alias("max_years_difference"),
    )


def rated_before_release(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ratings dated before their movie's release year."""
    release_years = with_release_year(movies).select(
        "movie_id", "title", "release_year"
    )
    enriched = enrich(
        ratings.select("rating_id", "movie_id", "ts"), release_years, "inner"
    )
    ratings_with_age = enriched.withColumns(extract_date_parts()).withColumn(
        "years_difference", movie_age()
    )
    return summarize_ratings_before_release(ratings_with_age)


def summarize_ratings_before_release(ratings: DataFrame) -> DataFrame:
    """Like `rated_before_release`, for ratings already enriched with title and time features."""
    pre_release = ratings.where("years_difference < 0")
    return pre_release.select(
        "rating_id", "title", "release_year", "rating_year", "years_difference"
    )


def movies_rated_before_release(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the share of pre-release ratings for each movie that has any.

    A high share indicates an incorrect year in the title.
    """
    per_year = (
        ratings.withColumns(extract_date_parts())
        .groupBy("movie_id", "rating_year")
        .count()
    )
    per_movie = (
        _with_age(per_year, movies)
        .where("years_difference IS NOT NULL")
        .groupBy("movie_id", "title", "release_year")
        .agg(
            F.expr("sum(count) AS n_dated"),
            F.expr("sum(count) FILTER (WHERE years_difference < 0) AS n_negative"),
            F.expr("min(rating_year) AS first_rating_year"),
        )
    )
    return per_movie.where("n_negative > 0").selectExpr(
        "* EXCEPT (first_rating_year)",
        "n_negative / n_dated AS negative_share",
        "first_rating_year",
    )


def _with_age(per_movie_and_year: DataFrame, movies: DataFrame) -> DataFrame:
    joined = per_movie_and_year.join(with_release_year(movies), "movie_id")
    return joined.withColumn("years_difference", movie_age())
