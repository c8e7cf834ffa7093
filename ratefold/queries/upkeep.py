"""Queries that maintain stored tables through batch merges and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from ratefold.operators.matrix import USER_MOVIE_KEYS, get_latest_ratings
from ratefold.plans.maintenance import CatalogTable, RatingMatrixTable
from ratefold.plans.outputs import Outputs
from ratefold.queries.modelling import fit_production_model, save_and_reload_model
from ratefold.sources.delimited import read_movies
from ratefold.sources.tables import Tables
from ratefold.streaming import ratings, scoring


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and movie."""
    return get_latest_ratings(Tables(spark, data_dir).ratings).drop("rating_id")


def merge_feed_into_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the rating log into the matrix table, merge in the feed and return the result."""
    tables = Tables(spark, data_dir)
    matrix = RatingMatrixTable(spark, Outputs.at(spark, output).path("matrix"))
    matrix.load_log(tables.ratings)
    matrix.merge_events(tables.read("rating_feed"))
    source_expr = "if(event_id IS NULL, 'log', 'feed') AS source"
    return matrix.read().selectExpr(*USER_MOVIE_KEYS, "rating", "ts", source_expr)


def upsert_movie_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrections and new movies into the catalog table and return the result."""
    tables = Tables(spark, data_dir)
    catalog = CatalogTable(spark, Outputs.at(spark, output).path("catalog"))
    catalog.load_movies(tables.movies)
    catalog.merge_edits(tables.read("movie_edits"))
    return catalog.read().drop("edited_at")


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all rating files as a stream and return the resulting fact table."""
    ratings_path, movies_path = Tables(spark, data_dir).unpack_exports()
    movies = read_movies(spark, movies_path)
    path = Outputs.at(spark, output).path("facts")
    return ratings.ingest_lines(ratings_path, movies, path).result()


def stream_movie_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the available feed and return the rating count and mean per movie."""
    feed = Tables(spark, data_dir).stream("rating_feed")
    path = Outputs.at(spark, output).path("movie-stats")
    return ratings.follow_movie_stats(feed, path).result()


def stream_monthly_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the available feed and return the count, mean and late arrivals per rating month."""
    feed = Tables(spark, data_dir).stream("rating_feed")
    path = Outputs.at(spark, output).path("months")
    return ratings.follow_monthly_ratings(feed, path).result()


def stream_rating_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the available feed and return the latest rating for each user and movie."""
    feed = Tables(spark, data_dir).stream("rating_feed")
    path = Outputs.at(spark, output).path("matrix")
    return ratings.follow_rating_matrix(feed, path).result()


def stream_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the available scoring requests and return the saved model's predictions."""
    fitted = fit_production_model(spark, data_dir)
    model = save_and_reload_model(spark, fitted.model, output)
    path = Outputs.at(spark, output).path("answers")
    requests = Tables(spark, data_dir).stream("score_requests")
    return scoring.start_request_scoring(requests, model, fitted.levels, path).result()


def stream_model_rmse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the available feed and return the saved model's daily error and cold-start count."""
    fitted = fit_production_model(spark, data_dir)
    model = save_and_reload_model(spark, fitted.model, output)
    path = Outputs.at(spark, output).path("daily-errors")
    feed = Tables(spark, data_dir).stream("rating_feed")
    daily_errors = scoring.start_daily_error_stream(
        feed, model, fitted.levels, path
    ).result()
    return daily_errors.select("received_day", "n", "n_cold", "rmse", "mean_error")


def stream_user_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the available feed and return the saved model's user effects, updated with it."""
    model = save_and_reload_model(
        spark, fit_production_model(spark, data_dir).model, output
    )
    tables = Tables(spark, data_dir)
    path = Outputs.at(spark, output).path("user-effects")
    feed = tables.stream("rating_feed")
    backlog = tables.read("rating_feed")
    user_effects = scoring.start_user_effect_stream(
        feed, model, path, backlog=backlog
    ).result()
    return user_effects.select("user_id", "n_log", "n_feed", "effect")
