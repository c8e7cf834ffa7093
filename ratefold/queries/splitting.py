"""Queries that split ratings into training, validation and holdout sets."""

from pyspark.sql import DataFrame, SparkSession

from ratefold.operators import sampling, splits
from ratefold.operators.splits import (
    HOLDOUT_SEED,
    HOLDOUT_SHARE,
    VALIDATION_SEED,
    Split,
)
from ratefold.plans import prepare
from ratefold.plans.outputs import Outputs
from ratefold.sources.tables import Tables, create_small_df


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating quartile strata used for stratified sampling."""
    strata = sampling.find_strata(Tables(spark, data_dir).ratings)
    return create_small_df(
        spark, strata, "stratum int, lower double, upper double, n bigint"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's stratum and whether it is in that stratum's exact, seeded 10% sample."""
    ratings = Tables(spark, data_dir).ratings
    sample = sampling.stratified_draw(ratings, HOLDOUT_SHARE, HOLDOUT_SEED)
    return ratings.select(
        "rating_id", sample.stratum.alias("stratum"), sample.drawn.alias("drawn")
    )


def undrawn_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings not sampled by `stratified_split`."""
    ratings = Tables(spark, data_dir).ratings
    return ratings.where(
        ~sampling.stratified_draw(ratings, HOLDOUT_SHARE, HOLDOUT_SEED).drawn
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating 'dev' or 'holdout'; every holdout user and movie also appears in dev."""
    ratings = _build_sampling_pool(Tables(spark, data_dir), HOLDOUT_SEED)
    return splits.holdout_split(ratings).select("rating_id", "split")


def dev_with_returned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev set, flagging sampled rows moved back to it for an unseen user or movie."""
    ratings = _build_sampling_pool(Tables(spark, data_dir), HOLDOUT_SEED)
    split = Split.for_holdout(ratings)
    dev = split.labelled("undrawn", "holdout", cold="returned").where(
        "split != 'holdout'"
    )
    return dev.selectExpr("rating_id", "split = 'returned' AS returned")


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split dev into 'train' and 'validation', dropping sampled rows with unseen user or movie."""
    ratings = _build_sampling_pool(
        Tables(spark, data_dir), HOLDOUT_SEED, VALIDATION_SEED
    )
    dev = Split.for_holdout(ratings).rest_and_cold()
    return (
        splits.validation_split(dev)
        .where("split != 'dropped'")
        .select("rating_id", "split")
    )


def write_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all ratings and their features by split, and return a summary of each split."""
    tables = Tables(spark, data_dir)
    stored_splits = prepare.store_splits(
        tables.ratings, tables.movies, Outputs.at(spark, output)
    )
    return prepare.summarize_splits(stored_splits)


def known_entities_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed events whose user and movie each appear in the historical ratings."""
    events = _flag_cold_start_events(Tables(spark, data_dir))
    return events.where("NOT (new_user OR new_movie)").drop("new_user", "new_movie")


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed events whose user or movie is not in the historical ratings, flagging which."""
    return (
        _flag_cold_start_events(Tables(spark, data_dir))
        .where("new_user OR new_movie")
        .drop("ts")
    )


def _build_sampling_pool(tables: Tables, *seeds: int) -> sampling.Pool:
    return sampling.with_hash_buckets(tables.ratings.drop("ts"), *seeds)


def _flag_cold_start_events(tables: Tables) -> DataFrame:
    events = tables.read("rating_feed").drop("received_at").distinct()
    flag_columns = {"user_id": "new_user", "movie_id": "new_movie"}
    return splits.with_unseen_flags(events, tables.ratings, flag_columns)
