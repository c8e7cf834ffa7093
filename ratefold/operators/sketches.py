"""Approximate statistics from fixed-size sketches, for data too large for exact distinct counts."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.functions.catalog import parse_named_genres
from ratefold.functions.dates import extract_date_parts
from ratefold.operators.features import enrich, rated
from ratefold.operators.profile import totals_by

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Inverse relative errors: of a quantile's rank, and of a frequent id's count.
QUANTILE_ACCURACY = 2_000
MAX_TRACKED_IDS = 10_000
# Pre-merge sketches in this many tasks, so that no task receives one from every scan task.
MERGE_TASKS = 256
# Quantile summaries cannot be merged in stages, so cap the number of tasks that produce one.
MAX_SUMMARIES = 20_000

PERCENTILES = (25, 50, 75, 90, 99)


def estimate_dataset_profile(ratings: DataFrame) -> DataFrame:
    """Return the exact row count, approximate distinct users, movies and pairs, and sparsity."""
    keys = {
        "n_users": ["user_id"],
        "n_movies": ["movie_id"],
        "n_pairs": ["user_id", "movie_id"],
    }
    partial_df = ratings.groupBy(_merge_task_id()).agg(
        F.expr("count(*) AS n_rows"),
        *(_build_hll_sketch(*key).alias(name) for name, key in keys.items()),
    )
    merged_df = partial_df.agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *(_estimate_distinct_count(name).alias(name) for name in keys),
    )
    return merged_df.selectExpr(
        "*", "1 - try_divide(n_pairs, double(n_users) * n_movies) AS pair_sparsity"
    )


def estimate_genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct users per genre and year. Period 'all' merges the yearly sketches."""
    valid_df = ratings.dropna(subset=["user_id", "rating", "ts"]).select(
        "user_id", "movie_id", "ts"
    )
    partial_df = (
        enrich(
            valid_df,
            movies.select("movie_id", parse_named_genres().alias("names")),
            "inner",
        )
        .withColumns({**extract_date_parts(), "genre": F.explode("names")})
        .groupBy("genre", "rating_year", _merge_task_id())
        .agg(_build_hll_sketch("user_id").alias("users"))
    )
    periods_df = partial_df.withColumn(
        "period", F.expr("explode(array(string(rating_year), 'all'))")
    )
    return periods_df.groupBy("genre", "period").agg(
        _estimate_distinct_count("users").alias("n_users")
    )


def estimate_rating_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of the ratings, and of the per-user and per-movie counts and means."""
    measure_dfs = [rated(ratings).selectExpr("'rating' AS measure", "rating AS value")]
    for entity in ("user", "movie"):
        stack_sql = f"stack(2, '{entity}_count', double(n), '{entity}_mean', total / n)"
        measure_dfs.append(totals_by(ratings, f"{entity}_id").selectExpr(stack_sql))
    values_df = functools.reduce(
        DataFrame.union, (df.coalesce(MAX_SUMMARIES) for df in measure_dfs)
    )
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        values_df.groupBy("measure")
        .agg(F.expr("count(*) AS n"), estimates.alias("estimate"))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr("measure", "n", "inline(arrays_zip(pct, estimate))")
        .select("measure", "pct", "n", "estimate")
    )


def find_frequent_ids(
    ratings: DataFrame, id_columns: Mapping[str, str], min_fraction: float
) -> DataFrame:
    """Return every id found in more than `min_fraction` of the rows, and none below half of that.

    `id_columns` maps each entity name in the output to its id column.
    """
    if min_fraction < 10 / MAX_TRACKED_IDS:
        raise ValueError(
            f"The sketch cannot tell shares below {10 / MAX_TRACKED_IDS} apart"
        )
    sketches = (
        F.expr(f"approx_top_k_accumulate({column}, {MAX_TRACKED_IDS})").alias(name)
        for name, column in id_columns.items()
    )
    partial_df = ratings.groupBy(_merge_task_id()).agg(
        F.expr("count(*) AS n_rows"), *sketches
    )
    # At most this many ids can each account for half of `min_fraction`.
    top_k = int(2 / min_fraction)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_IDS}), {top_k})"
    return (
        partial_df.unpivot("n_rows", list(id_columns), "entity", "sketch")
        .groupBy("entity")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr(top_k_sql).alias("listed"))
        .select("entity", "n_rows", F.inline("listed"))
        .where(
            F.col("item").isNotNull()
            & (F.col("count") > F.col("n_rows") * (0.75 * min_fraction))
        )
        .selectExpr("entity", "item AS id", "count AS n_estimate")
    )


def _merge_task_id() -> Column:
    return (F.spark_partition_id() % MERGE_TASKS).alias("merge_task")


def _build_hll_sketch(*columns: str) -> Column:
    # xxhash64 skips nulls, so add null flags to distinguish (1, null) from (null, 1).
    return F.hll_sketch_agg(
        F.xxhash64(*columns, *map(F.isnull, columns)), HLL_LG_CONFIG_K
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
