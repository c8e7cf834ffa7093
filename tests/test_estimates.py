import numpy as np
import pytest
from pyspark.sql import functions as F

from ratefold.operators import sampling, sketches
from ratefold.queries import estimates
from ratefold.queries.shared_sql import FACTS, build_query
from ratefold.sources.tables import create_small_df
from tests.compare import collect_sorted_tuples
from tests.made_up import run_sql


@pytest.fixture(scope="module")
def long_log(spark):
    """Return skewed ratings whose ID cardinality exceeds the capacity of every sketch.

    One user accounts for a third of the rows.
    """
    return spark.range(0, 300_000, numPartitions=12).selectExpr(
        "id AS rating_id",
        "if(id % 3 = 0, 1, if(id % 50 = 1, NULL, pmod(xxhash64(id), 90000))) AS user_id",
        "bigint(pow(60000, pmod(xxhash64(id, 1), 100000) / 100000)) AS movie_id",
        "nullif(pmod(xxhash64(id, 2), 11) / 2, 0) AS rating",
    )


def test_distinct_counts_are_within_five_percent(long_log):
    pdf = long_log.toPandas()
    keys = [["user_id"], ["movie_id"], ["user_id", "movie_id"]]
    n_rows, *counts, sparsity = sketches.estimate_dataset_profile(long_log).first()
    assert n_rows == len(pdf)
    assert counts == pytest.approx(
        [len(pdf.drop_duplicates(key)) for key in keys], rel=0.05
    )
    assert sparsity == pytest.approx(1 - counts[2] / (counts[0] * counts[1]))


def test_distinct_counts_include_nulls_in_either_key(spark):
    pairs_df = create_small_df(
        spark, [(1, None), (None, 1), (None, None)], "user_id long, movie_id long"
    )
    assert sketches.estimate_dataset_profile(pairs_df).first() == (3, 2, 2, 3, 0.25)


def test_frequent_ids_include_heavy_hitters_and_exclude_rare_ids(long_log):
    pdf = long_log.toPandas()
    frequent_df = sketches.find_frequent_ids(
        long_log, {"user": "user_id", "movie": "movie_id"}, 1 / 500
    )
    for entity in ("user", "movie"):
        estimated = dict(
            frequent_df.where(F.col("entity") == entity).drop("entity").collect()
        )
        counts = pdf[f"{entity}_id"].value_counts()
        assert (
            set(counts[counts > 600].index)
            <= set(estimated)
            <= set(counts[counts >= 300].index)
        )
        assert all(
            abs(estimate - counts[key]) <= 300 for key, estimate in estimated.items()
        )


def test_quantiles_are_observed_values_within_rank_tolerance(long_log):
    pdf = long_log.toPandas().dropna(subset="rating")
    measures = {"rating": pdf.rating}
    for entity in ("user", "movie"):
        ratings = pdf.groupby(f"{entity}_id", dropna=False).rating
        measures |= {
            f"{entity}_count": ratings.size(),
            f"{entity}_mean": ratings.mean(),
        }
    quantiles = sketches.estimate_rating_quantiles(long_log).collect()
    assert len(quantiles) == 25
    for measure, pct, n, estimate in quantiles:
        values = measures[measure]
        min_rank = (values < estimate - 1e-9).sum() + 1
        max_rank = (values <= estimate + 1e-9).sum()
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - 0.005 * n - 1 <= n * pct / 100 <= max_rank + 0.005 * n + 1


def test_genre_audiences_are_close_to_exact_counts(spark, awkward_dir):
    select_sql = """
        SELECT genre, period, count(DISTINCT user_id) AS n
        FROM rated JOIN movie_genres USING (movie_id), unnest([rating_year::TEXT, 'all']) p(period)
        WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
    exact_counts = run_sql(awkward_dir, build_query(FACTS, select_sql)).to_pylist()
    audiences = estimates.approx_genre_audience(spark, awkward_dir).collect()
    actual = {(row.genre, row.period): row.n_users for row in audiences}
    expected = {(row["genre"], row["period"]): row["n"] for row in exact_counts}
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_stable_sample_selects_about_ten_percent_of_each_group(long_log):
    flags = {f"seed_{seed}": sampling.stable_sample_flag(0.1, seed) for seed in (1, 2)}
    pdf = long_log.withColumns(flags).toPandas()
    assert not pdf[pdf.rating.isna()].seed_1.any()
    assert (pdf.seed_1 & pdf.seed_2).mean() < 0.02
    for key in ("rating", "user_id", "movie_id"):
        sampled = pdf.dropna(subset="rating").groupby(key, dropna=False).seed_1
        assert (
            abs(sampled.sum() - sampled.size() / 10) <= 2 * np.sqrt(sampled.size()) + 5
        ).all()


def test_stable_sample_is_independent_of_other_rows(spark, awkward):
    expected_df = estimates.approx_stratified_split(spark, awkward.folder).where(
        "rating_id < 2000"
    )
    subset_df = awkward.ratings.where("rating_id < 2000").repartition(3)
    assert collect_sorted_tuples(
        subset_df.select("rating_id", sampling.stable_sample_flag(0.1, seed=1))
    ) == collect_sorted_tuples(expected_df)


def test_estimates_handle_empty_input(spark, empty_dir):
    assert collect_sorted_tuples(
        estimates.approx_dataset_profile(spark, empty_dir)
    ) == [(0, 0, 0, 0, None)]
    assert estimates.approx_rating_quantiles(spark, empty_dir).collect() == []
    assert estimates.approx_genre_audience(spark, empty_dir).collect() == []
    assert estimates.approx_most_rated(spark, empty_dir).collect() == []
