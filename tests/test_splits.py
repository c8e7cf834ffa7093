import hashlib
from collections import Counter

import pytest

from ratefold.operators import sampling, splits
from ratefold.sources.tables import create_small_df
from tests.compare import get_physical_plan, collect_sorted_tuples


def labelled(spark, ratings):
    return create_small_df(spark, enumerate(ratings), "rating_id bigint, rating double")


@pytest.mark.parametrize(
    "width", [sampling.SEARCH_WIDTH, 0], ids=["in_band", "band_missed"]
)
@pytest.mark.parametrize("share, n_drawn", [(0.07, 70), (0.0001, 1), (1, 1000)])
def test_sampling_selects_exactly_the_lowest_hashes(
    spark, monkeypatch, width, share, n_drawn
):
    monkeypatch.setattr(sampling, "SEARCH_WIDTH", width)
    df = labelled(spark, [3.0] * 1000 + [None] * 50)
    sampled_df = df.where(sampling.stratified_draw(df, share, seed=9).drawn)
    ids_by_hash = sorted(
        range(1000), key=lambda i: hashlib.md5(f"9:{i}".encode()).hexdigest()
    )
    assert {row.rating_id for row in sampled_df.collect()} == set(ids_by_hash[:n_drawn])


def test_sample_filter_does_not_shuffle(awkward):
    is_sampled = sampling.stratified_draw(awkward.ratings, 0.1, seed=1).drawn
    assert not any(
        "Exchange" in line
        for line in get_physical_plan(awkward.ratings.where(is_sampled))
    )


def test_holdout_has_no_cold_start_ids_and_is_independent_of_partitioning(awkward):
    rows = collect_sorted_tuples(splits.holdout_split(awkward.ratings))
    assert [row[:-1] for row in rows] == collect_sorted_tuples(awkward.ratings)
    for id_index in (1, 2):
        holdout_ids = {row[id_index] for row in rows if row[-1] == "holdout"}
        assert holdout_ids and holdout_ids <= {
            row[id_index] for row in rows if row[-1] == "dev"
        }

    repartitioned_pool = sampling.with_hash_buckets(
        awkward.ratings.repartition(7), splits.HOLDOUT_SEED
    )
    resplit_df = splits.holdout_split(repartitioned_pool).select(
        *awkward.ratings.columns, "split"
    )
    assert collect_sorted_tuples(resplit_df) == rows


def count_labels(df) -> Counter:
    return Counter(row.rating for row in df.collect() if row.rating is not None)


def test_holdout_and_validation_splits_track_label_counts_without_rescan(
    awkward, monkeypatch
):
    monkeypatch.setattr(
        sampling, "_values", lambda pool: pytest.fail("labels were read again")
    )
    pool = sampling.with_hash_buckets(
        awkward.ratings, splits.HOLDOUT_SEED, splits.VALIDATION_SEED
    )
    dev = splits.Split.for_holdout(pool).rest_and_cold()
    train = sampling.stratified_draw(
        dev, splits.VALIDATION_SHARE, splits.VALIDATION_SEED
    ).rest
    assert pool.counts.total() > dev.counts.total() > train.counts.total()
    for subset in (pool, dev, train):
        assert subset.counts == count_labels(subset.rows)


def test_remaining_counts_exclude_duplicates_of_last_sampled_id(spark):
    rows = [(i, float(rating)) for i in range(5) for rating in range(12)]
    df = create_small_df(spark, rows * 2, "rating_id bigint, rating double")
    remaining = sampling.stratified_draw(df, 0.21, seed=4).rest
    assert (
        remaining.counts == count_labels(remaining.rows) == dict.fromkeys(range(12), 6)
    )


@pytest.mark.parametrize(
    "ratings, expected",
    [
        ([], {}),
        ([None], {}),
        ([0.1, 0.1, None, 2.5, float("inf")], {0.1: 2, 2.5: 1, float("inf"): 1}),
        ([1, 2, 3, 4], None),
        ([0.5] * 5000 + list(range(1, 5000)), None),
    ],
    ids=["empty", "unlabelled", "scale", "one_too_many", "overflow"],
)
def test_staging_keeps_label_counts_only_if_exact(
    spark, monkeypatch, ratings, expected
):
    monkeypatch.setattr(sampling, "MAX_SCALE_VALUES", 3)
    assert sampling.stage_sampling_pool(labelled(spark, ratings)).counts == expected


def test_sampling_ignores_counts_cached_for_different_label_column(spark):
    pool = sampling.with_hash_buckets(labelled(spark, [3.0] * 12), 1)
    sample = sampling.stratified_draw(pool, 0.01, seed=1, label="rating_id")
    assert pool.rows.where(sample.drawn).count() == 4


def test_sampling_rejects_out_of_range_fraction(awkward):
    with pytest.raises(ValueError, match="share"):
        sampling.stratified_draw(awkward.ratings, 10, seed=1)
