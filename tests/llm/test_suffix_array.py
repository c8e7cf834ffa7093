import numpy as np

from ratefold.llm import suffix_array
from ratefold.sources.tables import create_small_df


def collect_ranked_suffixes(spark, strings, depth=None) -> list[tuple[int, tuple]]:
    rows = [
        (bucket, np.array(s, np.int64).tobytes()) for bucket, s in enumerate(strings)
    ]
    df = create_small_df(spark, rows, "bucket bigint, payload binary")
    return sorted(
        (int(rank), tuple(strings[row.bucket][start:]))
        for row in suffix_array.compute_suffix_ranks(df, depth).rows.collect()
        for start, rank in enumerate(np.frombuffer(row.payload, np.int64))
    )


def test_single_repeated_symbol_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "BUCKET_RECORDS", 50)
    ranks = np.array(
        [rank for rank, _ in collect_ranked_suffixes(spark, [[5] * 300] * 10, depth=9)]
    )
    assert np.bincount(ranks >> suffix_array.LOW_BITS).max() < 500


def test_suffix_array_buckets_are_balanced(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "BUCKET_RECORDS", 200)
    strings = np.random.default_rng(3).integers(1, 1000, (60, 200)).tolist()
    ranks = np.array(
        [rank for rank, _ in collect_ranked_suffixes(spark, strings, depth=3)]
    )
    sizes = np.bincount(ranks >> suffix_array.LOW_BITS)
    assert len(sizes) > 40 and sizes.max() < 2 * np.median(sizes)


def test_empty_input_produces_no_ranks(spark):
    assert collect_ranked_suffixes(spark, []) == []
