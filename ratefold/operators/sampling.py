"""Deterministic seeded sampling that is independent of row order and partitioning.

Every row has a *sample key* (the `ticket` column), built from the MD5 of a seed and its id. An
exact sample takes the lowest keys of each stratum. Only the cutoff key of each stratum has to be
computed; after that, membership is a row-level filter, so the ratings are never sorted or shuffled.

A key's leading digits, its *hash bucket* (the `lot` column), determine membership for all but a
few rows. `with_hash_buckets` stores them, so that multi-pass jobs hash each row once, and counts
the labels while it writes. Sampling from that pool then takes one pass, and also returns the label
counts needed to sample from the remaining rows.
"""

import bisect
import itertools
import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.functions.statistics import to_sql_double
from ratefold.operators.lookup import count_by_key
from ratefold.operators.materialize import stage
from ratefold.operators.ordering import with_running_total
from ratefold.operators.quantiles import exact_quantiles

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
# Labels with at most this many distinct values are discrete: quartiles come from value counts.
MAX_SCALE_VALUES = 1_000
# Initial search distance around a cutoff's expected position, in standard deviations.
SEARCH_WIDTH = 7
# Small enough for Parquet to store a hash bucket in twelve bits.
HASH_BUCKET_DIGITS = 3
HASH_BUCKET_PREFIX = "_lot_"


class Stratum(NamedTuple):
    """The label range (`lower`, `upper`]; the first stratum also includes `lower`."""

    number: int
    lower: float
    upper: float
    n: int


class Pool(NamedTuple):
    """Rows to sample from. `counts` holds the row count per non-null `label` value, if known."""

    rows: DataFrame
    label: str = "rating"
    counts: Counter[float] | None = None

    @classmethod
    def of(cls, rows: "DataFrame | Pool", label: str) -> "Pool":
        if isinstance(rows, DataFrame):
            return cls(rows, label)
        return rows if rows.label == label else cls(rows.rows, label)

    def union(self, other: "Pool") -> "Pool":
        can_merge_counts = self.label == other.label and None not in (
            self.counts,
            other.counts,
        )
        counts = self.counts + other.counts if can_merge_counts else None
        return Pool(self.rows.unionByName(other.rows), self.label, counts)


class StratifiedSample(NamedTuple):
    """Stratum and membership expressions, valid on any copy of the rows, and the unsampled rows."""

    stratum: Column
    drawn: Column
    rest: Pool


def stratified_draw(
    rows: DataFrame | Pool,
    fraction: float,
    seed: int,
    label: str = "rating",
    id_column: str = "rating_id",
) -> StratifiedSample:
    """Sample exactly `ceil(fraction * n)` rows per quartile stratum, excluding null labels."""
    if not 0 < fraction <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {fraction}")
    rows, _, counts = pool = _with_label_counts(Pool.of(rows, label))
    strata = [stratum for stratum in _strata(pool) if stratum.n > 0]
    if not strata:
        return StratifiedSample(F.lit(None).cast("int"), F.lit(False), pool)

    stratum_sql = _stratum_case_sql(strata, label, lambda stratum: stratum.number)
    key_sql = _sample_key_sql(seed, id_column)
    bucket_column = f"{HASH_BUCKET_PREFIX}{seed}"
    bucket_sql = (
        f"`{bucket_column}`"
        if bucket_column in rows.columns
        else _hash_bucket_sql(seed, id_column)
    )
    value_sql = "0D" if counts is None else f"double(`{label}`)"
    keyed_df = rows.selectExpr(
        f"{stratum_sql} AS stratum",
        f"{value_sql} AS value",
        f"{bucket_sql} AS lot",
        f"{key_sql} AS ticket",
    )
    cutoffs, sampled_counts = _find_cutoffs(keyed_df, strata, fraction, SEARCH_WIDTH)
    if len(cutoffs) < len(strata):
        cutoffs, sampled_counts = _find_cutoffs(keyed_df, strata, fraction, math.inf)

    # Binary literals need no escaping, whatever characters an id contains.
    cutoff_sql = _stratum_case_sql(
        strata, label, lambda stratum: f"X'{cutoffs[stratum.number].encode().hex()}'"
    )
    buckets = [int(cutoff[:HASH_BUCKET_DIGITS], 16) for cutoff in cutoffs.values()]
    within_cutoff = f"{bucket_sql} <= {max(buckets)} AND ({bucket_sql} < {min(buckets)} OR binary({key_sql}) <= {cutoff_sql})"
    is_sampled = F.expr(f"`{label}` IS NOT NULL AND {within_cutoff}")
    remaining_counts = (
        counts - sampled_counts if counts and sampled_counts <= counts else None
    )
    return StratifiedSample(
        F.expr(stratum_sql),
        is_sampled,
        Pool(rows.where(~is_sampled), label, remaining_counts),
    )


def stable_sample_flag(
    fraction: float, seed: int, label: str = "rating", id_column: str = "rating_id"
) -> Column:
    """Flag about `fraction` of any group of labelled rows, each independently of the other rows."""
    n_buckets = 1 << 32
    bucket = F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(n_buckets))
    return F.isnotnull(label) & (bucket < round(fraction * n_buckets))


def fold_number(n_folds: int, seed: int, id_column: str = "rating_id") -> Column:
    """Return each row's zero-based cross-validation fold."""
    return F.expr(
        f"int(bigint(conv(left({_hash_sql(seed, id_column)}, 8), 16, 10)) % {n_folds})"
    )


def with_hash_buckets(
    rows: DataFrame, *seeds: int, label: str = "rating", id_column: str = "rating_id"
) -> Pool:
    """Stage the rows with a hash bucket per seed. This speeds up sampling without changing it."""
    bucket_columns = {
        f"{HASH_BUCKET_PREFIX}{seed}": F.expr(_hash_bucket_sql(seed, id_column))
        for seed in seeds
    }
    return stage_sampling_pool(rows.withColumns(bucket_columns), label)


def stage_sampling_pool(rows: DataFrame, label: str = "rating") -> Pool:
    """Stage the rows and, if the label is discrete, count its values in the same pass.

    The top-k sketch is exact until it overflows, and each overflow removes more from its total
    than it adds to the reported values. So counts that sum to the labelled row count are exact.
    """
    top_k = MAX_SCALE_VALUES + 1
    sketch = F.expr(f"to_json(approx_top_k(double(`{label}`), {top_k}, {10 * top_k}))")
    staged = stage(rows, values=sketch, n_labelled=F.count(F.expr(f"`{label}`")))
    entries = (
        entry
        for entry in json.loads(staged.metrics["values"] or "[]")
        if "item" in entry
    )
    counts = Counter({float(entry["item"]): entry["count"] for entry in entries})
    is_exact = (
        len(counts) <= MAX_SCALE_VALUES
        and counts.total() == staged.metrics["n_labelled"]
    )
    return Pool(staged.rows, label, counts if is_exact else None)


def drop_hash_buckets(rows: DataFrame) -> DataFrame:
    """Drop the columns added by `with_hash_buckets`."""
    return rows.drop(
        *(name for name in rows.columns if name.startswith(HASH_BUCKET_PREFIX))
    )


def find_strata(rows: DataFrame, label: str = "rating") -> list[Stratum]:
    """Bin the non-null labels into strata bounded by their distinct exact quartiles."""
    return _strata(_with_label_counts(Pool(rows, label)))


def _values(pool: Pool) -> DataFrame:
    return pool.rows.selectExpr(f"double(`{pool.label}`) AS value").where(
        "value IS NOT NULL"
    )


def _with_label_counts(pool: Pool) -> Pool:
    """Return the pool with its label counts, unless the label's cardinality is too high."""
    if pool.counts is not None:
        return pool
    value_counts = (
        count_by_key(_values(pool), "value").limit(MAX_SCALE_VALUES + 1).collect()
    )
    return (
        pool._replace(counts=Counter(dict(value_counts)))
        if len(value_counts) <= MAX_SCALE_VALUES
        else pool
    )


def _strata(pool: Pool) -> list[Stratum]:
    if pool.counts is not None:
        return _strata_from_counts(pool.counts) if pool.counts else []

    values_df = _values(pool)
    quartiles_df = exact_quantiles(
        values_df, "value", {f"q{i}": p for i, p in enumerate(QUARTILES)}
    )
    strata = _strata_from_quantiles(quartiles_df.first())
    stratum_sql = _stratum_case_sql(strata, "value", lambda stratum: stratum.number)
    sizes = dict(values_df.groupBy(F.expr(stratum_sql)).count().collect())
    return [stratum._replace(n=sizes.get(stratum.number, 0)) for stratum in strata]


def _strata_from_counts(counts: Counter[float]) -> list[Stratum]:
    values = sorted(counts)
    cumulative_counts = list(itertools.accumulate(counts[value] for value in values))

    def quantile(probability: float) -> float:
        index, fraction = divmod(probability * (cumulative_counts[-1] - 1), 1)
        lower = values[bisect.bisect_right(cumulative_counts, index)]
        upper = values[
            bisect.bisect_right(cumulative_counts, index + math.ceil(fraction))
        ]
        return lower + (upper - lower) * fraction

    strata = _strata_from_quantiles([quantile(p) for p in QUARTILES])
    offsets = [
        0,
        *(sum(n for value, n in counts.items() if value <= s.upper) for s in strata),
    ]
    return [s._replace(n=offsets[s.number] - offsets[s.number - 1]) for s in strata]


def _strata_from_quantiles(quantiles: Sequence[float]) -> list[Stratum]:
    breaks = sorted(set(quantiles))
    bounds = list(itertools.pairwise(breaks)) or [(breaks[0], breaks[0])]
    return [
        Stratum(number, lower, upper, 0)
        for number, (lower, upper) in enumerate(bounds, 1)
    ]


def _find_cutoffs(
    keyed_df: DataFrame, strata: Sequence[Stratum], fraction: float, search_width: float
) -> tuple[dict[int, str], Counter[float]]:
    """Return the highest sampled key per stratum and the sampled row count per label value.

    Sample keys are uniform, so the cutoff almost certainly lies in a range around `fraction` that
    holds a few times sqrt(n) rows. Rows below that range are only counted, and only the range is
    sorted. Strata whose cutoff falls outside the range are omitted.
    """
    margins = {
        s: min(1, search_width * (math.sqrt(fraction * (1 - fraction) / s.n) + 1 / s.n))
        for s in strata
    }
    sample_sizes = {s: math.ceil(Fraction(str(fraction)) * s.n) for s in strata}

    def case_by_stratum(value: Callable[[Stratum], object]) -> str:
        return f"CASE stratum {' '.join(f'WHEN {s.number} THEN {value(s)}' for s in strata)} END"

    def range_bound_sql(sign: int) -> tuple[str, str]:
        bucket_sql = case_by_stratum(
            lambda s: math.floor(
                (fraction + sign * margins[s]) * 16**HASH_BUCKET_DIGITS
            )
        )
        return bucket_sql, case_by_stratum(
            lambda s: f"'{_sample_key_threshold(fraction + sign * margins[s])}'"
        )

    # Only hash rows whose bucket is in range. Rows below it collapse into one null key per value.
    (min_bucket, start_key), (max_bucket, end_key) = range_bound_sql(
        -1
    ), range_bound_sql(1)
    candidates_df = (
        keyed_df.where(f"lot <= {max_bucket}")
        .selectExpr(
            "stratum", "value", f"if(lot >= {min_bucket}, ticket, NULL) AS ticket"
        )
        .where(f"coalesce(ticket < {end_key}, true)")
        .selectExpr(
            "stratum", "value", f"if(ticket >= {start_key}, ticket, NULL) AS ticket"
        )
    )
    key_counts_df = count_by_key(candidates_df, "stratum", "value", "ticket")
    estimated_rows = sum(
        math.ceil(s.n * min(1, 4 * margin)) for s, margin in margins.items()
    )
    cumulative_df = with_running_total(
        key_counts_df,
        "through",
        F.col("n"),
        ["ticket", "value"],
        by=["stratum"],
        n_rows=estimated_rows,
    )
    in_sample = f"through - n < {case_by_stratum(sample_sizes.get)}"
    summary_df = cumulative_df.groupBy("stratum", "value").agg(
        F.expr(f"sum(if({in_sample}, n, 0)) AS n"),
        F.expr(f"max(if({in_sample}, ticket, NULL)) AS last"),
        F.expr(f"min(if({in_sample}, NULL, struct(ticket, n))) AS following"),
    )
    summary_rows = summary_df.collect()
    cutoffs = {}
    sampled_counts = Counter()
    for stratum, sample_size in sample_sizes.items():
        stratum_rows = [row for row in summary_rows if row.stratum == stratum.number]
        cutoff = max((row.last for row in stratum_rows if row.last), default=None)
        if cutoff and sum(row.n for row in stratum_rows) >= sample_size:
            cutoffs[stratum.number] = cutoff
            for row in stratum_rows:
                # Duplicates of the last sampled id are sampled too, regardless of their values.
                is_tied = row.following and row.following.ticket == cutoff
                sampled_counts[row.value] += row.n + (row.following.n if is_tied else 0)
    return cutoffs, sampled_counts


def _sample_key_threshold(fraction: float) -> str:
    """Return the hex prefix below which `fraction` of all possible sample keys sort."""
    return "g" if fraction >= 1 else f"{int(max(fraction, 0) * 16**12):012x}"


def _hash_sql(seed: int, id_column: str) -> str:
    return f"md5(concat('{seed}:', string(`{id_column}`)))"


def _sample_key_sql(seed: int, id_column: str) -> str:
    """Return SQL for the sample key: the hash, followed by the id as a tiebreaker."""
    return f"concat({_hash_sql(seed, id_column)}, string(`{id_column}`))"


def _hash_bucket_sql(seed: int, id_column: str) -> str:
    return (
        f"int(conv(left({_hash_sql(seed, id_column)}, {HASH_BUCKET_DIGITS}), 16, 10))"
    )


def _stratum_case_sql(
    strata: Sequence[Stratum], label: str, value: Callable[[Stratum], object]
) -> str:
    """Return SQL that maps a row's label to `value(stratum)`, or to null for a null label."""
    cases = (
        f"WHEN `{label}` <= {to_sql_double(s.upper)} THEN {value(s)}" for s in strata
    )
    return f"CASE {' '.join(cases)} END"
