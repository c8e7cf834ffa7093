"""Distributed suffix sorting by the difference cover modulo 3 (Kärkkäinen and Sanders, 2003).

1. The triples at positions 1 and 2 modulo 3 are sorted across the cluster and given lexicographic
   names.
2. The names form reduced strings of two thirds the length, whose suffixes are ranked recursively.
3. Any two suffixes reach sampled positions after at most two symbols, so those ranks resolve every
   comparison, and the remaining suffixes are merged in.

Both sorts are sample sorts into buckets of roughly equal size. Triples frequent enough to skew a
bucket are named without being shuffled to a single one, and ties between equal suffixes are broken
by position, so repetitive input cannot overload a bucket.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm.packets import (
    PACKET_SCHEMA,
    Route,
    make_packet,
    map_buckets,
    make_records,
    unpack_records,
)
from ratefold.llm.rows import Columns, map_chunks
from ratefold.operators.materialize import Measured, stage

BUCKET_RECORDS = 1 << 16
# Oversample: using every sampled record as a splitter would make some buckets 10x the average size.
SAMPLES_PER_BUCKET = 32
# Caps the sample and broadcast sizes. Beyond this many buckets, they grow in size instead.
MAX_SAMPLES = 1 << 20

# A position packs (string number, index); a name or rank packs (bucket, offset in the bucket).
LOW_BITS = 32
LOW_MASK = (1 << LOW_BITS) - 1

TRIPLE_DTYPE = np.dtype([("symbols", "S24"), ("position", "i8")])
POSITION_VALUE_DTYPE = np.dtype([("position", "i8"), ("value", "i8")])
SUFFIX_DTYPE = np.dtype(
    [(name, "i8") for name in "position first second rank0 rank1 rank2".split()]
)

# Sort key fields for comparing two suffixes, keyed by their indices modulo 3.
# `rankK` is the rank of the suffix that starts K positions later.
ORDER_FIELDS = {
    (0, 0): ("first", "rank1"),
    (0, 1): ("first", "rank1"),
    (0, 2): ("first", "second", "rank2"),
    (1, 1): ("rank0",),
    (1, 2): ("rank0",),
    (2, 2): ("rank0",),
}


def compute_suffix_ranks(strings: DataFrame, depth: int | None = None) -> Measured:
    """Rank the suffixes of all strings globally, producing the inverse suffix array.

    Each row is one string: `bucket` holds its number (below 2**31) and `payload` its symbols,
    packed as non-negative 64-bit integers. Symbol 0 terminates a suffix, so one string can hold
    many texts. The result has the same schema, with each symbol replaced by the rank of the suffix
    that starts there.

    Ranks preserve order but are not dense: `rank >> LOW_BITS` identifies contiguous ranges of the
    suffix array that each fit in a task. Suffixes that match up to their end, or on their first
    `depth` symbols, are adjacent in unspecified order. Tripling `depth` adds one recursion level.
    """
    text = stage(
        strings.where("length(payload) > 0"), longest=F.max(F.length("payload"))
    )
    if not text.n_rows:
        return text
    sampled = _with_sample_ranks(text, depth or text.metrics["longest"] // 8)
    ranks = stage(_merge_suffix_ranks(sampled))
    sampled.release()
    return ranks


def build_shuffle_route(strings: Measured, dtype: np.dtype) -> Route:
    """Build the route for shuffling records from strings to suffix sort buckets, or back."""
    n_symbols = strings.n_bytes // (8 * (len(strings.rows.columns) - 1))
    return Route(dtype, max(strings.n_rows, n_symbols // BUCKET_RECORDS))


def _with_sample_ranks(text: Measured, depth: int) -> Measured:
    """Add `sample`, the ranks of each string's suffixes at 1 and 2 modulo 3, and release `text`."""
    sample_ranks = _build_reduced_strings(text)
    subproblem = None
    if depth > 3:
        subproblem = _with_sample_ranks(stage(sample_ranks), math.ceil(depth / 3))
        sample_ranks = _merge_suffix_ranks(subproblem)
    joined = stage(
        text.rows.join(sample_ranks.withColumnRenamed("payload", "sample"), "bucket")
    )
    text.release()
    if subproblem:
        subproblem.release()
    return joined


def _build_reduced_strings(text: Measured) -> DataFrame:
    """Build the reduced strings by replacing each sampled triple with an order-preserving name."""
    sample, step = _draw_sample(text, _triples, text.n_bytes // 12, TRIPLE_DTYPE)
    splitters_bc = text.rows.sparkSession.sparkContext.broadcast(
        _select_triple_splitters(sample, step)
    )
    sort_route = build_shuffle_route(text, TRIPLE_DTYPE)
    return_route = build_shuffle_route(text, POSITION_VALUE_DTYPE)

    def partition_triples(number: int, symbols: np.ndarray) -> Columns:
        triples = _triples(number, symbols)
        range_ids = _assign_range_ids(
            np.ascontiguousarray(triples["symbols"]), *splitters_bc.value
        )
        # Frequent triples are named by range id alone, so use a bucket per string to avoid skew.
        return sort_route.deal(triples, np.where(range_ids % 2, -1 - number, range_ids))

    def assign_names(bucket: int, packets: pa.Table) -> Columns:
        triples = unpack_records(packets, TRIPLE_DTYPE)
        keys = np.ascontiguousarray(triples["symbols"])
        if bucket < 0:
            names = (_assign_range_ids(keys, *splitters_bc.value) << LOW_BITS) + 1
        else:
            names = (bucket << LOW_BITS) + 1 + np.unique(keys, return_inverse=True)[1]
        names[keys.view(">i8")[::3] == 0] = 0
        return _route_to_strings(return_route, triples["position"], names)

    named = map_buckets(
        sort_route.relayed(_map_strings(text.rows, partition_triples)), assign_names
    )
    return _assemble_strings(return_route.relayed(named))


def _select_triple_splitters(
    sample: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the splitter triples and a mask of those that alone fill over a quarter of a bucket."""
    keys = np.sort(sample["symbols"])
    distinct, counts = np.unique(keys, return_counts=True)
    frequent = distinct[counts > max(1, step // 4)]
    splitters = np.union1d(keys[step - 1 :: step], frequent)
    return splitters, np.isin(splitters, frequent)


def _assign_range_ids(
    keys: np.ndarray, splitters: np.ndarray, is_frequent: np.ndarray
) -> np.ndarray:
    """Return order-preserving ids: odd for a single frequent triple, even for a range of others."""
    n_smaller = splitters.searchsorted(keys)
    is_splitter = splitters.searchsorted(keys, "right") > n_smaller
    return 2 * n_smaller + (is_splitter & np.append(is_frequent, False)[n_smaller])


def _merge_suffix_ranks(sampled: Measured) -> DataFrame:
    """Compute the ranks of all suffixes from the ranks of the sampled suffixes."""
    sample, step = _draw_sample(
        sampled, _build_suffix_records, sampled.n_bytes // 13, SUFFIX_DTYPE
    )
    splitters = sample[
        _count_smaller(sample, _sorted_keys_by_residue(sample)) % step == step - 1
    ]
    splitters_bc = sampled.rows.sparkSession.sparkContext.broadcast(
        _sorted_keys_by_residue(splitters)
    )
    sort_route = build_shuffle_route(sampled, SUFFIX_DTYPE)
    return_route = build_shuffle_route(sampled, POSITION_VALUE_DTYPE)

    def partition_suffixes(
        number: int, symbols: np.ndarray, sample_ranks: np.ndarray
    ) -> Columns:
        suffixes = _build_suffix_records(number, symbols, sample_ranks)
        return sort_route.deal(suffixes, _count_smaller(suffixes, splitters_bc.value))

    def assign_ranks(bucket: int, packets: pa.Table) -> Columns:
        suffixes = unpack_records(packets, SUFFIX_DTYPE)
        ranks = (
            (bucket << LOW_BITS)
            + 1
            + _count_smaller(suffixes, _sorted_keys_by_residue(suffixes))
        )
        return _route_to_strings(return_route, suffixes["position"], ranks)

    ranked = map_buckets(
        sort_route.relayed(_map_strings(sampled.rows, partition_suffixes)), assign_ranks
    )
    return _assemble_strings(return_route.relayed(ranked))


def _sampled_indices(length: int) -> np.ndarray:
    """Return the indices at 1 modulo 3, ending with a sentinel past the end, then those at 2."""
    return np.concatenate([np.arange(1, length + 3, 3), np.arange(2, length, 3)])


def _triples(number: int, symbols: np.ndarray) -> np.ndarray:
    indices = _sampled_indices(len(symbols))
    padded = np.pad(symbols, (0, 5))
    keys = _encode_sort_keys(padded[indices], padded[indices + 1], padded[indices + 2])
    return make_records(
        TRIPLE_DTYPE,
        symbols=keys,
        position=(number << LOW_BITS) + np.arange(len(indices)),
    )


def _build_suffix_records(
    number: int, symbols: np.ndarray, sample_ranks: np.ndarray
) -> np.ndarray:
    length = len(symbols)
    ranks = np.zeros(length + 3, np.int64)
    ranks[_sampled_indices(length)] = sample_ranks
    return make_records(
        SUFFIX_DTYPE,
        position=(number << LOW_BITS) + np.arange(length),
        first=symbols,
        second=np.append(symbols[1:], 0),
        rank0=ranks[:length],
        rank1=ranks[1 : length + 1],
        rank2=ranks[2 : length + 2],
    )


def _keys_by_residue(suffixes: np.ndarray) -> Iterator[tuple[int, np.ndarray, dict]]:
    """Yield each residue with its suffixes' indices and sort keys for each applicable ordering."""
    residues = (suffixes["position"] & LOW_MASK) % 3
    for residue in range(3):
        indices = np.flatnonzero(residues == residue)
        group = suffixes.take(indices)
        orderings = {fields for pair, fields in ORDER_FIELDS.items() if residue in pair}
        keys = {
            fields: _encode_sort_keys(*(group[f] for f in (*fields, "position")))
            for fields in orderings
        }
        yield residue, indices, keys


def _sorted_keys_by_residue(suffixes: np.ndarray) -> dict:
    return {
        (residue, fields): np.sort(keys)
        for residue, _, keys_by_ordering in _keys_by_residue(suffixes)
        for fields, keys in keys_by_ordering.items()
    }


def _count_smaller(suffixes: np.ndarray, sorted_keys: dict) -> np.ndarray:
    """Count the smaller suffixes in `sorted_keys` (from `_sorted_keys_by_residue`) per suffix."""
    counts = np.zeros(len(suffixes), np.int64)
    for residue, indices, keys in _keys_by_residue(suffixes):
        for other_residue in range(3):
            fields = ORDER_FIELDS[
                min(residue, other_residue), max(residue, other_residue)
            ]
            counts[indices] += sorted_keys[other_residue, fields].searchsorted(
                keys[fields]
            )
    return counts


def _encode_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode the columns as byte strings that sort in the same order as their row tuples."""
    return np.stack(columns, axis=1).astype(">i8").view(f"S{8 * len(columns)}").ravel()


def _draw_sample(
    text: Measured,
    build_records: Callable[..., np.ndarray],
    n_records: int,
    dtype: np.dtype,
) -> tuple[np.ndarray, int]:
    """Return a random sample of about `n_records` input records, and the samples per bucket."""
    if n_records <= BUCKET_RECORDS:
        return np.zeros(0, dtype), 1
    records_per_sample = max(
        1, BUCKET_RECORDS / SAMPLES_PER_BUCKET, n_records / MAX_SAMPLES
    )

    def sample_records(number: int, *arrays: np.ndarray) -> Columns:
        records = build_records(number, *arrays)
        return make_packet(
            number,
            records[
                np.random.default_rng(number).random(len(records)) * records_per_sample
                < 1
            ],
        )

    packets = (
        _map_strings(text.rows, sample_records).where("length(payload) > 0").toArrow()
    )
    return unpack_records(packets, dtype), max(
        1, round(BUCKET_RECORDS / records_per_sample)
    )


def _map_strings(strings: DataFrame, func: Callable[..., Columns]) -> DataFrame:
    """Apply `func` to each string's number and arrays, and return the resulting packets."""
    array_cols = [name for name in strings.columns if name != "bucket"]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in batch.to_pylist():
                yield func(
                    row["bucket"],
                    *(np.frombuffer(row[c], np.int64) for c in array_cols),
                )

    return map_chunks(
        strings.select(*array_cols, "bucket"), PACKET_SCHEMA, process_batches
    )


def _route_to_strings(
    route: Route, positions: np.ndarray, values: np.ndarray
) -> Columns:
    return route.deal(
        make_records(POSITION_VALUE_DTYPE, position=positions, value=values),
        positions >> LOW_BITS,
    )


def _assemble_strings(packets_df: DataFrame) -> DataFrame:
    def order_by_position(number: int, packets: pa.Table) -> Columns:
        records = unpack_records(packets, POSITION_VALUE_DTYPE)
        values = np.zeros(len(records), np.int64)
        values[records["position"] & LOW_MASK] = records["value"]
        return make_packet(number, values)

    return map_buckets(packets_df, order_by_position)
