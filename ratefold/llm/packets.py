"""Shuffle large numbers of small fixed-width records as one binary row per destination.

Spark's per-row overhead is far larger than a 20-byte record. A packet holds all the records that
one batch sends to one bucket, and Spark partitions, shuffles and groups packets as ordinary rows.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratefold.llm.ragged import HASH_MULTIPLIER, Ragged, run_bounds
from ratefold.llm.rows import Columns, ddl_to_arrow_schema

PACKET_SCHEMA = "bucket bigint, payload binary"
# Prime, so that every bit of a hash affects its slot.
SIEVE_SLOTS = 1_048_573
# A batch has about 60,000 records. A higher fan-out makes packets too small to be worthwhile.
MAX_FAN_OUT = 2048


class DedupCache:
    """Fixed-size cache for best-effort deduplication of 64-bit hashes before a shuffle.

    A duplicate passes again if its hash has been evicted. An unseen hash is never dropped.
    """

    def __init__(self):
        self._slots = np.zeros(SIEVE_SLOTS, np.uint64)
        # No slot may be initialized with a hash that maps to it, or that hash would count as seen.
        self._slots[0] = 1

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        distinct, first_idx = np.unique(hashes.astype(np.uint64), return_index=True)
        slots = distinct % np.uint64(len(self._slots))
        keep_mask = np.zeros(len(hashes), bool)
        keep_mask[first_idx] = self._slots[slots] != distinct
        self._slots[slots] = distinct
        return keep_mask


class Route:
    """Routes records of one dtype from about `n_buckets` senders to about as many buckets.

    With a direct shuffle, packets shrink as the data grows. Above `MAX_FAN_OUT` buckets, records
    go through intermediate relays instead. Each relay collects the records for a subset of the
    buckets from a group of senders and repartitions them. There are as many relays as buckets, so
    a relay holds no more data than a bucket.
    """

    def __init__(self, dtype: np.dtype, n_buckets: int):
        self._addressed = np.dtype([("bucket", "i8"), ("item", f"V{dtype.itemsize}")])
        self._n_buckets = max(1, n_buckets)
        self._n_relays = max(0, math.ceil(math.log(self._n_buckets, MAX_FAN_OUT)) - 1)
        self._fan_out = math.ceil(self._n_buckets ** (1 / (self._n_relays + 1)))

    def deal(self, records: np.ndarray, buckets: np.ndarray) -> Columns:
        """Partition records into packets for the first hop toward their buckets."""
        if not self._n_relays:
            return deal(records, buckets)
        raw_records = records.view(self._addressed["item"])
        return self._hop(
            1, make_records(self._addressed, bucket=buckets, item=raw_records)
        )

    def relayed(self, packets: DataFrame) -> DataFrame:
        """Run the output of `deal` through any relays and return packets keyed by final bucket."""

        def relay(hop: int, _: int, table: pa.Table) -> Columns:
            return self._hop(hop, unpack_records(table, self._addressed))

        for hop in range(2, self._n_relays + 2):
            packets = map_buckets(packets, functools.partial(relay, hop))
        return packets

    def _hop(self, hop: int, records: np.ndarray) -> Columns:
        if hop > self._n_relays:
            return deal(records["item"], records["bucket"])
        hashes = (
            records["bucket"].astype(np.uint64) * HASH_MULTIPLIER >> np.uint64(32)
        ).astype(np.int64)
        n_shards = self._fan_out**hop
        # The sum is order-independent, so a retried task is assigned to the same group.
        group = int(hashes.sum()) % math.ceil(self._n_buckets / n_shards)
        return deal(records, group * n_shards + hashes % n_shards)


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_records: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays so that all but the last have at least `min_records`."""
    buffer: list[np.ndarray] = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= min_records:
            yield np.concatenate(buffer)
            buffer.clear()
    if buffer:
        yield np.concatenate(buffer)


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns. The first field must be an array."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def deal(records: np.ndarray, buckets: np.ndarray) -> Columns:
    """Partition records into one packet per destination bucket."""
    order = np.argsort(buckets, kind="stable")
    bounds = run_bounds(buckets[order])
    payloads = Ragged(records.take(order), bounds).to_binary()
    return {"bucket": buckets[order[bounds[:-1]]].astype(np.int64), "payload": payloads}


def make_packet(bucket: int, records: np.ndarray) -> Columns:
    return {"bucket": [bucket], "payload": [records.tobytes()]}


def unpack_records(
    packets: pa.Table, dtype: np.dtype | type, column: str = "payload"
) -> np.ndarray:
    return Ragged.of_bytes(packets[column].combine_chunks(), dtype).values


def map_buckets(
    rows: DataFrame,
    func: Callable[[int, pa.Table], Columns],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Group rows by `bucket` and apply `func` to each group."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply(key, table):
        return pa.Table.from_pydict(dict(func(key[0].as_py(), table)), arrow_schema)

    return rows.groupBy("bucket").applyInArrow(apply, schema)


def cogroup_buckets(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], Columns],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Cogroup two DataFrames by `bucket` and apply `func` to each bucket present in both."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply(key, left_rows, right_rows):
        if not (left_rows.num_rows and right_rows.num_rows):
            return arrow_schema.empty_table()
        return pa.Table.from_pydict(
            dict(func(key[0].as_py(), left_rows, right_rows)), arrow_schema
        )

    return (
        left.groupBy("bucket")
        .cogroup(right.groupBy("bucket"))
        .applyInArrow(apply, schema)
    )
