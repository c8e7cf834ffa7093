"""Ragged arrays: variable-length sequences stored in two NumPy arrays for vectorised processing."""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        return cls(values, lengths_to_bounds(lengths))

    @classmethod
    def of_slices(cls, parts: Iterable["Ragged"]) -> "Ragged":
        """Reassemble complete rows from consecutive slices, as returned by `between`."""
        values, bounds = zip(
            *((part.values, part.bounds) for part in parts), strict=True
        )
        return cls(np.concatenate(values), sum(bounds))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype | type = np.uint8) -> "Ragged":
        """Read the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        if not len(column):
            return cls(np.zeros(0, dtype), lengths_to_bounds([]))
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_code_points(cls, column: pa.Array) -> "Ragged":
        """Read a string column as Unicode code points. Nulls become empty rows."""
        texts = to_strings(column)
        values = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        return cls.of_lengths(values, [len(text) for text in texts])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return bounds_to_row_ids(self.bounds)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def take(self, row_ids: np.ndarray) -> "Ragged":
        return gather_slices(
            self.values, self.bounds[row_ids], self.bounds[row_ids + 1]
        )

    def between(self, start: int, end: int) -> "Ragged":
        """Return all rows, clipped to the values at flat positions `[start, end)`."""
        return Ragged(self.values[start:end], np.clip(self.bounds, start, end) - start)

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows in order of first appearance, and each row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        distinct_rows = Ragged.of_bytes(encoded.dictionary, self.values.dtype)
        return distinct_rows, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.values, self.bounds[:-1], self.bounds[1:])

    def to_binary(self) -> pa.Array:
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def to_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    encoded = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in encoded]


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def bounds_to_row_ids(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between each pair of consecutive bounds."""
    return np.diff(lengths_to_bounds(values)[bounds])


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Expand each range `[start, end)` into a row of consecutive integers."""
    bounds = lengths_to_bounds(ends - starts)
    return Ragged(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts), bounds
    )


def gather_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    positions = expand_ranges(starts, ends)
    return Ragged(values[positions.values], positions.bounds)


def hash_slices(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each slice's bytes."""
    byte_slices = map(
        slice, (starts * values.itemsize).tolist(), (ends * values.itemsize).tolist()
    )
    segments = map(values.tobytes().__getitem__, byte_slices)
    hashes = map(xxhash.xxh64_intdigest, segments, itertools.repeat(seed))
    return np.fromiter(hashes, np.uint64, len(starts))


def window_starts(bounds: np.ndarray, width: int) -> Ragged:
    """Return the start position of every sliding window of `width` values within each row."""
    return expand_ranges(bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - width + 1))


def factorize_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Assign ids to windows by exact content, in order of first appearance."""
    if not len(starts):
        return starts
    windows = np.lib.stride_tricks.sliding_window_view(values, width)[starts]
    return Ragged(windows.ravel(), np.arange(len(starts) + 1) * width).distinct()[1]


def ngram_hashes(
    parts: Iterable[Ragged], orders: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(order, row_ids, hashes)` for the n-grams of each order in each consecutive slice.

    An n-gram is emitted with the slice in which it ends. The high bits of a hash are best mixed.
    """
    values = np.zeros(0, np.uint8)
    row_ids = np.zeros(0, np.int64)
    for part in parts:
        n_overlap = min(len(values), max(orders) - 1)
        values = np.append(values[len(values) - n_overlap :], part.values)
        row_ids = np.append(row_ids[len(row_ids) - n_overlap :], part.owners())
        hashes = np.ones(len(values) + 1, np.uint64)
        for order in range(1, max(orders) + 1):
            hashes = hashes[:-1]
            hashes = (
                (hashes ^ (hashes >> np.uint64(29))) + values[order - 1 :]
            ) * HASH_MULTIPLIER
            if order in orders:
                is_new = row_ids[: len(hashes)] == row_ids[order - 1 :]
                is_new[: max(0, n_overlap - order + 1)] = False
                yield order, row_ids[: len(hashes)][is_new], hashes[is_new]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous one in any column. The first is always flagged."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal rows."""
    return np.append(np.flatnonzero(change_mask(*columns)), len(columns[0]))


def merge_ranges(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each row, sorted by row and start."""
    stride = int(ends.max(initial=0)) + 1
    # After sorting, there is a gap exactly where the k-th end precedes the (k+1)-th start.
    starts = np.sort(row_ids * stride + starts)
    ends = np.sort(row_ids * stride + ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts // stride, starts % stride, ends % stride


def lists(row_ids: np.ndarray, n_rows: int, items: pa.Array) -> pa.Array:
    """Build an Arrow list array from items that are already sorted by row index."""
    offsets = lengths_to_bounds(np.bincount(row_ids, minlength=n_rows)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
