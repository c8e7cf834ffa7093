"""Content-defined chunking of text into phrases, so identical text is split at the same points.

The anchor of a byte span is the start of its 8-byte n-gram with the smallest hash, taking the
leftmost on ties (winnowing; Schleimer, Wilkerson and Aiken, 2003). A phrase extends from one anchor
to the next.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from ratefold.llm.ragged import HASH_MULTIPLIER, Ragged, run_bounds

GRAM_BYTES = 8


@dataclass(frozen=True)
class Anchors:
    """Anchors in text order. Each one is the anchor of the spans that start in `[first, stop)`."""

    rows: np.ndarray
    at: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def find_anchors(texts: Ragged, n_grams: int, span_bytes: int) -> Anchors:
    """Find the anchor of every `span_bytes` span within a text, among its first `n_grams` n-grams."""
    if len(texts.values) < span_bytes:
        return Anchors(*np.zeros((4, 0), np.int64))
    n_positions = len(texts.values) - GRAM_BYTES + 1
    grams = np.ndarray(
        n_positions, "<u8", np.ascontiguousarray(texts.values), strides=1
    )
    min_hashes = grams * HASH_MULTIPLIER
    # Store the position in the low 32 bits of each hash, so the minimum also gives the argmin.
    min_hashes.view("<u4")[::2] = np.arange(n_positions, dtype=np.uint32)
    width = 1
    while width < n_grams:
        step = min(width, n_grams - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    run_offsets = run_bounds(min_hashes)
    positions = min_hashes.view("<u4")[2 * run_offsets[:-1]].astype(np.int64)
    rows = texts.row_at(positions)
    first = np.maximum(run_offsets[:-1], texts.bounds[rows])
    stop = np.minimum(run_offsets[1:], texts.bounds[rows + 1] - span_bytes + 1)
    return Anchors(*(values[first < stop] for values in (rows, positions, first, stop)))


class KarpRabinHasher:
    """Computes the 64-bit Karp-Rabin hash of any slice of a byte array, after one pass over it."""

    def __init__(self, data: np.ndarray):
        self._powers = np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(data) + 1))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(int(HASH_MULTIPLIER), -len(data), 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[-1 - starts]
        hashes = (
            shifted * self._unshift + (ends - starts).astype(np.uint64)
        ) * HASH_MULTIPLIER
        return hashes ^ (hashes >> np.uint64(32))


class PhraseSegmentation:
    """Texts segmented into phrases, with about six phrases per window of `window_bytes`.

    Each window is assigned to its first anchor. Starting there, it contains complete phrases that
    total at least `core_bytes` and depend only on the window's content. The suffixes at the anchors
    of identical windows therefore share their leading phrases, called the core.
    """

    def __init__(self, texts: Ragged, window_bytes: int):
        n_grams = (window_bytes - GRAM_BYTES) // 3 + 1
        span_bytes = n_grams + GRAM_BYTES - 1
        self.texts = texts
        self.window_bytes = window_bytes
        self.core_bytes = window_bytes - span_bytes - (n_grams - 1)
        self.anchors = find_anchors(texts, n_grams, span_bytes)
        self._text_ends = texts.bounds[self.anchors.rows + 1]
        self._last_anchors = np.searchsorted(self.anchors.at, self._text_ends) - 1

    def symbols(self) -> np.ndarray:
        """Return a positive 63-bit hash per phrase, with 0 for the last anchor of each text."""
        indices = np.arange(len(self.anchors.at))
        hashes = self._hash_up_to(
            self.anchors.at[np.minimum(indices + 1, self._last_anchors)]
        )
        return np.where(
            indices < self._last_anchors, (hashes >> np.uint64(1)).view("i8") | 1, 0
        )

    def core_hashes(self, max_phrases: int) -> np.ndarray:
        """Hash each anchor's core, truncated to its first `max_phrases` phrases."""
        positions = self.anchors.at
        core_end_indices = np.searchsorted(positions, positions + self.core_bytes)
        max_end_indices = np.minimum(
            np.arange(len(positions)) + max_phrases, self._last_anchors
        )
        return self._hash_up_to(
            positions[np.minimum(core_end_indices, max_end_indices)]
        )

    def prefix_hashes(self) -> np.ndarray:
        """Hash the `window_bytes` bytes starting at each anchor, truncated at the end of the text."""
        return self._hash_up_to(
            np.minimum(self.anchors.at + self.window_bytes, self._text_ends)
        )

    def lead_hashes(self) -> np.ndarray:
        """Hash the bytes from the start of each anchor's first window up to the anchor."""
        return self._fingerprints.of(self.anchors.first, self.anchors.at)

    def contexts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte range each anchor's windows cover (shorter than a window if it has none)."""
        ends = np.minimum(self.anchors.stop - 1 + self.window_bytes, self._text_ends)
        return self.anchors.first, ends

    @cached_property
    def _fingerprints(self) -> KarpRabinHasher:
        return KarpRabinHasher(self.texts.values)

    def _hash_up_to(self, ends: np.ndarray) -> np.ndarray:
        return self._fingerprints.of(self.anchors.at, ends)
