"""Detect periodic runs in text: spans where a word sequence repeats consecutively, at any period.

Checking every period would take quadratic time, so only the shortest are scanned directly. The rest
are grouped into scales `[P, 2P)`, one for each power of two `P`. At each scale, every position gets
the hash of the next `2P` words, and the minimizers are the positions with the smallest hash in some
window of `2P` positions.

Inside a run with a period in that range, every window contains all rotations of the repeating unit,
and they are all distinct. Every occurrence of the minimum-hash rotation is thus a minimizer, with
none in between, and four repeats guarantee two occurrences. Adjacent minimizers with equal hashes
therefore seed every run, and their distance is its period. Seeds are extended by comparing the
actual words, so there are no false positives, and a run can only be missed if two rotations of its
unit have a 64-bit hash collision.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.llm import ragged
from ratefold.llm.ragged import HASH_MULTIPLIER, Ragged
from ratefold.llm.rows import Columns, annotate
from ratefold.llm.words import (
    WHITESPACE_BOUNDARY,
    dictionary_encode_words,
    spaced_words,
    iter_text_slices,
)

MIN_REPEATS_LOWER_BOUND = 4
# Must be a power of two. Below it, scanning each period directly is cheaper than using minimizers.
FIRST_SCALE = 16

RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"


def find_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6, text_col: str = "text"
) -> DataFrame:
    """Find all periodic runs in each text. Words are split on ASCII whitespace and case-sensitive.

    A run is a maximal span of at least `min_words` words whose smallest period repeats at least
    `min_repeats` times. Runs may overlap or nest. Adds these columns:

    - `runs`: `start` (0-based word index), `length` and `period`, sorted by start and then period;
    - `n_words`: the total word count;
    - `n_dropped`: the number of words that fall in any run after its first period;
    - `collapsed_text`: the remaining words, joined by single spaces.

    A null or empty text has no words, no runs and an empty `collapsed_text`. Duplicate rows are
    processed independently, empty input gives empty output, and existing columns with these four
    names are overwritten. Requires no shuffle. A very long text uses about 60 bytes of memory per
    word.
    """
    _validate_min_repeats(min_repeats)

    def find_batch_runs(column: pa.Array) -> Columns:
        slices = map(Ragged.of_bytes, iter_text_slices(column, WHITESPACE_BOUNDARY))
        texts, vocabulary = dictionary_encode_words(map(spaced_words, slices))
        starts, ends, periods = find_runs_in_arrays(texts, min_repeats, min_words)
        row_indices = texts.row_at(starts)
        runs = ragged.to_struct_array(
            start=starts - texts.bounds[row_indices],
            length=ends - starts,
            period=periods,
        )
        keep_mask = ~ragged.coverage_mask(starts + periods, ends, len(texts.values))
        n_kept = ragged.sums(keep_mask, texts.bounds)
        words = vocabulary.take(texts.values[keep_mask])
        collapsed = pc.binary_join(
            pa.LargeListArray.from_arrays(ragged.lengths_to_bounds(n_kept), words),
            pa.scalar(b" ", words.type),
        )
        return {
            "runs": ragged.lists(row_indices, len(texts), runs),
            "n_words": texts.lengths,
            "n_dropped": texts.lengths - n_kept,
            "collapsed_text": collapsed.view(pa.large_string()),
        }

    schema = f"runs array<{RUN_TYPE}>, n_words bigint, n_dropped bigint, collapsed_text string"
    return annotate(docs, schema, find_batch_runs, text_col)


def remove_loops(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6, text_col: str = "text"
) -> DataFrame:
    """Remove the words that `find_runs` drops from each text, preserving the remaining whitespace.

    Each dropped word is removed with its leading whitespace, so a line break after a run is kept.
    Texts without runs are returned byte for byte, and nulls stay null. Duplicate rows are processed
    independently, empty input gives empty output, and other columns are unchanged. Requires no
    shuffle. A very long text is searched in full, using memory proportional to its length.
    """
    _validate_min_repeats(min_repeats)

    def remove_batch_loops(column: pa.Array) -> Columns:
        texts, byte_sizes = _tokenize_with_byte_sizes(column)
        starts, ends, periods = find_runs_in_arrays(texts, min_repeats, min_words)
        drop_mask = ragged.coverage_mask(starts + periods, ends, len(byte_sizes))
        utf8 = Ragged.of_bytes(column)
        lengths = utf8.lengths - ragged.sums(byte_sizes * drop_mask, texts.bounds)
        cleaned = Ragged.of_lengths(
            utf8.values[np.repeat(~drop_mask, byte_sizes)], lengths
        ).to_binary()
        return {
            text_col: pc.if_else(
                column.is_valid(), cleaned.view(pa.large_string()), None
            )
        }

    return annotate(docs, f"`{text_col}` string", remove_batch_loops, text_col)


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length/period ratio (first on ties), or null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period <= best.length * run.period, best
        ).otherwise(run)

    return F.aggregate(runs, F.lit(None).cast(RUN_TYPE), pick_more_repeated)


def find_runs_in_arrays(
    texts: Ragged, min_repeats: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and period of every run in rows of non-negative integers, in order."""
    # Insert a unique sentinel at each row boundary so all rows can be searched as one sequence.
    sentinel_ids = np.arange(len(texts.bounds))
    symbols = np.insert(texts.values, texts.bounds, -1 - sentinel_ids)
    max_period = int(texts.lengths.max(initial=0)) // min_repeats
    span_batches = [np.zeros((3, 0), np.int64)]
    for starts, ends, periods in _find_periodic_spans(symbols, max_period):
        long_enough = ends - starts >= np.maximum(min_words, min_repeats * periods)
        span_batches.append(np.stack([starts, ends, periods])[:, long_enough])
    starts, ends, periods = spans = np.concatenate(span_batches, axis=1)
    starts, ends, periods = spans[:, np.lexsort([periods, starts])]
    # Deduplicate: a run is also found at multiples of its period, with the same start and end.
    is_primitive = ragged.change_mask(starts, ends)
    n_sentinels = np.searchsorted(texts.bounds + sentinel_ids, starts[is_primitive])
    return (
        starts[is_primitive] - n_sentinels,
        ends[is_primitive] - n_sentinels,
        periods[is_primitive],
    )


def _validate_min_repeats(min_repeats: int) -> None:
    if min_repeats < MIN_REPEATS_LOWER_BOUND:
        raise ValueError(f"min_repeats must be at least {MIN_REPEATS_LOWER_BOUND}")


def _tokenize_with_byte_sizes(column: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the texts as word IDs, and each word's size in bytes including leading whitespace.

    The sizes have one extra entry at the end for any trailing bytes.
    """
    slices = [
        Ragged.of_bytes(text_slice)
        for text_slice in iter_text_slices(column, WHITESPACE_BOUNDARY)
    ]
    *offsets, total_bytes = ragged.lengths_to_bounds(
        [len(text_slice.values) for text_slice in slices]
    )
    word_slices = [spaced_words(text_slice) for text_slice in slices]
    ends = np.concatenate(
        [
            words.ends + offset
            for words, offset in zip(word_slices, offsets, strict=True)
        ]
    )
    return dictionary_encode_words(word_slices)[0], np.diff(
        ends, prepend=0, append=total_bytes
    )


def _find_periodic_spans(symbols: np.ndarray, max_period: int) -> Iterator[np.ndarray]:
    """Yield the starts, ends and periods of maximal periodic spans, a superset of the runs."""
    for period in range(1, min(FIRST_SCALE, max_period + 1)):
        yield _scan_period(symbols, period)
    hashes = _mix_hashes(symbols.astype(np.uint64))
    ngram_size = 1
    while FIRST_SCALE <= max_period >= ngram_size:
        hashes = _mix_hashes(
            hashes[:-ngram_size] * HASH_MULTIPLIER + hashes[ngram_size:]
        )
        scale = ngram_size
        ngram_size = 2 * ngram_size
        if scale >= FIRST_SCALE:
            yield _extend_seeds(symbols, *_find_seeds(hashes, scale))


def _scan_period(symbols: np.ndarray, period: int) -> np.ndarray:
    is_match = symbols[:-period] == symbols[period:]
    starts, stops = (np.flatnonzero(is_match[:-1] != is_match[1:]) + 1).reshape(-1, 2).T
    return np.stack([starts, stops + period, np.full_like(starts, period)])


def _find_seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and periods of the seeds at this scale.

    A seed is a minimizer whose successor has the same hash, at a distance in `[scale, 2 * scale)`.
    """
    window = 2 * scale
    # A position is a minimizer if its hash equals the largest minimum of the windows containing it.
    minima = np.pad(_sliding_extreme(np.minimum, hashes, window), window - 1)
    minimizers = np.flatnonzero(_sliding_extreme(np.maximum, minima, window) == hashes)
    distances = np.diff(minimizers)
    in_scale = (scale <= distances) & (distances < window)
    positions = minimizers[:-1][in_scale]
    distances = distances[in_scale]
    same_hash = hashes[positions] == hashes[positions + distances]
    return positions[same_hash], distances[same_hash]


def _extend_seeds(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Extend each seed in both directions, skipping those covered by a span of the same period."""
    spans, end_by_period = [], {}
    for pos, period in zip(positions.tolist(), periods.tolist(), strict=True):
        if (next_pos := pos + period) > end_by_period.get(period, 0):
            start = pos - _common_prefix_length(
                symbols[:pos][::-1], symbols[:next_pos][::-1]
            )
            end_by_period[period] = next_pos + _common_prefix_length(
                symbols[pos:], symbols[next_pos:]
            )
            spans.append((start, end_by_period[period], period))
    return np.array(spans, np.int64).reshape(-1, 3).T


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length, comparing doubling chunks so cost scales with the result."""
    start, max_length = 0, min(len(left), len(right))
    while start < max_length:
        stop = min(max_length, 2 * start + 64)
        if (mismatches := left[start:stop] != right[start:stop]).any():
            return start + int(mismatches.argmax())
        start = stop
    return max_length


def _sliding_extreme(
    min_or_max: np.ufunc, values: np.ndarray, window: int
) -> np.ndarray:
    """Return the sliding-window minimum or maximum. `window` must be a power of two."""
    for level in range(window.bit_length() - 1):
        values = min_or_max(values[: -(1 << level)], values[1 << level :])
    return values


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the hash bits in place, since a purely linear hash collides on some regular sequences."""
    for _ in range(2):
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
