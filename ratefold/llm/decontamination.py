"""Detect benchmark contamination in a single scan, using one automaton for all benchmark items.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Matching therefore ignores ASCII case, punctuation and whitespace.
"""

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.llm import ragged
from ratefold.llm.automaton import UNKNOWN_SYMBOL, Automaton
from ratefold.llm.ragged import Ragged
from ratefold.llm.rows import Columns, annotate, attach, document_key, share
from ratefold.llm.words import (
    ASCII_SEPARATOR_BOUNDARY,
    NOT_ASCII_SEPARATOR,
    Words,
    ascii_lowered,
    dictionary_encode_words,
    is_utf8_start_byte,
    split_words,
    iter_text_slices,
)
from ratefold.operators.materialize import Measured, measure, stage

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Memory per word for the automaton and the window-to-item index, excluding the word's own text.
BYTES_PER_WORD = 40
WORDS_PER_STEP = 1 << 19

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
REPORT_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    max_automaton_bytes: int = 512 << 20,
) -> DataFrame:
    """Flag every word covered by a match of `window_words` consecutive words of a benchmark item.

    Each of `item_text_cols`, such as a question and its answer, is windowed separately; a value
    with fewer words forms a single window. Adds these columns:

    - `n_words`, `n_hit` and `contaminated`, which is true if any word matched;
    - `hit_spans`: runs of matched words, as `start` and `end` character offsets in the input text;
    - `item_ids`: the distinct ids of the matched items, as sorted strings.

    Null document and item texts have no words. Items with a null id match but are not listed, and
    items that share a window are all listed. Duplicate items count once; duplicate documents are
    each reported. An empty benchmark gives no hits, and empty `docs` gives no rows. Input columns
    with the names above are overwritten. Very long texts are read in slices and use about 50 bytes
    per word.

    The automaton uses up to eight times the benchmark's size, on the driver and in every Python
    worker, so the default `max_automaton_bytes` fits about 60 MB of items. Larger benchmarks are
    sharded, with the same result: each shard rescans `docs` and retains only its hits.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    item_texts = F.explode(F.array(*item_text_cols)).alias("text")
    items_df = benchmark.select(
        F.col(item_id_col).cast("string").alias("item_id"), item_texts
    )
    items = measure(
        items_df, n_words=F.sum(F.regexp_count("text", F.lit(WORD_PATTERN)))
    )
    n_bytes = items.n_bytes + BYTES_PER_WORD * (items.metrics["n_words"] or 0)
    n_shards = 1 + n_bytes // max_automaton_bytes

    def broadcast_index(shard: int) -> Broadcast:
        shard_df = items.rows.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        return share(
            docs.sparkSession,
            _BenchmarkIndex(shard_df.distinct().toArrow(), window_words),
        )

    if n_shards == 1:
        return _scan_documents(docs, broadcast_index(0), text_col)
    join_key = document_key(id_col, text_col)
    texts_df = docs.select(*join_key.values(), text_col).toDF(*join_key, "text")
    prior_hits = _find_hits_by_document(
        texts_df, map(broadcast_index, range(1, n_shards))
    )
    return _scan_documents(
        attach(docs, prior_hits, join_key),
        broadcast_index(0),
        text_col,
        "hit_spans",
        "item_ids",
    )


def _scan_documents(
    docs: DataFrame, index: Broadcast, text_col: str, *prior_hit_cols: Column | str
) -> DataFrame:
    def scan_batch(*columns: pa.Array) -> Columns:
        return index.value.scan(*columns)

    prior_hit_cols = prior_hit_cols or (
        F.array().cast(SPANS_TYPE),
        F.array().cast("array<string>"),
    )
    annotated_df = annotate(docs, REPORT_SCHEMA, scan_batch, text_col, *prior_hit_cols)
    return annotated_df.withColumn("contaminated", F.col("n_hit") > 0)


def _find_hits_by_document(
    texts_df: DataFrame, indexes: Iterator[Broadcast]
) -> Measured:
    """Merge `hit_spans` and `item_ids` across all indexes, holding one in memory at a time."""
    key_cols = texts_df.drop("text").columns
    hit_cols = ["hit_spans", "item_ids"]
    shard_hits = []
    for index in indexes:
        hits_df = _scan_documents(texts_df, index, "text").where("contaminated")
        shard_hits.append(stage(hits_df.select(*key_cols, *hit_cols).distinct()))
        index.destroy()
    all_hits_df = functools.reduce(
        DataFrame.union, (shard.rows for shard in shard_hits)
    )
    agg_exprs = (F.flatten(F.collect_list(name)).alias(name) for name in hit_cols)
    merged = stage(all_hits_df.groupBy(*key_cols).agg(*agg_exprs))
    for shard in shard_hits:
        shard.release()
    return merged


class _BenchmarkIndex:
    """An automaton over all benchmark windows, plus an inverted index from window to items."""

    def __init__(self, items: pa.Table, window_words: int):
        slices = _normalise_and_tokenize(items["text"].combine_chunks())
        symbols, self._vocabulary = dictionary_encode_words(
            words for _, words in slices
        )
        self._item_ids = items["item_id"].to_pylist()
        self._automaton = Automaton(symbols, window_words)
        item_indices, pattern_ids = self._automaton.patterns()
        order = np.argsort(pattern_ids)
        self._window_names = pattern_ids[order]
        self._window_items = item_indices.astype(np.int32)[order]

    def scan(
        self, column: pa.Array, prior_spans: pa.Array, prior_ids: pa.Array
    ) -> Columns:
        """Return the report columns for these texts, merged with hits from other shards."""
        texts, word_starts, word_ends, text_offsets = self._read(column)
        matched_ids = [set(ids or ()) for ids in prior_ids.to_pylist()]
        base_offsets = text_offsets[pc.list_parent_indices(prior_spans).to_numpy()]
        span_fields = prior_spans.flatten().flatten()
        hits = [
            [
                word_starts.searchsorted(field.to_numpy() + base_offsets)
                for field in span_fields
            ]
        ]
        for doc_indices, starts, ends, pattern_ids in self._matches(texts):
            hits.append(ragged.merge_ranges(doc_indices, starts, ends)[1:])
            for doc_index, item_index in self._items_by_text(doc_indices, pattern_ids):
                matched_ids[doc_index].add(self._item_ids[item_index])

        starts, ends = np.concatenate(hits, axis=1)
        doc_indices, starts, ends = ragged.merge_ranges(
            texts.row_at(starts), starts, ends
        )
        spans = ragged.to_struct_array(
            start=word_starts[starts] - text_offsets[doc_indices],
            end=word_ends[ends - 1] - text_offsets[doc_indices],
        )
        return {
            "n_words": texts.lengths,
            "n_hit": np.bincount(doc_indices, ends - starts, len(texts)).astype(
                np.int64
            ),
            "hit_spans": ragged.lists(doc_indices, len(texts), spans),
            "item_ids": [sorted(ids - {None}) for ids in matched_ids],
        }

    def _read(
        self, column: pa.Array
    ) -> tuple[Ragged, np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts encoded as symbols, word start and end offsets, and text start offsets.

        Offsets are character positions in the concatenation of all texts.
        """
        symbols = []
        starts = []
        ends = []
        text_offsets = np.zeros(len(column) + 1, np.int64)
        for texts, words in _normalise_and_tokenize(column):
            word_ids = pc.index_in(
                words.spellings.to_binary(), self._vocabulary
            ).fill_null(UNKNOWN_SYMBOL)
            symbols.append(Ragged(word_ids.to_numpy(), words.bounds))
            continuation_bytes_before = np.flatnonzero(
                ~is_utf8_start_byte(texts.values)
            ).searchsorted
            for char_offsets, byte_offsets in (
                (starts, words.starts),
                (ends, words.ends),
            ):
                char_offsets.append(
                    text_offsets[-1]
                    + byte_offsets
                    - continuation_bytes_before(byte_offsets)
                )
            text_offsets += texts.bounds - continuation_bytes_before(texts.bounds)
        return (
            Ragged.of_slices(symbols),
            np.concatenate(starts),
            np.concatenate(ends),
            text_offsets,
        )

    def _matches(self, texts: Ragged) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each match's text index, word start, word end and pattern id, per overlapping chunk."""
        for offset in range(0, len(texts.values), WORDS_PER_STEP):
            chunk = texts.between(
                offset, offset + WORDS_PER_STEP + self._automaton.width - 1
            )
            starts, ends, pattern_ids = self._automaton.matches(chunk)
            yield chunk.row_at(starts), offset + starts, offset + ends, pattern_ids

    def _items_by_text(
        self, doc_indices: np.ndarray, pattern_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        doc_indices, starts = _distinct_pairs(
            doc_indices, self._window_names.searchsorted(pattern_ids)
        )
        stops = self._window_names.searchsorted(self._window_names[starts], "right")
        items = ragged.gather_slices(self._window_items, starts, stops)
        return zip(
            *_distinct_pairs(doc_indices[items.owners()], items.values), strict=True
        )


def _normalise_and_tokenize(column: pa.Array) -> Iterator[tuple[Ragged, Words]]:
    for texts in map(ascii_lowered, iter_text_slices(column, ASCII_SEPARATOR_BOUNDARY)):
        yield texts, split_words(texts, NOT_ASCII_SEPARATOR[texts.values])


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
