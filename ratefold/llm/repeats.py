"""Exact substring deduplication using a distributed suffix array.

A window is a substring of exactly `min_bytes`. A suffix array over every byte would shuffle about
50 times the corpus size, so it is built over a reduced input that preserves every duplicate:

1. *Prefilter.* Equal windows contain the same seed, so text with no duplicate seed is dropped.
2. *Sort.* The remaining text is split into phrases, and the phrase-level suffixes are sorted.
3. *Compare neighbours.* Adjacent suffixes that share a full window and the few preceding bytes lie
   inside a duplicate span, so all but the earliest are removed. Those with a shorter match lie at
   the span's boundaries.
4. *Resolve boundaries* byte by byte, comparing only those neighbours.

Phrases and the prefixes of adjacent suffixes are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratefold.llm import ragged, words
from ratefold.llm.packets import (
    PACKET_SCHEMA,
    Route,
    DedupCache,
    make_packet,
    map_buckets,
    cogroup_buckets,
    coalesce_arrays,
    make_records,
    unpack_records,
)
from ratefold.llm.phrases import (
    GRAM_BYTES,
    KarpRabinHasher,
    PhraseSegmentation,
    find_anchors,
)
from ratefold.llm.ragged import Ragged
from ratefold.llm.rows import (
    Columns,
    annotate,
    attach,
    chunk_sized_batches,
    document_key,
    map_chunks,
)
from ratefold.llm.suffix_array import (
    LOW_BITS,
    LOW_MASK,
    build_shuffle_route,
    compute_suffix_ranks,
)
from ratefold.operators.materialize import (
    Measured,
    measure,
    prompt_shuffle_cleanup,
    stage,
)

MIN_WINDOW_BYTES = 2 * GRAM_BYTES
SORT_DEPTH = 9
TEXT_BYTES_PER_SEED_BUCKET = 1 << 22
SEEDS_PER_BATCH = 1 << 18
SHARD_BYTES = 1 << 20
# Approximate number of suffixes per byte-level comparison group, kept small so that each task gets
# several groups. Suffixes with the same core hash stay in one group, up to MAX_CANDIDATES.
SUFFIXES_PER_GROUP = 1 << 7
MAX_CANDIDATES = 1 << 10

# Sentinels used instead of a group id (the `lot` field): confirmed duplicate, or shuffle by window.
REPEATED, SCATTERED = -1, -2

MAX_DOC_ID = 2**63 - 1
DOCUMENT_ORDER = ["doc_id", "doc_hash", "start"]
SPANS_SCHEMA = "doc_id bigint, doc_hash bigint, start int, end int"

SEED_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        ("doc_hash", "i8"),
        ("start", "i4"),
        ("length", "i4"),
        ("repeats", "?"),
    ]
)
NEIGHBOUR_DTYPE = np.dtype(
    [("place", "u4"), ("core", "u4"), ("prefix", "u8"), ("lead", "u8")]
    + [("doc_id", "i8"), ("position", "i8")]
)
COMPARISON_DTYPE = np.dtype([("anchor", "u4"), ("lot", "i8")])


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` that also occurs earlier.

    Earlier means in a document with a smaller integer id, or at a lower offset in the same one.
    Matches may overlap, never cross documents, and are evaluated against the original input. Adds:

    - `removed_spans`: the maximal removed ranges, as `start` and `end` byte offsets;
    - `kept_bytes`: the remaining bytes;
    - `kept_text`: the remaining bytes as text, dropping characters split by a span boundary.

    A null text yields empty `kept_bytes` and a null `kept_text`. Null ids sort last. Rows with the
    same id and text count as one document and get the same result; rows that share only the id are
    ordered by a hash of the text. Empty input yields empty output, and existing columns with these
    three names are overwritten. Very long texts are prefiltered in slices; their duplicated
    portion needs about 40 bytes of memory per input byte.
    """
    spans = find_repeated_spans(docs, min_bytes, id_col, text_col)
    with_spans = attach(docs, spans, _sortable_document_key(id_col, text_col))
    with_spans = with_spans.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    return annotate(
        with_spans,
        "kept_bytes binary, kept_text string",
        _remove_spans,
        text_col,
        "removed_spans",
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int, id_col: str, text_col: str
) -> Measured:
    """Return `removed_spans` for each document that has at least one span to remove."""
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    key_cols = [
        column.alias(name)
        for name, column in _sortable_document_key(id_col, text_col).items()
    ]
    texts = docs.select(F.col(text_col).cast("binary").alias("bytes"), *key_cols)

    def encode_symbols(shard: int, passages: pa.Table) -> Columns:
        return make_packet(shard, _Shard(passages, min_bytes).phrases.symbols())

    def extract_contexts(_: int, passages: pa.Table, comparisons: pa.Table) -> Columns:
        return _Shard(passages, min_bytes).contexts(
            unpack_records(comparisons, COMPARISON_DTYPE)
        )

    with prompt_shuffle_cleanup(docs.sparkSession), chunk_sized_batches(
        docs.sparkSession
    ):
        shards = _find_candidate_passages(texts, min_bytes)
        suffix_ranks = compute_suffix_ranks(
            map_buckets(shards.rows, encode_symbols), SORT_DEPTH
        )
        comparisons = stage(_compare_suffixes(shards.rows, suffix_ranks, min_bytes))
        suffix_ranks.release()
        schema = f"{SPANS_SCHEMA}, bucket bigint, bytes binary"
        contexts = stage(
            cogroup_buckets(shards.rows, comparisons.rows, extract_contexts, schema)
        )
        shards.release()
        comparisons.release()
        duplicate_ranges = _find_ranges_to_remove(contexts.rows, min_bytes)
        spans = stage(
            _merge_ranges_by_key(
                duplicate_ranges, ["doc_id", "doc_hash"], "removed_spans"
            )
        )
        contexts.release()
    return spans


def _compare_suffixes(
    shards: DataFrame, suffix_ranks: Measured, min_bytes: int
) -> DataFrame:
    """Shuffle suffixes to their suffix array partition, compare them, and return results by shard."""
    suffix_route = build_shuffle_route(suffix_ranks, NEIGHBOUR_DTYPE)
    result_route = build_shuffle_route(suffix_ranks, COMPARISON_DTYPE)

    def emit_suffixes(shard: int, passages: pa.Table, packets: pa.Table) -> Columns:
        ranks = unpack_records(packets, np.int64)
        return suffix_route.deal(
            *_Shard(passages, min_bytes).in_suffix_order(shard, ranks)
        )

    def compare_partition(partition_id: int, packets: pa.Table) -> Columns:
        return result_route.deal(
            *_compare_neighbours(partition_id, unpack_records(packets, NEIGHBOUR_DTYPE))
        )

    suffix_array = suffix_route.relayed(
        cogroup_buckets(shards, suffix_ranks.rows, emit_suffixes)
    )
    return result_route.relayed(map_buckets(suffix_array, compare_partition))


def _sortable_document_key(id_col: str, text_col: str) -> dict:
    key = document_key(id_col, text_col)
    return key | {"doc_id": F.coalesce(key["doc_id"], F.lit(MAX_DOC_ID))}


def _find_candidate_passages(texts: DataFrame, min_bytes: int) -> Measured:
    """Return the passages whose windows contain a duplicate seed, in roughly equal-sized shards."""
    n_buckets = 1 + measure(texts.select("bytes")).n_bytes // TEXT_BYTES_PER_SEED_BUCKET
    route = Route(SEED_DTYPE, n_buckets)

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for seeds in coalesce_arrays(
            select_seeds_to_shuffle(batches, min_bytes), SEEDS_PER_BATCH
        ):
            yield route.deal(seeds, seeds["hash"] % np.uint64(n_buckets))

    def select_duplicate_seeds(_: int, packets: pa.Table) -> Columns:
        seeds = unpack_records(packets, SEED_DTYPE)
        _, group_ids, counts = np.unique(
            seeds["hash"], return_inverse=True, return_counts=True
        )
        duplicates = seeds[seeds["repeats"] | (counts[group_ids] > 1)]
        return route.deal(duplicates, duplicates["doc_hash"] % n_buckets)

    seeds = route.relayed(
        map_chunks(texts.select("bytes", "doc_hash"), PACKET_SCHEMA, emit_seeds)
    )
    seeds_by_doc = route.relayed(map_buckets(seeds, select_duplicate_seeds))
    schema = "doc_hash bigint, stretches array<struct<start: int, end: int>>"
    total_bytes = F.expr(
        "sum(aggregate(stretches, 0L, (total, s) -> total + s.end - s.start))"
    )
    candidates = stage(
        map_buckets(seeds_by_doc, _collect_candidate_ranges, schema), size=total_bytes
    )

    # Range-partition by document hash so that positions break ties on id in the same order as it.
    n_shards = 1 + (candidates.metrics["size"] or 0) // SHARD_BYTES
    shard_expr = (
        f"shiftright((shiftright(doc_hash, 33) + {1 << 30}) * {n_shards}, 31) AS bucket"
    )
    passages = (
        attach(texts, candidates, {"doc_hash": F.col("doc_hash")}, "inner")
        .selectExpr("doc_id", "doc_hash", "bytes", "inline(stretches)")
        .selectExpr(
            shard_expr,
            *DOCUMENT_ORDER,
            "substring(bytes, start + 1, end - start) AS bytes",
        )
    )
    shards = stage(passages.distinct())
    candidates.release()
    return shards


def select_seeds_to_shuffle(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[np.ndarray]:
    """Yield the seed records a task shuffles for the prefilter, given `bytes` and `doc_hash` chunks.

    Two occurrences prove that a seed is duplicated, so only those are sent to its bucket. Further
    occurrences are merged into ranges and keyed by document. Duplicate rows are skipped.
    """
    doc_cache = DedupCache()
    first_seen_cache = DedupCache()
    second_seen_cache = DedupCache()
    for batch in batches:
        new_docs = batch.filter(doc_cache.passes(batch["doc_hash"].to_numpy()))
        for seeds in _generate_seeds(new_docs, min_bytes):
            is_needed = first_seen_cache.passes(seeds["hash"])
            is_needed[~is_needed] = second_seen_cache.passes(seeds["hash"][~is_needed])
            yield np.append(
                seeds.compress(is_needed),
                _build_repeat_records(seeds.compress(~is_needed)),
            )


def _generate_seeds(batch: pa.RecordBatch, min_bytes: int) -> Iterator[np.ndarray]:
    """Yield one seed per run of windows, with the byte range they cover, one slice at a time."""
    texts = Ragged.of_bytes(batch["bytes"])
    seed_bytes = max(GRAM_BYTES, math.ceil(0.4 * min_bytes))
    for offset in range(0, len(texts.values), words.SLICE_BYTES):
        part = texts.between(offset, offset + words.SLICE_BYTES + min_bytes - 1)
        anchors = find_anchors(part, min_bytes - seed_bytes + 1, min_bytes)
        yield make_records(
            SEED_DTYPE,
            hash=KarpRabinHasher(part.values).of(anchors.at, anchors.at + seed_bytes),
            doc_hash=batch["doc_hash"].to_numpy()[anchors.rows],
            start=offset + anchors.first - texts.bounds[anchors.rows],
            length=anchors.stop - 1 - anchors.first + min_bytes,
        )


def _build_repeat_records(seeds: np.ndarray) -> np.ndarray:
    doc_hashes, doc_indices, starts, ends = _merge_seed_ranges(seeds)
    range_doc_hashes = doc_hashes[doc_indices]
    return make_records(
        SEED_DTYPE,
        hash=range_doc_hashes.view(np.uint64),
        doc_hash=range_doc_hashes,
        start=starts,
        length=ends - starts,
        repeats=1,
    )


def _collect_candidate_ranges(_: int, packets: pa.Table) -> Columns:
    doc_hashes, doc_indices, starts, ends = _merge_seed_ranges(
        unpack_records(packets, SEED_DTYPE)
    )
    ranges = ragged.lists(
        doc_indices, len(doc_hashes), ragged.to_struct_array(start=starts, end=ends)
    )
    return {"doc_hash": doc_hashes, "stretches": ranges}


def _merge_seed_ranges(seeds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct document hashes and each merged range's document index, start and end."""
    doc_hashes, doc_indices = np.unique(seeds["doc_hash"], return_inverse=True)
    return doc_hashes, *ragged.merge_ranges(
        doc_indices, seeds["start"], seeds["start"] + seeds["length"]
    )


class _Shard:
    """The passages that form one input string of the suffix array, segmented into phrases."""

    def __init__(self, passages: pa.Table, min_bytes: int):
        self.passages = passages.sort_by(
            _ascending_sort_keys("doc_hash", "doc_id", "start")
        )
        self.phrases = PhraseSegmentation(
            Ragged.of_bytes(self.passages["bytes"].combine_chunks()), min_bytes
        )

    def in_suffix_order(
        self, shard: int, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a record and a suffix array partition id for each anchor that has windows."""
        neighbours = make_records(
            NEIGHBOUR_DTYPE,
            place=ranks & LOW_MASK,
            core=self.phrases.core_hashes(SORT_DEPTH) >> np.uint64(32),
            prefix=self.phrases.prefix_hashes(),
            lead=self.phrases.lead_hashes(),
            doc_id=self.passages["doc_id"].to_numpy()[self.phrases.anchors.rows],
            position=(shard << LOW_BITS) + np.arange(len(ranks)),
        )
        starts, ends = self.phrases.contexts()
        has_windows = ends - starts >= self.phrases.window_bytes
        return neighbours[has_windows], ranks[has_windows] >> LOW_BITS

    def contexts(self, comparisons: np.ndarray) -> Columns:
        """Return the byte ranges of the compared anchors' windows, with bytes for unresolved ones."""
        texts = self.phrases.texts
        comparisons = comparisons.take(np.argsort(comparisons["anchor"]))
        ranges = (self.phrases.anchors.rows, *self.phrases.contexts())
        is_confirmed = comparisons["lot"] == REPEATED
        confirmed_ranges = ragged.merge_ranges(
            *(values[comparisons["anchor"][is_confirmed]] for values in ranges)
        )
        row_ids, starts, ends = (
            np.append(merged, values[comparisons["anchor"][~is_confirmed]])
            for merged, values in zip(confirmed_ranges, ranges, strict=True)
        )
        group_ids = np.append(
            np.full(len(confirmed_ranges[0]), REPEATED),
            comparisons["lot"][~is_confirmed],
        )
        offsets = self.passages["start"].to_numpy()[row_ids] - texts.bounds[row_ids]
        unresolved_bytes = ragged.gather_slices(
            texts.values, starts, np.where(group_ids == REPEATED, starts, ends)
        )
        return {
            "doc_id": self.passages["doc_id"].to_numpy()[row_ids],
            "doc_hash": self.passages["doc_hash"].to_numpy()[row_ids],
            "start": starts + offsets,
            "end": ends + offsets,
            "bucket": group_ids,
            "bytes": unresolved_bytes.to_binary(),
        }


def _compare_neighbours(
    partition_id: int, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compare adjacent suffixes in one partition and return the results with their shard ids."""
    suffixes = suffixes.take(np.lexsort([suffixes["position"], suffixes["place"]]))
    core_ids = np.cumsum(ragged.change_mask(suffixes["core"])) - 1
    prefix_ids = np.cumsum(ragged.change_mask(core_ids, suffixes["prefix"]))

    sort_indices = np.lexsort(
        [suffixes["position"], suffixes["doc_id"], suffixes["lead"], prefix_ids]
    )
    suffixes = suffixes.take(sort_indices)
    is_first = ragged.change_mask(prefix_ids, suffixes["lead"])

    # First occurrences may still share individual windows with other suffixes of the same core.
    # Runs that may cross a partition boundary or are too large for a group are shuffled by window.
    n_candidates = np.bincount(core_ids[is_first])
    group_ids = (partition_id << LOW_BITS) + np.cumsum(
        n_candidates * (n_candidates > 1)
    ) // SUFFIXES_PER_GROUP
    group_ids[n_candidates > MAX_CANDIDATES] = SCATTERED
    group_ids[[0, -1]] = SCATTERED
    should_emit = ~is_first | ((n_candidates > 1) | (group_ids == SCATTERED))[core_ids]
    positions = suffixes["position"][should_emit]
    results = np.where(is_first, group_ids[core_ids], REPEATED)[should_emit]
    return (
        make_records(COMPARISON_DTYPE, anchor=positions & LOW_MASK, lot=results),
        positions >> LOW_BITS,
    )


def _find_ranges_to_remove(contexts_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the confirmed duplicate ranges plus any later occurrences among unresolved windows."""

    def find_duplicate_windows(_: int, group: pa.Table) -> Columns:
        group = group.sort_by(_ascending_sort_keys(*DOCUMENT_ORDER))
        contexts = Ragged.of_bytes(group["bytes"].combine_chunks())
        windows = ragged.window_starts(contexts.bounds, min_bytes)
        window_ids = ragged.factorize_windows(
            contexts.values, windows.values, min_bytes
        )
        is_duplicate = ~ragged.change_mask(np.maximum.accumulate(window_ids))
        row_ids = windows.owners()[is_duplicate]
        starts = (
            windows.values[is_duplicate]
            - contexts.bounds[row_ids]
            + group["start"].to_numpy()[row_ids]
        )
        row_ids, starts, ends = ragged.merge_ranges(row_ids, starts, starts + min_bytes)
        key = {name: group[name].to_numpy()[row_ids] for name in ("doc_id", "doc_hash")}
        return key | {"start": starts, "end": ends}

    windows = (
        contexts_df.where(F.col("bucket") == SCATTERED)
        .withColumn(
            "skip", F.explode(F.expr(f"sequence(0, end - start - {min_bytes})"))
        )
        .withColumn("bytes", F.expr(f"substring(bytes, skip + 1, {min_bytes})"))
        .withColumn("start", F.expr("start + skip"))
        .withColumn("end", F.col("start") + min_bytes)
    )
    first_occurrences = windows.groupBy("bytes").agg(
        F.min(F.struct(*DOCUMENT_ORDER)).alias("first")
    )
    shuffled_dups = windows.join(
        first_occurrences.select("first.*"), DOCUMENT_ORDER, "left_anti"
    )
    confirmed_dups = contexts_df.where(F.col("bucket") == REPEATED)
    grouped_dups = map_buckets(
        contexts_df.where("bucket >= 0"), find_duplicate_windows, SPANS_SCHEMA
    )
    return grouped_dups.union(confirmed_dups.select(grouped_dups.columns)).union(
        shuffled_dups.select(grouped_dups.columns)
    )


def _merge_ranges_by_key(
    ranges: DataFrame, key_cols: list[str], output_col: str
) -> DataFrame:
    """Merge overlapping or adjacent ranges and collect them into one row per key."""
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_run_ids = flagged.withColumn("run", F.count_if("opens").over(window_spec))
    runs = with_run_ids.groupBy(*key_cols, "run").agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return runs.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list("span")).alias(output_col)
    )


def _remove_spans(texts: pa.Array, removed_spans: pa.Array) -> Columns:
    kept_bytes, kept_text = [], []
    encoded = texts.cast(pa.large_binary()).to_pylist()
    for text, spans in zip(encoded, removed_spans.to_pylist(), strict=True):
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), None]
        segments = [
            (text or b"")[start:end] for start, end in zip(starts, ends, strict=True)
        ]
        kept_bytes.append(b"".join(segments))
        decoded = "".join(segment.decode(errors="ignore") for segment in segments)
        kept_text.append(None if text is None else decoded)
    return {"kept_bytes": kept_bytes, "kept_text": kept_text}


def _ascending_sort_keys(*names: str) -> list[tuple[str, str]]:
    return [(name, "ascending") for name in names]
