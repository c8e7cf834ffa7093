"""Near-duplicate groups by SimHash (Charikar, 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their eight bytes. The index
maps (position, byte) to fingerprints. Scanning its posting lists counts the matching bytes of each
pair, and candidates that reach the minimum are verified by exact Hamming distance.

A global posting list would hold 1/256 of the corpus, so the index is sharded: a shard contains the
fingerprints that are equal under one bit mask, and the masks are chosen so that every close pair
shares at least one shard. Oversized shards are split into finer ones with the same guarantee.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.llm import ragged
from ratefold.llm.components import connected_components, reduce_to_star_edges
from ratefold.llm.packets import map_buckets
from ratefold.llm.ragged import Ragged
from ratefold.llm.rows import Columns, annotate, attach, document_key
from ratefold.llm.words import (
    WHITESPACE_BOUNDARY,
    SPACE,
    ascii_lowered,
    spaced_words,
    iter_text_slices,
)
from ratefold.operators.lookup import lookup, lookup_unskewed
from ratefold.operators.materialize import Measured, stage

FINGERPRINT_BYTES = 8
HASH_SEED = 42
MAX_SHARD_SIZE = 256
ENTRIES_PER_BUCKET = 1 << 16
# Whole shards are processed in batches of roughly this many potential pairs.
PAIRS_PER_STEP = 1 << 18

# Vote for each byte value and bit position: 1 if the bit is set, else -1.
BIT_VOTES_BY_BYTE = 2 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit `fingerprint` column: the bitwise majority vote of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` is
    a single shingle. Null texts and texts without words get fingerprint 0, and a tied vote gives a
    0 bit. Very long texts are processed in slices, with constant extra memory. Duplicate rows are
    preserved, empty input gives empty output, and an existing `fingerprint` column is replaced.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {"fingerprint": _fingerprints(texts, shingle_words)}

    return annotate(docs, "fingerprint bigint", compute_fingerprints, text_col)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `doc_hash`, `fingerprint` and `component_id` for each input row.

    Fingerprints are linked when they differ in at most `max_distance` bits, and `component_id` is
    the smallest integer id in the connected component. All texts without words form one group.
    Duplicate rows are preserved. Null ids are ignored, so `component_id` is null only when every id
    in the group is null.

    Empty input gives empty output. Other input columns are dropped to avoid shuffling text; join
    the groups back on `doc_id` and `doc_hash`, which form the `document_key`.
    """
    doc_fingerprints, roots = _group_fingerprints(
        docs, shingle_words, max_distance, id_col, text_col
    )
    per_root = roots.rows.groupBy("root").agg(
        F.min("first")["doc_id"].alias("component_id"), F.count("*").alias("n")
    )
    component_ids = stage(per_root)
    labelled = lookup(
        roots.rows.drop("n"), component_ids, "root", key_counts=component_ids.rows
    )
    labels = stage(labelled.select("fingerprint", "component_id"))
    return lookup(doc_fingerprints, labels, "fingerprint", key_counts=roots.rows)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to exactly one row with the smallest id.

    Ties are broken by a hash of the text. All input columns are preserved, regardless of name.
    """
    doc_fingerprints, roots = _group_fingerprints(
        docs, shingle_words, max_distance, id_col, text_col
    )
    join_key = document_key(id_col, text_col)
    first_docs = roots.rows.groupBy("root").agg(F.min("first").alias("first"))
    retained_keys = stage(first_docs.select("first.doc_id", "first.doc_hash"))
    retained_docs = attach(docs, retained_keys, join_key, "left_semi")
    if doc_fingerprints.groupBy(*join_key).count().where("count > 1").isEmpty():
        return retained_docs
    keyed_docs = retained_docs.select(
        F.struct(*join_key.values()).alias("key"), F.struct("*").alias("row")
    )
    return keyed_docs.dropDuplicates(["key"]).select("row.*")


def find_near_duplicate_links(fingerprints: Measured, max_distance: int) -> DataFrame:
    """Return edges (`node`, `other`) between distinct fingerprints.

    The edges produce the same connected components as the full set of close pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BYTES - 1}")

    def link_bucket(_: int, entries: pa.Table) -> Columns:
        masks, simhashes = (
            entries[name].to_numpy() for name in ("mask", "fingerprint")
        )
        return dict(
            zip(
                ("node", "other"),
                _link_shards(masks, simhashes, max_distance),
                strict=True,
            )
        )

    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in _initial_masks(max_distance))
    )
    entries = _build_index_entries(fingerprints.rows, masks)
    n_entries = fingerprints.n_rows * len(_initial_masks(max_distance))
    within_limit_dfs = []
    while (oversized := _find_oversized_shards(entries, max_distance)).n_rows:
        shard_key = ["mask", "value"]
        shard_sizes = oversized.rows
        within_limit_dfs.append(
            lookup(entries, oversized, shard_key, "left_anti", shard_sizes)
        )
        oversized_entries = lookup(entries, oversized, shard_key, "inner", shard_sizes)
        refined = stage(_build_index_entries(oversized_entries, "finer").distinct())
        entries, n_entries = refined.rows, n_entries + refined.n_rows
    for within_limit_df in within_limit_dfs:
        entries = entries.unionByName(within_limit_df)
    bucket = F.pmod(
        F.xxhash64("mask", "value"), F.lit(1 + n_entries // ENTRIES_PER_BUCKET)
    )
    bucketed = entries.select(bucket.alias("bucket"), "mask", "fingerprint")
    return map_buckets(bucketed, link_bucket, "node bigint, other bigint")


def _fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    bit_votes = np.zeros((len(column), FINGERPRINT_BYTES, 8), np.int64)
    for row_ids, hashes in _shingle_hashes(column, shingle_words):
        hash_bytes = _to_byte_matrix(hashes)
        for position in range(FINGERPRINT_BYTES):
            counts = np.bincount(
                row_ids * 256 + hash_bytes[:, position], minlength=len(column) * 256
            )
            bit_votes[:, position] += counts.reshape(-1, 256) @ BIT_VOTES_BY_BYTE
    return np.packbits(bit_votes > 0, bitorder="little").view("<i8")


def _shingle_hashes(
    column: pa.Array, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash of every shingle, one text slice at a time.

    Trailing words carry over to the next slice so that shingles can span slice boundaries.
    """
    word_counts = np.zeros(len(column), np.int64)
    row_ids = np.zeros(0, np.int64)
    word_buffer = Ragged.of_lengths(np.zeros(0, np.uint8), [])
    for text_slice in iter_text_slices(column, WHITESPACE_BOUNDARY):
        words = spaced_words(ascii_lowered(text_slice))
        word_counts += words.counts
        tail_indices = np.arange(max(0, len(row_ids) - shingle_words + 1), len(row_ids))
        carryover = word_buffer.take(tail_indices)
        new_words = words.spellings
        word_buffer = Ragged.of_lengths(
            np.append(
                carryover.values,
                np.insert(new_words.values, new_words.bounds[1:], SPACE),
            ),
            np.append(carryover.lengths, new_words.lengths + 1),
        )
        row_ids = np.append(row_ids[tail_indices], words.owners())
        first_words = np.flatnonzero(
            row_ids[: max(0, len(row_ids) - shingle_words + 1)]
            == row_ids[shingle_words - 1 :]
        )
        starts = word_buffer.bounds[first_words]
        ends = word_buffer.bounds[first_words + shingle_words] - 1
        yield row_ids[first_words], ragged.hash_slices(
            word_buffer.values, starts, ends, HASH_SEED
        )

    short_rows = np.flatnonzero((word_counts > 0) & (word_counts < shingle_words))
    texts = column.take(short_rows).cast(pa.large_binary()).to_pylist()
    hashes = (
        xxhash.xxh64_intdigest(b" ".join(text.lower().split()), HASH_SEED)
        for text in texts
    )
    yield short_rows, np.fromiter(hashes, np.uint64)


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, Measured]:
    """Return per-row fingerprints, and each fingerprint's `root`, `first` document and count `n`."""
    key_cols = [
        column.alias(name) for name, column in document_key(id_col, text_col).items()
    ]
    texts = docs.select(*key_cols, F.col(text_col).alias("text"))
    doc_fingerprints = stage(with_fingerprints(texts, shingle_words).drop("text")).rows
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "doc_hash")
    )
    distinct = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            first_doc.alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(find_near_duplicate_links(distinct, max_distance))
    components = components.view(
        components.rows.withColumnRenamed("node", "fingerprint")
    )
    with_roots = lookup_unskewed(distinct.rows, components, "fingerprint")
    return doc_fingerprints, stage(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )


def _initial_masks(max_distance: int) -> list[int]:
    """Choose byte-aligned masks such that any `max_distance` differing bytes miss at least one."""
    n_shared = FINGERPRINT_BYTES - max_distance
    mask_width = max(1, n_shared - 2)
    candidates = [
        set(positions)
        for positions in itertools.combinations(range(FINGERPRINT_BYTES), mask_width)
    ]
    uncovered = [
        set(positions)
        for positions in itertools.combinations(range(FINGERPRINT_BYTES), n_shared)
    ]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(candidate <= shared for shared in uncovered),
        )
        uncovered = [shared for shared in uncovered if not best <= shared]
        mask = bytes(
            0xFF if position in best else 0 for position in range(FINGERPRINT_BYTES)
        )
        masks.append(int.from_bytes(mask, "little", signed=True))
    return masks


def _refine_masks(max_distance: int) -> Column:
    """Extend `mask` with each of `max_distance + 1` disjoint parts of its unmasked bits.

    By the pigeonhole principle, every close pair matches exactly on at least one part.
    """
    n_parts = max_distance + 1
    free_bits = "filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), bit -> (mask & bit) = 0)"
    part_bits = f"filter({free_bits}, (bit, i) -> (i * {n_parts}) div (64 - bit_count(mask)) = part)"
    refined_mask = f"aggregate({part_bits}, mask, (bits, bit) -> bits | bit)"
    # A shard with at most `max_distance` unmasked bits is too small to ever need refining.
    return F.expr(f"transform(sequence(0, {max_distance}), part -> {refined_mask})")


def _build_index_entries(fingerprints: DataFrame, masks: Column | str) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("value", F.expr("fingerprint & mask"))


def _find_oversized_shards(entries: DataFrame, max_distance: int) -> Measured:
    """Return the shards larger than `MAX_SHARD_SIZE`, with their replacement masks in `finer`."""
    shard_sizes = entries.groupBy("mask", "value").agg(F.count("*").alias("n"))
    oversized = shard_sizes.where(F.col("n") > MAX_SHARD_SIZE)
    return stage(oversized.withColumn("finer", _refine_masks(max_distance)))


def _link_shards(
    masks: np.ndarray, simhashes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([simhashes & masks, masks])
    masks, simhashes = masks[order], simhashes[order]
    shard_bounds = ragged.run_bounds(masks, simhashes & masks)
    shard_ids = ragged.bounds_to_row_ids(shard_bounds)
    batch_bounds = shard_bounds[
        ragged.run_bounds(np.cumsum(np.diff(shard_bounds) ** 2) // PAIRS_PER_STEP)
    ]
    edges = [
        reduce_to_star_edges(
            *_find_close_pairs(
                shard_ids[lo:hi], masks[lo:hi], simhashes[lo:hi], max_distance
            )
        )
        for lo, hi in itertools.pairwise(batch_bounds)
    ]
    return reduce_to_star_edges(*np.concatenate(edges, axis=1))


def _find_close_pairs(
    shard_ids: np.ndarray, masks: np.ndarray, simhashes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan whole shards' posting lists, filter pairs by match count and verify Hamming distance."""
    n_entries = len(simhashes)
    simhash_bytes = _to_byte_matrix(simhashes)
    # A masked byte is equal across the shard, so it counts as a match without a posting list scan.
    # Skip fewer bytes than the minimum match count: a pair must share a scanned list to be found.
    is_masked = _to_byte_matrix(masks) == 0xFF
    is_skipped = is_masked & (
        is_masked.cumsum(axis=1) < FINGERPRINT_BYTES - max_distance
    )
    collisions = []
    for position in range(FINGERPRINT_BYTES):
        entry_ids = np.flatnonzero(~is_skipped[:, position])
        terms = shard_ids[entry_ids] * 256 + simhash_bytes[entry_ids, position]
        order = np.argsort(terms, kind="stable")
        postings = entry_ids[order]
        bounds = ragged.run_bounds(terms[order])
        list_ends = np.repeat(bounds[1:], np.diff(bounds))
        successors = ragged.expand_ranges(np.arange(len(postings)) + 1, list_ends)
        collisions.append(
            postings[successors.owners()] * n_entries + postings[successors.values]
        )
    pairs, match_counts = np.unique(np.concatenate(collisions), return_counts=True)
    left, right = np.divmod(pairs, n_entries)
    is_candidate = (
        match_counts + is_skipped.sum(axis=1)[left] >= FINGERPRINT_BYTES - max_distance
    )
    left = simhashes[left[is_candidate]]
    right = simhashes[right[is_candidate]]
    is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return left[is_close], right[is_close]


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
