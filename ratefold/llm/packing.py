"""Pack documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of the sequence capacity belongs to size class k, and
each sequence of that class holds exactly k pieces. Classes and tasks are independent, so each task
packs its own documents in a single pass, with one open sequence per class and no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm.rows import Columns, map_chunks, share
from ratefold.llm.tokens import TOKEN_DTYPE, Encoder, read_tokenizer

SEQUENCES_PER_TASK_BITS = 36


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    n_classes: int = 16,
    max_waste: float = 1 / 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences.

    Returns one row per sequence:

    - `sequence_id`: unique but not consecutive, and deterministic for a given input partitioning;
    - `size_class` and `n_tokens`, which is at most `capacity`;
    - `token_ids`: little-endian unsigned 32-bit ids, without padding;
    - `pieces`: `doc_id`, `start` in the document, `length`, `doc_tokens`, `offset` in the sequence.

    A document is split where it exceeds the capacity, and again where a piece would leave more than
    `max_waste` of a sequence unused; `max_waste=1` keeps short documents intact. Pieces in the last
    size class or smaller are packed next-fit. Each task emits at most one underfilled sequence per
    class when it finishes.

    A null or empty text produces only `end_id`. Rows with null or duplicate ids are packed
    normally, and pieces of equal length are packed in arrival order. Empty input produces no
    sequences. Other columns are ignored regardless of name. Very long texts are tokenized in slices
    (see `Encoder`), but all their token ids are held in memory.
    """
    if capacity < 1 or n_classes < 1:
        raise ValueError("capacity and n_classes must be positive")
    encoder = share(docs.sparkSession, Encoder(read_tokenizer(tokenizer_path)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packer = None
        for batch in batches:
            if packer is None:
                first_id = batch["task"][0].as_py() << SEQUENCES_PER_TASK_BITS
                packer = HarmonicPacker(capacity, n_classes, max_waste, first_id)
            encoded = encoder.value.encode(batch["text"])
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                packer.add(doc_id, np.append(token_ids, TOKEN_DTYPE.type(end_id)))
            yield packer.take_closed()
        if packer is not None:
            packer.close_all()
            yield packer.take_closed()

    text_df = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("doc_id"))
    # Sort within partitions so that a retried task produces the same sequences.
    sorted_df = text_df.sortWithinPartitions("doc_id", "text")
    sorted_df = sorted_df.withColumn("task", F.spark_partition_id())
    piece_ddl = (
        f"doc_id: {text_df.schema['doc_id'].dataType.simpleString()},"
        " start: bigint, length: bigint, doc_tokens: bigint, offset: bigint"
    )
    sequence_ddl = "sequence_id bigint, size_class int, n_tokens int, token_ids binary"
    return map_chunks(
        sorted_df, f"{sequence_ddl}, pieces array<struct<{piece_ddl}>>", pack_partition
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output into one row per piece, with that piece's `token_ids`."""
    pieces_df = sequences.select(
        "sequence_id", "size_class", "token_ids", F.inline("pieces")
    )
    itemsize = TOKEN_DTYPE.itemsize
    piece_tokens = F.expr(
        f"substring(token_ids, offset * {itemsize} + 1, length * {itemsize})"
    )
    return pieces_df.withColumn("token_ids", piece_tokens)


@dataclass
class _Sequence:
    size_class: int
    n_tokens: int = 0
    ids: list[bytes] = field(default_factory=list)
    pieces: list[dict] = field(default_factory=list)


class HarmonicPacker:
    """Packs one task's documents, keeping one open sequence per size class."""

    def __init__(
        self, capacity: int, n_classes: int, max_waste: float, first_id: int = 0
    ):
        self._capacity = capacity
        self._n_classes = n_classes
        self._max_waste = max_waste * capacity
        self._next_id = first_id
        self._open: dict[int, _Sequence] = {}
        self._closed: list[_Sequence] = []

    def add(self, doc_id: object, token_ids: np.ndarray) -> None:
        start = 0
        for length in self._piece_lengths(len(token_ids)):
            size_class = self._class_of(length)
            # A piece can only overflow the open sequence in the last size class.
            current = self._open.get(size_class)
            if current and current.n_tokens + length > self._capacity:
                self._close(size_class)
            sequence = self._open.setdefault(size_class, _Sequence(size_class))
            span = {"start": start, "length": length, "offset": sequence.n_tokens}
            sequence.pieces.append(
                {"doc_id": doc_id, "doc_tokens": len(token_ids), **span}
            )
            sequence.ids.append(token_ids[start : start + length].tobytes())
            sequence.n_tokens += length
            start += length
            if len(sequence.pieces) == size_class < self._n_classes:
                self._close(size_class)

    def close_all(self) -> None:
        for size_class in sorted(self._open):
            self._close(size_class)

    def take_closed(self) -> Columns:
        closed, self._closed = self._closed, []
        self._next_id += len(closed)
        return {
            "sequence_id": np.arange(self._next_id - len(closed), self._next_id),
            "size_class": [sequence.size_class for sequence in closed],
            "n_tokens": [sequence.n_tokens for sequence in closed],
            "token_ids": [b"".join(sequence.ids) for sequence in closed],
            "pieces": [sequence.pieces for sequence in closed],
        }

    def _class_of(self, length: int) -> int:
        return min(self._capacity // length, self._n_classes)

    def _piece_lengths(self, remaining: int) -> Iterable[int]:
        """Yield the piece lengths for a document.

        Split off pieces that exactly fill a slot of the next size class until the remainder is
        within the waste limit for its own class or falls in the last class.
        """
        while remaining:
            size_class = self._class_of(remaining)
            fits_class = size_class == self._n_classes or (
                size_class > 0
                and self._capacity // size_class - remaining <= self._max_waste
            )
            length = remaining if fits_class else self._capacity // (size_class + 1)
            yield length
            remaining -= length

    def _close(self, size_class: int) -> None:
        self._closed.append(self._open.pop(size_class))
