"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm import ragged
from ratefold.llm.linear import count_hashed_features
from ratefold.llm.packets import map_buckets
from ratefold.llm.ragged import Ragged
from ratefold.llm.rows import Columns, annotate, map_chunks, share
from ratefold.llm.words import (
    CHARACTER_BOUNDARY,
    SPACE,
    to_lowercase_code_points,
    iter_text_slices,
)

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
SMOOTHING = 0.1
MIN_HASH_BITS = 12
LOG_PROB_DTYPE = np.dtype("f4")
# Number of log-probability matrix cells gathered per scoring step.
CELLS_PER_STEP = 1 << 20
# Each task flushes its partial counts after this many n-grams to avoid uint32 overflow.
NGRAMS_PER_TALLY = 1 << 31


@dataclass(frozen=True)
class LanguageModel:
    """A log-prior and a column of n-gram log-probabilities per language, sorted by language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @property
    def hash_bits(self) -> int:
        return len(self.log_probabilities).bit_length() - 1

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        scores = np.tile(self.log_priors, (len(column), 1))
        has_letters = np.zeros(len(column), bool)
        for _, rows, hashes in ragged.ngram_hashes(
            _normalise_texts(column), NGRAM_ORDERS
        ):
            counts = count_hashed_features(len(column), rows, hashes, self.hash_bits)
            step_starts = np.arange(
                0, len(counts.rows), 1 + CELLS_PER_STEP // len(self.languages)
            )
            bounds = np.union1d(ragged.run_bounds(counts.rows), step_starts)
            has_letters[counts.rows[bounds[:-1]]] = True
            for start, end in itertools.pairwise(bounds.tolist()):
                log_probs = self.log_probabilities.take(
                    counts.columns[start:end], axis=0
                )
                scores[counts.rows[start]] += counts.values[start:end] @ log_probs
        posteriors = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        labels = np.where(
            has_letters, np.take(self.languages, scores.argmax(axis=1)), UNDETERMINED
        )
        return labels.tolist(), posteriors * has_letters


def fit_language_model(
    docs: DataFrame,
    hash_bits: int = 18,
    text_col: str = "text",
    lang_col: str = "lang",
    max_matrix_bytes: int = 256 << 20,
) -> LanguageModel:
    """Fit a model on the full text of every document with a non-null language label.

    The model covers every language in the input. Its matrix is broadcast, so it is capped at
    `max_matrix_bytes`: by default up to 256 languages use the full `hash_bits`, and each doubling
    beyond that drops one bit. Raises `ValueError` only if the labels do not fit at 12 bits (more
    than 16,384 by default). Null texts contribute no n-grams, duplicate rows are each counted, and
    empty input gives a model with no languages.
    """
    examples = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    examples = examples.where("lang IS NOT NULL")
    max_cells = max_matrix_bytes // LOG_PROB_DTYPE.itemsize
    max_labels = max_cells >> min(hash_bits, MIN_HASH_BITS)
    doc_counts = dict(
        sorted(examples.groupBy("lang").count().limit(max_labels + 1).collect())
    )
    if len(doc_counts) > max_labels:
        raise ValueError(
            f"More than {max_labels} languages need a higher max_matrix_bytes"
        )
    languages = list(doc_counts)
    hash_bits = min(hash_bits, (max_cells // max(1, len(languages))).bit_length() - 1)

    def compute_log_probs(language: int, ngram_counts: pa.Table) -> Columns:
        counts = SMOOTHING + np.bincount(
            ngram_counts["cell"], ngram_counts["n"], 1 << hash_bits
        )
        log_probs = np.log(counts / counts.sum()).astype(LOG_PROB_DTYPE)
        return {"language": [language], "cells": [log_probs.tobytes()]}

    totals = _count_ngrams(examples, languages, hash_bits).withColumnRenamed(
        "language", "bucket"
    )
    # Default to a uniform distribution for languages whose texts contain no letters.
    matrix = np.full(
        (1 << hash_bits, len(languages)), -hash_bits * np.log(2), LOG_PROB_DTYPE
    )
    for row in map_buckets(
        totals, compute_log_probs, "language int, cells binary"
    ).toLocalIterator():
        matrix[:, row.language] = np.frombuffer(row.cells, LOG_PROB_DTYPE)
    return LanguageModel(languages, np.log(list(doc_counts.values())), matrix)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, predicted from the full text, and `lang_score`, its posterior probability.

    Null texts and texts without letters get `und` and 0, as do all texts if the model has no
    languages. Ties are broken by language name, ascending. Duplicate rows are labelled
    independently, empty input gives empty output, and existing columns with either name are
    overwritten. Very long texts are scored in slices, using constant memory plus two copies of the
    text.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict(texts: pa.Array) -> Columns:
        return dict(
            zip(
                ("lang_pred", "lang_score"),
                broadcast_model.value.predict(texts),
                strict=True,
            )
        )

    return annotate(docs, "lang_pred string, lang_score double", predict, text_col)


def _count_ngrams(
    examples: DataFrame, languages: Sequence[str], hash_bits: int
) -> DataFrame:
    """Return the n-gram count `n` per `language` index and non-empty hash bucket (`cell`)."""

    def flush_counts(counts: np.ndarray) -> Iterator[Columns]:
        for language, lang_counts in enumerate(counts.reshape(-1, 1 << hash_bits)):
            cells = np.flatnonzero(lang_counts)
            yield {
                "language": np.full(len(cells), language),
                "cell": cells,
                "n": lang_counts[cells],
            }
            lang_counts[cells] = 0

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(languages) << hash_bits, np.uint32)
        n_buffered = 0
        for batch in batches:
            labels = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            for _, rows, hashes in ragged.ngram_hashes(
                _normalise_texts(batch["text"]), NGRAM_ORDERS
            ):
                cells = (hashes >> np.uint64(64 - hash_bits)).view(np.int64)
                np.add.at(counts, (labels << hash_bits)[rows] | cells, np.uint32(1))
                if (n_buffered := n_buffered + len(rows)) >= NGRAMS_PER_TALLY:
                    yield from flush_counts(counts)
                    n_buffered = 0
        yield from flush_counts(counts)

    partial_counts = map_chunks(
        examples, "language int, cell int, n bigint", count_partition
    )
    return partial_counts.groupBy("language", "cell").agg(F.sum("n").alias("n"))


def _normalise_texts(column: pa.Array) -> Iterator[Ragged]:
    """Yield the texts in slices, as lowercase letter runs separated and padded by single spaces."""
    texts = Ragged.of_bytes(column)
    right_padded = Ragged.of_lengths(
        np.insert(texts.values, texts.bounds[1:], SPACE), texts.lengths + 1
    )
    has_started = np.zeros(len(column), bool)
    prev_is_letter = False
    for text_slice in iter_text_slices(right_padded.to_binary(), CHARACTER_BOUNDARY):
        characters = to_lowercase_code_points(text_slice)
        is_letter = np.append(
            prev_is_letter, np.strings.isalpha(characters.values.view("U1"))
        )
        keep_mask = is_letter[1:] | is_letter[:-1]
        prev_is_letter = is_letter[-1]
        code_points = np.where(is_letter[1:], characters.values, SPACE)[keep_mask]
        bounds = characters.bounds - np.flatnonzero(~keep_mask).searchsorted(
            characters.bounds
        )
        starts_in_slice = (np.diff(bounds) > 0) & ~has_started
        has_started |= starts_in_slice
        left_padded = np.insert(code_points, bounds[:-1][starts_in_slice], SPACE)
        yield Ragged.of_lengths(left_padded, np.diff(bounds) + starts_in_slice)
