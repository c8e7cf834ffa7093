"""Text quality scoring with two heuristic rules and a calibrated classifier over hashed n-grams."""

import io
import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm import linear, ragged
from ratefold.llm.linear import SPARSE_ROW_SCHEMA, SparseRows
from ratefold.llm.ragged import Ragged
from ratefold.llm.rows import Columns, annotate, share
from ratefold.llm.training import bounded_sample
from ratefold.llm.words import (
    CHARACTER_BOUNDARY,
    WHITESPACE_BOUNDARY,
    is_utf8_start_byte,
    spaced_words,
    iter_text_slices,
)

HASH_BITS = 18
WORD_NGRAM_ORDERS = (1, 2)
CHAR_NGRAM_ORDERS = (1, 2, 3)
CALIBRATION_FOLDS = 3

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """Linear model over hashed n-grams that predicts the calibrated log-odds that a text is good."""

    weights: np.ndarray
    bias: float


def fit_quality_model(
    examples: DataFrame,
    max_rows: int = 5_000,
    max_bytes: int = 8 << 20,
    ridge: float = 0.1,
) -> QualityModel:
    """Fit logistic regression on a `bounded_sample` of `text` and `label` (1 means good).

    Trains one model per fold of a 3-fold cross-validation, averages them, and calibrates the result
    with Platt scaling on the out-of-fold margins. With no examples, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> Columns:
        return _TokenizedBatch(texts).features().to_columns()

    sample = bounded_sample(examples.select("text", "label"), max_rows, max_bytes)
    table = (
        annotate(sample.rows, SPARSE_ROW_SCHEMA, extract_features, "text")
        .drop("text")
        .toArrow()
        .sort_by("key")
    )
    sample.release()
    labels = table["label"].to_numpy()
    folds = np.zeros(len(labels), np.int64)
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % CALIBRATION_FOLDS
    )

    margins = np.zeros(len(labels))
    mean_weights = np.zeros((1 << HASH_BITS) + 1)
    for fold in range(CALIBRATION_FOLDS):
        is_held_out = folds == fold
        fold_weights = _fit_logistic_regression(
            SparseRows.from_table(table.filter(~is_held_out)),
            labels[~is_held_out],
            ridge,
        )
        margins[is_held_out] = (
            SparseRows.from_table(table.filter(is_held_out)).dot(fold_weights)
            + fold_weights[-1]
        )
        mean_weights += fold_weights / CALIBRATION_FOLDS
    slope, intercept = linear.fit_platt_scaling(margins, labels)
    return QualityModel(
        (slope * mean_weights[:-1]).astype(np.float32),
        slope * mean_weights[-1] + intercept,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    keep_threshold: float = 0.5,
    high_threshold: float = 0.9,
    text_col: str = "text",
) -> DataFrame:
    """Add text statistics, rule results and model scores. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in five-word windows that occur more than once in the text,
      compared by 64-bit hash;
    - `base_failed`: fewer than 10 words, or more than 20% of them repeated;
    - `quality_score`, the probability that the text is good, and its `tier`: low, medium or high;
    - `kept`: passes the rules and scores at least `keep_threshold`.

    A null or empty text has no words and fails the rules. Thresholds are inclusive. Duplicate rows
    are scored independently, empty input gives empty output, and existing columns with the names
    above are overwritten. A very long text uses about 60 bytes of memory per word.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Columns:
        batch = _TokenizedBatch(texts)
        margins = (
            batch.features().dot(broadcast_model.value.weights)
            + broadcast_model.value.bias
        )
        return batch.counts() | {"quality_score": linear.sigmoid(margins)}

    schema = ", ".join(
        [*(f"{name} bigint" for name in COUNT_COLUMNS), "quality_score double"]
    )
    fails_rules = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    meets_keep, meets_high = (
        F.col("quality_score") >= threshold
        for threshold in (keep_threshold, high_threshold)
    )
    tier = F.when(meets_high, "high").when(meets_keep, "medium").otherwise("low")
    result_columns = {
        "base_failed": fails_rules,
        "tier": tier,
        "kept": ~fails_rules & meets_keep,
    }
    return annotate(docs, schema, score_batch, text_col).withColumns(result_columns)


class _TokenizedBatch:
    """A batch of texts, tokenized once for both the counts and the features.

    Memory-intensive steps process one slice at a time. For a full text, only a 64-bit hash per word
    and per word window is retained.
    """

    def __init__(self, column: pa.Array):
        self._column, self._word_slices = column, []
        self._n_words, self._word_chars, self._n_symbols = np.zeros(
            (3, len(column)), np.int64
        )
        for text_slice in iter_text_slices(column, WHITESPACE_BOUNDARY):
            words = spaced_words(Ragged.of_bytes(text_slice))
            vocabulary, word_ids = words.spellings.distinct()
            self._word_slices.append(
                Ragged(vocabulary.hashes()[word_ids], words.bounds)
            )
            word_bytes = words.spellings.values
            bounds = words.spellings.bounds[words.bounds]
            self._n_words += words.counts
            self._word_chars += _count_flags(is_utf8_start_byte(word_bytes), bounds)
            self._n_symbols += _count_flags(IS_SYMBOL[word_bytes], bounds)

    def counts(self) -> dict[str, np.ndarray | list[int]]:
        texts = self._column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return {
            "n_words": self._n_words,
            "word_chars": self._word_chars,
            "n_symbols": self._n_symbols,
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": self._repeated_words(),
        }

    def features(self) -> SparseRows:
        """Return the square root of each n-gram's relative frequency within its type and order."""
        char_slices = map(
            Ragged.of_code_points, iter_text_slices(self._column, CHARACTER_BOUNDARY)
        )
        entries = []
        for slices, orders in (
            (self._with_dittos(), WORD_NGRAM_ORDERS),
            (char_slices, CHAR_NGRAM_ORDERS),
        ):
            counts_by_order: dict[int, SparseRows] = {}
            for order, rows, hashes in ragged.ngram_hashes(slices, orders):
                counts = linear.count_hashed_features(
                    len(self._column), rows, hashes, HASH_BITS
                )
                counts_by_order[order] = (
                    counts_by_order[order].plus(counts)
                    if order in counts_by_order
                    else counts
                )
            for counts in counts_by_order.values():
                frequencies = (
                    counts.values / np.bincount(counts.rows, counts.values)[counts.rows]
                )
                entries.append((counts.rows, counts.columns, np.sqrt(frequencies)))
        return SparseRows(
            len(self._column), *map(np.concatenate, zip(*entries, strict=True))
        )

    def _with_dittos(self) -> Iterator[Ragged]:
        """Yield word hashes, replacing any word equal to the previous one with the sentinel 0."""
        hashes = np.zeros(1, np.uint64)
        row_indices = np.full(1, -1)
        for word_slice in self._word_slices:
            hashes = np.append(hashes[-1], word_slice.values)
            row_indices = np.append(row_indices[-1], word_slice.owners())
            yield Ragged(
                word_slice.values * ragged.change_mask(hashes, row_indices)[1:],
                word_slice.bounds,
            )

    def _repeated_words(self) -> list[int]:
        n_texts = len(self._column)
        window_hashes = Ragged.of_slices(
            Ragged(hashes, rows.searchsorted(np.arange(n_texts + 1)))
            for _, rows, hashes in ragged.ngram_hashes(
                self._word_slices, [REPEAT_WINDOW_WORDS]
            )
        )
        return [_count_repeated_words(window_hashes[row]) for row in range(n_texts)]


def _count_flags(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    counts = (
        np.count_nonzero(flags[start:end])
        for start, end in itertools.pairwise(bounds.tolist())
    )
    return np.fromiter(counts, np.int64)


def _count_duplicate_lines(text: bytes) -> int:
    line_counts = Counter(io.BytesIO(text + b"\n"))
    return sum(
        count - 1
        for line, count in line_counts.items()
        if count > 1 and not line.isspace()
    )


def _count_repeated_words(window_hashes: np.ndarray) -> int:
    """Count the words of one text that fall in a window whose hash occurs more than once."""
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    if not len(duplicate_indices):
        return 0
    is_repeated = np.zeros(len(window_hashes), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    return np.count_nonzero(
        np.convolve(is_repeated, np.ones(REPEAT_WINDOW_WORDS, bool))
    )


def _fit_logistic_regression(
    features: SparseRows, labels: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression and return the weights, with the bias last."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, margin_gradients = linear.logistic_loss(
            features.dot(weights) + weights[-1], labels
        )
        gradient = np.append(
            features.transposed_dot(margin_gradients, 1 << HASH_BITS),
            margin_gradients.sum(),
        )
        return loss + ridge / 2 * weights @ weights, gradient + ridge * weights

    return linear.minimize(
        objective, np.zeros((1 << HASH_BITS) + 1), max_steps=60, tolerance=1e-4
    )
