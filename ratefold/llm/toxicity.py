"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions an identity group, so a plain classifier learns that the identity term
itself is toxic. To counter this, every labelled sentence with an identity term is paired with
copies in which the term is swapped or removed, and the loss penalises differences in their scores.

A text's score is the maximum over its overlapping windows, in both training and inference, so long
texts neither dilute abuse nor accumulate weak evidence. A window's features are its word and stem
counts, normalised by length. Feature weights are non-negative, so adding benign words cannot offset
an abusive one.
"""

import itertools
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm import linear, ragged
from ratefold.llm.identity_terms import IDENTITY_TERMS
from ratefold.llm.linear import SPARSE_ROW_SCHEMA, SparseRows
from ratefold.llm.ragged import Ragged
from ratefold.llm.rows import Columns, annotate, map_chunks, share
from ratefold.llm.training import bounded_sample
from ratefold.llm.words import (
    PHRASE_BOUNDARY,
    split_alphanumeric_words,
    to_lowercase_code_points,
    iter_text_slices,
)
from ratefold.operators.materialize import stage

SHORTEST_STEM, LONGEST_STEM = 3, 7
# Windows overlap by 50%, so any passage of half this length is fully contained in one of them.
WINDOW_WORDS = 200
# A window's sum of feature weights is divided by sqrt(1 + word count / DAMPING_WORDS).
DAMPING_WORDS = 200

# Only features whose smoothed toxic-to-clean log ratio exceeds this threshold are fitted.
MIN_LOG_RATIO = 0.4
SMOOTHING_COUNT = 10
LASSO, RIDGE = 0.1, 0.3
# Priors for the length term and the bias, which apply when the examples are uninformative.
DEFAULT_OFFSETS = np.array([0.0, -2.0])

SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
WORD_PATTERN = re.compile(r"\w+")
# Texts are scanned for identity terms in chunks of whole words, to bound the word list size.
CHUNK_PATTERN = re.compile(r".{1,20000}\S*", re.DOTALL)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights; the last two weights are the length term and bias."""

    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        word_weights = Ragged.of_slices(
            map(self._word_weights, iter_text_slices(texts, PHRASE_BOUNDARY))
        )
        starts, ends, bounds = _build_windows(word_weights)
        # Interleave starts and ends so that every other `reduceat` result is a window sum.
        offsets = np.stack([starts, ends], axis=1).ravel()
        window_sums = np.add.reduceat(np.append(word_weights.values, 0), offsets)[
            ::2
        ] * (ends > starts)
        length_factor = 1 + (ends - starts) / DAMPING_WORDS
        logits = (
            window_sums / np.sqrt(length_factor)
            + self.weights[-2] * np.log(length_factor)
            + self.weights[-1]
        )
        return linear.sigmoid(_max_pool(logits, bounds)[0])

    def _word_weights(self, column: pa.Array) -> Ragged:
        word_ids, word_features = _lookup_word_features(column, self.features)
        vocab_weights = np.bincount(
            word_features.owners(),
            self.weights[word_features.values],
            len(word_features),
        )
        return Ragged(vocab_weights[word_ids.values], word_ids.bounds)


def fit_toxicity_model(
    examples: DataFrame,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = 20_000,
    max_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Fit the classifier on a `bounded_sample` of `text` and `label` (1 is toxic).

    The loss is the cross-entropy plus `counterfactual_weight` times the squared logit difference of
    each counterfactual pair. Features are scaled by their naive Bayes ratio (Wang and Manning,
    2012), so a few dozen toxic examples are enough. Every feature that is overrepresented in toxic
    text and occurs in at least two sampled toxic texts is fitted, with no cap on the feature count.
    Without toxic examples, the model classifies nothing as toxic. Very long examples are processed
    in slices and are not truncated.
    """
    sample = bounded_sample(examples.select("text", "label"), max_rows, max_bytes)
    features, log_ratios = _select_toxic_features(sample.rows)
    features_bc = share(examples.sparkSession, features)

    def featurize_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            windows, bounds = _window_design_matrix(batch["text"], features_bc.value)
            row_ids = ragged.bounds_to_row_ids(bounds)
            yield {
                "key": batch["key"].take(row_ids),
                "place": np.arange(len(row_ids)) - bounds[row_ids],
                "label": batch["label"].take(row_ids),
            } | windows.to_columns()

    def compute_counterfactual_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            pairs = generate_counterfactuals(
                ragged.to_strings(batch["text"]), identity_terms
            )
            for pair_batch in itertools.batched(pairs, 1000):
                columns = map(pa.array, zip(*pair_batch, strict=True))
                original, counterfactual = (
                    _sentence_design_matrix(column, features_bc.value)
                    for column in columns
                )
                yield _subtract_sparse_rows(original, counterfactual).to_columns()

    schema = f"key bigint, place bigint, label double, {SPARSE_ROW_SCHEMA}"
    window_table = map_chunks(
        sample.rows.select("text", "key", "label"), schema, featurize_windows
    ).toArrow()
    delta_table = map_chunks(
        sample.rows.select("text"), SPARSE_ROW_SCHEMA, compute_counterfactual_deltas
    ).toArrow()
    sample.release()
    window_table = window_table.sort_by([("key", "ascending"), ("place", "ascending")])
    windows = SparseRows.from_table(window_table)
    bounds = ragged.run_bounds(window_table["key"].to_numpy())
    sorted_deltas = delta_table.sort_by(
        [(name, "ascending") for name in delta_table.column_names]
    )
    labels = window_table["label"].to_numpy()[bounds[:-1]]
    deltas = SparseRows.from_table(sorted_deltas)
    penalised_loss = _build_penalised_loss(
        windows, bounds, labels, deltas, counterfactual_weight
    )

    scales = np.append(log_ratios**2, [1, 4])
    prior = np.append(np.zeros(len(features)), DEFAULT_OFFSETS) / scales
    is_word = np.arange(len(scales)) < len(features)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        (loss, gradient), deviation = penalised_loss(params * scales), params - prior
        loss += LASSO * params @ is_word + RIDGE / 2 * deviation @ deviation
        return loss, gradient * scales + LASSO * is_word + RIDGE * deviation

    fitted = linear.minimize(
        objective, prior, np.where(is_word, 0, -np.inf), max_steps=400
    )
    is_active = (fitted > 0) | ~is_word
    return ToxicityModel(features[is_active[is_word]], (fitted * scales)[is_active])


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `toxicity`, a probability for the full text, and `is_toxic` (`toxicity >= threshold`).

    Null and empty texts have no toxic features and get the lowest scores. Duplicate rows get
    identical scores, empty input gives empty output, and existing columns with either name are
    replaced. Very long texts are processed in slices and use 16 bytes of memory per word.
    """
    model_bc = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Columns:
        return {"toxicity": model_bc.value.probabilities(texts)}

    scored = annotate(docs, "toxicity double", score_batch, text_col)
    return scored.withColumn("is_toxic", F.col("toxicity") >= threshold)


def generate_counterfactuals(
    texts: Sequence[str], identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Pair each sentence containing identity terms with copies that remove and swap those terms.

    Matching is case-insensitive and supports multi-word terms. If several terms match at the same
    position, the longest is used.
    """
    term_groups = [[term.lower() for term in terms] for terms in identity_terms]
    group_by_term = {term: terms for terms in term_groups for term in terms}
    longest_first = "|".join(
        map(re.escape, sorted(group_by_term, key=len, reverse=True))
    )
    term_pattern = re.compile(rf"(?<!\w)({longest_first})(?!\w)")
    term_words = set(WORD_PATTERN.findall(" ".join(group_by_term)))
    for text in texts:
        word_chunks = (
            WORD_PATTERN.findall(match[0].lower())
            for match in CHUNK_PATTERN.finditer(text)
        )
        if all(map(term_words.isdisjoint, word_chunks)):
            continue
        for sentence in (match[0].lower() for match in SENTENCE_PATTERN.finditer(text)):
            parts = term_pattern.split(sentence)
            if len(parts) > 1:
                yield sentence, "".join(parts[::2])
                sentence_hash = zlib.crc32(sentence.encode())
                replacements = (
                    [t for t in group_by_term[term] if t != term] or [""]
                    for term in parts[1::2]
                )
                parts[1::2] = [
                    candidates[sentence_hash % len(candidates)]
                    for candidates in replacements
                ]
                yield sentence, "".join(parts)


def _build_penalised_loss(
    windows: SparseRows,
    bounds: np.ndarray,
    labels: np.ndarray,
    deltas: SparseRows,
    penalty: float,
) -> linear.Objective:
    """Build the loss: max-pooled cross-entropy plus `penalty` times the squared logit deltas."""
    row_ids = ragged.bounds_to_row_ids(bounds)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits, pool_weights = _max_pool(windows.dot(weights), bounds)
        (loss, logit_grads), logit_deltas = linear.logistic_loss(
            logits, labels
        ), deltas.dot(weights)
        gradient = windows.transposed_dot(
            logit_grads[row_ids] * pool_weights, len(weights)
        )
        gradient = gradient + deltas.transposed_dot(
            2 * penalty * logit_deltas, len(weights)
        )
        return loss + penalty * logit_deltas @ logit_deltas, gradient

    return objective


def _hash_word_features(column: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each text's word ids, and the feature hashes of each word and its stems."""
    word_ids, vocabulary = _tokenize(column)
    n_stems = (
        np.clip(vocabulary.lengths, SHORTEST_STEM - 1, LONGEST_STEM) - SHORTEST_STEM + 1
    )
    feature_slots = ragged.expand_ranges(np.zeros_like(n_stems), n_stems + 1)
    vocab_ids = feature_slots.owners()
    is_stem = feature_slots.values > 0
    lengths = np.where(
        is_stem, feature_slots.values + SHORTEST_STEM - 1, vocabulary.lengths[vocab_ids]
    )
    starts = vocabulary.bounds[vocab_ids]
    hashes = ragged.hash_slices(vocabulary.values, starts, starts + lengths) + is_stem
    return word_ids, Ragged(hashes.view(np.int64), feature_slots.bounds)


def _tokenize(column: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each text's word ids and the vocabulary, deduplicating words slice by slice."""
    encoded_slices, slice_vocabs = [], []
    for text_slice in iter_text_slices(column, PHRASE_BOUNDARY):
        words = split_alphanumeric_words(to_lowercase_code_points(text_slice))
        distinct_words, local_ids = words.spellings.distinct()
        encoded_slices.append(
            Ragged(local_ids + sum(map(len, slice_vocabs)), words.bounds)
        )
        slice_vocabs.append(distinct_words.to_binary())
    vocabulary, global_ids = Ragged.of_bytes(
        pa.concat_arrays(slice_vocabs), np.uint32
    ).distinct()
    return (
        Ragged.of_slices(
            Ragged(global_ids[s.values], s.bounds) for s in encoded_slices
        ),
        vocabulary,
    )


def _lookup_word_features(
    column: pa.Array, features: np.ndarray
) -> tuple[Ragged, Ragged]:
    """Return each text's word ids, and each word's indices into the sorted `features`."""
    word_ids, hashes = _hash_word_features(column)
    indices = features.searchsorted(hashes.values)
    is_known = (np.append(features, 0)[indices] == hashes.values) & (
        indices < len(features)
    )
    return word_ids, Ragged.of_lengths(
        indices[is_known], ragged.sums(is_known, hashes.bounds)
    )


def _build_windows(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window starts and ends, and the bounds of each text's windows (at least one).

    The last window is aligned to the end of the text so that it is as long as the others.
    """
    max_offsets = np.maximum(texts.lengths - WINDOW_WORDS, 0)
    stride = WINDOW_WORDS // 2
    window_indices = ragged.expand_ranges(
        np.zeros_like(max_offsets), 1 + (max_offsets + stride - 1) // stride
    )
    row_ids = window_indices.owners()
    starts = texts.bounds[row_ids] + np.minimum(
        window_indices.values * stride, max_offsets[row_ids]
    )
    return (
        starts,
        np.minimum(starts + WINDOW_WORDS, texts.bounds[row_ids + 1]),
        window_indices.bounds,
    )


def _window_design_matrix(
    column: pa.Array, features: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return a design matrix with one row per window, and the bounds of each text's rows."""
    word_ids, word_features = _lookup_word_features(column, features)
    starts, ends, bounds = _build_windows(word_ids)
    return (
        _build_design_matrix(
            word_ids.values, starts, ends, word_features, len(features)
        ),
        bounds,
    )


def _sentence_design_matrix(column: pa.Array, features: np.ndarray) -> SparseRows:
    """Return one row per sentence, regardless of length, so it aligns with its counterfactual."""
    word_ids, word_features = _lookup_word_features(column, features)
    return _build_design_matrix(
        word_ids.values,
        word_ids.bounds[:-1],
        word_ids.bounds[1:],
        word_features,
        len(features),
    )


def _build_design_matrix(
    word_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    word_features: Ragged,
    n_features: int,
) -> SparseRows:
    """Build one row per word span: length-normalised feature counts, length term and intercept."""
    per_word = word_features.take(word_ids)
    span_features = ragged.gather_slices(
        per_word.values, per_word.bounds[starts], per_word.bounds[ends]
    )
    row_ids = span_features.owners()
    all_rows = np.arange(len(span_features))
    length_factor = 1 + (ends - starts) / DAMPING_WORDS
    return SparseRows(
        len(span_features),
        np.concatenate([row_ids, all_rows, all_rows]),
        np.append(
            span_features.values,
            np.repeat([n_features, n_features + 1], len(span_features)),
        ),
        np.concatenate(
            [
                length_factor[row_ids] ** -0.5,
                np.log(length_factor),
                np.ones(len(span_features)),
            ]
        ),
    )


def _max_pool(logits: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum logit and each window's pooling weight, split equally on ties."""
    max_logits = np.maximum.reduceat(logits, bounds[:-1])
    row_ids = ragged.bounds_to_row_ids(bounds)
    is_max = logits == max_logits[row_ids]
    return max_logits, is_max / ragged.sums(is_max, bounds)[row_ids]


def _subtract_sparse_rows(left: SparseRows, right: SparseRows) -> SparseRows:
    diff = left.plus(replace(right, values=-right.values))
    is_nonzero = np.abs(diff.values) > 1e-9
    return SparseRows(
        diff.n_rows,
        diff.rows[is_nonzero],
        diff.columns[is_nonzero],
        diff.values[is_nonzero],
    )


def _select_toxic_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that are overrepresented in toxic texts, and their log ratios."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts, hashes = _hash_word_features(batch["text"])
            pairs = np.sort(texts.owners() << 32 | texts.values)
            row_ids, word_ids = np.divmod(pairs[ragged.change_mask(pairs)], 1 << 32)
            features, feature_ids = np.unique(hashes.values, return_inverse=True)
            labels = batch["label"].to_numpy()[row_ids]
            yield {"feature": features} | {
                name: np.bincount(
                    feature_ids, np.bincount(word_ids, weights)[hashes.owners()]
                )
                for name, weights in (("toxic", labels), ("clean", 1 - labels))
            }

    schema = "feature bigint, toxic double, clean double"
    partial_counts = map_chunks(sample.select("text", "label"), schema, count_features)
    sums = {"toxic": F.sum("toxic"), "clean": F.sum("clean")}
    counts = stage(
        partial_counts.groupBy("feature").agg(*(s.alias(n) for n, s in sums.items())),
        **sums,
    )
    toxic_total, clean_total = (1 + (counts.metrics[name] or 0) for name in sums)
    prior = SMOOTHING_COUNT / (toxic_total + clean_total)
    log_ratio = F.log(
        (F.col("toxic") / toxic_total + prior) / (F.col("clean") / clean_total + prior)
    )
    candidates = counts.rows.where("toxic >= 2").select(
        "feature", log_ratio.alias("ratio")
    )
    selected = (
        candidates.where(F.col("ratio") > MIN_LOG_RATIO).toArrow().sort_by("feature")
    )
    counts.release()
    return selected["feature"].to_numpy(), selected["ratio"].to_numpy()
