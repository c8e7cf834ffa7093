"""Detect license texts, headers and notices in documents by patience alignment with templates.

Text and header templates are aligned against overlapping windows of the document. Notice templates
are aligned against the words starting at their opening phrase. When matches overlap, the one with
the most aligned word trigrams is kept.

Most windows do not need to be aligned. The number of trigrams a window shares with a template is an
upper bound on its alignment score, so windows are processed best first and pruned if too few of
those trigrams fall outside the matches already selected. Pruning does not change the result.
"""

import heapq
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratefold.llm.license_templates import (
    CONJUNCTIONS,
    FILLER_WORDS,
    NEGATION,
    TEMPLATES,
    TEXT,
    Template,
)
from ratefold.llm.license_words import Vocabulary
from ratefold.llm.patience import align, trim_alignment
from ratefold.llm.rows import Columns, annotate, share

EXCERPT = "excerpt"
# Excerpt length, in words, that is sufficient to identify a longer license.
EXCERPT_WORDS = 400
# Window size relative to the template, leaving room for names, numbering and comment markers.
MAX_WINDOW_RATIO = 1.3
# Window stride as a fraction of the template length. Each window is also extended by one stride.
WINDOW_STEP_RATIO = 0.1
# Maximum length of the license name in a notice, including filler words.
MAX_NAME_WORDS = 24

MATCH_FIELDS = (
    "license_id: string, coverage: double, start: bigint, end: bigint, kind: string"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add a `licenses` column listing every license match in the text, ordered by position.

    Each match has a `license_id`, `start` and `end` character offsets, a `kind`, and a `coverage`:
    the fraction of the full wording for that kind that was aligned. The kinds are:

    - `text`: at least `min_coverage` of the license text;
    - `excerpt`: the same fraction of its grant clauses, or of 400 consecutive words of a long
      license;
    - `header`: the same fraction of its source file header;
    - `notice`: the license name after a phrase such as "licensed under", or in an SPDX tag.

    Matching ignores case, punctuation, layout and version formatting. A bare mention of a license
    does not match. Matches never overlap: the higher score wins, with ties broken by template
    order. Null or empty texts have no matches. Duplicate rows are scanned independently, empty
    input gives empty output, and an existing `licenses` column is overwritten. Very long texts are
    read in slices and use about 40 bytes of memory per word.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    scanner = share(docs.sparkSession, LicenseScanner(templates, min_coverage))

    def scan_batch(texts: pa.Array) -> Columns:
        return {"licenses": scanner.value.scan(texts)}

    return annotate(
        docs, f"licenses array<struct<{MATCH_FIELDS}>>", scan_batch, text_col
    )


def longest_match(matches: Column | str) -> Column:
    """Return the match spanning the most characters (earliest on ties), or null if none."""
    ranked = F.transform(
        matches, lambda m: F.struct(m.start - m.end, m.start, m.alias("match"))
    )
    return F.array_min(ranked)["match"]


@dataclass(frozen=True)
class Match:
    """A license match spanning word positions `first` to `last`. `score` resolves overlaps."""

    license_id: str
    kind: str
    coverage: float
    first: int
    last: int
    score: float


@dataclass(frozen=True)
class TokenizedTemplate:
    """A license template encoded as word ids."""

    license_id: str
    kind: str
    words: list[int]
    required: list[int]
    n_whole: int
    n_opening: int
    min_coverage: float

    @property
    def min_words(self) -> int:
        return math.ceil(self.min_coverage * min(len(self.words), EXCERPT_WORDS) - 1e-9)

    @property
    def min_triples(self) -> int:
        return max(1, self.min_words // 3)

    @property
    def step(self) -> int:
        return math.ceil(WINDOW_STEP_RATIO * len(self.words))

    @property
    def window(self) -> int:
        return int(MAX_WINDOW_RATIO * len(self.words)) + self.step

    def in_window(self, doc_words: np.ndarray, start: int) -> Match | None:
        """Match this text or header template against the window beginning at `start`."""
        pairs = trim_alignment(
            align(self.words, doc_words[start : start + self.window].tolist())
        )
        if len(pairs) < self.min_words:
            return None
        tmpl_pos, doc_pos = np.array(pairs).T
        n_trigrams = np.count_nonzero(
            (tmpl_pos[2:] - tmpl_pos[:-2] == 2) & (doc_pos[2:] - doc_pos[:-2] == 2)
        )
        meets_coverage = (
            len(pairs) >= self.min_coverage * (tmpl_pos[-1] + 1 - tmpl_pos[0]) - 1e-9
        )
        has_required = set(self.required) <= {self.words[pos] for pos in tmpl_pos}
        if not (n_trigrams >= self.min_triples and meets_coverage and has_required):
            return None
        return self._match(
            len(pairs), start + doc_pos[0], start + doc_pos[-1], n_trigrams
        )

    def cited(
        self, opening: list[int], rest: list[int], fillers: set[int]
    ) -> Match | None:
        """Match this notice template against `opening + rest`, with positions relative to `rest`."""
        words = opening + rest
        keyword_pos = [pos for pos, word in enumerate(words) if word not in fillers]
        if len(keyword_pos) < len(self.required):
            return None
        n_trailing = self.words[::-1].index(self.required[-1])
        pairs = align(
            self.words, words[: keyword_pos[len(self.required) - 1] + 1 + n_trailing]
        )
        if not {pos for _, pos in pairs}.issuperset(keyword_pos[: len(self.required)]):
            return None
        # Prefer the name with more non-filler words, then the template with fewer edits.
        score = len(self.required) + (2 * len(pairs) - len(self.words)) / (
            4 * MAX_NAME_WORDS
        )
        return self._match(
            len(pairs), -len(opening), pairs[-1][1] - len(opening), score
        )

    def _match(self, n_aligned: int, first: int, last: int, score: float) -> Match:
        coverage = n_aligned / self.n_whole
        kind = (
            EXCERPT if self.kind == TEXT and coverage < self.min_coverage else self.kind
        )
        return Match(self.license_id, kind, coverage, int(first), int(last), score)


class LicenseScanner:
    """Matches texts against templates indexed by word trigram and by notice opening phrase."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        special = [FILLER_WORDS, CONJUNCTIONS, NEGATION]
        self.vocabulary = Vocabulary([*special, *(t.text for t in templates)])
        self._fillers, self._conjunctions, self._negation = map(
            set, self.vocabulary.lists(special)
        )
        self.passages: list[TokenizedTemplate] = []
        self._notices: dict[tuple[int, ...], list[TokenizedTemplate]] = defaultdict(
            list
        )
        parts = (
            part for t in templates for part in (t.text, t.required, t.whole, t.opening)
        )
        encoded = itertools.batched(self.vocabulary.lists([*parts]), 4)
        for template, (words, required, whole, opening) in zip(
            templates, encoded, strict=True
        ):
            if len(words) < 3:
                raise ValueError(
                    f"A template of {template.license_id} has fewer than three words"
                )
            if opening:
                required = [word for word in words if word not in self._fillers]
            params = len(whole or words), len(opening), min_coverage
            tokenized = TokenizedTemplate(
                template.license_id, template.kind, words, required, *params
            )
            (self._notices[tuple(words[:2])] if opening else self.passages).append(
                tokenized
            )

        trigrams = [
            self._ngrams(np.array(passage.words), 3)[1] for passage in self.passages
        ]
        self._triples = np.unique(np.concatenate([np.zeros(0, np.int64), *trigrams]))
        self._has_triple = np.array([np.isin(self._triples, keys) for keys in trigrams])
        self._openings = np.sort(
            [a * self.vocabulary.size + b for a, b in self._notices]
        )

    def scan(self, column: pa.Array) -> list[list[dict]]:
        texts = self.vocabulary.read(column)
        words = texts.words
        results = [[] for _ in range(len(column))]
        hits, trigrams = self._known(words.values, 3, self._triples)
        openings, _ = self._known(words.values, 2, self._openings)
        for row in np.union1d(words.row_at(hits), words.row_at(openings)):
            doc_words, (offset, end) = words[row], words.bounds[row : row + 2]
            span, claimed = slice(*hits.searchsorted([offset, end - 2])), np.zeros(
                len(doc_words), bool
            )
            matches = [
                *self._best_passages(
                    doc_words, hits[span] - offset, trigrams[span], claimed
                )
            ]
            for pos in (
                openings[slice(*openings.searchsorted([offset, end - 1]))] - offset
            ):
                matches += (
                    m
                    for m in self.notices_at(doc_words, pos)
                    if _try_claim_span(m, claimed)
                )
            results[row] = [
                {
                    "license_id": match.license_id,
                    "coverage": match.coverage,
                    "start": int(texts.starts[offset + match.first]),
                    "end": int(texts.ends[offset + match.last]),
                    "kind": match.kind,
                }
                for match in sorted(matches, key=lambda match: match.first)
            ]
        return results

    def notices_at(self, doc_words: np.ndarray, pos: int) -> Iterator[Match]:
        """Yield the license named by a notice at `pos`, plus any joined to it by conjunctions."""
        templates = self._notices.get(tuple(doc_words[pos : pos + 2].tolist()))
        if not templates or (pos and doc_words[pos - 1] in self._negation):
            return
        opening = doc_words[pos : pos + templates[0].n_opening].tolist()
        first, start = pos, pos + len(opening)
        while True:
            rest = doc_words[start : start + MAX_NAME_WORDS].tolist()
            word_set = {*opening, *rest}
            candidates = (t for t in templates if word_set.issuperset(t.required))
            matches = filter(
                None, (t.cited(opening, rest, self._fillers) for t in candidates)
            )
            best = max(matches, key=lambda match: match.score, default=None)
            leading_fillers = itertools.takewhile(self._fillers.__contains__, rest)
            if not best or (
                first == start and self._conjunctions.isdisjoint(leading_fillers)
            ):
                return
            yield replace(best, first=first, last=start + best.last)
            first = start = start + best.last + 1

    def _best_passages(
        self,
        doc_words: np.ndarray,
        hits: np.ndarray,
        trigrams: np.ndarray,
        claimed: np.ndarray,
    ) -> Iterator[Match]:
        """Yield non-overlapping text and header matches, highest score first.

        The heap orders unaligned windows by their score's upper bound and matches by actual score.
        """
        heap = sorted(self._promising_windows(hits, trigrams))
        while heap:
            _, passage_idx, start, entry = heapq.heappop(heap)
            if isinstance(entry, Match):
                if _try_claim_span(entry, claimed):
                    yield entry
            elif (
                np.count_nonzero(~claimed[entry])
                >= self.passages[passage_idx].min_triples
            ):
                if match := self.passages[passage_idx].in_window(doc_words, start):
                    heapq.heappush(heap, (-match.score, passage_idx, start, match))

    def _promising_windows(
        self, hits: np.ndarray, trigrams: np.ndarray
    ) -> Iterator[tuple]:
        if not len(hits):
            return
        distinct, counts = np.unique(trigrams, return_counts=True)
        totals = (self._has_triple[:, distinct] @ counts).tolist()
        for passage_idx, (passage, total) in enumerate(
            zip(self.passages, totals, strict=True)
        ):
            if total and total >= passage.min_triples:
                positions = hits[self._has_triple[passage_idx, trigrams]]
                step = passage.step
                window_ids = np.unique(positions // step)[:, None] - np.arange(
                    passage.window // step + 1
                )
                starts = np.unique(window_ids[window_ids >= 0]) * step
                lo, hi = positions.searchsorted([starts, starts + passage.window - 2])
                for i in np.flatnonzero(hi - lo >= passage.min_triples):
                    max_score = min(hi[i] - lo[i], len(passage.words) - 2)
                    yield -max_score, passage_idx, starts[i], positions[lo[i] : hi[i]]

    def _ngrams(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and integer key of every n-gram of in-vocabulary words."""
        in_vocab = words >= 0
        size = max(0, len(words) - n + 1)
        positions = np.flatnonzero(
            np.logical_and.reduce([in_vocab[i : i + size] for i in range(n)])
        )
        keys = np.zeros(len(positions), np.int64)
        for i in range(n):
            keys = keys * self.vocabulary.size + words[i:][positions]
        return positions, keys

    def _known(
        self, words: np.ndarray, n: int, index: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up n-grams in a sorted index and return each hit's word position and index entry."""
        positions, keys = self._ngrams(words, n)
        entries = index.searchsorted(keys)
        is_hit = np.append(index, -1)[entries] == keys
        return positions[is_hit], entries[is_hit]


def _try_claim_span(match: Match, claimed: np.ndarray) -> bool:
    """Mark the match's words as claimed unless any already are. Return whether it succeeded."""
    span = claimed[match.first : match.last + 1]
    if is_free := not span.any():
        span[:] = True
    return is_free
