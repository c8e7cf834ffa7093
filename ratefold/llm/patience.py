"""Patience alignment of two word sequences."""

import bisect
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once on each side are candidate anchors, and their longest increasing
    subsequence is kept. Each gap between anchors is then aligned the same way, since a common word
    is often unique within a gap. Equal words adjacent to an anchor match even if not unique.
    """
    matches: list[Pair] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while 0 < i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < i_end < len(left) and j < j_end and left[i_end - 1] == right[j_end - 1]
        ):
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        left_unique, right_unique = _unique_word_positions(
            left, i, i_end
        ), _unique_word_positions(right, j, j_end)
        candidates = [
            (pos, right_unique[word])
            for word, pos in left_unique.items()
            if word in right_unique
        ]
        anchors = longest_increasing_subsequence(candidates)
        matches.extend(anchors)
        for anchor_i, anchor_j in [*anchors, (i_end, j_end)] if anchors else []:
            gaps.append((i, anchor_i, j, anchor_j))
            i, j = anchor_i + 1, anchor_j + 1
    return sorted(matches)


def trim_alignment(pairs: Sequence[Pair]) -> Sequence[Pair]:
    """Return the best-scoring slice of an alignment: +2 per pair, -1 per word skipped on either side."""
    best_score = 0
    best_slice = slice(0)
    start = 0
    score = 0
    for index, pair in enumerate(pairs):
        score -= sum(pair) - sum(pairs[index - 1]) - 2 if index else 0
        if score < 0:
            start, score = index, 0
        if (score := score + 2) >= best_score:
            best_score = score
            best_slice = slice(start, index + 1)
    return pairs[best_slice]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence whose second elements increase, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect.bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for pos in range(start, end):
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}
