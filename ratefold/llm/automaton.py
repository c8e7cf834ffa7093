"""Vectorized Aho-Corasick automaton (1975) over all sliding windows of a set of sequences.

An explicit trie of ten-symbol windows needs about eight states per input symbol. Here the trie is
implicit, with the sequences themselves as its paths. A state is a depth plus the position where its
string first occurs. The next symbol at that position is an implicit edge, so only branching edges,
at most one per position, are stored. The failure link drops the string's first symbol, and so
points to the next position. This takes 28 bytes per symbol regardless of window width, so a single
automaton can hold a large benchmark.
"""

from collections.abc import Iterator

import numpy as np

from ratefold.llm import ragged
from ratefold.llm.ragged import Ragged

UNKNOWN_SYMBOL = -1
# Terminates each sequence and never matches a symbol in any text.
SEPARATOR_SYMBOL = -2
NONE = -1
SYMBOLS_PER_LANE = 64


class Automaton:
    """Matcher for every `width`-symbol window of each sequence, and for shorter sequences in full.

    Each pattern has an integer id, which identical patterns share.
    """

    def __init__(self, sequences: Ragged, width: int):
        self.width = width
        self._symbols = np.append(
            np.insert(sequences.values, sequences.bounds[1:], SEPARATOR_SYMBOL),
            SEPARATOR_SYMBOL,
        )
        self._symbols = self._symbols.astype(np.int32)
        self._alphabet = int(sequences.values.max(initial=0)) + 1
        self._starts = sequences.bounds + np.arange(len(sequences) + 1)
        self._grow_trie()
        self._link_short_patterns()

    def patterns(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence index and id of every pattern."""
        lengths = np.diff(self._starts) - 1
        widths = np.clip(lengths, 1, self.width)
        positions = ragged.expand_ranges(self._starts[:-1], self._starts[1:] - widths)
        seq_indices = positions.owners()
        return seq_indices, self._names(
            self._first(positions.values, widths[seq_indices]), widths[seq_indices]
        )

    def matches(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and pattern id of every match within each text."""
        positions, depths = self._run(texts)
        last_indices = np.flatnonzero(depths == self.width)
        hits = [
            (last_indices, self._names(positions[last_indices], depths[last_indices]))
        ]
        last_indices = np.flatnonzero(depths)
        outputs = self._longest_ending[positions[last_indices] + depths[last_indices]]
        while len(last_indices := last_indices[outputs != NONE]):
            outputs = outputs[outputs != NONE]
            pattern_ids = self._short_names[outputs]
            within_depth = pattern_ids % (self.width + 1) <= depths[last_indices]
            hits.append((last_indices[within_depth], pattern_ids[within_depth]))
            outputs = self._next_shorter[outputs]
        last_indices, pattern_ids = np.concatenate(hits, axis=1)
        return (
            last_indices + 1 - pattern_ids % (self.width + 1),
            last_indices + 1,
            pattern_ids,
        )

    def _grow_trie(self) -> None:
        """Build the trie by depth, extending each position's string until it is a first occurrence.

        At that depth it branches off the path of its `_parent`, after a common prefix of `_shared`
        symbols.
        """
        positions = np.flatnonzero(self._symbols != SEPARATOR_SYMBOL).astype(np.int32)
        self._parent, self._shared = np.zeros((2, len(self._symbols)), np.int32)
        edges, targets = [], []
        for depth in range(self.width):
            positions = positions[self._symbols[positions + depth] != SEPARATOR_SYMBOL]
            edge_keys = self._edges(
                self._parent[positions], depth, self._symbols[positions + depth]
            )
            edge_keys, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            first_positions = positions[first_indices]
            parents = self._parent[first_positions]
            is_branch = (
                self._symbols[parents + depth] != self._symbols[first_positions + depth]
            )
            edges.append(edge_keys[is_branch])
            targets.append(first_positions[is_branch])
            paths = np.where(is_branch, first_positions, parents)[inverse]
            positions, paths = positions[paths != positions], paths[paths != positions]
            self._parent[positions], self._shared[positions] = paths, depth + 1
        # Edge keys are depth-major, so they are already sorted. A sentinel keeps searches in bounds.
        self._forks = np.concatenate([*edges, [np.iinfo(np.int64).max]])
        self._fork_targets = np.concatenate(targets)

    def _link_short_patterns(self) -> None:
        """Build output links to the longest short pattern ending at each position.

        Each short pattern also links to the longest one that is a proper suffix of it.
        """
        lengths = np.diff(self._starts) - 1
        short_indices = np.flatnonzero((lengths > 0) & (lengths < self.width))
        positions = self._first(self._starts[short_indices], lengths[short_indices])
        self._short_names = np.unique(self._names(positions, lengths[short_indices]))
        positions, lengths = np.divmod(self._short_names, self.width + 1)
        self._next_shorter = np.full(len(positions), NONE, np.int32)
        self._longest_ending = np.full(len(self._symbols), NONE, np.int32)
        for length in np.unique(lengths).tolist():
            pattern_indices = np.flatnonzero(lengths == length)
            self._next_shorter[pattern_indices] = self._longest_ending[
                positions[pattern_indices] + length
            ]
            pattern_at = np.full(len(self._symbols), NONE, np.int32)
            pattern_at[positions[pattern_indices]] = pattern_indices
            starts = np.arange(len(self._symbols) - length, dtype=np.int32)
            matched = pattern_at[
                self._first(starts, np.broadcast_to(length, len(starts)))
            ]
            np.copyto(self._longest_ending[length:], matched, where=matched != NONE)

    def _run(self, texts: Ragged) -> Iterator[np.ndarray]:
        """Return the position and depth of the state after each symbol.

        A state depends only on the last `width` symbols, so the stream is split into lanes that
        overlap by that many symbols and advance in lockstep.
        """
        symbols = np.where(texts.values < self._alphabet, texts.values, UNKNOWN_SYMBOL)
        stream = np.insert(symbols, texts.bounds[:-1], UNKNOWN_SYMBOL)
        n_lanes = len(stream) // SYMBOLS_PER_LANE + 1
        padding = (self.width, n_lanes * SYMBOLS_PER_LANE - len(stream))
        padded = np.pad(stream, padding, constant_values=UNKNOWN_SYMBOL)
        states = np.zeros((2, n_lanes), np.int32)
        history = []
        for step in range(self.width + SYMBOLS_PER_LANE):
            states = self._step(*states, padded[step::SYMBOLS_PER_LANE][:n_lanes])
            history.append(states)
        ordered_states = np.stack(history[self.width :], axis=2).reshape(2, -1)[
            :, : len(stream)
        ]
        return (
            np.delete(values, texts.bounds[:-1] + np.arange(len(texts)))
            for values in ordered_states
        )

    def _step(
        self, positions: np.ndarray, depths: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Consume one symbol per lane, following failure links until an edge matches."""
        next_states = np.zeros((2, len(symbols)), np.int32)
        lanes = np.flatnonzero(symbols != UNKNOWN_SYMBOL)
        positions = positions[lanes]
        depths = depths[lanes]
        symbols = symbols[lanes]
        while len(lanes):
            edge_keys = self._edges(positions, depths, symbols)
            edge_indices = self._forks.searchsorted(edge_keys)
            is_branch = self._forks[edge_indices] == edge_keys
            positions[is_branch] = self._fork_targets[edge_indices[is_branch]]
            is_match = (self._symbols[positions + depths] == symbols) & (
                depths < self.width
            )
            next_states[:, lanes[is_match]] = positions[is_match], depths[is_match] + 1
            failed = np.flatnonzero(~is_match & (depths > 0))
            lanes = lanes[failed]
            depths = depths[failed] - 1
            symbols = symbols[failed]
            positions = self._first(positions[failed] + 1, depths)
        return next_states

    def _first(self, positions: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Find the first occurrence of each `depths`-long string at `positions`; 0 for the root."""
        positions = np.where(depths > 0, positions, 0)
        pending = np.flatnonzero(depths)
        while len(
            pending := pending[self._shared[positions[pending]] >= depths[pending]]
        ):
            positions[pending] = self._parent[positions[pending]]
        return positions

    def _edges(
        self, positions: np.ndarray, depths: np.ndarray | int, symbols: np.ndarray
    ) -> np.ndarray:
        return (
            np.int64(len(self._symbols)) * depths + positions
        ) * self._alphabet + symbols

    def _names(self, positions: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return positions * np.int64(self.width + 1) + depths
