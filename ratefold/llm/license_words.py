"""Tokenization for license matching, insensitive to case, formatting and spelling variants."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratefold.llm.license_templates import SYNONYM_GROUPS, VERSION_WORDS
from ratefold.llm.ragged import Ragged
from ratefold.llm.words import (
    PHRASE_BOUNDARY,
    Words,
    to_lowercase_code_points,
    split_words,
    iter_text_slices,
)

UNKNOWN, SKIPPED = -1, -2
# Affixes stripped to normalise `v3.0`, `v3` and `3.0` to `3`.
VERSION_AFFIX_PATTERN = re.compile(r"^v(?=\d)|(?<=\d)\.0$")
CODE_POINT_ENCODING = "utf-32-le"


@dataclass(frozen=True)
class TokenizedTexts:
    """Token IDs for each text, with each token's start and end character offsets in that text."""

    words: Ragged
    starts: np.ndarray
    ends: np.ndarray


class Vocabulary:
    """Maps words to zero-based token IDs. Synonyms and equivalent version strings share an ID."""

    def __init__(self, texts: Iterable[str]):
        distinct_words, _ = _tokenize(pa.array([" ".join(texts)]))[
            1
        ].spellings.distinct()
        synonyms = {
            word: group.split() for group in SYNONYM_GROUPS for word in group.split()
        }
        word_to_id = dict.fromkeys(VERSION_WORDS.split(), SKIPPED)
        self.size = 0
        for encoded in distinct_words.to_binary().to_pylist():
            word = VERSION_AFFIX_PATTERN.sub("", encoded.decode(CODE_POINT_ENCODING))
            if word not in word_to_id:
                versions = (
                    [f"{word}.0", f"v{word}", f"v{word}.0"]
                    if word[-1].isdigit()
                    else []
                )
                for variant in synonyms.get(word, [word, *versions]):
                    word_to_id.setdefault(variant, self.size)
                self.size += 1
        encoded_words = [word.encode(CODE_POINT_ENCODING) for word in word_to_id]
        self._spellings = pa.array(encoded_words, pa.large_binary())
        self._numbers = np.array([*word_to_id.values(), UNKNOWN], np.int32)

    def read(self, column: pa.Array) -> TokenizedTexts:
        slices = []
        starts = []
        ends = []
        chars_read = np.zeros(len(column), np.int64)
        for characters, words in map(
            _tokenize, iter_text_slices(column, PHRASE_BOUNDARY)
        ):
            vocab_indices = pc.index_in(
                words.spellings.to_binary(), self._spellings
            ).fill_null(-1)
            token_ids = self._numbers[vocab_indices.to_numpy()]
            keep_indices = np.flatnonzero(token_ids != SKIPPED)
            slices.append(
                Ragged(token_ids[keep_indices], keep_indices.searchsorted(words.bounds))
            )
            offsets = np.repeat(chars_read - characters.bounds[:-1], slices[-1].lengths)
            starts.append((words.starts[keep_indices] + offsets).astype(np.int32))
            ends.append((words.ends[keep_indices] + offsets).astype(np.int32))
            chars_read += characters.lengths
        return TokenizedTexts(
            Ragged.of_slices(slices), np.concatenate(starts), np.concatenate(ends)
        )

    def lists(self, texts: Sequence[str]) -> list[list[int]]:
        token_ids = self.read(pa.array(texts, pa.string())).words
        return [token_ids[row].tolist() for row in range(len(token_ids))]


def _tokenize(column: pa.Array) -> tuple[Ragged, Words]:
    """Split texts into alphanumeric tokens. A dot between digits, as in `2.1`, does not split."""
    characters = to_lowercase_code_points(column)
    char_view = characters.values.view("U1")
    dots = np.flatnonzero(characters.values[1:-1] == ord(".")) + 1
    dots = dots[
        np.strings.isdigit(char_view[dots - 1])
        & np.strings.isdigit(char_view[dots + 1])
    ]
    in_word = np.strings.isalnum(char_view)
    in_word[dots] = characters.row_at(dots - 1) == characters.row_at(dots + 1)
    return characters, split_words(characters, in_word)
