"""Tokenize text with a `tokenizers` file, using `tiktoken` where the ids are guaranteed to match."""

import itertools
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from ratefold.llm.ragged import to_strings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization pattern, and the bytes that its vocabularies do not remap.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Tokenizer file options that `tiktoken` does not support.
MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
SPECIAL_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word")

LONG_TEXT_CHARS = 30_000
LONG_RUN_PATTERN = re.compile(r"(?<!\S)\S{2000}|(?<!\s)\s{2000}")
NON_LATIN_PATTERN = re.compile(r"[^\x00-ſ]")

# Tokenizing can use hundreds of bytes per character, so long texts are sliced to about this size.
SLICE_CHARS = 250_000
# Positions where the split pattern always ends a pre-token, so no token can span them.
CHUNK_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)[ \n]|(?<=[0-9A-Za-zぁ-ん一-龥])[,/、。，]"
)


def read_tokenizer(path: str | None = None) -> str:
    """Read the tokenizer definition at `path`, or the default byte-level one in `TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Encodes text to the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    For plain byte-level BPE, `tiktoken` produces the same ids six times faster. The encoder falls
    back to `tokenizers` for other tokenizer types, for texts with recent Unicode characters that
    the two libraries might split differently, and for texts with very long whitespace or
    non-whitespace runs, on which `tiktoken` stalls.

    With plain byte-level BPE, long texts are sliced at pre-token boundaries, which does not change
    the ids, and the library is chosen per slice. Other tokenizers encode each text in one call.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._vocabulary = _to_tiktoken_vocabulary(json.loads(definition))

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, treating null as an empty string."""
        return [
            np.concatenate([*map(self._ids, self._slices(text))])
            for text in to_strings(column)
        ]

    def _slices(self, text: str) -> Iterator[str]:
        start = 0
        while self._can_slice and (
            boundary := CHUNK_BOUNDARY_PATTERN.search(text, start + SLICE_CHARS)
        ):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _ids(self, text: str) -> np.ndarray:
        if self._vocabulary and _has_only_stable_characters(text):
            return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )

    @cached_property
    def _can_slice(self) -> bool:
        return bool(self._vocabulary) and not any(
            map(CHUNK_BOUNDARY_PATTERN.search, self._vocabulary["special_tokens"])
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, **self._vocabulary
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _to_tiktoken_vocabulary(definition: dict) -> dict | None:
    """Convert the vocabulary to `tiktoken` format, or return None if it would not be equivalent."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    if (
        definition.get("normalizer")
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, MODEL_OPTIONS))
        or any(
            token.get(option)
            for token in added_tokens
            for option in SPECIAL_TOKEN_OPTIONS
        )
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    regular_tokens = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    if len(regular_tokens) != 256 + len(merge_ids) or any(
        a >= b for a, b in itertools.pairwise(merge_ids)
    ):
        return None
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), start=256)
    )
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in regular_tokens.items()
    }
    return {"mergeable_ranks": ranks, "special_tokens": special_tokens}


def _has_only_stable_characters(text: str) -> bool:
    if not text or (len(text) > LONG_TEXT_CHARS and LONG_RUN_PATTERN.search(text)):
        return False
    return all(map(_has_stable_unicode_category, set(NON_LATIN_PATTERN.findall(text))))


def _has_stable_unicode_category(character: str) -> bool:
    """Return whether the character's letter/number classification is stable since Unicode 3.2."""
    current = unicodedata.category(character)
    legacy = unicodedata.ucd_3_2_0.category(character)
    return current != "Cn" and (
        current[0] == legacy[0] or {current[0], legacy[0]}.isdisjoint("LN")
    )
