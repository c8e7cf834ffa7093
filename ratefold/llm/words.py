"""Tokenize batches of texts into words, preserving each word's offset."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratefold.llm.ragged import Ragged, bounds_to_row_ids

SPACE = ord(" ")

# Lookup tables indexed by byte value.
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
NOT_ASCII_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
NOT_ASCII_SEPARATOR = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

# Tokenizing uses tens of bytes of memory per input byte, so long texts are sliced to this size.
SLICE_BYTES = 2 << 20
# Boundaries where UTF-8 can be sliced without splitting a character or each kind of word.
CHARACTER_BOUNDARY = re.compile(rb"[^\x80-\xbf]")
WHITESPACE_BOUNDARY = re.compile(rb"\s")
ASCII_SEPARATOR_BOUNDARY = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
PHRASE_BOUNDARY = re.compile(r"[\s,;:/]|、|。|，".encode())


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Text `i` contains the words from `bounds[i]` to `bounds[i + 1]`."""

    spellings: Ragged
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return self.starts + self.spellings.lengths

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return bounds_to_row_ids(self.bounds)


def iter_text_slices(
    column: pa.Array, boundary: re.Pattern[bytes]
) -> Iterator[pa.Array]:
    """Yield the texts as binary slices of about `SLICE_BYTES`, split only where `boundary` matches.

    Every slice contains all rows, each holding only its bytes within that slice. At least one slice
    is always yielded.
    """
    texts, start = Ragged.of_bytes(column), 0
    while match := boundary.search(texts.values, start + SLICE_BYTES):
        yield texts.between(start, match.start()).to_binary()
        start = match.start()
    yield texts.between(start, len(texts.values)).to_binary()


def split_words(texts: Ragged, word_mask: np.ndarray) -> Words:
    """Split each text into maximal runs of values where `word_mask` is true."""
    prev_in_word = np.append(False, word_mask)
    prev_in_word[texts.bounds] = False
    is_start = word_mask & ~prev_in_word[:-1]
    starts = np.flatnonzero(is_start)
    word_chars = texts.values[word_mask]
    tokens = Ragged(
        word_chars, np.append(np.flatnonzero(is_start[word_mask]), len(word_chars))
    )
    return Words(tokens, starts, np.searchsorted(starts, texts.bounds))


def spaced_words(texts: Ragged) -> Words:
    """Split texts on ASCII whitespace."""
    return split_words(texts, NOT_ASCII_SPACE[texts.values])


def dictionary_encode_words(slices: Iterable[Words]) -> tuple[Ragged, pa.Array]:
    """Merge tokenized slices and return the word ids of each full text, plus the vocabulary."""
    tokens, bounds = zip(
        *((s.spellings.to_binary(), s.bounds) for s in slices), strict=True
    )
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    return Ragged(encoded.indices.to_numpy(), sum(bounds)), encoded.dictionary


def ascii_lowered(column: pa.Array) -> Ragged:
    """Return UTF-8 bytes with A-Z lowercased and all other bytes unchanged."""
    texts = Ragged.of_bytes(column)
    return Ragged(ASCII_LOWER[texts.values], texts.bounds)


def to_lowercase_code_points(column: pa.Array) -> Ragged:
    """Return lowercased code points. Each maps to exactly one, so offsets are preserved."""
    texts = Ragged.of_code_points(column)
    unique_points = np.flatnonzero(np.bincount(texts.values, minlength=1))
    lowercase_table = np.zeros(int(unique_points.max(initial=0)) + 1, np.uint32)
    chars = pa.array([chr(point) for point in unique_points], pa.string())
    lowercase_table[unique_points] = [
        ord(char) for char in pc.utf8_lower(chars).to_pylist()
    ]
    return Ragged(lowercase_table[texts.values], texts.bounds)


def split_alphanumeric_words(code_points: Ragged) -> Words:
    """Split texts into runs of Unicode letters and digits."""
    return split_words(code_points, np.strings.isalnum(code_points.values.view("U1")))


def is_utf8_start_byte(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (utf8 & 0xC0) != 0x80
