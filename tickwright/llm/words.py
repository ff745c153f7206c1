"""Tokenize batches of texts, either on ASCII whitespace or by character class."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwright.llm.arrays import (
    SpanHashes,
    code_points,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    splitmix64,
)

_UNKNOWN, _GAP, LETTER, DIGIT, SIGN, _IDEOGRAPH = range(6)
_NUM_CODE_POINTS = 0x110000


def tokenize_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    tokens = pc.ascii_split_whitespace(trimmed)
    # Splitting an empty string yields one empty token, which must be dropped.
    non_empty = pc.binary_length(trimmed).to_numpy() > 0
    if non_empty.all():
        return tokens
    return to_list_array(
        tokens.value_lengths().to_numpy() * non_empty,
        tokens.filter(non_empty).flatten(),
    )


class CharacterTable:
    """Lazy lookup table of each character's class, uppercase flag and case-insensitive hash."""

    def __init__(self) -> None:
        self.kinds = np.zeros(_NUM_CODE_POINTS, np.uint8)
        self.capitals = np.zeros(_NUM_CODE_POINTS, bool)
        self.hashes = np.zeros(_NUM_CODE_POINTS, np.uint64)

    def __reduce__(self) -> tuple:
        return CharacterTable, ()

    def classify(self, char_codes: np.ndarray) -> np.ndarray:
        """Return the character class of each code point, caching any not seen before."""
        char_classes = self.kinds.take(char_codes)
        unseen = np.unique(char_codes[char_classes == _UNKNOWN])
        if not len(unseen):
            return char_classes
        chars = [chr(code) for code in unseen.tolist()]
        self.kinds[unseen] = [self._kind(char) for char in chars]
        self.capitals[unseen] = [char.isupper() for char in chars]
        self.hashes[unseen] = splitmix64(
            np.array([ord(char.lower()[0]) for char in chars])
        )
        return self.kinds.take(char_codes)

    @staticmethod
    def _kind(char: str) -> int:
        category = unicodedata.category(char)
        if category[0] in "LM":
            return _IDEOGRAPH if unicodedata.east_asian_width(char) == "W" else LETTER
        if category[0] == "N":
            return DIGIT
        return SIGN if category == "Sc" or char in "%°" else _GAP


class Tokens:
    """Word, number, unit symbol and ideograph tokens for a batch of texts, as parallel arrays.

    Case, punctuation and whitespace are ignored, except for a period or comma between two digits.
    """

    def __init__(self, texts: Iterable[str], char_table: CharacterTable) -> None:
        texts = list(texts)
        char_codes = code_points("\n".join(["", *texts, ""]))
        char_classes = char_table.classify(char_codes)
        is_digit = char_classes == DIGIT
        between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
        char_classes[
            between_digits[np.isin(char_codes[between_digits], (ord("."), ord(",")))]
        ] = DIGIT
        boundaries = (
            np.flatnonzero(
                (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] >= SIGN)
            )
            + 1
        )
        token_idx = np.flatnonzero(char_classes[boundaries] != _GAP)
        self._starts = boundaries[token_idx]
        self._ends = boundaries[token_idx + 1]
        self._spans = SpanHashes(char_table.hashes.take(char_codes))
        text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
            + 1
        )

        self.first = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.first)
        self.rows = segment_ids(self.counts)
        self.kinds = char_classes[self._starts]
        self.lengths = self._ends - self._starts
        self.offsets = self._starts - text_starts[self.rows]
        self.capitalised = char_table.capitals[char_codes[self._starts]]
        self.hashes = splitmix64(self._spans(self._starts, self._ends))

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's row index and the hash of its first ``length`` characters.

        Tokens shorter than ``length`` are skipped.
        """
        token_idx = np.flatnonzero(self.lengths >= length)
        starts = self._starts[token_idx]
        return self.rows[token_idx], self._spans(starts, starts + length)


def hash_words(words: str) -> np.ndarray:
    """Return the sorted, distinct token hashes of a string of words."""
    return np.unique(Tokens([words], CharacterTable()).hashes)
