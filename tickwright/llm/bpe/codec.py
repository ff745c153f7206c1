"""A ``tokenizers`` wrapper optimised for encoding many short text segments inside a task."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickwright.llm.arrays import to_list_array

ID_BYTES = 4
MAX_CACHED_WORDS = 700_000

# The characters with Unicode's White_Space property, and the letters of Latin-1.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = ".,;:!?"

# With this pattern, no token spans the start of whitespace or a letter-punctuation boundary.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_WORD = re.compile(
    f"[{WHITE_SPACE}]*+(?:[{_LATIN}]++(?=[ {_PUNCTUATION}])|[^{WHITE_SPACE}]++)|[{WHITE_SPACE}]++"
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN}]+")
_WORD_BREAK = re.compile(f"[{WHITE_SPACE}{_PUNCTUATION}]")


class Codec:
    """Encodes and decodes exactly as ``tokenizers`` does.

    No truncation or padding is applied, and no special tokens are added. Token ids are packed as
    32-bit integers. If the tokenizer pipeline processes words independently, ids are cached per
    word; otherwise each input is encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._words = None
        if _supports_per_word_encoding(json.loads(definition)):
            self._words = _WordCache(self._encode_word)
            self._spelling = [
                self._prepared(chr(code_point)) for code_point in range(256)
            ]
        vocab_size = self._tokenizer.get_vocab_size()
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids."""
        if self._words is None:
            return self._encode_whole(text)
        return b"".join(map(self._words.__getitem__, _WORD.findall(text)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten()
        in_vocab = not self._tokens.null_count and (
            pc.max(flat_ids).as_py() or 0
        ) < len(self._tokens)
        if self._tokenizer.decoder is None and in_vocab:
            tokens = to_list_array(
                ids.value_lengths().to_numpy(), self._tokens.take(flat_ids)
            )
            return pc.binary_join(tokens, " ")
        rows = (row.values.to_numpy().tolist() for row in ids)
        return pa.array(
            [self._tokenizer.decode(row, False) for row in rows], pa.string()
        )

    def _encode_whole(self, text: str) -> bytes:
        return array(
            "i", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if not _PLAIN_WORD.fullmatch(word):
            return self._encode_whole(word)
        # Latin-1 words are preprocessed per character and never split, so only BPE merges remain.
        tokens = self._merge(word.translate(self._spelling))
        return array("i", [token.id for token in tokens]).tobytes()

    def _prepared(self, character: str) -> str:
        if self._tokenizer.normalizer is not None:
            character = self._tokenizer.normalizer.normalize_str(character)
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(character)
        return "".join(part for part, _ in parts)


def unpack_ids(encodings: list[bytes]) -> pa.ListArray:
    """Unpack token ids into lists of integers."""
    lengths = np.array([len(ids) // ID_BYTES for ids in encodings], np.int64)
    return to_list_array(lengths, np.frombuffer(b"".join(encodings), np.int32))


class _WordCache(dict):
    def __init__(self, compute: Callable[[str], bytes]) -> None:
        self._compute = compute

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        ids = self._compute(word)
        if len(word) <= 32:
            self[word] = ids
        return ids


def _supports_per_word_encoding(definition: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return [] if step is None else step.get(sequence_key, [step])

    def is_per_word_normalizer(step: dict) -> bool:
        collapses_spaces = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return collapses_spaces or step["type"] in ("NFC", "Lowercase")

    def is_safe_added_token(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        content = token["content"]
        return not (
            needs_context
            or _WORD_BREAK.search(content)
            or _PLAIN_WORD.fullmatch(content)
        )

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_words = True
        case [
            {
                "type": "Split",
                "pattern": pattern,
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            splits_words = pattern == {"Regex": _WORD_SPLIT}
        case _:
            splits_words = False
    return (
        splits_words
        and all(map(is_per_word_normalizer, get_steps("normalizer", "normalizers")))
        and all(map(is_safe_added_token, definition["added_tokens"]))
    )
