"""Vectorised building blocks for the work inside a task. All hashes are fixed across runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 1 << 64


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the ``len(strings) + 1`` offsets between them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For consecutive runs of these lengths, the number of the run that each element is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it. The first one does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(change_mask(values))
    return values[starts], np.diff(starts, append=len(values))


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the SplitMix64 generator's output function."""
    mixed = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte."""
    return splitmix64(np.arange(256)).take(data)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The polynomial hash of every ``width`` consecutive elements, in about log(width) passes."""
    if len(hashes) < width:
        return hashes[:0]
    rolled, covered = hashes, 1
    for bit in bin(width)[3:]:
        doubled = rolled[:-covered] * np.uint64(pow(_HASH_BASE, covered, _HASH_MODULUS))
        doubled += rolled[covered:]
        rolled, covered = doubled, 2 * covered
        if bit == "1":
            rolled = rolled[:-1] * np.uint64(_HASH_BASE) + hashes[covered:]
            covered = covered + 1
    return rolled


class SpanHashes:
    """Polynomial hashes of any spans of a sequence of hashes, each in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self._powers(_HASH_BASE, len(hashes)), out=self._sums[1:])
        self._undo = self._powers(pow(_HASH_BASE, -1, _HASH_MODULUS), len(hashes) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._undo[starts]

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))
