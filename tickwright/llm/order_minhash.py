"""Order MinHash (Marçais et al., 2019): locality-sensitive fingerprints for edit distance.

A text is represented as a set of k-mers tagged with their occurrence numbers, which makes the
fingerprint sensitive to repetition. Each slot ranks that set by its own random permutation, takes
the first few k-mers and hashes them in text order, which makes it sensitive to reordering too.

The permutations for all slots are sampled jointly. Each k-mer visits every slot in its own order,
one per time step starting from a random offset, and each slot ranks k-mers by arrival time. Only
the earliest arrivals are needed, so the cost scales with the sum of the text length and slot count
rather than their product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrays import change_mask, code_points, rolling_hashes, splitmix64

_SLOT_DIGITS = 4
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# Odd multiplier that mixes a code point into the high bits.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# Low bits reserved for the arrival index in a packed (time, index) key.
_NUMBER_BITS = 21


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of ``slots`` tuples, each holding ``tuple_size`` k-mers of ``k`` code points."""

    k: int = 6
    tuple_size: int = 2
    slots: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.tuple_size < self.k:
            raise ValueError("tuple_size must be at least 1 and less than k")
        if not 1 <= self.slots <= 1024 or self.slots.bit_count() != 1:
            raise ValueError("slots must be a power of two up to 1024")

    def fingerprint(self, text: Column) -> Column:
        """Return a deterministic fingerprint of four hex digits per slot, treating null as empty."""

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.of_text(text.as_py() or "") for text in texts], pa.string()
            )

        return F.arrow_udf(fingerprint_batch, "string")(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching slots in two fingerprints, or null if either is null."""

        def match_slot(start: Column) -> Column:
            left_slot, right_slot = (
                F.substring(col.cast("binary"), start, _SLOT_DIGITS)
                for col in (left, right)
            )
            return (left_slot == right_slot).cast("int")

        starts = F.sequence(
            F.lit(1), F.lit(self.slots * _SLOT_DIGITS), F.lit(_SLOT_DIGITS)
        )
        return (
            F.aggregate(starts, F.lit(0), lambda acc, start: acc + match_slot(start))
            / self.slots
        )

    def of_text(self, text: str) -> str:
        """Compute the fingerprint of a single text."""
        kmers = self.numbered_kmers(text)
        tuples = kmers[np.sort(self._first_arrivals(kmers), axis=1)]
        digests = np.zeros(self.slots, np.uint64)
        for column in tuples.T:
            digests = splitmix64(digests ^ column)
        return digests.astype(">u2").tobytes().hex()

    def numbered_kmers(self, text: str) -> np.ndarray:
        """Hash each k-mer with its occurrence number and return the hashes in text order.

        The text is padded at both ends, so even an empty string has ``k - 1`` k-mers.
        """
        padding = np.full(self.k - 1, 0x110000, np.uint32)
        padded = np.concatenate((padding, code_points(text), padding))
        kmers = rolling_hashes(padded * _HASH_MULTIPLIER, self.k)
        indices = np.arange(len(kmers), dtype=np.uint64)
        index_mask = np.uint64((1 << len(kmers).bit_length()) - 1)
        # Sorting with the index packed into the low bits is much faster than a stable argsort.
        order = (np.sort(kmers & ~index_mask | indices) & index_mask).view(np.int64)
        ordered = kmers[order]
        kmers[order] = (
            ordered + indices - np.maximum.accumulate(indices * change_mask(ordered))
        )
        return splitmix64(kmers)

    def visits(self, kmers: np.ndarray, n_steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot and arrival time per k-mer and step. A step is ``2 ** 32`` time units."""
        bits = kmers.view(np.int64)[:, None]
        step = np.arange(n_steps)
        slots = ((bits >> 32) + step * (bits >> 48 | 1)) & (self.slots - 1)
        return slots, (step << 32) + (bits & 0xFFFFFFFF)

    def _first_arrivals(self, kmers: np.ndarray) -> np.ndarray:
        """Return the indices of the first ``tuple_size`` k-mers to arrive at each slot."""
        arrivals_per_slot = 2 * self.tuple_size + 6
        while True:
            cutoff = math.ceil(
                min(arrivals_per_slot / len(kmers), 1) * self.slots * 2**32
            )
            kmer_indices = np.flatnonzero(kmers & _LOW_32_MASK < cutoff)
            slots, times = self.visits(kmers[kmer_indices], math.ceil(cutoff / 2**32))
            arrival_indices = np.flatnonzero(times < cutoff)
            slots = slots.take(arrival_indices)
            if np.bincount(slots, minlength=self.slots).min() >= self.tuple_size:
                earliest = self._earliest(slots, times.take(arrival_indices))
                return kmer_indices[arrival_indices[earliest] // times.shape[1]]
            arrivals_per_slot *= 2

    def _earliest(self, slots: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Return the indices of the ``tuple_size`` earliest arrivals for each slot."""
        sentinel = np.iinfo(np.int64).max
        packed_keys = times << _NUMBER_BITS | np.arange(len(times))
        earliest = np.full((self.tuple_size, self.slots), sentinel)
        for slot_minima in earliest:
            np.minimum.at(slot_minima, slots, packed_keys)
            slot_minima &= (1 << _NUMBER_BITS) - 1
            packed_keys[slot_minima] = sentinel
        return earliest.T


def fingerprint_documents(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, without truncating long texts.

    Rows with null or duplicate IDs get no special handling, and other columns are ignored.
    """
    return docs.select("doc_id", sketch.fingerprint(F.col("text")).alias("fingerprint"))
