"""Shingle sets, MinHash signatures and the thresholds used for banding and pruning."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwright.llm.arrays import (
    SpanHashes,
    byte_hashes,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
    value_counts,
)
from tickwright.llm.corpus import Columns
from tickwright.llm.words import tokenize_on_whitespace

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingles is at least ``percent / 100``. A pair exactly at the threshold is missed with
    probability at most ``miss_probability``, split evenly between banding and pruning. More similar
    pairs are missed far less often. Signatures store one byte per hash and are compared
    ``batch_hashes`` hashes at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5
    band_hashes: int = 6
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_hashes, self.batch_hashes) < 1:
            raise ValueError(
                "shingle_words, band_hashes and batch_hashes must be positive"
            )
        if not (0 < self.percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must be in (0, 100], and miss_probability in (0, 1)"
            )

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to keep banding within its false negative budget."""
        collision_prob = (self.percent / 100) ** self.band_hashes
        if collision_prob == 1:
            return 1
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-collision_prob)
        )

    @property
    def batches(self) -> int:
        """Number of hash batches per signature."""
        return math.ceil(self.bands * self.band_hashes / self.batch_hashes)

    def fewest_matches(self) -> list[int]:
        """Return the minimum cumulative matches a pair needs after each batch to avoid pruning.

        Under a uniform prior, ``m`` matches among ``n`` hashes give a Beta(m + 1, n - m + 1)
        posterior for the match rate. Its mass above the threshold rate equals the probability of at
        most ``m`` successes in ``n + 1`` trials at that rate. Scaling each batch's false negative
        budget by ``1 - rate`` makes the bound also hold for a pair exactly at the threshold.
        """
        rate = min(self.percent / 100 + (1 - self.percent / 100) / 256, 1 - 1e-12)
        budget = (1 - rate) * self.miss_probability / 2 / self.batches
        log_p = math.log(rate)
        log_q = math.log1p(-rate)
        bounds = []
        for batch in range(1, self.batches + 1):
            n = batch * self.batch_hashes
            log_pmf = (
                math.log(math.comb(n + 1, m)) + m * log_p + (n + 1 - m) * log_q
                for m in range(n)
            )
            bounds.append(
                sum(cdf < budget for cdf in accumulate(map(math.exp, log_pmf)))
            )
        return bounds


class ShingleSets:
    """Shingle sets for a batch of texts, encoded as collision-free integer IDs.

    A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
    """

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        self.words = tokenize_on_whitespace(texts)
        encoded = self.words.flatten().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._width = shingle_words
        n_words = self.words.value_lengths().to_numpy()
        pad_code = len(encoded.dictionary)
        padded_offsets = lengths_to_offsets(np.maximum(n_words, shingle_words))
        self._codes = np.full(padded_offsets[-1], pad_code, np.int64)
        self._codes[concat_ranges(padded_offsets[:-1], n_words)] = (
            encoded.indices.to_numpy()
        )

        counts = np.where(n_words > 0, np.diff(padded_offsets) - shingle_words + 1, 0)
        starts = concat_ranges(padded_offsets[:-1], counts)
        shingle_ids = np.zeros(len(starts), np.int64)
        bound = 1
        base = pad_code + 1
        for shift in range(shingle_words):
            if bound * base >= 1 << 63:
                shingle_ids, bound = _factorize(shingle_ids)
            shingle_ids = shingle_ids * base + self._codes[starts + shift]
            bound = bound * base
        shingle_ids, self.n_distinct = _factorize(shingle_ids)
        self._examples = np.zeros(self.n_distinct, np.int64)
        self._examples[shingle_ids] = starts

        row_shingle_keys, _ = value_counts(segment_ids(counts) << 32 | shingle_ids)
        self.numbers = row_shingle_keys & 0xFFFFFFFF
        self.sizes = np.bincount(row_shingle_keys >> 32, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.sizes)
        self._marks = np.zeros(self.n_distinct, bool)

    def hashes(self) -> np.ndarray:
        """Return a hash for each shingle in ``numbers``. Hashes are stable across batches."""
        data, offsets = flatten_bytes(self._vocabulary)
        word_hashes = SpanHashes(byte_hashes(data))(offsets[:-1], offsets[1:])
        word_hashes = np.append(word_hashes, np.uint64(0))
        hashes = np.zeros(self.n_distinct, np.uint64)
        for shift in range(self._width):
            hashes = splitmix64(
                hashes ^ word_hashes[self._codes[self._examples + shift]]
            )
        return hashes.astype(np.uint32)[self.numbers]

    def intersections(self, row: int, others: np.ndarray) -> np.ndarray:
        """Count the shingles ``row`` shares with each of ``others``, whose sets must be non-empty."""
        ids = self.numbers[self.offsets[row] : self.offsets[row + 1]]
        sizes = self.sizes[others]
        self._marks[ids] = True
        is_shared = self._marks[
            self.numbers[concat_ranges(self.offsets[others], sizes)]
        ]
        self._marks[ids] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )


def compute_signatures(
    batch: pa.RecordBatch, similarity: SimilaritySettings
) -> Columns:
    """Compute each text's distinct shingle count, word sequence digest and MinHash signature."""
    shingles = ShingleSets(batch["text"], similarity.shingle_words)
    hashes = shingles.hashes()
    rows = segment_ids(shingles.sizes)
    seeds = splitmix64(np.arange(similarity.batches * similarity.batch_hashes))
    masks = (seeds >> np.uint64(32)).astype(np.uint32)
    factors = seeds.astype(np.uint32) | 1
    min_hashes = np.full((batch.num_rows, len(seeds)), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        chunk = slice(start, start + _SHINGLE_BATCH_SIZE)
        chunk_rows, counts = value_counts(rows[chunk])
        row_starts = lengths_to_offsets(counts)[:-1]
        chunk_minima = [
            np.minimum.reduceat((hashes[chunk] ^ mask) * factor, row_starts)
            for mask, factor in zip(masks, factors)
        ]
        min_hashes[chunk_rows] = np.minimum(
            min_hashes[chunk_rows], np.transpose(chunk_minima)
        )
    sequences = pc.binary_join(shingles.words, " ").cast(pa.binary()).to_pylist()
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": shingles.sizes,
        "digest": [hashlib.sha256(sequence).digest() for sequence in sequences],
        "signature": [row.tobytes() for row in splitmix64(min_hashes).astype(np.uint8)],
    }


def _factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return dense zero-based codes for ``values`` and the number of distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
