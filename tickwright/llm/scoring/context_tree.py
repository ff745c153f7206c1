"""Byte-level context-tree weighting (CTW; Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each of the 255 possible decisions has its own
tree, whose nodes are contexts of the preceding 0 to ``depth`` bytes. A node holds the
Krichevsky-Trofimov (KT) probability of the training bits seen in its context, and averages it with
the product of its children's weighted probabilities. A bit is predicted by mixing the KT estimates
of all nodes on its path according to the resulting posterior weights.

KT probabilities depend only on counts, not on order, so training is a grouped count of n-grams
(a byte plus its context). The subtrees rooted at each two-byte context are independent and are
weighted in parallel. The two levels above them have at most 257 * 255 nodes and are broadcast.
A subtree has at most ``256 ** (depth - 1)`` n-grams, regardless of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.arrays import change_mask, flatten_bytes, to_list_array
from tickwright.llm.corpus import (
    Columns,
    map_batches,
    checkpoint_and_cleanup,
    rebatch_by_key,
)
from tickwright.llm.scoring.units import (
    BROADCAST_UNITS,
    count_units,
    sum_unit_values,
    training_texts,
)
from tickwright.llm.words import tokenize_on_whitespace

DEPTH = 4

_SPLIT_DEPTH = 2
_END_OF_TEXT = "\n"
_EXACT_LOG_GAMMA = np.array([0.0, *(math.lgamma(n / 2) for n in range(1, 512))])


def context_tree_scores(
    docs: DataFrame,
    training: Column,
    depth: int = DEPTH,
    broadcast_units: int = BROADCAST_UNITS,
) -> DataFrame:
    """Train a CTW model and return ``doc_id, n_bytes, bits, bits_per_byte, score`` per document.

    Each text is normalized to its ASCII-lowercased words, joined by single spaces and followed by
    an end-of-text marker; null or empty text consists of only the marker. ``bits`` is the code
    length of these bytes and ``score`` is their log10 probability. The model is trained on rows
    matching ``training``; if none match, each byte costs eight bits. Documents are identified as in
    ``corpus.ensure_unique_ids``. Other columns are ignored, and empty input gives empty output.
    """
    if not _SPLIT_DEPTH <= depth <= 6:
        raise ValueError("depth must be between 2 and 6")
    texts_df = training_texts(docs, training)

    def extract_ngrams(texts: pa.Array) -> pa.ListArray:
        return _byte_ngrams(texts, depth)

    subtree = F.shiftright("unit", 8 * (depth - _SPLIT_DEPTH)).bitwiseAND(0xFFFF)
    counts = count_units(texts_df, extract_ngrams, "long").withColumn(
        "subtree", subtree
    )
    counts = checkpoint_and_cleanup(
        counts.repartition("subtree").sortWithinPartitions("subtree")
    )
    code_lengths = checkpoint_and_cleanup(_code_lengths(counts, depth))
    return sum_unit_values(
        texts_df, extract_ngrams, code_lengths, ["bits"], broadcast_units
    ).select(
        "doc_id",
        F.col("n_units").alias("n_bytes"),
        "bits",
        (F.col("bits") / F.col("n_units")).alias("bits_per_byte"),
        (F.col("bits") * -math.log10(2)).alias("score"),
    )


def _byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Pack each byte and its preceding context into one little-endian integer."""
    joined = pc.binary_join(tokenize_on_whitespace(texts), " ")
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(_END_OF_TEXT * depth, joined, _END_OF_TEXT, "")
    )
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    within_text = np.ones(len(data), bool)
    within_text[(offsets[1:, None] - np.arange(1, depth + 1)).ravel()] = False
    ngrams = np.ndarray(len(data), "<i8", padded, strides=(1,))[within_text]
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return to_list_array(np.diff(offsets) - depth, ngrams)


class _TreeLevel:
    """The tree nodes at one depth, sorted by key (decision, then context)."""

    def __init__(
        self,
        keys: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        below: np.ndarray | None,
    ) -> None:
        """Aggregate entries by key. ``below`` holds each entry's weighted log probability."""
        is_new_key = change_mask(keys)
        starts = np.flatnonzero(is_new_key)
        self.node_of_entry = np.cumsum(is_new_key) - 1
        self.keys = keys[starts]
        self.zeros = np.add.reduceat(zeros, starts)
        self.ones = np.add.reduceat(ones, starts)
        log_kt = _log_kt(self.zeros, self.ones)
        if below is None:
            self.weighted = log_kt
            self.own_share = np.ones(len(log_kt))
        else:
            log_total = np.logaddexp(log_kt, np.add.reduceat(below, starts))
            self.weighted = log_total - math.log(2)
            self.own_share = np.exp(log_kt - log_total)

    def parents(self) -> _TreeLevel:
        return _TreeLevel(self.keys >> 8, self.zeros, self.ones, self.weighted)

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's KT estimate with ``child_probs``."""
        zeros = self.zeros[nodes]
        ones = self.ones[nodes]
        weight = self.own_share[nodes]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return weight * estimate + (1 - weight) * child_probs


def _weigh_subtrees(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[_TreeLevel, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per bit position, the subtree roots and each n-gram's root, bit and probability."""
    units = ngrams["unit"].to_numpy()
    counts = ngrams["n_training"].to_numpy()
    symbols, contexts = np.divmod(units, 256**depth)
    for shift in range(7, -1, -1):
        # A decision is encoded as a leading 1 followed by the byte's preceding bits.
        decisions, bits = np.divmod((256 + symbols) >> shift, 2)
        keys = decisions * 256**depth + contexts
        order = np.argsort(keys)
        ones = (counts * bits)[order]
        level = _TreeLevel(keys[order], counts[order] - ones, ones, None)
        nodes = np.empty(len(order), np.int64)
        nodes[order] = level.node_of_entry
        probabilities = level.mix(nodes, bits, 0.0)
        for _ in range(depth - _SPLIT_DEPTH):
            level = level.parents()
            nodes = level.node_of_entry[nodes]
            probabilities = level.mix(nodes, bits, probabilities)
        yield level, nodes, bits, probabilities


def _one_byte_level(counts: DataFrame, depth: int) -> list[np.ndarray]:
    """Aggregate all subtree roots into the ``_TreeLevel`` arguments for one-byte contexts."""

    def compute_root_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for ngrams in rebatch_by_key(batches, "subtree"):
            for level, *_ in _weigh_subtrees(ngrams, depth):
                sums = {
                    "zeros": level.zeros,
                    "ones": level.ones,
                    "below": level.weighted,
                }
                yield {"key": level.keys >> 8, **sums}

    root_stats = map_batches(
        counts, compute_root_stats, "key long, zeros long, ones long, below double"
    )
    nodes = (
        root_stats.groupBy("key").sum("zeros", "ones", "below").toArrow().sort_by("key")
    )
    return [column.to_numpy() for column in nodes.columns]


def _code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``unit, n_all, bits``: the code length of each n-gram's last byte given its context."""
    level_broadcast = counts.sparkSession.sparkContext.broadcast(
        _one_byte_level(counts, depth)
    )

    def compute_code_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        one_byte_level = _TreeLevel(*level_broadcast.value)
        root_level = one_byte_level.parents()
        for ngrams in rebatch_by_key(batches, "subtree"):
            total_bits = np.zeros(len(ngrams))
            for level, nodes, bits, probabilities in _weigh_subtrees(ngrams, depth):
                nodes = np.searchsorted(one_byte_level.keys, level.keys >> 8)[nodes]
                probabilities = one_byte_level.mix(nodes, bits, probabilities)
                nodes = root_level.node_of_entry[nodes]
                total_bits -= np.log2(root_level.mix(nodes, bits, probabilities))
            yield {"unit": ngrams["unit"], "n_all": ngrams["n_all"], "bits": total_bits}

    return map_batches(
        counts, compute_code_lengths, "unit long, n_all long, bits double"
    )


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the natural log of the KT probability of any sequence with these bit counts."""
    log_numerator = _log_gamma_of_half(2 * zeros + 1) + _log_gamma_of_half(2 * ones + 1)
    return (
        log_numerator - _log_gamma_of_half(2 * (zeros + ones + 1)) - math.log(math.pi)
    )


def _log_gamma_of_half(n: np.ndarray) -> np.ndarray:
    """Compute ``lgamma(n / 2)`` by table lookup, using Stirling's series for large values."""
    result = _EXACT_LOG_GAMMA.take(n, mode="clip")
    large_indices = np.flatnonzero(n >= len(_EXACT_LOG_GAMMA))
    x = n[large_indices] / 2
    correction = 1 / (12 * x) - 1 / (360 * x**3)
    result[large_indices] = (
        (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2 + correction
    )
    return result
