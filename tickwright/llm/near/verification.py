"""Sequential Bayesian verification of candidate pairs (Satuluri and Parthasarathy, 2012).

Candidates are grouped into tiles to avoid materializing a row per pair. A tile has the columns
``tile, band, doc_id, component, is_left, is_right`` and represents all left-right pairs of
documents in different components. The first pass reads only signatures and keeps documents with at
least one pair that survives pruning. The second pass fetches text for only those documents and
computes exact Jaccard similarity on the full shingle sets, skipping pairs it has already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.llm.arrays import change_mask, flatten_bytes
from tickwright.llm.corpus import (
    Columns,
    map_batches,
    checkpoint_and_cleanup,
    rebatch_by_key,
)
from tickwright.llm.near.signatures import ShingleSets, SimilaritySettings
from tickwright.operators.joins import broadcast_if_small

_MEMBER_SCHEMA = (
    "tile long, band int, doc_id long, component long, is_left boolean, is_right boolean, "
    "signature binary"
)


def verify_candidates(
    tiles: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Verify candidate pairs and return the resulting ``node, root`` edges.

    Each edge maps a component to the smallest one reachable through verified pairs in a tile.
    """
    bounds = similarity.fewest_matches()

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for members in rebatch_by_key(batches, "tile"):
            is_candidate = np.zeros(len(members), bool)
            for _, left, right_rows in _TileBatch(
                members, similarity, bounds
            ).survivors():
                is_candidate[left] = is_candidate[right_rows] = True
            yield members.filter(is_candidate)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for members in rebatch_by_key(batches, "tile"):
            tile_batch = _TileBatch(members, similarity, bounds)
            shingles = ShingleSets(
                members["text"].combine_chunks(), similarity.shingle_words
            )
            for tile, left, right_rows in tile_batch.survivors():
                intersection = shingles.intersections(left, right_rows)
                union = shingles.sizes[left] + shingles.sizes[right_rows] - intersection
                tile_batch.connect(
                    tile,
                    left,
                    right_rows[100 * intersection >= similarity.percent * union],
                )
            yield {"node": members["component"], "root": tile_batch.components}

    with_signatures = tiles.join(signatures.select("doc_id", "signature"), "doc_id")
    with_signatures = (
        with_signatures.repartition("tile")
        .distinct()
        .sortWithinPartitions("tile", "doc_id")
    )
    candidates = checkpoint_and_cleanup(
        map_batches(with_signatures, prune, _MEMBER_SCHEMA)
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    with_texts = candidates.join(candidate_texts, "doc_id").repartition("tile")
    return map_batches(
        with_texts.sortWithinPartitions("tile", "doc_id"),
        verify,
        "node long, root long",
    )


class _TileBatch:
    """A batch of complete tiles, with documents referenced by row index."""

    def __init__(
        self, members: pa.Table, similarity: SimilaritySettings, bounds: list[int]
    ) -> None:
        self._similarity = similarity
        self._bounds = bounds
        self._starts = np.flatnonzero(change_mask(members["tile"].to_numpy())).tolist()
        self._bands = members["band"].to_numpy()
        self.components = members["component"].to_numpy().copy()
        self._is_left = members["is_left"].to_numpy()
        self._is_right = members["is_right"].to_numpy()
        hashes, _ = flatten_bytes(members["signature"].combine_chunks())
        self._signatures = hashes.reshape(len(members), -1)

    def survivors(self) -> Iterator[tuple[slice, int, np.ndarray]]:
        """Yield the tile slice, left row and right rows of the pairs that survive pruning."""
        for start, end in pairwise([*self._starts, len(self._bands)]):
            right_rows = start + np.flatnonzero(self._is_right[start:end])
            for left in (start + np.flatnonzero(self._is_left[start:end])).tolist():
                candidates = right_rows[
                    self.components[right_rows] != self.components[left]
                ]
                if self._is_right[left]:
                    candidates = candidates[
                        (candidates > left) | ~self._is_left[candidates]
                    ]
                candidates = self._first_met_here(
                    left, self._plausible(left, candidates)
                )
                if len(candidates):
                    yield slice(start, end), left, candidates

    def connect(self, tile: slice, left: int, right_rows: np.ndarray) -> None:
        """Merge the components of ``left`` and ``right_rows`` in a tile, keeping the smallest ID."""
        if len(right_rows):
            to_merge = self.components[np.append(right_rows, left)]
            labels = self.components[tile]
            labels[np.isin(labels, to_merge)] = to_merge.min()

    def _plausible(self, left: int, candidates: np.ndarray) -> np.ndarray:
        """Compare signatures batch by batch, pruning candidates below the posterior bound."""
        size = self._similarity.batch_hashes
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self._bounds):
            if not len(candidates):
                break
            chunk = slice(batch * size, (batch + 1) * size)
            matches += (
                self._signatures[candidates, chunk] == self._signatures[left, chunk]
            ).sum(axis=1)
            meets_bound = matches >= min_matches
            candidates = candidates[meets_bound]
            matches = matches[meets_bound]
        return candidates

    def _first_met_here(self, left: int, candidates: np.ndarray) -> np.ndarray:
        """Drop candidates that also collide in an earlier band, whose tile handles the pair."""
        band = self._bands[left]
        size = self._similarity.band_hashes
        if not band or not len(candidates):
            return candidates
        equal = (
            self._signatures[candidates, : band * size]
            == self._signatures[left, : band * size]
        )
        return candidates[
            ~equal.reshape(len(candidates), band, size).all(axis=2).any(axis=1)
        ]
