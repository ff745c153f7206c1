"""Per-task steps for one level of a regression tree: route rows, build histograms, find splits.

``bins`` holds the binned data with shape (n_features, n_rows). Histograms have shape
(n_nodes, n_features, n_bins). Their entries are complex, with the sum of sample weights as the real
part and the sum of weighted targets as the imaginary part, so one scatter-add accumulates both.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Maximum number of splits whose frontier nodes can be indexed with a uint8.
_MAX_UINT8_NODES = 255
# Once this fraction of rows reaches a split, evaluating it on all rows is faster than subsetting.
_CROWDED_SHARE = 0.02
# Relative differences this small are treated as floating-point error from summation order.
_ROUNDING_TOLERANCE = 1e-9
_DRAW_BITS = 16
# A linear scan is faster than binary search for up to this many bin edges.
_MAX_LINEAR_SEARCH_EDGES = 64


class Tree(NamedTuple):
    """A regression tree stored as parallel node arrays in level order.

    Bins up to and including ``threshold`` go to node ``left``, and the rest to ``left + 1``.
    ``left`` is 0 for a leaf. ``weight`` is a node's weighted row count, and ``gain`` is the
    reduction in squared error from its split.
    """

    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    weight: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def of_leaves(cls, depth: int, totals: np.ndarray) -> Tree:
        """Create one leaf per histogram total."""
        n = len(totals)
        means = totals.imag / np.maximum(totals.real, 1)
        return cls(
            np.full(n, depth), *np.zeros((3, n), int), totals.real, means, np.zeros(n)
        )

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        frontier, frontier_idx = self._stops(bins)
        return self._walk(
            frontier.take(frontier_idx), np.arange(len(frontier_idx)), bins
        )

    def reaching(
        self, leaves: np.ndarray, bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows routed to ``leaves``, and each row's index into ``leaves``."""
        slots = np.full(len(self.left), -1)
        slots[leaves] = np.arange(len(leaves))
        frontier, frontier_idx = self._stops(bins)
        row_idx = np.flatnonzero(
            ((slots[frontier] >= 0) | (self.left[frontier] > 0)).take(frontier_idx)
        )
        row_slots = slots.take(
            self._walk(frontier.take(frontier_idx.take(row_idx)), row_idx, bins)
        )
        matched = np.flatnonzero(row_slots >= 0)
        return row_idx.take(matched), row_slots.take(matched)

    def leaves_by_weight(self) -> np.ndarray:
        """Return all leaf indices in ascending order of weight."""
        leaves = np.flatnonzero(self.left == 0)
        return leaves[self.weight[leaves].argsort(kind="stable")]

    def counted(self, depth: int) -> np.ndarray:
        """Return the lower-weight node of each sibling pair at ``depth``, or the root at depth 0.

        The other sibling's histogram is derived by subtraction from the parent's.
        """
        nodes = np.flatnonzero(self.depth == depth)
        return (
            nodes[::2] + self.weight[nodes].reshape(-1, 2).argmin(1) if depth else nodes
        )

    def _stops(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the frontier nodes just below the dense splits, and each row's index into them.

        A split is dense if many rows reach it. For these, vectorised uint8 arithmetic on whole
        feature arrays is much faster than a per-row lookup.
        """
        dense_nodes = np.flatnonzero(
            (self.left > 0) & (self.weight >= self.weight[0] * _CROWDED_SHARE)
        )
        frontier: list[int] = []
        frontier_idx = self._descend(
            0, bins, set(dense_nodes[:_MAX_UINT8_NODES].tolist()), frontier
        )
        return np.array(frontier), (
            frontier_idx if frontier_idx.ndim else np.zeros(bins.shape[1], np.uint8)
        )

    def _descend(
        self, node: int, bins: np.ndarray, dense_nodes: set[int], frontier: list
    ) -> np.ndarray:
        if node not in dense_nodes:
            frontier.append(node)
            return np.uint8(len(frontier) - 1)
        left = int(self.left[node])
        left_idx, right_idx = (
            self._descend(child, bins, dense_nodes, frontier)
            for child in (left, left + 1)
        )
        goes_right = bins[self.feature[node]] > int(self.threshold[node])
        return left_idx + (right_idx - left_idx) * goes_right.view(np.uint8)

    def _walk(
        self, nodes: np.ndarray, row_idx: np.ndarray, bins: np.ndarray
    ) -> np.ndarray:
        """Route the given rows down to their leaves, updating ``nodes`` in place."""
        is_internal = self.left > 0
        feature_offsets = self.feature * bins.shape[1]
        active = np.flatnonzero(is_internal.take(nodes))
        while len(active):
            current = nodes.take(active)
            row_bins = bins.take(feature_offsets.take(current) + row_idx.take(active))
            nodes[active] = current = self.left.take(current) + (
                row_bins > self.threshold.take(current)
            )
            active = active[is_internal.take(current)]
        return nodes


class TreeParams(NamedTuple):
    """Hyperparameters for growing each tree in an ensemble."""

    max_depth: int
    min_leaf_rows: int
    row_share: float
    feature_share: float
    bootstrap: bool
    seed: int

    def weights(self, tree_idx: int, row_hashes: np.ndarray) -> np.ndarray | None:
        """Derive a tree's sample weights from row hashes, or return None if sampling is off."""
        if not self.bootstrap and self.row_share == 1:
            return None
        multiplier, offset = self._dice(tree_idx, 0).integers(
            2**32, size=2, dtype=np.uint32
        )
        draws = ((row_hashes * (multiplier | 1) + offset) >> (32 - _DRAW_BITS)).astype(
            np.uint16
        )
        rate = self.row_share
        poisson_pmf = [math.exp(-rate) * rate**k / math.factorial(k) for k in range(8)]
        cdf_thresholds = (
            np.cumsum(poisson_pmf if self.bootstrap else [1 - rate]) * 2**_DRAW_BITS
        )
        return sum(
            (draws >= round(threshold)).view(np.uint8) for threshold in cdf_thresholds
        )

    def split(
        self,
        tree_idx: int,
        depth: int,
        tree: Tree,
        parents: np.ndarray | None,
        computed_hists: np.ndarray,
    ) -> tuple[Tree, np.ndarray]:
        """Split the nodes at ``depth`` and return the new tree and its new parents' histograms."""
        nodes = np.flatnonzero(tree.depth == depth)
        if depth:
            smaller_idx = tree.counted(depth) - nodes[0]
            hists = np.empty((len(nodes), *computed_hists.shape[1:]), complex)
            hists[smaller_idx], hists[smaller_idx ^ 1] = (
                computed_hists,
                parents - computed_hists,
            )
            hists[hists.real == 0] = 0
        else:
            hists = computed_hists
            tree = Tree.of_leaves(0, computed_hists[:, 0].sum(1))
        below = hists.cumsum(2)
        above = below[:, :, -1:] - below
        gains = self._gains(below, above)
        if self.feature_share < 1:
            permutation = (
                self._dice(tree_idx, depth + 1).random(gains.shape[:2]).argsort(1)
            )
            gains[permutation >= math.ceil(self.feature_share * gains.shape[1])] = 0
        best_gain = gains.max((1, 2))
        best_split = (
            gains.reshape(len(nodes), -1)
            >= best_gain[:, None] * (1 - _ROUNDING_TOLERANCE)
        ).argmax(1)
        splittable = np.flatnonzero((best_gain > 0) & (depth < self.max_depth))
        feature, threshold = np.divmod(best_split[splittable], hists.shape[2])
        totals = np.column_stack(
            [side[splittable, feature, threshold] for side in (below, above)]
        )
        new_tree = Tree(
            *map(np.concatenate, zip(tree, Tree.of_leaves(depth + 1, totals.ravel())))
        )
        split_nodes = nodes[splittable]
        (
            new_tree.feature[split_nodes],
            new_tree.threshold[split_nodes],
            new_tree.gain[split_nodes],
        ) = (feature, threshold, best_gain[splittable])
        new_tree.left[split_nodes] = len(tree.left) + 2 * np.arange(len(split_nodes))
        return (
            new_tree,
            hists[splittable if depth + 1 < self.max_depth else splittable[:0]],
        )

    def _gains(self, below: np.ndarray, above: np.ndarray) -> np.ndarray:
        n_below = np.maximum(below.real, 1)
        n_above = np.maximum(above.real, 1)
        mean_below = below.imag / n_below
        delta = mean_below - above.imag / n_above
        is_valid = np.minimum(below.real, above.real) >= self.min_leaf_rows
        is_valid &= abs(delta) > _ROUNDING_TOLERANCE * abs(mean_below)
        return np.where(
            is_valid, delta * delta * (n_below * n_above / (n_below + n_above)), 0
        )

    def _dice(self, tree_idx: int, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([stream_id, tree_idx, self.seed % 2**64])


def bin_features(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Bin a matrix with one column per feature. A value equal to an edge goes in the upper bin."""
    bins = np.empty(values.shape[::-1], np.min_scalar_type(max(map(len, edges))))
    for feature_bins, bin_edges, column in zip(
        bins, edges, np.ascontiguousarray(values.T)
    ):
        if len(bin_edges) <= _MAX_LINEAR_SEARCH_EDGES:
            feature_bins[:] = len(bin_edges) - (column < bin_edges[:, None]).view(
                np.uint8
            ).sum(0, np.uint8)
        else:
            feature_bins[:] = np.searchsorted(bin_edges, column, "right")
    return bins


def take_rows(values: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
    """Select rows by index along the last axis.

    Indices must be in range. Bounds checking is skipped because it accounts for half the cost.
    """
    return values.take(row_idx, -1, mode="clip")


def sum_leaf_values(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    total = np.zeros(bins.shape[1])
    for tree in trees:
        total += tree.value.take(tree.leaves(bins))
    return total


def update_histogram(
    histogram: np.ndarray,
    slots: np.ndarray | int,
    bins: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray | None = None,
) -> None:
    """Accumulate each row into ``histogram`` at the node index given by ``slots``."""
    updates = np.ones(len(targets), complex)
    updates.imag = targets
    if weights is not None:
        updates *= weights
    slots = np.asarray(slots, np.intp)
    flat_idx = np.empty(len(targets), np.intp)

    def scatter_add(
        flat_hist: np.ndarray, offsets: np.ndarray, bin_idx: np.ndarray
    ) -> None:
        np.add.at(flat_hist, np.add(offsets, bin_idx, out=flat_idx), updates)

    # When rows far outnumber bins, build a joint histogram per feature pair and marginalise it.
    n_nodes, n_features, n_bins = histogram.shape
    n_paired = n_features // 2 * 2 if len(targets) > 2 * n_nodes * n_bins**2 else 0
    offsets, joint_dtype = slots * n_bins**2, np.min_scalar_type(n_bins**2)
    for feature in range(0, n_paired, 2):
        joint_hist = np.zeros((n_nodes, n_bins, n_bins), complex)
        scatter_add(
            joint_hist.reshape(-1),
            offsets,
            bins[feature].astype(joint_dtype) * n_bins + bins[feature + 1],
        )
        histogram[:, feature] += joint_hist.sum(2)
        histogram[:, feature + 1] += joint_hist.sum(1)
    offsets = slots * n_features * n_bins
    for feature in range(n_paired, n_features):
        scatter_add(histogram.reshape(-1)[feature * n_bins :], offsets, bins[feature])
