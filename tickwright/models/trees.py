"""Random forests and gradient-boosted trees, trained on features binned to one byte each."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.sql import named
from tickwright.models.ensembles import (
    Block,
    Booster,
    grow_boosted,
    grow_forest,
    grow_together,
)
from tickwright.models.moments import Moments, features_to_numpy
from tickwright.models.nodes import TreeParams, Tree, bin_features, sum_leaf_values
from tickwright.models.scaling import Scaler
from tickwright.session import checkpoint
from tickwright.sources.formats import read_files, write_files
from tickwright.sources.local import records_to_df

_MAX_DEPTH = 30
_BLOCK_ROWS = 100_000
_MIN_PARTITION_ROWS = 50_000
_MAX_PARTITION_ROWS = 4_000_000
# Boosting runs hundreds of cheap passes. With fewer rows per task, startup overhead dominates.
_MIN_BOOSTING_ROWS = 350_000
# Dropping these low bits leaves a float32 with its sign, exponent and 64 levels per power of two.
_DROPPED_BITS = 17

_ENSEMBLE_SCHEMA = """edges array<array<double>>, bounds array<double>, trees array<struct<
    depth: array<bigint>, feature: array<bigint>, threshold: array<bigint>, left: array<bigint>,
    weight: array<double>, value: array<double>, gain: array<double>>>"""


@dataclass(frozen=True, eq=False)
class TreeModel:
    """Tree ensemble on binned, standardised features. Predicts the sum, clipped to ``bounds``."""

    scaler: Scaler
    edges: Sequence[np.ndarray]
    trees: Sequence[Tree]
    bounds: tuple[float, float] = (-math.inf, math.inf)

    def predict(self, matrix: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to the design matrix."""
        centers = self.scaler.centers
        scales = self.scaler.spreads
        edges = self.edges
        trees = self.trees
        bounds = self.bounds

        def predict_batch(features: pa.Array) -> pa.Array:
            bins = bin_features((features_to_numpy(features) - centers) / scales, edges)
            return pa.array(sum_leaf_values(trees, bins).clip(*bounds))

        return matrix.withColumn(
            "prediction", F.arrow_udf(predict_batch, "double")("features")
        )

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total reduction in squared error."""
        gains = sum(
            np.bincount(tree.feature, tree.gain, len(self.edges)) for tree in self.trees
        )
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, path: str) -> None:
        """Write the model, excluding the scaler, to a new Parquet directory."""
        trees = [tree._asdict() for tree in self.trees]
        record = dict(edges=self.edges, bounds=self.bounds, trees=trees)
        write_files(
            records_to_df(SparkSession.active(), [record], _ENSEMBLE_SCHEMA),
            path,
            "parquet",
        )

    @classmethod
    def load(cls, scaler: Scaler, path: str) -> TreeModel:
        """Load a model written by ``save``."""
        (record,) = read_files(
            SparkSession.active(), [path], "parquet", _ENSEMBLE_SCHEMA
        ).collect()
        trees = [Tree(*map(np.array, tree)) for tree in record.trees]
        return cls(
            scaler, list(map(np.array, record.edges)), trees, tuple(record.bounds)
        )


@dataclass(frozen=True, eq=False)
class BinnedDataset:
    """Training data that is binned once and reused across ensembles."""

    scaler: Scaler
    edges: Sequence[np.ndarray]
    blocks: RDD
    n_rows: int
    label_range: tuple[float, float]

    @classmethod
    def of(
        cls,
        matrix: DataFrame,
        id_columns: Sequence[str],
        scaler: Scaler,
        moments: Moments,
        n_bins: int,
    ) -> BinnedDataset:
        """Bin training rows that are uniquely identified by ``id_columns``.

        Bin edges use exact counts and sampling uses a hash of each row's ID, so neither depends on
        partitioning. Rows are binned map-side, so bins are shuffled instead of raw features.
        """
        edges = _compute_bin_edges(matrix, moments, n_bins)
        n_cores = matrix.sparkSession.sparkContext.defaultParallelism
        n_task_waves = math.ceil(moments.n / (n_cores * _MAX_PARTITION_ROWS))
        n_partitions = min(
            math.ceil(moments.n / _MIN_PARTITION_ROWS), n_task_waves * n_cores
        )
        train_df = matrix.select(
            "features", "label", F.xxhash64(*id_columns).alias("hash")
        )
        label_range = float(moments.low[-1]), float(moments.high[-1])
        blocks = _build_cached_blocks(train_df, scaler, edges, n_partitions)
        return cls(scaler, edges, blocks, moments.n, label_range)

    def fit(self, settings: Mapping[str, Any]) -> TreeModel:
        """Fit boosted trees if ``settings`` has a learning rate, otherwise a random forest."""
        if booster := build_booster(settings):
            trees = grow_boosted(self._boosting_blocks(), self._shape, booster)
            return TreeModel(self.scaler, self.edges, trees)
        trees = grow_forest(
            self.blocks, self._shape, _build_tree_params(settings), settings["n_trees"]
        )
        # A mean of labels can only fall outside the label range through rounding error.
        return TreeModel(self.scaler, self.edges, trees, self.label_range)

    def fit_together(self, boosters: Sequence[Booster]) -> list[TreeModel]:
        """Fit several boosters in shared passes over the data, with the same results as ``fit``."""
        ensembles = grow_together(self._boosting_blocks(), self._shape, boosters)
        return [TreeModel(self.scaler, self.edges, trees) for trees in ensembles]

    @property
    def _shape(self) -> tuple[int, int]:
        return len(self.edges), max(map(len, self.edges)) + 1

    def _boosting_blocks(self) -> RDD:
        return self.blocks.coalesce(math.ceil(self.n_rows / _MIN_BOOSTING_ROWS))


def build_booster(settings: Mapping[str, Any]) -> Booster | None:
    """Build a booster from ``settings``, or return None if there is no learning rate."""
    if "learning_rate" not in settings:
        return None
    return Booster(
        _build_tree_params(settings), settings["n_trees"], settings["learning_rate"]
    )


def _build_tree_params(settings: Mapping[str, Any]) -> TreeParams:
    for name in ("row_share", "feature_share", "learning_rate"):
        if not 0 < settings.get(name, 1) <= 1:
            raise ValueError(f"{name} must be above 0 and at most 1")
    if min(settings["n_trees"], settings["min_leaf_rows"]) < 1:
        raise ValueError("n_trees and min_leaf_rows must be positive")
    if not 0 <= settings["max_depth"] <= _MAX_DEPTH:
        raise ValueError(f"max_depth must lie between 0 and {_MAX_DEPTH}")
    params = {
        name: value for name, value in settings.items() if name in TreeParams._fields
    }
    return TreeParams(**params, bootstrap="learning_rate" not in settings)


def _compute_bin_edges(
    matrix: DataFrame, moments: Moments, n_bins: int
) -> list[np.ndarray]:
    """Compute standardised bin edges per feature: half quantile-based and half equal-width.

    Pooled prices span many orders of magnitude, so with quantiles alone the few highest-priced
    series, which dominate the squared error, would all fall in the top bin.
    """
    if n_bins < 4:
        raise ValueError("n_bins must be at least 4")
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    low, high = moments.low[:-1], moments.high[:-1]
    quantiles = _approx_quantiles(matrix, np.clip(0, low, high), fractions)
    edges = np.vstack([quantiles, low + np.outer(fractions, high - low)])
    return [
        np.unique(column) for column in ((edges - moments.centers) / moments.spreads).T
    ]


def _approx_quantiles(
    matrix: DataFrame, origins: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Approximate each feature's quantiles to within 1/64 of their offset from its origin.

    Offsets of all rows are quantised into fixed buckets, whose counts merge exactly in any order.
    """
    n_buckets = 2 ** (32 - _DROPPED_BITS)

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(origins) * n_buckets, np.int64)
        for batch in batches:
            offsets = (features_to_numpy(batch["features"]) - origins).astype(
                np.float32
            )
            cells = (offsets.view(np.uint32) >> _DROPPED_BITS) + np.arange(
                len(origins)
            ) * n_buckets
            np.add.at(counts, cells.ravel(), 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(dict(cell=nonzero_cells, n=counts[nonzero_cells]))

    partial_counts = matrix.select("features").mapInArrow(
        build_histogram, "cell bigint, n bigint"
    )
    histogram = partial_counts.groupBy("cell").agg(*named(n="sum(n)")).toArrow()
    feature_ids, buckets = np.divmod(histogram["cell"].to_numpy(), n_buckets)
    offsets = (
        (buckets.astype(np.uint32) << _DROPPED_BITS).view(np.float32).astype(float)
    )
    counts = histogram["n"].to_numpy()
    quantiles = [
        np.quantile(offsets[mask], probs, method="inverted_cdf", weights=counts[mask])
        for mask in (feature_ids == i for i in range(len(origins)))
    ]
    return origins + np.transpose(quantiles)


def _build_cached_blocks(
    df: DataFrame, scaler: Scaler, edges: Sequence[np.ndarray], n_partitions: int
) -> RDD:
    """Bin rows into an evenly partitioned RDD of blocks, cached for as long as it is referenced."""
    centers, scales = scaler.centers, scaler.spreads
    meta_dtype = np.dtype([("label", float), ("hash", np.uint32)])

    def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = bin_features(
                (features_to_numpy(batch["features"]) - centers) / scales, edges
            )
            meta = np.empty(batch.num_rows, meta_dtype)
            meta["label"], meta["hash"] = (
                batch["label"].to_numpy(),
                batch["hash"].to_numpy(),
            )
            packed = dict(
                kind=[bins.dtype.str], bins=[bins.tobytes()], rest=[meta.tobytes()]
            )
            yield pa.record_batch(packed)

    def unpack_block(chunks: list[Row]) -> Block:
        bins = [
            np.frombuffer(chunk.bins, chunk.kind).reshape(len(edges), -1)
            for chunk in chunks
        ]
        meta = np.frombuffer(b"".join(chunk.rest for chunk in chunks), meta_dtype)
        return np.hstack(bins), meta["label"].copy(), meta["hash"].copy()

    def merge_into_blocks(partition: Iterator[Row]) -> Iterator[Block]:
        chunks, n_rows = [], 0
        for chunk in partition:
            chunks.append(chunk)
            n_rows += len(chunk.rest) // meta_dtype.itemsize
            if n_rows >= _BLOCK_ROWS:
                yield unpack_block(chunks)
                chunks, n_rows = [], 0
        if chunks:
            yield unpack_block(chunks)

    packed_df = df.mapInArrow(bin_and_pack, "kind string, bins binary, rest binary")
    blocks = checkpoint(packed_df.repartition(n_partitions)).rdd.mapPartitions(
        merge_into_blocks
    )
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
