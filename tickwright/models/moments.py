"""Single-pass aggregation of the means and co-moments of a design matrix.

These are sufficient statistics for a scaler or a linear model. Their size depends only on the
number of features, and partial aggregates merge exactly. One pass therefore covers every linear
family, every validation fold, or one model per series. Map-side aggregation avoids shuffling the
rows of a skewed series.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# A task flushes its partial aggregates once it has buffered this many groups.
_MAX_BUFFERED_GROUPS = 256
# A group's partial aggregates are reduced to at most this many before the final merge.
_MERGE_FAN_IN = 256


class Moments(NamedTuple):
    """Summary statistics for a matrix whose last column is the label."""

    n: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    comoment: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        """Compute the moments of a non-empty batch of rows."""
        # Shift by the first row to preserve precision for small changes in a large price.
        shifted = rows - rows[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(
            len(rows), rows[0] + offset, rows.min(0), rows.max(0), shifted.T @ shifted
        )

    def merge(self, other: Moments) -> Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.comoment
            + other.comoment
            + np.outer(delta, delta) * (self.n * other.n / n),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant features."""
        return (self.low < self.high)[:-1] & (np.diag(self.comoment)[:-1] > 0)

    @property
    def centers(self) -> np.ndarray:
        """Mean of each feature."""
        return self.mean[:-1]

    @property
    def spreads(self) -> np.ndarray:
        """Population standard deviation of each feature, or 1 for a constant feature."""
        return np.where(self.varies, np.sqrt(np.diag(self.comoment)[:-1] / self.n), 1.0)

    def rmse_of_feature(self, i: int) -> float:
        """Return the RMSE of using the raw value of feature ``i`` as the prediction."""
        variance = (
            self.comoment[i, i] - 2 * self.comoment[i, -1] + self.comoment[-1, -1]
        ) / self.n
        return float(np.sqrt(max(variance, 0) + (self.mean[i] - self.mean[-1]) ** 2))

    def to_bytes(self) -> bytes:
        """Serialise the moments for storage in a binary column."""
        header = [self.n, len(self.mean)]
        return np.concatenate([header, *self[1:4], self.comoment.ravel()]).tobytes()

    @classmethod
    def from_cells(cls, blobs: Iterable[bytes]) -> Moments:
        """Deserialise and merge moments written by ``to_bytes``."""

        def deserialise(blob: bytes) -> Moments:
            values = np.frombuffer(blob)
            stats = values[2:].reshape(-1, int(values[1]))
            return cls(int(values[0]), stats[0], stats[1], stats[2], stats[3:])

        return reduce(cls.merge, map(deserialise, blobs))


def compute_partial_moments(features_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``features`` and ``label`` into a bounded number of partial ``moments`` per key.

    Rows are aggregated within each partition; only the partial aggregates are shuffled.
    """
    keys = list(keys)
    schema = StructType([features_df.schema[name] for name in keys]).add(
        "moments", "binary"
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, Moments] = {}
        for batch in batches:
            arrow_schema = pa.schema(
                [*batch.select(keys).schema, ("moments", pa.binary())]
            )
            for key, rows in _group_rows_by_key(batch, keys):
                moments = Moments.of(rows)
                groups[key] = groups[key].merge(moments) if key in groups else moments
            if len(groups) >= _MAX_BUFFERED_GROUPS:
                yield _flush_groups(groups, arrow_schema)
        if groups:
            yield _flush_groups(groups, arrow_schema)

    def merge_partials(group: pa.Table) -> pa.Table:
        merged = Moments.from_cells(group["moments"].to_pylist()).to_bytes()
        return (
            group.select(keys).slice(0, 1).append_column("moments", pa.array([merged]))
        )

    partials_df = features_df.select(*keys, "features", "label").mapInArrow(
        aggregate_partition, schema
    )
    if features_df.rdd.getNumPartitions() <= _MERGE_FAN_IN:
        return partials_df
    salted_df = partials_df.selectExpr(
        "*", f"pmod(xxhash64(moments), {_MERGE_FAN_IN}) AS salt"
    )
    return salted_df.groupBy(*keys, "salt").applyInArrow(merge_partials, schema)


def collect_moments_by_group(
    features_df: DataFrame, group_column: str
) -> dict[object, Moments]:
    """Collect the moments per value of a low-cardinality column, such as a split or segment."""
    partials_by_key: dict[object, list[bytes]] = {}
    for key, blob in compute_partial_moments(features_df, [group_column]).collect():
        partials_by_key.setdefault(key, []).append(blob)
    return {key: Moments.from_cells(blobs) for key, blobs in partials_by_key.items()}


def features_to_numpy(features: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a NumPy matrix."""
    return features.flatten().to_numpy().reshape(len(features), -1)


def _group_rows_by_key(
    batch: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    values = np.column_stack(
        [features_to_numpy(batch["features"]), batch["label"].to_numpy()]
    )
    indexed = pa.table(batch.select(keys)).append_column(
        "row", pa.array(np.arange(len(values)))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
    for key, row_idx in zip(groups.select(keys).to_pylist(), groups["row_list"]):
        yield tuple(key.values()), values[row_idx.values.to_numpy()]


def _flush_groups(
    groups: dict[tuple, Moments], arrow_schema: pa.Schema
) -> pa.RecordBatch:
    columns = [*zip(*groups), [moments.to_bytes() for moments in groups.values()]]
    groups.clear()
    return pa.record_batch([list(column) for column in columns], schema=arrow_schema)
