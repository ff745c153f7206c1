"""Skew-tolerant lookup joins for data where a single key may account for a third of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.sql import listed, quoted, with_columns
from tickwright.session import checkpoint

MAX_BROADCAST_ROWS = 200_000

_BLOCKS_PER_TASK = 4


def estimate_num_partitions(spark: SparkSession, n_rows: int, block_rows: int) -> int:
    """Return a partition count that uses all cores and gives each task only a few row blocks."""
    min_partitions = math.ceil(n_rows / (_BLOCKS_PER_TASK * block_rows))
    return max(min_partitions, spark.sparkContext.defaultParallelism)


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame with at most ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count unless ``n_rows`` provides an upper bound. Adaptive query execution (AQE)
    would also switch to a broadcast join, but only after shuffling the other side.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def look_up(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, without sending a hot key to a single task.

    If ``per_key`` is too large to broadcast, AQE splits the skewed partitions of ``rows``. It
    skips this optimization when the join shares its partitioning with an upstream or downstream
    aggregation. A null-safe join partitions by derived expressions, so it only shares partitioning
    with another lookup on the same keys. In that case, join the lookup tables to each other first.
    """
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = rows.join(
        per_key.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())


def look_up_in_blocks(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    position: str,
    block_rows: int,
) -> DataFrame:
    """Run a salted ``look_up`` for wide rows, bounding the rows per task. Scans ``rows`` twice.

    Each key is salted with a block number derived from the row number in ``position``, and its
    lookup row is replicated to every block, so the join does not rely on AQE skew detection.
    """
    salted_key = (
        f"struct({listed(keys)}, {quoted(position)} DIV {block_rows} AS _block_no)"
    )
    salted_df = with_columns(rows, _block=salted_key)
    block_counts = checkpoint(salted_df.groupBy(*keys, "_block").count())
    n_rows = block_counts.selectExpr("sum(count)").first()[0] or 0
    n_partitions = estimate_num_partitions(rows.sparkSession, n_rows, block_rows)
    replicated_df = (
        look_up(block_counts, per_key, keys)
        .drop(*keys, "count")
        .repartition(n_partitions, "_block")
    )
    joined_df = salted_df.repartition(n_partitions, "_block").join(
        replicated_df.hint("shuffle_hash"), "_block"
    )
    return joined_df.drop("_block")
