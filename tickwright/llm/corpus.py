"""Shared helpers for text operators: document IDs, checkpointing and Arrow batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright.llm.arrays import change_mask
from tickwright.session import checkpoint, resolve_output_dir
from tickwright.sources.store import get_size_bytes
from tickwright.sources.tables import read_with_inferred_schema, spread

Columns = Mapping[str, Any]

# Small enough that arrays with one element per byte of text fit in the CPU cache.
SLICE_BYTES = 1 << 18

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_TASK_BYTES = 4 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# DataFrames returned by ``ensure_unique_ids``, tracked so nested operators validate each only once.
_UNIQUE_ID_FRAMES: WeakSet[DataFrame] = WeakSet()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned for text processing."""
    return repartition_texts(read_with_inferred_schema(spark, data_dir, "documents"))


def repartition_texts(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Partition long texts across all cores and set a small Arrow batch size if none is set."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    return spread(df, key)


def ensure_unique_ids(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with a unique, non-null ``doc_id`` per row, preserving all columns.

    Null IDs are replaced with a negative hash of the text. Rows that share an ID are treated as
    versions of one document and deduplicated, keeping the lexicographically greatest text. The
    check for null or duplicate IDs scans only the ID column.
    """
    if docs in _UNIQUE_ID_FRAMES:
        return docs
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    if (
        not docs.groupBy("doc_id")
        .count()
        .where("doc_id IS NULL OR count > 1")
        .isEmpty()
    ):
        fallback_id = F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63)))
        docs = (
            docs.withColumn("doc_id", F.coalesce("doc_id", fallback_id))
            .groupBy("doc_id")
            .agg(F.max_by(F.struct("*"), F.struct("text")).alias("version"))
            .select("version.*")
        )
    _UNIQUE_ID_FRAMES.add(docs)
    return docs


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files.

    The result is coalesced based on its size on disk, regardless of how many tasks wrote it.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # Spark reads the setting when a DataFrame is created, hence the select("*").
        checkpointed = checkpoint(df.select("*"))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    size = get_size_bytes(
        spark, checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed.coalesce(
        max(spark.sparkContext.defaultParallelism, size // _TASK_BYTES)
    )


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory, at most one file per core, and read it back.

    Use this in iterative algorithms: a checkpoint inherits its plan's size estimate, which is
    squared by every self-join.
    """
    spark = df.sparkSession
    output_dir = resolve_output_dir(spark, None)
    df.coalesce(spark.sparkContext.defaultParallelism).write.parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def broadcast_row_estimate(*columns: str) -> Column:
    """Return an aggregate that bounds the broadcast size of ``columns``, in 128-byte rows."""
    max_row_bytes = F.max(F.octet_length(F.concat_ws("", *columns)))
    return F.count("*") * F.coalesce(F.ceil(max_row_bytes / 128), F.lit(1))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty Arrow batches.

    ``func`` yields mappings from column name to any array type, which are cast to ``schema``.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``slice_bytes`` of ``text``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield func(batch[row_slice])

    return map_batches(df, map_partition, schema)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of about ``slice_bytes`` each, without splitting any individual text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows so that no ``key`` group is split. Rows with equal keys must be contiguous."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.flatnonzero(change_mask(keys))[-1])
        if last_group_start or buffered and buffered[-1][key][0].as_py() != keys[0]:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_tuples(batch: pa.RecordBatch, names: str) -> Iterator[tuple]:
    """Iterate over row tuples of the space-separated columns in ``names``. Nulls are not allowed."""
    return zip(
        *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in names.split())
    )


def tuples_to_columns(names: str, records: list[tuple]) -> Columns:
    """Transpose row tuples into columns, keyed by the space-separated ``names``."""
    return {
        name: [record[i] for record in records] for i, name in enumerate(names.split())
    }


def _to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
