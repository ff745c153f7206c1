"""Helpers for writing streams to tables with exactly-once semantics.

Each micro-batch write is labelled with its batch ID. When Spark replays a batch after a failure,
writes that were already committed are skipped.

No watermark is set, so late data is never dropped. State therefore grows with the number of
distinct keys, and is stored off-heap in RocksDB unless the session configures another state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.session import apply_defaults
from tickwright.sources.store import AppendTable, KeyedTable

TRIGGER_INTERVAL_SETTING = "spark.tickwright.stream.triggerInterval"

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the changelog for each batch; full snapshots are uploaded in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], object]


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, assuming duplicates have the same ``ts``.

    Unlike batch deduplication, streaming deduplication has no partial aggregation before the
    shuffle, so a heavily duplicated key would overload one task. Duplicates are first dropped
    within each Arrow batch to limit this skew; only the key column is sent to Python.
    """

    @F.pandas_udf("boolean")
    def first_in_batch(keys: pd.Series) -> pd.Series:
        return ~keys.duplicated()

    prefiltered_df = df.where(first_in_batch.asNondeterministic()(key))
    return prefiltered_df.dropDuplicates([key, "ts"])


def run_stream(
    df: DataFrame,
    checkpoint_dir: str,
    batch_handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each micro-batch and its label until all files are processed.

    If the session sets a trigger interval, keep running and poll for new files at that interval.
    """
    apply_defaults(df.sparkSession, STATE_STORE_SETTINGS)
    interval = df.sparkSession.conf.get(TRIGGER_INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: batch_handler(batch_df, f"batch-{batch_id}")
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(df: DataFrame, path: str, on_commit: BatchHandler) -> None:
    """Append a stream to the table at ``path``, passing each written batch to ``on_commit``."""
    table = AppendTable(df.sparkSession, path, df.schema)
    _write_stream_to_table(df, table, table.append, "append", on_commit)


def upsert_stream(
    df: DataFrame, path: str, keys: Sequence[str], time_column: str | None = None
) -> DataFrame:
    """Upsert a streaming aggregate by ``keys`` into the table at ``path`` and return its rows."""
    table = KeyedTable(df.sparkSession, path, keys, df.schema, time_column=time_column)
    upsert_into(table, df)
    return table.read()


def upsert_into(
    table: KeyedTable, df: DataFrame, on_commit: BatchHandler | None = None
) -> None:
    """Upsert a streaming aggregate into ``table``, passing each batch's changes to ``on_commit``."""
    _write_stream_to_table(df, table, table.upsert, "update", on_commit)


def build_min_time_predicate(column: str, df: DataFrame, time_expr: str) -> str:
    """Build a SQL predicate requiring ``column`` to be at least the minimum ``time_expr`` in ``df``.

    The bound is a literal, so predicate pushdown can skip older files and row groups.
    """
    min_micros = df.selectExpr(f"unix_micros(min({time_expr}))").first()[0]
    return (
        "false"
        if min_micros is None
        else f"{column} >= timestamp_micros({min_micros}L)"
    )


def _write_stream_to_table(
    df: DataFrame,
    table: AppendTable | KeyedTable,
    write_batch: Callable[[DataFrame, str], DataFrame],
    output_mode: str,
    on_commit: BatchHandler | None,
) -> None:
    def process_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # The write will be skipped, but state is only committed if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        written_df = write_batch(batch_df, label)
        if on_commit is not None:
            on_commit(written_df, label)

    run_stream(df, f"{table.path}/_checkpoint", process_batch, output_mode)
