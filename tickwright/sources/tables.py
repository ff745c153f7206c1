"""Input table readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.session import apply_performance_settings
from tickwright.sources.schemas import TABLE_SCHEMAS
from tickwright.sources.store import AppendTable, path_exists

FILES_PER_TRIGGER_SETTING = "spark.tickwright.stream.filesPerTrigger"
DEFAULT_FILES_PER_TRIGGER = 10_000

# Input tables that are also written by the training jobs.
_TRACKING_TABLES = ("training_runs", "model_bundles", "registry_events")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Runs, bundles and registry events can also be read from a training job's output directory,
    so that gates, promotion and scoring can consume its results.
    """
    apply_performance_settings(spark)
    if name in _TRACKING_TABLES and not path_exists(
        spark, get_table_path(data_dir, name)
    ):
        tracking_table = AppendTable(spark, f"{data_dir}/{name}", TABLE_SCHEMAS[name])
        if tracking_table.commits():
            return tracking_table.read()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses, repartitioning if needed to parse them on all cores."""
    return spread(read_table(spark, data_dir, "source_responses"), "response_id")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, so missing columns can be detected."""
    apply_performance_settings(spark)
    return spark.read.parquet(get_table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, limiting the number of new files per micro-batch."""
    apply_performance_settings(spark)
    max_files = spark.conf.get(
        FILES_PER_TRIGGER_SETTING, str(DEFAULT_FILES_PER_TRIGGER)
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files
    )
    # The file source rejects a plain path to a single file; a glob works for a file or directory.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if ``df`` has fewer partitions than the default parallelism.

    Use before expensive per-row work. Large inputs have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
