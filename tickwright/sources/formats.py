"""File readers and writers, with options that let text formats round-trip losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SNAPSHOT_FORMATS = ("parquet", "csv")

_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS,
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}

# Nulls are written as empty fields and empty strings as "". The CSV reader only distinguishes
# them when nullValue is set to a different sentinel.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": "\0null\0",
        "mode": "FAILFAST",
    },
    "json": _TIMESTAMP_OPTIONS,
}


def validate_format(file_format: str, allowed: Sequence[str] = SNAPSHOT_FORMATS) -> str:
    """Return ``file_format``, or raise ``ValueError`` if it is not in ``allowed``."""
    if file_format not in allowed:
        raise ValueError(
            f"unsupported file format {file_format!r}; use {' or '.join(allowed)}"
        )
    return file_format


def write_files(
    rows: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` to ``path`` with a ``_SUCCESS`` marker. The path must not already exist."""
    options = _WRITE_OPTIONS[validate_format(file_format, list(_WRITE_OPTIONS))]
    if file_format == "parquet":
        # Double columns have high cardinality, so Parquet would build a dictionary and discard it.
        double_columns = (name for name, dtype in rows.dtypes if dtype == "double")
        options = {
            f"parquet.enable.dictionary#{name}": "false" for name in double_columns
        }
        # Snappy, Spark's default, only compresses repeated bytes and barely shrinks these columns.
        options["compression"] = rows.sparkSession.conf.get(_CODEC_SETTING, "zstd")
    writer = rows.write.format(file_format).options(
        **options, **_SUCCESS_MARKER_OPTIONS
    )
    writer.partitionBy(*partition_by).mode("errorifexists").save(path)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | str | None,
) -> DataFrame:
    """Read directories written by ``write_files``. A schema is required except for Parquet."""
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    if schema is not None:
        reader = reader.schema(schema)
    elif file_format != "parquet":
        raise ValueError(f"reading {file_format} needs a declared schema")
    return reader.load(list(paths))
