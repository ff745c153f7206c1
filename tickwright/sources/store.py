"""Output tables stored as directories of numbered, immutable commits.

Each write goes to a new directory ``<table>/<number>-<label>`` and becomes visible once Spark
adds the ``_SUCCESS`` marker. Nothing is overwritten or deleted, so an interrupted write leaves
the table unchanged, and retries with the same label are idempotent. Each table supports only one
writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwright.errors import NoDataError
from tickwright.functions.sql import listed, quoted, with_columns
from tickwright.functions.times import DAY, slot_of
from tickwright.sources.formats import read_files, write_files
from tickwright.sources.local import records_to_df

_COMMIT_DIR_PATTERN = re.compile(r"(\d+)-([\w.-]+)")


class Commit(NamedTuple):
    """Metadata for a single write to a table."""

    number: int
    label: str
    path: str
    finished: bool


def make_timestamped_label(prefix: str) -> str:
    """Build a commit label from ``prefix`` and the current UTC timestamp."""
    return f"{prefix}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Supports any Hadoop-compatible file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so non-Spark readers resolve the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _list_dir(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class _BaseTable:
    """Base class for tables. ``schema`` is required to read text formats or an empty table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self._as_writer: list[Commit] | None = None

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return [commit for commit in self._attempts() if commit.finished]

    def has(self, label: str) -> bool:
        """Return whether a completed commit with this label exists."""
        return any(commit.label == label for commit in self.commits())

    def _attempts(self) -> list[Commit]:
        # A single writer can cache its commits, so a long-running stream avoids repeated listings.
        if (cached_attempts := self._as_writer) is not None:
            return cached_attempts
        attempts = []
        for entry in _list_dir(self.spark, self.path):
            if match := _COMMIT_DIR_PATTERN.fullmatch(entry):
                path = f"{self.path}/{entry}"
                finished = path_exists(self.spark, f"{path}/_SUCCESS")
                attempts.append(Commit(int(match[1]), match[2], path, finished))
        return sorted(attempts)

    def _commit(
        self,
        label: str | None,
        build_df: Callable[[int], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> Commit:
        """Write ``build_df(number)`` as the next commit, unless ``label`` is already committed."""
        attempts = self._attempts()
        for commit in attempts:
            if commit.finished and commit.label == label:
                return commit
        number = attempts[-1].number + 1 if attempts else 1
        label = label or make_timestamped_label("written")
        dir_name = f"{number:06d}-{label}"
        if not _COMMIT_DIR_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"label {label!r} may only hold letters, digits, '_', '.' and '-'"
            )
        commit = Commit(number, label, f"{self.path}/{dir_name}", finished=True)
        self._as_writer = None
        write_files(build_df(number), commit.path, self.file_format, partition_by)
        self._as_writer = [*attempts, commit]
        return commit

    def _write(self, df: DataFrame, label: str | None) -> DataFrame:
        return self._read([self._commit(label, lambda _: df)], df.schema)

    def _read(self, commits: Sequence[Commit], schema: StructType | None) -> DataFrame:
        if commits:
            return read_files(
                self.spark, [c.path for c in commits], self.file_format, schema
            )
        if schema is None:
            raise NoDataError(f"nothing has been written to {self.path}")
        return records_to_df(self.spark, [], schema)


class SnapshotTable(_BaseTable):
    """A versioned table of full snapshots. Earlier snapshots remain readable."""

    def write(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write a new snapshot and return it, read back from storage."""
        return self._write(df, label)

    def newest(self) -> Commit:
        """Return the latest completed commit, or raise ``NoDataError`` if there is none."""
        commits = self.commits()
        if not commits:
            raise NoDataError(f"there is no snapshot in {self.path}")
        return commits[-1]

    def read(self, label: str | None = None) -> DataFrame:
        """Read the snapshot with this label, defaulting to the latest."""
        label = label or self.newest().label
        matches = [commit for commit in self.commits() if commit.label == label]
        if not matches:
            raise NoDataError(f"there is no snapshot {label!r} in {self.path}")
        return self._read(matches, self.schema)


class AppendTable(_BaseTable):
    """An append-only table."""

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows and return them, read back from storage."""
        self.schema = self.schema or df.schema
        return self._write(df, label)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append rows whose key is not already in the table, and return the full table."""
        self.schema = self.schema or df.schema
        if self.commits():
            existing_keys = self.read().select(*keys).distinct()
            df = df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
        self.append(df)
        return self.read()

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(self.commits(), self.schema)


class KeyedTable(_BaseTable):
    """A merge-on-read table. Commits store only changes; reads return the latest row per key.

    Upsert cost therefore scales with the changes, not the table size. After ``compact_after``
    commits the table is compacted, and reads start from the compacted commit. If ``time_column``
    is set (its value must be determined by the key), compaction partitions by UTC day and
    rewrites only changed partitions, so its cost does not grow with the table's history.
    If ``precedence`` is set, the row ranking highest on those columns wins, regardless of
    commit order.
    """

    _COMPACTED = "compacted"
    _DAY = "utc_day"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        precedence: Sequence[str] = (),
        time_column: str | None = None,
        compact_after: int = 64,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.time_column = time_column
        self.compact_after = compact_after
        self._days_of: dict[Commit, list[str]] = {}

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the written rows.

        Keys in ``replacing`` that are missing from ``df`` are deleted in the same commit.
        """
        self.schema = self.schema or df.schema
        if len(self._live_commits()) > self.compact_after:
            self.compact()
        return self._commit_changes(df, label, replacing)

    def compact(self) -> None:
        """Merge the commits since the last compaction into one commit that supersedes them."""
        label = make_timestamped_label(self._COMPACTED)
        if self.time_column is None:
            self._commit_changes(self.read(), label, None)
            return
        day_expr = f"coalesce({slot_of(quoted(self.time_column), DAY)}, 0)"
        days, recent_commits = self._live_parts()
        changed_days = (
            self._read(recent_commits, self._change_schema())
            .selectExpr(day_expr)
            .distinct()
            .collect()
        )
        partitions = {f"{self._DAY}={day}" for (day,) in changed_days}
        # Keep tombstones so that a fully deleted day still supersedes its previous partition.
        df = self._merged(
            [days[name] for name in partitions & days.keys()], recent_commits
        )
        df = with_columns(df, **{self._DAY: day_expr}).hint("rebalance", self._DAY)
        self._commit(label, lambda _: df, [self._DAY])

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally applying ``key_filter`` before merging commits."""
        days, recent_commits = self._live_parts()
        return self._present(
            self._merged(list(days.values()), recent_commits, key_filter)
        )

    def _live_parts(self) -> tuple[dict[str, Commit], list[Commit]]:
        """Return the latest compacted partition per day and the active unpartitioned commits."""
        days = {}
        for commit in self.commits() if self.time_column else []:
            if commit.label.startswith(self._COMPACTED) and commit not in self._days_of:
                entries = _list_dir(self.spark, commit.path)
                self._days_of[commit] = [
                    name for name in entries if name.startswith(self._DAY)
                ]
            for name in self._days_of.get(commit, []):
                days[name] = commit._replace(path=f"{commit.path}/{name}")
        return days, [
            commit for commit in self._live_commits() if not self._days_of.get(commit)
        ]

    def _merged(
        self,
        days: list[Commit],
        recent_commits: list[Commit],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        changes = self._read(days + recent_commits, self._change_schema())
        changes = key_filter(changes) if key_filter else changes
        if bool(days) + len(recent_commits) > 1:
            # Each key has at most two rows per commit, so window partitions stay small.
            order_by = ", ".join(
                f"{quoted(name)} DESC" for name in (*self.precedence, "_commit")
            )
            window_spec = (
                f"PARTITION BY {listed(self.keys)} ORDER BY {order_by}, _removed"
            )
            ranked = with_columns(changes, _age=f"row_number() OVER ({window_spec})")
            changes = ranked.where("_age = 1").drop("_age")
        return changes

    def _commit_changes(
        self, df: DataFrame, label: str | None, replacing: DataFrame | None
    ) -> DataFrame:
        changes = with_columns(df, _removed="false")
        if replacing is not None:
            tombstones = with_columns(replacing.select(*self.keys), _removed="true")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        commit = self._commit(
            label, lambda number: with_columns(changes, _commit=str(number))
        )
        return self._present(self._read([commit], self._change_schema()))

    def _live_commits(self) -> list[Commit]:
        commits = self.commits()
        compaction_indices = [
            i
            for i, commit in enumerate(commits)
            if commit.label.startswith(self._COMPACTED)
        ]
        return commits[compaction_indices[-1] :] if compaction_indices else commits

    def _change_schema(self) -> StructType | None:
        if self.schema is None:
            return None
        return (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("_commit", "integer")
        )

    @staticmethod
    def _present(changes: DataFrame) -> DataFrame:
        return changes.where("NOT _removed").drop("_removed", "_commit")
