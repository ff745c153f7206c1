"""Tests that table writes are atomic, safe to retry and never delete existing files."""

from types import SimpleNamespace

import pytest

from tests.support import at, column, records
from tickwright.errors import NoDataError, TickwrightError
from tickwright.session import resolve_output_dir, get_shared_dir
from tickwright.sources.local import records_to_df
from tickwright.sources.store import AppendTable, KeyedTable, SnapshotTable

SCHEMA = "k string, v int"


@pytest.fixture
def rows(spark):
    return lambda **values: records_to_df(
        spark, [dict(k=k, v=v) for k, v in values.items()], SCHEMA
    )


def content(df):
    return {row["k"]: row["v"] for row in records(df)}


def test_earlier_snapshots_stay_readable(spark, tmp_path, rows):
    snapshots = SnapshotTable(spark, tmp_path)
    snapshots.write(rows(a=1), "monday")
    snapshots.write(rows(a=2), "friday")
    assert content(snapshots.read()) == {"a": 2}
    assert content(snapshots.read("monday")) == {"a": 1}
    with pytest.raises(NoDataError):
        snapshots.read("sunday")


def test_read_without_snapshots_raises(spark, tmp_path):
    with pytest.raises(NoDataError):
        SnapshotTable(spark, tmp_path / "nothing").read()


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, ["k"])
    table.upsert(rows(a=1))
    failing_df = spark.range(1).selectExpr(
        "'a' AS k", "int(raise_error(string(id))) AS v"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.upsert(failing_df, "second")
    assert content(table.read()) == {"a": 1}
    table.upsert(rows(a=2), "second")
    assert content(KeyedTable(spark, tmp_path, ["k"]).read()) == {"a": 2}


def test_append_is_idempotent_per_label(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path)
    table.append(rows(a=1), "batch-0")
    assert content(table.append(rows(b=2), "batch-0")) == {"a": 1}
    assert content(table.read()) == {"a": 1}


def test_label_with_path_traversal_is_rejected(spark, tmp_path, rows):
    with pytest.raises(ValueError):
        AppendTable(spark, tmp_path).append(rows(a=1), "../elsewhere")


def test_only_new_keys_are_appended(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path)
    table.append_new(rows(a=1), ["k"])
    assert column(table.append_new(rows(a=5, b=2), ["k"]), "v", "k") == [1, 2]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, ["k"], SCHEMA, compact_after=2)
    assert content(table.read()) == {}
    table.upsert(rows(a=1, b=1, c=1))
    table.upsert(rows(a=2), replacing=rows(a=0, b=0))
    table.upsert(rows(d=3))
    table.upsert(rows(c=4))
    assert [commit.label.startswith("compacted") for commit in table.commits()].count(
        True
    ) == 1
    assert content(table.read()) == {"a": 2, "c": 4, "d": 3}


def test_compaction_rewrites_only_changed_day_partitions(spark, tmp_path):
    def make_daily_df(value, *days):
        input_rows = [dict(k=f"day {day}", ts=at(days=day), v=value) for day in days]
        return records_to_df(spark, input_rows, "k string, ts timestamp, v int")

    def open_table():
        return KeyedTable(spark, tmp_path, ["k", "ts"], time_column="ts")

    table = open_table()
    table.upsert(make_daily_df(1, 0, 1, 2))
    table.compact()
    table.upsert(make_daily_df(2, 2, 3), replacing=make_daily_df(0, 1))
    table.compact()
    first_partitions, second_partitions = (
        sorted(commit_dir.glob("utc_day=*"))
        for commit_dir in sorted(tmp_path.glob("*compacted*"))
    )
    assert [p.name for p in second_partitions[:2]] == [
        p.name for p in first_partitions[1:]
    ] and len(second_partitions) == 3
    assert content(open_table().read()) == {"day 0": 1, "day 2": 2, "day 3": 2}
    table.upsert(make_daily_df(3, 0))
    assert content(open_table().read()) == {"day 0": 3, "day 2": 2, "day 3": 2}


def test_precedence_overrides_arrival_order(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, ["k"], precedence=["v"])
    table.upsert(rows(a=5, b=1))
    table.upsert(rows(a=3, b=2))
    assert content(table.read()) == {"a": 5, "b": 2}


def test_default_output_dir_is_under_shared_dir(spark):
    assert resolve_output_dir(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(TickwrightError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
