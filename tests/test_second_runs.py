"""Tests that jobs rerun in the same directory process all input added since the last run."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_table,
    at,
    column,
    write_input_file,
    random_walk,
    run_reference_sql,
)
from tickwright.operators import runs
from tickwright.operators.features import pack_engineered_features
from tickwright.operators.registry import replay_events
from tickwright.plans.features import ROW_KEY, feature_refresh
from tickwright.plans.ingest import bar_history_upsert
from tickwright.plans.registry import auto_promote, register_best_model
from tickwright.plans.tracking import run_records_merge
from tickwright.sources.store import AppendTable, KeyedTable
from tickwright.sources.tables import read_table


def run_incrementally(job, spark, source_dir, work_dir, table_names):
    """Write the input in three batches, checking the job against SQL after the first and last."""
    for batch_index in range(3):
        for name in table_names:
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            data_dir = write_input_file(
                work_dir, name, table.take(list(range(batch_index, len(table), 3)))
            )
        if batch_index != 1:
            assert_matches_sql(job, spark, data_dir, work_dir / "out")


def test_incremental_bar_history_upsert(spark, odd, tmp_path):
    run_incrementally(
        bar_history_upsert, spark, odd, tmp_path, ["market_bars", "source_responses"]
    )


def test_incremental_run_records_merge(spark, odd, tmp_path):
    run_incrementally(
        run_records_merge, spark, odd, tmp_path, ["training_runs", "run_entries"]
    )
    run_records_merge(spark, str(tmp_path), str(tmp_path / "out"))
    table = KeyedTable(spark, tmp_path / "out" / "run_records", ["run_id"])
    stored_df = runs.merge_entries(
        table.read(), read_table(spark, odd, "run_entries").limit(0)
    )
    expected = run_reference_sql("run_records_merge", odd).drop_columns("merge_action")
    assert_same_table(stored_df.drop("merge_action"), expected)
    assert spark.read.parquet(table.commits()[-1].path).isEmpty()


def test_incremental_feature_refresh(spark, tmp_path):
    bars = random_walk(200)
    for day, (start, end) in enumerate(
        [(0, 50), (60, 120), (50, 60), (120, 160), (160, 200)]
    ):
        batch = [
            bar | {"extraction_time": at(days=10 + day)} for bar in bars[start:end]
        ]
        data_dir = write_input_file(tmp_path, "market_bars", batch)
        if day in (1, 4):
            feature_refresh(spark, data_dir, data_dir)
    stored_df = KeyedTable(spark, tmp_path / "current_features", ROW_KEY).read()
    assert_same_table(
        pack_engineered_features(stored_df),
        run_reference_sql("feature_table", data_dir),
    )
    assert_matches_sql(feature_refresh, spark, data_dir, data_dir)


def write_model_version(data_dir, version_no, rmse, stage=None):
    """Write a training run, its registration event and an optional stage transition."""
    run = dict(
        run_id=f"run {version_no}",
        experiment="m",
        start_time=at(),
        metrics={"test_rmse": rmse},
    )
    write_input_file(data_dir, "training_runs", [run])
    base_event = dict(model_name="m", event_time=at(hours=version_no))
    events = [
        dict(
            base_event,
            event_id=2 * version_no,
            event_kind="register",
            run_id=run["run_id"],
        )
    ]
    transition = dict(
        event_id=2 * version_no + 1,
        event_kind="transition",
        version_no=version_no,
        stage=stage,
    )
    return write_input_file(
        data_dir, "registry_events", events + [base_event | transition] * bool(stage)
    )


@pytest.fixture
def versions(spark, tmp_path):
    event_log = AppendTable(spark, tmp_path / "out" / "registry_events")
    return (
        lambda: replay_events(event_log.read())
        .orderBy("version_no")
        .select("run_id", "stage")
        .collect()
    )


def test_auto_promote_considers_new_versions_on_rerun(spark, tmp_path, versions):
    output_dir = str(tmp_path / "out")
    auto_promote(spark, write_model_version(tmp_path, 1, 100.0), output_dir)
    write_model_version(tmp_path, 2, 10.0)
    assert column(
        auto_promote(spark, write_model_version(tmp_path, 3, 50.0), output_dir),
        "decision",
    ) == ["promote"]
    assert [stage for _, stage in versions()] == ["Archived", "Production", "None"]


def test_registration_preserves_assigned_version_numbers_on_rerun(
    spark, tmp_path, versions
):
    output_dir = str(tmp_path / "out")
    assert column(
        register_best_model(spark, write_model_version(tmp_path, 1, 100.0), output_dir),
        "version_no",
    ) == [2]
    write_model_version(tmp_path, 2, 10.0, "Production")
    changes_df = register_best_model(
        spark, write_model_version(tmp_path, 3, 50.0), output_dir
    )
    assert column(changes_df, "version_no", "new_stage") == [2, 5]
    assert versions() == [
        ("run 1", "None"),
        ("run 1", "Archived"),
        ("run 2", "Production"),
        ("run 3", "None"),
        ("run 2", "Staging"),
    ]
