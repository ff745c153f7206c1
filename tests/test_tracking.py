"""Tests for the output and idempotency of experiment tracking and model registry jobs."""

import json

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_table,
    at,
    column,
    write_input_file,
    records,
    run_reference_sql,
)
from tickwright.operators.registry import replay_events
from tickwright.plans import registry, tracking
from tickwright.sources.store import AppendTable, KeyedTable, SnapshotTable
from tickwright.sources.tables import read_table


def stages_by_version(versions):
    rows = versions.to_pylist() if hasattr(versions, "to_pylist") else records(versions)
    return {(row["model_name"], row["version_no"]): row["stage"] for row in rows}


def read_stages(spark, output_dir):
    return stages_by_version(
        replay_events(AppendTable(spark, output_dir / "registry_events").read())
    )


def make_small_registry(data_dir, *extra_events):
    """Register three versions of model ``m`` scoring 1, 2 and 2.01, then add ``extra_events``."""
    scores = {"a": 1.0, "b": 2.0, "c": 2.01}
    runs = [
        dict(run_id=r, experiment="m", start_time=at(), metrics={"s": s})
        for r, s in scores.items()
    ]
    events = [dict(event_kind="register", run_id=run_id) for run_id in scores]
    events += [
        dict(event_kind=kind, version_no=version, stage=stage)
        for kind, version, stage in extra_events
    ]
    events = [
        dict(e, event_id=i, model_name="m", event_time=at())
        for i, e in enumerate(events)
    ]
    write_input_file(data_dir, "training_runs", runs)
    return write_input_file(data_dir, "registry_events", events)


def test_rejected_events_are_reported_with_reason(spark, tmp_path):
    invalid_events = {
        "unknown_kind": ("rename", 1, None),
        "no_version": ("delete", None, None),
        "unregistered_version": ("transition", 4, "Staging"),
        "unknown_stage": ("transition", 1, "staging"),
        "deleted_version": ("transition", 2, "Staging"),
    }
    data_dir = make_small_registry(
        tmp_path, ("delete", 2, None), *invalid_events.values()
    )
    versions_df = registry.model_versions(spark, data_dir, str(tmp_path))
    assert stages_by_version(versions_df) == {("m", 1): "None", ("m", 3): "None"}
    report_df = SnapshotTable(spark, tmp_path / "refused_events").read()
    assert column(report_df, "refusal", "event_id") == list(invalid_events)


def test_register_best_model_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        changes = assert_matches_sql(registry.register_best_model, spark, odd, tmp_path)
    new_stages = stages_by_version(changes.rename_columns({"new_stage": "stage"}))
    assert (
        read_stages(spark, tmp_path)
        == stages_by_version(run_reference_sql("model_versions", odd)) | new_stages
    )
    event_ids = column(
        AppendTable(spark, tmp_path / "registry_events").read(), "event_id"
    )
    assert len(event_ids) == len(set(event_ids))


def test_target_stage_is_configurable(spark, tmp_path):
    data_dir = make_small_registry(
        tmp_path, ("transition", 2, "Production"), ("transition", 3, "Staging")
    )
    registry.register_best_model(
        spark, data_dir, str(tmp_path), stage="Production", metric="s"
    )
    stages = read_stages(spark, tmp_path)
    assert [stages["m", version] for version in (2, 3, 4)] == [
        "Archived",
        "Staging",
        "Production",
    ]
    with pytest.raises(ValueError, match="unknown stage"):
        registry.register_best_model(spark, data_dir, stage="Live")


def test_promotion_replaces_production_versions_and_is_idempotent(spark, odd, tmp_path):
    decisions = records(registry.auto_promote(spark, odd, str(tmp_path)))
    promoted = {
        d["model_name"]: d["best_version"]
        for d in decisions
        if d["decision"] == "promote"
    }
    stages = read_stages(spark, tmp_path)
    in_production = {
        key
        for key, stage in stages.items()
        if stage == "Production" and key[0] in promoted
    }
    assert promoted and in_production == set(promoted.items())
    registry.auto_promote(spark, odd, str(tmp_path))
    assert read_stages(spark, tmp_path) == stages


@pytest.mark.parametrize("least, decision", [(0.01, "keep"), (0.001, "promote")])
def test_metric_direction_and_min_improvement_are_configurable(
    spark, tmp_path, least, decision
):
    data_dir = make_small_registry(tmp_path, ("transition", 2, "Production"))
    (row,) = records(registry.auto_promote(spark, data_dir, None, "s", False, least))
    assert (row["best_version"], row["decision"]) == (3, decision)


def test_versions_can_be_transitioned_deleted_and_compared_by_number(spark, tmp_path):
    data_dir = make_small_registry(tmp_path)
    assert column(
        registry.compare_versions(spark, data_dir, versions=(2, 1)), "difference"
    ) == [-1]
    event_log = registry.sync_registry_log(
        read_table(spark, data_dir, "registry_events"), str(tmp_path)
    )
    registry.transition_versions(
        event_log, spark.sql("SELECT 'm' AS model_name, 1 AS version_no"), "Archived"
    )
    registry.delete_versions(
        event_log, spark.sql("SELECT 'm' AS model_name, 2 AS version_no")
    )
    assert read_stages(spark, tmp_path) == {("m", 1): "Archived", ("m", 3): "None"}


def test_run_records_merge_is_idempotent(spark, odd, tmp_path):
    merged = assert_matches_sql(tracking.run_records_merge, spark, odd, tmp_path)
    rerun_df = tracking.run_records_merge(spark, odd, str(tmp_path))
    assert_same_table(rerun_df, merged)
    stored_runs = records(
        KeyedTable(spark, tmp_path / "run_records", ["run_id"]).read()
    )
    n_entries = sum(
        len(run[name] or ())
        for run in stored_runs
        for name in ("params", "metrics", "run_tags")
    )
    assert n_entries == merged.num_rows
    unknown_entries = records(AppendTable(spark, tmp_path / "unknown_entries").read())
    assert {entry["entry_kind"] for entry in unknown_entries} == {"Metric", "artifact"}
    assert len(unknown_entries) == len({entry["entry_id"] for entry in unknown_entries})


def test_saved_report_lists_recent_and_best_runs(spark, odd, tmp_path):
    tracking.model_comparison_report(spark, odd, str(tmp_path))
    files = tmp_path.glob("comparison_report/*/*.json")
    reports = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    (main_report,) = (report for report in reports if report["experiment"] == "main")
    assert [run["recency"] for run in main_report["newest_runs"]] == list(range(1, 11))
    assert [run["podium"] for run in main_report["best_runs"]] == [1, 2, 3]
    assert "latest_params" in main_report


def test_empty_run_history_returns_empty_report(spark, tmp_path):
    assert (
        tracking.model_comparison_report(
            spark, write_input_file(tmp_path, "training_runs", [])
        ).count()
        == 0
    )


def test_best_runs_are_deployed_or_reported_as_missing_a_model(spark, sample, tmp_path):
    best_bundle_ids = column(
        tracking.fetch_best_model(spark, sample, str(tmp_path)), "bundle_id"
    )
    deployed_ids = column(
        SnapshotTable(spark, tmp_path / "deployment").read(), "bundle_id"
    )
    missing_model_df = SnapshotTable(
        spark, tmp_path / "runs_without_model", "run_id string", "json"
    ).read()
    assert set(deployed_ids) == set(best_bundle_ids) - {None}
    assert missing_model_df.count() == best_bundle_ids.count(None)
