"""Tests for CLI argument parsing and exit codes."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import at, write_input_file, random_walk
from tickwright.catalog import discover_jobs
from tickwright.cli import parse_job_arguments, main
from tickwright.operators.alerts import AlertRule
from tickwright.operators.features import FeatureSpec


@pytest.mark.parametrize(
    "assignments, status",
    [
        (["experiment=good"], 0),
        (["experiment=poor"], 1),
        (["experiment=without-runs"], 0),
        (["experiment=poor", "limits.max_rmse=700", "limits.min_r2=0.5"], 0),
    ],
)
def test_exit_code_reflects_performance_gate_result(
    spark, tmp_path, assignments, status
):
    runs = [
        dict(
            run_id=name,
            experiment=name,
            start_time=at(),
            metrics={"rmse": rmse, "r2": r2},
        )
        for name, rmse, r2 in (("good", 297, 0.85), ("poor", 600, 0.5))
    ]
    data_dir = write_input_file(tmp_path, "training_runs", runs)
    options = [f"--set={assignment}" for assignment in assignments]
    assert main(["performance_gate", "--data-dir", data_dir, *options], spark) == status


def test_job_accepts_directory_and_threshold_options(spark, tmp_path, capsys):
    data_dir = write_input_file(tmp_path, "market_bars", random_walk(50))
    command = [
        "validation_job",
        "--data-dir",
        data_dir,
        "--output-dir",
        data_dir,
        "--set",
        "strict=true",
    ]
    assert main(command, spark) == 1
    assert "row_count_check" in capsys.readouterr().err
    result_path = str(tmp_path / "result")
    assert (
        main([*command, "--set", "rules.min_rows=50", "--result", result_path], spark)
        == 0
    )
    assert pq.read_table(result_path)["passed"].to_pylist() == [True]


def test_parses_assignments_into_typed_arguments():
    assignments = ["spec.lags=[1, 2]", "spec.horizon=3", "file_format=csv"]
    expected = {"spec": FeatureSpec(lags=(1, 2), horizon=3), "file_format": "csv"}
    assert (
        parse_job_arguments(discover_jobs()["feature_table"], assignments) == expected
    )
    rule = AlertRule("slow", "p50", 1, 60, "info")
    rules_assignment = f"alert_rules={json.dumps([rule._asdict()])}"
    assert parse_job_arguments(
        discover_jobs()["api_alerts_stream"], [rules_assignment]
    ) == {"alert_rules": [rule]}


@pytest.mark.parametrize(
    "assignment", ["nothing=1", "nothing.field=1", "limits.nothing=1"]
)
def test_unknown_argument_exits_with_usage_error(assignment):
    with pytest.raises(SystemExit, match="2"):
        main(["performance_gate", "--data-dir", "unused", "--set", assignment])
