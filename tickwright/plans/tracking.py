"""Reports and deployment gates based on training run history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.sql import named, text
from tickwright.operators import runs
from tickwright.operators.runs import (
    DEFAULT_THRESHOLDS,
    RUNS_WITH_STATUS,
    DeploymentThresholds,
)
from tickwright.operators.scoring import get_latest_bundles
from tickwright.session import checkpoint, run_concurrently, resolve_output_dir
from tickwright.sources.store import AppendTable, KeyedTable, SnapshotTable
from tickwright.sources.tables import read_table


def run_records_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the stored runs with the logged entries and upsert them into ``run_records``.

    Only changed records are written. Returns every stored or logged value with its merge
    outcome. Entries of an unknown kind are appended to ``unknown_entries``.
    """
    folder = resolve_output_dir(spark, output_dir)
    stored_runs = read_table(spark, data_dir, "training_runs")
    entries = read_table(spark, data_dir, "run_entries")
    records_table = KeyedTable(
        spark, f"{folder}/run_records", ["run_id"], stored_runs.schema
    )
    unknown_entries_table = AppendTable(spark, f"{folder}/unknown_entries")
    run_concurrently(
        spark,
        partial(
            records_table.upsert,
            runs.get_changed_records(records_table.read(), stored_runs, entries),
        ),
        partial(
            unknown_entries_table.append_new,
            runs.unknown_entries(entries),
            ["entry_id"],
        ),
    )
    return runs.merge_entries(stored_runs, entries)


def recent_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's 20 latest runs with their status relative to the baseline."""
    return runs.classify_runs(
        runs.get_recent_runs(read_table(spark, data_dir, "training_runs"))
    )


def model_comparison_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each experiment's latest run to its best recent run and recommend whether to deploy.

    The JSON ``comparison_report`` also includes the latest runs' statuses, the top three runs and
    the latest run's parameters.
    """
    history = read_table(spark, data_dir, "training_runs")
    recent = checkpoint(runs.get_recent_runs(history).drop("metrics", "run_tags"))
    write_comparison_report(recent, resolve_output_dir(spark, output_dir))
    return runs.compare_with_baseline(recent)


def write_comparison_report(recent: DataFrame, folder: str) -> None:
    """Write the full comparison report for recent runs as JSON Lines, one record per experiment."""
    run_fields = "run_id, start_time, model_type, rmse"
    status_expr = f"IF(recency <= {RUNS_WITH_STATUS}, struct(recency, {run_fields}, run_status), NULL)"
    aggregations = named(
        newest_runs=f"sort_array(collect_list({status_expr}))",
        best_runs=f"sort_array(collect_list(nvl2(podium, struct(podium, {run_fields}), NULL)))",
    )
    latest_params = recent.where("recency = 1").selectExpr(
        "experiment", "params AS latest_params"
    )
    report = (
        runs.compare_with_baseline(recent)
        .join(
            runs.classify_runs(recent).groupBy("experiment").agg(*aggregations),
            "experiment",
        )
        .join(latest_params, "experiment")
    )
    SnapshotTable(
        recent.sparkSession, f"{folder}/comparison_report", file_format="json"
    ).write(report)


def performance_gate(
    spark: SparkSession,
    data_dir: str,
    thresholds: DeploymentThresholds = DEFAULT_THRESHOLDS,
    experiment: str | None = None,
) -> DataFrame:
    """Check the latest run of every experiment, or only ``experiment``, against ``thresholds``."""
    history = read_table(spark, data_dir, "training_runs")
    if experiment is not None:
        history = history.where(f"experiment = {text(experiment)}")
    return runs.evaluate_deployment_gate(history, thresholds)


def fetch_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the bundle of each experiment's best run to ``deployment``.

    Best runs without a bundle are written to ``runs_without_model``; there is no fallback model.
    """
    folder = resolve_output_dir(spark, output_dir)
    bundles = read_table(spark, data_dir, "model_bundles").where("run_id IS NOT NULL")
    latest_bundles = get_latest_bundles(bundles, ["run_id"]).select(
        "run_id", "bundle_id"
    )
    best_runs = runs.best_runs(read_table(spark, data_dir, "training_runs"))
    columns = ("experiment", "run_id", "model_type", "rmse", "r2", "bundle_id")
    best_runs = checkpoint(
        best_runs.join(latest_bundles, "run_id", "left").select(*columns)
    )
    best_bundles = bundles.join(
        best_runs.select("bundle_id", "experiment"), "bundle_id"
    )
    missing_model_table = SnapshotTable(
        spark, f"{folder}/runs_without_model", file_format="json"
    )
    run_concurrently(
        spark,
        partial(SnapshotTable(spark, f"{folder}/deployment").write, best_bundles),
        partial(missing_model_table.write, best_runs.where("bundle_id IS NULL")),
    )
    return best_runs
