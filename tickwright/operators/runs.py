"""Queries over training run history, evaluated for all experiments at once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickwright.functions.numbers import finite_or_null, nan_to_null
from tickwright.functions.sql import double, named, struct, text, with_columns
from tickwright.operators.ranking import top_n_per_key

RECENT_RUNS = 20
RUNS_WITH_STATUS = 10
RUNS_IN_GATE = 10

# The map column of a run record that stores each kind of logged entry.
ENTRY_MAP_COLUMNS = {"param": "params", "metric": "metrics", "tag": "run_tags"}

_ENTRY_KEY = ("run_id", "entry_kind", "entry_name")
_IS_KNOWN_KIND = f"entry_kind IN {tuple(ENTRY_MAP_COLUMNS)}"


@dataclass(frozen=True)
class DeploymentThresholds:
    """Thresholds that an experiment's latest run must meet to be deployed."""

    max_rmse: float = 500.0
    min_r2: float = 0.7
    max_degradation_pct: float = 10.0


DEFAULT_THRESHOLDS = DeploymentThresholds()


def metric(name: str, metrics_column: str = "metrics") -> str:
    """Return a SQL expression for a logged metric, which is null if missing or not finite."""
    return finite_or_null(f"try_element_at({metrics_column}, {text(name)})")


def best_runs(
    runs: DataFrame, metric_name: str = "rmse", lower_is_better: bool = True
) -> DataFrame:
    """Return each experiment's best run, with the metric as ``score``. Ties go to the latest run."""
    direction = "ASC" if lower_is_better else "DESC"
    order_by = f"score {direction} NULLS LAST, start_time DESC, run_id"
    return top_n_per_key(
        with_columns(_with_summary_metrics(runs), score=metric(metric_name)),
        ["experiment"],
        order_by,
    )


def get_recent_runs(runs: DataFrame, limit: int = RECENT_RUNS) -> DataFrame:
    """Return each experiment's latest runs with their ``recency`` rank and shared ``baseline``.

    The baseline is the run with the lowest RMSE among them, excluding the latest.
    """
    recent_runs = top_n_per_key(
        _with_summary_metrics(runs),
        ["experiment"],
        "start_time DESC, run_id",
        limit,
        "recency",
    )
    candidate = (
        "IF(recency > 1 AND rmse IS NOT NULL, struct(rmse, recency, run_id, r2), NULL)"
    )
    return with_columns(
        recent_runs, baseline=f"min({candidate}) OVER (PARTITION BY experiment)"
    )


def classify_runs(recent_runs: DataFrame) -> DataFrame:
    """Classify recent runs against the baseline RMSE with a 5% tolerance, and rank the top three."""
    status = f"""CASE
        WHEN recency > {RUNS_WITH_STATUS} OR rmse IS NULL THEN NULL
        WHEN baseline IS NULL OR rmse < 0.95D * baseline.rmse THEN 'Improved'
        WHEN rmse > 1.05D * baseline.rmse THEN 'Degraded'
        ELSE 'Similar'
    END"""
    rmse_rank = (
        "row_number() OVER (PARTITION BY experiment ORDER BY rmse NULLS LAST, recency)"
    )
    return with_columns(recent_runs, place=rmse_rank).select(
        *("run_id", "experiment", "recency", "start_time", "model_type", "rmse"),
        *named(
            is_baseline="recency <=> baseline.recency",
            run_status=status,
            podium="IF(place <= 3, place, NULL)",
        ),
    )


def compare_with_baseline(recent_runs: DataFrame) -> DataFrame:
    """Compare each experiment's latest run with its baseline and recommend whether to deploy it."""
    rmse_change_pct = """CASE
        WHEN rmse IS NULL OR baseline IS NULL THEN NULL
        WHEN baseline.rmse > 0 THEN (rmse - baseline.rmse) / baseline.rmse * 100
        ELSE 0D
    END"""
    latest_runs = with_columns(
        recent_runs.where("recency = 1"),
        rmse_change_pct=rmse_change_pct,
        r2_change="r2 - baseline.r2",
    )
    columns = named(
        latest_run_id="run_id",
        baseline_run_id="baseline.run_id",
        latest_rmse="rmse",
        baseline_rmse="baseline.rmse",
        rmse_change_pct="rmse_change_pct",
        rmse_trend="""CASE
            WHEN rmse_change_pct < -5 THEN 'Improved'
            WHEN rmse_change_pct > 5 THEN 'Degraded'
            WHEN rmse_change_pct IS NOT NULL THEN 'Stable'
        END""",
        r2_change="r2_change",
        r2_trend="""CASE
            WHEN r2_change > 0.01D THEN 'Improved'
            WHEN r2_change < -0.01D THEN 'Decreased'
            WHEN r2_change IS NOT NULL THEN 'Stable'
        END""",
        recommendation="""CASE
            WHEN baseline IS NULL THEN 'FIRST RUN'
            WHEN rmse_change_pct < -5 THEN 'DEPLOY'
            WHEN rmse_change_pct < 0 THEN 'APPROVE'
            WHEN rmse_change_pct < 5 THEN 'REVIEW'
            ELSE 'REJECT'
        END""",
    )
    return latest_runs.select("experiment", *columns)


def evaluate_deployment_gate(
    runs: DataFrame, thresholds: DeploymentThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Check each experiment's latest run against the deployment thresholds.

    A missing metric fails the gate; a missing baseline does not.
    """
    latest_runs = with_columns(
        get_recent_runs(runs, RUNS_IN_GATE).where("recency = 1"),
        baseline_rmse="baseline.rmse",
        degradation_pct="IF(baseline.rmse > 0, (rmse - baseline.rmse) / baseline.rmse * 100, NULL)",
    )
    within_tolerance = (
        f"coalesce(degradation_pct <= {double(thresholds.max_degradation_pct)}, false)"
    )
    checks = {
        "rmse_ok": f"coalesce(rmse <= {double(thresholds.max_rmse)}, false)",
        "r2_ok": f"coalesce(r2 >= {double(thresholds.min_r2)}, false)",
        "degradation_ok": f"IF(baseline_rmse > 0, {within_tolerance}, true)",
    }
    return latest_runs.select(
        *("experiment", "run_id", "rmse", "r2", "baseline_rmse", "degradation_pct"),
        *named(**checks, passed=" AND ".join(checks.values())),
    )


def unknown_entries(entries: DataFrame) -> DataFrame:
    """Return entries that are not a parameter, metric or tag, deduplicated by ``entry_id``."""
    return entries.where(f"NOT {_IS_KNOWN_KIND}").dropDuplicates(["entry_id"])


def merge_entries(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the latest logged value per run, kind and name, falling back to the stored value."""
    value = struct(
        text_value="IF(entry_kind = 'metric', NULL, text_value)",
        number_value="IF(entry_kind = 'metric', number_value, NULL)",
    )
    updates = entries.where(_IS_KNOWN_KIND).groupBy(*_ENTRY_KEY)
    updates = updates.agg(
        *named(logged=f"max_by({value}, struct(logged_at, entry_id))")
    )
    updates = updates.join(
        runs.selectExpr("run_id", "experiment AS logged_for"), "run_id", "left"
    )
    merged = _explode_stored_entries(runs).join(updates, list(_ENTRY_KEY), "full")
    columns = named(
        experiment="coalesce(experiment, logged_for)",
        text_value="coalesce(logged, stored).text_value",
        number_value=nan_to_null("coalesce(logged, stored).number_value"),
        merge_action="""CASE
            WHEN stored IS NULL THEN 'inserted' WHEN logged IS NULL THEN 'kept' ELSE 'updated'
        END""",
    )
    return merged.select(*_ENTRY_KEY, *columns)


def apply_entries(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert logged entries into their run records and return only the affected runs."""
    affected_run_ids = entries.where(_IS_KNOWN_KIND).select("run_id").distinct()
    affected_runs = runs.join(affected_run_ids, "run_id", "left_semi")
    map_exprs = {}
    for kind, column in ENTRY_MAP_COLUMNS.items():
        value_column = "number_value" if kind == "metric" else "text_value"
        pairs = f"collect_list(struct(entry_name, {value_column})) FILTER (WHERE entry_kind = '{kind}')"
        map_exprs[column] = f"map_from_entries(sort_array({pairs}))"
    records = (
        merge_entries(affected_runs, entries)
        .groupBy("run_id", "experiment")
        .agg(*named(**map_exprs))
    )
    start_times = affected_runs.select("run_id", "start_time")
    return records.join(start_times, "run_id", "left").select(*runs.columns)


def get_changed_records(
    target: DataFrame, source: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the run records to upsert into ``target``, given the ``source`` runs and logged entries."""
    runs = source.unionByName(target.join(source, "run_id", "left_anti"))
    unaffected_runs = runs.join(
        entries.where(_IS_KNOWN_KIND).select("run_id").distinct(), "run_id", "anti"
    )
    current_runs = apply_entries(runs, entries).unionByName(unaffected_runs)
    row_hash = "md5(to_json(struct(*))) AS content"
    target_hashes = target.selectExpr("run_id", row_hash)
    return (
        current_runs.selectExpr("*", row_hash)
        .join(target_hashes, target_hashes.columns, "anti")
        .select(*runs.columns)
    )


def _explode_stored_entries(runs: DataFrame) -> DataFrame:
    def build_entries_expr(kind: str, column: str) -> str:
        stored_value = struct(
            text_value="string(NULL)" if kind == "metric" else "e.value",
            number_value="e.value" if kind == "metric" else "double(NULL)",
        )
        entry = struct(entry_kind=text(kind), entry_name="e.key", stored=stored_value)
        return f"coalesce(transform(map_entries({column}), e -> {entry}), array())"

    entry_arrays = ", ".join(
        build_entries_expr(kind, column) for kind, column in ENTRY_MAP_COLUMNS.items()
    )
    return runs.selectExpr("run_id", "experiment", f"inline(concat({entry_arrays}))")


def _with_summary_metrics(runs: DataFrame) -> DataFrame:
    return with_columns(
        runs,
        model_type="coalesce(try_element_at(params, 'model_type'), 'Unknown')",
        rmse=metric("rmse"),
        r2=metric("r2"),
    )
