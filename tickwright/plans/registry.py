"""Model registry queries, and jobs that register and promote model versions.

Jobs never modify the input event log. They maintain a copy, ``registry_events``, in their output
directory. Each run first syncs missing input events to the copy, then appends its own events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.sql import text
from tickwright.operators import registry
from tickwright.operators.bars import content_hash
from tickwright.operators.runs import best_runs
from tickwright.session import checkpoint, resolve_output_dir
from tickwright.sources.store import AppendTable, SnapshotTable
from tickwright.sources.tables import read_table


def model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return current versions and their stages, and write rejected events to ``refused_events``."""
    validated_events = registry.validate_events(
        read_table(spark, data_dir, "registry_events")
    )
    rejected_table = SnapshotTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/refused_events"
    )
    rejected_table.write(registry.get_rejected_events(validated_events))
    return registry.get_current_versions(validated_events)


def latest_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest version in every non-empty stage."""
    versions = registry.replay_events(read_table(spark, data_dir, "registry_events"))
    return registry.get_latest_version_per_stage(versions)


def compare_versions(
    spark: SparkSession, data_dir: str, versions: tuple[int, int] | None = None
) -> DataFrame:
    """Compare metrics between two versions of each model, by default the latest two."""
    return registry.compare_version_metrics(
        registry.replay_events(read_table(spark, data_dir, "registry_events")),
        read_table(spark, data_dir, "training_runs"),
        versions,
    )


def register_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str = "Staging",
    metric: str = "test_rmse",
    lower_is_better: bool = True,
) -> DataFrame:
    """Register each experiment's best run, transition it to ``stage`` and return the changes.

    Retries are idempotent: the commit label is derived from the selected runs, so a retry skips
    ``stage_changes`` and events that were already written.
    """
    registry.validate_stage(stage)
    folder = resolve_output_dir(spark, output_dir)
    event_log = sync_registry_log(
        read_table(spark, data_dir, "registry_events"), folder
    )
    best = best_runs(
        read_table(spark, data_dir, "training_runs"), metric, lower_is_better
    )
    selected_runs = best.where("score IS NOT NULL").selectExpr(
        "experiment AS model_name", "run_id"
    )
    selected_runs = checkpoint(selected_runs)
    commit_label = f"register-{stage}-{selected_runs.selectExpr(content_hash(selected_runs.columns)).first()[0]}"

    changes = registry.plan_registration_changes(
        registry.validate_events(event_log.read()), selected_runs, stage
    )
    changes = AppendTable(spark, f"{folder}/stage_changes").append(
        changes, commit_label
    )
    events = registry.build_events(
        event_log.read(),
        changes.where("old_stage IS NULL"),
        registry.register_request("run_id", text(f"best run by {metric}")),
        registry.transition_request("version_no", stage),
    )
    event_log.append(events, commit_label)
    return changes


def auto_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metric: str = "test_rmse",
    lower_is_better: bool = True,
    min_improvement: float = 0.01,
) -> DataFrame:
    """Promote each model's best version to Production if it is better by ``min_improvement``."""
    folder = resolve_output_dir(spark, output_dir)
    event_log = sync_registry_log(
        read_table(spark, data_dir, "registry_events"), folder
    )
    decisions = registry.evaluate_promotions(
        registry.replay_events(event_log.read()),
        read_table(spark, data_dir, "training_runs"),
        metric,
        lower_is_better,
        min_improvement,
    )
    decisions = checkpoint(decisions)
    promoted = decisions.where("decision = 'promote'")
    transition_versions(
        event_log,
        promoted.selectExpr("model_name", "best_version AS version_no"),
        "Production",
    )
    return decisions


def transition_versions(
    event_log: AppendTable, versions: DataFrame, stage: str
) -> None:
    """Append an event transitioning each (``model_name``, ``version_no``) pair to ``stage``."""
    request = registry.transition_request("version_no", stage)
    event_log.append(registry.build_events(event_log.read(), versions, request))


def delete_versions(event_log: AppendTable, versions: DataFrame) -> None:
    """Append a delete event for each (``model_name``, ``version_no``) pair."""
    event_log.append(
        registry.build_events(
            event_log.read(), versions, registry.delete_request("version_no")
        )
    )


def sync_registry_log(events: DataFrame, folder: str) -> AppendTable:
    """Append any missing ``events`` to the registry log in ``folder`` and return the log."""
    event_log = AppendTable(events.sparkSession, f"{folder}/registry_events")
    event_log.append(
        registry.get_unsynced_events(events, event_log.read())
        if event_log.commits()
        else events
    )
    return event_log
