"""Derive model registry state from an append-only event log of requested changes.

The log is replayed with set-based queries rather than sequential iteration. Version numbers come
from a running count of registrations. An event is valid between its version's registration and
first deletion. A version's final stage is set by its last valid transition, unless a later valid
transition archived the existing versions in that stage.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from tickwright.functions.numbers import finite_or_null
from tickwright.functions.sql import array, double, named, struct, text, with_columns
from tickwright.operators.joins import look_up
from tickwright.operators.ranking import top_n_per_key
from tickwright.operators.runs import metric
from tickwright.operators.sequences import Sequences
from tickwright.session import checkpoint

STAGES = ("None", "Staging", "Production", "Archived")

# A transition to one of these stages archives its other versions, unless archive_existing is false.
SERVING_STAGES = ("Staging", "Production")

_VERSION_KEY = ("model_name", "version_no")


def validate_stage(stage: str) -> str:
    """Return ``stage``, or raise ``ValueError`` if it is unknown."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; use one of {', '.join(STAGES)}")
    return stage


def validate_events(events: DataFrame) -> DataFrame:
    """Add each event's per-model sequence number (``step``) and rejection reason (``refusal``).

    ``refusal`` is null for valid events. Register events get the ``version_no`` that they created.
    """
    log = Sequences.of(events, ["model_name"], ["event_time", "event_id"])
    log = log.with_running_sums(registered="int(event_kind = 'register')").rows("step")
    rejection_reason = f"""CASE
        WHEN event_kind = 'register' THEN NULL
        WHEN event_kind NOT IN ('transition', 'delete') THEN 'unknown_kind'
        WHEN version_no IS NULL THEN 'no_version'
        WHEN version_no < 1 OR version_no > registered THEN 'unregistered_version'
        WHEN event_kind = 'transition' AND NOT coalesce(stage IN {STAGES}, false)
            THEN 'unknown_stage'
    END"""
    version_no = "IF(event_kind = 'register', int(registered), version_no)"
    log = checkpoint(
        with_columns(log, refusal=rejection_reason, version_no=version_no).drop(
            "registered"
        )
    )
    deletions = log.where("event_kind = 'delete' AND refusal IS NULL").groupBy(
        *_VERSION_KEY
    )
    joined = look_up(
        log, deletions.agg(*named(deleted_at="min(step)")), _VERSION_KEY, "left"
    )
    final_rejection_reason = (
        "coalesce(refusal, IF(step > deleted_at, 'deleted_version', NULL))"
    )
    return with_columns(joined, refusal=final_rejection_reason).select(*log.columns)


def get_rejected_events(validated_events: DataFrame) -> DataFrame:
    """Return the rejected events with their rejection reasons."""
    columns = (
        "event_id",
        "model_name",
        "event_time",
        "event_kind",
        "version_no",
        "stage",
    )
    return validated_events.where("refusal IS NOT NULL").select(*columns, "refusal")


def get_current_versions(validated_events: DataFrame) -> DataFrame:
    """Return every non-deleted version with its current stage."""
    valid_events = validated_events.where("refusal IS NULL")
    registration = (
        "IF(event_kind = 'register', struct(run_id, description, event_time), NULL)"
    )
    versions = valid_events.groupBy(*_VERSION_KEY).agg(
        *named(
            made=f"any_value({registration}, true)",
            moved="max(IF(event_kind = 'transition', struct(step, stage), NULL))",
            deleted="bool_or(event_kind = 'delete')",
        )
    )
    versions = with_columns(
        versions.where("NOT deleted"), stage="coalesce(moved.stage, 'None')"
    )
    archives_existing = (
        f"stage IN {SERVING_STAGES} AND coalesce(archive_existing, true)"
    )
    archive_steps = valid_events.where(
        f"event_kind = 'transition' AND {archives_existing}"
    ).groupBy("model_name", "stage")
    archive_steps = archive_steps.agg(*named(swept_at="max(step)"))
    return look_up(versions, archive_steps, ["model_name", "stage"], "left").selectExpr(
        *_VERSION_KEY,
        "IF(swept_at > moved.step, 'Archived', stage) AS stage",
        "made.run_id AS run_id",
        "made.description AS description",
        "made.event_time AS created_at",
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the resulting versions and stages."""
    return get_current_versions(validate_events(events))


def get_latest_version_per_stage(versions: DataFrame) -> DataFrame:
    """Return the latest version of each model in each non-empty stage."""
    stages = versions.groupBy("model_name", "stage").agg(
        *named(top="max(struct(version_no, run_id, created_at))", n_versions="count(*)")
    )
    is_newest = "top.version_no = max(top.version_no) OVER (PARTITION BY model_name) AS is_newest"
    return stages.selectExpr("model_name", "stage", "top.*", "n_versions", is_newest)


def compare_version_metrics(
    versions: DataFrame, runs: DataFrame, version_pair: tuple[int, int] | None = None
) -> DataFrame:
    """Compare metrics between an old and a new version of each model, by default the latest two."""
    if version_pair is None:
        selected_versions = top_n_per_key(
            versions, ["model_name"], "version_no DESC", 2, "place"
        )
        is_old, is_new = "place = 2", "place = 1"
    else:
        is_old, is_new = (
            f"version_no = {int(version_no)}" for version_no in version_pair
        )
        selected_versions = versions.where(f"{is_old} OR {is_new}")
    version_template = (
        "any_value(IF({}, struct(version_no, stage, metrics), NULL), true)"
    )
    pairs = (
        selected_versions.join(runs.select("run_id", "metrics"), "run_id", "left")
        .groupBy("model_name")
        .agg(
            *named(
                old=version_template.format(is_old), new=version_template.format(is_new)
            )
        )
        .where("old IS NOT NULL AND new IS NOT NULL")
    )
    metric_names = ", ".join(
        f"coalesce(map_keys({side}.metrics), array())" for side in ("old", "new")
    )
    old_value, new_value = (
        finite_or_null(f"try_element_at({side}.metrics, metric_name)")
        for side in ("old", "new")
    )
    columns = named(
        old_version="old.version_no",
        new_version="new.version_no",
        old_stage="old.stage",
        new_stage="new.stage",
        old_value=old_value,
        new_value=new_value,
        difference=f"{new_value} - {old_value}",
    )
    per_metric = with_columns(
        pairs, metric_name=f"explode(array_union({metric_names}))"
    )
    return per_metric.select("model_name", "metric_name", *columns)


def evaluate_promotions(
    versions: DataFrame,
    runs: DataFrame,
    metric_name: str,
    lower_is_better: bool,
    min_improvement: float,
) -> DataFrame:
    """Compare each model's best version with its Production version and decide whether to promote."""
    scores = runs.select("run_id", *named(score=metric(metric_name)))
    sort_key = f"struct({'-score' if lower_is_better else 'score'} AS merit, version_no, score)"
    models = (
        versions.join(scores, "run_id", "left")
        .groupBy("model_name")
        .agg(
            *named(
                best=f"max(IF(score IS NOT NULL, {sort_key}, NULL))",
                live="max(IF(stage = 'Production', struct(version_no, score), NULL))",
            )
        )
    )
    improvement = "try_divide(abs(live.score - best.score), abs(live.score))"
    columns = named(
        best_version="best.version_no",
        best_rmse="best.score",
        production_version="live.version_no",
        production_rmse="live.score",
        improvement=improvement,
        decision=f"""CASE
            WHEN best IS NULL THEN 'no_candidate'
            WHEN {improvement} < {double(min_improvement)} THEN 'keep'
            ELSE 'promote'
        END""",
    )
    return models.select("model_name", *columns)


def plan_registration_changes(
    validated_events: DataFrame, selected_runs: DataFrame, stage: str
) -> DataFrame:
    """Preview the changes from registering each model's selected run and moving it to ``stage``."""
    registrations = validated_events.where("event_kind = 'register'").groupBy(
        "model_name"
    )
    new_versions = selected_runs.join(
        registrations.agg(*named(n="count(*)")), "model_name", "left"
    ).selectExpr(
        "model_name",
        "int(coalesce(n, 0) + 1) AS version_no",
        "run_id",
        "string(NULL) AS old_stage",
        f"{text(validate_stage(stage))} AS new_stage",
    )
    if stage not in SERVING_STAGES:
        return new_versions
    versions_in_stage = get_current_versions(validated_events).where(
        f"stage = {text(stage)}"
    )
    to_archive = look_up(
        versions_in_stage,
        selected_runs.select("model_name"),
        ["model_name"],
        "left_semi",
    )
    return new_versions.unionByName(
        to_archive.selectExpr(
            *_VERSION_KEY, "run_id", "stage AS old_stage", "'Archived' AS new_stage"
        )
    )


def register_request(run_id: str, description: str) -> str:
    """Return a SQL request struct for ``build_events`` that registers a run."""
    return _request_expr("register", run_id=run_id, description=description)


def transition_request(version_no: str, stage: str) -> str:
    """Return a SQL request struct for ``build_events`` that transitions a version to ``stage``.

    For serving stages, the transition also archives the other versions in that stage.
    """
    target_stage = text(validate_stage(stage))
    return _request_expr(
        "transition", version_no=version_no, stage=target_stage, archive_existing="true"
    )


def delete_request(version_no: str) -> str:
    """Return a SQL request struct for ``build_events`` that deletes a version."""
    return _request_expr("delete", version_no=version_no)


def build_events(log: DataFrame, models: DataFrame, *requests: str) -> DataFrame:
    """Build one event per request for each row of ``models``, ordered after all events in ``log``.

    IDs are unique and increase in request order within a row, but are not consecutive. They start
    from the current time in nanoseconds to avoid colliding with IDs the log's source assigns later.
    """
    last_id, last_time = log.selectExpr(
        "max(event_id)", "unix_micros(max(event_time))"
    ).first()
    row_offset = f"monotonically_increasing_id() * {len(requests)}"
    exploded_requests = with_columns(models, _serial=row_offset).selectExpr(
        "model_name", "_serial", f"posexplode({array(requests)}) AS (_offset, request)"
    )
    return exploded_requests.selectExpr(
        f"{max(last_id or 0, time.time_ns())}L + 1 + _serial + _offset AS event_id",
        "model_name",
        f"greatest(current_timestamp(), timestamp_micros({last_time or 0}L)) AS event_time",
        "request.*",
    )


def get_unsynced_events(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the ``source`` events missing from ``replica``, which may also have local events.

    Versions registered locally in the replica keep their numbers: the model's new events are
    shifted to follow those registrations, and their version numbers are remapped to the replica's.
    """
    join_keys = ["event_id", "model_name"]
    unsynced = source.join(replica, join_keys, "left_anti").select(*source.columns)
    local_registrations = replica.where("event_kind = 'register'").join(
        source, join_keys, "left_anti"
    )
    last_local_times = local_registrations.groupBy("model_name").agg(
        *named(last="unix_micros(max(event_time))")
    )
    first_unsynced_times = unsynced.groupBy("model_name").agg(
        *named(first="unix_micros(min(event_time))")
    )
    conflicts = checkpoint(last_local_times.join(first_unsynced_times, "model_name"))
    if conflicts.isEmpty():
        return unsynced

    def get_version_numbers(events: DataFrame, alias: str) -> DataFrame:
        registrations = validate_events(events.where("event_kind = 'register'"))
        return registrations.select(*join_keys, *named(**{alias: "version_no"}))

    shifted_time = (
        "timestamp_micros(unix_micros(event_time) + greatest(last + 1 - first, 0))"
    )
    shifted = with_columns(
        look_up(unsynced, conflicts, ["model_name"], "left"), event_time=shifted_time
    )
    shifted = shifted.select(*source.columns)
    version_mapping = get_version_numbers(source, "version_no").join(
        get_version_numbers(replica.unionByName(shifted), "in_copy"), join_keys
    )
    remapped = look_up(shifted, version_mapping.drop("event_id"), _VERSION_KEY, "left")
    return with_columns(remapped, version_no="coalesce(in_copy, version_no)").drop(
        "in_copy"
    )


def _request_expr(kind: str, **overrides: str) -> str:
    defaults = {
        "version_no": "int(NULL)",
        "stage": "string(NULL)",
        "archive_existing": "boolean(NULL)",
        "run_id": "string(NULL)",
        "description": "string(NULL)",
    }
    return struct(event_kind=text(kind), **(defaults | overrides))
