"""Parse webhooks from an external alert manager into an alert log, history and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwright.functions.documents import as_array, as_object, parse_object
from tickwright.functions.sql import (
    listed,
    named,
    struct,
    with_columns,
    with_column_evaluated_once,
)
from tickwright.functions.times import MINUTE, seconds_between
from tickwright.operators.ranking import top_n_per_key

INCIDENT_KEY = ("model_name", "alert_name", "severity")
INCIDENT_GAP_SECONDS = 5 * MINUTE


def parse_webhooks(webhooks: DataFrame) -> DataFrame:
    """Add ``webhook_status``, the ``alerts`` array and a ``rejection`` reason (null if accepted).

    Supports streaming.
    """

    def extract_field(path: str) -> str:
        return f"try_variant_get(alert, '$.{path}', 'string')"

    parsed = parse_object(webhooks, "payload")
    parsed = with_column_evaluated_once(
        parsed, "listed", as_array("try_element_at(document, 'alerts')")
    )
    alert = struct(
        alert_status=extract_field("status"),
        alert_name=f"coalesce({extract_field('labels.alertname')}, 'unknown')",
        severity=extract_field("labels.severity"),
        summary=f"coalesce({extract_field('annotations.summary')}, 'No summary')",
    )
    rejection_reason = f"""CASE
        WHEN payload IS NULL THEN 'no_body'
        WHEN document IS NULL THEN 'malformed_body'
        WHEN NOT map_contains_key(document, 'alerts') THEN NULL
        WHEN listed IS NULL THEN 'alerts_not_an_array'
        WHEN exists(listed, alert -> {as_object('alert')} IS NULL) THEN 'alert_not_an_object'
    END"""
    columns = named(
        rejection=rejection_reason,
        webhook_status="coalesce(try_cast(try_element_at(document, 'status') AS STRING), '')",
        alerts=f"transform(listed, alert -> {alert})",
    )
    return parsed.select(*webhooks.columns, *columns)


def rejected_webhooks(parsed: DataFrame) -> DataFrame:
    """Return the webhooks that failed to parse, with their payload and rejection reason."""
    return parsed.where("rejection IS NOT NULL").drop("webhook_status", "alerts")


def explode_alerts(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode accepted webhooks to one row per alert, or one row with ``alert_no`` 0 if empty."""
    alerts = parsed.where("rejection IS NULL").selectExpr(
        "*", "posexplode_outer(alerts) AS (position, alert)"
    )
    return alerts.selectExpr(
        "webhook_id",
        "coalesce(position + 1, 0) AS alert_no",
        "model_name",
        *extra_cols,
        "ts",
        "webhook_status",
        "alert.*",
    )


def get_recent_alerts(parsed: DataFrame, limit: int) -> DataFrame:
    """Return the alerts from each model's latest ``limit`` accepted webhooks."""
    accepted = parsed.where("rejection IS NULL")
    latest = top_n_per_key(
        accepted, ["model_name"], "ts DESC, webhook_id DESC", limit, "recency"
    )
    return explode_alerts(latest, "recency").drop("alert_status", "severity")


def aggregate_firing_alerts(
    parsed: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Aggregate firing alerts per model, name, severity and tumbling window of ``gap_seconds``.

    A window cannot span two incidents, so ``incidents`` needs only these rows. Supports streaming.
    """
    key_expr = "struct(a.alert_name AS alert_name, coalesce(a.severity, 'unknown') AS severity)"
    sorted_keys = f"sort_array(transform(filter(alerts, a -> a.alert_status = 'firing'), a -> {key_expr}))"
    flagged_key = (
        "struct(k.alert_name, k.severity, NOT k <=> get(kinds, i - 1) AS is_first)"
    )
    firing = with_column_evaluated_once(
        parsed.where("rejection IS NULL"), "kinds", sorted_keys
    )
    firing = firing.selectExpr(
        "model_name", "ts", f"inline(transform(kinds, (k, i) -> {flagged_key}))"
    )
    agg_exprs = {
        "first_at": "min(ts)",
        "last_at": "max(ts)",
        "n_alerts": "count(*)",
        "n_webhooks": "count_if(is_first)",
    }
    slots = firing.groupBy(
        *INCIDENT_KEY, *named(slot=f"window(ts, '{gap_seconds} seconds')")
    )
    return slots.agg(*named(**agg_exprs)).selectExpr(
        *INCIDENT_KEY, "slot.start AS slot_start", *agg_exprs
    )


def incidents(
    activity: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Sessionize the output of ``aggregate_firing_alerts`` into incidents.

    A gap of exactly ``gap_seconds`` continues the current incident.
    """
    over_clause = f"OVER (PARTITION BY {listed(INCIDENT_KEY)} ORDER BY slot_start)"
    gap = seconds_between(f"lag(last_at) {over_clause}", "first_at")
    flagged = with_columns(activity, starts=f"coalesce({gap} > {gap_seconds}, true)")
    sessionized = with_columns(flagged, incident=f"sum(int(starts)) {over_clause}")
    agg_exprs = named(
        first_at="min(first_at)",
        last_at="max(last_at)",
        n_alerts="sum(n_alerts)",
        n_webhooks="sum(n_webhooks)",
    )
    return (
        sessionized.groupBy(*INCIDENT_KEY, "incident").agg(*agg_exprs).drop("incident")
    )
