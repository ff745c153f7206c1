"""Alert rules and their evaluation into pending, firing and resolved times.

Rules are evaluated at regular ticks without materialising a tick grid. A *reading* holds metric
values that are valid from ``first_tick`` to ``last_tick``, both numbered from the epoch, so a year
without changes takes one row. ``final_tick`` is the last tick covered by the data.
A key's readings do not overlap, so their count is bounded by elapsed time rather than traffic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickwright.functions.sql import (
    array,
    double,
    listed,
    named,
    quoted,
    struct,
    text,
    with_columns,
)
from tickwright.functions.times import MINUTE, slot_start


class AlertRule(NamedTuple):
    """An alert that is pending once ``metric`` exceeds ``threshold`` and fires if it persists."""

    name: str
    metric: str
    threshold: float
    hold_seconds: int
    severity: str


# Default rules, grouped by the readings they are evaluated against.
API_RULES = (
    AlertRule("high_latency", "p95", 0.5, 2 * MINUTE, "warning"),
    AlertRule("critical_latency", "p99", 1.0, 1 * MINUTE, "critical"),
    AlertRule("high_error_rate", "error_ratio", 0.05, 5 * MINUTE, "warning"),
)
HEARTBEAT_RULES = (AlertRule("service_down", "silent", 0, 1 * MINUTE, "critical"),)
PREDICTION_RULES = (
    AlertRule("no_predictions", "silent", 0, 15 * MINUTE, "info"),
    AlertRule(
        "unusual_predictions", "distance_from_expected", 25_000, 5 * MINUTE, "warning"
    ),
)
DRIFT_RULES = (
    AlertRule("drift_detected", "pooled_ratio", 0.1, 5 * MINUTE, "warning"),
    AlertRule("high_ood_ratio", "feature_ratio", 0.15, 10 * MINUTE, "warning"),
    AlertRule("high_mean_ood_ratio", "mean_ratio", 0.15, 10 * MINUTE, "warning"),
    AlertRule("ood_spike", "ood_per_second", 10, 5 * MINUTE, "warning"),
)


def build_alert_episodes(
    readings: DataFrame,
    rules: Sequence[AlertRule],
    tick_seconds: int,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Return one row per model, rule, ``labels`` and run of consecutive ticks in breach.

    ``firing_at`` is null if the run ends within the hold period, and ``resolved_at`` is null if it
    is ongoing. A tick with no reading or a null metric is not a breach.
    """
    evaluations = array(
        struct(
            rule_name=text(rule.name),
            severity=text(rule.severity),
            hold=str(math.ceil(rule.hold_seconds / tick_seconds)),
            breached=f"{quoted(rule.metric)} > {double(rule.threshold)}",
        )
        for rule in rules
    )
    breaches = readings.selectExpr(
        "model_name",
        *labels,
        "first_tick",
        "least(last_tick, final_tick) AS last_tick",
        "final_tick",
        f"inline({evaluations})",
    ).where("breached AND first_tick <= last_tick")

    alert_key = ("model_name", "rule_name", *labels, "severity")
    window = f"OVER (PARTITION BY {listed(alert_key)} ORDER BY first_tick)"
    flagged = with_columns(
        breaches, starts=f"NOT first_tick - 1 <=> lag(last_tick) {window}"
    )
    episodes = (
        with_columns(flagged, episode=f"sum(int(starts)) {window}")
        .groupBy(*alert_key, "hold", "final_tick", "episode")
        .agg(*named(began="min(first_tick)", ended="max(last_tick)"))
    )
    ticks = {
        "pending_at": "began",
        "firing_at": "IF(began + hold <= ended, began + hold, NULL)",
        "resolved_at": "IF(ended < final_tick, ended + 1, NULL)",
    }
    timestamps = {name: slot_start(tick, tick_seconds) for name, tick in ticks.items()}
    return episodes.select(*alert_key, *named(**timestamps))
