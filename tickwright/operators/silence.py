"""Detect gaps in heartbeats and predictions.

Log lines are first aggregated to one row per model and time slot. A gap longer than a slot can
only fall between two such rows, so there is no need to sort the raw logs or a full grid of ticks.
Duplicate log lines do not affect the results.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tickwright.functions.numbers import is_finite
from tickwright.functions.sql import array, double, named, struct, text, with_columns
from tickwright.functions.times import MINUTE, seconds_between, slot_of
from tickwright.operators.traffic import LAST_PREDICTION


class Signal(NamedTuple):
    """A liveness signal: a log line predicate and the maximum allowed gap between matches."""

    condition: str
    limit_seconds: int


SIGNALS = {
    "heartbeat": Signal("endpoint = '/metrics' AND status_code = 200", 1 * MINUTE),
    "prediction": Signal(is_finite("prediction"), 10 * MINUTE),
}

SLOT_SECONDS = min(signal.limit_seconds for signal in SIGNALS.values())
MAX_GAP_SECONDS = max(signal.limit_seconds for signal in SIGNALS.values())

HEARTBEAT_TICK_SECONDS = 30
PREDICTION_TICK_SECONDS = MINUTE
EXPECTED_PREDICTION = 95_000.0


def compute_heartbeat_metrics(logs: DataFrame) -> DataFrame:
    """Compute the ``silent`` metric for ticks with no heartbeat in the preceding 30 seconds."""
    heartbeat = f"max(IF({SIGNALS['heartbeat'].condition}, 1, NULL))"
    return _find_signal_gaps(
        _slots_with_signal(logs, heartbeat, HEARTBEAT_TICK_SECONDS), memory_ticks=1
    )


def compute_prediction_metrics(
    logs: DataFrame, expected: float = EXPECTED_PREDICTION
) -> DataFrame:
    """Compute the ``silent`` metric and the latest prediction's ``distance_from_expected``."""
    slots = _slots_with_signal(logs, LAST_PREDICTION, PREDICTION_TICK_SECONDS)
    distances = with_columns(
        slots,
        first_tick="slot + 1",
        distance_from_expected=f"abs(signal - {double(expected)})",
    )
    lookback_ticks = SIGNALS["prediction"].limit_seconds // PREDICTION_TICK_SECONDS
    return distances.unionByName(
        _find_signal_gaps(slots, lookback_ticks), allowMissingColumns=True
    )


def aggregate_signal_activity(logs: DataFrame) -> DataFrame:
    """Aggregate the last log time and each signal's first and last times per model and slot.

    Supports streaming DataFrames.
    """
    aggs = {"last_line": "max(ts)"}
    for name, signal in SIGNALS.items():
        aggs[f"first_{name}"] = f"min(IF({signal.condition}, ts, NULL))"
        aggs[f"last_{name}"] = f"max(IF({signal.condition}, ts, NULL))"
    slots = logs.groupBy(
        "model_name", *named(slot=f"window(ts, '{SLOT_SECONDS} seconds')")
    )
    return slots.agg(*named(**aggs)).selectExpr(
        "model_name", "slot.start AS slot_start", *aggs
    )


def silence_gaps(activity: DataFrame) -> DataFrame:
    """Return the gaps that exceed each signal's limit.

    ``gap_end`` is null for a gap that is still open at the model's last log line.
    """
    signals = array(
        struct(
            signal_name=text(name),
            allowed=str(signal.limit_seconds),
            first_seen=f"first_{name}",
            gap_start=f"last_{name}",
        )
        for name, signal in SIGNALS.items()
    )
    with_log_end = with_columns(
        activity, log_end="max(last_line) OVER (PARTITION BY model_name)"
    )
    unpivoted = with_log_end.selectExpr("model_name", "log_end", f"inline({signals})")
    next_seen = "lead(first_seen) OVER (PARTITION BY model_name, signal_name ORDER BY first_seen)"
    intervals = with_columns(
        unpivoted.where("first_seen IS NOT NULL"), gap_end=next_seen
    )
    duration = seconds_between("gap_start", "coalesce(gap_end, log_end)")
    gaps = with_columns(intervals, gap_seconds=duration).where("gap_seconds > allowed")
    return gaps.select(
        "model_name", "signal_name", "gap_start", "gap_end", "gap_seconds"
    )


def _slots_with_signal(
    logs: DataFrame, signal_expr: str, tick_seconds: int
) -> DataFrame:
    """Return the slots where the aggregate ``signal_expr`` is non-null.

    Each row is valid until the model's next such slot, given in ``last_tick``.
    """
    slots = logs.groupBy("model_name", *named(slot=slot_of("ts", tick_seconds)))
    slots = slots.agg(*named(signal=signal_expr))
    slots = with_columns(slots, final_tick="max(slot) OVER (PARTITION BY model_name)")
    next_slot = "lead(slot) OVER (PARTITION BY model_name ORDER BY slot)"
    return with_columns(slots.where("signal IS NOT NULL"), last_tick=next_slot)


def _find_signal_gaps(slots: DataFrame, memory_ticks: int) -> DataFrame:
    return with_columns(slots, first_tick=f"slot + {memory_ticks + 1}", silent="1")
