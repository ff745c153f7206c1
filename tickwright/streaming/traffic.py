"""Streaming traffic metrics, alerts and silence gaps computed from the access log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import silence, traffic
from tickwright.operators.alerts import API_RULES, AlertRule, build_alert_episodes
from tickwright.session import resolve_output_dir
from tickwright.sources.tables import read_table_stream
from tickwright.streaming.episodes import EpisodeSpec
from tickwright.streaming.runner import upsert_stream, deduplicate_stream

_SLOT_KEY = ("model_name", "slot_end")


def prediction_histogram_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-model prediction count, histogram and latest value in ``prediction_counts``."""
    counts = traffic.prediction_counts(
        _lines(spark, data_dir, "prediction IS NOT NULL")
    )
    path = f"{resolve_output_dir(spark, output_dir)}/prediction_counts"
    return traffic.unpivot_prediction_buckets(
        upsert_stream(counts, path, ["model_name"])
    )


def request_rate_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute request rates and error ratio per model and window from ``request_slots``."""
    slots = traffic.aggregate_slot_counts(
        _lines(spark, data_dir), **traffic.REQUEST_COUNTS
    )
    path = f"{resolve_output_dir(spark, output_dir)}/request_slots"
    return traffic.compute_request_rates(
        traffic.aggregate_sliding_windows(upsert_stream(slots, path, _SLOT_KEY))
    )


def latency_quantiles_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute p50, p95 and p99 prediction latency per model and window from ``latency_slots``."""
    log_lines = _lines(spark, data_dir, traffic.IS_TIMED_PREDICT)
    slots = traffic.aggregate_slot_counts(log_lines, **traffic.LATENCY_COUNTS)
    path = f"{resolve_output_dir(spark, output_dir)}/latency_slots"
    return traffic.compute_latency_quantiles(
        traffic.aggregate_sliding_windows(upsert_stream(slots, path, _SLOT_KEY))
    )


def api_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alert_rules: Sequence[AlertRule] = API_RULES,
) -> DataFrame:
    """Maintain ``api_alerts``: pending, firing and resolved times for latency and error rules."""

    def build_alerts(slots: DataFrame) -> DataFrame:
        metrics = traffic.compute_api_metrics(traffic.aggregate_sliding_windows(slots))
        return build_alert_episodes(metrics, alert_rules, traffic.TICK_SECONDS)

    alert_spec = EpisodeSpec(
        "api_alerts",
        build_alerts,
        slot_keys=["model_name"],
        slot_time="slot_end",
        keys=["model_name", "rule_name"],
        start="pending_at",
        end="resolved_at",
        reach_seconds=traffic.WINDOW_SECONDS,
    )
    count_exprs = {**traffic.REQUEST_COUNTS, **traffic.LATENCY_COUNTS}
    slots = traffic.aggregate_slot_counts(_lines(spark, data_dir), **count_exprs)
    return alert_spec.follow(slots, resolve_output_dir(spark, output_dir))


def silence_gaps_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``silence_gaps``: gaps in heartbeats or predictions, updated for late data."""
    gap_spec = EpisodeSpec(
        "silence_gaps",
        silence.silence_gaps,
        slot_keys=["model_name"],
        slot_time="slot_start",
        keys=["model_name", "signal_name"],
        start="gap_start",
        end="gap_end",
        reach_seconds=silence.MAX_GAP_SECONDS + silence.SLOT_SECONDS,
    )
    log_lines = read_table_stream(spark, data_dir, "access_log")
    return gap_spec.follow(
        silence.aggregate_signal_activity(log_lines),
        resolve_output_dir(spark, output_dir),
    )


def _lines(spark: SparkSession, data_dir: str, condition: str = "true") -> DataFrame:
    """Stream deduplicated access log lines, filtering first to keep excluded IDs out of state."""
    return deduplicate_stream(
        read_table_stream(spark, data_dir, "access_log").where(condition), "line_id"
    )
