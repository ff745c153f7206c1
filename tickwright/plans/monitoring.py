"""Traffic metrics and alerts computed from the access log and alert webhooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import silence, traffic, webhooks
from tickwright.operators.alerts import (
    HEARTBEAT_RULES,
    PREDICTION_RULES,
    AlertRule,
    build_alert_episodes,
)
from tickwright.sources.tables import read_table

DASHBOARD_TICKS = 120

_ROUTE_COLUMNS = ("http_method", "endpoint")


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by model, method, endpoint and status, with a total per model."""
    return traffic.count_requests_by_route(
        _lines(spark, data_dir, *_ROUTE_COLUMNS, "status_code")
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative latency buckets by model, method and endpoint."""
    return traffic.compute_latency_histogram(
        _lines(spark, data_dir, *_ROUTE_COLUMNS, "duration_s")
    )


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prediction successes, failures and successful-request latency per model."""
    return traffic.summarize_prediction_traffic(
        _lines(spark, data_dir, *_ROUTE_COLUMNS, "status_code", "duration_s")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly p50/p95/p99 prediction latency per model, more precisely than buckets can."""
    return traffic.compute_hourly_latency(
        _lines(spark, data_dir, "ts", "endpoint", "duration_s")
    )


def active_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of in-flight requests per model server and minute."""
    is_skewed = traffic.has_hot_minute(read_table(spark, data_dir, "access_log"))
    return traffic.peak_in_flight(
        _lines(spark, data_dir, "ts", "duration_s"), is_skewed
    )


def prediction_rate(
    spark: SparkSession, data_dir: str, window_minutes: int = 10
) -> DataFrame:
    """Compute each model's predictions per second over sliding windows."""
    return traffic.compute_prediction_rates(
        _lines(spark, data_dir, "ts", "prediction"), window_minutes
    )


def dashboard_series(
    spark: SparkSession, data_dir: str, n_ticks: int = DASHBOARD_TICKS
) -> DataFrame:
    """Compute each model's latency, rate and prediction panel series (last hour by default)."""
    access_log = read_table(spark, data_dir, "access_log").drop(
        "logged_at", "http_method"
    )
    return traffic.compute_panel_values(access_log, n_ticks)


def dashboard_summary(
    spark: SparkSession, data_dir: str, n_ticks: int = DASHBOARD_TICKS
) -> DataFrame:
    """Compute the legend statistics for each panel in ``dashboard_series``."""
    return traffic.summarize_panels(dashboard_series(spark, data_dir, n_ticks))


def service_down_alerts(
    spark: SparkSession,
    data_dir: str,
    alert_rules: Sequence[AlertRule] = HEARTBEAT_RULES,
) -> DataFrame:
    """Report when each model server stopped responding to metric scrapes and when it recovered."""
    metrics = silence.compute_heartbeat_metrics(
        read_table(spark, data_dir, "access_log")
    )
    return build_alert_episodes(metrics, alert_rules, silence.HEARTBEAT_TICK_SECONDS)


def prediction_alerts(
    spark: SparkSession,
    data_dir: str,
    alert_rules: Sequence[AlertRule] = PREDICTION_RULES,
    expected_price: float = silence.EXPECTED_PREDICTION,
) -> DataFrame:
    """Report when each model's predictions stopped or drifted far from ``expected_price``."""
    metrics = silence.compute_prediction_metrics(
        read_table(spark, data_dir, "access_log"), expected_price
    )
    return build_alert_episodes(metrics, alert_rules, silence.PREDICTION_TICK_SECONDS)


def alert_history(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the alerts from the latest webhooks accepted by each model server."""
    unique_webhooks = read_table(spark, data_dir, "alert_webhooks").dropDuplicates(
        ["webhook_id"]
    )
    return webhooks.get_recent_alerts(webhooks.parse_webhooks(unique_webhooks), limit)


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Select distinct access log rows. Unlike ``dropDuplicates``, this allows filter pushdown."""
    access_log = read_table(spark, data_dir, "access_log")
    return access_log.select("line_id", "model_name", *columns).distinct()
