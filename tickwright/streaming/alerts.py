"""Streaming ingestion of alert notifications."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import webhooks
from tickwright.session import run_concurrently, resolve_output_dir
from tickwright.sources.store import AppendTable
from tickwright.sources.tables import read_table_stream
from tickwright.streaming.episodes import EpisodeSpec
from tickwright.streaming.runner import append_stream, deduplicate_stream


def alert_log_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the alerts from each notification to ``alert_log``.

    All notifications are stored in ``notifications``, and malformed ones in ``rejected_webhooks``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    notifications = _read_notification_stream(spark, data_dir)
    log_table = AppendTable(
        spark, f"{base_dir}/alert_log", webhooks.explode_alerts(notifications).schema
    )
    rejected_table = AppendTable(spark, f"{base_dir}/rejected_webhooks")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            spark,
            partial(log_table.append, webhooks.explode_alerts(batch_df), label),
            partial(rejected_table.append, webhooks.rejected_webhooks(batch_df), label),
        )

    append_stream(notifications, f"{base_dir}/notifications", process_batch)
    return log_table.read()


def alert_groups_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_seconds: int = webhooks.INCIDENT_GAP_SECONDS,
) -> DataFrame:
    """Maintain ``incidents`` by sessionizing firing alerts per name and severity.

    ``gap_seconds`` is the inactivity gap that separates incidents.
    """
    incident_spec = EpisodeSpec(
        "incidents",
        partial(webhooks.incidents, gap_seconds=gap_seconds),
        slot_keys=webhooks.INCIDENT_KEY,
        slot_time="slot_start",
        keys=webhooks.INCIDENT_KEY,
        start="first_at",
        end="last_at",
        reach_seconds=gap_seconds,
    )
    slots = webhooks.aggregate_firing_alerts(
        _read_notification_stream(spark, data_dir), gap_seconds
    )
    return incident_spec.follow(slots, resolve_output_dir(spark, output_dir))


def _read_notification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_webhooks = read_table_stream(spark, data_dir, "alert_webhooks")
    return webhooks.parse_webhooks(deduplicate_stream(raw_webhooks, "webhook_id"))
