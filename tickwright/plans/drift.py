"""Drift reports computed from the scoring request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.times import slot_start
from tickwright.operators import drift
from tickwright.operators.alerts import DRIFT_RULES, AlertRule, build_alert_episodes
from tickwright.operators.drift import DEFAULT_DRIFT, DriftSettings
from tickwright.operators.scoring import filter_valid_requests
from tickwright.session import checkpoint
from tickwright.sources.tables import read_table


def ood_flags(
    spark: SparkSession, data_dir: str, settings: DriftSettings = DEFAULT_DRIFT
) -> DataFrame:
    """Return each request's feature values with range and z-score out-of-distribution flags."""
    return _FlaggedRequests(spark, data_dir, settings).flags.select(
        *("request_id", "feature", "model_name", "ts", "feature_value"),
        *("range_ood", "z_ood", "is_ood", "ew_mean", "ew_std", "ood_ratio"),
    )


def drift_flag(
    spark: SparkSession, data_dir: str, settings: DriftSettings = DEFAULT_DRIFT
) -> DataFrame:
    """Return each model's drift status and outlier ratios after every request."""
    flagged = _FlaggedRequests(spark, data_dir, settings)
    return drift.compute_drift_per_request(
        flagged.requests, flagged.flags, settings, flagged.may_be_hot
    )


def ood_rate(
    spark: SparkSession, data_dir: str, settings: DriftSettings = DEFAULT_DRIFT
) -> DataFrame:
    """Compute each model's OOD values per second over five-minute windows sliding every minute."""
    per_tick = _FlaggedRequests(spark, data_dir, settings).per_tick(["model_name"])
    window_end = f"{slot_start('tick', drift.TICK_SECONDS)} AS window_end"
    windows = drift.compute_sliding_ood_rate(per_tick)
    return windows.selectExpr(
        "model_name", window_end, "n_values", "n_ood", "ood_per_second"
    )


def feature_value_series(
    spark: SparkSession,
    data_dir: str,
    settings: DriftSettings = DEFAULT_DRIFT,
    n_ticks: int = 60,
) -> DataFrame:
    """Return each feature's latest value and outlier ratio per minute.

    Covers the last ``n_ticks`` minutes of each model.
    """
    per_tick = _FlaggedRequests(spark, data_dir, settings).per_tick()
    return drift.get_latest_values_per_tick(per_tick, n_ticks)


def drift_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: DriftSettings = DEFAULT_DRIFT,
    alert_rules: Sequence[AlertRule] = DRIFT_RULES,
) -> DataFrame:
    """Evaluate drift rules every minute and return when each was pending, firing and resolved."""
    per_tick = _FlaggedRequests(spark, data_dir, settings).per_tick()
    metrics = drift.compute_drift_metrics(per_tick)
    return build_alert_episodes(
        metrics, alert_rules, drift.TICK_SECONDS, labels=["feature"]
    )


class _FlaggedRequests:
    """Valid, deduplicated scoring requests and the OOD flags for their feature values."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: DriftSettings):
        raw_requests = read_table(spark, data_dir, "scoring_requests")
        self.may_be_hot = drift.has_hot_model(raw_requests, settings)
        self.requests = filter_valid_requests(raw_requests).dropDuplicates(
            ["request_id"]
        )
        self.requests = checkpoint(self.requests)
        ranges = read_table(spark, data_dir, "feature_ranges")
        cold, hot = map(
            drift.feature_values, drift.split_hot_models(self.requests, settings)
        )
        self._quiet = drift.flag_values(cold, ranges, settings, may_be_hot=False)
        self._busy = drift.flag_values(
            hot, ranges, settings, may_be_hot=self.may_be_hot
        )
        self.flags = self._quiet.unionByName(self._busy)

    def per_tick(self, keys: Sequence[str] = drift.FEATURE_KEY) -> DataFrame:
        """Apply ``aggregate_flags_per_tick`` before the hot/cold union to avoid a shuffle."""
        cold, hot = (
            drift.aggregate_flags_per_tick(flags, keys)
            for flags in (self._quiet, self._busy)
        )
        return cold.unionByName(hot)
