"""Example-based tests for drift statistics, latency quantiles and alert hold durations."""

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    column,
    create_input_df,
    metric_scrapes,
    write_input_file,
    records,
)
from tickwright.operators import drift, traffic
from tickwright.operators.alerts import AlertRule
from tickwright.plans.drift import drift_alerts
from tickwright.plans.monitoring import service_down_alerts


def collect_drift_flags(spark, values, **settings):
    requests = [
        dict(request_id=i, model_name="m", ts=at(), features={"x": x})
        for i, x in enumerate(values)
    ]
    values_df = drift.feature_values(
        create_input_df(spark, "scoring_requests", requests)
    )
    ranges_df = create_input_df(spark, "feature_ranges", [])
    return records(
        drift.flag_values(values_df, ranges_df, drift.DriftSettings(**settings)),
        "request_id",
    )


def test_ood_flag_uses_statistics_of_preceding_values(spark):
    rows = collect_drift_flags(spark, [100, 101, 101, 100, 150])
    expected_means = [100, 100.01, 100.0199, 100.019701, 100.519504]
    expected_stds = [0, 0.1, 0.14036, 0.139671, 4.999962]
    assert [row["ew_mean"] for row in rows] == pytest.approx(expected_means, abs=1e-6)
    assert [row["ew_std"] for row in rows] == pytest.approx(expected_stds, abs=1e-6)
    assert [row["is_ood"] for row in rows] == [False, False, True, False, True]


def test_values_are_not_flagged_during_warmup(spark):
    rows = collect_drift_flags(spark, [100, 101, 101, 100, 150], warmup=3)
    assert [row["is_ood"] for row in rows] == [False, False, False, False, True]


def test_constant_values_have_exactly_zero_std(spark):
    assert {
        (row["ew_mean"], row["ew_std"])
        for row in collect_drift_flags(spark, [0.1] * 300)
    } == {(0.1, 0)}


def test_latency_quantiles_interpolate_within_their_bucket(spark):
    log_rows = [
        dict(
            line_id=i, model_name="m", ts=at(), endpoint="/predict", duration_s=seconds
        )
        for i, seconds in enumerate([0.02, 0.04, 0.2, 0.3, 0.6])
    ]
    slot_counts_df = traffic.aggregate_slot_counts(
        create_input_df(spark, "access_log", log_rows), **traffic.LATENCY_COUNTS
    )
    windows = records(
        traffic.compute_latency_quantiles(
            traffic.aggregate_sliding_windows(slot_counts_df)
        ),
        "window_end",
    )
    assert [row["window_end"] for row in windows] == [
        at(seconds=30 * i) for i in range(1, 11)
    ]
    assert (windows[0]["p50"], windows[0]["p95"]) == pytest.approx((0.175, 0.6875))


def test_alert_fires_only_after_hold_duration(spark, tmp_path):
    data_dir = write_input_file(tmp_path, "access_log", metric_scrapes(0, 100, 220))
    episodes = records(service_down_alerts(spark, data_dir), "pending_at")
    transition_times = [
        [row[name] for name in ("pending_at", "firing_at", "resolved_at")]
        for row in episodes
    ]
    assert transition_times == [
        [at(seconds=60), None, at(seconds=120)],
        [at(seconds=150), at(seconds=210), None],
    ]
    zero_hold_rules = [AlertRule("down", "silent", 0, hold_seconds=0, severity="page")]
    firing_times = column(
        service_down_alerts(spark, data_dir, zero_hold_rules), "firing_at", "pending_at"
    )
    assert firing_times == [at(seconds=60), at(seconds=150)]


def test_far_future_timestamp_does_not_generate_dense_time_grid(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path, "access_log", metric_scrapes(0, 10, 200_000_000_000)
    )
    assert column(service_down_alerts(spark, data_dir), "firing_at") == [
        at(seconds=120)
    ]


def test_outlier_burst_triggers_ood_spike_alert(spark, tmp_path):
    feature_names = [f"f{i}" for i in range(40)]
    ranges = [
        dict(feature=name, low_bound=0.0, high_bound=1.0) for name in feature_names
    ]
    timestamps = [at(seconds=3 * i) for i in range(200)] + [at(minutes=30)]
    requests = [
        dict(
            request_id=i,
            model_name="m",
            ts=ts,
            reset_no=0,
            features=dict.fromkeys(feature_names, 2.0),
        )
        for i, ts in enumerate(timestamps)
    ]
    write_input_file(tmp_path, "feature_ranges", ranges)
    alerts = assert_matches_sql(
        drift_alerts, spark, write_input_file(tmp_path, "scoring_requests", requests)
    )
    (spike_alert,) = (
        row for row in alerts.to_pylist() if row["rule_name"] == "ood_spike"
    )
    assert [
        spike_alert[name] for name in ("pending_at", "firing_at", "resolved_at")
    ] == [at(minutes=minute) for minute in (4, 9, 12)]
