"""Small tests with hand-computed expected results, and checks that query plans filter early."""

import math
import re

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    column,
    create_input_df,
    write_input_file,
    physical_plan,
    random_walk,
    records,
)
from tickwright.operators import charts
from tickwright.plans import features, monitoring, profiles
from tickwright.sources.tables import read_table


def collect_tuples(df, columns, *order_by):
    return [
        tuple(row[name] for name in columns.split()) for row in records(df, *order_by)
    ]


def write_prediction_logs(data_dir, *entries):
    """Write successful prediction logs from (offset in seconds, prediction, duration) tuples."""
    base_row = dict(
        model_name="m", endpoint="/predict", http_method="POST", status_code=200
    )
    rows = [
        dict(
            base_row,
            line_id=i,
            ts=at(seconds=offset_s),
            prediction=prediction,
            duration_s=duration_s,
        )
        for i, (offset_s, prediction, duration_s) in enumerate(entries)
    ]
    return write_input_file(data_dir, "access_log", rows + rows[-1:])


def test_compound_returns(spark, tmp_path):
    rows = [
        dict(
            coin_id="c",
            vs_currency="usd",
            ts=at(hours=i),
            price=price,
            market_cap=30.0,
            reported_return=reported_return,
        )
        for i, (price, reported_return) in enumerate(
            [(0.0, 0.5), (10.0, None), (99.0, -0.5)]
        )
    ]
    price_paths = features.compound_returns(
        spark, write_input_file(tmp_path, "candle_bars", rows)
    )
    assert column(price_paths, "simple_path_price", "ts") == pytest.approx(
        [15, 15, 7.5]
    )
    compounded_price = 10 * math.exp(0.5)
    assert column(price_paths, "path_market_cap", "ts") == pytest.approx(
        [3 * compounded_price, 3 * compounded_price, 30]
    )


def test_prediction_alerts_and_rate(spark, tmp_path):
    data_dir = write_prediction_logs(
        tmp_path, (30, 10.0, 0.1), (1830, 95_000.0, 0.1), (1920, 95_000.0, 0.1)
    )
    alerts = monitoring.prediction_alerts(spark, data_dir)
    assert collect_tuples(
        alerts, "rule_name pending_at firing_at resolved_at", "rule_name"
    ) == [
        ("no_predictions", at(minutes=11), at(minutes=26), at(minutes=31)),
        ("unusual_predictions", at(minutes=1), at(minutes=6), at(minutes=31)),
    ]
    counts = column(
        monitoring.prediction_rate(spark, data_dir), "n_predictions", "window_end"
    )
    assert counts == [1] * 12 + [2] * 8 + [1] * 2


def test_dashboard_forward_fills_predictions_and_filters_before_shuffle(
    spark, tmp_path
):
    data_dir = write_prediction_logs(
        tmp_path, (0, 5.0, 0.2), (3400, None, 0.2), (7200, 125.0, 0.2)
    )
    summary = {
        row["panel"]: row
        for row in records(monitoring.dashboard_summary(spark, data_dir))
    }
    assert summary["last_prediction"]["mean_value"] == (119 * 5 + 125) / 120
    # The first displayed point is at 3660 seconds, so the middle log entry falls in two windows.
    assert summary["predict_success_rate"]["sum_value"] == pytest.approx(3 / 300)
    assert (
        summary["latency_p50"]["n_points"],
        summary["latency_p50"]["max_value"],
    ) == (3, 0.175)
    plan = physical_plan(monitoring.dashboard_series(spark, data_dir))
    pre_shuffle_plan = re.search(
        r"Exchange hashpartitioning\([^\n]*line_id.*?FileScan", plan, re.S
    )[0]
    assert re.search("BroadcastHashJoin.*newest", pre_shuffle_plan)


def test_candle_scans_are_filtered_to_failed_fetches(spark, sample):
    failed_response = dict(
        response_id=1, endpoint="market_chart", http_status=429, fetched_at=at()
    )
    fetches = charts.choose_sources(
        charts.parse_charts(
            create_input_df(spark, "source_responses", [failed_response])
        )
    )
    plan = physical_plan(
        charts.extract_bars(fetches, read_table(spark, sample, "candle_bars"))
    )
    assert plan.count("FileScan") == plan.count("LeftSemi") > 0
    assert plan.count("FileScan") == len(
        re.findall(r"- Filter .*ts#\d+ >= .*ts#\d+ <= ", plan)
    )


def test_head_sample_uses_later_rows_when_early_rows_are_incomplete(spark, tmp_path):
    bars_with_nulls = [
        bar | {"volume": None} for bar in random_walk(150)
    ] + random_walk(400)[150:]
    data_dir = write_input_file(
        tmp_path, "market_bars", bars_with_nulls + random_walk(400, "whole")
    )
    assert len(assert_matches_sql(features.head_sample, spark, data_dir)) == 200


def test_latency_summaries(spark, tmp_path):
    data_dir = write_prediction_logs(
        tmp_path, (0, 1.0, 0.01), (1, 1.0, 0.5), (2, 1.0, 11.49)
    )
    assert monitoring.latency_summary(spark, data_dir).collect() == [
        ("m", 3, 3, 0, 4000, 11490)
    ]


def test_target_summary(spark, tmp_path):
    rising_bars = [bar | {"price": 100.0 + i} for i, bar in enumerate(random_walk(28))]
    summary = profiles.target_summary(
        spark, write_input_file(tmp_path, "market_bars", rising_bars)
    )
    actual = collect_tuples(
        summary, "column_name n_values mean_value std_value max_value", "column_name"
    )
    assert (actual[0], actual[-1]) == (
        ("price", 3, 125, 1, 126),
        ("target_price_1h", 3, 126, 1, 127),
    )
