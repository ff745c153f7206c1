"""Tests for feature values, feature specs and the jobs that write feature tables."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_table,
    column,
    create_input_df,
    write_input_file,
    random_walk,
    records,
)
from tickwright.functions.sql import all_not_null
from tickwright.operators.features import (
    DEFAULT_SPEC,
    FeatureSpec,
    RowFilter,
    build_features,
    build_latest_features,
)
from tickwright.plans import features as jobs
from tickwright.sources.store import KeyedTable, SnapshotTable
from tickwright.sources.tables import read_table


def features_from_prices(spark, prices, spec=DEFAULT_SPEC):
    bars = [
        bar | {"price": price} for bar, price in zip(random_walk(len(prices)), prices)
    ]
    return build_features(
        create_input_df(spark, "market_bars", bars), spec, keep=RowFilter.ALL
    )


def test_default_features_drop_warmup_rows_and_last_row(spark):
    features_df = build_features(
        create_input_df(spark, "market_bars", random_walk(100))
    )
    assert column(features_df, "row_no", "row_no") == list(range(24, 99))
    assert len(features_df.drop("row_no").columns) == 73
    assert len(DEFAULT_SPEC.model_features) == 66


def test_column_names_match_feature_spec(spark):
    spec = FeatureSpec(lags=(2, 6), windows=(6, 12), horizon=3)
    features_df = build_features(
        create_input_df(spark, "market_bars", random_walk(100)).drop("market_cap"), spec
    )
    assert {"price_lag_2h", "volume_ratio_12h", "target_price_3h"} <= set(
        features_df.columns
    )
    assert not [
        name
        for name in features_df.columns
        if "momentum" in name or "market_cap" in name
    ]
    assert features_df.count() == 100 - 11 - 3


@pytest.mark.parametrize(
    "settings", [dict(lags=()), dict(windows=(0,)), dict(horizon=0)]
)
def test_feature_spec_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        FeatureSpec(**settings)


@pytest.mark.parametrize(
    "fill, expected", [(True, [None, 0, 0.1]), (False, [None] * 3)]
)
def test_pct_change_forward_fills_missing_price_when_enabled(spark, fill, expected):
    features_df = features_from_prices(
        spark, [100, None, 110], FeatureSpec(fill_prices=fill)
    )
    assert column(features_df, "price_pct_change_1h", "row_no") == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "forward, change", [(False, [1 / 11, -1 / 9]), (True, [0.1, -0.1])]
)
def test_labels_look_one_row_ahead(spark, forward, change):
    rows = records(
        features_from_prices(
            spark, [100, 110, 99], FeatureSpec(forward_return=forward)
        ),
        "row_no",
    )
    assert [row["target_price_1h"] for row in rows] == [110, 99, None]
    assert [row["target_pct_change_1h"] for row in rows] == pytest.approx(
        [*change, None]
    )
    assert [row["target_direction_1h"] for row in rows] == [1, 0, 0]


def test_constant_window_has_zero_std_after_spike(spark):
    last_row = records(features_from_prices(spark, [1e18] + [0.1] * 24), "row_no")[-1]
    assert (last_row["price_rolling_mean_24h"], last_row["price_rolling_std_24h"]) == (
        0.1,
        0.0,
    )
    assert last_row["price_position_24h"] is None


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    windows=st.sets(st.integers(1, 30), min_size=1, max_size=3),
    min_periods=st.sampled_from([None, None, 1, 3]),
    gaps=st.sets(st.integers(0, 79), max_size=3),
)
def test_rolling_statistics_match_pandas_for_any_windows(
    spark, windows, min_periods, gaps
):
    prices = [
        None if i in gaps else bar["price"] for i, bar in enumerate(random_walk(80))
    ]
    spec = FeatureSpec(
        lags=(1,), windows=tuple(sorted(windows)), min_periods=min_periods
    )
    features_pdf = pd.DataFrame(
        records(features_from_prices(spark, prices, spec), "row_no")
    )
    for n in windows:
        rolling = pd.Series(prices, dtype=float).rolling(
            n, min_periods=min(min_periods or n, n)
        )
        for statistic in ("mean", "std", "min", "max"):
            actual = features_pdf[f"price_rolling_{statistic}_{n}h"].astype(float)
            np.testing.assert_allclose(actual, rolling.agg(statistic), rtol=1e-6)


@pytest.mark.parametrize(
    "spec", [DEFAULT_SPEC, FeatureSpec((2, 13), (3, 5), 2, min_periods=1)]
)
def test_row_filters_keep_exactly_the_rows_without_nulls(spark, odd, spec):
    bars_df = read_table(spark, odd, "market_bars")
    unfiltered_df = build_features(bars_df, spec, keep=RowFilter.ALL)
    assert_same_table(
        build_features(bars_df, spec),
        unfiltered_df.where(all_not_null(unfiltered_df.columns)),
    )
    unlabelled_df = unfiltered_df.drop(*spec.target_columns())
    predictable_df = build_features(bars_df, spec, keep=RowFilter.PREDICTABLE)
    assert_same_table(
        predictable_df, unlabelled_df.where(all_not_null(unlabelled_df.columns))
    )


def test_features_have_no_leakage_from_future_rows_or_other_series(spark):
    base_bars = random_walk(60)
    extended_bars = (
        base_bars + random_walk(90, seed=5)[60:] + random_walk(70, coin="other", seed=6)
    )
    base_df, extended_df = (
        build_features(
            create_input_df(spark, "market_bars", bars), keep=RowFilter.PREDICTABLE
        )
        for bars in (base_bars, extended_bars[::-1])
    )
    assert_same_table(extended_df.where("coin_id = 'coin' AND row_no < 60"), base_df)


def test_latest_features_use_last_complete_row_regardless_of_age(spark):
    def make_bars_with_null_tail(first_null_row, coin):
        bars = random_walk(200, coin)
        return bars[:first_null_row] + [
            bar | dict(volume=None) for bar in bars[first_null_row:]
        ]

    valid_row_counts = {
        "intact": 200,
        "near": 190,
        "on_the_edge": 149,
        "far": 40,
        "never": 10,
    }
    bars_df = create_input_df(
        spark,
        "market_bars",
        [
            bar
            for coin, n in valid_row_counts.items()
            for bar in make_bars_with_null_tail(n, coin)
        ],
    )
    rows = records(build_latest_features(bars_df))
    expected = {coin: n - 1 for coin, n in valid_row_counts.items() if coin != "never"}
    assert {row["coin_id"]: row["row_no"] for row in rows} == expected
    assert all(
        row["features"][0] == random_walk(200)[row["row_no"]]["price"] for row in rows
    )


def test_feature_table_writes_snapshots_in_supported_formats(spark, tmp_path):
    data_dir = write_input_file(tmp_path, "market_bars", random_walk(40))
    output_dir = str(tmp_path / "out")
    csv_df = jobs.feature_table(spark, data_dir, output_dir, file_format="csv")
    assert_same_table(csv_df, jobs.feature_table(spark, data_dir, output_dir))
    write_input_file(tmp_path, "market_bars", random_walk(40, coin="other"))
    jobs.feature_table(spark, data_dir, output_dir)
    snapshots = jobs.get_feature_snapshots(spark, output_dir)
    assert [snapshots.read(commit.label).count() for commit in snapshots.commits()] == [
        15,
        30,
    ]
    assert "price_lag_1h" in snapshots.read().columns
    with pytest.raises(ValueError, match="unsupported"):
        jobs.feature_table(spark, data_dir, output_dir, file_format="orc")


def test_series_failing_quality_checks_are_excluded_and_reported(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path, "market_bars", random_walk(100) + random_walk(99, coin="short")
    )
    features_df = jobs.gated_feature_table(spark, data_dir, str(tmp_path))
    assert set(column(features_df, "coin_id")) == {"coin"}
    report = SnapshotTable(
        spark, tmp_path / "held_back", "coin_id string, failed_errors string", "json"
    )
    assert records(report.read()) == [
        dict(coin_id="short", failed_errors="row_count_check")
    ]


def test_feature_refresh_is_idempotent_and_matches_full_rebuild(spark, tmp_path):
    existing_bars = random_walk(120)
    fetched_at = existing_bars[-1]["ts"].replace(year=2026)
    backfill_without_price = existing_bars[60] | dict(
        price=None, extraction_time=fetched_at
    )
    new_bars = [
        bar | dict(extraction_time=fetched_at) for bar in random_walk(125)[120:]
    ]
    data_dir = write_input_file(
        tmp_path, "market_bars", [*existing_bars, backfill_without_price, *new_bars]
    )
    expected = build_features(read_table(spark, data_dir, "market_bars")).toArrow()
    for _ in range(2):
        refreshed_row_numbers = column(
            jobs.feature_refresh(spark, data_dir, str(tmp_path)), "row_no"
        )
        assert min(refreshed_row_numbers) == 61 + 25
        assert_same_table(
            KeyedTable(spark, tmp_path / "current_features", jobs.ROW_KEY).read(),
            expected,
        )


def test_head_sample_exports_rows_and_column_names(spark, tmp_path):
    jobs.head_sample(
        spark,
        write_input_file(tmp_path, "market_bars", random_walk(140)),
        str(tmp_path),
    )
    exported_pdf = pd.concat(map(pd.read_csv, tmp_path.glob("sample/*/*.csv")))
    column_names_pdf = pd.read_csv(next(tmp_path.glob("columns/*/*.csv")))
    assert sorted(exported_pdf.row_no) == list(range(24, 124))
    assert list(exported_pdf.columns) == list(column_names_pdf.name)


def test_candle_feature_job_writes_matching_csv_snapshot(spark, odd, tmp_path):
    features_df = jobs.candle_feature_job(spark, odd, str(tmp_path))
    assert_same_table(
        SnapshotTable(
            spark, tmp_path / "candles_raw", features_df.schema, "csv"
        ).read(),
        features_df,
    )
