"""Tests comparing sketch-based and range-narrowing profiles with brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    NAN,
    at,
    write_input_file,
    records,
    run_sql,
    sample_dir,
    run_reference_sql,
)
from tickwright.operators import profile
from tickwright.operators.features import DEFAULT_SPEC
from tickwright.plans.monitoring import approx_latency_percentiles
from tickwright.plans.profiles import approx_distinct_profile, approx_feature_quantiles


def is_within_rank_tolerance(estimate, values, quantile):
    sorted_values, n = sorted(values), len(values)
    lower = sorted_values[max(math.floor((quantile - 0.005) * n), 1) - 1]
    upper = sorted_values[min(math.ceil((quantile + 0.005) * n), n) - 1]
    epsilon = 1e-9 * max(abs(lower), abs(upper))
    return lower - epsilon <= estimate <= upper + epsilon


@pytest.mark.parametrize("n", [0, 1, 4_001, 30_002])
def test_summary_quartiles_are_exact(spark, n):
    rng = np.random.default_rng(n)
    columns = {
        "smooth": rng.normal(size=n),
        "heavy_tail": np.exp(rng.normal(0, 8, size=n)),
        "flags": rng.integers(0, 2, size=n).astype(float),
        "two_halves": np.where(np.arange(n) < n // 2, -1e9, 1e9),
        "rising": np.arange(n, dtype=float),
        "constant": np.full(n, 0.1),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(5)
    summary = records(profile.summarize_columns(df, list(columns)))
    assert {row["column_name"]: row["n_values"] for row in summary} == dict.fromkeys(
        columns, n
    )
    for row in summary:
        values = columns[row["column_name"]]
        expected = [None] * 3
        if n:
            expected = pytest.approx(
                np.quantile(values, [0.25, 0.5, 0.75]).tolist(), rel=1e-12
            )
        assert [row["p25"], row["p50"], row["p75"]] == expected
        if row["column_name"] == "constant":
            assert row["std_value"] == (0 if n > 1 else None)


@pytest.mark.parametrize("scale", [None, "sf0.01"])
def test_approx_feature_quantiles_are_within_rank_tolerance(spark, odd, scale):
    data_dir = sample_dir(scale) if scale else odd
    table = run_reference_sql("feature_table", data_dir)
    columns = dict(zip(DEFAULT_SPEC.engineered, zip(*table["engineered"].to_pylist())))
    rows = records(approx_feature_quantiles(spark, data_dir))
    assert len(rows) == 69 * 5
    for row in rows:
        values = (
            columns.get(row["column_name"]) or table[row["column_name"]].to_pylist()
        )
        assert row["n_values"] == len(values)
        assert is_within_rank_tolerance(row["estimate"], values, row["pct"] / 100)


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, tmp_path):
    durations = np.random.default_rng(3).lognormal(size=20_000).tolist()
    base_line = dict(
        model_name="m", logged_at=at(), http_method="POST", endpoint="/predict"
    )
    log_lines = [
        dict(base_line, line_id=i, ts=at(minutes=59 + (i < 3)), duration_s=duration)
        for i, duration in enumerate([*durations, None, NAN])
    ]
    data_dir = write_input_file(tmp_path, "access_log", log_lines + log_lines[:500])
    hourly_rows = records(approx_latency_percentiles(spark, data_dir), "hour_start")
    request_counts = [(row["hour_start"], row["n_requests"]) for row in hourly_rows]
    assert request_counts == [(at(), 19_997), (at(hours=1), 3)]
    for row, values in zip(hourly_rows, (durations[3:], durations[:3])):
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert is_within_rank_tolerance(row[name], values, quantile)


@pytest.mark.parametrize("scale", [None, "sf0.1"])
def test_distinct_estimates_are_within_five_percent(spark, odd, scale):
    data_dir = sample_dir(scale) if scale else odd
    for row in records(approx_distinct_profile(spark, data_dir)):
        name = row["column_name"]
        exact_sql = f"""SELECT count({name}) AS n, count(DISTINCT {name}) AS different FROM market_bars
            WHERE vs_currency = '{row["vs_currency"]}' AND {name}::VARCHAR NOT LIKE '%nan'"""
        (expected,) = run_sql(exact_sql, data_dir).to_pylist()
        assert row["n_values"] == expected["n"]
        assert row["distinct_estimate"] == pytest.approx(
            expected["different"], rel=0.05, abs=2
        )


def test_distinct_estimate_is_invariant_to_duplicates_and_partitioning(spark):
    base_df = spark.range(0, 70_000, numPartitions=1).selectExpr("'a' AS k", "id")
    variants = (
        base_df,
        base_df.repartition(7),
        base_df.union(base_df.orderBy("id", ascending=False)),
    )
    estimates = {
        records(profile.approx_distinct_counts(df, "k"))[0]["distinct_estimate"]
        for df in variants
    }
    assert len(estimates) == 1


def test_zero_and_negative_zero_count_as_one_distinct_value(spark):
    zeros_df = spark.createDataFrame(pa.table(dict(k=["a"] * 2, x=[0.0, -0.0])))
    assert (
        records(profile.approx_distinct_counts(zeros_df, "k"))[0]["distinct_estimate"]
        == 1
    )
