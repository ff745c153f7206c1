"""Tests for the daily pipeline: stages, failure handling, retries and the final retraining step."""

import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_table,
    at,
    write_input_file,
    random_walk,
    records,
    scanned_tables,
    settings,
    run_reference_sql,
)
from tickwright.operators.charts import CHART_ARRAYS
from tickwright.operators.quality import QualityRules
from tickwright.operators.sequences import BLOCK_ROWS_SETTING
from tickwright.plans import daily
from tickwright.sources.store import AppendTable


def stop(*_, **__):
    raise RuntimeError("stopped by the test")


def chart_response(response_id, bars):
    """Build a successful synthetic chart response containing the given bars."""
    chart = {
        array_name: [[bar["ts"].timestamp() * 1000, bar[measure]] for bar in bars]
        for measure, array_name in CHART_ARRAYS.items()
    }
    response = dict(
        response_id=response_id, endpoint="market_chart", fetched_at=at(days=7)
    )
    return bars[0] | response | dict(http_status=200, payload=json.dumps(chart))


@pytest.fixture
def awkward(spark, tmp_path):
    """Write inputs for four edge-case runs: null ID, duplicate, no features and candle fallback."""
    bars = random_walk(120)
    responses = [chart_response(response_id, bars) for response_id in (None, 1, 1)]
    responses.append(chart_response(2, [bar | {"price": 1.0} for bar in bars]))
    responses.append(chart_response(3, bars) | {"payload": None})
    write_input_file(
        tmp_path,
        "candle_bars",
        [*bars, *bars, bars[0] | {"coin_id": None}, {"coin_id": "coin"}],
    )
    return write_input_file(tmp_path, "source_responses", responses)


def test_etl_reuses_computed_statistics_without_rescanning(spark, odd, tmp_path):
    with scanned_tables(spark) as scans:
        assert_matches_sql(daily.daily_etl_job, spark, odd, tmp_path)
    assert [
        scans.count(name) for name in ("candle_bars", "raw_snapshots", "features")
    ] == [2, 2, 4]
    manifest = AppendTable(spark, tmp_path / "feature_manifest").read()
    assert manifest.columns == [
        "response_id",
        "n_rows",
        "first_ts",
        "last_ts",
        "content_hash",
    ]


def test_records_runs_with_null_ids_duplicate_ids_or_no_features(spark, awkward):
    runs = records(daily.daily_etl_job(spark, awkward), "response_id")
    assert [
        (r["response_id"], r["outcome"], r["raw_rows"], r["processed_rows"])
        for r in runs
    ] == [
        *[(1, "completed", 240, 215)] * 4,
        (2, "completed", 120, 0),
        (3, "completed", 120, 95),
        (None, "gate_failed", None, None),
    ]
    expected_mean = np.mean([bar["price"] for bar in random_walk(120)[24:-1]])
    assert [run["price_mean"] for run in runs[4:]] == [
        None,
        pytest.approx(expected_mean),
        None,
    ]


@pytest.mark.parametrize(("block_rows", "expected"), [(239, True), (240, False)])
def test_run_exceeding_block_size_is_flagged_as_potential_hot_key(
    spark, awkward, monkeypatch, block_rows, expected
):
    def raise_with_flag(*_, may_be_hot):
        raise RuntimeError(f"may_be_hot={may_be_hot}")

    monkeypatch.setattr(daily, "build_features", raise_with_flag)
    expected_error = pytest.raises(RuntimeError, match=f"may_be_hot={expected}")
    with settings(spark, {BLOCK_ROWS_SETTING: block_rows}), expected_error:
        daily.daily_etl_job(spark, awkward)


def test_profile_totals_identify_profiled_runs(spark, awkward):
    with scanned_tables(spark) as scans:
        profiles = records(daily.daily_profile_job(spark, awkward))
    assert [scans.count(name) for name in ("features", "profiles")] == [4, 2]
    non_null_counts = {(row["response_id"], row["non_null_count"]) for row in profiles}
    assert non_null_counts == {(1, 215), (2, 0), (3, 95)}


def test_profiles_null_duplicate_and_empty_groups(spark):
    rows = [
        (1, "a", 4.0, None),
        (1, None, None, None),
        (1, "a", 0.0, None),
        (None, "b", 9.0, 9),
    ]
    df = spark.createDataFrame(rows, "k int, word string, x double, blank int")
    groups = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    profiles = daily.profile.group_profiles(df, groups)
    stat_columns = [
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    ]
    assert profiles.columns[-8:] == ["categories", *stat_columns]

    columns = ["k", "column_name", "null_count", "total_missing", *stat_columns]
    actual = [
        [row[name] for name in columns] for row in records(profiles, "k", "column_no")
    ]
    null_stats = [None] * len(stat_columns)
    assert actual == [
        *[[1, "word", 1, 5, *null_stats]] * 2,
        *[[1, "x", 1, 5, 2.0, pytest.approx(math.sqrt(8)), 0.0, 1.0, 2.0, 3.0, 4.0]]
        * 2,
        *[[1, "blank", 3, 5, *null_stats]] * 2,
        *(
            [k, name, 0, 0, *null_stats]
            for k in (2, None)
            for name in ("word", "x", "blank")
        ),
    ]


def test_retry_completes_failed_batch_before_processing_new_responses(
    spark, odd, tmp_path, monkeypatch
):
    responses = pq.read_table(f"{odd}/source_responses.parquet")
    write_input_file(
        tmp_path, "candle_bars", pq.read_table(f"{odd}/candle_bars.parquet")
    )
    data_dir = write_input_file(tmp_path, "source_responses", responses[:50])
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(daily, "build_features", stop)
        daily.daily_etl_job(spark, data_dir, str(output_dir))
    assert AppendTable(spark, output_dir / "raw_snapshots").commits()
    assert not AppendTable(spark, output_dir / "etl_runs").commits()

    write_input_file(tmp_path, "source_responses", responses[50:])
    runs = assert_matches_sql(
        daily.daily_etl_job, spark, data_dir, output_dir
    ).to_pylist()

    def read_output(table_name):
        return AppendTable(spark, output_dir / table_name).read()

    assert_same_table(
        read_output("raw_snapshots").drop("snapshot_name"),
        run_reference_sql("extract_job", data_dir),
    )
    processed_counts = {
        run["response_id"]: run["processed_rows"]
        for run in runs
        if run["processed_rows"]
    }
    assert read_output("features").count() == sum(processed_counts.values())
    assert {
        r["response_id"]: r["n_rows"] for r in records(read_output("feature_manifest"))
    } == processed_counts
    assert read_output("profiles").count() == 73 * sum(
        run["outcome"] == "completed" for run in runs
    )
    assert read_output("validation_reports").count() == sum(
        bool(run["data_source"]) for run in runs
    )
    assert list(output_dir.glob("samples/*/*.csv"))


def test_profiling_failure_is_non_fatal_and_profiles_are_backfilled(
    spark, odd, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(daily.profile, "group_profiles", stop)
        runs = assert_matches_sql(daily.daily_etl_job, spark, odd, tmp_path).to_pandas()
    assert not AppendTable(spark, tmp_path / "profiles").commits()

    profiles = daily.daily_profile_job(spark, odd, str(tmp_path)).toArrow().to_pandas()
    features = AppendTable(spark, tmp_path / "features").read().drop("row_no")
    features_pdf = features.toArrow().to_pandas()
    completed_runs = runs.query("outcome == 'completed'")
    totals = {
        row["response_id"]: row
        for row in records(AppendTable(spark, tmp_path / "profile_totals").read())
    }
    assert len(profiles) == 73 * len(completed_runs) and len(totals) == len(
        completed_runs
    )
    for run in completed_runs.itertuples():
        run_profile = profiles[profiles.response_id == run.response_id].set_index(
            "column_name"
        )
        assert (
            set(run_profile.non_null_count)
            == {run.processed_rows}
            == {totals[run.response_id]["n_rows"]}
        )
        numeric_features = (
            features_pdf[features_pdf.response_id == run.response_id]
            .iloc[:, 1:]
            .select_dtypes("number")
        )
        expected = numeric_features.describe().T.drop(columns="count")
        actual = run_profile.loc[expected.index, "mean_value":"max_value"]
        np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-9)
        categories = {
            entry["category"]: entry for entry in totals[run.response_id]["categories"]
        }
        assert categories["base"]["columns"] == ["ts", "price", "market_cap"]

    groups = features.select("response_id").distinct()
    baseline_profiles = daily.profile.group_profiles(features, groups).toArrow()
    with settings(spark, {BLOCK_ROWS_SETTING: 20}):
        assert_same_table(
            daily.profile.group_profiles(features, groups), baseline_profiles
        )


def test_sampling_failure_aborts_run_and_retry_succeeds(
    spark, odd, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(daily, "_sample", stop)
        daily.daily_etl_job(spark, odd, str(tmp_path))
    assert_matches_sql(daily.daily_etl_job, spark, odd, tmp_path)
    assert list(tmp_path.glob("samples/*/*.csv"))


def test_retraining_excludes_data_that_fails_quality_gate(spark, sample):
    assert (
        daily.daily_retrain_job(
            spark, sample, rules=QualityRules(min_rows=10**6)
        ).count()
        == 0
    )
