"""Tests that hot-key splitting preserves results and that physical plans stay scalable."""

import re

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    write_input_file,
    physical_plan,
    settings,
    side_by_side,
)
from tickwright.catalog import discover_jobs
from tickwright.functions.sql import named
from tickwright.operators.joins import look_up
from tickwright.operators.sequences import BLOCK_ROWS_SETTING

JOBS = discover_jobs()

# Block sizes small enough to produce hot keys in the edge-case tables regardless of core count.
SPLITTING_BLOCK_ROWS = {
    "candle_feature_job": 7,
    "compound_returns": 7,
    "distribution_profile": 9,
    "drift_flag": 4,
    "extract_job": 5,
    "feature_refresh": 9,
    "lag_features": 9,
    "model_versions": 2,
    "numeric_summary": 18,
    "standard_scale": 9,
}


@pytest.fixture(scope="module")
def compared(request, spark, odd):
    def assert_job_matches_sql(job_name):
        session = spark.newSession()
        session.conf.set(BLOCK_ROWS_SETTING, SPLITTING_BLOCK_ROWS[job_name])
        assert_matches_sql(JOBS[job_name], session, odd)

    with side_by_side(request, "splitting", assert_job_matches_sql) as futures:
        yield futures


@pytest.mark.parametrize("splitting", SPLITTING_BLOCK_ROWS)
def test_hot_key_splitting_preserves_results(compared, splitting):
    compared[splitting].result()


def test_active_requests_matches_sql_when_skewed_minute_is_split(spark, tmp_path):
    log_rows = [
        dict(
            line_id=i,
            model_name="m",
            ts=at(seconds=i * 7 % 90),
            duration_s=i % 13 * 1.3,
        )
        for i in range(200)
    ]
    with settings(spark, {BLOCK_ROWS_SETTING: 8}):
        assert_matches_sql(
            JOBS["active_requests"],
            spark,
            write_input_file(tmp_path, "access_log", log_rows),
        )


def test_lookup_join_splits_skewed_partition_between_aggregations(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 9 > 0, 0, id) AS k", "id"
    )
    max_ids_df = skewed_df.groupBy("k").agg(*named(top="max(id)"))
    with settings(spark, skew_join_conf):
        gaps_df = (
            look_up(skewed_df, max_ids_df, ["k"])
            .groupBy("k")
            .agg(*named(gap="sum(top - id)"))
        )
        gaps_df.collect()
        assert "skew=true" in physical_plan(gaps_df)


def test_derived_features_use_one_shuffle_and_one_sort(spark, sample):
    plan = physical_plan(JOBS["derived_features"](spark, sample))
    assert len(re.findall(r"\bExchange\b", plan)) == 1
    assert len(re.findall(r"\bSort\b", plan)) == 1


@pytest.mark.parametrize("name", ["time_split"])
def test_downstream_steps_reuse_first_shuffle(spark, sample, name):
    assert (
        len(re.findall(r"\bExchange\b", physical_plan(JOBS[name](spark, sample)))) == 1
    )


def test_unselected_features_are_pruned(spark, sample):
    assert "lag(" not in physical_plan(JOBS["calendar_features"](spark, sample))


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        physical_plan(JOBS["performance_gate"](spark, sample)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "GreaterThanOrEqual(ts," in physical_plan(
            JOBS["lookback_bars"](spark, sample)
        )
        plan = physical_plan(JOBS["latency_summary"](spark, sample))
    assert "EqualTo(endpoint,/predict)" in plan
    assert "logged_at" not in plan


@pytest.mark.parametrize(
    "name", ["time_split", "dataset_stats", "drift_flag", "active_requests"]
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(spark, sample, name):
    plan = physical_plan(JOBS[name](spark, sample))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|EvalPython|InPandas", plan
    )
