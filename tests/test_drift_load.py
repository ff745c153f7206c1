"""Low- and high-traffic models use different query plans but produce the same drift metrics."""

import re

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    write_input_file,
    physical_plan,
    records,
    settings,
)
from tickwright.operators.sequences import BLOCK_ROWS_SETTING
from tickwright.plans.drift import ood_rate


@pytest.fixture
def logged(spark, tmp_path):
    """Write one feature range; return a function that writes requests and returns the data dir."""
    write_input_file(
        tmp_path, "feature_ranges", [dict(feature="x", low_bound=0.0, high_bound=5.0)]
    )
    return lambda requests: write_input_file(tmp_path, "scoring_requests", requests)


def scoring_request(request_id, model_name, **features):
    return dict(
        request_id=request_id, model_name=model_name, ts=at(), features=features
    )


def test_low_traffic_partition_count_scales_with_request_volume(spark, logged):
    n_tasks = spark.sparkContext.defaultParallelism + 3
    data_dir = logged(
        [scoring_request(i, f"model-{i}", x=1.0, y=2.0) for i in range(4 * n_tasks)]
    )
    with settings(spark, {BLOCK_ROWS_SETTING: 2}):
        plan = physical_plan(ood_rate(spark, data_dir))
    assert re.search(rf"Exchange hashpartitioning\(model_name#\d+, {n_tasks}\)", plan)
    assert (
        len(re.findall(r"Exchange hashpartitioning\(model_name#\d+, feature#", plan))
        == 1
    )


def test_edge_case_requests_are_counted_consistently_at_low_and_high_traffic(
    spark, logged
):
    high_traffic = [scoring_request(i, None, x=9.0, y=1.0) for i in range(3)]
    low_traffic = [
        scoring_request(3, "quiet", x=9.0),
        scoring_request(4, "quiet", x=None),
        scoring_request(5, "empty"),
    ]
    with settings(spark, {BLOCK_ROWS_SETTING: 5}):
        rates = records(
            ood_rate(
                spark,
                logged([*high_traffic, high_traffic[0], *low_traffic, *low_traffic]),
            ),
            "model_name",
        )
    counts = [(row["model_name"], row["n_values"], row["n_ood"]) for row in rates]
    assert counts == [("quiet", 1, 1)] * 5 + [(None, 6, 3)] * 5


def test_ood_rate_aggregates_per_model_without_grouping_by_feature(spark, logged):
    high_traffic = [scoring_request(i, None, x=9.0, y=1.0) for i in range(3)]
    low_traffic = [
        scoring_request(3, "quiet", x=9.0, y=1.0),
        scoring_request(4, "quiet", x=None),
        scoring_request(5, "empty"),
    ]
    with settings(spark, {BLOCK_ROWS_SETTING: 5}):
        rates_df = ood_rate(spark, logged([*high_traffic, *low_traffic, *low_traffic]))
        plan = physical_plan(rates_df)
        rows = records(rates_df, "model_name")
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    assert grouping_keys and not any("feature#" in keys for keys in grouping_keys)
    counts = [(row["model_name"], row["n_values"], row["n_ood"]) for row in rows]
    assert counts == [("quiet", 2, 1)] * 5 + [(None, 6, 3)] * 5


def test_ood_rate_returns_no_rows_for_empty_log(spark, logged):
    assert len(assert_matches_sql(ood_rate, spark, logged([]))) == 0
