"""Streaming scoring of single prediction requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.sql import named
from tickwright.operators import scoring
from tickwright.operators.drift import DEFAULT_DRIFT, FEATURE_KEY, DriftSettings
from tickwright.session import run_concurrently, resolve_output_dir
from tickwright.sources.store import AppendTable, KeyedTable
from tickwright.sources.tables import read_table, read_table_stream
from tickwright.streaming.drift import DriftTracker
from tickwright.streaming.runner import append_stream, deduplicate_stream

_RESPONSE_SCHEMA = """request_id bigint, model_name string, ts timestamp, outcome string,
    bundle_id bigint, prediction double"""
_ACTIVITY_SCHEMA = """model_name string, n_predictions bigint,
    latest struct<ts: timestamp, request_id: bigint, prediction: double>"""


def scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: DriftSettings = DEFAULT_DRIFT,
) -> DataFrame:
    """Score deduplicated requests with each model's latest bundle and monitor feature drift.

    ``predictions`` is append-only, with one row per request. Rejected requests are also written to
    ``rejected_requests``. ``model_activity`` holds each model's prediction count and latest
    prediction. A request's ``n_ood`` comes from the drift tables, which late requests may update.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    feature_ranges = read_table(spark, data_dir, "feature_ranges")
    tracker = DriftTracker(base_dir, feature_ranges, FEATURE_KEY, settings)
    predictions_table = AppendTable(spark, f"{base_dir}/predictions", _RESPONSE_SCHEMA)
    rejections_table = AppendTable(spark, f"{base_dir}/rejected_requests")
    activity_table = KeyedTable(
        spark, f"{base_dir}/model_activity", ["model_name"], _ACTIVITY_SCHEMA
    )

    def score_and_write(requests: DataFrame, batch_label: str) -> None:
        # Reload bundles every micro-batch to pick up newly saved models without a restart.
        bundles = read_table(spark, data_dir, "model_bundles")
        responses = predictions_table.append(
            scoring.score_requests(requests, bundles), batch_label
        )
        rejected = responses.where("outcome != 'scored'").withColumnRenamed(
            "outcome", "reason"
        )
        rejections_table.append(rejected.drop("bundle_id", "prediction"), batch_label)
        activity_table.upsert(
            _compute_activity_updates(activity_table.read(), responses), batch_label
        )

    def process_batch(requests: DataFrame, batch_label: str) -> None:
        update_drift = partial(
            tracker.update, scoring.filter_valid_requests(requests), batch_label
        )
        run_concurrently(
            spark, partial(score_and_write, requests, batch_label), update_drift
        )

    request_stream = read_table_stream(spark, data_dir, "scoring_requests")
    single_requests = request_stream.where(f"NOT {scoring.IS_BATCH_REQUEST}").drop(
        "instances"
    )
    append_stream(
        deduplicate_stream(single_requests, "request_id"),
        f"{base_dir}/requests",
        process_batch,
    )

    ood_counts = (
        tracker.flags.read()
        .where("is_ood")
        .groupBy("request_id")
        .agg(*named(n="count(*)"))
    )
    responses = predictions_table.read()
    n_ood_expr = "IF(outcome = 'scored', int(coalesce(n, 0)), NULL) AS n_ood"
    return responses.join(ood_counts, "request_id", "left").selectExpr(
        *responses.columns, n_ood_expr
    )


def _compute_activity_updates(
    current_activity: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return updated activity totals for models with a scored request in ``responses``."""
    new_activity = responses.where("outcome = 'scored'").selectExpr(
        "model_name",
        "1L AS n_predictions",
        "struct(ts, request_id, prediction) AS latest",
    )
    combined = current_activity.selectExpr("*", "false AS is_new").unionByName(
        new_activity.selectExpr("*", "true AS is_new")
    )
    agg_exprs = named(
        n_predictions="sum(n_predictions)", latest="max(latest)", changed="any(is_new)"
    )
    return (
        combined.groupBy("model_name").agg(*agg_exprs).where("changed").drop("changed")
    )
