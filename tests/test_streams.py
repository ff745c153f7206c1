"""Tests that streams match batch results across restarts, failures and out-of-order data."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    at,
    column,
    metric_scrapes,
    write_input_file,
    records,
    settings,
    side_by_side,
)
from tickwright.catalog import discover_jobs
from tickwright.sources.store import AppendTable, KeyedTable
from tickwright.sources.tables import FILES_PER_TRIGGER_SETTING, read_table_stream
from tickwright.streaming.alerts import alert_groups_stream, alert_log_stream
from tickwright.streaming.runner import deduplicate_stream
from tickwright.streaming.scoring import scoring_stream
from tickwright.streaming.traffic import request_rate_stream, silence_gaps_stream

SOURCES = {
    "alert_groups_stream": "alert_webhooks",
    "alert_log_stream": "alert_webhooks",
    "api_alerts_stream": "access_log",
    "chart_ingest_stream": "source_responses",
    "drift_status_stream": "scoring_requests",
    "hourly_bars_stream": "market_bars",
    "latency_quantiles_stream": "access_log",
    "prediction_histogram_stream": "access_log",
    "range_ood_stream": "scoring_requests",
    "request_rate_stream": "access_log",
    "scoring_stream": "scoring_requests",
    "silence_gaps_stream": "access_log",
}


@pytest.fixture(scope="module", autouse=True)
def one_file_per_batch(spark):
    with settings(
        spark, {FILES_PER_TRIGGER_SETTING: 1, "spark.sql.shuffle.partitions": 2}
    ):
        yield


def with_static_tables(odd, base_dir):
    for name in ("model_bundles", "feature_ranges"):
        write_input_file(
            base_dir / "tables", name, pq.read_table(f"{odd}/{name}.parquet")
        )
    return base_dir / "tables"


@pytest.fixture
def data(odd, tmp_path):
    return with_static_tables(odd, tmp_path)


def split_into_batches(table):
    """Split a table into three time-ordered batches, assigning about 20% of rows at random."""
    rng = random.Random(4)
    table = table.sort_by("ts" if "ts" in table.column_names else "fetched_at")
    n = len(table)
    batch_ids = [
        rng.randrange(3) if rng.random() < 0.2 else 3 * i // n for i in range(n)
    ]
    return [
        table.filter([assigned_id == batch_id for assigned_id in batch_ids])
        for batch_id in range(3)
    ]


def test_every_stream_is_listed():
    assert list(SOURCES) == [
        name for name in discover_jobs() if name.endswith("_stream")
    ]


@pytest.fixture(scope="module")
def restarts(request, spark, odd, tmp_path_factory):
    def check_restart(name):
        data_dir = with_static_tables(odd, tmp_path_factory.mktemp(name))
        stream = discover_jobs()[name]
        source = SOURCES[name]
        output_dir = data_dir.parent / "out"
        first_batch, *later_batches = split_into_batches(
            pq.read_table(f"{odd}/{source}.parquet")
        )
        stream(spark, write_input_file(data_dir, source, first_batch), str(output_dir))
        for batch in later_batches:
            write_input_file(data_dir, source, batch)
        assert_matches_sql(stream, spark, data_dir, output_dir)

    with side_by_side(request, "restarted", check_restart) as futures:
        yield futures


@pytest.mark.parametrize("restarted", SOURCES)
def test_restart_with_late_and_duplicate_rows_matches_batch_result(restarts, restarted):
    restarts[restarted].result()


@pytest.fixture(scope="module")
def revisions(request, spark, sample, tmp_path_factory):
    def check_out_of_order_batches(name):
        data_dir = tmp_path_factory.mktemp(name)
        table = pq.read_table(f"{sample}/{SOURCES[name]}.parquet").sort_by("ts")
        batch_size = len(table) // 6 + 1
        for batch_index in (0, 1, 3, 2, 4, 5):
            write_input_file(
                data_dir,
                SOURCES[name],
                table.slice(batch_index * batch_size, batch_size),
            )
        assert_matches_sql(discover_jobs()[name], spark, data_dir)

    with side_by_side(request, "revised", check_out_of_order_batches) as futures:
        yield futures


@pytest.mark.parametrize(
    "revised", ["alert_groups_stream", "api_alerts_stream", "silence_gaps_stream"]
)
def test_incrementally_recomputed_episodes_match_batch_result(revisions, revised):
    revisions[revised].result()


def test_partially_written_batch_is_applied_exactly_once_on_retry(
    spark, odd, data, monkeypatch
):
    for batch in split_into_batches(pq.read_table(f"{odd}/scoring_requests.parquet")):
        write_input_file(data, "scoring_requests", batch)
    output_dir = data.parent / "out"
    original_upsert = KeyedTable.upsert

    def fail_second_status_upsert(table, rows, label):
        if table.path.endswith("drift_status") and label == "batch-1":
            raise RuntimeError("stopped by the test")
        return original_upsert(table, rows, label)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", fail_second_status_upsert)
        scoring_stream(spark, str(data), str(output_dir))
    results = assert_matches_sql(scoring_stream, spark, data, output_dir).to_pylist()

    results.sort(key=lambda row: (row["ts"], row["request_id"]))
    scored = [row for row in results if row["outcome"] == "scored"]
    activity = records(
        KeyedTable(spark, output_dir / "model_activity", ["model_name"]).read()
    )
    counts = {row["model_name"]: row["n_predictions"] for row in activity}
    latest_predictions = {
        row["model_name"]: row["latest"]["prediction"] for row in activity
    }
    assert counts == Counter(row["model_name"] for row in scored)
    assert latest_predictions == {
        row["model_name"]: row["prediction"] for row in scored
    }
    reasons = column(
        AppendTable(spark, output_dir / "rejected_requests").read(), "reason"
    )
    assert Counter(reasons) == Counter(
        r["outcome"] for r in results if r["outcome"] != "scored"
    )


def test_late_log_lines_shorten_then_retract_gap(spark, data):
    def ingest_and_get_gaps(*seconds):
        gaps_df = silence_gaps_stream(
            spark,
            write_input_file(data, "access_log", metric_scrapes(*seconds)),
            str(data),
        )
        return column(gaps_df, "gap_seconds")

    assert ingest_and_get_gaps(0, 150) == [150]
    assert ingest_and_get_gaps(40) == [110]
    assert ingest_and_get_gaps(100) == []


def test_late_alert_merges_two_incidents(spark, data):
    def ingest_and_get_alert_counts(*minutes):
        payload = '{"alerts": [{"status": "firing"}]}'
        rows = [
            dict(webhook_id=m, model_name="m", ts=at(minutes=m), payload=payload)
            for m in minutes
        ]
        incidents_df = alert_groups_stream(
            spark, write_input_file(data, "alert_webhooks", rows), str(data)
        )
        return column(incidents_df, "n_alerts")

    assert ingest_and_get_alert_counts(0, 10) == [1, 1]
    assert ingest_and_get_alert_counts(5) == [3]


def test_malformed_webhooks_are_quarantined(spark, odd, tmp_path):
    accepted_ids = column(alert_log_stream(spark, odd, str(tmp_path)), "webhook_id")
    rejected = records(AppendTable(spark, tmp_path / "rejected_webhooks").read())
    assert sorted(
        [*set(accepted_ids), *(row["webhook_id"] for row in rejected)]
    ) == list(range(190))
    expected_reasons = {
        "no_body",
        "malformed_body",
        "alerts_not_an_array",
        "alert_not_an_object",
    }
    assert {row["rejection"] for row in rejected} == expected_reasons


def test_most_duplicates_are_dropped_before_shuffle(spark, data):
    write_input_file(
        data, "access_log", metric_scrapes(1) * 30_000 + metric_scrapes(2, 3)
    )
    deduplicated_df = deduplicate_stream(
        read_table_stream(spark, str(data), "access_log"), "line_id"
    )
    writer = deduplicated_df.writeStream.format("noop").option(
        "checkpointLocation", str(data / "state")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    state = query.recentProgress[0].stateOperators[0]
    assert state.numRowsTotal == 3
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_counts_arbitrarily_late_rows_and_uses_rocksdb_state_store(spark, data):
    request_rate_stream(
        spark,
        write_input_file(data, "access_log", metric_scrapes(9_000_000)),
        str(data),
    )
    data_dir = write_input_file(data, "access_log", metric_scrapes(0, 8_000, 9_000_000))
    assert (
        sum(column(request_rate_stream(spark, data_dir, str(data)), "n_requests"))
        == 3 * 10
    )
    assert list(data.rglob("*.changelog")) and not list(data.rglob("*.delta"))
