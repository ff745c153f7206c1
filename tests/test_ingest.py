"""Tests for ingest jobs: quarantined records, stored output and idempotency."""

import pytest

from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    at,
    column,
    write_input_file,
    random_walk,
    records,
)
from tickwright.errors import NoDataError
from tickwright.functions.documents import as_number
from tickwright.operators.bars import SNAPSHOT_KEY
from tickwright.operators.quotes import DocumentField
from tickwright.plans import ingest
from tickwright.sources.store import AppendTable, KeyedTable


def response(response_id, payload, status=200, endpoint="market_chart"):
    request_fields = dict(
        endpoint=endpoint, coin_id="coin", vs_currency="usd", fetched_at=at()
    )
    return dict(
        request_fields, response_id=response_id, http_status=status, payload=payload
    )


def test_invalid_responses_are_quarantined_with_reason(spark, tmp_path):
    # These payloads are synthetic and intentionally invalid.
    chart_payload = (
        '{{"prices": {}, "market_caps": [[1, 2]], "total_volumes": [[9, 3]]}}'.format
    )
    cases = [
        ("no_answer", chart_payload([[1, 1]]), None),
        ("http_error", chart_payload([[1, 1]]), 429),
        ("no_body", None, 200),
        ("malformed_body", chart_payload([[1, 1]]) + ", {}", 200),
        ("malformed_body", chart_payload("[[1, NaN]]"), 200),
        ("missing_array", chart_payload("null"), 200),
        ("unequal_arrays", chart_payload([]), 200),
        ("malformed_point", chart_payload([[1]]), 200),
    ]
    rows = [
        response(i, payload, status) for i, (_, payload, status) in enumerate(cases)
    ]
    data_dir = write_input_file(
        tmp_path,
        "source_responses",
        [*rows, response(99, chart_payload("[[1e300, 1]]"))],
    )
    (bar,) = records(ingest.chart_to_bars(spark, data_dir, str(tmp_path)))
    assert (bar["ts"], bar["price"], bar["market_cap"], bar["volume"]) == (
        None,
        1,
        2,
        3,
    )
    quarantined_df = AppendTable(spark, tmp_path / "unusable_responses").read()
    assert column(quarantined_df, "problem", "response_id") == [
        reason for reason, *_ in cases
    ]


def test_extract_job_rerun_does_not_duplicate_snapshots_or_failures(
    spark, odd, tmp_path
):
    for _ in range(2):
        assert_matches_sql(ingest.extract_job, spark, odd, tmp_path)
    failed_df = AppendTable(spark, tmp_path / "failed_fetches").read()
    assert column(failed_df, "http_status", "http_status") == [400, 404, 500]
    snapshot_names = column(
        AppendTable(spark, tmp_path / "raw_snapshots").read(), "snapshot_name"
    )
    assert all(
        name.startswith("raw_") and name.endswith("_000000") for name in snapshot_names
    )


def test_bar_history_upsert_is_idempotent(spark, odd, tmp_path):
    for _ in range(2):
        assert_matches_sql(ingest.bar_history_upsert, spark, odd, tmp_path)


def test_edge_case_values_round_trip_in_both_export_formats(spark, tmp_path):
    strings = [
        "",
        " ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "null",
        "\t€😀 ",
    ]
    numbers = [None, NAN, INF, -INF, -0.0, 5e-324, 1.7976931348623157e308, 0.1 + 0.2]
    timestamps = [None, at(microseconds=1), at(days=-30_000, microseconds=999_999)]
    bars = [
        dict(
            coin_id=text,
            vs_currency=strings[-i],
            ts=timestamps[i % 3],
            extraction_time=timestamps[1 + i % 2],
        )
        | dict(price=numbers[i % len(numbers)], volume=float(i))
        for i, text in enumerate(strings)
    ]
    data_dir = write_input_file(tmp_path, "market_bars", bars)
    result = assert_matches_sql(ingest.raw_snapshot_round_trip, spark, data_dir)
    assert {repr(price) for price in result["price"].to_pylist()} == {
        *map(repr, numbers)
    } - {"nan"}
    with pytest.raises(ValueError, match="unsupported"):
        ingest.raw_snapshot_round_trip(spark, data_dir, file_formats=["json"])


def test_latest_snapshot_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(NoDataError):
        ingest.latest_snapshot(spark, write_input_file(tmp_path, "market_bars", []))


def test_content_hash_depends_on_values_and_duplicates_but_not_row_order(
    spark, tmp_path
):
    a = dict(ts=at(), price=1.0, volume=None)
    b = dict(ts=at(hours=1), price=2.0, volume=3.0)
    equivalent_cases = dict(
        base=[a, b], reordered=[b, a], nan=[a | dict(volume=NAN), b]
    )
    distinct_cases = dict(
        changed=[a, b | dict(price=2.5)],
        moved=[a | dict(price=None, volume=1.0), b],
        swapped=[a, b | dict(price=3.0, volume=2.0)],
        zeroed=[a | dict(volume=0.0), b],
        removed=[a],
        repeated=[a, a, a, b],
        other_repeated=[a, b, b, b],
    )
    bars = [
        dict(row, coin_id=coin, vs_currency="usd", extraction_time=at())
        for coin, rows in (equivalent_cases | distinct_cases).items()
        for row in rows
    ]
    manifest_df = ingest.snapshot_manifest(
        spark, write_input_file(tmp_path, "market_bars", bars)
    )
    manifest_by_coin = {row["coin_id"]: row for row in records(manifest_df)}
    assert (
        len({manifest_by_coin[coin]["content_hash"] for coin in equivalent_cases}) == 1
    )
    assert len({row["content_hash"] for row in manifest_by_coin.values()}) == 1 + len(
        distinct_cases
    )
    snapshot_stats = [
        manifest_by_coin["repeated"][name] for name in ("n_rows", "first_ts", "last_ts")
    ]
    assert snapshot_stats == [4, at(), at(hours=1)]


def test_only_changed_snapshots_get_a_new_version(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path, "market_bars", random_walk(3) + random_walk(3, coin="other")
    )
    ingest.snapshot_manifest(spark, data_dir, str(tmp_path))
    write_input_file(tmp_path, "market_bars", random_walk(1, coin="other"))
    for _ in range(2):
        ingest.snapshot_manifest(spark, data_dir, str(tmp_path))
    manifest_df = KeyedTable(spark, tmp_path / "manifest", SNAPSHOT_KEY).read()
    assert column(manifest_df, "version_no", "coin_id") == [1, 2]


def test_asset_info_extracts_custom_json_paths(spark, tmp_path):
    payload = '{"links": {"home": ["a", "b"]}, "peak": {"usd": 7}}'
    data_dir = write_input_file(
        tmp_path, "source_responses", [response(1, payload, endpoint="coin_info")]
    )
    fields = {
        "second_link": DocumentField("$.links.home[1]"),
        "peak": DocumentField("$.peak", as_number, by_currency=True),
    }
    (info,) = records(ingest.asset_info(spark, data_dir, fields))
    assert (info["second_link"], info["peak"]) == ("b", 7)
