"""Tests for parsing synthetic JSON payloads with duplicate keys or trailing content."""

import pytest

from tests.support import at, column, create_input_df, write_input_file
from tickwright.functions.documents import parse_document
from tickwright.plans.ingest import asset_info, chart_to_bars, quote_snapshot
from tickwright.plans.monitoring import alert_history
from tickwright.streaming.alerts import alert_groups_stream, alert_log_stream

INJECTION_SUFFIXES = [
    ',null],"x":[1',
    ',{"seal":"0"}]}',
    ',{}],"x":[1',
    " x",
    ",",
    "{}",
    ',{"a":"',
]

ALERT = '{"status":"firing","labels":{"alertname":"old","alertname":"new","severity":"info"}}'
NOTIFICATION = f'{{"alerts":7,"other":{{"a":1,"a":2}},"alerts":[{ALERT}]}}'
RESPONSES = {
    "market_chart": '{"prices":[],"prices":[[0,2]],"market_caps":[[0,1]],"total_volumes":[[0,1]]}',
    "simple_price": '{"c":{"usd":9},"c":{"usd":1,"usd":2},"other":{"usd":3,"usd":4}}',
    "coin_info": '{"links":{"a":1,"a":1},"market_data":{"current_price":{"usd":1,"usd":2}}}',
}


def with_injection_variants(payload):
    return [
        payload,
        *(payload + suffix for suffix in INJECTION_SUFFIXES),
        f'{{}}],"parts":[{{}},{payload}',
    ]


@pytest.mark.parametrize(
    "query, price",
    [
        (chart_to_bars, "price"),
        (quote_snapshot, "price"),
        (asset_info, "current_price"),
    ],
)
def test_responses_use_last_duplicate_key_and_reject_trailing_content(
    spark, tmp_path, query, price
):
    common_fields = dict(coin_id="c", vs_currency="usd", http_status=200)
    rows = [
        dict(
            common_fields,
            response_id=100 * endpoint_index + i,
            endpoint=endpoint,
            fetched_at=at(hours=i),
            payload=variant,
        )
        for endpoint_index, (endpoint, payload) in enumerate(RESPONSES.items())
        for i, variant in enumerate(with_injection_variants(payload))
    ]
    result_df = query(spark, write_input_file(tmp_path, "source_responses", rows))
    assert result_df.selectExpr("response_id % 100", price).collect() == [(0, 2.0)]


@pytest.mark.parametrize(
    "query", [alert_history, alert_log_stream, alert_groups_stream]
)
def test_notifications_use_last_duplicate_key_and_reject_trailing_content(
    spark, tmp_path, query
):
    rows = [
        dict(webhook_id=i, model_name="m", ts=at(hours=i), payload=payload)
        for i, payload in enumerate(with_injection_variants(NOTIFICATION))
    ]
    assert column(
        query(spark, write_input_file(tmp_path, "alert_webhooks", rows)), "alert_name"
    ) == ["new"]


def test_parse_document_allows_key_named_like_sentinel_field(spark):
    webhooks_df = create_input_df(
        spark, "alert_webhooks", [dict(payload='{"seal":{"x":[1]},"n":3}')]
    )
    assert parse_document(webhooks_df, "payload", "n: int").first().document.n == 3
