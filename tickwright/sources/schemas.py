"""Explicit input table schemas, used by readers in place of schema inference."""

SERIES_KEY = ("coin_id", "vs_currency")
MEASURE_COLUMNS = ("price", "market_cap", "volume")
BAR_COLUMNS = (*SERIES_KEY, "ts", *MEASURE_COLUMNS, "extraction_time")

# Sort by timestamp; the other columns are tie-breakers for bars with the same timestamp.
BAR_SORT_COLUMNS = ("ts", "extraction_time", *MEASURE_COLUMNS)

TERMS_TYPE = (
    "array<struct<feature: string, center: double, spread: double, weight: double>>"
)

# If ensemble_path and feature_set are missing or null, a bundle is a linear model on hourly features.
TABLE_SCHEMAS = {
    "market_bars": """
        coin_id string, vs_currency string, ts timestamp, price double, market_cap double,
        volume double, extraction_time timestamp""",
    "source_responses": """
        response_id bigint, endpoint string, coin_id string, vs_currency string,
        lookback_days int, fetched_at timestamp, http_status int, payload string""",
    "candle_bars": """
        coin_id string, vs_currency string, ts timestamp, price double, high double, low double,
        volume double, market_cap double, reported_return double""",
    "forecast_pairs": """
        coin_id string, vs_currency string, model_type string, ts timestamp, y_true double,
        y_pred double""",
    "training_runs": """
        run_id string, experiment string, start_time timestamp, params map<string, string>,
        metrics map<string, double>, run_tags map<string, string>""",
    "run_entries": """
        entry_id bigint, run_id string, entry_kind string, entry_name string, text_value string,
        number_value double, logged_at timestamp""",
    "registry_events": """
        event_id bigint, model_name string, event_time timestamp, event_kind string,
        version_no int, stage string, archive_existing boolean, run_id string,
        description string""",
    "model_bundles": f"""
        bundle_id bigint, model_name string, coin_id string, vs_currency string, run_id string,
        model_type string, saved_at timestamp, intercept double, terms {TERMS_TYPE},
        metrics map<string, double>, ensemble_path string, feature_set string""",
    "scoring_requests": """
        request_id bigint, model_name string, ts timestamp, logged_at timestamp, reset_no int,
        features map<string, double>, instances array<map<string, double>>""",
    "access_log": """
        line_id bigint, model_name string, ts timestamp, logged_at timestamp, http_method string,
        endpoint string, status_code int, duration_s double, prediction double""",
    "alert_webhooks": "webhook_id bigint, model_name string, ts timestamp, payload string",
    "feature_ranges": "feature string, low_bound double, high_bound double",
}
