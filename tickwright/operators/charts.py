"""Parse raw chart responses into bars, using a fallback feed for failed fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwright.functions.documents import parse_document
from tickwright.functions.sql import named, with_columns
from tickwright.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    from_epoch_millis,
    slot_of,
    slot_of_micros,
)
from tickwright.operators.candles import deduplicate_candles
from tickwright.operators.joins import broadcast_if_small, look_up
from tickwright.operators.sequences import Sequences, get_block_rows, has_hot_key
from tickwright.session import checkpoint
from tickwright.sources.schemas import MEASURE_COLUMNS, SERIES_KEY

# Maps each measure to its payload array of [epoch milliseconds, value] pairs.
CHART_ARRAYS = {
    "price": "prices",
    "market_cap": "market_caps",
    "volume": "total_volumes",
}

# HTTP errors specific to the client rather than the asset: rejected API key and rate limit.
FALLBACK_STATUSES = (401, 429)
DEFAULT_LOOKBACK_DAYS = 30

# Large enough to cover any calendar date, but small enough not to overflow in microseconds.
_MAX_LOOKBACK_DAYS = 4_000_000


def parse_charts(responses: DataFrame) -> DataFrame:
    """Parse chart responses. ``problem`` holds the failure reason, or null for a valid response."""
    arrays = [f"document.{name}" for name in CHART_ARRAYS.values()]
    sizes = ", ".join(f"size({array})" for array in arrays)
    schema = ", ".join(
        f"{name}: array<array<double>>" for name in CHART_ARRAYS.values()
    )
    missing = " OR ".join(f"{array} IS NULL" for array in arrays)
    malformed = " OR ".join(
        f"exists({array}, p -> p IS NULL OR size(p) != 2)" for array in arrays
    )
    chart_responses = responses.where("endpoint = 'market_chart'")
    parsed = parse_document(
        chart_responses, "IF(http_status < 400, payload, NULL)", schema
    )
    failure_reason = f"""CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN payload IS NULL THEN 'no_body'
        WHEN document IS NULL THEN 'malformed_body'
        WHEN {missing} THEN 'missing_array'
        WHEN least({sizes}) != greatest({sizes}) THEN 'unequal_arrays'
        WHEN {malformed} THEN 'malformed_point'
    END"""
    return with_columns(parsed, problem=failure_reason).drop("payload", "endpoint")


def get_invalid_charts(charts: DataFrame) -> DataFrame:
    """Return the invalid chart responses with their failure reason."""
    columns = ["response_id", *SERIES_KEY, "fetched_at", "http_status", "problem"]
    return charts.where("problem IS NOT NULL").select(*columns)


def explode_chart_bars(charts: DataFrame) -> DataFrame:
    """Explode valid charts into one bar per point. Arrays are zipped by index, not by timestamp."""
    arrays = ", ".join(f"document.{name}" for name in CHART_ARRAYS.values())
    points = charts.where("problem IS NULL").selectExpr(
        "response_id",
        *SERIES_KEY,
        "fetched_at",
        f"posexplode(arrays_zip({arrays})) AS (point_no, point)",
    )
    return points.selectExpr(
        "response_id",
        "point_no",
        *SERIES_KEY,
        f"{from_epoch_millis('point.prices[0]')} AS ts",
        *(f"point.{array}[1] AS {measure}" for measure, array in CHART_ARRAYS.items()),
        "fetched_at AS extraction_time",
    )


def choose_sources(charts: DataFrame) -> DataFrame:
    """Add ``data_source``: ``primary``, ``substitute``, or null for a permanent fetch failure."""
    source = f"""CASE
        WHEN problem IS NULL THEN 'primary'
        WHEN problem != 'http_error' OR http_status IN {FALLBACK_STATUSES} THEN 'substitute'
    END"""
    return with_columns(charts, data_source=source)


def extract_bars(fetches: DataFrame, candles: DataFrame) -> DataFrame:
    """Return each fetch's bars from the source set by ``choose_sources``, with ``data_source``."""
    primary = with_columns(explode_chart_bars(fetches), data_source="'primary'")
    fallback = _get_fallback_bars(fetches.where("data_source = 'substitute'"), candles)
    return primary.unionByName(with_columns(fallback, data_source="'substitute'"))


def _get_fallback_bars(fetches: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the candles within each fetch's lookback window.

    The candle scan is filtered to the series and time range of the failed fetches.
    The range join is rewritten as an equi-join on series and day, so a fetch is only compared with
    candles from the days it requested, and a skewed series is partitioned by day.
    """
    days = f"least(coalesce(nullif(lookback_days, 0), {DEFAULT_LOOKBACK_DAYS}), "
    days += f"{_MAX_LOOKBACK_DAYS})"
    start = (
        f"unix_micros(fetched_at) - greatest({days}, -1) * {DAY * MICROS_PER_SECOND}L"
    )
    requests = checkpoint(
        fetches.select("response_id", *SERIES_KEY, "fetched_at", *named(start=start))
    )
    n_requests, earliest, latest = requests.selectExpr(
        "count(*)",
        "coalesce(min(start), 0)",
        "coalesce(unix_micros(max(fetched_at)), -1)",
    ).first()
    candles = candles.where(
        f"ts BETWEEN timestamp_micros({earliest}L) AND timestamp_micros({latest}L)"
    )
    requested_series = broadcast_if_small(
        requests.select(*SERIES_KEY).distinct(), n_requests
    )
    candles = look_up(candles, requested_series, SERIES_KEY, "left_semi")
    bounds = named(first_day=slot_of("min(ts)", DAY), last_day=slot_of("max(ts)", DAY))
    coverage = checkpoint(
        candles.groupBy(*SERIES_KEY).agg(*bounds, *named(n_candles="count(*)"))
    )
    requests = with_columns(
        look_up(requests, coverage, SERIES_KEY),
        first_day=f"greatest(first_day, {slot_of_micros('start', DAY)})",
        last_day=f"least(last_day, {slot_of('fetched_at', DAY)})",
    ).where("first_day <= last_day")
    requests = with_columns(requests, day="explode(sequence(first_day, last_day))")
    candidates = with_columns(
        deduplicate_candles(candles, MEASURE_COLUMNS), day=slot_of("ts", DAY)
    )
    matched = requests.join(candidates, [*SERIES_KEY, "day"]).where(
        "unix_micros(ts) >= start AND ts <= fetched_at"
    )
    long_series = coverage.where(f"n_candles > {get_block_rows(candles.sparkSession)}")
    is_skewed = not long_series.isEmpty() and has_hot_key(candles, SERIES_KEY)
    numbered = Sequences.of(
        matched, ["response_id"], ["ts"], is_skewed, costly=True
    ).rows("point_no")
    return numbered.selectExpr(
        "response_id",
        "int(point_no) AS point_no",
        *SERIES_KEY,
        "ts",
        *MEASURE_COLUMNS,
        "fetched_at AS extraction_time",
    )
