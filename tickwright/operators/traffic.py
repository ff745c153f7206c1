"""Request count, rate, latency and prediction metrics from the model servers' access log.

Functions expect deduplicated log lines. Lines are aggregated per time slot before any sorting,
so the input to window functions scales with the time range rather than with request volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwright.functions.buckets import bucket_quantile, bucket_rows, cumulative_counts
from tickwright.functions.numbers import finite_or_null, is_finite
from tickwright.functions.sql import array, double, named, struct, text, with_columns
from tickwright.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    next_slot,
    slot_of,
    slot_of_micros,
    slot_start,
)
from tickwright.operators.joins import broadcast_if_small, look_up
from tickwright.operators.quantiles import SKETCH_ACCURACY
from tickwright.operators.sequences import Sequences, has_hot_key
from tickwright.session import checkpoint

# Histogram bucket upper bounds: latency in seconds, predictions in the quote currency.
LATENCY_BOUNDS = (0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 10.0)
PREDICTION_BOUNDS = (
    50_000,
    60_000,
    70_000,
    80_000,
    90_000,
    95_000,
    100_000,
    105_000,
    110_000,
    120_000,
    150_000,
)
LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

WINDOW_SECONDS = 5 * MINUTE
TICK_SECONDS = 30

_WINDOW_TICKS = WINDOW_SECONDS // TICK_SECONDS
_ROUTE_KEY = ("model_name", "http_method", "endpoint")
_IS_SUCCESS = "coalesce(status_code < 400, false)"
_IS_PREDICT = "endpoint = '/predict'"
_PREDICT_SECONDS = f"IF({_IS_PREDICT}, {finite_or_null('duration_s')}, NULL)"

IS_TIMED_PREDICT = f"{_IS_PREDICT} AND {is_finite('duration_s')}"

REQUEST_COUNTS = {
    "n_requests": "count(*)",
    "n_errors": f"count_if(NOT {_IS_SUCCESS})",
    "n_predict_successes": f"count_if({_IS_PREDICT} AND {_IS_SUCCESS})",
    "n_predict_errors": f"count_if({_IS_PREDICT} AND NOT {_IS_SUCCESS})",
}
LATENCY_COUNTS = {
    "n_timed": f"count({_PREDICT_SECONDS})",
    **cumulative_counts(_PREDICT_SECONDS, LATENCY_BOUNDS),
}

_ERROR_RATIO = "try_divide(n_errors, n_requests)"
_RATES = {
    "predict_success_rate": f"n_predict_successes / {WINDOW_SECONDS}",
    "predict_error_rate": f"n_predict_errors / {WINDOW_SECONDS}",
}
_BUCKET_QUANTILES = {
    name: bucket_quantile(quantile, LATENCY_BOUNDS, "n_timed")
    for name, quantile in LATENCY_QUANTILES.items()
}

LAST_PREDICTION = f"max(IF({is_finite('prediction')}, struct(ts, line_id, prediction), NULL)).prediction"


def count_requests_by_route(logs: DataFrame) -> DataFrame:
    """Count requests per model, method, endpoint and success/error status, with model totals."""
    status = named(request_status=f"IF({_IS_SUCCESS}, 'success', 'error')")
    counts = logs.groupBy(*_ROUTE_KEY, *status).agg(*named(n_requests="count(*)"))
    # Unknown paths make route cardinality unbounded, so join the totals instead of using a window.
    totals = counts.groupBy("model_name").agg(*named(model_total="sum(n_requests)"))
    return look_up(counts, totals, ["model_name"])


def compute_latency_histogram(logs: DataFrame) -> DataFrame:
    """Compute the cumulative latency histogram per model, method and endpoint."""
    totals = {"n_requests": "count(*)", "sum_seconds": "sum(duration_s)"}
    agg_exprs = named(**cumulative_counts("duration_s", LATENCY_BOUNDS), **totals)
    routes = logs.where(is_finite("duration_s")).groupBy(*_ROUTE_KEY).agg(*agg_exprs)
    return routes.selectExpr(
        *_ROUTE_KEY, bucket_rows(LATENCY_BOUNDS, "n_requests"), *totals
    )


def summarize_prediction_traffic(logs: DataFrame) -> DataFrame:
    """Summarize each model's prediction successes (HTTP 200), failures and success latency."""
    success_latency = f"IF(status_code = 200, {finite_or_null('duration_s')}, NULL)"
    agg_exprs = named(
        n_requests="count(*)",
        n_success="count_if(status_code = 200)",
        n_failed="count_if(NOT status_code <=> 200)",
        mean_latency_ms=f"1000 * avg({success_latency})",
        max_latency_ms=f"1000 * max({success_latency})",
    )
    predict_requests = logs.where(f"http_method = 'POST' AND {_IS_PREDICT}")
    return predict_requests.groupBy("model_name").agg(*agg_exprs)


def compute_hourly_latency(logs: DataFrame) -> DataFrame:
    """Compute approximate ``/predict`` latency percentiles per model and UTC hour."""
    quantiles = array(map(double, LATENCY_QUANTILES.values()))
    percentile_expr = f"percentile_approx(duration_s, {quantiles}, {SKETCH_ACCURACY})"
    percentiles = {
        name: f"{percentile_expr}[{i}]" for i, name in enumerate(LATENCY_QUANTILES)
    }
    by_hour = logs.where(IS_TIMED_PREDICT).groupBy(
        "model_name", *named(hour_start=floor_time("ts", HOUR))
    )
    return by_hour.agg(*named(n_requests="count(*)", **percentiles))


def has_hot_minute(logs: DataFrame) -> bool:
    """Return whether any (model, minute) key has too many start/end events to sort in one task."""
    return has_hot_key(_explode_start_end_events(logs), ["model_name", "minute"])


def peak_in_flight(logs: DataFrame, may_be_hot: bool = True) -> DataFrame:
    """Compute peak concurrency, measured at request starts, per model and minute with a start.

    Each request contributes +1 at its start and -1 at its end. A running sum of these deltas is
    taken within each minute, with ends ordered before starts on ties. The concurrency at the
    start of a minute is the cumulative total of all preceding minutes.
    """
    minute_key = ["model_name", "minute"]
    events = _explode_start_end_events(logs)
    sequences = Sequences.of(
        events, minute_key, ["instant", "change"], may_be_hot, costly=True
    )
    agg_exprs = named(
        n_started="count_if(change = 1)",
        rise="max(IF(change = 1, level, NULL))",
        change="sum(change)",
    )
    per_minute = (
        sequences.with_running_sums(level="change")
        .rows()
        .groupBy(*minute_key)
        .agg(*agg_exprs)
    )
    initial_in_flight = (
        "sum(change) OVER (PARTITION BY model_name ORDER BY minute) - change"
    )
    peaks = per_minute.selectExpr(
        "model_name",
        f"{slot_start('minute', MINUTE)} AS minute_start",
        "n_started",
        f"{initial_in_flight} + rise AS peak_in_flight",
    )
    return peaks.where("n_started > 0")


def prediction_counts(logs: DataFrame) -> DataFrame:
    """Aggregate each model's prediction bucket counts, sum and latest value. Supports streaming."""
    agg_exprs = named(
        **cumulative_counts("prediction", PREDICTION_BOUNDS),
        n_predictions="count(*)",
        sum_predictions="sum(prediction)",
        last_prediction=LAST_PREDICTION,
    )
    return logs.where(is_finite("prediction")).groupBy("model_name").agg(*agg_exprs)


def unpivot_prediction_buckets(counts: DataFrame) -> DataFrame:
    """Unpivot the output of ``prediction_counts`` to one row per bucket."""
    buckets = bucket_rows(PREDICTION_BOUNDS, "n_predictions")
    return counts.selectExpr(
        "model_name", buckets, "n_predictions", "sum_predictions", "last_prediction"
    )


def compute_prediction_rates(logs: DataFrame, window_minutes: int) -> DataFrame:
    """Compute each model's predictions per second over non-empty windows sliding every minute."""
    predictions = logs.where(is_finite("prediction"))
    per_minute = predictions.groupBy(
        "model_name", *named(tick=next_slot("ts", MINUTE))
    ).count()
    exploded = with_columns(
        per_minute, tick=f"explode(sequence(tick, tick + {window_minutes - 1}))"
    )
    windows = exploded.groupBy(
        "model_name", *named(window_end=slot_start("tick", MINUTE))
    )
    rate = f"sum(count) / {window_minutes * MINUTE}"
    return windows.agg(*named(n_predictions="sum(count)", predictions_per_second=rate))


def aggregate_slot_counts(logs: DataFrame, **counts: str) -> DataFrame:
    """Aggregate counts per model and 30-second slot, keyed by ``slot_end``. Supports streaming."""
    slots = logs.groupBy(
        "model_name", *named(slot=f"window(ts, '{TICK_SECONDS} seconds')")
    )
    return slots.agg(*named(**counts)).selectExpr(
        "model_name", "slot.end AS slot_end", *counts
    )


def aggregate_sliding_windows(slots: DataFrame) -> DataFrame:
    """Roll up ``aggregate_slot_counts`` output into five-minute windows sliding every 30 seconds.

    Each slot is exploded into its ten windows; a sliding ``window`` would replicate every log line.
    """
    count_cols = [
        name for name in slots.columns if name not in ("model_name", "slot_end")
    ]
    start = slot_of("slot_end", TICK_SECONDS)
    exploded = with_columns(
        slots, tick=f"explode(sequence({start}, {start} + {_WINDOW_TICKS - 1}))"
    )
    windows = exploded.groupBy("model_name", "tick").agg(
        *named(**{c: f"sum({c})" for c in count_cols})
    )
    return with_columns(windows, window_end=slot_start("tick", TICK_SECONDS))


def compute_request_rates(windows: DataFrame) -> DataFrame:
    """Compute the error ratio and per-second prediction rates from windowed ``REQUEST_COUNTS``."""
    rates = named(error_ratio=_ERROR_RATIO, **_RATES)
    return windows.select("model_name", "window_end", "n_requests", "n_errors", *rates)


def compute_latency_quantiles(windows: DataFrame) -> DataFrame:
    """Interpolate latency quantiles from the buckets of windowed ``LATENCY_COUNTS``."""
    quantiles = named(n_requests="n_timed", **_BUCKET_QUANTILES)
    return windows.where("n_timed > 0").select("model_name", "window_end", *quantiles)


def compute_api_metrics(windows: DataFrame) -> DataFrame:
    """Compute metrics for latency and error alerts from windowed request and latency counts."""
    metrics = named(
        first_tick="tick",
        last_tick="tick",
        final_tick=f"max(tick) OVER (PARTITION BY model_name) - {_WINDOW_TICKS}",
        error_ratio=_ERROR_RATIO,
        **_RATES,
        **_BUCKET_QUANTILES,
    )
    return windows.select("model_name", *metrics)


def compute_panel_values(logs: DataFrame, n_ticks: int) -> DataFrame:
    """Compute each dashboard panel's value at each model's last ``n_ticks`` 30-second ticks.

    ``logs`` may contain duplicates. Only lines in the displayed windows are shuffled for
    deduplication; earlier lines are reduced map-side to each model's latest prediction.
    """
    tick = next_slot("ts", TICK_SECONDS)
    latest_ticks = checkpoint(
        logs.groupBy("model_name").agg(*named(newest=f"max({tick})"))
    )
    logs = look_up(logs, broadcast_if_small(latest_ticks), ["model_name"])
    start = f"newest - {n_ticks - 1}"
    deduped = (
        logs.where(f"{tick} > {start} - {_WINDOW_TICKS}")
        .drop("newest", "prediction")
        .distinct()
    )
    slots = aggregate_slot_counts(deduped, **REQUEST_COUNTS, **LATENCY_COUNTS)
    tick_spine = with_columns(latest_ticks, tick=f"explode(sequence({start}, newest))")
    windows = tick_spine.join(
        aggregate_sliding_windows(slots), ["model_name", "tick"], "left"
    ).fillna(0)

    prediction_logs = logs.where(is_finite("prediction"))
    predictions = prediction_logs.groupBy(
        "model_name", *named(tick=f"greatest({tick}, {start})")
    )
    predictions = predictions.agg(*named(prediction=LAST_PREDICTION))
    combined = windows.unionByName(predictions, allowMissingColumns=True)
    window_spec = "PARTITION BY model_name ORDER BY tick RANGE UNBOUNDED PRECEDING"
    filled = with_columns(
        combined, last_prediction=f"last(prediction, true) OVER ({window_spec})"
    )

    panels = {f"latency_{name}": value for name, value in _BUCKET_QUANTILES.items()}
    panels |= {**_RATES, "last_prediction": "last_prediction"}
    points = array(
        struct(panel=text(name), value=value) for name, value in panels.items()
    )
    return filled.where("prediction IS NULL").selectExpr(
        "model_name", f"{slot_start('tick', TICK_SECONDS)} AS tick", f"inline({points})"
    )


def summarize_panels(points: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max, sum and latest value per model and panel."""
    agg_exprs = named(
        n_points="int(count(value))",
        mean_value="avg(value)",
        min_value="min(value)",
        max_value="max(value)",
        sum_value="sum(value)",
        latest_value="max_by(value, tick) FILTER (WHERE value IS NOT NULL)",
    )
    return points.groupBy("model_name", "panel").agg(*agg_exprs)


def _explode_start_end_events(logs: DataFrame) -> DataFrame:
    """Emit a start and an end event per request, clamping durations to [1, 1e18] microseconds."""
    duration_micros = f"{finite_or_null('duration_s')} * {MICROS_PER_SECOND}"
    end = f"unix_micros(ts) + floor(least(greatest({duration_micros}, 1), 1e18) + 0.5D)"
    event_exprs = [
        struct(instant="unix_micros(ts)", change="1"),
        struct(instant=end, change="-1"),
    ]
    events = logs.selectExpr("model_name", f"inline({array(event_exprs)})")
    return with_columns(events, minute=slot_of_micros("instant", MINUTE))
