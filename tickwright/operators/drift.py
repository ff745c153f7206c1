"""Feature drift detection for scoring requests.

A value is out of distribution (OOD) if it lies outside its feature's expected range, or too far
from the exponentially weighted mean of the preceding values. Mean and variance are recurrences,
but neither needs a loop. With ``a = 1 - alpha``, the residual ``d = x - prior mean`` satisfies
``d[i] = (x[i] - x[i-1]) + a * d[i-1]``, and the variance ``v[i] = a * v[i-1] + alpha * d[i]^2``.
Both are discounted running sums, which run in the JVM and can be split into blocks for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickwright.functions.sql import double, named, with_columns
from tickwright.functions.times import MINUTE, next_slot, slot_start
from tickwright.operators.joins import (
    broadcast_if_small,
    look_up,
    estimate_num_partitions,
)
from tickwright.operators.sequences import (
    POSITION,
    Sequences,
    get_block_rows,
    max_discounted_block_rows,
    has_hot_key,
)
from tickwright.session import checkpoint

FEATURE_KEY = ("model_name", "feature")
VALUE_ORDER = ("ts", "request_id")

TICK_SECONDS = MINUTE
RATE_WINDOW_TICKS = 5


@dataclass(frozen=True)
class DriftSettings:
    """Parameters for flagging OOD values and detecting model drift.

    The variance starts at 0, so early values are prone to false positives. ``warmup`` exempts that
    many values per feature from the z-score test.
    """

    alpha: float = 0.01
    max_deviations: float = 3.0
    warmup: int = 0
    drift_ratio: float = 0.1

    def __post_init__(self):
        if not 0 < self.alpha < 1:
            raise ValueError("alpha must lie between 0 and 1")

    def block_rows(self, df: DataFrame) -> int:
        """Return the maximum number of values of one feature that a single task processes."""
        return min(
            get_block_rows(df.sparkSession), max_discounted_block_rows(1 - self.alpha)
        )


DEFAULT_DRIFT = DriftSettings()

# The state of a feature that has not been seen yet.
INITIAL_STATE = {
    "start_mean": "double(NULL)",
    "start_variance": "0D",
    "start_count": "0L",
    "start_ood_count": "0L",
}


def has_hot_model(requests: DataFrame, settings: DriftSettings = DEFAULT_DRIFT) -> bool:
    """Return whether any model has enough requests that a feature may exceed the block size."""
    return has_hot_key(requests, ["model_name"], settings.block_rows(requests))


def split_hot_models(
    requests: DataFrame, settings: DriftSettings = DEFAULT_DRIFT
) -> tuple[DataFrame, DataFrame]:
    """Split requests into those of regular models, partitioned by model, and those of hot models.

    A regular model has at most one block of values. Its requests are shuffled before exploding,
    with the partition count sized by value count, so the values need no further shuffle. A hot
    model would skew its task, so it is left to be partitioned by feature.
    """
    spark, key = requests.sparkSession, ["model_name"]
    sizes = checkpoint(
        requests.groupBy(*key).agg(*named(n_values="sum(size(features))"))
    )
    is_hot = f"n_values > {settings.block_rows(requests)}"
    n_hot, n_regular_values = sizes.selectExpr(
        f"count_if({is_hot})", f"coalesce(sum(IF({is_hot}, 0, n_values)), 0)"
    ).first()
    hot_models = broadcast_if_small(sizes.where(is_hot).select(*key), n_hot)
    n_partitions = estimate_num_partitions(
        spark, n_regular_values, get_block_rows(spark)
    )
    regular = look_up(requests, hot_models, key, "left_anti").repartition(
        n_partitions, *key
    )
    return regular, look_up(requests, hot_models, key, "left_semi")


def feature_values(requests: DataFrame, keys: Sequence[str] = FEATURE_KEY) -> DataFrame:
    """Explode requests into one row per request and feature."""
    request_keys = [name for name in keys if name != "feature"]
    explode_expr = "explode(features) AS (feature, feature_value)"
    return requests.selectExpr(*request_keys, *VALUE_ORDER, explode_expr)


def range_counts(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count values below and above the expected range per model and feature. Supports streaming."""
    below = "count_if(feature_value < low_bound)"
    above = "count_if(feature_value > high_bound)"
    counts = named(
        has_range="count(low_bound) > 0",
        n_values="count(*)",
        n_below=below,
        n_above=above,
        range_ood_ratio=f"({below} + {above}) / count(*)",
    )
    return _with_bounds(values, ranges).groupBy(*FEATURE_KEY).agg(*counts)


def flag_values(
    values: DataFrame,
    ranges: DataFrame,
    settings: DriftSettings = DEFAULT_DRIFT,
    keys: Sequence[str] = FEATURE_KEY,
    starts: DataFrame | None = None,
    may_be_hot: bool = True,
) -> DataFrame:
    """Flag OOD values and add the key's running statistics before and after each value.

    ``starts`` holds the ``INITIAL_STATE`` columns for keys that resume from earlier state.
    """
    decay = 1 - settings.alpha
    alpha_lit = double(settings.alpha)
    decay_lit = double(decay)
    values = _with_bounds(values, ranges).selectExpr(
        *values.columns,
        "coalesce(feature_value < low_bound OR feature_value > high_bound, false) AS range_ood",
    )
    if starts is None:
        state = INITIAL_STATE
    else:
        values = look_up(values, starts, keys, "left")
        state = {
            name: f"coalesce({name}, {default})"
            for name, default in INITIAL_STATE.items()
        }

    previous = f"coalesce(_previous, {state['start_mean']})"
    delta = f"coalesce(feature_value - {previous}, 0D)"
    decayed_start_variance = f"{state['start_variance']} * pow({decay_lit}, {POSITION})"
    z_score = "try_divide(abs(_surprise), sqrt(prior_variance))"
    is_outlier = f"{z_score} > {double(settings.max_deviations)}"
    series = (
        Sequences.of(
            values, keys, VALUE_ORDER, may_be_hot, True, settings.block_rows(values)
        )
        .with_previous(_previous="feature_value")
        .with_columns(
            _step=delta, total_count=f"{state['start_count']} + {POSITION} + 1"
        )
        .with_discounted_sum("_earlier_steps", "_step", decay)
        .with_columns(_surprise="_step + _earlier_steps")
        .with_discounted_sum(
            "_earlier_spread", f"{alpha_lit} * _surprise * _surprise", decay
        )
        .with_columns(
            prior_variance=f"_earlier_spread / {decay_lit} + {decayed_start_variance}"
        )
        .with_columns(
            z_ood=f"total_count > {settings.warmup} AND coalesce({is_outlier}, false)"
        )
        .with_running_sums(_flagged="int(range_ood OR z_ood)")
    )
    ood_count = f"({state['start_ood_count']} + _flagged)"
    return series.rows().select(
        *(*keys, *VALUE_ORDER, "feature_value", "range_ood", "z_ood"),
        *named(
            is_ood="range_ood OR z_ood",
            prior_mean=f"{previous} - _earlier_steps",
            prior_variance="prior_variance",
            ew_mean=f"feature_value - {decay_lit} * _surprise",
            ew_std=f"sqrt({decay_lit} * prior_variance + {alpha_lit} * _surprise * _surprise)",
            total_count="total_count",
            ood_count=ood_count,
            ood_ratio=f"{ood_count} / total_count",
        ),
    )


def get_latest_status(flags: DataFrame, keys: Sequence[str] = FEATURE_KEY) -> DataFrame:
    """Return each key's counts, latest value and statistics after that value."""
    source_columns = {
        "ood_count": "ood_count",
        "ood_ratio": "ood_ratio",
        "latest_value": "feature_value",
        "latest_ts": "ts",
        "ew_mean": "ew_mean",
        "ew_std": "ew_std",
    }
    latest = {
        name: f"max_by({column}, total_count)"
        for name, column in source_columns.items()
    }
    return flags.groupBy(*keys).agg(*named(total_count="max(total_count)", **latest))


def compute_drift_per_request(
    requests: DataFrame,
    flags: DataFrame,
    settings: DriftSettings = DEFAULT_DRIFT,
    may_be_hot: bool = True,
) -> DataFrame:
    """Compute each model's pooled and mean OOD ratio after every request.

    A value changes only its own feature's ratio. The sum of all ratios is therefore a running
    sum of those deltas, which avoids looking up features that are absent from a request.
    """
    request_key = ("model_name", *VALUE_ORDER)
    previous_ratio = (
        "coalesce(try_divide(ood_count - int(is_ood), total_count - 1), 0D)"
    )
    empty_requests = requests.where("size(features) = 0").select(*request_key)
    deltas = (
        flags.unionByName(empty_requests, allowMissingColumns=True)
        .groupBy(*request_key)
        .agg(
            *named(
                n_values="count(feature)",
                n_ood="count_if(is_ood)",
                n_new="count_if(total_count = 1)",
                change=f"coalesce(sum(ood_ratio - {previous_ratio}), 0D)",
            )
        )
    )
    totals = Sequences.of(deltas, ["model_name"], VALUE_ORDER, may_be_hot, costly=True)
    totals = totals.with_running_sums(
        total_values="n_values",
        ood_values="n_ood",
        n_features="n_new",
        ratio_sum="change",
    )
    pooled_ratio = "coalesce(try_divide(ood_values, total_values), 0D)"
    return totals.rows().select(
        *("request_id", "model_name", "ts", "total_values", "ood_values"),
        *named(
            pooled_ratio=pooled_ratio,
            drift_detected=f"{pooled_ratio} > {double(settings.drift_ratio)}",
            mean_ood_ratio="try_divide(ratio_sum, n_features)",
        ),
    )


def aggregate_flags_per_tick(
    flags: DataFrame, keys: Sequence[str] = FEATURE_KEY
) -> DataFrame:
    """Aggregate value counts and latest state per key and ``tick`` (the next whole minute)."""
    aggregates = {
        "n_values": "count(*)",
        "n_ood": "count_if(is_ood)",
        "total_count": "max(total_count)",
        "ood_count": "max(ood_count)",
        "seen_at": "max(ts)",
        "feature_value": "max_by(feature_value, total_count)",
    }
    ticks = named(tick=next_slot("ts", TICK_SECONDS))
    return flags.groupBy(*keys, *ticks).agg(*named(**aggregates))


def compute_sliding_ood_rate(per_tick: DataFrame) -> DataFrame:
    """Compute the OOD rate per model and non-empty five-minute window, keyed by its end ``tick``."""
    counts = named(n_values="sum(n_values)", n_ood="sum(n_ood)")
    end_ticks = f"explode(sequence(tick, tick + {RATE_WINDOW_TICKS - 1}))"
    windows = (
        with_columns(per_tick, tick=end_ticks)
        .groupBy("model_name", "tick")
        .agg(*counts)
    )
    return with_columns(
        windows, ood_per_second=f"n_ood / {RATE_WINDOW_TICKS * TICK_SECONDS}"
    )


def get_latest_values_per_tick(per_tick: DataFrame, n_ticks: int) -> DataFrame:
    """Forward-fill each feature's value and OOD ratio over its model's last ``n_ticks`` ticks."""
    intervals = with_columns(
        _with_validity_intervals(checkpoint(per_tick)),
        first_tick=f"greatest(tick, newest_tick - {n_ticks - 1})",
        last_tick="coalesce(last_tick, newest_tick)",
    ).where("first_tick <= last_tick")
    ticks = with_columns(intervals, tick="explode(sequence(first_tick, last_tick))")
    return ticks.selectExpr(
        *FEATURE_KEY,
        f"{slot_start('tick', TICK_SECONDS)} AS tick",
        "seen_at",
        "feature_value",
        "ood_count / total_count AS ood_ratio",
    )


def compute_drift_metrics(per_tick: DataFrame) -> DataFrame:
    """Compute the readings for drift alert rules. Model-level rows have an empty ``feature``."""
    per_tick = checkpoint(per_tick)
    feature_metrics = _with_validity_intervals(per_tick).selectExpr(
        *FEATURE_KEY,
        "tick AS first_tick",
        "last_tick",
        "newest_tick - 1 AS final_tick",
        "ood_count / total_count AS feature_ratio",
    )
    return feature_metrics.unionByName(
        _compute_model_metrics(per_tick), allowMissingColumns=True
    )


def _with_bounds(values: DataFrame, ranges: DataFrame) -> DataFrame:
    return values.join(broadcast_if_small(ranges), "feature", "left")


def _with_validity_intervals(per_tick: DataFrame) -> DataFrame:
    """Add ``last_tick``, the end of a feature state's validity, and the model's ``newest_tick``."""
    latest = per_tick.groupBy("model_name").agg(*named(newest_tick="max(tick)"))
    next_tick = "lead(tick) OVER (PARTITION BY model_name, feature ORDER BY tick)"
    return with_columns(
        look_up(per_tick, latest, ["model_name"]), last_tick=f"{next_tick} - 1"
    )


def _compute_model_metrics(per_tick: DataFrame) -> DataFrame:
    """Compute model-level metrics at each tick where values enter or leave the rate window."""
    previous_ratio = (
        "coalesce(try_divide(ood_count - n_ood, total_count - n_values), 0D)"
    )
    events = per_tick.selectExpr(
        "*",
        f"inline(array((tick, 1), (tick + {RATE_WINDOW_TICKS} AS tick, 0))) AS (at, arrives)",
    )
    deltas = events.groupBy("model_name", "at").agg(
        *named(
            n_values="sum(arrives * n_values)",
            n_ood="sum(arrives * n_ood)",
            n_new="count_if(arrives = 1 AND total_count = n_values)",
            change=f"sum(arrives * (ood_count / total_count - {previous_ratio}))",
            in_window="sum(IF(arrives = 1, n_ood, -n_ood))",
        )
    )
    window = "OVER (PARTITION BY model_name ORDER BY at)"
    columns = named(
        feature="''",
        first_tick="at",
        last_tick=f"lead(at) {window} - 1",
        final_tick=f"max(at) OVER (PARTITION BY model_name) - {RATE_WINDOW_TICKS + 1}",
        pooled_ratio=f"sum(n_ood) {window} / sum(n_values) {window}",
        mean_ratio=f"round(sum(change) {window} / sum(n_new) {window}, 9)",
        ood_per_second=f"sum(in_window) {window} / {RATE_WINDOW_TICKS * TICK_SECONDS}",
    )
    return deltas.select("model_name", *columns)
