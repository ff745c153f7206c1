"""Lag, rolling, calendar and indicator features, and next-step labels, for multiple time series.

Lags, windows and the horizon are row-based: ``_24h`` means 24 bars, regardless of time gaps.
All window expressions share the same partitioning and ordering, so the feature table needs one
shuffle and one sort, and Catalyst prunes any expressions the caller does not select.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial

from pyspark.sql import DataFrame

from tickwright.functions.numbers import finite_or_null
from tickwright.functions.sql import all_not_null, array, named, quoted, with_columns
from tickwright.functions.times import utc_date, utc_hour
from tickwright.operators.joins import broadcast_if_small, look_up
from tickwright.operators.ranking import top_n_per_key
from tickwright.operators.rolling import rolling_column_name, with_rolling_statistics
from tickwright.operators.sequences import POSITION, Sequences, has_hot_key
from tickwright.session import checkpoint
from tickwright.sources.schemas import BAR_SORT_COLUMNS, MEASURE_COLUMNS, SERIES_KEY

MOMENTUM_SPANS = (12, 24)

# Statistics computed per measure for each rolling window.
ROLLING_STATISTICS = {
    "price": ("mean", "std", "min", "max"),
    "volume": ("mean", "std"),
    "market_cap": ("mean",),
}


@dataclass(frozen=True)
class FeatureSpec:
    """Feature configuration. Column names are derived from the lags, windows and horizon.

    ``fill_prices`` forward-fills missing prices when computing relative changes.
    ``min_periods`` allows rolling statistics over partial windows.
    ``forward_return`` divides the relative label by the current price instead of the future one.
    """

    lags: tuple[int, ...] = (1, 3, 6, 12, 24)
    windows: tuple[int, ...] = (6, 12, 24)
    horizon: int = 1
    fill_prices: bool = True
    min_periods: int | None = None
    forward_return: bool = False

    def __post_init__(self):
        if not self.lags or not self.windows:
            raise ValueError("at least one lag and one window are needed")
        if min(*self.lags, *self.windows, self.horizon) < 1:
            raise ValueError("lags, windows and the horizon must be positive")

    @property
    def history(self) -> int:
        """Lookback length: the number of preceding rows needed to compute a row's features."""
        return max(max(self.lags), max(self.windows) - 1)

    @property
    def label(self) -> str:
        """Name of the target column that models predict."""
        return f"target_price_{self.horizon}h"

    @property
    def engineered(self) -> list[str]:
        """Names of the lag, rolling, calendar and indicator columns, in table order."""
        return list(self.engineered_columns())

    @property
    def model_features(self) -> list[str]:
        """Names of the model input columns. Labels are excluded to prevent target leakage."""
        return [*MEASURE_COLUMNS, *self.engineered]

    def engineered_columns(
        self, measures: Iterable[str] = MEASURE_COLUMNS
    ) -> dict[str, str]:
        """Map each engineered column name to its SQL expression."""
        return {
            **self.lag_columns(),
            **self.rolling_columns(measures),
            **calendar_feature_exprs(),
            **self.indicator_columns(),
        }

    def lag_columns(self) -> dict[str, str]:
        """Return expressions for lagged price and volume, and absolute and relative price change."""
        exprs = {}
        for lag in self.lags:
            exprs[f"price_lag_{lag}h"] = f"_price_back_{lag}"
            exprs[f"volume_lag_{lag}h"] = f"_volume_back_{lag}"
            exprs[f"price_change_{lag}h"] = f"price - _price_back_{lag}"
            exprs[f"price_pct_change_{lag}h"] = _relative_change(lag)
        return exprs

    def rolling_columns(
        self, measures: Iterable[str] = MEASURE_COLUMNS
    ) -> dict[str, str]:
        """Return expressions for statistics over each trailing window, including the current row."""
        return {
            f"{measure}_rolling_{statistic}_{n}h": rolling_column_name(
                measure, statistic, n
            )
            for n in self.windows
            for measure, statistics in ROLLING_STATISTICS.items()
            if measure in measures
            for statistic in statistics
        }

    def indicator_columns(self) -> dict[str, str]:
        """Return expressions for volatility, momentum, price position in range and volume ratio."""
        exprs = {}
        for n in self.windows:
            std = rolling_column_name("price", "std", n)
            mean = rolling_column_name("price", "mean", n)
            exprs[f"volatility_{n}h"] = f"try_divide({std}, {mean})"
        for span in self._momentum_spans:
            exprs[f"momentum_{span}h"] = f"try_divide(price, _price_back_{span}) - 1"
        for n in self.windows:
            low = rolling_column_name("price", "min", n)
            high = rolling_column_name("price", "max", n)
            exprs[f"price_position_{n}h"] = f"try_divide(price - {low}, {high} - {low})"
        max_window = max(self.windows)
        volume_ratio = (
            f"try_divide(volume, {rolling_column_name('volume', 'mean', max_window)})"
        )
        exprs[f"volume_ratio_{max_window}h"] = volume_ratio
        if 1 in self.lags:
            exprs["pv_momentum"] = f"({_relative_change(1)}) * {volume_ratio}"
        return exprs

    def target_columns(self) -> dict[str, str]:
        """Return label expressions: price ``horizon`` rows ahead, relative change and direction."""
        if self.forward_return:
            change_expr = "try_divide(_known_ahead, _known) - 1"
        else:
            change_expr = "1 - try_divide(_known, _known_ahead)"
        return {
            self.label: "_price_ahead",
            f"target_pct_change_{self.horizon}h": change_expr,
            f"target_direction_{self.horizon}h": "IF(_price_ahead > price, 1, 0)",
        }

    def has_all_features(self, measures: Iterable[str] = MEASURE_COLUMNS) -> str:
        """Return a SQL predicate that is true when no feature is null.

        It checks operands and divisors, which is cheaper than evaluating the features.
        """
        conditions = [all_not_null(["ts", *measures])]
        conditions += [
            f"_price_back_{lag} != 0" for lag in (*self.lags, *self._momentum_spans)
        ]
        conditions += [f"_volume_back_{lag} IS NOT NULL" for lag in self.lags]
        for n in self.windows:
            mean, low, high = (
                rolling_column_name("price", s, n) for s in ("mean", "min", "max")
            )
            conditions += [f"{mean} != 0", f"{low} < {high}"]
            conditions += [
                all_not_null(rolling_column_name(m, "mean", n) for m in measures)
            ]
            if self.min_periods is not None:
                conditions += [all_not_null([rolling_column_name("volume", "std", n)])]
        conditions += [
            f"{rolling_column_name('volume', 'mean', max(self.windows))} != 0"
        ]
        return " AND ".join(conditions)

    def with_window_columns(
        self, bars: DataFrame, window: str, known: str
    ) -> DataFrame:
        """Add the lag, lead and rolling helper columns used by the feature and label expressions.

        ``known`` is the price column used for relative changes, optionally forward-filled.
        """
        exprs = {
            "_known": known,
            "_price_ahead": f"lead(price, {self.horizon}) OVER ({window})",
            "_known_ahead": f"lead({known}, {self.horizon}) OVER ({window})",
        }
        for lag in sorted({*self.lags, *self._momentum_spans}):
            exprs[f"_price_back_{lag}"] = f"lag(price, {lag}) OVER ({window})"
            exprs[f"_volume_back_{lag}"] = f"lag(volume, {lag}) OVER ({window})"
            exprs[f"_known_back_{lag}"] = f"lag({known}, {lag}) OVER ({window})"
        statistics = {
            m: stats for m, stats in ROLLING_STATISTICS.items() if m in bars.columns
        }
        lagged_df = with_columns(bars, **exprs)
        return with_rolling_statistics(
            lagged_df, window, statistics, self.windows, self.min_periods
        )

    @property
    def _momentum_spans(self) -> list[int]:
        return [span for span in MOMENTUM_SPANS if span <= max(self.lags)]


def _relative_change(lag: int) -> str:
    return f"try_divide(_known, _known_back_{lag}) - 1"


def calendar_feature_exprs(ts_col: str = "ts") -> dict[str, str]:
    """Return expressions for UTC date parts (Monday is 0), time flags and cyclical encodings."""
    date, hour = utc_date(ts_col), utc_hour(ts_col)
    weekday = f"weekday({date})"
    return {
        "hour": hour,
        "day_of_week": weekday,
        "day_of_month": f"dayofmonth({date})",
        "month": f"month({date})",
        "week_of_year": f"weekofyear({date})",
        "is_weekend": f"int({weekday} >= 5)",
        "is_night": f"int({hour} <= 5)",
        "is_trading_hours": f"int({hour} >= 9 AND {hour} <= 16)",
        "hour_sin": f"sin(2 * pi() * {hour} / 24)",
        "hour_cos": f"cos(2 * pi() * {hour} / 24)",
        "dow_sin": f"sin(2 * pi() * {weekday} / 7)",
        "dow_cos": f"cos(2 * pi() * {weekday} / 7)",
    }


DEFAULT_SPEC = FeatureSpec()

_NEWEST_FIRST = ", ".join(f"{name} DESC NULLS FIRST" for name in BAR_SORT_COLUMNS)


class RowFilter(Enum):
    """Selects which rows of a feature table to return.

    Features are null during the warm-up period, on constant-price windows and near missing values.
    Labels are null at the end of a series. ``PREDICTABLE`` requires all features and omits labels.
    """

    ALL = auto()
    PREDICTABLE = auto()
    COMPLETE = auto()


def clean_bars(bars: DataFrame) -> DataFrame:
    """Cast measure columns to double and replace NaN and infinite values with null."""
    measures = [name for name in MEASURE_COLUMNS if name in bars.columns]
    return with_columns(
        bars, **{name: finite_or_null(f"double({name})") for name in measures}
    )


def build_features(
    bars: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    keys: Sequence[str] = SERIES_KEY,
    keep: RowFilter = RowFilter.COMPLETE,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add a per-series ``row_no`` and all feature and label columns.

    By default, rows with a null feature or label are dropped. ``row_no`` is assigned beforehand.
    """
    return _select_feature_rows(
        _build_bar_sequences(bars, keys, may_be_hot), bars.columns, spec, keep
    )


def build_complete_sequences(
    bars: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, keys: Sequence[str] = SERIES_KEY
) -> Sequences:
    """Return the complete rows of ``build_features`` as ordered sequences for a time-based split.

    Each row also includes the model inputs as a ``features`` array and the target as ``label``.
    """
    series = _with_window_columns(
        _build_bar_sequences(bars, keys, True), spec, RowFilter.COMPLETE
    )
    series = series.with_columns(**spec.engineered_columns(), **spec.target_columns())
    series = series.with_columns(
        features=as_double_array(spec.model_features), label=spec.label
    )
    return series.where(
        f"{spec.has_all_features()} AND {all_not_null(spec.target_columns())}"
    )


def refresh_features(
    bars: DataFrame,
    is_new_col: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    keys: Sequence[str] = SERIES_KEY,
) -> tuple[DataFrame, DataFrame]:
    """Incrementally recompute the complete feature rows affected by bars flagged in ``is_new_col``.

    Returns those rows and each series' ``refresh_from``, the first ``row_no`` to replace. This is
    one horizon before the first new bar, because that row's label may change. Of the earlier bars,
    only the lookback rows are shuffled and sorted; the rest are just counted.
    """
    # Bars with a null timestamp sort last.
    ts_micros = f"coalesce(unix_micros(ts), {2**63 - 1}L)"
    first_new_df = checkpoint(
        bars.where(is_new_col)
        .groupBy(*keys)
        .agg(*named(_first_new=f"min({ts_micros})"))
    )
    affected_df = look_up(clean_bars(bars), broadcast_if_small(first_new_df), keys)
    history_df = affected_df.where(f"{ts_micros} < _first_new")
    lookback = spec.history + spec.horizon
    offsets_df = history_df.groupBy(*keys).agg(
        *named(_skipped=f"greatest(count(*) - {lookback}, 0)")
    )
    tail_df = top_n_per_key(history_df, keys, _NEWEST_FIRST, lookback).unionByName(
        affected_df.where(f"{ts_micros} >= _first_new")
    )
    tail_df = checkpoint(look_up(tail_df, offsets_df, keys, "left"))
    is_skewed = has_hot_key(tail_df, keys)
    numbered_df = _build_bar_sequences(tail_df, keys, is_skewed).rows()
    numbered_df = checkpoint(
        with_columns(numbered_df, row_no="row_no + coalesce(_skipped, 0)")
    )
    refresh_starts = numbered_df.where(is_new_col).groupBy(*keys)
    refresh_starts = broadcast_if_small(
        refresh_starts.agg(*named(refresh_from=f"min(row_no) - {spec.horizon}"))
    )
    series = Sequences.of(
        look_up(numbered_df, refresh_starts, keys), keys, ["row_no"], is_skewed
    )
    columns = [name for name in (*bars.columns, "refresh_from") if name != is_new_col]
    features_df = _select_feature_rows(series, columns, spec, RowFilter.COMPLETE)
    return (
        features_df.where("row_no >= refresh_from").drop("refresh_from"),
        refresh_starts,
    )


def build_earliest_features(
    bars: DataFrame, n_rows: int, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the first ``n_rows`` complete feature rows of each series, checkpointed.

    These almost always come from the first few bars, which can be selected before the shuffle.
    Only series that yield too few rows fall back to processing their full history.
    """

    def build_first_rows(input_df: DataFrame, may_be_hot: bool) -> DataFrame:
        features_df = build_features(input_df, spec, may_be_hot=may_be_hot)
        return checkpoint(top_n_per_key(features_df, SERIES_KEY, "row_no", n_rows))

    head_size = n_rows + 4 * (spec.history + spec.horizon)
    oldest_first = ", ".join(f"{name} ASC NULLS LAST" for name in BAR_SORT_COLUMNS)
    earliest_df = build_first_rows(
        top_n_per_key(clean_bars(bars), SERIES_KEY, oldest_first, head_size),
        may_be_hot=False,
    )
    complete_keys = earliest_df.groupBy(*SERIES_KEY).count().where(f"count = {n_rows}")
    truncated_keys = bars.groupBy(*SERIES_KEY).count().where(f"count > {head_size}")
    fallback_keys = checkpoint(
        truncated_keys.join(complete_keys, list(SERIES_KEY), "left_anti").select(
            *SERIES_KEY
        )
    )
    n_fallback_keys = fallback_keys.count()
    if n_fallback_keys == 0:
        return earliest_df
    fallback_keys = broadcast_if_small(fallback_keys, n_fallback_keys)
    fallback_df = build_first_rows(
        look_up(bars, fallback_keys, SERIES_KEY, "left_semi"), may_be_hot=True
    )
    return look_up(earliest_df, fallback_keys, SERIES_KEY, "left_anti").unionByName(
        fallback_df
    )


def build_latest_features(
    bars: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each series' latest row with all features: ``row_no``, ``ts``, ``price``, ``features``.

    That row is almost always among the last few bars, which can be selected before the shuffle.
    Only series where it is not fall back to processing their full history.
    """
    # Bars with a null timestamp sort last and are never scorable, so they are safe to drop.
    bars = bars.where("ts IS NOT NULL")
    tail_size = 3 * (spec.history + 1)
    tail_df = top_n_per_key(clean_bars(bars), SERIES_KEY, _NEWEST_FIRST, tail_size)
    offsets_df = bars.groupBy(*SERIES_KEY).agg(
        *named(skipped=f"greatest(count(*) - {tail_size}, 0)")
    )
    tail_features_df = _get_latest_scorable_rows(tail_df, spec, may_be_hot=False)
    candidates_df = checkpoint(
        offsets_df.join(tail_features_df, list(SERIES_KEY), "left")
    )
    latest_df = candidates_df.where("row_no IS NOT NULL")
    latest_df = with_columns(latest_df, row_no="row_no + skipped").drop("skipped")
    fallback_keys = candidates_df.where("row_no IS NULL AND skipped > 0").select(
        *SERIES_KEY
    )
    n_fallback_keys = fallback_keys.count()
    if n_fallback_keys == 0:
        return latest_df
    fallback_bars = look_up(
        bars,
        broadcast_if_small(fallback_keys, n_fallback_keys),
        SERIES_KEY,
        "left_semi",
    )
    return latest_df.unionByName(
        _get_latest_scorable_rows(fallback_bars, spec, may_be_hot=True)
    )


def _get_latest_scorable_rows(
    bars: DataFrame, spec: FeatureSpec, may_be_hot: bool
) -> DataFrame:
    features_df = build_features(
        bars, spec, keep=RowFilter.PREDICTABLE, may_be_hot=may_be_hot
    )
    row_struct = (
        f"struct(row_no, ts, price, {as_double_array(spec.model_features)} AS features)"
    )
    latest_df = features_df.groupBy(*SERIES_KEY).agg(
        *named(last=f"max_by({row_struct}, row_no)")
    )
    return latest_df.select(*SERIES_KEY, "last.*")


def _build_bar_sequences(
    bars: DataFrame, keys: Sequence[str], may_be_hot: bool
) -> Sequences:
    order_cols = [name for name in BAR_SORT_COLUMNS if name in bars.columns]
    return Sequences.of(clean_bars(bars), keys, order_cols, may_be_hot).with_columns(
        row_no=POSITION
    )


def _with_window_columns(
    series: Sequences, spec: FeatureSpec, keep: RowFilter
) -> Sequences:
    price_col = "price"
    # Rows with all features have non-null current and lagged prices, so they need no forward fill.
    if spec.fill_prices and keep is RowFilter.ALL:
        series = series.with_last_known(_filled="price")
        price_col = "_filled"
    add_window_columns = partial(spec.with_window_columns, known=price_col)
    return series.with_neighbours(
        add_window_columns, before=spec.history, after=spec.horizon
    )


def _select_feature_rows(
    series: Sequences, columns: Sequence[str], spec: FeatureSpec, keep: RowFilter
) -> DataFrame:
    measures = [name for name in MEASURE_COLUMNS if name in columns]
    windowed_df = _with_window_columns(series, spec, keep).rows()
    if keep is not RowFilter.ALL:
        windowed_df = windowed_df.where(spec.has_all_features(measures))
    labels = {} if keep is RowFilter.PREDICTABLE else spec.target_columns()
    features_df = windowed_df.selectExpr(
        *map(quoted, series.keys),
        "row_no",
        *(quoted(name) for name in columns if name not in series.keys),
        *(
            f"{sql} AS {name}"
            for name, sql in (spec.engineered_columns(measures) | labels).items()
        ),
    )
    return (
        features_df.where(all_not_null(labels))
        if keep is RowFilter.COMPLETE
        else features_df
    )


def as_double_array(columns: Iterable[str]) -> str:
    """Return a SQL expression that combines the columns into an array of doubles."""
    return array(f"double({quoted(name)})" for name in columns)


def pack_engineered_features(
    df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Replace the engineered columns with one ``engineered`` array, placed before the labels."""
    engineered_cols = spec.engineered
    target_cols = list(spec.target_columns())
    other_cols = [
        name for name in df.columns if name not in {*engineered_cols, *target_cols}
    ]
    return df.select(
        *other_cols, *named(engineered=as_double_array(engineered_cols)), *target_cols
    )
