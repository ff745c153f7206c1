"""Features and price paths from candles: bars extended with a high, a low and a return."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickwright.functions.numbers import finite_or_null
from tickwright.functions.sql import all_not_null, named, with_columns
from tickwright.operators.joins import look_up
from tickwright.operators.rolling import rolling_column_name, with_rolling_statistics
from tickwright.operators.sequences import POSITION, Sequences, has_hot_key
from tickwright.sources.schemas import SERIES_KEY

AVERAGE_LENGTHS = (7, 14, 30)
VOLATILITY_LENGTHS = (7, 14)

CANDLE_LABEL = "target_price"

# Feature expressions for the candle training set, in column order.
CANDLE_FEATURES = {
    "price": "price",
    "open_price": "open_price",
    "high": "high",
    "low": "low",
    "close_price": "price",
    "volume": "volume",
    "market_cap": "market_cap",
    "abs_move": "abs(price - open_price)",
    "price_range": "high - low",
    "price_range_pct": "try_divide(100 * (high - low), price)",
    "volume_price_ratio": "try_divide(volume, price)",
    **{f"ma_{n}": rolling_column_name("price", "mean", n) for n in AVERAGE_LENGTHS},
    **{
        f"volatility_{n}d": rolling_column_name("price", "std", n)
        for n in VOLATILITY_LENGTHS
    },
}


def deduplicate_candles(
    candles: DataFrame, numeric_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by series and timestamp, keeping ``numeric_columns``. NaN and inf become null."""
    cleaned = named(**{name: finite_or_null(name) for name in numeric_columns})
    return candles.select(*SERIES_KEY, "ts", *cleaned).dropDuplicates(
        [*SERIES_KEY, "ts"]
    )


def build_candle_features(candles: DataFrame) -> DataFrame:
    """Build open/close, range and rolling features and the next-price label; drop rows with nulls.

    Unlike the hourly features, the rolling statistics allow partial windows and skip nulls.
    """

    def add_window_columns(df: DataFrame, window: str) -> DataFrame:
        df = with_rolling_statistics(
            df, window, {"price": ["mean"]}, AVERAGE_LENGTHS, 1
        )
        df = with_rolling_statistics(
            df, window, {"price": ["std"]}, VOLATILITY_LENGTHS, 1
        )
        return with_columns(
            df,
            open_price=f"IF({POSITION} = 0, price, lag(price) OVER ({window}))",
            **{CANDLE_LABEL: f"lead(price) OVER ({window})"},
        )

    series = _build_candle_sequences(
        candles, ["price", "high", "low", "volume", "market_cap"]
    )
    series = series.with_neighbours(
        add_window_columns, before=max(AVERAGE_LENGTHS) - 1, after=1
    )
    features = series.rows().select(
        *SERIES_KEY, "ts", *named(**CANDLE_FEATURES), CANDLE_LABEL
    )
    return features.where(all_not_null(features.columns))


def return_paths(candles: DataFrame) -> DataFrame:
    """Compound each series' reported returns from its first price, as log and as simple returns.

    The cumulative product is derived from running sums (of logarithms, negative-factor counts and
    zero counts), which can be carried across the blocks of a long series.
    """
    valid_prices = candles.where(f"{finite_or_null('price')} > 0")
    base_values = valid_prices.groupBy(*SERIES_KEY).agg(
        *named(
            base="min_by(price, ts)",
            supply=f"min_by({finite_or_null('market_cap')} / price, ts)",
        )
    )
    series = _build_candle_sequences(candles, ["reported_return"])
    series = series.with_columns(
        rate="coalesce(reported_return, 0D)"
    ).with_running_sums(
        total_rate="rate",
        log_size="IF(rate = -1, 0D, ln(abs(1 + rate)))",
        negatives="int(rate < -1)",
        zeros="int(rate = -1)",
    )
    growth = "IF(zeros > 0, 0D, IF(negatives % 2 = 0, 1, -1) * exp(log_size))"
    paths = named(
        log_path_price="base * exp(total_rate)",
        simple_path_price=f"base * {growth}",
        path_market_cap="base * exp(total_rate) * supply",
    )
    return look_up(series.rows(), base_values, SERIES_KEY, "left").select(
        *SERIES_KEY, "ts", *paths
    )


def _build_candle_sequences(candles: DataFrame, columns: Sequence[str]) -> Sequences:
    is_skewed = has_hot_key(candles, SERIES_KEY)
    # Without a hot key, deduplication and the window functions can share one shuffle.
    df = candles if is_skewed else candles.repartition(*SERIES_KEY)
    return Sequences.of(
        deduplicate_candles(df, columns), SERIES_KEY, ["ts"], is_skewed, costly=True
    )
