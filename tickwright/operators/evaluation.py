"""Forecast evaluation metrics over pairs of actual (``y_true``) and predicted (``y_pred``) values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickwright.functions.numbers import (
    is_finite,
    population_std,
    to_significant_digits,
)
from tickwright.functions.sql import double, listed, named, with_columns
from tickwright.operators.histograms import (
    left_closed_bins,
    right_closed_bins,
    summarise_bins,
)
from tickwright.operators.quantiles import exact_quantile, with_ranks
from tickwright.operators.sequences import Sequences
from tickwright.sources.schemas import SERIES_KEY

FORECAST_KEY = (*SERIES_KEY, "model_type")

_ERROR = "(y_true - y_pred)"
_MSE = f"avg({_ERROR} * {_ERROR})"
_EPSILON = double(2.0**-52)

REGRESSION_METRICS = {
    "rmse": f"sqrt({_MSE})",
    "mae": f"avg(abs({_ERROR}))",
    "r2": f"""CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(y_true) = max(y_true) THEN IF(max(abs({_ERROR})) = 0, 1D, 0D)
        ELSE 1 - try_divide({_MSE}, var_pop(y_true))
    END""",
    "mape": f"100 * avg(abs({_ERROR}) / greatest(abs(y_true), {_EPSILON}))",
    "mape_nonzero": f"100 * avg(abs(try_divide({_ERROR}, y_true)))",
}

# These metrics depend on helper columns added by ``compute_all_metrics``.
ERROR_METRICS = {
    "mse": _MSE,
    "mean_error": f"avg({_ERROR})",
    "std_error": population_std(_ERROR),
    "max_error": "max(_miss)",
    "median_error": exact_quantile("_miss", 0.5),
    "directional_accuracy": "100 * avg(int(_same_direction))",
}

HIGHER_IS_BETTER = ("r2", "directional_accuracy")


def get_valid_pairs(forecasts: DataFrame) -> DataFrame:
    """Filter to finite ``y_true`` and ``y_pred``, then deduplicate by forecast key and ``ts``."""
    finite_df = forecasts.where(f"{is_finite('y_true')} AND {is_finite('y_pred')}")
    return finite_df.dropDuplicates([*FORECAST_KEY, "ts"])


def compute_summary_metrics(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and the regression metrics per key in a single map-side aggregation."""
    return pairs.groupBy(*keys).agg(*named(n_pairs="count(*)", **REGRESSION_METRICS))


def compute_all_metrics(
    pairs: DataFrame, keys: Sequence[str], order_col: str, may_be_hot: bool = True
) -> DataFrame:
    """Compute all regression and error metrics, including rank- and order-dependent ones.

    Directional accuracy compares each prediction with the previous prediction by ``order_col``,
    not with the previous actual price.
    """
    lagged = Sequences.of(pairs, keys, [order_col], may_be_hot, costly=True)
    lagged = lagged.with_previous(_true_before="y_true", _pred_before="y_pred").rows()
    same_direction = "signum(y_true - _true_before) = signum(y_pred - _pred_before)"
    errors_df = lagged.select(
        *keys,
        "y_true",
        "y_pred",
        *named(_miss=f"abs({_ERROR})", _same_direction=same_direction),
    )
    ranked_df = with_ranks(
        Sequences.of(errors_df, keys, ["_miss"], may_be_hot, costly=True)
    )
    metrics = named(n_pairs="count(*)", **REGRESSION_METRICS, **ERROR_METRICS)
    return ranked_df.groupBy(*keys).agg(*metrics)


def compute_residuals(
    pairs: DataFrame, keys: Sequence[str], order_col: str, may_be_hot: bool = True
) -> DataFrame:
    """Return each pair with a zero-based ``step_no`` and its residual, ``y_true - y_pred``."""
    numbered_df = Sequences.of(pairs, keys, [order_col], may_be_hot, costly=True).rows(
        "step_no"
    )
    return numbered_df.select(
        *keys, order_col, "step_no", "y_true", "y_pred", *named(residual=_ERROR)
    )


def compute_residual_histogram(
    pairs: DataFrame, keys: Sequence[str], n_bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram of residuals per key, including empty bins."""
    binned_df = left_closed_bins(pairs, keys, _ERROR, n_bins)
    bins_df = summarise_bins(
        binned_df, keys, n_bins, keep_empty=True, n_pairs="count(*)"
    )
    return bins_df.fillna(0, ["n_pairs"])


def compute_mae_by_price_bin(
    pairs: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute mean absolute error per equal-width bin of actual price, including empty bins."""
    binned_df = right_closed_bins(pairs, keys, "y_true", n_bins)
    bins_df = summarise_bins(
        binned_df,
        keys,
        n_bins,
        keep_empty=True,
        n_pairs="count(*)",
        mae=REGRESSION_METRICS["mae"],
    )
    return bins_df.fillna(0, ["n_pairs"])


def rank_models(
    metrics_df: DataFrame, metric: str, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add ``model_rank`` within each key, best ``metric`` first, breaking ties by ``model_type``."""
    direction = "DESC" if metric in HIGHER_IS_BETTER else "ASC"
    order_by = f"{to_significant_digits(metric)} {direction} NULLS LAST, model_type"
    rank_expr = f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {order_by})"
    return with_columns(metrics_df, model_rank=rank_expr)
