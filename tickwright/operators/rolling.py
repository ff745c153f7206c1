"""Rolling mean, sample standard deviation, min and max over trailing row-based windows.

Spark recomputes a sliding frame from scratch for every row, which makes long frames the most
expensive part of a feature table. Full windows are instead assembled from short panes: each row
holds a partial aggregate of the pane that ends at it, and a window merges the partial aggregates
at a few lags. As with native frames, values outside a window never affect its result, even through
floating-point rounding.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickwright.functions.sql import quoted, with_columns

_FRAME_AGGREGATES = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}


class _PartialAggregate(NamedTuple):
    """SQL expressions per statistic for ``size`` adjacent values. ``std`` is a sum of squared deviations."""

    size: int
    values: Mapping[str, str]


def rolling_column_name(measure: str, statistic: str, n: int) -> str:
    """Return the output column name used by ``with_rolling_statistics``."""
    return f"_{measure}_{statistic}_{n}"


def with_rolling_statistics(
    df: DataFrame,
    window: str,
    statistics: Mapping[str, Sequence[str]],
    lengths: Sequence[int],
    min_periods: int | None = None,
) -> DataFrame:
    """Add the rolling ``mean``, ``std``, ``min`` or ``max`` for each measure and window length.

    A result is null unless the window has at least ``min_periods`` non-null values, which defaults
    to the window length.
    """
    if min_periods is None:
        return _aggregate_from_panes(df, window, statistics, lengths)
    columns = {}
    for n in lengths:
        frame = f"OVER ({window} ROWS {n - 1} PRECEDING)"
        for measure, requested_stats in statistics.items():
            has_min_periods = f"count({measure}) {frame} >= {min(min_periods, n)}"
            for statistic in requested_stats:
                agg_expr = f"{_FRAME_AGGREGATES[statistic]}({measure}) {frame}"
                result_expr = (
                    agg_expr
                    if min_periods <= 1
                    else f"IF({has_min_periods}, {agg_expr}, NULL)"
                )
                columns[rolling_column_name(measure, statistic, n)] = result_expr
    return with_columns(df, **columns)


def _aggregate_from_panes(
    df: DataFrame,
    window: str,
    statistics: Mapping[str, Sequence[str]],
    lengths: Sequence[int],
) -> DataFrame:
    pane_length = _choose_pane_length(lengths)
    required_stats = {
        measure: dict.fromkeys(["mean", *requested_stats])
        for measure, requested_stats in statistics.items()
    }

    def lag_column(column: str, k: int) -> str:
        return f"lag({column}, {k}) OVER ({window})" if k else column

    def value_at_lag(measure: str, k: int) -> _PartialAggregate:
        return _PartialAggregate(
            1,
            {
                s: "0D" if s == "std" else lag_column(measure, k)
                for s in required_stats[measure]
            },
        )

    def pane_at_lag(measure: str, k: int) -> _PartialAggregate:
        return _PartialAggregate(
            pane_length,
            {s: lag_column(f"_{measure}_pane_{s}", k) for s in required_stats[measure]},
        )

    panes = {
        f"_{m}_pane": [value_at_lag(m, k) for k in range(pane_length)]
        for m in statistics
    }
    windows, results = {}, {}
    for measure, requested_stats in statistics.items():
        for n in lengths:
            prefix, rows_in_panes = f"_{measure}_last_{n}", n - n % pane_length
            windows[prefix] = [
                pane_at_lag(measure, k) for k in range(0, rows_in_panes, pane_length)
            ]
            windows[prefix] += [
                value_at_lag(measure, k) for k in range(rows_in_panes, n)
            ]
            # least and greatest skip nulls, so use the mean to propagate nulls to min and max.
            formulas = {
                "mean": f"{prefix}_mean",
                "std": f"sqrt(try_divide({prefix}_std, {n - 1}))",
                "min": f"nvl2({prefix}_mean, {prefix}_min, NULL)",
                "max": f"nvl2({prefix}_mean, {prefix}_max, NULL)",
            }
            results |= {
                rolling_column_name(measure, s, n): formulas[s] for s in requested_stats
            }
    merged = _merge_partial_aggregates(
        _merge_partial_aggregates(df, panes, "_value"), windows, "_pane"
    )
    return with_columns(merged, **results).selectExpr(
        *map(quoted, [*df.columns, *results])
    )


def _merge_partial_aggregates(
    df: DataFrame, groups: Mapping[str, Sequence[_PartialAggregate]], alias_prefix: str
) -> DataFrame:
    """Merge each group of partial aggregates into the columns ``<group>_<statistic>``."""
    input_exprs = (
        sql
        for partials in groups.values()
        for partial in partials
        for sql in partial.values.values()
    )
    alias_by_expr = {
        sql: f"{alias_prefix}_{i}" for i, sql in enumerate(dict.fromkeys(input_exprs))
    }
    means, other_stats = {}, {}
    for name, partials in groups.items():
        sizes = [partial.size for partial in partials]
        columns = {
            s: [alias_by_expr[partial.values[s]] for partial in partials]
            for s in partials[0].values
        }
        means[f"{name}_mean"] = _merged_mean(sizes, columns["mean"])
        if "std" in columns:
            other_stats[f"{name}_std"] = " + ".join(
                f"{squared_deviations} + {size} * pow({mean} - {name}_mean, 2)"
                for size, mean, squared_deviations in zip(
                    sizes, columns["mean"], columns["std"]
                )
            )
        for statistic, sql_function in (("min", "least"), ("max", "greatest")):
            if statistic in columns:
                other_stats[f"{name}_{statistic}"] = (
                    f"{sql_function}(NULL, {', '.join(columns[statistic])})"
                )
    df = with_columns(df, **{alias: sql for sql, alias in alias_by_expr.items()})
    return with_columns(with_columns(df, **means), **other_stats)


def _merged_mean(sizes: Sequence[int], means: Sequence[str]) -> str:
    """Return a SQL expression for the size-weighted mean of ``means``.

    Using deltas from the first mean gives constant input an exact mean and zero variance.
    """
    weighted_deltas = [
        f"{size} * ({mean} - {means[0]})" for size, mean in zip(sizes[1:], means[1:])
    ]
    return (
        f"{means[0]} + ({' + '.join(weighted_deltas)}) / {sum(sizes)}"
        if weighted_deltas
        else means[0]
    )


def _choose_pane_length(lengths: Sequence[int]) -> int:
    """Return the pane length that requires merging the fewest partial aggregates per row."""
    return min(
        range(1, max(lengths) + 1),
        key=lambda pane_length: pane_length
        + sum(n // pane_length + n % pane_length for n in lengths),
    )
