"""Cumulative histograms over fixed upper bounds, and quantiles interpolated from them."""

from __future__ import annotations

from collections.abc import Sequence

from tickwright.functions.sql import array, double, struct


def cumulative_counts(value: str, bounds: Sequence[float]) -> dict[str, str]:
    """Return one aggregate per bound, counting the values at or below it.

    The counts are additive across partial aggregates, time slots and streaming state.
    """
    return {
        name: f"count_if({value} <= {double(bound)})"
        for name, bound in zip(count_columns(bounds), bounds)
    }


def count_columns(bounds: Sequence[float]) -> list[str]:
    """Return the column names produced by ``cumulative_counts``."""
    return [f"up_to_bound_{bucket_no}" for bucket_no in range(1, len(bounds) + 1)]


def bucket_rows(bounds: Sequence[float], total: str) -> str:
    """Explode into ``bucket_no, upper_bound, cumulative_count`` rows; the last is unbounded."""
    upper_bounds = [*map(double, bounds), "double(NULL)"]
    counts = [*count_columns(bounds), total]
    buckets = (
        struct(bucket_no=str(bucket_no), upper_bound=upper, cumulative_count=count)
        for bucket_no, (upper, count) in enumerate(zip(upper_bounds, counts), start=1)
    )
    return f"inline({array(buckets)})"


def bucket_quantile(quantile: float, bounds: Sequence[float], total: str) -> str:
    """Estimate a quantile by linear interpolation within its bucket.

    The first bucket starts at 0. A quantile beyond the last bound is clamped to that bound,
    and an empty histogram yields null.
    """
    rank = f"{double(quantile)} * {total}"
    counts = count_columns(bounds)
    branches = " ".join(
        f"WHEN {count} >= {rank} THEN {double(lower)}"
        f" + {double(upper - lower)} * ({rank} - {prev_count}) / ({count} - {prev_count})"
        for lower, upper, prev_count, count in zip(
            [0.0, *bounds], bounds, ["0", *counts], counts
        )
    )
    return f"CASE WHEN {total} = 0 THEN NULL {branches} ELSE {double(bounds[-1])} END"
