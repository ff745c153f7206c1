"""Data quality checks, computed for all series in a single aggregation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tickwright.errors import QualityGateError
from tickwright.functions.numbers import nan_to_null
from tickwright.functions.sql import (
    array,
    double,
    listed,
    named,
    quoted,
    struct,
    text,
    with_columns,
)
from tickwright.functions.times import HOUR, seconds_between
from tickwright.operators.joins import broadcast_if_small, look_up
from tickwright.sources.schemas import SERIES_KEY

_NON_NEGATIVE_RANGE = (0.0, math.inf)
_MAX_FAILURES_IN_MESSAGE = 5


@dataclass(frozen=True)
class QualityRules:
    """Validation rules for a series. Errors fail the series; warnings are only reported."""

    required_columns: tuple[str, ...] = ("ts", "price", "volume", "market_cap")
    max_null_ratio: float = 0.01
    min_rows: int = 100
    value_ranges: Mapping[str, tuple[float, float]] = field(
        default_factory=lambda: dict.fromkeys(
            ("price", "volume", "market_cap"), _NON_NEGATIVE_RANGE
        )
    )
    time_column: str = "ts"
    duplicate_key: tuple[str, ...] = ("ts",)
    max_age_hours: float = 24.0
    check_freshness: bool = True


DEFAULT_RULES = QualityRules()


def run_quality_checks(
    bars: DataFrame,
    as_of: str,
    rules: QualityRules = DEFAULT_RULES,
    keys: Sequence[str] = SERIES_KEY,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with its ``checks``, pass/fail status and quality metrics.

    ``as_of`` is a SQL expression for the reference time of the freshness check. ``expected`` lists
    the keys to validate even if they have no bars; its other columns are preserved, and ``as_of``
    may reference them. If ``keys`` is empty, the whole table is validated as a single group.
    """
    present_columns = [name for name in rules.required_columns if name in bars.columns]
    range_columns = [name for name in rules.value_ranges if name in bars.columns]
    raw_metrics = _compute_quality_metrics(
        bars, rules, keys, present_columns, range_columns
    )
    if expected is not None:
        count_columns = [
            name for name in raw_metrics.columns if name not in (*keys, "latest_ts")
        ]
        raw_metrics = expected.join(raw_metrics, list(keys), "left").fillna(
            0, count_columns
        )

    def build_map_expr(template: str, names: Sequence[str], value_type: str) -> str:
        entries = ", ".join(
            f"{text(name)}, {template.format(i)}" for i, name in enumerate(names)
        )
        return f"CAST(map({entries}) AS map<string, {value_type}>)"

    missing_columns = array(
        text(name) for name in rules.required_columns if name not in present_columns
    )
    metrics = raw_metrics.select(
        *(keys if expected is None else expected.columns),
        *named(
            n_rows="n_rows",
            latest_ts="latest_ts",
            missing_columns=f"CAST({missing_columns} AS array<string>)",
            null_cells=" + ".join(
                ["0L", *(f"nulls_{i}" for i in range(len(present_columns)))]
            ),
            null_ratios=build_map_expr(
                "nulls_{} / greatest(n_rows, 1)", present_columns, "double"
            ),
            below_range=build_map_expr("below_{}", range_columns, "bigint"),
            above_range=build_map_expr("above_{}", range_columns, "bigint"),
            n_duplicates="n_rows - n_distinct",
            duplicate_pct="100 * (n_rows - n_distinct) / greatest(n_rows, 1)",
        ),
    )
    failed_errors = (
        "filter(checks, c -> c.severity = 'error' AND NOT c.passed).check_name"
    )
    return with_columns(
        with_columns(metrics, checks=_build_checks_expr(rules, as_of)),
        passed=f"size({failed_errors}) = 0",
        passed_checks="size(filter(checks, c -> c.passed))",
        failed_checks="size(filter(checks, c -> NOT c.passed))",
        failed_errors=f"array_join({failed_errors}, ',')",
    )


def explode_checks(results: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Explode quality results into one row per key and check."""
    return results.selectExpr(*keys, "inline(checks)")


def get_verdicts(results: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the pass/fail summary for each key."""
    columns = ["n_rows", "passed", "passed_checks", "failed_checks", "failed_errors"]
    return results.select(*keys, *columns)


def filter_passing_rows(
    bars: DataFrame, results: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the rows whose key passed validation."""
    passing_keys = broadcast_if_small(results.where("passed").select(*keys))
    return look_up(bars, passing_keys, keys, "left_semi").select(*bars.columns)


def summarize_quality_gate(results: DataFrame) -> DataFrame:
    """Return a single-row summary of whether all series passed. Empty input fails."""
    return results.agg(
        *named(
            n_series="count(*)",
            n_failed="count_if(NOT passed)",
            passed="count(*) > 0 AND count_if(NOT passed) = 0",
        )
    )


def require_all_passed(results: DataFrame, keys: Sequence[str] = SERIES_KEY) -> None:
    """Raise ``QualityGateError`` with the check report if the input is empty or any series failed."""
    summary = summarize_quality_gate(results).first()
    if summary.passed:
        return
    message = "the quality gate got no data"
    if summary.n_series:
        failures = results.where("NOT passed").select(*keys, "failed_errors")
        examples = "; ".join(
            " ".join(map(str, r)) for r in failures.take(_MAX_FAILURES_IN_MESSAGE)
        )
        message = f"{summary.n_failed} of {summary.n_series} series failed, such as: {examples}"
    raise QualityGateError(message, explode_checks(results, keys))


def _compute_quality_metrics(
    bars: DataFrame,
    rules: QualityRules,
    keys: Sequence[str],
    present_columns: Sequence[str],
    range_columns: Sequence[str],
) -> DataFrame:
    float_columns = [
        name for name, dtype in bars.dtypes if dtype in ("double", "float")
    ]
    bars = with_columns(
        bars, **{name: nan_to_null(quoted(name)) for name in float_columns}
    )
    duplicate_key = (
        rules.duplicate_key
        if set(rules.duplicate_key) <= {*bars.columns}
        else bars.columns
    )
    time_expr = (
        quoted(rules.time_column) if rules.time_column in bars.columns else "NULL"
    )
    aggregates = {
        "n_rows": "count(*)",
        # Wrap the key in a struct so that count(DISTINCT) includes rows with nulls.
        "n_distinct": f"count(DISTINCT struct({listed(duplicate_key)}))",
        "latest_ts": f"max(try_cast({time_expr} AS TIMESTAMP))",
    }
    for i, name in enumerate(present_columns):
        aggregates[f"nulls_{i}"] = f"count_if({quoted(name)} IS NULL)"
    for i, name in enumerate(range_columns):
        low, high = rules.value_ranges[name]
        aggregates[f"below_{i}"] = f"count_if({quoted(name)} < {double(low)})"
        aggregates[f"above_{i}"] = f"count_if({quoted(name)} > {double(high)})"
    return bars.groupBy(*keys).agg(*named(**aggregates))


def _build_checks_expr(rules: QualityRules, as_of: str) -> str:
    def build_check(name: str, severity: str, observed: str, condition: str) -> str:
        return struct(
            check_name=text(name),
            severity=text(severity),
            observed=f"double({observed})",
            passed=f"coalesce({observed} {condition}, false)",
        )

    highest_null_ratio = "array_max(map_values(null_ratios))"
    violation_counts = "concat(map_values(below_range), map_values(above_range))"
    age_hours = f"{seconds_between('latest_ts', as_of)} / {HOUR}"
    checks = [
        build_check("schema_validation", "error", "size(missing_columns)", "= 0"),
        build_check(
            "null_value_check",
            "error",
            highest_null_ratio,
            f"<= {double(rules.max_null_ratio)}",
        ),
        build_check("row_count_check", "error", "n_rows", f">= {rules.min_rows}"),
        build_check(
            "value_range_check",
            "error",
            f"aggregate({violation_counts}, 0L, (a, b) -> a + b)",
            "= 0",
        ),
        build_check("duplicate_check", "warning", "n_duplicates", "= 0"),
    ]
    if rules.check_freshness:
        condition = f"<= {double(rules.max_age_hours)}"
        checks.append(
            build_check("data_freshness_check", "warning", age_hours, condition)
        )
    return array(checks)
