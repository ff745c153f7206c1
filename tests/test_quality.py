"""Tests for the quality gate's thresholds, report and validated output."""

import json

import pytest

from tests.support import (
    NAN,
    arrow_table,
    at,
    column,
    create_input_df,
    write_input_file,
    random_walk,
    records,
)
from tickwright.errors import QualityGateError
from tickwright.functions.sql import instant
from tickwright.operators.quality import DEFAULT_RULES, QualityRules, run_quality_checks
from tickwright.plans.quality import quality_report, validation_job
from tickwright.sources.store import SnapshotTable


def changed(bars, **overrides):
    """Return the bars with the leading values of the given columns replaced."""
    for name, values in overrides.items():
        bars = [bar | {name: value} for bar, value in zip(bars, values)] + bars[
            len(values) :
        ]
    return bars


def verdict(spark, bars, rules=DEFAULT_RULES, hours=99):
    bars_df = create_input_df(spark, "market_bars", bars)
    return records(
        run_quality_checks(bars_df, instant(at(hours=hours)), rules, keys=())
    )[0]


@pytest.mark.parametrize(
    "bars, failed",
    [
        (random_walk(100), ""),
        (random_walk(99), "row_count_check"),
        ([], "row_count_check"),
        (changed(random_walk(100), price=[None], volume=[0.0, NAN]), ""),
        (changed(random_walk(100), price=[None, NAN]), "null_value_check"),
        (changed(random_walk(9), volume=[-1.0]), "row_count_check,value_range_check"),
    ],
)
def test_error_level_checks_determine_gate_result(spark, bars, failed):
    result = verdict(spark, bars)
    assert (result["passed"], result["failed_errors"]) == (not failed, failed)


def test_warnings_are_counted_but_do_not_fail(spark):
    result = verdict(
        spark, changed(random_walk(100), ts=[at(hours=1)]), hours=99 + 24.01
    )
    assert (result["passed"], result["passed_checks"], result["failed_checks"]) == (
        True,
        4,
        2,
    )


def test_thresholds_are_configurable_and_accept_zero(spark):
    rules = QualityRules(
        max_null_ratio=0,
        min_rows=0,
        value_ranges={"price": (0, 1)},
        check_freshness=False,
    )
    result = verdict(spark, changed(random_walk(200), volume=[None]), rules)
    assert result["failed_errors"] == "null_value_check,value_range_check"
    assert dict(result["above_range"]) == {"price": 200}
    assert len(result["checks"]) == 5


def test_missing_columns_fail_schema_validation_without_raising(spark, tmp_path):
    incomplete_table = arrow_table("market_bars", random_walk(100)).drop_columns(
        ["volume", "ts"]
    )
    result_df = validation_job(
        spark, write_input_file(tmp_path, "market_bars", incomplete_table)
    )
    assert column(result_df, "failed_errors") == ["schema_validation"]


def test_failing_series_raise_in_strict_mode_and_are_filtered_otherwise(
    spark, tmp_path
):
    data_dir = write_input_file(
        tmp_path, "market_bars", random_walk(100) + random_walk(5, coin="short")
    )
    validated_table = SnapshotTable(spark, tmp_path / "validated_bars")
    with pytest.raises(QualityGateError, match="short usd row_count_check") as exc_info:
        validation_job(spark, data_dir, str(tmp_path), strict=True)
    assert exc_info.value.report.count() == 12
    assert not validated_table.commits()
    validation_job(spark, data_dir, str(tmp_path))
    assert column(validated_table.read(), "coin_id") == ["coin"] * 100


def test_empty_input_fails_gate(spark, tmp_path):
    with pytest.raises(QualityGateError, match="no data"):
        validation_job(
            spark,
            write_input_file(tmp_path, "market_bars", []),
            str(tmp_path),
            strict=True,
        )
    saved_verdict = json.loads(next(tmp_path.glob("gate_verdict/*/*.json")).read_text())
    assert saved_verdict["passed"] is False


def test_saved_report_includes_per_column_metrics(spark, tmp_path):
    bars = changed(random_walk(50), price=[None], volume=[-1.0, -2.0], ts=[at(hours=1)])
    quality_report(
        spark, write_input_file(tmp_path, "market_bars", bars), str(tmp_path)
    )
    (line,) = (
        text
        for f in tmp_path.glob("quality_report/*/*.json")
        if (text := f.read_text())
    )
    report = json.loads(line)
    assert report["null_ratios"]["price"] == 0.02
    assert report["below_range"] == {"price": 0, "volume": 2, "market_cap": 0}
    assert report["duplicate_pct"] == 2
