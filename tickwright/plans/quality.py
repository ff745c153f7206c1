"""Data quality gate and report for the stored bars."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.sql import instant
from tickwright.operators import quality
from tickwright.operators.bars import get_latest_extraction_time
from tickwright.operators.quality import DEFAULT_RULES, QualityRules
from tickwright.session import checkpoint, run_concurrently, resolve_output_dir
from tickwright.sources.store import SnapshotTable
from tickwright.sources.tables import read_with_inferred_schema


def validation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
    as_of: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate every stored series and write the rows of passing series to ``validated_bars``.

    Also writes ``quality_report`` and the overall ``gate_verdict``. With ``strict``, a failing
    series or an empty input raises ``QualityGateError`` and ``validated_bars`` is not written.
    """
    folder = resolve_output_dir(spark, output_dir)
    bars = read_with_inferred_schema(spark, data_dir, "market_bars")
    assessment = check_stored_bars(bars, rules, as_of)
    verdict_table = SnapshotTable(spark, f"{folder}/gate_verdict", file_format="json")
    run_concurrently(
        spark,
        partial(write_report, assessment, folder),
        partial(verdict_table.write, quality.summarize_quality_gate(assessment)),
    )
    if strict:
        quality.require_all_passed(assessment)
    SnapshotTable(spark, f"{folder}/validated_bars").write(
        quality.filter_passing_rows(bars, assessment)
    )
    return quality.get_verdicts(assessment)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: QualityRules = DEFAULT_RULES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return all check results per series. The JSON ``quality_report`` adds column statistics."""
    assessment = check_stored_bars(
        read_with_inferred_schema(spark, data_dir, "market_bars"), rules, as_of
    )
    write_report(assessment, resolve_output_dir(spark, output_dir))
    return quality.explode_checks(assessment)


def check_stored_bars(
    bars: DataFrame, rules: QualityRules, as_of: datetime | None
) -> DataFrame:
    """Run and checkpoint the quality checks, by default as of the latest extraction time."""
    if as_of is None and rules.check_freshness and "extraction_time" in bars.columns:
        as_of = get_latest_extraction_time(bars)
    return checkpoint(
        quality.run_quality_checks(bars, instant(as_of) if as_of else "now()", rules)
    )


def write_report(assessment: DataFrame, folder: str) -> None:
    """Write the quality check results as JSON Lines, one record per series."""
    report_table = SnapshotTable(
        assessment.sparkSession, f"{folder}/quality_report", file_format="json"
    )
    report_table.write(assessment)
