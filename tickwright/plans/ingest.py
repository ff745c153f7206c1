"""Ingest landed source responses into raw snapshots and a consolidated bar history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tickwright.errors import NoDataError
from tickwright.functions.sql import text, with_columns
from tickwright.operators import bars, charts, quotes
from tickwright.session import cached, checkpoint, run_concurrently, resolve_output_dir
from tickwright.sources.formats import SNAPSHOT_FORMATS, validate_format
from tickwright.sources.schemas import BAR_COLUMNS
from tickwright.sources.store import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    make_timestamped_label,
)
from tickwright.sources.tables import read_responses, read_table, spread

FETCH_KEY = ("response_id",)


def chart_to_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode valid charts to one bar per point and write the rest to ``unusable_responses``."""
    parsed = checkpoint(charts.parse_charts(read_responses(spark, data_dir)))
    quarantine = AppendTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/unusable_responses"
    )
    quarantine.append_new(charts.get_invalid_charts(parsed), FETCH_KEY)
    return charts.explode_chart_bars(parsed)


def extract_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a raw snapshot per chart response, using the fallback feed if the fetch failed.

    Snapshots go to ``raw_snapshots``; errors with no applicable fallback go to ``failed_fetches``.
    """
    folder = resolve_output_dir(spark, output_dir)
    candles = read_table(spark, data_dir, "candle_bars")
    parsed = charts.parse_charts(read_responses(spark, data_dir))
    with cached(charts.choose_sources(parsed)) as fetches:
        extracted = bars.with_snapshot_name(charts.extract_bars(fetches, candles))
        failed = charts.get_invalid_charts(fetches.where("data_source IS NULL"))
        raw, _ = run_concurrently(
            spark,
            partial(
                AppendTable(spark, f"{folder}/raw_snapshots").append_new,
                extracted,
                FETCH_KEY,
            ),
            partial(
                AppendTable(spark, f"{folder}/failed_fetches").append_new,
                failed,
                FETCH_KEY,
            ),
        )
    return raw.drop("snapshot_name")


def bar_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert stored and fetched bars into ``bar_history``, one bar per series and timestamp."""
    path = f"{resolve_output_dir(spark, output_dir)}/bar_history"
    history = KeyedTable(spark, path, bars.BAR_KEY, time_column="ts")
    stored_bars = read_table(spark, data_dir, "market_bars")
    if not history.commits():
        history.upsert(bars.deduplicate_stored_bars(stored_bars), "imported")
        stored_bars = stored_bars.limit(0)
    fetched_bars = charts.explode_chart_bars(
        charts.parse_charts(read_responses(spark, data_dir))
    )
    history.upsert(
        bars.build_history_upserts(history.read(), stored_bars, fetched_bars)
    )
    return history.read().select(*BAR_COLUMNS, "merge_action")


def lookback_bars(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[int] = (30, 365),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each series' bars per lookback window. ``as_of`` defaults to the latest extraction."""
    stored_bars = read_table(spark, data_dir, "market_bars")
    return bars.get_recent_bars(
        stored_bars, lookbacks, as_of or bars.get_latest_extraction_time(stored_bars)
    )


def quote_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the requested asset's price, market cap, volume and change from each quote response."""
    return quotes.parse_quotes(read_table(spark, data_dir, "source_responses"))


def asset_info(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, quotes.DocumentField] = quotes.ASSET_FIELDS,
) -> DataFrame:
    """Extract ``fields`` from each series' latest metadata document."""
    return quotes.get_latest_asset_info(
        read_table(spark, data_dir, "source_responses"), fields
    )


def raw_snapshot_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_formats: Sequence[str] = SNAPSHOT_FORMATS,
) -> DataFrame:
    """Export the stored bars to each ``raw_export_<format>`` and return the rows read back."""
    folder = resolve_output_dir(spark, output_dir)
    raw_bars = bars.with_snapshot_name(
        bars.replace_nan_with_null(read_table(spark, data_dir, "market_bars"))
    )

    def export_and_reload(file_format: str) -> DataFrame:
        exports = SnapshotTable(
            spark, f"{folder}/raw_export_{file_format}", file_format=file_format
        )
        reloaded = exports.write(spread(raw_bars, "ts"), make_timestamped_label("raw"))
        return reloaded.selectExpr(f"{text(file_format)} AS file_format", "*")

    tasks = [
        partial(export_and_reload, validate_format(file_format))
        for file_format in file_formats
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *tasks))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars of each series' latest snapshot. Raises ``NoDataError`` if there are none."""
    stored_bars = read_table(spark, data_dir, "market_bars")
    if stored_bars.isEmpty():
        raise NoDataError(f"there is no raw snapshot in {data_dir}")
    return bars.replace_nan_with_null(bars.get_latest_snapshot_bars(stored_bars))


def snapshot_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each snapshot's size and content hash, versioning any changes in ``manifest``."""
    current = bars.manifest(
        bars.replace_nan_with_null(read_table(spark, data_dir, "market_bars"))
    )
    current = checkpoint(current)
    versions = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/manifest",
        bars.SNAPSHOT_KEY,
        with_columns(current, version_no="1").schema,
    )
    versions.upsert(
        bars.get_changed_versions(current, versions.read(), bars.SNAPSHOT_KEY)
    )
    return current
