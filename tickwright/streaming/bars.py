"""Streaming jobs that incrementally update bar tables as source files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import bars, charts
from tickwright.session import cached, resolve_output_dir
from tickwright.sources.schemas import SERIES_KEY
from tickwright.sources.store import AppendTable, KeyedTable
from tickwright.sources.tables import spread, read_table_stream
from tickwright.streaming.runner import run_stream, upsert_stream


def chart_ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert bars from overlapping chart responses into ``current_bars``.

    The table gives precedence to the latest fetch, so batches need not read it and late responses
    cannot overwrite newer bars. Responses without bars go to ``unusable_responses``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    responses = read_table_stream(spark, data_dir, "source_responses")
    schema = bars.deduplicate_fetched_bars(
        charts.explode_chart_bars(charts.parse_charts(responses))
    ).schema
    path = f"{base_dir}/current_bars"
    bars_table = KeyedTable(
        spark, path, bars.BAR_KEY, schema, bars.FETCH_PRECEDENCE, time_column="ts"
    )
    rejected_table = AppendTable(spark, f"{base_dir}/unusable_responses")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            charts.parse_charts(spread(batch_df, "response_id"))
        ) as parsed_charts:
            bars_table.upsert(
                bars.deduplicate_fetched_bars(charts.explode_chart_bars(parsed_charts)),
                label,
            )
            rejected_table.append(charts.get_invalid_charts(parsed_charts), label)

    run_stream(responses, f"{bars_table.path}/_checkpoint", process_batch)
    return bars_table.read().drop("point_no")


def hourly_bars_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the last bar per series and hour into ``hourly_bars``, including late arrivals."""
    hourly_bars = bars.hourly_bars(read_table_stream(spark, data_dir, "market_bars"))
    path = f"{resolve_output_dir(spark, output_dir)}/hourly_bars"
    return upsert_stream(
        hourly_bars, path, [*SERIES_KEY, "bucket_start"], time_column="bucket_start"
    )
