"""Build feature tables from stored bars and candles, in full or by feature group."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.sql import named, text
from tickwright.operators import candles, quality
from tickwright.operators.bars import SNAPSHOT_KEY, content_hash, flag_snapshots
from tickwright.operators.features import (
    DEFAULT_SPEC,
    FeatureSpec,
    RowFilter,
    build_features,
    calendar_feature_exprs,
    build_earliest_features,
    pack_engineered_features,
    refresh_features,
)
from tickwright.operators.joins import look_up
from tickwright.plans.quality import check_stored_bars
from tickwright.session import checkpoint, run_concurrently, resolve_output_dir
from tickwright.sources.formats import validate_format
from tickwright.sources.local import records_to_df
from tickwright.sources.schemas import SERIES_KEY
from tickwright.sources.store import KeyedTable, SnapshotTable, make_timestamped_label
from tickwright.sources.tables import read_table

ROW_KEY = (*SERIES_KEY, "row_no")


def get_feature_snapshots(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> SnapshotTable:
    """Return the feature snapshot table in ``folder``. Each file format has its own table."""
    path = f"{folder}/feature_snapshots_{validate_format(file_format)}"
    return SnapshotTable(spark, path, file_format=file_format)


def ensure_feature_snapshot(bars: DataFrame, folder: str, spec: FeatureSpec) -> None:
    """Write a feature snapshot unless the latest in ``folder`` matches ``bars`` and ``spec``."""
    snapshots = get_feature_snapshots(bars.sparkSession, folder)
    version = bars.selectExpr(
        f"md5({content_hash(bars.columns)} || {text(repr(spec))})"
    ).first()[0]
    if (
        not snapshots.commits()
        or parse_snapshot_version(snapshots.newest().label) != version
    ):
        snapshots.write(
            build_features(bars, spec),
            f"{make_timestamped_label('features')}-{version}",
        )


def parse_snapshot_version(label: str) -> str:
    """Return a snapshot's data version: the hash in its label, or the full label if it has none."""
    return label.rpartition("-")[2]


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
    file_format: str = "parquet",
) -> DataFrame:
    """Build the model-ready feature table for all series and write it as a timestamped snapshot.

    The files have one column per feature; the result packs engineered features into an array.
    """
    snapshots = get_feature_snapshots(
        spark, resolve_output_dir(spark, output_dir), file_format
    )
    features = build_features(read_table(spark, data_dir, "market_bars"), spec)
    return pack_engineered_features(
        snapshots.write(features, make_timestamped_label("features")), spec
    )


def gated_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
    rules: quality.QualityRules = quality.DEFAULT_RULES,
) -> DataFrame:
    """Build ``feature_table`` for series passing quality checks; list the rest in ``held_back``."""
    folder = resolve_output_dir(spark, output_dir)
    bars = read_table(spark, data_dir, "market_bars")
    report = check_stored_bars(bars, replace(rules, check_freshness=False), as_of=None)
    rejected = report.where("NOT passed").select(*SERIES_KEY, "n_rows", "failed_errors")
    features = build_features(quality.filter_passing_rows(bars, report), spec)
    snapshot, _ = run_concurrently(
        spark,
        partial(
            get_feature_snapshots(spark, folder).write,
            features,
            make_timestamped_label("features"),
        ),
        partial(
            SnapshotTable(spark, f"{folder}/held_back", file_format="json").write,
            rejected,
        ),
    )
    return pack_engineered_features(snapshot, spec)


def feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Incrementally refresh ``current_features`` and return the upserted rows.

    Processes each series' latest snapshot and any snapshot not in ``applied_snapshots`` with its
    current row count. If the table does not exist, it is first built from all older snapshots.
    """
    folder = resolve_output_dir(spark, output_dir)
    stored_bars = read_table(spark, data_dir, "market_bars")
    row_counts = checkpoint(
        stored_bars.groupBy(*SNAPSHOT_KEY).agg(*named(n_rows="count(*)"))
    )
    table = KeyedTable(spark, f"{folder}/current_features", ROW_KEY)
    applied = KeyedTable(
        spark, f"{folder}/applied_snapshots", SNAPSHOT_KEY, row_counts.schema
    )
    unapplied = row_counts.join(applied.read(), row_counts.columns, "left_anti")
    new_keys = row_counts.groupBy(*SERIES_KEY).agg(
        *named(extraction_time="max(extraction_time)")
    )
    if table.commits():
        new_keys = new_keys.unionByName(unapplied.select(*SNAPSHOT_KEY)).distinct()
    bars = flag_snapshots(stored_bars, new_keys, "is_new")
    if not table.commits():
        table.upsert(build_features(bars.where("NOT is_new").drop("is_new"), spec))
    updates, refresh_starts = refresh_features(bars, "is_new", spec)
    stale_rows = look_up(table.read(), refresh_starts, SERIES_KEY).where(
        "row_no >= refresh_from"
    )
    upserted = table.upsert(updates, replacing=stale_rows)
    applied.upsert(unapplied)
    return pack_engineered_features(upserted, spec)


def head_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
    n_rows: int = 100,
) -> DataFrame:
    """Export each series' first feature rows to ``sample`` and the header to ``columns`` as CSV."""
    folder = resolve_output_dir(spark, output_dir)
    sample = build_earliest_features(
        read_table(spark, data_dir, "market_bars"), n_rows, spec
    )
    run_concurrently(
        spark,
        partial(
            SnapshotTable(spark, f"{folder}/sample", file_format="csv").write, sample
        ),
        partial(write_names, spark, f"{folder}/columns", sample.columns),
    )
    return pack_engineered_features(sample, spec)


def write_names(spark: SparkSession, path: str, names: Iterable[str]) -> None:
    """Write an ordered list of column names as CSV."""
    records = [dict(position=i, name=name) for i, name in enumerate(names, start=1)]
    names_df = records_to_df(spark, records, "position int, name string")
    SnapshotTable(spark, path, file_format="csv").write(names_df)


def derived_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each complete row's engineered features, without raw values, timestamps or labels."""
    features = build_features(read_table(spark, data_dir, "market_bars"), spec)
    return pack_engineered_features(features, spec).select(*ROW_KEY, "engineered")


def lag_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute lagged prices and volumes, and the price change over each lag, for every bar."""
    return _build_features_for_all_bars(
        spark, data_dir, spec, ["price", "volume", *spec.lag_columns()]
    )


def rolling_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the rolling mean, standard deviation, min and max features for every bar."""
    return _build_features_for_all_bars(spark, data_dir, spec, spec.rolling_columns())


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute UTC date parts, time-of-day flags and cyclical encodings for every bar."""
    return _build_features_for_all_bars(
        spark, data_dir, DEFAULT_SPEC, calendar_feature_exprs()
    )


def technical_indicators(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute volatility, momentum, price position and volume strength for every bar."""
    return _build_features_for_all_bars(spark, data_dir, spec, spec.indicator_columns())


def forecast_targets(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the labels for every bar: future price, relative change and direction."""
    return _build_features_for_all_bars(
        spark, data_dir, spec, ["price", *spec.target_columns()]
    )


def candle_feature_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the candle training set; write it to ``candles_processed`` and CSV ``candles_raw``."""
    folder = resolve_output_dir(spark, output_dir)
    label = make_timestamped_label("candles")
    features = candles.build_candle_features(read_table(spark, data_dir, "candle_bars"))
    snapshot = SnapshotTable(spark, f"{folder}/candles_processed").write(
        features, label
    )
    SnapshotTable(spark, f"{folder}/candles_raw", file_format="csv").write(
        snapshot, label
    )
    return snapshot


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each series' reported returns into price and market cap paths."""
    return candles.return_paths(read_table(spark, data_dir, "candle_bars"))


def _build_features_for_all_bars(
    spark: SparkSession, data_dir: str, spec: FeatureSpec, columns: Iterable[str]
) -> DataFrame:
    features = build_features(
        read_table(spark, data_dir, "market_bars"), spec, keep=RowFilter.ALL
    )
    return features.select(*ROW_KEY, "ts", *columns)
