"""Data profiling for the stored bars and their feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import profile
from tickwright.operators.features import (
    DEFAULT_SPEC,
    FeatureSpec,
    RowFilter,
    build_features,
)
from tickwright.session import checkpoint
from tickwright.sources.schemas import SERIES_KEY
from tickwright.sources.tables import read_table


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, time range, moments and exact quartiles per series and measure."""
    return profile.compute_series_statistics(read_table(spark, data_dir, "market_bars"))


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile special values, exact tail quantiles, skewness and kurtosis by series and measure."""
    return profile.compute_series_distributions(
        read_table(spark, data_dir, "market_bars")
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column per quote currency."""
    return profile.approx_distinct_counts(
        read_table(spark, data_dir, "market_bars"), "vs_currency"
    )


def frequent_values(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most frequent values per series and measure, to detect stuck or pegged feeds."""
    return profile.get_most_frequent_values(
        read_table(spark, data_dir, "market_bars"), limit
    )


def value_histograms(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram per series and measure, omitting empty bins."""
    return profile.compute_series_histograms(
        read_table(spark, data_dir, "market_bars"), n_bins
    )


def column_profile(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Profile each feature column's type, category and missing values before row filtering."""
    features_df = build_features(
        read_table(spark, data_dir, "market_bars"), spec, keep=RowFilter.ALL
    )
    return profile.profile_missing_values(features_df.drop("row_no"))


def numeric_summary(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute moments and exact quartiles of every feature and label across all series."""
    features_df = _build_numeric_features(spark, data_dir, spec)
    return profile.summarize_columns(checkpoint(features_df), features_df.columns)


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute approximate percentiles of every feature and label in a single pass."""
    features_df = _build_numeric_features(spark, data_dir, spec)
    return profile.approx_quantiles(features_df, features_df.columns, percentiles)


def target_summary(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute per-series moments of the price and each label over the rows used for modeling."""
    features_df = build_features(read_table(spark, data_dir, "market_bars"), spec)
    return profile.compute_column_moments(
        features_df, ["price", *spec.target_columns()], SERIES_KEY
    )


def _build_numeric_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec
) -> DataFrame:
    features_df = build_features(read_table(spark, data_dir, "market_bars"), spec)
    return features_df.select(
        *profile.get_numeric_columns(features_df, exclude=["row_no"])
    )
