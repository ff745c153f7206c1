"""Tests that feature table jobs minimize shuffle, memory and storage use. All data is synthetic."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_table,
    column,
    write_input_file,
    physical_plan,
    random_walk,
    records,
    settings,
    run_reference_sql,
)
from tickwright.models.trees import BinnedDataset
from tickwright.operators import profile, splits
from tickwright.operators.sequences import BLOCK_ROWS_SETTING
from tickwright.plans import features, profiles, release, training


def test_split_stored_by_time_matches_reference_sql(spark, odd):
    expected = run_reference_sql("time_split", odd).select(
        [*features.ROW_KEY, "split_name"]
    )
    stored_df = spark.createDataFrame(expected).drop("split_name")
    assert_same_table(splits.split_stored_by_time(stored_df), expected)


def test_ridge_per_series_joins_models_on_block_key(spark, tmp_path):
    data_dir = write_input_file(tmp_path, "market_bars", random_walk(60))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = training.ridge_per_series(spark, data_dir)
        assert re.search(r"ShuffledHashJoin \[_block#\d+\]", physical_plan(result_df))
        assert [(row["n_train"], row["n_test"]) for row in records(result_df)] == [
            (28, 7)
        ]


def test_frequent_values_partition_count_scales_with_row_count(spark, tmp_path):
    n_partitions = spark.sparkContext.defaultParallelism + 29
    low_cardinality_bars = [
        bar | dict(price=round(bar["price"], -3), volume=-0.0 if i % 2 else 0.0)
        for i, bar in enumerate(random_walk(n_partitions * 20))
    ]
    data_dir = write_input_file(
        tmp_path, "market_bars", low_cardinality_bars + random_walk(4, coin="short")
    )
    with settings(spark, {BLOCK_ROWS_SETTING: 5}):
        assert f", {n_partitions})" in physical_plan(
            profiles.frequent_values(spark, data_dir)
        )
        assert_matches_sql(profiles.frequent_values, spark, data_dir)


def snapshot_codecs(spark, job, work_dir):
    job(
        spark,
        write_input_file(work_dir, "market_bars", random_walk(120)),
        str(work_dir),
    )
    footers = map(
        pq.read_metadata, work_dir.glob("feature_snapshots_parquet/*/*.parquet")
    )
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_feature_snapshots_use_zstd_unless_session_sets_codec(spark, tmp_path):
    assert snapshot_codecs(spark, features.feature_table, tmp_path / "default") == {
        "ZSTD"
    }
    with settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        assert snapshot_codecs(spark, features.feature_table, tmp_path / "named") == {
            "GZIP"
        }


def test_gated_snapshots_use_zstd(spark, tmp_path):
    assert snapshot_codecs(spark, features.gated_feature_table, tmp_path) == {"ZSTD"}


def test_release_trains_boosted_families_in_shared_passes(spark, sample, monkeypatch):
    fit_results = []
    original_fit_together = BinnedDataset.fit_together

    def spy_fit_together(dataset, boosters):
        fit_results.append(original_fit_together(dataset, boosters))
        return fit_results[-1]

    monkeypatch.setattr(BinnedDataset, "fit_together", spy_fit_together)
    stump_params = dict(n_trees=1, max_depth=1)
    overrides = dict(gradient_boosting=stump_params, boosting_colsampled=stump_params)
    release.release_cycle_job(
        spark, sample, families=["ridge", *overrides], overrides=overrides
    )
    assert list(map(len, fit_results)) == [2]


def test_saved_gated_table_uses_zstd_in_external_session(spark, tmp_path):
    external_session = spark.newSession()
    external_session.conf.unset("spark.sql.parquet.compression.codec")
    features_df = features.gated_feature_table(
        external_session, write_input_file(tmp_path, "market_bars", random_walk(120))
    )
    features_df.write.parquet(str(tmp_path / "saved"))
    footers = map(pq.read_metadata, tmp_path.glob("saved/*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
