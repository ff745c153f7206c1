"""Tests for the model training, evaluation and release jobs and their saved artifacts."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_table,
    at,
    column,
    write_input_file,
    random_walk,
    records,
    run_reference_sql,
)
from tickwright.functions.sql import text, with_columns
from tickwright.models.families import TREE_FAMILIES
from tickwright.plans.features import get_feature_snapshots
from tickwright.plans.registry import auto_promote
from tickwright.plans.release import release_cycle_job
from tickwright.plans.tracking import fetch_best_model
from tickwright.plans.training import training_job
from tickwright.sources.store import AppendTable, SnapshotTable
from tickwright.sources.tables import read_table

FAMILIES = ("gradient_boosting", "ridge", "no_such_family", "lasso")
OVERRIDES = {"gradient_boosting": dict(n_trees=2, max_depth=3), "lasso": dict(alpha=-1)}


def test_every_family_fails_without_training_rows(spark, tmp_path):
    rows = records(
        training_job(spark, write_input_file(tmp_path, "market_bars", random_walk(26)))
    )
    assert len(rows) == 7
    assert all(row["error_text"] and not row["is_best"] for row in rows)
    assert {(row["n_train"], row["n_test"]) for row in rows} == {(0, 1)}


def test_release_rmse_matches_saved_model_on_edge_case_data(spark, odd, tmp_path):
    releases = records(
        release_cycle_job(spark, odd, str(tmp_path), families=["ridge", "lasso"])
    )
    bundles_by_run = {
        b["run_id"]: b for b in records(read_table(spark, tmp_path, "model_bundles"))
    }
    candles = run_reference_sql("candle_feature_job", odd).to_pandas().sort_values("ts")
    assert releases
    for row in releases:
        series, bundle = (
            candles[candles.coin_id == row["coin_id"]],
            bundles_by_run[row["run_id"]],
        )
        test_set = series[len(series) * 4 // 5 :]
        contributions = (
            t["weight"] * (test_set[t["feature"]] - t["center"]) / t["spread"]
            for t in bundle["terms"]
        )
        residuals = test_set.target_price - bundle["intercept"] - sum(contributions)
        assert (row["n_test"], row["rmse"]) == pytest.approx(
            (len(test_set), (residuals**2).mean() ** 0.5)
        )
        assert row["gate_passed"] or not row["candidate_staged"]


def periodic_bars(coin_id, hours=range(300)):
    return [
        dict(
            coin_id=coin_id,
            vs_currency="usd",
            ts=at(hours=i),
            price=p,
            high=p + 1,
            low=p - 1,
        )
        | dict(volume=5.0, market_cap=p * 1e3)
        for i, p in zip(hours, 100 + 10 * np.sin(np.array(hours) / 8))
    ]


def test_release_stages_candidate_only_if_best_and_gate_passes(spark, tmp_path):
    def make_run_and_bundle(model, bundle_id, rmse, feature_set="candles"):
        run = dict(
            run_id=model, experiment=model, start_time=at(), metrics={"rmse": rmse}
        )
        bundle = dict(
            bundle_id=bundle_id, model_name=model, run_id=model, saved_at=at(), terms=[]
        )
        series = dict(
            coin_id=model.split("/")[0], vs_currency="usd", feature_set=feature_set
        )
        return run, bundle | series | dict(intercept=0.0)

    existing_models = [
        ("beaten/usd/candles", 1, 50.0),
        ("unbeaten/usd/candles", 2, 1e-6),
        ("new", 3, 50.0, None),
    ]
    runs, bundles = zip(*(make_run_and_bundle(*model) for model in existing_models))
    write_input_file(tmp_path, "training_runs", list(runs))
    write_input_file(tmp_path, "model_bundles", list(bundles))
    data_dir = write_input_file(
        tmp_path,
        "candle_bars",
        periodic_bars("beaten") + periodic_bars("unbeaten") + periodic_bars("new"),
    )
    output_dir = tmp_path / "out"
    tree_overrides = dict.fromkeys(TREE_FAMILIES, dict(n_trees=2, max_depth=3))
    result_df = release_cycle_job(
        spark, data_dir, str(output_dir), overrides=tree_overrides
    )
    columns = ("experiment", "recommendation", "gate_passed", "candidate_staged")
    assert [
        tuple(row.values()) for row in records(result_df.select(*columns), "experiment")
    ] == [
        ("beaten/usd/candles", "DEPLOY", True, True),
        ("new/usd/candles", "FIRST RUN", True, True),
        ("unbeaten/usd/candles", "REJECT", False, False),
    ]
    assert min(column(result_df, "r2")) > 0.99
    deployed_ids = column(
        SnapshotTable(spark, output_dir / "deployment").read(),
        "bundle_id",
        "experiment",
    )
    assert (
        deployed_ids == column(result_df, "staged_bundle_id", "experiment")
        and deployed_ids[-1] == 2
    )

    assert_same_table(
        release_cycle_job(spark, data_dir, str(output_dir), overrides=tree_overrides),
        result_df,
    )
    assert AppendTable(spark, output_dir / "training_runs").read().count() == 3 * 7
