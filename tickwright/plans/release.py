"""Release pipeline: retrain on the candle feed, then compare, gate and stage models for serving."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.sql import named, text, with_columns
from tickwright.models.experiment import Experiment, SplitData
from tickwright.models.families import FAMILIES, TREE_FAMILIES
from tickwright.models.per_series import as_tracked, compare_on_each_series
from tickwright.operators import runs, splits
from tickwright.operators.bars import content_hash, manifest
from tickwright.operators.candles import CANDLE_FEATURES, CANDLE_LABEL
from tickwright.operators.evaluation import (
    FORECAST_KEY,
    compute_summary_metrics,
    rank_models,
)
from tickwright.operators.joins import look_up
from tickwright.operators.runs import DEFAULT_THRESHOLDS, DeploymentThresholds
from tickwright.operators.scoring import get_latest_bundles
from tickwright.operators.sequences import Sequences
from tickwright.plans.features import candle_feature_job
from tickwright.plans.tracking import write_comparison_report
from tickwright.session import cached, checkpoint, run_concurrently, resolve_output_dir
from tickwright.sources.schemas import SERIES_KEY
from tickwright.sources.store import AppendTable, SnapshotTable
from tickwright.sources.tables import read_table

FEATURE_SET = "candles"

Overrides = Mapping[str, Mapping[str, Any]]


def release_cycle_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: DeploymentThresholds = DEFAULT_THRESHOLDS,
    families: Sequence[str] = tuple(FAMILIES),
    overrides: Overrides | None = None,
) -> DataFrame:
    """Retrain each series' candle model and select the model to deploy.

    Candle and hourly models use different features. Candle models are named
    ``<coin>/<currency>/candles`` and their bundles record their ``feature_set``, so one kind is
    never staged in place of the other.

    Linear families are fitted per series and tree families once on all series. Each is evaluated
    on every series and recorded as a run. The best run becomes the candidate, which is compared
    with the model's previous runs and checked against the deployment gate. The saved model with
    the lowest RMSE is written to ``deployment``; the candidate is eligible only if it passed.

    Returns one row per retrained model. Also writes the candle snapshots, the new
    ``training_runs`` and ``model_bundles``, and the ``comparison_report``.
    """
    folder = resolve_output_dir(spark, output_dir)
    history, saved_bundles = _load_runs_and_bundles(spark, data_dir, folder)
    features_df = candle_feature_job(spark, data_dir, folder)
    new_runs = checkpoint(
        _fits_to_runs(_retrain(features_df, folder, families, overrides or {}), history)
    )
    # Exclude these run IDs so that a retry is not compared against its own first attempt.
    history = history.join(new_runs.select("run_id"), "run_id", "anti")
    saved_bundles = saved_bundles.join(new_runs.select("run_id"), "run_id", "anti")
    candidates = new_runs.where("model_rank = 1")

    previous_runs = look_up(
        history, candidates.select("experiment"), ["experiment"], "left_semi"
    )
    combined_runs = previous_runs.unionByName(candidates.select(*history.columns))
    recent_runs = checkpoint(runs.get_recent_runs(combined_runs))
    gate_results = runs.evaluate_deployment_gate(
        recent_runs.select(*history.columns), thresholds
    )
    decisions = checkpoint(
        candidates.join(runs.compare_with_baseline(recent_runs), "experiment").join(
            gate_results.selectExpr("experiment", "passed AS gate_passed"), "experiment"
        )
    )
    staged_bundles = checkpoint(
        _select_best_bundles(
            previous_runs, saved_bundles, decisions.where("gate_passed")
        )
    )

    def append_new_runs(table_name: str, columns: Sequence[str]) -> None:
        AppendTable(spark, f"{folder}/{table_name}").append_new(
            new_runs.select(*columns), ["run_id"]
        )

    run_concurrently(
        spark,
        partial(append_new_runs, "training_runs", history.columns),
        partial(append_new_runs, "model_bundles", saved_bundles.columns),
        partial(write_comparison_report, recent_runs, folder),
        partial(SnapshotTable(spark, f"{folder}/deployment").write, staged_bundles),
    )
    staged_columns = named(staged_run_id="run_id", staged_bundle_id="bundle_id")
    return decisions.join(
        staged_bundles.select("experiment", *staged_columns), "experiment", "left"
    ).selectExpr(
        *("experiment", *SERIES_KEY, "run_id", "model_type", "n_test", "rmse", "r2"),
        *(
            "baseline_run_id",
            "baseline_rmse",
            "rmse_change_pct",
            "recommendation",
            "gate_passed",
        ),
        *(
            "staged_run_id",
            "staged_bundle_id",
            "staged_run_id <=> run_id AS candidate_staged",
        ),
    )


def _load_runs_and_bundles(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the input runs and candle bundles, plus those recorded or staged by previous cycles."""
    history = read_table(spark, data_dir, "training_runs")
    recorded_runs = AppendTable(spark, f"{folder}/training_runs", history.schema).read()
    history = history.unionByName(
        recorded_runs.join(history.select("run_id"), "run_id", "anti")
    )
    saved_bundles = read_table(spark, data_dir, "model_bundles").where(
        f"feature_set = {text(FEATURE_SET)}"
    )
    deployment = SnapshotTable(spark, f"{folder}/deployment", saved_bundles.schema)
    return history, (
        saved_bundles.unionByName(deployment.read())
        if deployment.commits()
        else saved_bundles
    )


def _retrain(
    features_df: DataFrame, folder: str, families: Sequence[str], overrides: Overrides
) -> DataFrame:
    """Train and return the model, test metrics, rank and data hash for each series and family."""
    features = list(CANDLE_FEATURES)
    matrix = splits.build_design_matrix(
        features_df, features, CANDLE_LABEL, [*SERIES_KEY, "ts"]
    )
    series_hashes = manifest(features_df, SERIES_KEY, features_df.columns).select(
        *SERIES_KEY, "content_hash"
    )
    with cached(
        splits.split_by_time(Sequences.of(matrix, SERIES_KEY, ["ts"]))
    ) as split_df:
        linear_families = [family for family in families if family not in TREE_FAMILIES]
        fitted_models = compare_on_each_series(
            split_df, features, linear_families, overrides
        ).drop("model_rank")
        fitted_models = with_columns(
            fitted_models.join(series_hashes, list(SERIES_KEY)),
            ensemble_path="string(NULL)",
        )
        if tree_families := [family for family in families if family in TREE_FAMILIES]:
            data_version = features_df.selectExpr(
                content_hash(features_df.columns)
            ).first()[0]
            data = SplitData(
                split_df, features, [*SERIES_KEY, "split_pos"], data_version
            )
            experiment = Experiment(
                features_df.sparkSession, f"{folder}/pooled", FEATURE_SET
            )
            experiment.announce(data, tree_families, overrides)
            fit_tasks = [
                partial(_fit_pooled_model, experiment, data, f, overrides.get(f))
                for f in tree_families
            ]
            for fit_df in (
                run_concurrently(features_df.sparkSession, *fit_tasks)
                if data.n_train
                else []
            ):
                fitted_models = fitted_models.unionByName(
                    fit_df.select(*fitted_models.columns)
                )
    return rank_models(fitted_models, "rmse")


def _fit_pooled_model(
    experiment: Experiment,
    data: SplitData,
    family: str,
    settings: Mapping[str, Any] | None,
) -> DataFrame:
    """Fit one model on all series and return it with per-series test metrics."""
    run = experiment.train(data, family, settings)
    scored = run.model.predict(data.matrix.where("split_name = 'test'"))
    predictions = scored.select(
        *SERIES_KEY,
        *named(model_type=text(family), y_true="label", y_pred="prediction"),
    )
    metrics = compute_summary_metrics(predictions, FORECAST_KEY).withColumnRenamed(
        "n_pairs", "n_test"
    )
    bundle = experiment.bundle_of(run.run_id).select(
        "model_type", "intercept", "terms", "ensemble_path"
    )
    fit_df = checkpoint(look_up(metrics, bundle, ["model_type"]))
    return with_columns(
        fit_df, n_train=f"{data.n_train}L", content_hash=text(data.version)
    )


def _fits_to_runs(fitted_models: DataFrame, history: DataFrame) -> DataFrame:
    """Convert fitted models to run records that start after every run in ``history``."""
    name_expr = f"concat_ws('/', coin_id, vs_currency, {text(FEATURE_SET)})"
    named_models = with_columns(
        fitted_models, model_name=name_expr, feature_set=text(FEATURE_SET)
    )
    latest_start_micros = (
        history.selectExpr("unix_micros(max(start_time))").first()[0] or 0
    )
    start_time_expr = f"greatest(now(), timestamp_micros({latest_start_micros + 1}L))"
    return as_tracked(named_models, "release", "content_hash", start_time_expr)


def _select_best_bundles(
    previous_runs: DataFrame, saved_bundles: DataFrame, passing_runs: DataFrame
) -> DataFrame:
    """Select each experiment's best bundle among runs that have both a bundle and an RMSE."""
    bundles = get_latest_bundles(saved_bundles.where("run_id IS NOT NULL"), ["run_id"])
    bundles = bundles.unionByName(passing_runs.select(*saved_bundles.columns))
    eligible_runs = previous_runs.unionByName(
        passing_runs.select(*previous_runs.columns)
    )
    best_runs = runs.best_runs(eligible_runs.join(bundles, "run_id", "left_semi"))
    best_runs = best_runs.where("score IS NOT NULL").select("run_id", "experiment")
    return bundles.join(best_runs, "run_id").select(
        *saved_bundles.columns, "experiment"
    )
