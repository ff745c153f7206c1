"""Feature preparation, train/test splitting, scaling and forecast model training."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.sql import array, named, text, with_columns
from tickwright.models.experiment import Experiment, Run, SplitData
from tickwright.models.families import (
    FAMILIES,
    LINEAR_FAMILIES,
    TREE_FAMILIES,
    Model,
    resolve_family_settings,
)
from tickwright.models.moments import collect_moments_by_group
from tickwright.models.per_series import (
    as_tracked,
    compare_on_each_series,
    fit_each_series,
)
from tickwright.models.scaling import Scaler
from tickwright.models.validation import DEFAULT_FOLDS, ExpandingFolds, fold_summary
from tickwright.operators import splits
from tickwright.operators.features import (
    DEFAULT_SPEC,
    FeatureSpec,
    RowFilter,
    build_features,
    build_complete_sequences,
)
from tickwright.operators.joins import look_up_in_blocks
from tickwright.operators.scoring import score_matrix
from tickwright.operators.sequences import Sequences, get_block_rows, has_hot_key
from tickwright.operators.splits import DEFAULT_SEED, DEFAULT_TEST_FRACTION
from tickwright.plans.features import (
    ROW_KEY,
    ensure_feature_snapshot,
    get_feature_snapshots,
    parse_snapshot_version,
    write_names,
)
from tickwright.session import cached, checkpoint, run_concurrently, resolve_output_dir
from tickwright.sources.local import records_to_df
from tickwright.sources.schemas import SERIES_KEY, TABLE_SCHEMAS
from tickwright.sources.store import AppendTable, SnapshotTable, make_timestamped_label
from tickwright.sources.tables import read_table

EXPERIMENT = "next-price"

_MATRIX_COLUMNS = (*ROW_KEY, "ts", "features", "label")
_REPORTED_METRICS = [
    f"{s}_{m}" for s in ("train", "test") for m in ("rmse", "mae", "r2", "mape")
]


def build_training_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build a feature array for every labeled row, filling missing values with 0.

    Unknown columns in ``features`` are skipped; the names used are written to ``feature_names``.
    """
    features_df = build_features(
        read_table(spark, data_dir, "market_bars"), spec, keep=RowFilter.ALL
    )
    feature_names = [
        name for name in features or spec.model_features if name in features_df.columns
    ]
    if not feature_names:
        raise ValueError("none of the requested features exists")
    write_names(
        spark, f"{resolve_output_dir(spark, output_dir)}/feature_names", feature_names
    )
    return splits.build_zero_filled_matrix(
        features_df, feature_names, spec.label, ROW_KEY
    )


def time_split(
    spark: SparkSession, data_dir: str, test_fraction: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """Split each series chronologically, assigning its latest feature rows to the test set."""
    split_df = splits.split_by_time(
        _load_labelled_sequences(spark, data_dir, DEFAULT_SPEC), test_fraction
    )
    return split_df.select(*ROW_KEY, "ts", "split_pos", "split_name")


def random_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a seeded, exact-size random sample of each series' feature rows to the test set."""
    bars = read_table(spark, data_dir, "market_bars")
    is_skewed = has_hot_key(bars, SERIES_KEY)
    keys_df = build_features(bars, may_be_hot=is_skewed).select(*ROW_KEY, "ts")
    return splits.split_randomly(
        keys_df, ROW_KEY, test_fraction, seed=seed, may_be_hot=is_skewed
    )


def standard_scale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Standardize all rows using training set statistics, which are written to ``scaler``."""
    matrix = checkpoint(
        _build_split_matrix(_load_labelled_sequences(spark, data_dir, spec))
    )
    moments = collect_moments_by_group(
        matrix.where("split_name = 'train'"), "split_name"
    )
    if not moments:
        return matrix.select(*ROW_KEY, "split_name", "features").limit(0)
    scaler = Scaler.from_moments(spec.model_features, moments["train"])
    scaler_df = records_to_df(
        spark, scaler.terms(), "feature string, center double, spread double"
    )
    SnapshotTable(spark, f"{resolve_output_dir(spark, output_dir)}/scaler").write(
        scaler_df
    )
    return matrix.select(
        *ROW_KEY, "split_name", *named(features=array(scaler.scaled()))
    )


def fit_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides: Any
) -> DataFrame:
    """Fit one ridge regression of the next price on all series and return its weights."""
    return _fit_linear_weights(spark, data_dir, output_dir, "ridge", overrides)


def fit_lasso(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides: Any
) -> DataFrame:
    """Fit one lasso regression on all series and return its sparse weights."""
    return _fit_linear_weights(spark, data_dir, output_dir, "lasso", overrides)


def fit_elasticnet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides: Any
) -> DataFrame:
    """Fit one elastic net regression on all series and return its weights."""
    return _fit_linear_weights(spark, data_dir, output_dir, "elasticnet", overrides)


def fit_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides: Any
) -> DataFrame:
    """Fit one random forest on all series and return test predictions."""
    return _predict_test_split(spark, data_dir, output_dir, "random_forest", overrides)


def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides: Any
) -> DataFrame:
    """Fit boosted trees without row or feature subsampling and return test predictions."""
    return _predict_test_split(
        spark, data_dir, output_dir, "gradient_boosting", overrides
    )


def fit_boosting_subsampled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides: Any
) -> DataFrame:
    """Fit boosted trees with row and feature subsampling and return test predictions."""
    return _predict_test_split(
        spark, data_dir, output_dir, "boosting_subsampled", overrides
    )


def fit_boosting_colsampled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **overrides: Any
) -> DataFrame:
    """Fit boosted trees with feature subsampling and larger leaves, and return test predictions."""
    return _predict_test_split(
        spark, data_dir, output_dir, "boosting_colsampled", overrides
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Sequence[str] = ("ridge", "random_forest"),
    overrides: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Rank features by their weight or normalized gain in each family's model."""
    experiment = Experiment(spark, resolve_output_dir(spark, output_dir), EXPERIMENT)
    with _cached_train_test_split(spark, data_dir) as data:
        fit_tasks = [
            partial(experiment.train, data, f, (overrides or {}).get(f))
            for f in families
        ]
        runs = run_concurrently(spark, *fit_tasks) if data.n_train else []
    return experiment.write_importances(runs)


def ridge_per_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
    **overrides: Any,
) -> DataFrame:
    """Fit and evaluate one ridge model per series, and write the models to ``series_models``."""
    matrix = checkpoint(
        _build_split_matrix(_load_labelled_sequences(spark, data_dir, spec))
    )
    train_df = matrix.where("split_name = 'train'")
    models = SnapshotTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/series_models"
    ).write(
        fit_each_series(train_df, spec.model_features, ["ridge"], {"ridge": overrides})
    )
    residual = "(label - prediction)"
    is_test = "split_name = 'test'"
    aggregations = named(
        n_train=f"count_if(NOT {is_test})",
        n_test=f"count_if({is_test})",
        train_rmse=f"sqrt(avg({residual} * {residual}) FILTER (WHERE NOT {is_test}))",
        test_rmse=f"sqrt(avg({residual} * {residual}) FILTER (WHERE {is_test}))",
        test_mae=f"avg(abs({residual})) FILTER (WHERE {is_test})",
        last_prediction="max_by(prediction, row_no)",
    )
    join_fn = partial(
        look_up_in_blocks, position="row_no", block_rows=get_block_rows(spark)
    )
    scored = score_matrix(matrix, spec.model_features, models, SERIES_KEY, join_fn)
    return scored.groupBy(*SERIES_KEY).agg(*aggregations)


def train_best_linear_per_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Sequence[str] = tuple(LINEAR_FAMILIES),
    overrides: Mapping[str, Mapping[str, Any]] | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compare linear families per series and append each series' best model to ``model_bundles``.

    Use this for low-priced series, since a pooled model is dominated by the highest-priced series.
    """
    with cached(
        _build_split_matrix(_load_labelled_sequences(spark, data_dir, spec))
    ) as split_df:
        ranked_models = compare_on_each_series(
            split_df, spec.model_features, families, overrides
        )
    name_expr = "concat_ws('/', coin_id, vs_currency)"
    null_columns = dict.fromkeys(("ensemble_path", "feature_set"), "string(NULL)")
    best_models = with_columns(
        ranked_models.where("model_rank = 1"), model_name=name_expr, **null_columns
    )
    tracked_runs = as_tracked(
        best_models, "training", text(make_timestamped_label("features"))
    )
    path = f"{resolve_output_dir(spark, output_dir)}/model_bundles"
    bundles_table = AppendTable(spark, path, TABLE_SCHEMAS["model_bundles"])
    bundles_table.append(tracked_runs.select(*bundles_table.schema.names))
    return ranked_models.drop("intercept", "terms")


def time_series_cv(
    spark: SparkSession,
    data_dir: str,
    family: str = "ridge",
    n_folds: int = DEFAULT_FOLDS,
    spec: FeatureSpec = DEFAULT_SPEC,
    **overrides: Any,
) -> DataFrame:
    """Cross-validate a family on expanding windows, fitting a scaler per fold on training rows."""
    settings = resolve_family_settings(family, overrides)
    with _cached_cv_folds(
        _load_labelled_sequences(spark, data_dir, spec), spec.model_features, n_folds
    ) as folds:
        fold_results = folds.validate(family, settings)
    schema = "fold_no int, n_train bigint, n_test bigint, rmse double"
    schema += ", cv_rmse_mean double, cv_rmse_std double"
    return records_to_df(
        spark,
        [fold._asdict() | fold_summary(fold_results) for fold in fold_results],
        schema,
    )


def training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Sequence[str] = tuple(FAMILIES),
    overrides: Mapping[str, Mapping[str, Any]] | None = None,
    cross_validate: bool = False,
    spec: FeatureSpec = DEFAULT_SPEC,
    label: str | None = None,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a feature snapshot if the stored bars changed, then run ``train_on_snapshot``."""
    folder = resolve_output_dir(spark, output_dir)
    ensure_feature_snapshot(read_table(spark, data_dir, "market_bars"), folder, spec)
    return train_on_snapshot(
        spark,
        folder,
        families,
        overrides,
        cross_validate,
        spec,
        label,
        test_fraction,
        seed,
    )


def train_on_snapshot(
    spark: SparkSession,
    folder: str,
    families: Sequence[str] = tuple(FAMILIES),
    overrides: Mapping[str, Mapping[str, Any]] | None = None,
    cross_validate: bool = False,
    spec: FeatureSpec = DEFAULT_SPEC,
    label: str | None = None,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    snapshot: str | None = None,
) -> DataFrame:
    """Train and compare model families on a feature snapshot in ``folder``, by default the latest.

    Records every run, with per-fold errors if ``cross_validate`` is set. Saves and registers every
    model and writes its feature importances. The best is published as ``best_model`` for serving.
    A family already trained on the same data with the same settings is not retrained.
    """
    snapshots = get_feature_snapshots(spark, folder)
    snapshot, label = snapshot or snapshots.newest().label, label or spec.label
    features = [name for name in spec.model_features if name != label]
    matrix = splits.build_design_matrix(
        snapshots.read(snapshot), features, label, [*ROW_KEY, "ts"]
    )
    seeded_overrides = dict(overrides or {})
    seeded_overrides |= {
        family: {"seed": seed, **seeded_overrides.get(family, {})}
        for family in TREE_FAMILIES
    }
    split_params = dict(label_column=label, test_share=test_fraction, seed=seed)
    experiment = Experiment(spark, folder, EXPERIMENT)
    split_df = splits.split_stored_by_time(matrix, test_fraction)
    data = SplitData(
        split_df, features, ROW_KEY, parse_snapshot_version(snapshot), **split_params
    )
    with ExitStack() as stack:
        folds = None
        if cross_validate:
            folds = stack.enter_context(
                _cached_cv_folds(Sequences.of(matrix, SERIES_KEY, ["row_no"]), features)
            )
        runs = experiment.train_all(data, families, seeded_overrides, folds)
    best_run, *_ = run_concurrently(
        spark,
        partial(experiment.keep_best, runs),
        partial(experiment.register, runs),
        partial(experiment.write_importances, runs),
    )
    return _build_model_comparison(spark, data, runs, best_run)


def _build_model_comparison(
    spark: SparkSession, data: SplitData, runs: Sequence[Run], best_run: Run | None
) -> DataFrame:
    sizes = dict(
        n_train=data.n_train, n_test=data.n_test, n_features=len(data.features)
    )
    records = [
        dict(
            run.metrics,
            **sizes,
            model_type=run.family,
            is_best=run is best_run,
            error_text=run.error,
        )
        for run in runs
    ]
    metric_fields = ", ".join(f"{name} double" for name in _REPORTED_METRICS)
    schema = f"model_type string, n_train bigint, n_test bigint, n_features int, {metric_fields}"
    return records_to_df(
        spark, records, f"{schema}, is_best boolean, error_text string"
    )


def _fit_linear_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    family: str,
    overrides: dict,
) -> DataFrame:
    experiment = Experiment(spark, resolve_output_dir(spark, output_dir), EXPERIMENT)
    records = []
    with _cached_train_test_split(spark, data_dir) as data:
        if data.n_train:
            model = _train_single_model(experiment, data, family, overrides)
            records = [
                dict(t, term=t["feature"]) for t in model.scaler.terms(model.weights)
            ]
            records.append(dict(term="intercept", weight=model.intercept))
    return records_to_df(
        spark, records, "term string, center double, spread double, weight double"
    )


def _predict_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    family: str,
    overrides: dict,
) -> DataFrame:
    experiment = Experiment(spark, resolve_output_dir(spark, output_dir), EXPERIMENT)
    with _cached_train_test_split(spark, data_dir) as data:
        test_df = data.matrix.where("split_name = 'test'")
        if data.n_train:
            scored = _train_single_model(experiment, data, family, overrides).predict(
                test_df
            )
        else:
            scored = test_df.selectExpr("*", "double(NULL) AS prediction").limit(0)
        prediction_columns = named(y_true="label", y_pred="prediction")
        return checkpoint(scored.select(*ROW_KEY, "ts", *prediction_columns))


def _train_single_model(
    experiment: Experiment, data: SplitData, family: str, overrides: dict
) -> Model:
    run = experiment.train(data, family, overrides)
    experiment.publish([run], run)
    return run.model


def _load_labelled_sequences(
    spark: SparkSession, data_dir: str, spec: FeatureSpec
) -> Sequences:
    return build_complete_sequences(read_table(spark, data_dir, "market_bars"), spec)


def _build_split_matrix(
    series: Sequences, test_fraction: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    return splits.split_by_time(series, test_fraction).select(
        *_MATRIX_COLUMNS, "split_name"
    )


@contextmanager
def _cached_train_test_split(spark: SparkSession, data_dir: str) -> Iterator[SplitData]:
    spec = DEFAULT_SPEC
    split_params = dict(label_column=spec.label, test_share=DEFAULT_TEST_FRACTION)
    with cached(
        _build_split_matrix(_load_labelled_sequences(spark, data_dir, spec))
    ) as matrix:
        yield SplitData(
            matrix,
            spec.model_features,
            ROW_KEY,
            make_timestamped_label("features"),
            **split_params,
        )


@contextmanager
def _cached_cv_folds(
    series: Sequences, features: Sequence[str], n_folds: int = DEFAULT_FOLDS
) -> Iterator[ExpandingFolds]:
    segmented = splits.with_cv_segments(series, n_folds).select(
        *_MATRIX_COLUMNS, "segment"
    )
    with cached(segmented) as matrix:
        yield ExpandingFolds(matrix, features, ROW_KEY)
