"""Tests for splits and linear models against NumPy, and for tree ensembles on held-out rows."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import (
    assert_same_table,
    column,
    write_input_file,
    physical_plan,
    random_walk,
    records,
    settings,
    side_by_side,
    run_reference_sql,
)
from tickwright.models.families import FAMILIES, Trainer, resolve_family_settings
from tickwright.models.moments import collect_moments_by_group
from tickwright.operators.features import DEFAULT_SPEC
from tickwright.operators.sequences import BLOCK_ROWS_SETTING, Sequences
from tickwright.operators.splits import (
    split_randomly,
    split_pooled_randomly,
    with_cv_segments,
)
from tickwright.plans import training
from tickwright.plans.features import ROW_KEY
from tickwright.sources.schemas import MEASURE_COLUMNS, SERIES_KEY
from tickwright.sources.store import SnapshotTable
from tickwright.sources.tables import read_table

# The behaviour under test does not depend on ensemble size, so train only a few trees.
FEW_TREES = dict(n_trees=4)


def load_labelled_rows(data_dir):
    """Return sorted feature rows with inputs as ``x``, the label as ``y`` and their split."""
    features_pdf = run_reference_sql("feature_table", data_dir).to_pandas()
    features_pdf["x"] = [
        [*raw, *engineered]
        for raw, engineered in zip(
            features_pdf[list(MEASURE_COLUMNS)].values, features_pdf.engineered
        )
    ]
    split_pdf = run_reference_sql("time_split", data_dir).to_pandas().drop(columns="ts")
    return (
        features_pdf.merge(split_pdf)
        .sort_values(list(ROW_KEY))
        .rename(columns={"target_price_1h": "y"})
    )


def fit_reference_ridge(train):
    """Fit ridge by NumPy least squares; return means, scales, weights and a predict function."""
    x, y = np.array(list(train.x)), train.y.values
    mean = x.mean(0)
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(0), 1)
    x_augmented = np.vstack([(x - mean) / scale, np.eye(x.shape[1])])
    weights = np.linalg.lstsq(x_augmented, np.r_[y - y.mean(), np.zeros(x.shape[1])])[0]

    def predict(rows):
        return y.mean() + (list(rows.x) - mean) / scale @ weights

    return mean, scale, weights, predict


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module", params=["sample", "odd"])
def data(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, load_labelled_rows(data_dir)


def test_ridge_matches_reference_solution(spark, data):
    data_dir, rows = data
    train = rows[rows.split_name == "train"]
    mean, scale, weights, _ = fit_reference_ridge(train)
    terms = pd.DataFrame(records(training.fit_ridge(spark, data_dir))).set_index("term")
    feature_terms = terms.loc[DEFAULT_SPEC.model_features]
    np.testing.assert_allclose(feature_terms.center, mean, atol=1e-12)
    np.testing.assert_allclose(feature_terms.spread, scale)
    np.testing.assert_allclose(
        feature_terms.weight, weights, atol=1e-7 * abs(weights).max()
    )
    assert terms.weight["intercept"] == pytest.approx(train.y.mean())


@pytest.mark.parametrize(
    "fit, l1, l2", [(training.fit_lasso, 0.1, 0), (training.fit_elasticnet, 0.05, 0.05)]
)
def test_sparse_models_converge_to_optimum(spark, data, fit, l1, l2):
    """Any dual-feasible point gives a lower bound, so a small duality gap proves optimality."""
    data_dir, rows = data
    train = rows[rows.split_name == "train"]
    terms = pd.DataFrame(records(fit(spark, data_dir))).set_index("term")
    feature_terms = terms.loc[DEFAULT_SPEC.model_features]
    n = len(train)
    x_scaled = (
        list(train.x) - feature_terms.center.values
    ) / feature_terms.spread.values
    x = np.vstack([x_scaled / math.sqrt(n), math.sqrt(l2) * np.eye(66)])
    y = np.r_[(train.y - terms.weight["intercept"]) / math.sqrt(n), np.zeros(66)]
    residual = y - x @ feature_terms.weight.values
    objective = residual @ residual / 2 + l1 * feature_terms.weight.abs().sum()
    dual_point = residual * min(1, l1 / abs(x.T @ residual).max())
    assert objective <= (dual_point @ y - dual_point @ dual_point / 2) * 1.001
    assert l2 or (feature_terms.weight == 0).sum() > 5


def test_ridge_per_series_matches_reference_solution(spark, data, tmp_path):
    data_dir, rows = data
    expected = []
    for key, series in rows.groupby(list(SERIES_KEY)):
        train, test = (series[series.split_name == name] for name in ("train", "test"))
        if len(train):
            predict = fit_reference_ridge(train)[3]
            expected.append(
                dict(
                    zip(SERIES_KEY, key),
                    n_train=len(train),
                    n_test=len(test),
                    train_rmse=rmse(train.y - predict(train)),
                    test_rmse=rmse(test.y - predict(test)),
                    test_mae=(test.y - predict(test)).abs().mean(),
                    last_prediction=predict(test)[-1],
                )
            )
    result_df = training.ridge_per_series(spark, data_dir, str(tmp_path))
    assert_same_table(result_df, pa.Table.from_pylist(expected))
    saved_terms = column(
        SnapshotTable(spark, tmp_path / "series_models").read(), "terms"
    )
    feature_orders = [[term["feature"] for term in terms] for terms in saved_terms]
    assert feature_orders == [DEFAULT_SPEC.model_features] * len(expected)


def test_cv_folds_match_reference_ridge(spark, data):
    data_dir, rows = data
    n = rows.groupby(list(SERIES_KEY)).y.transform("size")
    expected = []
    for fold in range(5):
        test_start = n - (5 - fold) * (n // 6)
        train = rows[(n >= 6) & (rows.split_pos < test_start)]
        test = rows[
            (rows.split_pos >= test_start) & (rows.split_pos < test_start + n // 6)
        ]
        expected.append(
            (len(train), len(test), rmse(test.y - fit_reference_ridge(train)[3](test)))
        )
    folds = records(training.time_series_cv(spark, data_dir), "fold_no")
    np.testing.assert_allclose(
        [(f["n_train"], f["n_test"], f["rmse"]) for f in folds], expected
    )
    errors = [error for *_, error in expected]
    summary = folds[0]["cv_rmse_mean"], folds[0]["cv_rmse_std"]
    assert summary == pytest.approx((np.mean(errors), np.std(errors)))


def test_first_cv_segment_includes_remainder_rows(spark):
    df = spark.range(205).selectExpr("id < 200 AS k", "id AS row_no")
    segment_sizes_df = (
        with_cv_segments(Sequences.of(df, ["k"], ["row_no"]), 5)
        .groupBy("segment")
        .count()
    )
    assert column(segment_sizes_df, "count", "segment") == [35, 33, 33, 33, 33, 33]


def test_moments_merge_exactly_across_many_partitions(spark):
    values = np.random.default_rng(0).normal([1e9, 0, 5], [1, 1e-6, 2], size=(3_000, 3))
    table = pa.table(
        dict(g=[0] * 3_000, features=values[:, :2].tolist(), label=values[:, 2])
    )
    moments = collect_moments_by_group(
        spark.createDataFrame(table).repartition(260), "g"
    )[0]
    assert moments.n == 3_000
    np.testing.assert_allclose(moments.spreads, values.std(0)[:2], rtol=1e-7)
    np.testing.assert_allclose(moments.comoment[1, 2] / 2_999, np.cov(values.T)[1, 2])


def test_random_split_has_exact_sizes_and_is_deterministic_per_seed(spark):
    df = spark.range(2_016).selectExpr("least(id DIV 15, 1) AS k", "id AS row_no")

    def collect_test_row_numbers(input_df, **options):
        split_df = split_randomly(input_df, ["row_no"], **{"keys": ["k"], **options})
        return column(split_df.where("split_name = 'test'"), "row_no", "row_no")

    test_row_numbers = collect_test_row_numbers(df)
    assert (sum(i < 15 for i in test_row_numbers), len(test_row_numbers)) == (
        3,
        3 + 401,
    )
    assert 0.4 < np.mean(np.array(test_row_numbers) < 1_008) < 0.6
    assert collect_test_row_numbers(df, seed=1) != test_row_numbers
    with settings(spark, {BLOCK_ROWS_SETTING: 500}):
        assert collect_test_row_numbers(df.repartition(3)) == test_row_numbers
        assert len(collect_test_row_numbers(df, keys=())) == 404


def test_random_split_holds_out_20_percent_per_series(spark, odd):
    split_pdf = pd.DataFrame(records(training.random_split(spark, odd)))
    assert len(split_pdf) == run_reference_sql("feature_table", odd).num_rows
    for _, series in split_pdf.groupby(list(SERIES_KEY)):
        n_test = (series.split_name == "test").sum()
        assert {n_test, *series.n_test} == {math.ceil(len(series) / 5)}


def test_training_matrix_skips_unknown_feature_names(spark, tmp_path):
    data_dir = write_input_file(tmp_path, "market_bars", random_walk(3))
    matrix_df = training.build_training_matrix(
        spark, data_dir, str(tmp_path), ["price_lag_3h", "gone", "hour"]
    )
    assert column(matrix_df, "features", "row_no") == [[0, 0], [0, 1]]
    feature_names_pdf = pd.read_csv(next(tmp_path.glob("feature_names/*/*.csv")))
    assert list(feature_names_pdf.name) == ["price_lag_3h", "hour"]


@pytest.fixture(scope="module", params=["sample", "learnable"])
def held_out(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def predict(fit):
        return pd.DataFrame(records(fit(spark, data_dir, **FEW_TREES), *ROW_KEY))

    with side_by_side(request, "ensemble", predict) as futures:
        yield load_labelled_rows(data_dir).query("split_name == 'test'"), futures


@pytest.mark.parametrize(
    "ensemble",
    [
        training.fit_random_forest,
        training.fit_gradient_boosting,
        training.fit_boosting_subsampled,
        training.fit_boosting_colsampled,
    ],
)
def test_ensembles_predict_held_out_rows(held_out, ensemble):
    test, prediction_futures = held_out
    result = prediction_futures[ensemble].result()
    assert list(result.y_true) == list(test.y)
    assert 1 - rmse(result.y_true - result.y_pred) ** 2 / np.var(test.y) > 0.95


def test_held_out_rows_do_not_leak_into_random_forest(spark, tmp_path):
    bars = random_walk(125)
    modified_bars = bars[:110] + [
        bar | dict(price=bar["price"] * 3) for bar in bars[110:]
    ]
    baseline_df, modified_df = (
        training.fit_random_forest(
            spark, write_input_file(tmp_path / name, "market_bars", rows), **FEW_TREES
        )
        for name, rows in (("first", bars), ("second", modified_bars))
    )
    assert_same_table(
        baseline_df.where("row_no < 109"), modified_df.where("row_no < 109")
    )
    assert max(column(modified_df, "y_pred")) <= max(bar["price"] for bar in bars[:105])


def test_trees_separate_rare_outliers_that_dominate_error(spark):
    prices = np.r_[np.logspace(-4, 2, 2_000), [3e4] * 5, [1e5] * 5]
    table = pa.table(
        dict(k=[0] * 2_010, row_no=range(2_010), features=prices[:, None].tolist())
    )
    matrix_df = spark.createDataFrame(table.append_column("label", pa.array(prices)))
    trainer = Trainer(
        matrix_df,
        ["price"],
        ["k", "row_no"],
        collect_moments_by_group(matrix_df, "k")[0],
    )
    model = trainer.fit(
        "gradient_boosting",
        resolve_family_settings("gradient_boosting", dict(n_trees=1)),
    )
    predictions = column(model.predict(matrix_df), "prediction", "row_no")
    assert 1 - rmse(prices - predictions) ** 2 / prices.var() > 0.99


def make_step_matrix(spark, n_rows):
    """Build rows whose label is 100 times one binary feature, plus or minus 1 based on another."""
    return spark.range(n_rows).selectExpr(
        "0 AS k",
        "id AS row_no",
        "array(double(id % 2), double(id DIV 2 % 2)) AS features",
        "100D * (id % 2) + 2 * (id DIV 2 % 2) - 1 AS label",
    )


def fit_and_predict(matrix_df, family, **overrides):
    trainer = Trainer(
        matrix_df,
        ["a", "b"],
        ["k", "row_no"],
        collect_moments_by_group(matrix_df, "k")[0],
    )
    model = trainer.fit(family, resolve_family_settings(family, overrides))
    return column(model.predict(matrix_df.where("row_no < 4")), "prediction", "row_no")


def test_second_boosted_tree_corrects_residual_by_learning_rate(spark):
    predictions = fit_and_predict(
        make_step_matrix(spark, 40),
        "gradient_boosting",
        n_trees=2,
        max_depth=1,
        n_bins=8,
    )
    assert predictions == pytest.approx([-0.1, 99.9, 0.1, 100.1])


def test_sampled_ensemble_is_independent_of_core_count(spark, monkeypatch):
    predictions = []
    for n_cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        matrix_df = make_step_matrix(spark, 20_000).repartition(n_cores)
        predictions.append(
            fit_and_predict(matrix_df, "random_forest", n_trees=2, max_depth=1)
        )
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-9)


def test_pooled_random_split_avoids_shuffle(spark):
    matrix_df = make_step_matrix(spark, 503)
    split_df = split_pooled_randomly(matrix_df, ["k", "row_no"])
    assert "Exchange" not in physical_plan(split_df)
    assert_same_table(
        split_df, split_randomly(matrix_df, ["k", "row_no"], keys=()).drop("n_test")
    )


def test_importances_are_ranked_per_family(spark, odd, tmp_path):
    overrides = {"random_forest": FEW_TREES}
    ranked_df = training.feature_importance(
        spark, odd, str(tmp_path), overrides=overrides
    )
    ranked_pdf = pd.DataFrame(
        records(ranked_df, "model_type", "importance_rank")
    ).set_index("feature")
    forest, ridge = (
        ranked_pdf[ranked_pdf.model_type == name] for name in ("random_forest", "ridge")
    )
    rows = load_labelled_rows(odd)
    weights = fit_reference_ridge(rows[rows.split_name == "train"])[2]
    np.testing.assert_allclose(
        ridge.importance[DEFAULT_SPEC.model_features], abs(weights), atol=1e-7
    )
    assert forest.importance.sum() == pytest.approx(1)
    assert forest.importance.is_monotonic_decreasing
    assert list(forest.is_top) == [True] * 10 + [False] * 56
    assert (
        len(pd.concat(map(pd.read_csv, tmp_path.glob("feature_importances/*/*.csv"))))
        == 132
    )


@pytest.mark.parametrize(
    "query",
    [
        training.standard_scale,
        training.fit_lasso,
        training.fit_random_forest,
        training.feature_importance,
        training.ridge_per_series,
        training.time_series_cv,
    ],
)
def test_empty_training_set_returns_no_rows(spark, tmp_path, query):
    single_feature_row_dir = write_input_file(tmp_path, "market_bars", random_walk(26))
    assert query(spark, single_feature_row_dir).count() == 0


def test_family_settings_apply_defaults_and_reject_unknown_names():
    assert {defaults.get("n_trees") for defaults in FAMILIES.values()} == {None, 100}
    assert resolve_family_settings("lasso", {"alpha": 2}) == {
        "alpha": 2,
        "max_iter": 1000,
    }
    with pytest.raises(ValueError, match="no setting depth"):
        resolve_family_settings("ridge", {"depth": 2})
