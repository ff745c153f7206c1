"""Tree ensemble tests on synthetic data: brute-force equivalence, storage and data access."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from tests.support import column
from tickwright.models import trees
from tickwright.models.families import resolve_family_settings
from tickwright.models.moments import Moments
from tickwright.models.nodes import TreeParams, Tree, bin_features, sum_leaf_values
from tickwright.models.scaling import Scaler
from tickwright.models.trees import BinnedDataset, TreeModel


def make_binned_data(spark, n_rows, n_features, n_partitions=3):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n_rows, n_features))
    y = 3 * x[:, 0] + np.sin(3 * x[:, 1]) + rng.normal(size=n_rows)
    table = pa.table(dict(row_no=range(n_rows), features=x.tolist(), label=y))
    matrix_df = spark.createDataFrame(table).repartition(n_partitions)
    moments = Moments.of(np.column_stack([x, y]))
    scaler = Scaler.from_moments(list(map(str, range(n_features))), moments)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "_MIN_PARTITION_ROWS", n_rows // n_partitions)
        return matrix_df, BinnedDataset.of(matrix_df, ["row_no"], scaler, moments, 8), x


def collect_blocks(dataset):
    return [np.hstack(parts) for parts in zip(*dataset.blocks.collect())]


def brute_force_tree_predictions(bins, y, weights, depth, min_leaf_rows):
    """Return predictions from a reference tree that evaluates every split directly on the rows."""
    best_mask, best_error = None, np.inf
    for left_mask in (
        feature_bins <= threshold
        for feature_bins in bins
        for threshold in np.unique(feature_bins)
        if depth
    ):
        if min(weights[left_mask].sum(), weights[~left_mask].sum()) >= min_leaf_rows:
            # Exclude unsampled rows: they would change the rounding and affect tie-breaking.
            sampled_masks = (mask & (weights > 0) for mask in (left_mask, ~left_mask))
            means = np.where(
                left_mask,
                *(np.average(y[mask], weights=weights[mask]) for mask in sampled_masks),
            )
            if (error := weights @ (y - means) ** 2) < best_error:
                best_mask, best_error = left_mask, error
    predictions = np.full(len(y), np.average(y, weights=weights))
    for mask in () if best_mask is None else (best_mask, ~best_mask):
        predictions[mask] = brute_force_tree_predictions(
            bins[:, mask], y[mask], weights[mask], depth - 1, min_leaf_rows
        )
    return predictions


@pytest.fixture(scope="module")
def rows(spark):
    return make_binned_data(spark, 1_500, 5)[1]


def test_binned_row_uses_about_one_byte_per_feature(spark):
    wide_dataset = make_binned_data(spark, 1_500, 66)[1]
    assert collect_blocks(wide_dataset)[0].shape == (66, 1_500)
    assert len(pickle.dumps(wide_dataset.blocks.collect())) < 80 * 1_500


def test_boosting_uses_single_partition_for_small_dataset(rows, monkeypatch):
    monkeypatch.setattr(
        trees, "grow_boosted", lambda blocks, *_: [blocks.getNumPartitions()]
    )
    assert rows.fit(resolve_family_settings("gradient_boosting")).trees == [1]


def test_levels_below_root_aggregate_at_most_half_of_rows(rows):
    model = rows.fit(
        resolve_family_settings("random_forest", dict(n_trees=1, max_depth=4))
    )
    (tree,) = model.trees
    assert all(
        tree.weight[tree.counted(depth)].sum() <= tree.weight[0] / 2
        for depth in (1, 2, 3)
    )
    assert model.importances()[0] > 0.9 and sum(model.importances()) == pytest.approx(1)


def test_splits_sample_features_and_respect_min_leaf_size(rows):
    overrides = dict(n_trees=1, feature_share=0.2)
    (tree,) = rows.fit(resolve_family_settings("boosting_colsampled", overrides)).trees
    leaf_sizes = np.bincount(tree.leaves(collect_blocks(rows)[0]))[tree.left == 0]
    assert leaf_sizes.min() >= 20 and list(leaf_sizes) == list(
        tree.weight[tree.left == 0]
    )
    assert len(set(tree.feature[tree.left > 0])) == 5


def test_random_forest_is_independent_of_partitioning(spark, rows):
    params = resolve_family_settings(
        "random_forest", dict(n_trees=2, max_depth=3, min_leaf_rows=1)
    )
    bins = collect_blocks(rows)[0]
    single_partition_trees, multi_partition_trees = (
        dataset.fit(params).trees
        for dataset in (make_binned_data(spark, 1_500, 5, 1)[1], rows)
    )
    np.testing.assert_allclose(
        sum_leaf_values(single_partition_trees, bins),
        sum_leaf_values(multi_partition_trees, bins),
    )


def test_each_tree_samples_rows_independently():
    hashes = np.random.default_rng(0).integers(2**32, size=200_000, dtype=np.uint32)
    first_weights, second_weights = (
        TreeParams(6, 1, 0.8, 0.8, False, 42).weights(tree_index, hashes)
        for tree_index in range(2)
    )
    assert (
        first_weights.max(),
        first_weights.mean(),
        (first_weights * second_weights).mean(),
    ) == pytest.approx((1, 0.8, 0.64), abs=0.01)
    bootstrap_weights = TreeParams(10, 2, 1.0, 1.0, True, 42).weights(0, hashes)
    assert (bootstrap_weights.mean(), bootstrap_weights.var()) == pytest.approx(
        (1, 1), abs=0.02
    )


def test_boosting_matches_brute_force_search(rows):
    model = rows.fit(
        resolve_family_settings("gradient_boosting", dict(n_trees=12, max_depth=2))
    )
    bins, y, _ = collect_blocks(rows)
    expected = brute_force_tree_predictions(bins, y, np.ones(len(y)), 2, 2)
    for _ in range(11):
        expected += 0.1 * brute_force_tree_predictions(
            bins, y - expected, np.ones(len(y)), 2, 2
        )
    np.testing.assert_allclose(sum_leaf_values(model.trees, bins), expected, atol=1e-9)


def test_ensemble_saves_to_single_file_and_reloads_with_same_predictions(
    spark, tmp_path
):
    matrix_df, dataset, x = make_binned_data(spark, 300, 2)
    model = dataset.fit(
        resolve_family_settings("boosting_subsampled", dict(n_trees=2, max_depth=2))
    )
    model.save(str(tmp_path / "model"))
    assert len(list(tmp_path.glob("model/*.parquet"))) == 1
    scored_df = TreeModel.load(model.scaler, str(tmp_path / "model")).predict(matrix_df)
    bins = bin_features((x - model.scaler.centers) / model.scaler.spreads, model.edges)
    assert column(scored_df, "prediction", "row_no") == list(
        sum_leaf_values(model.trees, bins)
    )


def spy_on(monkeypatch, target, name):
    """Wrap a function in a spy and return the list that records each call's arguments."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_small_node_splits_are_not_evaluated_on_all_rows(rows, monkeypatch):
    (tree,) = rows.fit(resolve_family_settings("random_forest", dict(n_trees=1))).trees
    bins, expected = collect_blocks(rows)[0], []
    for row in bins.T:
        node = 0
        while tree.left[node]:
            node = tree.left[node] + (row[tree.feature[node]] > tree.threshold[node])
        expected.append(node)
    descend_calls = spy_on(monkeypatch, Tree, "_descend")
    assert list(tree.leaves(bins)) == expected
    evaluated_mask = np.isin(tree.left, [node for _, node, *_ in descend_calls if node])
    assert tree.weight[evaluated_mask].min() >= tree.weight[0] / 50


def test_binning_skips_binary_search_for_few_edges_with_same_result(monkeypatch):
    edges = [np.linspace(-1, 1, n) for n in (1, 31, 301)]
    values = np.r_[np.linspace(-2, 2, 99), edges[1], np.nan, np.inf, -np.inf, -0.0]
    expected = [
        np.searchsorted(feature_edges, values, "right") for feature_edges in edges
    ]
    search_calls = spy_on(monkeypatch, np, "searchsorted")
    np.testing.assert_array_equal(
        bin_features(np.column_stack([values] * 3), edges), expected
    )
    assert len(search_calls) == 1
