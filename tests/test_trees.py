"""Tests for the distributed tree learners, using a recursive brute-force learner on a dense matrix as the reference."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col

from slipcast.functions import sparse
from slipcast.functions.sparse import SparseRows
from slipcast.functions.vectors import to_ml_vector
from slipcast.models import boosting, forest, passes, training_set, trees
from slipcast.models.bins import BIN_BITS, DEFAULT_BIN_EDGES
from slipcast.models.boosting import BoostingParams
from slipcast.models.fitting import fit_many, fit_one, fit_dataframe
from slipcast.models.forest import ForestParams
from slipcast.models.passes import TreeGroup, SharedPassRunner
from slipcast.models.scoring import predict
from slipcast.models.training_set import TrainingSet
from slipcast.operators.sampling import positive_weights
from tests.support import make_features_df, make_classification_data, roc_auc

PARAMS = BoostingParams(
    n_estimators=10, learning_rate=0.3, max_depth=4, reg_alpha=0.1, gamma=0.5
)
MATRIX, LABELS = make_classification_data(400, seed=1)
UNSEEN_MATRIX, UNSEEN_LABELS = make_classification_data(400, seed=2)


def as_sparse(matrix):
    maps = pa.array(
        [list(enumerate(row)) for row in matrix], pa.map_(pa.int64(), pa.float64())
    )
    return SparseRows.from_arrow(maps).by_feature()


def soft_threshold(gradient, params):
    return np.sign(gradient) * max(abs(gradient) - params.reg_alpha, 0)


def gradients_and_hessians(margins, weights):
    probabilities = 1 / (1 + np.exp(-margins))
    return weights * (probabilities - LABELS), weights * probabilities * (
        1 - probabilities
    )


def brute_force_tree(node_mask, gradients, hessians, params, depth=0):
    """Fit one tree by exhaustive split search and return its log-odds contribution for the rows in ``node_mask``."""

    def score(rows):
        return soft_threshold(gradients[rows].sum(), params) ** 2 / (
            hessians[rows].sum() + params.reg_lambda
        )

    best_gain, best_left = params.gamma, None
    for column in MATRIX.T if depth < params.max_depth else []:
        for threshold in np.unique(column[node_mask])[:-1]:
            left = node_mask & (column <= threshold)
            right = node_mask & (column > threshold)
            gain = score(left) + score(right) - score(node_mask)
            if (
                gain > best_gain + 1e-9
                and min(hessians[left].sum(), hessians[right].sum())
                >= params.min_child_weight
            ):
                best_gain, best_left = gain, left
    if best_left is None:
        regularized_gradient = soft_threshold(gradients[node_mask].sum(), params)
        return (
            node_mask
            * -params.learning_rate
            * regularized_gradient
            / (hessians[node_mask].sum() + params.reg_lambda)
        )
    return sum(
        brute_force_tree(child_mask, gradients, hessians, params, depth + 1)
        for child_mask in (best_left, node_mask & ~best_left)
    )


@pytest.fixture(scope="module")
def rows(spark):
    return make_features_df(spark, MATRIX, LABELS)


@pytest.fixture(scope="module")
def data(rows):
    with TrainingSet(rows, ["id"], col("id") % 2) as cached:
        yield cached


@pytest.fixture(scope="module")
def booster(data):
    return fit_one(data, PARAMS, positive_weights)


def assert_optimal_splits(booster, params, weights):
    margins = np.zeros(len(LABELS))
    for outputs in booster.outputs(as_sparse(MATRIX)):
        expected = brute_force_tree(
            np.ones(len(LABELS), bool),
            *gradients_and_hessians(margins, weights),
            params,
        )
        assert outputs == pytest.approx(expected, abs=1e-6)
        margins += expected


def test_booster_matches_brute_force_split_search(booster):
    assert_optimal_splits(
        booster, PARAMS, np.where(LABELS, (1 - LABELS).sum() / LABELS.sum(), 1)
    )


def test_booster_is_invariant_to_partitioning_and_histogram_sharding(
    rows, booster, monkeypatch
):
    monkeypatch.setattr(training_set, "MAX_PARTITION_ROWS", 90)
    monkeypatch.setattr(training_set, "FEATURES_PER_SHARD", 9)
    monkeypatch.setattr(training_set, "MAX_FAN_IN", 2)
    sharded_model = fit_dataframe(
        rows.repartition(3), ["id"], replace(PARAMS, n_estimators=4), positive_weights
    )
    assert np.array_equal(sharded_model.nodes, booster.cut(4).nodes)


@pytest.mark.parametrize(
    "max_direct_cells", [training_set.MAX_DIRECT_CELLS, 0], ids=["direct", "shuffled"]
)
def test_booster_recovers_from_cache_eviction_and_cleans_up_checkpoints(
    spark, rows, booster, monkeypatch, max_direct_cells
):
    find_splits = SharedPassRunner.find_splits

    def find_splits_after_eviction(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return find_splits(*args)

    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    monkeypatch.setattr(SharedPassRunner, "find_splits", find_splits_after_eviction)
    monkeypatch.setattr(boosting, "REPLAYS_PER_REFRESH", 1)
    monkeypatch.setattr(passes, "VERSIONS_PER_CHECKPOINT", 3)
    monkeypatch.setattr(training_set, "MAX_DIRECT_CELLS", max_direct_cells)
    assert np.array_equal(
        fit_dataframe(rows, ["id"], PARAMS, positive_weights).nodes, booster.nodes
    )
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints


def test_histogram_subtraction_gives_same_trees_with_under_half_the_cells(
    data, booster, monkeypatch
):
    original_grove = boosting._BoosterBatch.grove
    original_choose = TreeGroup.choose
    n_cells = {True: 0, False: 0}

    def counting_choose(self, histograms, *args):
        n_cells[self.subtracts] += sum(
            len(histogram.keys) for histogram in histograms
        ) * (len(self.nodes) > 1)
        return original_choose(self, histograms, *args)

    monkeypatch.setattr(TreeGroup, "choose", counting_choose)
    fit_one(data, PARAMS, positive_weights)
    monkeypatch.setattr(
        boosting._BoosterBatch,
        "grove",
        lambda self: original_grove(self)._replace(subtracts=False),
    )
    assert np.array_equal(fit_one(data, PARAMS, positive_weights).nodes, booster.nodes)
    assert n_cells[True] < n_cells[False] / 2


# In the second case, histograms are shuffled until the shorter fit finishes and aggregated directly after that.
@pytest.mark.parametrize(
    "max_direct_cells", [training_set.MAX_DIRECT_CELLS, np.count_nonzero(MATRIX)]
)
def test_fit_many_matches_separate_fits_on_each_subset(
    rows, data, monkeypatch, max_direct_cells
):
    monkeypatch.setattr(training_set, "MAX_DIRECT_CELLS", max_direct_cells)
    monkeypatch.setattr(training_set, "MIN_TASK_ENTRIES", 1)
    subsampled_params = replace(
        PARAMS, n_estimators=12, subsample=0.7, colsample_bytree=0.7
    )
    models = dict(
        fit_many(
            data, [(PARAMS, data.weights([0])), (subsampled_params, data.weights([1]))]
        )
    )
    for fold, params in enumerate([PARAMS, subsampled_params]):
        assert np.array_equal(
            models[fold].nodes,
            fit_dataframe(rows.filter(col("id") % 2 == fold), ["id"], params).nodes,
        )


def test_booster_is_independent_of_other_models_in_its_batch(data):
    subsampled_params = replace(
        PARAMS, n_estimators=5, subsample=0.7, colsample_bytree=0.7
    )
    batch_params = [
        replace(PARAMS, n_estimators=3),
        subsampled_params,
        replace(subsampled_params, max_depth=2, min_child_weight=5, seed=1),
    ]
    for index, model in dict(
        fit_many(data, [(params, data.weights()) for params in batch_params])
    ).items():
        assert np.array_equal(model.nodes, fit_one(data, batch_params[index]).nodes)


def test_bins_are_equal_frequency_and_independent_of_partitioning_and_held_out_rows(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    matrix = np.column_stack(
        [rng.normal(5e4, 3e4, 4000), rng.lognormal(0, 3, 4000), np.arange(4000) < 9]
    )

    def fit_bin_edges():
        with TrainingSet(
            make_features_df(spark, matrix, np.arange(4000) % 3 == 0),
            ["id"],
            col("id") % 2,
            20,
        ) as data:
            return [
                {
                    feature: feature_edges.tolist()
                    for feature, feature_edges in bins.fitted.items()
                }
                for bins in data.bins([(0,), (1,)])
            ]

    train_edges, held_out_edges = fit_bin_edges()
    assert set(train_edges) == {0, 1}
    for feature, edges in train_edges.items():
        quantiles = [edge for edge in edges if abs(edge) > 1e-300]
        assert np.bincount(
            np.searchsorted(quantiles, matrix[::2, feature])
        ) == pytest.approx([100] * 20, abs=3)

    matrix[1::2] *= 7
    monkeypatch.setattr(training_set, "MAX_PARTITION_ROWS", 700)
    monkeypatch.setattr(training_set, "FEATURES_PER_SHARD", 1)
    new_train_edges, new_held_out_edges = fit_bin_edges()
    assert new_train_edges == train_edges and new_held_out_edges != held_out_edges


def test_booster_detects_one_minute_overrun_on_one_week_estimate(spark):
    time_spent = 144_000.0 + 60 * np.repeat([-2, -1, 0, 1, 2], 20)
    matrix = np.column_stack([np.full(100, 144_000.0), time_spent])
    labels = time_spent > 144_000
    model = fit_dataframe(
        make_features_df(spark, matrix, labels),
        ["id"],
        BoostingParams(n_estimators=1, max_depth=1),
    )
    assert np.array_equal(model.probabilities(as_sparse(matrix)) > 0.5, labels)


def test_default_bin_edges_separate_fractions_near_zero_and_one():
    fractions = [0, 0.001, 0.01, 0.06, 0.1, 0.8, 0.9, 0.99, 1]
    assert (
        len(set(np.searchsorted(DEFAULT_BIN_EDGES, fractions))) == len(fractions)
        and len(DEFAULT_BIN_EDGES) < 2**BIN_BITS
    )


def test_rows_and_features_are_subsampled_per_tree(data):
    params = BoostingParams(
        n_estimators=40,
        learning_rate=1e-9,
        max_depth=1,
        subsample=0.5,
        colsample_bytree=0.5,
    )
    nodes = fit_one(data, params).nodes
    roots = nodes[nodes["node"] == 1]
    sample_sizes = roots["sums"].imag * 4
    assert sample_sizes.mean() == pytest.approx(
        200, rel=0.05
    ) and sample_sizes.std() == pytest.approx(10, rel=0.4)
    assert np.isin(roots["feature"], [0, 1]).mean() == pytest.approx(0.75, abs=0.2)


def test_forest_generalizes_to_unseen_rows_and_truncates_to_smaller_forest(spark, data):
    large_forest = fit_one(data, ForestParams(n_estimators=40, max_depth=12))
    predictions = (
        predict(make_features_df(spark, UNSEEN_MATRIX, UNSEEN_LABELS), large_forest)
        .sort("id")
        .collect()
    )
    assert [row.probability for row in predictions] == pytest.approx(
        large_forest.probabilities(as_sparse(UNSEEN_MATRIX))
    )
    assert roc_auc(UNSEEN_LABELS, [row.probability for row in predictions]) > 0.9

    small_forest = fit_one(data, ForestParams(n_estimators=15, max_depth=4))
    assert np.array_equal(
        small_forest.outputs(as_sparse(MATRIX)),
        large_forest.cut(15, 4).outputs(as_sparse(MATRIX)),
    )


def test_forest_training_is_invariant_to_tree_batch_size(data, monkeypatch):
    fit_specs = [
        (ForestParams(n_estimators=25, max_depth=3), data.weights([fold]))
        for fold in data.parts
    ]
    expected_models = dict(fit_many(data, fit_specs))
    monkeypatch.setattr(forest, "MAX_SENT_NODES", 100)
    assert all(
        np.array_equal(model.nodes, expected_models[index].nodes)
        for index, model in fit_many(data, fit_specs)
    )


def test_forest_scoring_is_invariant_to_tree_batch_size(rows, data, monkeypatch):
    model = fit_one(data, ForestParams(n_estimators=12, max_depth=4))
    sizes = [(3, 2), (12, 4)]

    def predict_and_evaluate():
        return predict(rows, model).sort("id").collect(), data.accuracies(
            model, sizes, [1]
        )

    expected = predict_and_evaluate()
    monkeypatch.setattr(trees, "MAX_SENT_NODES", 100)
    assert len(model.in_groups()) > 2 and predict_and_evaluate() == expected


def test_large_dataset_allows_single_row_leaves_and_only_max_samples_limits_sample_size(
    spark,
):
    features_expr = "map(0L, double(1000 + id * 7919 % 1000003), 1L, double(1000 + id * 104729 % 999983)) AS features"
    large_df = (
        spark.range(200_000)
        .selectExpr("id", features_expr)
        .selectExpr("*", "int(features[1] > features[0]) AS label")
    )
    base_params = ForestParams(n_estimators=1, feature_share=1.0)
    with TrainingSet(large_df, ["id"]) as data:
        fit_specs = [
            (params, data.weights())
            for params in (base_params, replace(base_params, max_samples=5000))
        ]
        unbounded_nodes, bounded_nodes = (
            model.nodes for _, model in fit_many(data, fit_specs)
        )
    assert unbounded_nodes["sums"].imag.min() == 1
    assert [
        nodes["sums"].imag[0] for nodes in (unbounded_nodes, bounded_nodes)
    ] == pytest.approx([200_000, 5000], rel=0.05)


def test_tree_without_bootstrap_uses_each_row_once_and_respects_min_leaf_rows(data):
    nodes = fit_one(
        data,
        ForestParams(
            n_estimators=1, feature_share=1.0, min_leaf_rows=10, bootstrap=False
        ),
    ).nodes
    assert (nodes["sums"].imag[0], nodes["sums"].imag.min()) == (len(LABELS), 10)


def test_forest_auc_is_comparable_to_mllib_random_forest(spark, rows, data):
    unseen_df = make_features_df(spark, UNSEEN_MATRIX, UNSEEN_LABELS)
    train_df, test_df = [
        df.withColumn("features", to_ml_vector("features", MATRIX.shape[1]))
        for df in (rows, unseen_df)
    ]
    mllib_forest = RandomForestClassifier(
        numTrees=100, maxDepth=8, featureSubsetStrategy="0.2", seed=1
    ).fit(train_df)
    mllib_predictions = mllib_forest.transform(test_df).sort("id").collect()
    assert np.array_equal(
        [row.features.toArray() for row in mllib_predictions], UNSEEN_MATRIX
    )

    probabilities = fit_one(
        data, ForestParams(n_estimators=100, max_depth=8)
    ).probabilities(as_sparse(UNSEEN_MATRIX))
    assert (
        roc_auc(UNSEEN_LABELS, probabilities)
        > roc_auc(UNSEEN_LABELS, [row.probability[1] for row in mllib_predictions])
        - 0.02
    )


def test_forest_bootstraps_rows_and_balances_classes(data):
    nodes = fit_one(
        data, ForestParams(n_estimators=200, max_depth=1, class_weight="balanced")
    ).nodes
    roots = nodes[nodes["node"] == 1]
    assert (
        roots["sums"].imag.mean() == pytest.approx(400, rel=0.02)
        and roots["sums"].imag.std() > 10
    )
    assert roots["value"].mean() == pytest.approx(0.5, abs=0.01)


def test_trees_without_feature_subsampling_grow_until_leaves_are_pure(data):
    nodes = fit_one(data, ForestParams(n_estimators=3, feature_share=1.0)).nodes
    assert set(nodes["value"][nodes["feature"] < 0]) == {0, 1}


def test_sparse_scoring_matches_dense_scoring(booster, monkeypatch):
    expected = booster.probabilities(as_sparse(UNSEEN_MATRIX))
    monkeypatch.setattr(sparse, "MAX_DENSE_CELLS", 0)
    assert np.array_equal(booster.probabilities(as_sparse(UNSEEN_MATRIX)), expected)


def test_all_zero_features_produce_model_without_splits(spark):
    nodes = fit_dataframe(
        make_features_df(spark, np.zeros((6, 2)), [0, 1] * 3),
        ["id"],
        replace(PARAMS, n_estimators=2),
    ).nodes
    assert nodes[["node", "value"]].tolist() == [(1, 0.0), (1, 0.0)]


def test_training_set_requires_both_classes(rows):
    with pytest.raises(ValueError, match="both late and on-time"):
        TrainingSet(rows.filter("label = 1"), ["id"])
