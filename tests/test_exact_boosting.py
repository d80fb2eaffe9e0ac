"""Tests for exact-split boosting against a reference implementation that sorts every feature of a dense matrix."""

import math

import numpy as np
import pytest

from slipcast.models import exact_boosting, training_set
from slipcast.models.delay_model import DelayModel
from slipcast.models.exact_boosting import ExactBoostingParams
from slipcast.models.fitting import fit_dataframe
from slipcast.models.rules import extract_tree_rules
from slipcast.models.scoring import predict
from slipcast.operators.sampling import positive_weights
from slipcast.plans import features_sql, training
from slipcast.sources.scratch import create_small_df
from tests.support import (
    assert_same_rows,
    load_feature_matrix,
    make_features_df,
    make_classification_data,
    run_sql,
)


def find_best_split(matrix, residuals):
    """Return (gain, feature, threshold) for the first split within tolerance of the best gain, or None."""
    order = matrix.T.argsort(axis=1)
    n_left = np.arange(1, len(matrix))
    values = np.take_along_axis(matrix.T, order, axis=1)
    sums = (residuals - residuals.mean())[order].cumsum(axis=1)
    gains = (
        sums[:, :-1] ** 2
        * (1 / n_left + 1 / (len(matrix) - n_left))
        * (np.diff(values) > 0)
    )
    if gains.max(initial=0) <= 1e-9:
        return None
    feature, split_index = np.argwhere(gains >= gains.max() * (1 - 1e-9))[0]
    return (
        gains[feature, split_index],
        feature,
        values[feature, split_index : split_index + 2].mean(),
    )


def reference_tree_rules(matrix, labels, feature_names, params):
    margins = np.full(len(labels), math.log(labels.sum() / (1 - labels).sum()))
    rules = [(0, 1, len(labels), None, None, None, margins[0])]
    for tree in range(1, params.n_estimators + 1):
        probabilities = 1 / (1 + np.exp(-margins))
        queue = [(1, np.arange(len(labels)))]
        for node, rows in queue:
            residuals = (labels - probabilities)[rows]
            if node < 2 ** params.max_depth and (
                split := find_best_split(matrix[rows], residuals)
            ):
                gain, feature, threshold = split
                goes_left = matrix[rows, feature] < threshold
                queue += [(2 * node, rows[goes_left]), (2 * node + 1, rows[~goes_left])]
                rules.append(
                    (
                        tree,
                        node,
                        len(rows),
                        feature_names[feature],
                        threshold,
                        gain,
                        None,
                    )
                )
            else:
                leaf_value = (
                    params.learning_rate
                    * residuals.sum()
                    / (probabilities * (1 - probabilities))[rows].sum()
                )
                margins[rows] += leaf_value
                rules.append((tree, node, len(rows), None, None, None, leaf_value))
    return rules


@pytest.mark.parametrize("sharded", [False, True])
def test_rules_match_reference_for_close_negative_and_tied_values(
    spark, monkeypatch, sharded
):
    matrix, labels = make_classification_data(500, seed=3)
    matrix[:, 0] += np.random.default_rng(0).random(500) / 1000
    matrix[:, 1] = 2.0**50 + matrix[:, 1] / 900 + np.arange(500) % 2 * 2.0**30
    matrix[:, 6], matrix[:, 20] = -matrix[:, 9], matrix[:, 0]
    if sharded:
        for name, value in {"MAX_PARTITION_ROWS": 130, "FEATURES_PER_SHARD": 9}.items():
            monkeypatch.setattr(training_set, name, value)
        monkeypatch.setattr(exact_boosting, "TREES_PER_REFRESH", 2)
    df = make_features_df(spark, matrix, labels)
    params = ExactBoostingParams(3 if sharded else 8, 0.5, 3)
    categories = [("x", str(index), index) for index in range(2, matrix.shape[1])]
    vocabulary_df = create_small_df(
        spark, categories, "attribute string, category string, feature_index bigint"
    )
    feature_names = [
        "time_original_estimate",
        "timespent",
        *(f"x_{index}" for _, _, index in categories),
    ]
    rules_df = extract_tree_rules(
        DelayModel(params, fit_dataframe(df, ["id"], params), vocabulary_df), df
    )
    assert_same_rows(
        rules_df.collect(), reference_tree_rules(matrix, labels, feature_names, params)
    )


def test_distinguishes_one_second_overrun_from_tie(spark):
    time_spent = 10.0**9 + np.arange(40) % 4
    matrix = np.column_stack([np.full(40, 10.0**9 + 2), time_spent])
    labels = time_spent > 10**9 + 2
    df = make_features_df(spark, matrix, labels)
    model = fit_dataframe(
        df, ["id"], ExactBoostingParams(n_estimators=1, learning_rate=1)
    )
    assert (
        len(model.nodes) == 4
        and predict(df, model).filter("prediction != label").isEmpty()
    )


def test_empty_features_yield_single_leaf_trees_and_class_weights_raise(spark):
    df = make_features_df(spark, np.zeros((4, 2)), [0, 0, 0, 1])
    nodes = fit_dataframe(df, ["id"], ExactBoostingParams(n_estimators=2)).nodes
    assert nodes["value"] == pytest.approx([math.log(1 / 3), 0, 0])
    with pytest.raises(ValueError, match="no class weights"):
        fit_dataframe(df, ["id"], ExactBoostingParams(), positive_weights)


def test_rules_match_reference_on_sample_releases(spark, medium_folder):
    matrix, labels, _ = load_feature_matrix(medium_folder)
    feature_names = dict(
        run_sql(
            f"SELECT feature_index, feature FROM ({features_sql.PREDICTORS})",
            medium_folder,
        )[1]
    )
    expected = reference_tree_rules(
        matrix, labels, feature_names, ExactBoostingParams()
    )
    assert_same_rows(
        training.boosted_tree_rules(spark, medium_folder).collect(), expected
    )


def test_rules_require_both_classes(spark, empty_folder):
    with pytest.raises(ValueError, match="both late and on-time"):
        training.boosted_tree_rules(spark, empty_folder)


def test_large_input_matches_reference_with_far_fewer_cells_than_values(
    spark, monkeypatch
):
    matrix = np.random.default_rng(0).lognormal(10, 1, (60_000, 2))
    labels = (matrix[:, 1] > matrix[:, 0]).astype(int)
    params = ExactBoostingParams(2, 0.5, 2)
    original_candidates = exact_boosting._candidates
    cell_counts = []

    def candidates_spy(cells, *args):
        cell_counts.append(len(cells.keys))
        return original_candidates(cells, *args)

    monkeypatch.setattr(exact_boosting, "_candidates", candidates_spy)
    df = make_features_df(spark, matrix, labels)
    vocabulary_df = create_small_df(
        spark, [], "attribute string, category string, feature_index bigint"
    )
    rules_df = extract_tree_rules(
        DelayModel(params, fit_dataframe(df, ["id"], params), vocabulary_df), df
    )
    assert_same_rows(
        rules_df.collect(),
        reference_tree_rules(
            matrix, labels, ["time_original_estimate", "timespent"], params
        ),
    )
    assert max(cell_counts) < matrix.size / 4
