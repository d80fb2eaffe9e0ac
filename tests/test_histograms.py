"""Tests for splits from sparse histograms, with and without histogram subtraction, against a dense brute-force search."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from slipcast.functions.sparse import SparseColumns
from slipcast.models.bins import Bins
from slipcast.models.histograms import (
    ParentHistograms,
    Sample,
    find_best_splits,
    histogram,
    select_lighter_siblings,
    filter_splittable,
)
from slipcast.models.trees import (
    MIN_GAIN,
    OPEN,
    SplitRule,
    find_leaves,
    apply_splits,
    create_roots,
)

BINS, FEATURE_BITS = Bins({}), 2
# Each row has three signed features, a gradient and a hessian. Both the gradient and the hessian may be zero.
ROWS = st.lists(
    st.tuples(*[st.integers(-2, 2)] * 3, st.integers(-3, 3), st.integers(0, 2)),
    min_size=1,
    max_size=25,
)


def brute_force_best_split(matrix, grad_hess, rule):
    """Return (feature, gain, left child's gradient/hessian sum) for the first split with the highest gain, or None."""

    def score(total):
        return max(abs(total.real) - rule.reg_alpha, 0) ** 2 / (
            total.imag + rule.reg_lambda
        )

    best_split, best_gain = None, MIN_GAIN
    for feature, column in enumerate(matrix.T):
        for threshold in np.unique(column):
            left_sum = grad_hess[column <= threshold].sum()
            right_sum = grad_hess[column > threshold].sum()
            gain = score(left_sum) + score(right_sum) - score(left_sum + right_sum)
            if (
                gain > best_gain
                and min(left_sum.imag, right_sum.imag) >= rule.min_child_weight
            ):
                best_split = (feature, gain, left_sum)
                best_gain = gain
    return best_split


@settings(deadline=None, max_examples=300)
@given(ROWS, st.integers(0, 3), st.sampled_from([0.0, 0.5]), st.booleans())
@example([(0, 1, 0, -3, 0), (0, 1, 1, 3, 0), (0, 2, 0, 0, 1)], 0, 0.0, True)
@example([(0, 0, 0, 0, 1), (0, 0, 1, 3, 0), (0, 1, 1, -3, 0)], 0, 0.0, True)
def test_splits_match_brute_force_at_every_level(
    rows, min_child_weight, reg_alpha, use_subtraction
):
    table = np.array(rows, float)
    matrix = table[:, :3]
    grad_hess = table[:, 3] + 1j * table[:, 4]
    row_indexes = np.arange(len(rows))
    binned = BINS.apply(
        SparseColumns(len(rows), *matrix.T.nonzero(), matrix.T[matrix.T != 0])
    )
    rule = SplitRule(
        4,
        min_child_weight,
        feature_share=1.0,
        seed=0,
        reg_lambda=1.0,
        reg_alpha=reg_alpha,
    )
    nodes, parent_hists = create_roots([0]), None
    while OPEN in nodes["feature"]:
        leaves = find_leaves(nodes, binned, np.zeros_like(row_indexes), row_indexes)
        is_counted = (
            select_lighter_siblings(nodes)
            if use_subtraction
            else nodes["feature"] == OPEN
        )
        sample = Sample(
            *(array[is_counted[leaves]] for array in (row_indexes, leaves, grad_hess))
        )
        direct_hist = histogram(binned, sample, nodes, is_counted, rule, FEATURE_BITS)
        hist = filter_splittable(
            parent_hists.complete(direct_hist, nodes) if parent_hists else direct_hist,
            rule.of(nodes),
        )
        splits = find_best_splits(hist, nodes, rule.of(nodes), BINS)

        splits_by_node = {}
        for node_index, feature, threshold, gain, left_sum in splits.tolist():
            assert (
                grad_hess[
                    (leaves == node_index) & (matrix[:, feature] <= threshold)
                ].sum()
                == left_sum
            )
            splits_by_node[node_index] = feature, gain, left_sum
        for leaf in np.flatnonzero(nodes["feature"] == OPEN):
            assert splits_by_node.get(leaf) == brute_force_best_split(
                matrix[leaves == leaf], grad_hess[leaves == leaf], rule
            )
        nodes, parent_hists = apply_splits(nodes, hist.root_sums, splits, rule), (
            ParentHistograms(hist, nodes) if use_subtraction else None
        )
