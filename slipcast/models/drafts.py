"""Grow a boosted tree speculatively, with one shuffle instead of one per level.

Nearly all histogram cells belong to rare features, such as epics, which seldom give the best split. The upper levels
are therefore first grown as a *draft* using only common features, whose histograms are small enough to collect. One
shuffle pass then builds histograms for all features at the draft's leaves, rolls them up to every node, and finds each
node's best split. If that differs from the draft's split, it replaces it and the subtree is regrown. The resulting
tree is identical to one grown without a draft.
"""

from __future__ import annotations

import numpy as np

from slipcast.models.passes import TreeGroup, SharedPassRunner
from slipcast.models.training_set import TrainingSet, get_training_folds
from slipcast.models.trees import (
    LEAF,
    MAX_DEPTH,
    OPEN,
    SplitRule,
    apply_splits,
    is_new_root,
)

# Below this many stored values, a pass over all features costs little more than a pass over the common ones.
MIN_ENTRIES = 1_000_000
# Maximum number of histogram cells collected across all partitions for one level of a draft.
MAX_DRAFT_CELLS = 4_000_000


def select_draft_features(
    training_set: TrainingSet, weights: np.ndarray, max_depth: int
) -> np.ndarray | None:
    """Return the features to use for draft trees, or None if drafting would not help or would collect too much data."""
    if (
        max_depth == 1
        or training_set.n_entries < MIN_ENTRIES
        or training_set.can_add_directly(1)
    ):
        return None
    (bins,) = training_set.bins([get_training_folds(weights)])
    n_cells = (
        training_set.n_partitions
        * 2 ** max(0, max_depth - 3)
        * sum(map(len, bins.fitted.values()))
    )
    return np.array(sorted(bins.fitted)) if 0 < n_cells <= MAX_DRAFT_CELLS else None


def grow_tree_from_draft(
    runner: SharedPassRunner, tree_group: TreeGroup, features: np.ndarray
) -> np.ndarray:
    """Grow a tree from the group's single new root. Leaves remain open only where the draft was corrected."""
    draft = tree_group.nodes
    for _ in range(np.max(tree_group.rule.max_depth) - 1):
        if OPEN in draft["feature"]:
            (split_result,) = runner.find_splits(
                [tree_group._replace(nodes=draft, subtracts=True, only=features)]
            )
            draft = apply_splits(draft, *split_result, tree_group.rule)
    ((_, splits),) = runner.find_splits(
        [tree_group._replace(nodes=draft, subtracts=False, revisits=True)]
    )
    return correct_draft(draft, splits, tree_group.rule)


def correct_draft(draft: np.ndarray, splits: np.ndarray, rule: SplitRule) -> np.ndarray:
    """Apply each node's best split, pruning the descendants of nodes whose split changed."""
    best_splits = np.zeros_like(draft)
    best_splits["feature"] = LEAF
    for field in ("feature", "threshold"):
        best_splits[field][splits["position"]] = splits[field]
    is_changed = (best_splits["feature"] != draft["feature"]) | (
        best_splits["threshold"] != draft["threshold"]
    )
    ancestors = draft["node"][:, None] >> np.arange(1, MAX_DEPTH + 1)
    keep_mask = ~np.isin(ancestors, draft["node"][is_changed]).any(axis=1)

    nodes = draft[keep_mask]
    splits = splits[(is_changed & keep_mask)[splits["position"]]]
    nodes["feature"][is_changed[keep_mask]] = OPEN
    splits["position"] = (keep_mask.cumsum() - 1)[splits["position"]]
    return apply_splits(nodes, nodes["sums"][is_new_root(nodes)], splits, rule)
