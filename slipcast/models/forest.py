"""Random forests (Breiman, 2001), grown level by level with many trees sharing each pass over the data."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, count, islice

import numpy as np

from slipcast.functions.draws import SEED, hash_threshold, hash_keys
from slipcast.models.histograms import Sample
from slipcast.models.passes import TreeGroup, SharedPassRunner
from slipcast.models.training_set import RowBlock, TrainingSet
from slipcast.models.trees import (
    LEAF,
    MAX_DEPTH,
    MAX_SENT_NODES,
    OPEN,
    TREES_PER_CHUNK,
    Ensemble,
    SplitRule,
    find_leaves,
    apply_splits,
    join,
    create_roots,
    get_tree_ids,
)
from slipcast.operators.sampling import balanced_weights

# Weights are rounded to multiples of this so that their sums are exact and a fit is independent of partitioning.
WEIGHT_RESOLUTION = 2.0**-16
MAX_BOOTSTRAP_COUNT = 10


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for a random forest. ``max_depth=None`` means the maximum supported depth, 30.

    Each node considers a random ``feature_share`` of the features. The usual sqrt(n_features) would leave a node with
    mostly epic features that are zero for all of its rows.

    ``max_samples`` caps the labelled rows per tree, and therefore the tree size. Each bootstrap sample has about
    ``min(n_rows, max_samples)`` rows. With ``bootstrap=False``, each tree uses every row exactly once instead.
    """

    n_estimators: int = 100
    max_depth: int | None = None
    class_weight: str = "none"
    feature_share: float = 0.2
    min_leaf_rows: int = 1
    bootstrap: bool = True
    max_samples: int = 500_000
    seed: int = SEED

    def __post_init__(self):
        if self.n_estimators < 1 or not 1 <= self.size[1] <= MAX_DEPTH:
            raise ValueError(
                f"A forest needs at least one tree and a depth from 1 to {MAX_DEPTH}."
            )
        if self.min_leaf_rows < 1 or self.max_samples < 1:
            raise ValueError("min_leaf_rows and max_samples must be positive.")
        if self.class_weight not in ("balanced", "none"):
            raise ValueError("class_weight is 'balanced' or 'none'.")

    @property
    def size(self) -> tuple[int, int]:
        return self.n_estimators, (
            MAX_DEPTH if self.max_depth is None else self.max_depth
        )

    def most_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the number of nodes per tree."""
        return 2 * min(
            n_rows, 2 ** self.size[1], self.max_samples if self.bootstrap else n_rows
        )

    def contains(self, other: ForestParams) -> bool:
        """Return whether ``other`` has the same hyperparameters, except possibly fewer or shallower trees."""
        is_smaller = all(
            other_dim <= self_dim for other_dim, self_dim in zip(other.size, self.size)
        )
        return (
            is_smaller
            and replace(other, n_estimators=self.n_estimators, max_depth=self.max_depth)
            == self
        )


def fit_forests(
    data: TrainingSet, fits: Sequence[tuple[ForestParams, np.ndarray]]
) -> Iterator[tuple[int, Ensemble]]:
    """Fit a forest for each (params, ``data.weights``) pair, yielding its index in ``fits`` and its ensemble.

    Class weights have no effect on already balanced data, so fits that differ only in them then share one forest.
    """
    unique_fits: dict[tuple, tuple[ForestParams, np.ndarray, list[int]]] = {}
    for fit_idx, (params, weights) in enumerate(fits):
        if params.class_weight == "balanced":
            weights = weights * data.weights(
                np.flatnonzero(weights.any(axis=1)), balanced_weights
            )
        params, weights = (
            replace(params, class_weight="none"),
            np.rint(weights / WEIGHT_RESOLUTION) * WEIGHT_RESOLUTION,
        )
        unique_fits.setdefault((params, weights.tobytes()), (params, weights, []))[
            2
        ].append(fit_idx)

    group_ids = count()
    plans = [
        (_init_tree_groups(data, params, weights, group_ids), weights, fit_indices)
        for params, weights, fit_indices in unique_fits.values()
    ]
    n_lanes = data.n_lanes(sum(params.n_estimators for params, _ in unique_fits))
    with closing(
        SharedPassRunner(
            data, [weights for groups, weights, _ in plans for _ in groups], n_lanes
        )
    ) as runner:
        fitted_groups = _grow_tree_groups(
            runner, [group for groups, _, _ in plans for group in groups]
        )
        for groups, _, fit_indices in plans:
            forest = Ensemble(
                join(list(islice(fitted_groups, len(groups)))), averaged=True
            )
            yield from ((fit_idx, forest) for fit_idx in fit_indices)


def _init_tree_groups(
    data: TrainingSet,
    params: ForestParams,
    weights: np.ndarray,
    group_ids: Iterator[int],
) -> list[TreeGroup]:
    """Create a forest's root nodes, in groups small enough to send to tasks even when fully grown."""
    n_trees, max_depth = params.size
    n_rows = int(data.counts[weights > 0].sum())
    min_leaf_weight = params.min_leaf_rows * weights[weights > 0].min()
    rule = SplitRule(
        max_depth, min_leaf_weight, params.feature_share, params.seed, per_node=True
    )
    sampler = partial(
        _bootstrap_sample, weights, params.seed, _poisson_thresholds(params, n_rows)
    )
    group_size = min(
        max(1, MAX_SENT_NODES // params.most_nodes(n_rows)), TREES_PER_CHUNK
    )
    root_groups = np.split(
        create_roots(range(n_trees)), range(group_size, n_trees, group_size)
    )
    return [TreeGroup(next(group_ids), roots, rule, sampler) for roots in root_groups]


def _poisson_thresholds(params: ForestParams, n_rows: int) -> np.ndarray:
    """Return hash thresholds for Poisson bootstrapping. A row is sampled once per threshold that its hash reaches."""
    if not params.bootstrap:
        return np.array([hash_threshold(0)])
    rate = min(1, params.max_samples / n_rows)
    cdf = accumulate(
        math.exp(-rate) * rate**n / math.factorial(n)
        for n in range(MAX_BOOTSTRAP_COUNT)
    )
    return np.array(
        [hash_threshold(probability) for probability in cdf if probability < 1]
    )


def _grow_tree_groups(
    runner: SharedPassRunner, groups: list[TreeGroup]
) -> Iterator[np.ndarray]:
    """Grow each tree group until it has no open leaves, and yield the groups' nodes in input order.

    Each pass takes the first unfinished groups, up to ``MAX_SENT_NODES`` current nodes in total, and defers the rest.
    """
    pending = {group.model: group for group in groups}
    for group_id in list(pending):
        while OPEN in pending[group_id].nodes["feature"]:
            active = [
                group for group in pending.values() if OPEN in group.nodes["feature"]
            ]
            cumulative_sizes = list(accumulate(len(group.nodes) for group in active))
            active = active[: max(1, bisect_right(cumulative_sizes, MAX_SENT_NODES))]
            for group, split_result in zip(active, runner.find_splits(active)):
                nodes = apply_splits(group.nodes, *split_result, group.rule)
                # Pure nodes cannot be improved by splitting.
                nodes["feature"][(nodes["value"] == 0) | (nodes["value"] == 1)] = LEAF
                pending[group.model] = group._replace(nodes=nodes)
        yield pending.pop(group_id).nodes


def _bootstrap_sample(
    weights: np.ndarray,
    seed: int,
    limits: np.ndarray,
    nodes: np.ndarray,
    is_counted: np.ndarray,
    block: RowBlock,
) -> Sample:
    """Draw each tree's bootstrap sample, with the gradients and Hessians of squared error at a prediction of 0.

    With these, the split gain is half the decrease in Gini impurity, and a leaf's value is its fraction of late rows.
    """
    grad_hess = weights[block.parts, block.labels] * (1j - block.labels)
    hashes = hash_keys(block.draws, hash_keys(get_tree_ids(nodes), seed)[:, None])
    trees, rows = ((hashes >= limits[0]) & (grad_hess != 0)).nonzero()
    leaves = find_leaves(nodes, block.columns, trees, rows)
    trees, rows, leaves = (
        array.compress(is_counted[leaves]) for array in (trees, rows, leaves)
    )
    sample_counts = (hashes[trees, rows] >= limits[:, None]).sum(axis=0, dtype=np.uint8)
    return Sample(rows, leaves, sample_counts * grad_hess[rows])
