"""Second-order gradient boosting for log loss, with L1 and L2 regularization (Chen and Guestrin, 2016)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from slipcast.functions.draws import SEED, is_drawn, hash_keys
from slipcast.functions.sparse import get_entry_positions
from slipcast.models.bins import BinnedRows
from slipcast.models.drafts import select_draft_features, grow_tree_from_draft
from slipcast.models.histograms import Sample
from slipcast.models.passes import TreeGroup, SharedPassRunner
from slipcast.models.training_set import RowBlock, TrainingSet
from slipcast.models.trees import (
    MAX_DEPTH,
    OPEN,
    Ensemble,
    SplitRule,
    find_leaves,
    apply_splits,
    is_new_root,
    join,
    logistic,
    create_roots,
    get_tree_ids,
)

# Re-caching the blocks costs about as much as re-evaluating this many trees on them.
REPLAYS_PER_REFRESH = 24
# Boosters are batched to vectorize their array operations. This caps boosters per batch times rows per block.
ROWS_PER_WORKER_GROUP = 160_000
# Gradients and hessians are rounded to multiples of this, so sums are exact and fits do not depend on partitioning.
GRADIENT_RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one booster."""

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    gamma: float = 0.0
    min_child_weight: float = 1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    reg_lambda: float = 1.0
    reg_alpha: float = 0.0
    seed: int = SEED

    def __post_init__(self):
        if self.n_estimators < 1 or not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"A booster needs at least one tree and a depth from 1 to {MAX_DEPTH}."
            )

    @property
    def size(self) -> tuple[int, int]:
        return self.n_estimators, self.max_depth

    @property
    def rule(self) -> SplitRule:
        return SplitRule(
            max_depth=self.max_depth,
            min_child_weight=self.min_child_weight,
            feature_share=self.colsample_bytree,
            seed=self.seed,
            reg_lambda=self.reg_lambda,
            reg_alpha=self.reg_alpha,
            gamma=self.gamma,
            learning_rate=self.learning_rate,
        )

    def contains(self, other: BoostingParams) -> bool:
        """Return whether ``other`` has the same hyperparameters, except possibly fewer trees."""
        return (
            other.n_estimators <= self.n_estimators
            and replace(other, n_estimators=self.n_estimators) == self
        )


def fit_boosters(
    data: TrainingSet, fits: Sequence[tuple[BoostingParams, np.ndarray]]
) -> Iterator[tuple[int, Ensemble]]:
    """Fit a booster per (params, ``data.weights``) pair, yielding its index in ``fits`` and its ensemble when done.

    Each booster needs one sequential pass per level of every tree, so all boosters share the same passes. A single
    booster on a large dataset cannot amortize its shuffles this way, and avoids most of them by using draft trees.
    """
    draft_features = (
        select_draft_features(data, fits[0][1], fits[0][0].max_depth)
        if len(fits) == 1
        else None
    )
    n_lanes = data.n_lanes(len(fits))
    use_subtraction = draft_features is None and data.is_worth_subtracting(len(fits))
    n_replays = 0
    batched_indices = _batch_fits(
        fits, ROWS_PER_WORKER_GROUP // data.block_rows, n_lanes
    )
    batches = [
        _BoosterBatch(batch_id, {i: fits[i] for i in indices}, use_subtraction)
        for batch_id, indices in enumerate(batched_indices)
    ]
    with closing(
        SharedPassRunner(data, [batch.weights[0] for batch in batches], n_lanes)
    ) as runner:
        while batches:
            tree_groups, n_passes = [batch.grove() for batch in batches], 1
            if draft_features is not None and is_new_root(tree_groups[0].nodes).any():
                updated_nodes, n_passes = [
                    grow_tree_from_draft(runner, tree_groups[0], draft_features)
                ], fits[0][0].max_depth
            else:
                updated_nodes = [
                    apply_splits(group.nodes, *result, group.rule)
                    for group, result in zip(
                        tree_groups, runner.find_splits(tree_groups)
                    )
                ]
            for batch, nodes in zip(batches, updated_nodes):
                yield from batch.advance(nodes)
            batches = [batch for batch in batches if len(batch.growing)]
            n_replays += n_passes * max(
                (batch.pending.sizes.max() for batch in batches), default=0
            )
            if n_replays >= REPLAYS_PER_REFRESH:
                runner.add_trees(
                    {batch.number: batch.hand_over_pending() for batch in batches}
                )
                n_replays = 0


def _batch_fits(
    fits: Sequence[tuple[BoostingParams, np.ndarray]], batch_size: int, n_lanes: int
) -> Iterator[list[int]]:
    """Group fits by training rows and assign them round-robin, in cost order, to enough batches to fill the lanes."""
    indices_by_rows = defaultdict(list)
    for fit_index in sorted(range(len(fits)), key=lambda i: math.prod(fits[i][0].size)):
        indices_by_rows[fits[fit_index][1].any(axis=1).tobytes()].append(fit_index)
    for indices in indices_by_rows.values():
        n_batches = max(
            math.ceil(len(indices) / batch_size),
            min(len(indices), n_lanes // len(indices_by_rows)),
        )
        yield from (indices[start::n_batches] for start in range(n_batches))


class _PendingTrees(NamedTuple):
    """A batch's finished trees not yet added to the cached margins, sorted by booster, and their count per booster."""

    nodes: np.ndarray
    sizes: np.ndarray

    def add_outputs(
        self, margins: np.ndarray | float, columns: BinnedRows
    ) -> np.ndarray:
        """Add the pending trees' outputs to ``margins``, returning log-odds for every booster and row."""
        shape = len(self.sizes), columns.n_rows
        return self.log_odds(
            margins, columns, *np.indices(shape).reshape(2, -1)
        ).reshape(shape)

    def log_odds(
        self,
        margins: np.ndarray | float,
        columns: BinnedRows,
        booster_ids: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Return the log-odds for the given (booster, row) pairs, which must be sorted by booster.

        Trees are added one at a time so that floating-point rounding does not depend on when the cache is refreshed.
        """
        logits = (
            margins.take(booster_ids * columns.n_rows + rows)
            if np.ndim(margins)
            else np.full(len(rows), margins)
        )
        tree_boosters = np.arange(len(self.sizes)).repeat(self.sizes)
        pair_idx, pairs_per_tree = get_entry_positions(
            booster_ids.searchsorted(np.arange(len(self.sizes) + 1)), tree_boosters
        )
        leaves = find_leaves(
            self.nodes,
            columns,
            np.arange(len(tree_boosters)).repeat(pairs_per_tree),
            rows.take(pair_idx),
        )
        np.add.at(logits, pair_idx, self.nodes["value"].take(leaves))
        return logits


class _BoosterBatch:
    """Boosters trained on the same rows. Their current trees share a node table, where ``tree`` is the booster id."""

    def __init__(
        self,
        batch_id: int,
        fits: Mapping[int, tuple[BoostingParams, np.ndarray]],
        subtracts: bool,
    ):
        params, weights = zip(*fits.values())
        self.number = batch_id
        self.weights = np.stack(weights)
        self._places = list(fits)
        self._subtracts = subtracts
        self._rule = SplitRule(*map(np.array, zip(*(p.rule for p in params))))
        self._subsamples = np.array([p.subsample for p in params], float)
        self._n_wanted = np.array([p.n_estimators for p in params])
        self._n_grown = np.zeros(len(params), int)
        self._finished: list[np.ndarray] = []
        self.growing = create_roots(range(len(params)))
        self.pending = _PendingTrees(self.growing[:0], np.zeros(len(params), int))

    def hand_over_pending(self) -> _PendingTrees:
        pending, self.pending = self.pending, _PendingTrees(
            self.growing[:0], np.zeros_like(self.pending.sizes)
        )
        return pending

    def grove(self) -> TreeGroup:
        # Random sampling must depend on a tree's index within its booster, not on the booster's position in the batch.
        seeds = self._rule.seed ^ self._n_grown
        objective = _LogLossObjective(
            self.number,
            self._subsamples,
            hash_keys(seeds, 0),
            self.weights,
            self.pending,
        )
        rule = self._rule._replace(seed=seeds ^ np.arange(len(seeds)))
        return TreeGroup(self.number, self.growing, rule, objective, self._subtracts)

    def advance(self, nodes: np.ndarray) -> list[tuple[int, Ensemble]]:
        """Store the updated nodes, start the next tree wherever one has finished, and return any completed boosters."""
        self.growing = nodes
        is_finished = ~np.isin(nodes["tree"], nodes["tree"][nodes["feature"] == OPEN])
        if not is_finished.any():
            return []
        self._finished.append(nodes[is_finished])
        booster_ids = get_tree_ids(self._finished[-1])
        n_added = np.bincount(booster_ids, minlength=len(self._n_grown))
        self._n_grown += n_added
        self.pending = _PendingTrees(
            _sort_by_booster(self.pending.nodes, self._finished[-1]),
            self.pending.sizes + n_added,
        )
        needs_more_trees = self._n_grown[booster_ids] < self._n_wanted[booster_ids]
        self.growing = _sort_by_booster(
            nodes[~is_finished], create_roots(booster_ids[needs_more_trees])
        )
        return [
            (self._places[booster_id], self._booster(booster_id))
            for booster_id in booster_ids[~needs_more_trees]
        ]

    def _booster(self, booster_id: int) -> Ensemble:
        nodes = join(self._finished)
        nodes = nodes[nodes["tree"] == booster_id]
        nodes["tree"] = np.cumsum(nodes["node"] == 1) - 1
        return Ensemble(nodes, averaged=False)


def _sort_by_booster(*node_tables: np.ndarray) -> np.ndarray:
    nodes = join(node_tables)
    return nodes.take(nodes["tree"].argsort(stable=True))


class _LogLossObjective(NamedTuple):
    """Sample rows for a batch's current trees and compute weighted gradients and hessians given all previous trees."""

    team: int
    subsamples: np.ndarray
    salts: np.ndarray
    weights: np.ndarray
    pending: _PendingTrees

    def __call__(
        self, nodes: np.ndarray, is_counted: np.ndarray, block: RowBlock
    ) -> Sample:
        active_boosters = get_tree_ids(nodes)
        is_sampled = is_drawn(
            block.draws,
            self.salts[active_boosters, None],
            self.subsamples[active_boosters, None],
        )
        tree_idx = np.arange(len(active_boosters)).repeat(
            [np.count_nonzero(row_mask) for row_mask in is_sampled]
        )
        rows = np.flatnonzero(is_sampled) - tree_idx * len(block.draws)
        leaves = find_leaves(nodes, block.columns, tree_idx, rows)
        counted_idx = is_counted[leaves].nonzero()[0]
        booster_ids = active_boosters[tree_idx[counted_idx]]
        rows = rows[counted_idx]
        probabilities = logistic(
            self.pending.log_odds(
                block.margins.get(self.team, 0.0), block.columns, booster_ids, rows
            )
        )
        labels = block.labels.take(rows)
        n_parts = self.weights.shape[1]
        scaled_weights = (self.weights / GRADIENT_RESOLUTION).take(
            (booster_ids * n_parts + block.parts.take(rows)) * 2 + labels
        )
        grad_hess = np.empty(len(rows), complex)
        grad_hess.real = (
            np.rint(scaled_weights * (probabilities - labels)) * GRADIENT_RESOLUTION
        )
        grad_hess.imag = (
            np.rint(scaled_weights * probabilities * (1 - probabilities))
            * GRADIENT_RESOLUTION
        )
        return Sample(rows, leaves[counted_idx], grad_hess)
