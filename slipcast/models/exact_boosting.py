"""Gradient boosting (Friedman, 2001) with exact split finding: any two distinct values in a node can be split.

Sorting the rows by every feature would require a shuffle for each level of each tree. Instead, rows are aggregated into
the cells of a fine grid, along with each cell's min and max value. This gives the exact gain of every split between two
cells, and an upper bound for splits within a cell. The few cells whose bound reaches the best gain are *contested*:
further passes subdivide them until none remain. The search is therefore exhaustive without shuffling any rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from slipcast.functions.sparse import run_starts
from slipcast.models.bins import GRID_BITS, grid_cells
from slipcast.models.passes import Versions, with_trees
from slipcast.models.training_set import RowBlock, TrainingSet
from slipcast.models.trees import (
    LEAF,
    MIN_GAIN,
    OPEN,
    SPLIT_DTYPE,
    Ensemble,
    SplitRule,
    find_leaves,
    apply_splits,
    join,
    logistic,
    create_roots,
)

MAX_EXACT_DEPTH = 8
# Relative tolerance within which gains are tied. Ties go to the lowest feature and threshold.
GAIN_TOLERANCE = 1e-9
CELLS_PER_SPLIT_SEARCH = 4096
# Above this row count nearly every level has contested cells anyway, so its first pass uses a 64x coarser grid.
MAX_FINE_ROWS = 50_000
COARSENING_BITS = 6
TREES_PER_REFRESH = 4
# Indices of the aggregated statistics. Residuals are roughly centered on the node mean; EXCESS sums the positive ones.
ROWS, RESIDUAL, HESSIAN, EXCESS = range(4)
# Either a split at ``low``, or a contested cell from ``low`` to ``high`` whose ``gain`` is an upper bound.
# ``before`` holds the sums over all rows with lower values.
CANDIDATE_DTYPE = np.dtype(
    [
        ("position", int),
        ("feature", int),
        ("low", float),
        ("high", float),
        ("gain", float),
        ("before", float, 4),
    ]
)


@dataclass(frozen=True)
class ExactBoostingParams:
    """Hyperparameters for exact gradient boosting.

    Tree 0 is a single leaf with the label log-odds. Each of the next ``n_estimators`` trees fits the current residuals.
    """

    n_estimators: int = 50
    learning_rate: float = 0.1
    max_depth: int = 3

    def __post_init__(self):
        if self.n_estimators < 1 or not 1 <= self.max_depth <= MAX_EXACT_DEPTH:
            raise ValueError(
                f"An exact booster needs at least one tree and a depth from 1 to {MAX_EXACT_DEPTH}."
            )

    @property
    def size(self) -> tuple[int, int]:
        return self.n_estimators + 1, self.max_depth

    def contains(self, other: ExactBoostingParams) -> bool:
        """Return whether ``other`` has the same hyperparameters, except possibly fewer trees."""
        return (
            other.n_estimators <= self.n_estimators
            and replace(other, n_estimators=self.n_estimators) == self
        )


def fit_exact_boosters(
    data: TrainingSet, fits: Sequence[tuple[ExactBoostingParams, np.ndarray]]
) -> Iterator[tuple[int, Ensemble]]:
    """Sequentially fit a booster for each (params, weights) pair, yielding its index in ``fits`` and its ensemble.

    The weights come from ``data.weights`` and may only select parts of the data. Class weights are not supported.
    """
    for fit_idx, (params, weights) in enumerate(fits):
        parts = tuple(np.flatnonzero(weights.any(axis=1)).tolist())
        if (weights[list(parts)] != 1).any():
            raise ValueError("An exact booster takes no class weights.")
        yield fit_idx, _fit_booster(data, parts, params)


def _fit_booster(
    data: TrainingSet, parts: tuple[int, ...], params: ExactBoostingParams
) -> Ensemble:
    n_on_time, n_late = data.counts[list(parts)].sum(axis=0).tolist()
    if not (n_on_time and n_late):
        raise ValueError("Training needs both late and on-time rows.")
    rule = SplitRule(
        params.max_depth,
        min_child_weight=0,
        feature_share=1,
        seed=0,
        learning_rate=params.learning_rate,
    )
    trees = [create_roots(range(1))]
    trees[0]["feature"], trees[0]["value"] = LEAF, math.log(n_late / n_on_time)
    blocks = data.blocks.map(lambda block: block.of_parts(parts))
    n_cached = 0
    coarsening_bits = COARSENING_BITS if n_on_time + n_late > MAX_FINE_ROWS else 0
    with closing(Versions()) as versions:
        while len(trees) <= params.n_estimators:
            if len(trees) % TREES_PER_REFRESH == 1:
                blocks = versions.add(
                    blocks.map(
                        partial(
                            with_trees, {0: Ensemble(join(trees[n_cached:]), False)}
                        )
                    )
                )
                n_cached = len(trees)
            tree, means = create_roots(range(len(trees), len(trees) + 1)), np.zeros(1)
            pending = Ensemble(join([tree[:0], *trees[n_cached:]]), averaged=False)
            while OPEN in tree["feature"]:
                totals, best_splits = _find_best_splits(
                    data, blocks, _TreeLevel(pending, tree, means, coarsening_bits)
                )
                tree, means = _apply_splits(tree, means, totals, best_splits, rule)
                versions.release_superseded()
            trees.append(tree)
    return Ensemble(join(trees), averaged=False)


def _find_best_splits(
    data: TrainingSet, blocks: RDD, level: _TreeLevel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-node totals and the best split candidate for each open leaf that has one."""
    totals, candidates = _run_search_pass(
        data, blocks, level.count_cells, level.judge_cells
    )
    while (is_contested := candidates["low"] < candidates["high"]).any():
        contests = candidates[is_contested]
        _, refined = _run_search_pass(
            data,
            blocks,
            partial(level.count_contests, contests),
            partial(_evaluate_split_searches, contests),
        )
        candidates = _prune_candidates(np.append(candidates[~is_contested], refined))
    return totals, candidates[run_starts(candidates["position"])]


def _run_search_pass(
    data: TrainingSet,
    blocks: RDD,
    count: Callable[[RowBlock], _CellStats],
    evaluate: Callable[[_CellStats], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    def merge_and_evaluate(partials: list[_CellStats]) -> tuple[np.ndarray, np.ndarray]:
        cells = _CellStats.merge(partials)
        return cells.totals, _prune_candidates(evaluate(cells))

    build_partials = partial(
        data.pieces, blocks, [0], lambda _, row_blocks: map(count, row_blocks)
    )
    n_shards = data.n_shards(n_sums=1)
    if data.can_add_directly(n_sums=2):
        return merge_and_evaluate([stats for _, (stats,) in build_partials().collect()])
    results_rdd = (
        data.add_up(build_partials(n_shards), n_shards).values().map(merge_and_evaluate)
    )
    results = results_rdd.collect()
    results_rdd.cleanShuffleDependencies()
    return results[0][0], reduce(
        lambda acc, x: _prune_candidates(np.append(acc, x)),
        (candidates for _, candidates in results),
    )


def _apply_splits(
    tree: np.ndarray,
    means: np.ndarray,
    totals: np.ndarray,
    best_splits: np.ndarray,
    rule: SplitRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the best splits and return the updated tree and the mean residual of each node."""

    def to_grad_hess(sums: np.ndarray, mean: np.ndarray) -> np.ndarray:
        return 1j * sums[..., HESSIAN] - sums[..., RESIDUAL] - sums[..., ROWS] * mean

    parents = best_splits["position"]
    splits = np.zeros(len(best_splits), SPLIT_DTYPE)
    child_sums = np.stack(
        [best_splits["before"], totals[parents] - best_splits["before"]], axis=1
    )
    child_grad_hess = to_grad_hess(child_sums, means[parents, None])
    splits["position"], splits["feature"], splits["threshold"] = (
        parents,
        best_splits["feature"],
        best_splits["low"],
    )
    splits["gain"], splits["left"] = best_splits["gain"], child_grad_hess[:, 0]
    root_sums = to_grad_hess(totals, means) if len(tree) == 1 else []
    return apply_splits(tree, root_sums, splits, rule), np.append(
        means, -child_grad_hess.real / child_sums[..., ROWS]
    )


class _CellStats(NamedTuple):
    """Per-node ``totals``, plus per-cell sums and value ranges, sorted by a packed (column, cell) key."""

    totals: np.ndarray
    keys: np.ndarray
    sums: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def merge(cls, partials: Sequence[_CellStats]) -> _CellStats:
        totals, *fields = zip(*partials)
        combined = cls(sum(totals), *map(np.concatenate, fields))
        totals, keys, sums, lows, highs = combined.part(
            combined.keys.argsort(stable=True)
        )
        starts = run_starts(keys)
        ranges = np.minimum.reduceat(lows, starts), np.maximum.reduceat(highs, starts)
        return cls(totals, keys[starts], np.add.reduceat(sums, starts), *ranges)

    @property
    def features(self) -> np.ndarray:
        """The column of each cell, used as the shard key. A column is a (feature, node) pair or a contested cell."""
        return self.keys >> GRID_BITS

    def part(self, indices: np.ndarray) -> _CellStats:
        return _CellStats(self.totals, *(field[indices] for field in self[1:]))


class _TreeLevel(NamedTuple):
    """One level of the ``tree`` being grown. ``pending`` holds earlier trees not yet added to the blocks' margins."""

    pending: Ensemble
    tree: np.ndarray
    means: np.ndarray
    joined_bits: int

    def count_cells(self, block: RowBlock) -> _CellStats:
        totals, features, positions, values, sums = self._entries(block)
        keys = (features * len(self.tree) + positions) << GRID_BITS | self._grid(values)
        return _CellStats.merge([_CellStats(totals, keys, sums, values, values)])

    def judge_cells(self, stored: _CellStats) -> np.ndarray:
        """Return the split candidates across all cells, after adding a cell for each column's implicit zeros."""
        starts = run_starts(stored.features)
        columns = stored.features[starts]
        zeros = np.zeros(len(starts))
        zero_sums = stored.totals[columns % len(self.tree)] - np.add.reduceat(
            stored.sums, starts
        )
        zero_cells = _CellStats(
            0, columns << GRID_BITS | self._grid(zeros), zero_sums, zeros, zeros
        )
        cells = _CellStats.merge([stored, zero_cells.part(zero_sums[:, ROWS] > 0)])
        features, positions = np.divmod(cells.features, len(self.tree))
        return _candidates(cells, positions, features, 0)

    def count_contests(self, contests: np.ndarray, block: RowBlock) -> _CellStats:
        totals, features, positions, values, sums = self._entries(block)
        n_features = max(features.max(initial=0), contests["feature"].max()) + 1
        columns = positions * n_features + features
        contested_columns = contests["position"] * n_features + contests["feature"]
        # Complex numbers sort by their real part first, so they act as a composite (column, value) key.
        contest_idx = (
            np.searchsorted(
                contested_columns + 1j * contests["low"],
                columns + 1j * values,
                side="right",
            )
            - 1
        )
        lows = contests["low"][contest_idx]
        highs = contests["high"][contest_idx]
        in_range = np.flatnonzero(
            (contest_idx >= 0)
            & (contested_columns[contest_idx] == columns)
            & (values <= highs)
        )
        subcells = (
            (values - lows)[in_range]
            / (highs - lows)[in_range]
            * CELLS_PER_SPLIT_SEARCH
        ).astype(np.int64)
        return _CellStats.merge(
            [
                _CellStats(
                    totals,
                    contest_idx[in_range] << GRID_BITS | subcells,
                    sums[in_range],
                    *[values[in_range]] * 2,
                )
            ]
        )

    def _grid(self, values: np.ndarray) -> np.ndarray:
        """Map each value to its grid cell. Zero gets a dedicated cell."""
        return (grid_cells(values) >> self.joined_bits) + (values > 0)

    def _entries(self, block: RowBlock) -> tuple[np.ndarray, ...]:
        """Return per-node totals, and the feature, node, value and row statistics of each entry in an open leaf."""
        columns = block.columns
        rows = np.arange(block.columns.n_rows)
        probabilities = logistic(self.pending.add_outputs(block.margins[0], columns))
        leaves = find_leaves(self.tree, columns, np.zeros_like(rows), rows)
        residuals = block.labels - probabilities - self.means[leaves]
        sums = np.column_stack(
            [
                np.ones(len(rows)),
                residuals,
                probabilities * (1 - probabilities),
                residuals.clip(0),
            ]
        )
        totals = np.column_stack(
            [np.bincount(leaves, stat, len(self.tree)) for stat in sums.T]
        )
        entries = np.flatnonzero((self.tree["feature"] == OPEN)[leaves][columns.rows])
        entry_rows = columns.rows[entries]
        return (
            totals,
            columns.features[entries],
            leaves[entry_rows],
            columns.values[entries],
            sums[entry_rows],
        )


def _evaluate_split_searches(contests: np.ndarray, cells: _CellStats) -> np.ndarray:
    parent_cells = contests[cells.features]
    return _candidates(
        cells, parent_cells["position"], parent_cells["feature"], parent_cells["before"]
    )


def _candidates(
    cells: _CellStats,
    positions: np.ndarray,
    features: np.ndarray,
    below: np.ndarray | int,
) -> np.ndarray:
    """Return the splits between adjacent cells of each column, and a gain bound for each cell with multiple values."""
    prefix_sums = np.cumsum(cells.sums, axis=0, dtype=np.longdouble) - cells.sums
    column_starts = cells.features.searchsorted(cells.features)
    left_sums = (prefix_sums - prefix_sums[column_starts]).astype(float) + below
    totals = cells.totals[positions]
    candidates = np.zeros(len(positions), CANDIDATE_DTYPE)
    candidates["position"], candidates["feature"], candidates["before"] = (
        positions,
        features,
        left_sums,
    )
    candidates["low"], candidates["high"] = cells.lows, cells.highs

    right_idx = np.flatnonzero(column_starts < np.arange(len(column_starts)))
    splits = candidates[right_idx]
    left_max = cells.highs[right_idx - 1]
    # Values equal to the threshold go left, so place the threshold just below the midpoint.
    splits["low"] = splits["high"] = np.maximum(
        np.nextafter((left_max + cells.lows[right_idx]) / 2, -np.inf), left_max
    )
    splits["gain"] = _compute_gains(
        left_sums[right_idx, ROWS], left_sums[right_idx, RESIDUAL], totals[right_idx]
    )

    # The gain is convex in the left child's row count and residual sum, so within a cell it peaks at their extremes.
    multi_valued = np.flatnonzero(cells.lows < cells.highs)
    contests = candidates[multi_valued]
    cell_sums = cells.sums[multi_valued]
    left_sums = left_sums[multi_valued]
    n_rows = left_sums[:, ROWS] + np.stack(
        [np.ones(len(multi_valued)), cell_sums[:, ROWS] - 1]
    )
    residuals = left_sums[:, RESIDUAL] + np.stack(
        [cell_sums[:, EXCESS], cell_sums[:, RESIDUAL] - cell_sums[:, EXCESS]]
    )
    contests["gain"] = _compute_gains(
        n_rows[:, None], residuals, totals[multi_valued]
    ).max(axis=(0, 1)) * (1 + GAIN_TOLERANCE)
    return np.append(splits, contests)


def _compute_gains(
    n_left: np.ndarray, residuals: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each split's reduction in the residuals' sum of squared deviations."""
    n_rows = totals[:, ROWS]
    return (
        np.square(residuals - n_left * totals[:, RESIDUAL] / n_rows)
        * n_rows
        / (n_left * (n_rows - n_left))
    )


def _prune_candidates(candidates: np.ndarray) -> np.ndarray:
    """Keep the candidates that could still be their node's best split, sorted in tie-breaking order."""
    is_split = candidates["low"] == candidates["high"]
    best_gains = np.zeros(candidates["position"].max(initial=0) + 1)
    np.maximum.at(
        best_gains, candidates["position"][is_split], candidates["gain"][is_split]
    )
    gains = candidates["gain"]
    viable = candidates[
        (gains > MIN_GAIN)
        & (gains >= best_gains[candidates["position"]] * (1 - GAIN_TOLERANCE))
    ]
    viable = viable[np.lexsort((viable["low"], viable["feature"], viable["position"]))]
    # Many epics can split off the same rows. Deduplicate splits by node and gain, since only the first can be chosen.
    dedup_keys = (
        np.where(
            viable["low"] < viable["high"],
            -1 - np.arange(len(viable)),
            viable["position"],
        )
        + 1j * viable["gain"]
    )
    return viable[np.sort(np.unique(dedup_keys, return_index=True)[1])]
