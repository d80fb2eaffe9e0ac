"""Decision trees stored as flat node tables.

A table is sorted by ``tree`` and ``node``. The root is node 1, and node n has children 2n and 2n + 1; rows at or
below the threshold go left. ``sums`` stores the gradient sum as its real part and the hessian sum as its
imaginary part, so a single array operation accumulates both. For a single row this value is its *gradient pair*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from slipcast.functions.sparse import SparseColumns, run_starts

NODE_DTYPE = np.dtype(
    [
        ("tree", np.int32),
        ("node", np.int32),
        ("feature", np.int64),
        ("threshold", np.float64),
        ("gain", np.float64),
        ("value", np.float64),
        ("sums", np.complex128),
    ]
)
# A selected split. ``position`` is the leaf's position in the node table; ``left`` holds the left child's sums.
SPLIT_DTYPE = np.dtype(
    [
        ("position", np.int64),
        ("feature", np.int64),
        ("threshold", np.float64),
        ("gain", np.float64),
        ("left", np.complex128),
    ]
)
# Sentinel values for ``feature``: a final leaf, and a leaf that may still be split.
LEAF, OPEN = -1, -2
MAX_DEPTH = 30
MIN_GAIN = 1e-9
# Number of nodes (56 bytes each) sent to the tasks at once.
MAX_SENT_NODES = 1_000_000
TREES_PER_CHUNK = 10
COMPACTION_INTERVAL = 3
# With at most this many splits swept per tree, the resulting node offsets fit in one byte.
MAX_SWEPT_SPLITS = 127
# Cost model for sweeping a split, measured in single-row lookups: a per-row cost plus a fixed overhead.
SWEPT_ROWS_PER_LOOKUP = 200
LOOKUPS_TO_START_SWEEP = 80


class SplitRule(NamedTuple):
    """Hyperparameters that control node splits and leaf values, following Chen and Guestrin (2016).

    A random ``feature_share`` of the features is sampled per tree, or per node if ``per_node`` is set. If the trees in
    a table use different hyperparameters, each field is an array indexed by ``tree``.
    """

    max_depth: int
    min_child_weight: float
    feature_share: float
    seed: int
    per_node: bool = False
    reg_lambda: float = 0.0
    reg_alpha: float = 0.0
    gamma: float = 0.0
    learning_rate: float = 1.0

    def of(self, nodes: np.ndarray) -> SplitRule:
        """Expand each hyperparameter to an array with one value per node. The methods below require this form."""
        tree_ids = nodes["tree"]
        return SplitRule(
            *(
                (
                    param[tree_ids]
                    if isinstance(param, np.ndarray)
                    else np.full(len(tree_ids), param)
                )
                for param in self
            )
        )

    def leaf_values(self, sums: np.ndarray) -> np.ndarray:
        gradients, hessians = self._penalized(sums, 1)
        return -self.learning_rate * np.sign(sums.real) * gradients / hessians

    def scores(self, sums: np.ndarray, sizes: np.ndarray | int = 1) -> np.ndarray:
        """Return the leaf score of each entry in ``sums`` (``sizes`` per node). Split gain is a difference of scores."""
        gradients, hessians = self._penalized(sums, sizes)
        return np.square(gradients) / hessians

    def _penalized(
        self, sums: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        gradients = np.abs(sums.real)
        if self.reg_alpha.any():
            gradients = np.maximum(gradients - self.reg_alpha.repeat(sizes), 0)
        return gradients, sums.imag + np.maximum(self.reg_lambda, 1e-30).repeat(sizes)


class Ensemble(NamedTuple):
    """Fitted trees. Leaf values are probabilities to average if ``averaged`` is set, otherwise log-odds to sum."""

    nodes: np.ndarray
    averaged: bool

    def cut(self, n_trees: int, max_depth: int = MAX_DEPTH) -> Ensemble:
        """Return the first ``n_trees`` trees, truncated to ``max_depth``."""
        nodes = self.nodes[
            (self.nodes["tree"] < n_trees) & (self.nodes["node"] >> max_depth <= 1)
        ]
        nodes["feature"][nodes["node"] >> max_depth == 1] = LEAF
        return self._replace(nodes=nodes)

    def outputs(
        self, columns: SparseColumns, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each tree's leaf value for the given rows (all rows by default)."""
        return np.concatenate(
            [
                nodes["value"][find_all_leaves(nodes, columns, rows)]
                for nodes in iter_tree_chunks(self.nodes)
            ]
        )

    def add_outputs(
        self, sums: ArrayLike, columns: SparseColumns, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Add leaf values to ``sums`` one tree at a time, so that rounding does not depend on how trees are grouped."""
        for nodes in iter_tree_chunks(self.nodes) if len(self.nodes) else ():
            sums = sum(nodes["value"][find_all_leaves(nodes, columns, rows)], sums)
        return sums

    def probabilities(
        self, columns: SparseColumns, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the probability of label 1 for the given rows (all rows by default)."""
        return self.link(self.add_outputs(0.0, columns, rows))

    @property
    def link(self) -> Callable[[np.ndarray], np.ndarray]:
        """The function that maps summed leaf values to probabilities. It holds no reference to the trees."""
        n_trees = len(get_tree_ids(self.nodes))
        return (lambda sums: sums / n_trees) if self.averaged else logistic

    def in_groups(self) -> list[Ensemble]:
        """Split the trees into groups small enough to send to tasks: at most ``MAX_SENT_NODES`` nodes plus one tree."""
        roots = np.flatnonzero(self.nodes["node"] == 1)
        starts = roots[run_starts(roots // MAX_SENT_NODES)]
        return [
            self._replace(nodes=nodes) for nodes in np.split(self.nodes, starts[1:])
        ]


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def create_roots(tree_ids: Sequence[int]) -> np.ndarray:
    """Create a node table in which each tree is a single open leaf."""
    roots = np.zeros(len(tree_ids), NODE_DTYPE)
    roots["tree"], roots["node"], roots["feature"] = tree_ids, 1, OPEN
    return roots


def get_tree_ids(nodes: np.ndarray) -> np.ndarray:
    return nodes["tree"][nodes["node"] == 1]


def node_sort_keys(nodes: np.ndarray, levels_up: int = 0) -> np.ndarray:
    """Return an integer (tree, node) sort key for each node, or for its ancestor ``levels_up`` levels above."""
    return nodes["tree"].astype(np.int64) << 32 | nodes["node"] >> levels_up


def is_new_root(nodes: np.ndarray) -> np.ndarray:
    """Return a mask of the roots that no pass has processed yet. These are the only nodes whose sums are unset."""
    return (nodes["node"] == 1) & (nodes["feature"] == OPEN)


def iter_tree_chunks(nodes: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over chunks of ``TREES_PER_CHUNK`` trees to bound the size of the arrays a task allocates."""
    return iter(
        np.split(
            nodes, np.flatnonzero(nodes["node"] == 1)[TREES_PER_CHUNK::TREES_PER_CHUNK]
        )
    )


def left_child_positions(nodes: np.ndarray) -> np.ndarray:
    """Return the position of each split's left child: the number of roots so far plus two per earlier split."""
    return np.cumsum(nodes["node"] == 1) + 2 * (np.cumsum(nodes["feature"] >= 0) - 1)


def find_leaves(
    nodes: np.ndarray,
    columns: SparseColumns,
    tree_indices: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Return the leaf position for each (tree, row) pair. ``tree_indices`` are zero-based within ``nodes``."""
    is_split = nodes["feature"] >= 0
    leaves = np.flatnonzero(nodes["node"] == 1)[tree_indices]
    if not is_split.any():
        return leaves
    sweep_cost = LOOKUPS_TO_START_SWEEP + columns.n_rows // SWEPT_ROWS_PER_LOOKUP
    if n_swept := min(
        MAX_SWEPT_SPLITS, len(rows) // (sweep_cost * len(get_tree_ids(nodes)))
    ):
        leaves += _sweep_splits(nodes, columns, n_swept).take(
            tree_indices * columns.n_rows + rows
        )
    if not len(active := is_split.take(leaves).nonzero()[0]):
        return leaves

    # Leaves point to themselves, so finished rows only need to be removed from the active set periodically.
    left_children = np.where(
        is_split, left_child_positions(nodes), np.arange(len(nodes))
    )
    thresholds = np.where(is_split, nodes["threshold"], np.inf)
    read_values = columns.reader(nodes["feature"].copy())
    while len(active):
        positions = leaves[active]
        active_rows = rows[active]
        for _ in range(COMPACTION_INTERVAL):
            positions = left_children.take(positions) + (
                read_values(positions, active_rows) > thresholds.take(positions)
            )
        leaves[active] = positions
        active = active.compress(is_split[positions])
    return leaves


def _sweep_splits(
    nodes: np.ndarray, columns: SparseColumns, n_splits: int
) -> np.ndarray:
    """Return, per tree and row, the offset from the root of the node reached via the tree's first ``n_splits`` splits.

    Splits are evaluated bottom-up: each compares a whole column at once and selects between its children's results.
    """
    roots = np.flatnonzero(nodes["node"] == 1)
    splits = np.flatnonzero(nodes["feature"] >= 0)
    starts = splits.searchsorted(roots)
    ends = np.minimum(np.append(starts[1:], len(splits)), starts + n_splits)
    features = nodes["feature"][splits]
    thresholds = nodes["threshold"][splits]
    is_above = columns.comparer(features)
    offsets = np.zeros((len(roots), columns.n_rows), np.uint8)
    for tree, (root, start, end) in enumerate(
        zip(roots.tolist(), starts.tolist(), ends.tolist())
    ):
        subtree_results = {}
        for split in reversed(range(start, end)):
            child = 2 * (split - start) + 1
            left = subtree_results.pop(child, child)
            right = subtree_results.pop(child + 1, child + 1)
            goes_right = is_above(features.item(split), thresholds.item(split)).view(
                np.uint8
            )
            # uint8 arithmetic wraps around, so the result is also correct when the difference is negative.
            subtree_results[splits.item(split) - root] = left + goes_right * (
                right - left
            )
        offsets[tree] = subtree_results.get(0, 0)
    return offsets


def find_all_leaves(
    nodes: np.ndarray, columns: SparseColumns, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf position in every tree for the given rows (all rows by default)."""
    rows = np.arange(columns.n_rows) if rows is None else rows
    n_trees = len(get_tree_ids(nodes))
    leaves = find_leaves(
        nodes, columns, np.arange(n_trees).repeat(len(rows)), np.tile(rows, n_trees)
    )
    return leaves.reshape(n_trees, len(rows))


def join(tables: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node tables as raw records to avoid NumPy's field-by-field dtype matching."""
    return np.concatenate(
        [table.view(f"V{NODE_DTYPE.itemsize}") for table in tables]
    ).view(NODE_DTYPE)


def apply_splits(
    nodes: np.ndarray, root_sums: np.ndarray, splits: np.ndarray, rule: SplitRule
) -> np.ndarray:
    """Apply the given splits, finalize the remaining open leaves and set the sums of new roots."""
    nodes = nodes.copy()
    nodes["sums"][is_new_root(nodes)] = root_sums
    nodes["feature"][nodes["feature"] == OPEN] = LEAF
    parents = splits["position"]
    for field in ("feature", "threshold", "gain"):
        nodes[field][parents] = splits[field]

    children = np.zeros((len(parents), 2), NODE_DTYPE)
    children["tree"] = nodes["tree"][parents, None]
    children["node"] = 2 * nodes["node"][parents, None] + (0, 1)
    children["sums"] = np.column_stack(
        [splits["left"], nodes["sums"][parents] - splits["left"]]
    )
    children["feature"] = OPEN
    nodes = join([nodes, children.ravel()])
    rule = rule.of(nodes)
    is_final = (nodes["node"] >> rule.max_depth > 0) | (
        nodes["sums"].imag < 2 * rule.min_child_weight
    )
    nodes["feature"][is_final], nodes["value"] = LEAF, rule.leaf_values(nodes["sums"])
    return nodes.take(node_sort_keys(nodes).argsort(stable=True))
