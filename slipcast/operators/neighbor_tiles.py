"""Per-task neighbor search: project sparse rows to dense points and search a single tile with a k-d tree.

An *entry* is a row assigned to a search *space*. Its point has one axis per leading feature, such as the totals and
shares. The remaining features, mostly epics, are too numerous for that. The entry's first ``n_rarer`` of them are
treated as unique to it and reduced to one squared norm. The rest are bucketed into a few axes, each holding its
bucket's norm. The distance between two points is therefore a lower bound on the distance between their rows, provided
the rows share no rarer feature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from slipcast.functions.kd_tree import NO_CHILD, KdTree
from slipcast.functions.sparse import SparseRows, run_starts, spans, sum_by_key

N_AXES = 32
N_NORM_AXES = 16
# Leading columns of a point. TIE_BREAK is pseudorandom and separates otherwise identical points.
SPACE, RARER_NORM, TIE_BREAK, FIRST_AXIS = range(4)
# An epic's space id is its feature index. These reserved ids come before those; see ``neighbors`` for details.
LONERS, CROWD_FOR_LONERS, CROWD_APART = range(3)
ROUNDING_TOLERANCE = 1e-14
# A row's initial candidates come from a node with at most this many points per requested neighbor.
CANDIDATES_PER_NEIGHBOR = 8
# Batch sizes that limit the size of a search's intermediate arrays.
QUERY_BATCH_SIZE = 128
ENTRY_BATCH_SIZE = 1 << 20


class IndexEntries(NamedTuple):
    """Index entries. Entries of the same row share a key; each searches only the spaces in its ``sought`` range."""

    keys: np.ndarray
    rows: SparseRows
    points: np.ndarray
    sought: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> IndexEntries:
        """Build entries from ``key``, ``space``, ``n_rarer`` and ``features`` (non-zero only, rarer features first)."""
        rows = SparseRows.from_arrow(table["features"].combine_chunks())
        keys, spaces, n_rarer = (
            table[name].to_numpy() for name in ("key", "space", "n_rarer")
        )
        row_idx = rows.entry_rows()
        is_leading = rows.features < N_AXES
        n_cols = FIRST_AXIS + N_AXES + N_NORM_AXES
        col_idx = FIRST_AXIS + np.where(
            is_leading, rows.features, N_AXES + rows.features % N_NORM_AXES
        )
        col_idx[spans(rows.offsets[:-1], n_rarer)] = RARER_NORM
        points = np.zeros((len(keys), n_cols))
        np.add.at(
            points,
            (row_idx, col_idx),
            np.where(is_leading, rows.values, rows.values**2),
        )
        points[:, -N_NORM_AXES:] **= 0.5
        points[:, SPACE], points[:, TIE_BREAK] = spaces, keys >> 12
        min_space = np.where(spaces == CROWD_FOR_LONERS, LONERS, spaces)
        max_space = np.where(spaces == LONERS, CROWD_FOR_LONERS, min_space)
        return cls(keys, rows, points, np.column_stack([min_space, max_space]))


def widest_axes(variances: np.ndarray) -> np.ndarray:
    """Choose each node's split axis, splitting on space first.

    The rarer norm is already squared, so its standard deviation is compared with the variances of the other axes.
    """
    widths = variances.copy()
    widths[:, SPACE] = np.where(variances[:, SPACE] > 0, np.inf, 0)
    widths[:, RARER_NORM] = np.sqrt(variances[:, RARER_NORM]) / 2
    widths[:, TIE_BREAK] = np.finfo(float).tiny
    return widths.argmax(axis=1)


def min_box_distances(
    points: np.ndarray, space_ranges: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each point's squared distance to the entries in its corresponding bounding box.

    The bound is infinite if the box is outside the point's range of spaces.
    """
    gaps = (
        points[..., FIRST_AXIS:].clip(lows[..., FIRST_AXIS:], highs[..., FIRST_AXIS:])
        - points[..., FIRST_AXIS:]
    )
    bounds = (
        np.einsum("...i,...i", gaps, gaps)
        + points[..., RARER_NORM]
        + lows[..., RARER_NORM]
    )
    return np.where(
        (lows[..., SPACE] <= space_ranges[..., 1])
        & (space_ranges[..., 0] <= highs[..., SPACE]),
        bounds,
        np.inf,
    )


def squared_distances(
    left: SparseRows, left_idx: np.ndarray, right: SparseRows, right_idx: np.ndarray
) -> np.ndarray:
    """Return the squared distance between rows ``left_idx[i]`` and ``right_idx[i]`` for each ``i``."""
    sizes = np.diff(left.offsets)[left_idx] + np.diff(right.offsets)[right_idx]
    distances = np.zeros(len(left_idx))
    for batch in np.split(
        np.arange(len(left_idx)), run_starts(np.cumsum(sizes) // ENTRY_BATCH_SIZE)[1:]
    ):
        left_rows = left.take(left_idx[batch])
        right_rows = right.take(right_idx[batch])
        features = np.concatenate([left_rows.features, right_rows.features])
        n_features = features.max(initial=0) + 1
        keys = (
            np.concatenate([left_rows.entry_rows(), right_rows.entry_rows()])
            * n_features
            + features
        )
        keys, differences = sum_by_key(
            keys, np.concatenate([left_rows.values, -right_rows.values])
        )
        distances[batch] = np.bincount(keys // n_features, differences**2, len(batch))
    return distances


class TileSearch:
    """Find each query's ``k`` nearest candidates strictly within its squared radius.

    ``nearest`` holds their indices and ``distances`` their squared distances; unfilled slots hold -1 and the radius.
    ``n_compared`` counts the candidates compared with each query, and ``n_boxes`` the internal nodes visited.
    """

    def __init__(
        self, queries: IndexEntries, candidates: IndexEntries, k: int, radii: np.ndarray
    ):
        self._seekers, self._members = queries, candidates
        self.nearest = np.full((len(radii), k), -1)
        self.distances = radii[:, None].repeat(k, axis=1)
        self.n_compared, self.n_boxes = np.zeros((2, len(radii)), np.int64)
        used_axes = queries.points.any(axis=0) | candidates.points.any(axis=0)
        used_axes[:FIRST_AXIS] = True
        self._points = queries.points.compress(used_axes, axis=1)
        self._tree = KdTree.build(
            candidates.points.compress(used_axes, axis=1), widest_axes
        )
        self._guess(np.flatnonzero(radii == np.inf), CANDIDATES_PER_NEIGHBOR * k)
        for start in range(0, len(radii), QUERY_BATCH_SIZE):
            self._verify(
                *self._candidates(
                    np.arange(start, min(start + QUERY_BATCH_SIZE, len(radii)))
                )
            )

    def _guess(self, queries: np.ndarray, max_node_size: int) -> None:
        """Initialize the radius of each unbounded query from the small tree node it falls into."""
        tree = self._tree
        splits = tree.splits._replace(
            lefts=np.where(tree.sizes > max_node_size, tree.splits.lefts, NO_CHILD)
        )
        nodes = splits.leaves_of(self._points[queries])
        self.n_compared[queries] += tree.sizes[nodes]
        self._offer(queries.repeat(tree.sizes[nodes]), tree.members(nodes))

    def _candidates(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the tree and return the query, candidate and distance lower bound of each pair within the radius."""
        tree = self._tree
        nodes = np.zeros_like(queries)
        pairs = []
        while len(nodes):
            is_leaf = tree.splits.lefts[nodes] == NO_CHILD
            np.add.at(self.n_compared, queries[is_leaf], tree.sizes[nodes[is_leaf]])
            np.add.at(self.n_boxes, queries[~is_leaf], 1)
            space_ranges = self._seekers.sought[queries]
            bounds = min_box_distances(
                self._points[queries], space_ranges, tree.lows[nodes], tree.highs[nodes]
            )
            in_radius = self._could_improve(queries, bounds)
            to_emit = in_radius & is_leaf
            to_expand = in_radius & ~is_leaf
            sizes = tree.sizes[nodes[to_emit]]
            pairs.append(
                (
                    queries[to_emit].repeat(sizes),
                    tree.members(nodes[to_emit]),
                    bounds[to_emit].repeat(sizes),
                )
            )
            queries = queries[to_expand].repeat(2)
            nodes = (tree.splits.lefts[nodes[to_expand], None] + (0, 1)).ravel()
        return tuple(map(np.concatenate, zip(*pairs)))

    def _verify(
        self, queries: np.ndarray, candidates: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Evaluate each query's candidates in growing batches, lowest bound first, so early matches prune the rest."""
        pending = np.lexsort((bounds, queries))
        batch_size = self.nearest.shape[1] + 1
        while len(pending):
            in_batch = _rank_within_groups(queries[pending]) < batch_size
            self._offer(queries[pending[in_batch]], candidates[pending[in_batch]])
            pending = pending[
                ~in_batch & self._could_improve(queries[pending], bounds[pending])
            ]
            batch_size = 4 * batch_size

    def _could_improve(self, queries: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return distances < self.distances[queries, -1] * (1 - ROUNDING_TOLERANCE)

    def _offer(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Compute exact distances and update the top ``k``, excluding self-matches and deduplicating by row key."""
        keys = self._members.keys
        k = self.nearest.shape[1]
        distances = squared_distances(
            self._seekers.rows, queries, self._members.rows, candidates
        )
        is_better = self._could_improve(queries, distances) & (
            self._seekers.keys[queries] != keys[candidates]
        )
        improved = np.unique(queries[is_better])
        positions, ranks = np.nonzero(self.nearest[improved] >= 0)
        existing = improved[positions], ranks
        queries = np.append(queries[is_better], existing[0])
        candidates = np.append(candidates[is_better], self.nearest[existing])
        distances = np.append(distances[is_better], self.distances[existing])

        order = np.lexsort((keys[candidates], distances, queries))
        order = order[
            np.union1d(run_starts(queries[order]), run_starts(keys[candidates[order]]))
        ]
        ranks = _rank_within_groups(queries[order])
        order, ranks = order[ranks < k], ranks[ranks < k]
        self.nearest[queries[order], ranks], self.distances[queries[order], ranks] = (
            candidates[order],
            distances[order],
        )

    def found(self, candidate_ids: pa.ChunkedArray) -> pa.ListArray:
        """Return each query's matches as a list of ``neighbor`` (from ``candidate_ids``) and ``distance`` structs."""
        is_found = self.nearest >= 0
        fields = [
            candidate_ids.take(self.nearest[is_found]).combine_chunks(),
            np.sqrt(self.distances[is_found]),
        ]
        matches = pa.StructArray.from_arrays(fields, ["neighbor", "distance"])
        return pa.ListArray.from_arrays(
            np.append(0, is_found.sum(axis=1).cumsum()), matches
        )


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - groups.searchsorted(groups)
