"""An in-memory k-d tree over a single task's points, built level by level (Friedman, Bentley and Finkel, 1977)."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from slipcast.functions.sparse import run_starts, spans

NO_CHILD = -1


class Splits(NamedTuple):
    """Split rules: node i routes points at or below its threshold to ``lefts[i]`` and the rest to ``lefts[i] + 1``."""

    axes: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Traverse the tree and return the leaf index for each point."""
        nodes = np.zeros(len(points), np.int64)
        while len(active := np.flatnonzero(self.lefts[nodes] != NO_CHILD)):
            current = nodes[active]
            nodes[active] = self.lefts[current] + (
                points[active, self.axes[current]] > self.thresholds[current]
            )
        return nodes

    def top(self, keep_mask: np.ndarray) -> Splits:
        """Prune to the splits in ``keep_mask`` and reindex the nodes. The mask must include all their ancestors."""
        nodes = np.sort(
            np.concatenate([[0], self.lefts[keep_mask], self.lefts[keep_mask] + 1])
        )
        lefts = np.where(
            keep_mask[nodes], nodes.searchsorted(self.lefts[nodes]), NO_CHILD
        )
        return Splits(self.axes[nodes], self.thresholds[nodes], lefts)


class KdTree(NamedTuple):
    """Node i holds ``sizes[i]`` points from offset ``firsts[i]`` in ``order``, bounded by ``lows[i]`` and ``highs[i]``."""

    order: np.ndarray
    splits: Splits
    firsts: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(
        cls,
        points: np.ndarray,
        choose_axes: Callable[[np.ndarray], np.ndarray],
        leaf_size: float = 1,
    ) -> KdTree:
        """Build the tree, splitting each node between the distinct values closest to its median.

        ``choose_axes`` selects each node's split axis from its per-axis variances. Ties are never split, so a node of
        identical points is a leaf regardless of its size.
        """
        order, offsets, sizes = (
            np.arange(len(points)),
            np.zeros(1, np.int64),
            np.array([len(points)]),
        )
        levels, n_nodes = [], 1
        while len(sizes):
            positions, starts = spans(offsets, sizes), np.cumsum(sizes) - sizes
            level_points = points[order[positions]]
            node_ids = np.arange(len(sizes)).repeat(sizes)
            lows = np.minimum.reduceat(level_points, starts)
            highs = np.maximum.reduceat(level_points, starts)
            shifted = level_points - lows[node_ids]
            means, mean_squares = (
                np.add.reduceat(x, starts) / sizes[:, None]
                for x in (shifted, shifted**2)
            )
            axes = choose_axes(np.maximum(mean_squares - means**2, 0))

            values = level_points[np.arange(len(level_points)), axes[node_ids]]
            sort_order = np.lexsort((values, node_ids))
            order[positions], values = order[positions[sort_order]], values[sort_order]
            candidates = (
                np.flatnonzero(
                    (np.diff(values) > 0)
                    & (np.diff(node_ids) == 0)
                    & (sizes[node_ids[1:]] > leaf_size)
                )
                + 1
            )
            candidates = candidates[
                np.lexsort(
                    (
                        np.abs(candidates - (starts + sizes / 2)[node_ids[candidates]]),
                        node_ids[candidates],
                    )
                )
            ]
            split_indices = candidates[run_starts(node_ids[candidates])]
            parents = node_ids[split_indices]
            left_max = values[split_indices - 1]
            right_min = values[split_indices]

            thresholds = np.zeros(len(sizes))
            left_children = np.full(len(sizes), NO_CHILD)
            thresholds[parents] = np.minimum(
                (left_max + right_min) / 2, np.nextafter(right_min, -np.inf)
            )
            left_children[parents] = n_nodes + 2 * np.arange(len(parents))
            levels.append(
                (axes, thresholds, left_children, offsets, sizes, lows, highs)
            )
            n_left = split_indices - starts[parents]
            n_nodes = n_nodes + 2 * len(parents)
            offsets = np.column_stack(
                [offsets[parents], offsets[parents] + n_left]
            ).ravel()
            sizes = np.column_stack([n_left, sizes[parents] - n_left]).ravel()
        fields = [np.concatenate(field) for field in zip(*levels)]
        return cls(order, Splits(*fields[:3]), *fields[3:])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the point indices of the given nodes, concatenated in node order."""
        return self.order[spans(self.firsts[nodes], self.sizes[nodes])]
