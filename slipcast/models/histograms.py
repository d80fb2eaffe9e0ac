"""Sparse gradient histograms: per-task aggregation of rows, and split finding on the merged results.

Only non-zero features are aggregated, so the cost scales with the number of stored values, not the number of epics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from slipcast.functions.draws import hash_threshold, hash_keys
from slipcast.functions.sparse import run_starts, spans, sum_by_key
from slipcast.models.bins import BIN_BITS, ZERO_BIN, BinnedRows, Bins
from slipcast.models.trees import (
    MIN_GAIN,
    OPEN,
    SPLIT_DTYPE,
    SplitRule,
    node_sort_keys,
    is_new_root,
)

# Aggregating into a dense table is faster than sorting, up to about this many cells per entry and in total.
DENSE_TABLE_RATIO = 8
MAX_TABLE_CELLS = 2**21
# Sums that are small multiples of this unit are serialized as 32-bit integers.
PACKED_UNIT = 2.0**-24
# Stored values are processed in batches of this many rows to keep the working set in the CPU cache.
ROWS_PER_SLICE = 4096
RARE_ENTRIES_PER_SLICE = 2**16

# Takes parallel arrays of node positions and features; returns the indices of pairs where the node may use the feature.
FeatureSampler = Callable[[np.ndarray, np.ndarray], np.ndarray | slice]
# Sorted histogram keys and their sums.
Cells = tuple[np.ndarray, np.ndarray]


class Sample(NamedTuple):
    """The rows sampled for each tree, with their leaf in that tree and their ``pulls`` (gradient + 1j * Hessian)."""

    rows: np.ndarray
    leaves: np.ndarray
    pulls: np.ndarray


class Histogram(NamedTuple):
    """Gradient and Hessian sums, sorted by packed (node position, feature, bin) ``keys``.

    ``root_sums`` holds the totals of the new roots. Every other node gets its total from its parent's split.
    """

    root_sums: np.ndarray
    keys: np.ndarray
    sums: np.ndarray
    feature_bits: int

    @classmethod
    def merge(cls, histograms: Sequence[Histogram]) -> Histogram:
        root_sums, keys, sums, feature_bits = zip(*histograms)
        # Each histogram's keys are already sorted, so a stable sort only has to merge the runs.
        combined = cls(
            sum(root_sums), np.concatenate(keys), np.concatenate(sums), feature_bits[0]
        )
        combined = combined.part(combined.keys.argsort(stable=True))
        starts = run_starts(combined.keys)
        return combined._replace(
            keys=combined.keys.take(starts), sums=np.add.reduceat(combined.sums, starts)
        )

    def __reduce__(self) -> tuple:
        """Compress losslessly to about half size when pickling, since histograms dominate a fit's shuffle volume."""
        steps = np.diff(self.keys, prepend=0)
        units = np.ascontiguousarray(self.sums).view(float) / PACKED_UNIT
        return _deserialize_histogram, (
            self.root_sums,
            _compress_int32(steps),
            _compress_int32(units),
            self.feature_bits,
        )

    @property
    def features(self) -> np.ndarray:
        return (self.keys >> BIN_BITS) % 2**self.feature_bits

    def part(self, indices: np.ndarray) -> Histogram:
        return Histogram(
            self.root_sums,
            self.keys[indices],
            self.sums.take(indices),
            self.feature_bits,
        )

    def node_sizes(self, n_nodes: int) -> np.ndarray:
        """Return each node's cell count. Repeating per-node values by these counts is cheaper than per-cell lookups."""
        return np.diff(
            self.keys.searchsorted(
                np.arange(n_nodes + 1) << self.feature_bits + BIN_BITS
            )
        )


def _compress_int32(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the values cast to int32, plus the indices and original values of those that the cast changes."""
    downcast = values.clip(-(2**31), 2**31 - 1).astype(np.int32)
    lossy_idx = np.flatnonzero(downcast != values)
    return downcast, lossy_idx.astype(np.uint32), values[lossy_idx]


def _decompress_int32(
    downcast: np.ndarray, lossy_idx: np.ndarray, originals: np.ndarray
) -> np.ndarray:
    values = downcast.astype(originals.dtype.type)
    values[lossy_idx] = originals
    return values


def _deserialize_histogram(
    root_sums: np.ndarray, steps: tuple, units: tuple, feature_bits: int
) -> Histogram:
    return Histogram(
        root_sums,
        _decompress_int32(*steps).cumsum(),
        (_decompress_int32(*units) * PACKED_UNIT).view(complex),
        feature_bits,
    )


def histogram(
    binned: BinnedRows,
    sample: Sample,
    nodes: np.ndarray,
    is_counted: np.ndarray,
    rule: SplitRule,
    feature_bits: int,
) -> Histogram:
    """Sum a sample's gradients and Hessians by leaf, allowed feature and bin. All rows must be in counted leaves."""
    node_sums = np.zeros(len(nodes), complex)
    shift = feature_bits + BIN_BITS
    sampler = _make_feature_sampler(nodes, rule)
    np.add.at(node_sums, sample.leaves, sample.pulls)
    partials = _aggregate_common_features(
        binned, sample, is_counted, sampler, shift
    ), *_aggregate_rare_features(binned, sample, nodes, sampler, shift)
    keys, sums = map(np.concatenate, zip(*partials))
    return Histogram(node_sums[is_new_root(nodes)], keys, sums, feature_bits).part(
        keys.argsort(stable=True)
    )


def _make_feature_sampler(nodes: np.ndarray, rule: SplitRule) -> FeatureSampler:
    if np.all(rule.feature_share >= 1):
        return lambda positions, features: slice(None)
    node_rule = rule.of(nodes)
    salts = hash_keys(
        hash_keys(nodes["tree"], node_rule.seed), nodes["node"] * node_rule.per_node
    )
    thresholds = hash_threshold(node_rule.feature_share)
    return lambda positions, features: np.flatnonzero(
        hash_keys(salts.take(positions), features) < thresholds.take(positions)
    )


def _aggregate_common_features(
    binned: BinnedRows,
    sample: Sample,
    is_counted: np.ndarray,
    sampler: FeatureSampler,
    shift: int,
) -> Cells:
    """Aggregate the common features. They have few bins, so a dense table is used unless there are too many leaves."""
    positions = is_counted.nonzero()[0]
    offsets = binned.offsets.astype(np.int64)
    n_cells = len(binned.codes)
    leaf_starts = ((is_counted.cumsum() - 1) * n_cells).take(sample.leaves)
    row_starts = offsets.take(sample.rows)
    row_sizes = offsets[1:].take(sample.rows) - row_starts
    features = binned.codes >> BIN_BITS

    def select_allowed(cell_idx: np.ndarray) -> np.ndarray | slice:
        leaf_idx = cell_idx // n_cells
        return sampler(
            positions.take(leaf_idx), features.take(cell_idx - leaf_idx * n_cells)
        )

    if len(positions) * n_cells <= min(
        DENSE_TABLE_RATIO * row_sizes.sum(), MAX_TABLE_CELLS
    ):
        table = np.zeros(len(positions) * n_cells, complex)
        # Sort rows by size so that those with an n-th value form a suffix, which avoids repeating row data per value.
        order = _stable_argsort(row_sizes)
        leaf_starts = leaf_starts.take(order)
        row_starts = row_starts.take(order)
        grad_hess = sample.pulls.take(order)
        for n, start in enumerate(np.bincount(row_sizes).cumsum()[:-1].tolist()):
            np.add.at(
                table,
                leaf_starts[start:] + binned.cells[n:].take(row_starts[start:]),
                grad_hess[start:],
            )
        cell_idx = table.astype(bool).nonzero()[0]
        cell_idx = cell_idx[select_allowed(cell_idx)]
        sums = table.take(cell_idx)
    else:
        partials = []
        for batch_start in range(0, max(1, len(row_sizes)), ROWS_PER_SLICE):
            batch = slice(batch_start, batch_start + ROWS_PER_SLICE)
            cell_idx = leaf_starts[batch].repeat(row_sizes[batch]) + binned.cells.take(
                spans(row_starts[batch], row_sizes[batch])
            )
            allowed = select_allowed(cell_idx)
            partials.append(
                (
                    cell_idx[allowed],
                    sample.pulls[batch].repeat(row_sizes[batch])[allowed],
                )
            )
        cell_idx, sums = sum_by_key(*map(np.concatenate, zip(*partials)))
    leaf_idx = cell_idx // n_cells
    return (
        positions.take(leaf_idx) << shift
        | binned.codes.take(cell_idx - leaf_idx * n_cells),
        sums,
    )


def _aggregate_rare_features(
    binned: BinnedRows,
    sample: Sample,
    nodes: np.ndarray,
    sampler: FeatureSampler,
    shift: int,
) -> Iterator[Cells]:
    """Aggregate the rare features, a few trees at a time.

    Their entries are already ordered by feature and bin, so only a stable sort by leaf is needed.
    """
    if not len(codes := binned.rare.codes):
        return
    trees = np.cumsum(nodes["node"] == 1) - 1
    rows = binned.rare.rows.astype(np.int64)
    sample_lookup = np.full((trees[-1] + 1, binned.n_rows), -1)
    sample_lookup.ravel()[(trees * binned.n_rows).take(sample.leaves) + sample.rows] = (
        np.arange(len(sample.rows))
    )
    batch_size = max(1, RARE_ENTRIES_PER_SLICE // len(codes))
    codes = np.tile(codes, min(batch_size, len(sample_lookup)))
    for batch_start in range(0, len(sample_lookup), batch_size):
        sample_idx = sample_lookup[batch_start : batch_start + batch_size].take(
            rows, axis=1
        )
        entries = np.flatnonzero(sample_idx >= 0)
        sample_idx = sample_idx.take(entries)
        entry_codes = codes.take(entries)
        leaves = sample.leaves.take(sample_idx)
        allowed = np.arange(len(leaves))[sampler(leaves, entry_codes >> BIN_BITS)]
        allowed = allowed.take(_stable_argsort(leaves.take(allowed)))
        keys = (leaves << shift | entry_codes).take(allowed)
        starts = run_starts(keys)
        yield keys.take(starts), np.add.reduceat(
            sample.pulls.take(sample_idx.take(allowed)), starts
        )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers, downcasting first so that NumPy can use radix sort when they are small."""
    return values.astype(np.min_scalar_type(values.max(initial=0))).argsort(stable=True)


def select_lighter_siblings(nodes: np.ndarray) -> np.ndarray:
    """Return a mask of the leaves to aggregate directly when their parents' histograms are available.

    These are the new roots, and the lower-weight sibling of each pair that has an open leaf.
    """
    is_counted = nodes["feature"] == OPEN
    weights = nodes["sums"].imag
    lefts = np.flatnonzero(nodes["node"] % 2 == 0)
    has_open = is_counted[lefts] | is_counted[lefts + 1]
    left_is_lighter = weights[lefts] <= weights[lefts + 1]
    is_counted[lefts], is_counted[lefts + 1] = (
        has_open & left_is_lighter,
        has_open & ~left_is_lighter,
    )
    return is_counted


class ParentHistograms(NamedTuple):
    """A pass's merged histogram and the node table that its positions refer to, retained for histogram subtraction."""

    summed: Histogram
    nodes: np.ndarray

    @classmethod
    def of(
        cls, summed: Histogram, nodes: np.ndarray, splits: np.ndarray, rule: SplitRule
    ) -> ParentHistograms:
        """Keep only the histograms of nodes that are being split and whose children are not at the maximum depth."""
        is_needed = np.zeros(len(nodes), bool)
        is_needed[splits["position"]] = True
        is_needed &= nodes["node"] >> rule.max_depth - 1 == 0
        return cls(
            summed.part(
                np.flatnonzero(is_needed.repeat(summed.node_sizes(len(nodes))))
            ),
            nodes,
        )

    def complete(self, counted: Histogram, nodes: np.ndarray) -> Histogram:
        """Return the histogram of all open leaves, given that of the leaves from ``select_lighter_siblings``.

        Each heavier sibling's histogram is derived by subtracting the lighter sibling's from the parent's.
        """
        shift = counted.feature_bits + BIN_BITS
        is_open = nodes["feature"] == OPEN
        lighter = np.flatnonzero(select_lighter_siblings(nodes) & (nodes["node"] > 1))
        if not len(lighter):
            return counted
        heavier = lighter + np.where(nodes["node"][lighter] % 2, -1, 1)
        parents = node_sort_keys(self.nodes).searchsorted(
            node_sort_keys(nodes, 1)[lighter]
        )
        # Key offsets from a lighter child to its parent, and from the parent to the heavier child. Root keys are
        # offset past all parents so that they never match.
        to_parent = np.full(len(nodes), len(self.nodes) << shift)
        to_heavier = np.zeros(len(self.nodes), np.int64)
        to_parent[lighter], to_heavier[parents] = (
            parents - lighter << shift,
            heavier - parents << shift,
        )
        is_heavier_open = np.zeros(len(self.nodes), bool)
        is_heavier_open[parents] = is_open[heavier]

        sizes = counted.node_sizes(len(nodes))
        parent_sizes = self.summed.node_sizes(len(self.nodes))
        parent_keys = counted.keys + to_parent.repeat(sizes)
        parent_cell_idx = self.summed.keys.searchsorted(parent_keys)
        is_in_parent = np.append(self.summed.keys, -1)[parent_cell_idx] == parent_keys
        heavier_sums = self.summed.sums.copy()
        np.subtract.at(
            heavier_sums,
            parent_cell_idx.compress(is_in_parent),
            counted.sums.compress(is_in_parent),
        )

        direct_idx = np.flatnonzero(
            is_in_parent & is_open.repeat(sizes) | is_new_root(nodes).repeat(sizes)
        )
        derived_idx = np.flatnonzero(
            is_heavier_open.repeat(parent_sizes) & heavier_sums.astype(bool)
        )
        keys = [
            counted.keys[direct_idx],
            (self.summed.keys + to_heavier.repeat(parent_sizes))[derived_idx],
        ]
        sums = [counted.sums.take(direct_idx), heavier_sums.take(derived_idx)]

        # A parent has no cell where zero-weight gradients cancel out. Its children then have opposite sums.
        cancelled = counted.part(
            np.flatnonzero(~is_in_parent & (counted.sums.imag == 0))
        )
        cancelled = cancelled.part(
            np.flatnonzero(nodes["node"][cancelled.keys >> shift] > 1)
        )
        pair_idx = lighter.searchsorted(cancelled.keys >> shift)
        for children, sign in ((lighter[pair_idx], 1), (heavier[pair_idx], -1)):
            keys.append(
                (children << shift | cancelled.keys % 2**shift)[is_open[children]]
            )
            sums.append(sign * cancelled.sums[is_open[children]])
        keys = np.concatenate(keys)
        sums = np.concatenate(sums)
        return counted._replace(keys=keys, sums=sums).part(keys.argsort(stable=True))


def iter_level_histograms(hist: Histogram, nodes: np.ndarray) -> Iterator[Histogram]:
    """Roll up the histogram of all leaves of one tree, yielding each level's histogram from the deepest to the root."""
    shift = hist.feature_bits + BIN_BITS
    node_ids = nodes["node"]
    to_parent = node_ids.searchsorted(node_ids >> 1) - np.arange(len(nodes)) << shift
    for depth in range(int(node_ids[-1]).bit_length() - 1, 0, -1):
        level_start = hist.keys.searchsorted(node_ids.searchsorted(2**depth) << shift)
        upper_levels, level = map(
            hist.part, np.split(np.arange(len(hist.keys)), [level_start])
        )
        yield level
        parent_keys = level.keys + to_parent.repeat(level.node_sizes(len(nodes)))
        hist = Histogram.merge([upper_levels, level._replace(keys=parent_keys)])
    yield hist


def filter_splittable(summed: Histogram, rule: SplitRule) -> Histogram:
    """Drop empty cells, and features below ``min_child_weight``, which cannot split the node or its descendants."""
    starts = run_starts(summed.keys >> BIN_BITS)
    min_weights = rule.min_child_weight[
        summed.keys[starts] >> summed.feature_bits + BIN_BITS
    ]
    has_min_weight = (np.add.reduceat(summed.sums.imag, starts) >= min_weights).repeat(
        _run_lengths(starts, len(summed.keys))
    )
    return summed.part(np.flatnonzero(has_min_weight & summed.sums.astype(bool)))


def find_best_splits(
    summed: Histogram, nodes: np.ndarray, rule: SplitRule, bins: Bins
) -> np.ndarray:
    """Return the best valid split of each node in a merged histogram. Thresholds lie midway between non-empty bins."""
    root_sums, keys, sums, feature_bits = summed
    node_sums = nodes["sums"].copy()
    starts = run_starts(keys >> BIN_BITS)
    node_sums[is_new_root(nodes)] = root_sums
    columns = keys[starts] >> BIN_BITS
    totals = node_sums[columns >> feature_bits]
    sizes = summed.node_sizes(len(nodes))
    zero_sums = totals - np.add.reduceat(sums, starts)
    left_sums = _left_sums(summed, starts, totals, zero_sums)
    right_sums = node_sums.repeat(sizes) - left_sums
    gains = (
        rule.scores(left_sums, sizes)
        + rule.scores(right_sums, sizes)
        - rule.scores(node_sums).repeat(sizes)
    )
    gains *= np.minimum(
        left_sums.imag, right_sums.imag
    ) >= rule.min_child_weight.repeat(sizes)
    positions = keys >> feature_bits + BIN_BITS
    best = _argmax_per_group(positions, gains)
    best = best[gains[best] > np.maximum(rule.gamma, MIN_GAIN)[positions[best]]]

    # The non-empty bin across the threshold is the next stored bin towards zero, unless implicit zeros lie in between.
    column_idx = starts.searchsorted(best, side="right") - 1
    is_negative = keys[best] % 2**BIN_BITS < ZERO_BIN
    neighbor_keys = keys.take(best + np.where(is_negative, 1, -1), mode="clip")
    zero_keys = columns[column_idx] << BIN_BITS | ZERO_BIN
    is_nearer_than_zero = np.sign(neighbor_keys - keys[best]) == np.sign(
        zero_keys - neighbor_keys
    )
    neighbor_keys = np.where(
        is_nearer_than_zero | (zero_sums[column_idx] == 0), neighbor_keys, zero_keys
    )

    splits = np.zeros(len(best), SPLIT_DTYPE)
    splits["position"], splits["feature"] = np.divmod(
        columns[column_idx], 2**feature_bits
    )
    midpoint_keys = (
        np.minimum(keys[best], neighbor_keys)
        + (np.abs(keys[best] - neighbor_keys) - 1) // 2
    )
    splits["threshold"] = bins.upper_edges(
        midpoint_keys % 2 ** (feature_bits + BIN_BITS)
    )
    splits["gain"], splits["left"] = gains[best], left_sums[best]
    return splits


def _left_sums(
    summed: Histogram, starts: np.ndarray, totals: np.ndarray, zero_sums: np.ndarray
) -> np.ndarray:
    """Return the left child's sums for a split on each cell's edge nearest zero, so zeros need no cell of their own."""
    increments = np.roll(summed.sums, 1)
    increments[:1] = 0
    # Subtracting each column's total from the next column's first increment resets the cumulative sum there.
    increments[starts] += zero_sums
    increments[starts[1:]] -= totals[:-1]
    left_sums = increments.cumsum(out=increments)
    negative_idx = np.flatnonzero(summed.keys & 2**BIN_BITS - 1 < ZERO_BIN)
    left_sums[negative_idx] += (
        summed.sums[negative_idx]
        - zero_sums[starts.searchsorted(negative_idx, side="right") - 1]
    )
    return left_sums


def merge_best_splits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return each node's best split across two feature shards, breaking ties by the lower feature index."""
    splits = np.concatenate([first, second])
    splits = splits[np.lexsort((splits["feature"], splits["position"]))]
    return splits[_argmax_per_group(splits["position"], splits["gain"])]


def _run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    return np.concatenate([starts[1:], [total_length]])[: len(starts)] - starts


def _argmax_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    starts = run_starts(groups)
    max_idx = np.flatnonzero(
        values
        == np.maximum.reduceat(values, starts).repeat(_run_lengths(starts, len(groups)))
    )
    return max_idx[run_starts(groups[max_idx])]
