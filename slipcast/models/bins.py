"""Feature binning for candidate tree splits, fitted on each model's training rows.

Each feature's values are counted on a fine logarithmic grid (Masson et al., "DDSketch", 2019). These sketches merge
exactly, so the resulting quantiles do not depend on partitioning. Rare features (there is one per epic) would get only
a few quantiles. Instead of storing fitted edges for each, they share fixed default edges that represent small counts
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from slipcast.functions.sparse import (
    FeatureComparator,
    FeatureReader,
    SparseColumns,
    get_entry_positions,
    run_starts,
    sum_by_key,
)

# Default upper bin edges. Fractions get one edge per doubling up to 1/32 and uniform steps after that, with a separate
# bin for 1. Counts (below 64) get three edges per doubling, and larger values get 32.
_SHARE_EDGES = np.concatenate(
    [2.0 ** np.arange(-14, -5), np.arange(1, 32) / 32, [1 - 2.0**-14]]
)
_LARGER_EDGES = 2 ** np.concatenate(
    [np.arange(6 * 3) / 3, np.arange(6 * 32, 64 * 32) / 32]
)
_POSITIVE_EDGES = np.concatenate([_SHARE_EDGES, _LARGER_EDGES])
_ZERO_EDGES = (-np.finfo(float).smallest_subnormal, 0.0)
DEFAULT_BIN_EDGES = np.concatenate(
    [-_POSITIVE_EDGES[::-1], _ZERO_EDGES, _POSITIVE_EDGES, [np.inf]]
)
# Zero has a dedicated bin, with the same index for every feature.
ZERO_BIN = int(np.searchsorted(DEFAULT_BIN_EDGES, 0.0))
BIN_BITS = 12

N_BINS, MAX_BINS = 512, 1800
MIN_BIN_ROWS = 4
# Minimum fraction of rows in which a feature must be non-zero to get quantile bins. This bounds the size of the fitted
# edge table by the mean number of non-zero values per row.
COMMON_FEATURE_SHARE = 1 / 64
# A grid cell keeps a value's sign, exponent and top 12 mantissa bits, giving a relative width of about 0.02%.
GRID_BITS = 24


def grid_cells(values: np.ndarray) -> np.ndarray:
    """Map each value to its grid cell index, preserving order."""
    bits = values.view(np.int64)
    return ((bits ^ (bits >> 63 & 2**63 - 1)) >> 64 - GRID_BITS) + 2 ** (GRID_BITS - 1)


def _cell_starts(cells: np.ndarray) -> np.ndarray:
    bits = cells - 2 ** (GRID_BITS - 1) << 64 - GRID_BITS
    return (bits ^ (bits >> 63 & 2**63 - 1)).view(np.float64)


class HistogramSketch(NamedTuple):
    """Counts of non-zero values by key. ``keys`` are sorted, and each packs a feature index and a grid cell."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, columns: SparseColumns) -> HistogramSketch:
        return cls(
            *np.unique(
                columns.features << GRID_BITS | grid_cells(columns.values),
                return_counts=True,
            )
        )

    @classmethod
    def merge(cls, sketches: Sequence[HistogramSketch]) -> HistogramSketch:
        return cls(*sum_by_key(*map(np.concatenate, zip(*sketches))))

    @property
    def features(self) -> np.ndarray:
        return self.keys >> GRID_BITS

    def part(self, places: np.ndarray) -> HistogramSketch:
        return HistogramSketch(self.keys[places], self.counts[places])

    def edges(self, n_rows: int, n_bins: int) -> dict[int, np.ndarray]:
        """Fit upper bin edges for each common feature: one bin per value if possible, else equal-frequency bins."""
        starts = run_starts(self.features)
        fitted_edges = {}
        totals = np.add.reduceat(self.counts, starts)
        ends = np.append(starts[1:], len(self.keys))
        for i in np.flatnonzero(totals >= COMMON_FEATURE_SHARE * n_rows):
            keys, counts = self.part(slice(starts[i], ends[i]))
            n_feature_bins = math.ceil(totals[i] / max(n_rows / n_bins, MIN_BIN_ROWS))
            cut_idx = np.arange(len(keys) - 1)
            if len(keys) > n_feature_bins:
                quantile_idx = counts.cumsum().searchsorted(
                    np.arange(1, n_feature_bins) * totals[i] / n_feature_bins
                )
                cut_idx = np.intersect1d(quantile_idx, cut_idx)
            cells = keys % 2**GRID_BITS
            midpoints = (
                _cell_starts(cells[cut_idx] + 1) / 2
                + _cell_starts(cells[cut_idx + 1]) / 2
            )
            fitted_edges[int(keys[0] >> GRID_BITS)] = np.union1d(
                np.nextafter(midpoints, -np.inf), [*_ZERO_EDGES, np.inf]
            )
        return fitted_edges


class RareFeatureBins(NamedTuple):
    """Sparse entries sorted by feature and bin. Entries for ``features[i]`` span ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    bins: np.ndarray
    edge_places: np.ndarray

    @property
    def codes(self) -> np.ndarray:
        """The packed (feature, bin) code of each entry."""
        return (self.features << BIN_BITS).repeat(np.diff(self.offsets)) | self.bins

    def of(self, features: np.ndarray) -> RareFeatureBins:
        """Select the entries for the given features, ignoring duplicate and missing features."""
        positions = self.features.searchsorted(features)
        positions = np.unique(
            positions[positions < self.features.searchsorted(features, side="right")]
        )
        entries, sizes = get_entry_positions(self.offsets, positions)
        selected_fields = (
            field[entries] for field in (self.rows, self.bins, self.edge_places)
        )
        return RareFeatureBins(
            self.features[positions], np.append(0, sizes.cumsum()), *selected_fields
        )


class BinnedRows(NamedTuple):
    """Binned feature rows. ``cells`` holds indices into the distinct ``codes``, which each pack a feature and a bin.

    Only ``common`` features have cells. They are stored row-major for building histograms, and also as a dense
    ``table`` of indices into ``upper_edges`` for tree traversal. ``rare`` features are stored column-major.
    """

    offsets: np.ndarray
    cells: np.ndarray
    codes: np.ndarray
    common: np.ndarray
    table: np.ndarray
    upper_edges: np.ndarray
    rare: RareFeatureBins

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def reader(self, features: np.ndarray) -> FeatureReader:
        """Like ``SparseColumns.reader``, but round values up to their bin edge. Split decisions are unaffected."""
        rare_columns = self._rare_columns(features)
        return rare_columns.reader_beside(
            features,
            self.common,
            lambda idx: self.upper_edges.take(self.table.take(idx)),
        )

    def comparer(self, features: np.ndarray) -> FeatureComparator:
        """Like ``SparseColumns.comparer``, but convert thresholds to edge indices to avoid value lookups."""
        dense_columns = dict(zip(self.common.tolist(), self.table))
        rare_columns = self._rare_columns(features)

        def is_above(feature: int, threshold: float) -> np.ndarray:
            if feature not in dense_columns:
                return rare_columns.is_above(feature, threshold)
            return dense_columns[feature] >= int(
                self.upper_edges.searchsorted(threshold, side="right")
            )

        return is_above

    def _rare_columns(self, features: np.ndarray) -> SparseColumns:
        rare = self.rare.of(features)
        entry_features = rare.features.repeat(np.diff(rare.offsets))
        # Readers search the row indices within each feature, so they must be sorted.
        order = np.lexsort((rare.rows, entry_features))
        return SparseColumns(
            self.n_rows,
            entry_features,
            rare.rows[order],
            self.upper_edges[rare.edge_places[order]],
        )


class Bins(NamedTuple):
    """The ``fitted`` upper bin edges for common features. All other features use ``DEFAULT_BIN_EDGES``."""

    fitted: dict[int, np.ndarray]

    def upper_edges(self, codes: np.ndarray) -> np.ndarray:
        features, bins = np.divmod(codes, 2**BIN_BITS)
        upper = DEFAULT_BIN_EDGES[bins]
        for feature in self.fitted.keys() & set(features.tolist()):
            edges = self.fitted[feature]
            feature_mask = features == feature
            upper[feature_mask] = edges[
                bins[feature_mask] - ZERO_BIN + edges.searchsorted(0.0)
            ]
        return upper

    def apply(self, columns: SparseColumns) -> BinnedRows:
        bins = DEFAULT_BIN_EDGES.searchsorted(columns.values)
        for feature, edges in self.fitted.items():
            feature_slice = slice(
                *columns.features.searchsorted([feature, feature + 1])
            )
            bins[feature_slice] = (
                ZERO_BIN
                + edges.searchsorted(columns.values[feature_slice])
                - edges.searchsorted(0.0)
            )
        codes, cells = np.unique(
            columns.features << BIN_BITS | bins, return_inverse=True
        )
        common_features = columns.common(codes >> BIN_BITS)
        edges = np.append(self.upper_edges(codes), 0)
        upper_edges, edge_idx = np.unique(edges, return_inverse=True)
        is_common = np.isin(codes >> BIN_BITS, common_features)
        edge_idx = _downcast_indices(edge_idx)

        common_idx = np.flatnonzero(is_common[cells])
        rare_idx = np.flatnonzero(~is_common[cells])
        rows = columns.rows[common_idx]
        table = np.full((len(common_features) + 1, columns.n_rows), edge_idx[-1])
        table[common_features.searchsorted(columns.features[common_idx]), rows] = (
            edge_idx[cells[common_idx]]
        )
        common_idx = common_idx[_downcast_indices(rows).argsort(stable=True)]
        rare_idx = rare_idx[cells[rare_idx].argsort(stable=True)]
        starts = run_starts(columns.features[rare_idx])
        rare_entries = map(
            _downcast_indices,
            (columns.rows[rare_idx], bins[rare_idx], edge_idx[cells[rare_idx]]),
        )
        return BinnedRows(
            _downcast_indices(
                np.append(0, np.bincount(rows, minlength=columns.n_rows).cumsum())
            ),
            _downcast_indices((is_common.cumsum() - 1)[cells[common_idx]]),
            codes[is_common],
            common_features,
            table,
            upper_edges,
            RareFeatureBins(
                columns.features[rare_idx[starts]],
                np.append(starts, len(rare_idx)),
                *rare_entries,
            ),
        )


def _downcast_indices(places: np.ndarray) -> np.ndarray:
    """Cast indices to the smallest dtype that fits. Every pass rereads the cached blocks, so their size matters."""
    return places.astype(np.min_scalar_type(places.max(initial=0)))
