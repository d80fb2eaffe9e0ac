"""A batch of sparse feature rows as NumPy arrays, for the arithmetic that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_DENSE_CELLS = 2**25
# A feature is read from a dense table if so large a share of the rows has it.
DENSE_SHARE = 1 / 64

# Takes places in a list of features, and as many rows, and gives each pair's value.
FeatureReader = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Takes a feature and a threshold, and says of every row whether its value is above that.
FeatureComparator = Callable[[int, float], np.ndarray]


class SparseRows(NamedTuple):
    """Row i has the entries from ``offsets[i]`` up to ``offsets[i + 1]``. Zeros are not stored."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, maps) -> SparseRows:
        """Convert an Arrow array of maps from feature index to value."""
        offsets = maps.offsets.to_numpy() if len(maps) else np.zeros(1, int)
        stored = slice(offsets[0], offsets[-1])
        features = maps.keys.to_numpy()[stored]
        values = maps.items.to_numpy()[stored]
        nonzero = np.flatnonzero(values)
        return cls(
            np.searchsorted(nonzero, offsets - offsets[0]),
            features[nonzero],
            values[nonzero],
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def entry_rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(self.n_rows), np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> SparseRows:
        entries, sizes = get_entry_positions(self.offsets, rows)
        return SparseRows(
            np.append(0, np.cumsum(sizes)), self.features[entries], self.values[entries]
        )

    def by_feature(self) -> SparseColumns:
        order = self.features.argsort(stable=True)
        return SparseColumns(
            self.n_rows,
            self.features[order],
            self.entry_rows()[order],
            self.values[order],
        )


class SparseColumns(NamedTuple):
    """The same entries sorted by feature, so that a few features can be read without going over the others."""

    n_rows: int
    features: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    def of_rows(self, is_kept: np.ndarray) -> SparseColumns:
        """Only the marked rows, numbered anew."""
        entries = np.flatnonzero(is_kept[self.rows])
        numbers = is_kept.cumsum() - 1
        return SparseColumns(
            is_kept.sum(),
            self.features[entries],
            numbers[self.rows[entries]],
            self.values[entries],
        )

    def dense(self, features: np.ndarray) -> np.ndarray:
        """A matrix with all the rows' values for each of the given features."""
        cells, values = self._cells(features)
        matrix = np.zeros((len(features), self.n_rows))
        matrix.ravel()[cells] = values
        return matrix

    def common(self, features: np.ndarray) -> np.ndarray:
        """Those of the features that are worth a dense table, ascending, and no more than fit in one."""
        step = max(1, int(DENSE_SHARE * self.n_rows))
        probed = np.unique(self.features[::step])
        sizes = self.features.searchsorted(
            probed, side="right"
        ) - self.features.searchsorted(probed)
        return probed[(sizes >= step) & np.isin(probed, features)][
            : MAX_DENSE_CELLS // max(1, self.n_rows)
        ]

    def is_above(self, feature: int, threshold: float) -> np.ndarray:
        """Whether each row's value of one feature is above the threshold."""
        own = slice(*self.features.searchsorted([feature, feature + 1]))
        is_above = np.full(self.n_rows, threshold < 0)
        is_above[self.rows[own]] = self.values[own] > threshold
        return is_above

    def comparer(self, features: np.ndarray) -> FeatureComparator:
        """The same for many thresholds of the given features. The common ones are laid out once."""
        common = self.common(features)
        lines = dict(zip(common.tolist(), self.dense(common)))
        return lambda feature, limit: (
            lines[feature] > limit
            if feature in lines
            else self.is_above(feature, limit)
        )

    def reader(self, features: np.ndarray) -> FeatureReader:
        """A reader of the given features, which may repeat. Negative ones read as zero."""
        common = self.common(features)
        return self.reader_beside(
            features, common, self.dense(np.append(common, -1)).take
        )

    def reader_beside(
        self, features: np.ndarray, common: np.ndarray, table: Callable
    ) -> FeatureReader:
        """The same, given a ``table`` that reads the matrix of the ``common`` features and a last line of zeros.

        Other features are searched for, but only in the few rows whose 64 mark bits say that they may have them.
        """
        slots = common.searchsorted(features)
        is_common = np.append(common, -1)[slots] == features
        starts = np.where(is_common, slots, len(common)) * self.n_rows
        rare = np.flatnonzero(~is_common & (features >= 0))
        searched, slots[rare] = np.unique(features[rare], return_inverse=True)
        cells, values = self._cells(searched)
        if not len(cells):
            return lambda places, rows: table(starts.take(places) + rows)
        marks = np.zeros(len(features), np.int64)
        row_marks = np.zeros(self.n_rows, np.int64)
        marks[rare] = 1 << slots[rare] % 64
        np.bitwise_or.at(row_marks, cells % self.n_rows, 1 << cells // self.n_rows % 64)

        def read(places: np.ndarray, rows: np.ndarray) -> np.ndarray:
            own = table(starts.take(places) + rows)
            marked = np.flatnonzero(marks.take(places) & row_marks.take(rows) != 0)
            wanted = slots[places[marked]] * self.n_rows + rows[marked]
            found = cells[:-1].searchsorted(wanted)
            own[marked] = np.where(cells[found] == wanted, values[found], 0)
            return own

        return read

    def _cells(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        firsts = self.features.searchsorted(features)
        sizes = self.features.searchsorted(features, side="right") - firsts
        entries = spans(firsts, sizes)
        return (np.arange(len(features)) * self.n_rows).repeat(sizes) + self.rows[
            entries
        ], self.values[entries]


def get_entry_positions(
    offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the given rows' entries, row after row, and how many each row has."""
    firsts = offsets[rows]
    sizes = offsets[rows + 1] - firsts
    return spans(firsts, sizes), sizes


def spans(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, joined."""
    positions = (firsts + sizes - sizes.cumsum()).repeat(sizes)
    positions += np.arange(len(positions))
    return positions


def run_starts(keys: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal keys begins."""
    changes = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=changes[1:])
    return np.flatnonzero(changes)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct non-negative keys, ascending, and the sum of each one's values."""
    place_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + place_bits < 64:
        # Sorting keys with their places appended is several times faster than an argsort.
        packed = keys << place_bits | np.arange(len(keys))
        packed.sort()
        order = packed & (2**place_bits - 1)
    else:
        order = keys.argsort()
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(values[order], starts)
