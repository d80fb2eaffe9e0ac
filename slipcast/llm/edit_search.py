"""Approximate substring search under word-level edit distance, using CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step emits the current
symbol, and a random bit derived from the step and that symbol decides whether to advance. Walks over similar sequences
diverge at an edit and quickly resynchronize, so a small edit distance maps to a small Hamming distance. A few sampled
coordinates form an LSH key, and the process is repeated with independent random bits until the false negative rate is
low enough (Zhang and Zhang, "EmbedJoin", 2017). Symbols are 32-bit word hashes, with 0 reserved for padding.

Walks rarely resynchronize after a long gap, so each item is indexed as short windows that cover its full length.
However the edits are distributed, at least one window contains only a few of them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from slipcast.functions.draws import SEED
from slipcast.functions.sparse import get_entry_positions, run_starts
from slipcast.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    count_pairs,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
)

# Items whose lengths are within roughly this ratio share a table, which keeps the number of tables small.
LENGTH_RATIO = 1.25
SAMPLED_COORDINATES = 3
# A walk averages two steps per word. Sample only the earlier steps, where it has rarely reached the padding.
STEPS_PER_WORD = 1.5
MAX_REPETITIONS = 2048
CALIBRATION_PAIRS = 500
# (words removed, words added) for a deletion, an insertion and a substitution.
EDIT_KINDS = ((1, 0), (0, 1), (1, 1))
QGRAM_SIZES = (3, 2)
WALK_BATCH_SIZE = 1 << 15
LOOKUP_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class RandomWalks:
    """CGK walk parameters per step and repetition: hash multipliers for the random bits, and a coordinate sample mask."""

    coins: np.ndarray
    is_sampled: np.ndarray

    @classmethod
    def draw(cls, n_words: int, n_repetitions: int) -> RandomWalks:
        rng = np.random.default_rng([SEED, n_words])
        shape = max(round(STEPS_PER_WORD * n_words), SAMPLED_COORDINATES), n_repetitions
        is_sampled = np.zeros(shape, bool)
        # Adjacent coordinates often hold the same word, so draw each sample from a separate segment of the walk.
        for segment in np.array_split(np.arange(shape[0]), SAMPLED_COORDINATES):
            is_sampled[rng.choice(segment, n_repetitions), np.arange(n_repetitions)] = (
                True
            )
        return cls(rng.integers(2**32, size=shape, dtype=np.uint32) | 1, is_sampled)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one LSH key per window and repetition by hashing the sampled coordinates of the window's embedding."""
        n_repetitions = self.coins.shape[1]
        padded = np.pad(windows, ((0, 0), (0, 1)))
        positions = np.repeat(
            np.arange(len(padded)) * padded.shape[1], n_repetitions
        ).reshape(-1, n_repetitions)
        keys = np.tile(np.arange(n_repetitions, dtype=np.uint64), (len(padded), 1))
        for multipliers, is_sampled in zip(self.coins, self.is_sampled):
            symbols = padded.take(positions)
            keys[:, is_sampled] = (
                keys[:, is_sampled] * HASH_MULTIPLIER + symbols[:, is_sampled]
            )
            positions += symbols * multipliers >> 31
        return keys


@cache
def calibrated_walks(n_words: int, n_edits: int, recall: float) -> RandomWalks:
    """Return the fewest repetitions that reach ``recall`` on random windows for every pattern of ``n_edits`` edits."""
    rng = np.random.default_rng(SEED)
    sequences = rng.integers(
        1, 2**32, (CALIBRATION_PAIRS, n_words + n_edits), np.uint32
    )
    edited = [
        list(_generate_edited_windows(sequence, n_words, n_edits, rng))
        for sequence in sequences.tolist()
    ]
    by_pattern = np.array(edited, np.uint32).swapaxes(0, 1)
    n_repetitions = 64
    while n_repetitions <= MAX_REPETITIONS:
        walks = RandomWalks.draw(n_words, n_repetitions)
        keys = walks.keys(sequences[:, :n_words])
        recalls = [
            np.logical_or.accumulate(keys == walks.keys(windows), axis=1).mean(axis=0)
            for windows in by_pattern
        ]
        if (
            n_required := np.searchsorted(np.min(recalls, axis=0), recall) + 1
        ) <= n_repetitions:
            return RandomWalks(
                walks.coins[:, :n_required], walks.is_sampled[:, :n_required]
            )
        n_repetitions *= 2
    raise ValueError(
        f"{MAX_REPETITIONS} repetitions do not reach a recall of {recall}; allow fewer edits."
    )


def _generate_edited_windows(
    sequence: list[int], n_words: int, n_edits: int, rng: np.random.Generator
) -> Iterator[list]:
    """Yield the first ``n_words`` symbols after scattered edits, then after a contiguous run of each edit kind."""
    new_symbols, positions = rng.integers(
        [[1], [0]], [[2**32], [n_words]], (2, n_edits + 1)
    ).tolist()
    scattered, start = list(sequence), positions.pop()
    for position, kind, symbol in zip(
        positions, rng.integers(len(EDIT_KINDS), size=n_edits), new_symbols
    ):
        n_removed, n_added = EDIT_KINDS[kind]
        scattered[position : position + n_removed] = [symbol] * n_added
    yield scattered[:n_words]
    for n_removed, n_added in EDIT_KINDS:
        yield (
            sequence[:start]
            + new_symbols[: n_added * n_edits]
            + sequence[start + n_removed * n_edits :]
        )[:n_words]


def _window_offsets(item_length: int, n_words: int) -> list[int]:
    """Return the start offsets of windows that tile an item forward from its start and backward from its end."""
    last_offset = item_length - n_words
    return sorted(
        {*range(0, last_offset + 1, n_words), *range(last_offset, -1, -n_words)}
    )


class WindowIndex:
    """LSH tables for items of similar length, each indexed as windows of ``n_words`` words."""

    def __init__(
        self, items: dict[int, np.ndarray], max_edits: np.ndarray, recall: float
    ):
        lengths = np.array([len(item) for item in items.values()])
        edits = max_edits[list(items)]
        # By the pigeonhole principle, one of the non-overlapping windows has at most the average number of edits.
        # Choose the largest window size that reduces this bound to one edit, or as close to one as possible.
        sizes = range(min(SAMPLED_COORDINATES, lengths.min()), lengths.min() + 1)
        edits_per_window = {
            size: int((edits // (lengths // size)).max()) for size in sizes
        }
        n_words = min(
            edits_per_window, key=lambda size: (max(1, edits_per_window[size]), -size)
        )
        self.n_words = n_words
        self.longest_match = int((lengths + edits).max())
        self.walks = calibrated_walks(n_words, edits_per_window[n_words], recall)
        windows = [
            (item_idx, offset)
            for item_idx, item in items.items()
            for offset in _window_offsets(len(item), n_words)
        ]
        self.owners, self.offsets = np.array(windows, np.int32).T
        keys = self.walks.keys(
            np.array(
                [
                    items[item_idx][offset : offset + n_words]
                    for item_idx, offset in windows
                ]
            )
        )
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.windows = (order // keys.shape[1]).astype(np.int32)
        # Each edit changes at most q of an item's q-grams, so a match must share at least this many with the item.
        self.min_grams = [int((lengths - q + 1 - q * edits).min()) for q in QGRAM_SIZES]
        self.has_gram = np.zeros(1 << int(64 * lengths.sum()).bit_length(), bool)
        for item in items.values():
            for q, qgrams in zip(QGRAM_SIZES, _qgram_hashes(item)):
                self.has_gram[qgrams[: 1 - q] & len(self.has_gram) - 1] = True

    def candidates(
        self, symbols: np.ndarray, qgrams: list[np.ndarray], text_ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield arrays of (item index, start in the texts, offset in the item) for windows that share an LSH key."""
        starts = self._possible_starts(qgrams)
        batch_size = max(1, WALK_BATCH_SIZE // self.walks.coins.shape[1])
        for batch_offset in range(0, len(starts), batch_size):
            batch = starts[batch_offset : batch_offset + batch_size]
            positions = batch[:, None] + np.arange(self.n_words)
            keys = self.walks.keys(
                symbols.take(positions, mode="clip")
                * (positions < text_ends[batch, None])
            )
            left = self.keys.searchsorted(keys)
            hits = np.nonzero(self.keys.take(left, mode="clip") == keys)
            sizes = self.keys.searchsorted(keys[hits], side="right") - left[hits]
            windows, hit_starts, _ = count_pairs(
                self.windows[concat_ranges(left[hits], sizes)],
                np.repeat(batch[hits[0]], sizes),
            )
            yield self.owners[windows], hit_starts, self.offsets[windows]

    def _possible_starts(self, qgrams: list[np.ndarray]) -> np.ndarray:
        """Return window starts that pass the q-gram count filter, pruning those with too few indexed q-grams nearby."""
        is_candidate = np.ones(len(qgrams[0]), bool)
        for hashes, min_count in zip(qgrams, self.min_grams):
            is_indexed = np.pad(
                self.has_gram.take(hashes & len(self.has_gram) - 1),
                (1, self.longest_match - 1),
            )
            prefix_sums = np.cumsum(is_indexed, dtype=np.int32)
            is_candidate &= (
                prefix_sums[self.longest_match :] - prefix_sums[: -self.longest_match]
                >= min_count
            )
        # A window can start anywhere within a match.
        prefix_sums = np.cumsum(
            np.pad(is_candidate, (self.longest_match, 0)), dtype=np.int32
        )
        return np.flatnonzero(
            prefix_sums[self.longest_match :] > prefix_sums[: -self.longest_match]
        )


class EditDistanceIndex:
    """Approximate search index over non-empty items, allowing up to ``edit_rate`` edits per symbol."""

    def __init__(self, items: Sequence[np.ndarray], edit_rate: float, recall: float):
        self.lengths = np.array([len(item) for item in items], np.int64)
        self.symbols, self.offsets = np.concatenate(
            [np.empty(0, np.uint32), *items]
        ), lengths_to_offsets(self.lengths)
        self.max_edits = (self.lengths * edit_rate + 1e-9).astype(np.int64)
        length_buckets = defaultdict(dict)
        for item_idx, item in enumerate(items):
            length_buckets[int(math.log(len(item), LENGTH_RATIO))][item_idx] = item
        self.tables = [
            WindowIndex(bucket, self.max_edits, recall)
            for bucket in length_buckets.values()
        ]

    def search(self, words: TokenizedTexts) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each matching (row, item) pair to its minimum edit distance and the end offset of the first such match."""
        symbols = words_to_symbols(words)
        best_matches = {}
        occurrences = np.sort(symbols.astype(np.int64) << 31 | np.arange(len(symbols)))
        for spans in self._stretches(words, symbols):
            for item, start, end in spans[
                self._has_enough_words(*spans.T, occurrences)
            ].tolist():
                row = int(words.rows[start])
                pattern = self.symbols[self.offsets[item] : self.offsets[item + 1]]
                distance, match_end = closest_substring(
                    pattern.tolist(), symbols[start:end].tolist()
                )
                match = distance, start + match_end - int(words.offsets[row])
                if distance <= self.max_edits[item]:
                    best_matches[row, item] = min(
                        match, best_matches.get((row, item), match)
                    )
        return best_matches

    def _stretches(
        self, words: TokenizedTexts, symbols: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate (item, start, end) spans, merging window hits that imply nearby item starts."""
        qgrams = _qgram_hashes(symbols)
        text_ends = words.offsets[1:][words.rows]
        for table in self.tables:
            for items, positions, offsets in table.candidates(
                symbols, qgrams, text_ends
            ):
                items, starts, _ = count_pairs(
                    items,
                    np.maximum(
                        positions - offsets, words.offsets[words.rows[positions]]
                    ),
                )
                rows = words.rows[starts]
                max_length = table.longest_match
                is_first = np.ones(len(items), bool)
                is_first[1:] = (
                    (np.diff(items) != 0)
                    | (np.diff(rows) != 0)
                    | (np.diff(starts) > max_length)
                )
                items = items[is_first]
                rows = rows[is_first]
                last_starts = starts[np.roll(is_first, -1)]
                margin = table.n_words + self.max_edits[items]
                starts = np.maximum(starts[is_first] - margin, words.offsets[rows])
                spans = np.column_stack(
                    [
                        items,
                        starts,
                        np.minimum(
                            last_starts + max_length + margin, words.offsets[rows + 1]
                        ),
                    ]
                )
                yield from np.split(
                    spans, run_starts(self.lengths[items].cumsum() // LOOKUP_BATCH_SIZE)
                )[1:]

    def _has_enough_words(
        self,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        occurrences: np.ndarray,
    ) -> np.ndarray:
        """Check that each span is missing no more of its item's words than the allowed number of edits.

        Every missing word costs at least one edit, so this rejects spans that only share a common preamble.
        """
        entries, lengths = get_entry_positions(self.offsets, items)
        symbol_keys = self.symbols[entries].astype(np.int64) << 31
        left, right = (
            occurrences.searchsorted(symbol_keys | positions.repeat(lengths))
            for positions in (starts, ends)
        )
        return (
            np.add.reduceat(
                left == right, lengths_to_offsets(lengths)[:-1], dtype=np.int64
            )
            <= self.max_edits[items]
        )


def words_to_symbols(words: TokenizedTexts) -> np.ndarray:
    return np.maximum(words.vocabulary_hashes >> 32, 1).astype(np.uint32)[words.ids]


def closest_substring(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and where the first such one ends.

    Uses Myers' bit-vector algorithm (1999). ``vp`` and ``vn`` mark the positive and negative vertical deltas in a column
    of the dynamic programming matrix, ``hp`` and ``hn`` the horizontal deltas, and ``d0`` the zero diagonal deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        xv = symbol_masks.get(symbol, 0) | vn
        d0 = ((xv & vp) + vp ^ vp) | xv
        hp, hn = (vn | ~(d0 | vp)) & full_mask, vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _qgram_hashes(symbols: np.ndarray) -> list[np.ndarray]:
    """Return the 32-bit hash of the q-gram at every position, as one array per q in ``QGRAM_SIZES``."""
    return [
        (ngram_hashes(symbols.astype(np.uint64), q) * HASH_MULTIPLIER >> 32).view(
            np.int64
        )
        for q in QGRAM_SIZES
    ]
