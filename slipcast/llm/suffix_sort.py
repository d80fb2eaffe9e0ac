"""Depth-limited suffix sorting, and minimizer-based bucketing that colocates identical windows.

A *window* is the first ``width`` bytes of a suffix. Its *anchor* is its minimizer: the substring of about a third of
that length with the minimum hash, leftmost on ties (Roberts et al., "Reducing storage requirements for biological
sequence comparison", 2004). Identical windows have the same anchor, and adjacent windows usually do too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from slipcast.functions.sparse import run_starts
from slipcast.llm.words import digests, rolling_min

DIGIT_BYTES = 8
# Windows are hashed in batches that fit in the CPU cache, which also bounds memory usage on long texts.
WINDOW_BATCH_SIZE = 1 << 15
BYTE_HASHES = digests(bytes([byte]) for byte in range(256))


class AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    Each run begins at ``starts`` and has ``sizes`` windows. ``phases`` is the anchor's byte offset within the run.
    """

    starts: np.ndarray
    sizes: np.ndarray
    phases: np.ndarray
    anchors: np.ndarray


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``starts`` sorted by the next ``depth`` bytes, and a mask marking the first suffix of each equal group.

    This is a most-significant-digit radix sort. Each pass reads the next digit of the suffixes that are still tied and
    splits their groups by it. A suffix in a singleton group is in its final position and is not read again.
    """
    padded = np.append(data, np.zeros(DIGIT_BYTES, np.uint8))
    digit_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    suffixes = starts.copy()
    is_group_start = np.arange(len(starts)) == 0
    positions = np.arange(len(starts))
    tied = starts.copy()
    is_first = is_group_start.copy()
    for offset in range(0, depth, DIGIT_BYTES):
        digits = digit_view[offset:][tied].byteswap() >> np.uint64(
            8 * max(0, offset + DIGIT_BYTES - depth)
        )
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_first[1:])
        if not len(mismatches):
            continue
        group_ids = np.cumsum(is_first)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[mismatches]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
        tied[to_sort], digits[to_sort] = tied[order], digits[order]
        is_first[1:] |= digits[1:] != digits[:-1]
        suffixes[positions[to_sort]], is_group_start[positions[to_sort]] = (
            tied[to_sort],
            is_first[to_sort],
        )
        is_still_tied = ~(is_first & np.append(is_first[1:], True))
        positions = positions[is_still_tied]
        tied = tied[is_still_tied]
        is_first = is_first[is_still_tied]
    return suffixes, is_group_start


def get_anchor_length(width: int) -> int:
    """Return the anchor length: the largest power of two not exceeding a third of ``width``, and at least 1."""
    return 1 << max(0, (width // 3).bit_length() - 1)


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[AnchoredRuns]:
    """Yield batches of window runs that share an anchor, skipping windows that cross a text boundary in ``offsets``."""
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - width + 1, 0)
    is_window_start = np.tile([True, False], len(lengths)).repeat(
        np.column_stack([n_windows, lengths - n_windows]).ravel()
    )
    anchor_length = get_anchor_length(width)
    positions = np.arange(WINDOW_BATCH_SIZE + width, dtype=np.uint64)
    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    for batch_start in range(0, len(data) - width + 1, WINDOW_BATCH_SIZE):
        hashes = _substring_hashes(
            data[batch_start : batch_start + WINDOW_BATCH_SIZE + width - 1],
            anchor_length,
        )
        minimizers = rolling_min(
            hashes & ~position_mask | positions[: len(hashes)],
            width - anchor_length + 1,
        )
        anchor_positions = np.where(
            is_window_start[batch_start : batch_start + len(minimizers)],
            (minimizers & position_mask).view(np.int64),
            -1,
        )
        starts = run_starts(anchor_positions)
        is_valid_run = anchor_positions[starts] >= 0
        starts, sizes = (
            starts[is_valid_run],
            np.diff(starts, append=len(anchor_positions))[is_valid_run],
        )
        yield AnchoredRuns(
            batch_start + starts,
            sizes,
            anchor_positions[starts] - starts,
            hashes[anchor_positions[starts]].view(np.int64),
        )


def _substring_hashes(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Hash the ``n_bytes``-byte substring at each position, doubling the hashed length on each pass."""
    hashes = BYTE_HASHES.take(data)
    for level in range(n_bytes.bit_length() - 1):
        combined = hashes[: -(1 << level)] * (BYTE_HASHES[level] | np.uint64(1))
        combined += hashes[1 << level :]
        hashes = combined
    return hashes
