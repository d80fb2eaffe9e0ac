"""Multi-token signatures for large groups of sets with no rare token to distinguish them, such as filled-in forms.

Tokens that occur in exactly the same sets form an *equivalence class*, e.g. all the shingles around a yes/no field. Two
sets differ in either all or none of a class's tokens, so one representative token (a *witness*) can stand in for
several. Similar sets differ in at most d witnesses, for a small d. If the witnesses are partitioned into d + k parts,
similar sets agree on at least k whole parts, and therefore on at least one combination of k parts (Arasu et al.,
"Efficient exact set-similarity joins", 2006).

A larger k gives more signatures per set but fewer false-positive candidates, so k is chosen based on the group size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from slipcast.functions.sparse import run_starts
from slipcast.llm.words import concat_ranges

# Approximate cost of emitting one more signature for a set, measured in candidate pair comparisons.
ENUMERATION_COST = 4
# Maximum number of signatures per set when combining multiple parts.
MAX_COMBINATIONS = 1024
MAX_COMBINED_PARTS = 12
SKETCH_BITS = 256


class SignatureScheme(NamedTuple):
    """A round-robin partition of ``witnesses`` into ``n_parts``. Similar sets agree on at least ``n_agreeing`` parts."""

    witnesses: np.ndarray = np.empty(0, np.int64)
    n_parts: int = 1
    n_agreeing: int = 1

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per set and one column per combination of parts. Similar sets match in at least one column."""
        rows, tokens = _entries(sets)
        is_witness = np.isin(tokens, self.witnesses)
        order = np.argsort(self.witnesses)
        rows = rows[is_witness]
        tokens = tokens[is_witness]
        parts = (
            order[np.searchsorted(self.witnesses, tokens, sorter=order)] % self.n_parts
        )
        part_hashes = np.zeros((len(sets), self.n_parts), np.int64)
        np.bitwise_xor.at(part_hashes, (rows, parts), tokens)
        return np.bitwise_xor.reduce(
            part_hashes[:, list(combinations(range(self.n_parts), self.n_agreeing))],
            axis=2,
        )


def choose_scheme(
    tokens: np.ndarray,
    class_ids: np.ndarray,
    frequencies: np.ndarray,
    max_distance: int,
    n_candidates: float,
) -> SignatureScheme:
    """Return the scheme with the lowest estimated cost, falling back to a single signature if none is cheaper.

    ``tokens`` must be grouped by equivalence class, and any token may be omitted. ``frequencies`` gives the fraction of
    sets containing each token. Similar sets differ in at most ``max_distance`` tokens. ``n_candidates`` is the number
    of candidate pairs to compare per set without a scheme.
    """
    starts = run_starts(class_ids)
    class_sizes = np.diff(starts, append=len(class_ids))
    frequencies = frequencies[starts]
    entropy_bits = -np.log2(1 - 2 * frequencies * (1 - frequencies))

    def estimate_costs() -> Iterator[tuple[float, int, int]]:
        for tokens_per_witness in np.unique(
            np.minimum(class_sizes, max_distance + 1)
        ).tolist():
            for n_agreeing in range(1, MAX_COMBINED_PARTS + 1):
                n_parts = max_distance // tokens_per_witness + n_agreeing
                n_signatures = math.comb(n_parts, n_agreeing)
                if n_agreeing > 1 and n_signatures > MAX_COMBINATIONS:
                    break
                collision_prob = 2 ** -(
                    entropy_bits
                    @ np.minimum(
                        1, class_sizes // tokens_per_witness * n_agreeing / n_parts
                    )
                )
                yield n_signatures * (
                    ENUMERATION_COST + n_candidates * collision_prob
                ), tokens_per_witness, n_agreeing

    cost, tokens_per_witness, n_agreeing = min(
        estimate_costs(), default=(math.inf, 1, 1)
    )
    if cost >= ENUMERATION_COST + n_candidates:
        return SignatureScheme()
    n_parts = max_distance // tokens_per_witness + n_agreeing
    return SignatureScheme(
        tokens[
            concat_ranges(
                starts, np.minimum(class_sizes // tokens_per_witness, n_parts)
            )
        ],
        n_parts,
        n_agreeing,
    )


def compute_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a parity bit sketch per set, packed into 64-bit words. Each token flips one bit.

    The Hamming distance between two sketches is a lower bound on the number of tokens in which their sets differ.
    """
    rows, tokens = _entries(sets)
    flip_counts = np.bincount(
        rows * SKETCH_BITS + (tokens >> 32) % SKETCH_BITS,
        minlength=len(sets) * SKETCH_BITS,
    )
    return np.packbits(flip_counts % 2).view(np.int64).reshape(len(sets), -1)


def _entries(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(
        np.arange(len(sets)), [len(tokens) for tokens in sets]
    ), np.concatenate(sets)
