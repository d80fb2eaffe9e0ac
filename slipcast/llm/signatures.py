"""Prefix-filter signatures: any two sufficiently similar sets are guaranteed to share at least one.

Tokens are sorted in a global order, rarest first, and assigned to frequency classes. A rare token is a signature on its
own. Tokens in the k-th class are too frequent for that, so each signature combines k of them and the prefix is extended
to compensate. This is the partitioned k-wise signature scheme of Wang et al., "Local Similarity Search for
Unstructured Text" (2016).

Two sets with no common signature share fewer than k prefix tokens in each group of combinable tokens. Each token from
the k-th in a group onward therefore implies one more mismatch, and the prefix ends once the mismatch limit is exceeded.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

HASH_MASK = 2**64 - 1


def max_missing_tokens(
    sizes: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the maximum number of a set's tokens that can be missing from a similar set."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )


def prefix_signatures(
    shared_tokens: np.ndarray,
    class_sizes: Sequence[int],
    size: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and, for each, the maximum size of a similar set that shares no earlier signature.

    ``size`` is the set's total token count. ``shared_tokens`` holds those that also occur in other sets, in global
    order. The first ``class_sizes[0]`` of them are used individually, the next ``class_sizes[1]`` in pairs, and so on.
    """
    max_mismatches = max_missing_tokens(size, threshold)
    n_unique = size - len(shared_tokens)
    n_rare = class_sizes[0]
    signatures = shared_tokens[: max(0, min(n_rare, max_mismatches + 1 - n_unique))]
    mismatches = n_unique + np.arange(len(signatures))
    if n_unique + n_rare <= max_mismatches:
        arities = np.repeat(np.arange(1, len(class_sizes) + 1), class_sizes)
        frequent_tokens = list(
            zip(shared_tokens[n_rare:].tolist(), arities[n_rare:].tolist())
        )
        # Two sets are matched in the size band of the smaller set, where both use the same token grouping.
        bands = range(math.ceil(threshold * size).bit_length(), size.bit_length() + 1)
        token_combinations = [
            combination
            for band in bands
            for combination in _generate_combinations(
                frequent_tokens,
                _n_groups(band, class_sizes, threshold),
                n_unique + n_rare,
                max_mismatches,
            )
        ]
        combined_signatures, combined_mismatches = zip(*token_combinations)
        signatures = np.append(signatures, np.array(combined_signatures, np.uint64))
        mismatches = np.append(mismatches, combined_mismatches)
    return (
        signatures,
        (size - mismatches)
        * (threshold.denominator + threshold.numerator)
        // threshold.numerator
        - size,
    )


def _n_groups(band: int, class_sizes: Sequence[int], threshold: Fraction) -> int:
    """Return the number of groups per frequency class for sets with at least ``2 ** (band - 1)`` tokens.

    Having only a few prefix tokens per group keeps the number of combinations linear. A full prefix must still fit
    after excluding the tokens that imply no mismatch; the result is 0 for sets too small for that.
    """
    min_size = 2 ** (band - 1)
    overhead_per_group = max(1, sum(range(len(class_sizes))))
    return min(
        max_missing_tokens(min_size, threshold),
        (math.ceil(threshold * min_size) - 1) // overhead_per_group,
    )


def _generate_combinations(
    tokens: list[tuple[int, int]], n_groups: int, mismatches: int, max_mismatches: int
) -> Iterator[tuple[int, int]]:
    """Extend a prefix token by token, yielding each new combination's hash and the mismatch count before it."""
    groups = defaultdict(list)
    for token, arity in tokens:
        previous_tokens = groups[arity, token % n_groups] if n_groups else []
        n_other_tokens = arity - 1 if n_groups else 0
        for other_tokens in combinations(previous_tokens, n_other_tokens):
            yield (sum(other_tokens) + token + n_groups) & HASH_MASK, mismatches
        mismatches += len(previous_tokens) >= n_other_tokens
        if mismatches > max_mismatches:
            return
        previous_tokens.append(token)
