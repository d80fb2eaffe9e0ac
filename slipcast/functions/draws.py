"""Deterministic, hash-based random sampling.

Each value is a hash of the seed, a purpose label and the row's ID columns. Unlike ``rand(seed)``, it does not depend
on row order or partitioning, so a retried task produces the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def random_bits(id_cols: Sequence[str], purpose: str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit integer for each row."""
    return xxhash64(lit(seed), lit(purpose), *id_cols)


def random_fraction(id_cols: Sequence[str], purpose: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed value in [0, 1) for each row."""
    return shiftrightunsigned(random_bits(id_cols, purpose, seed), 11) / float(1 << 53)


def hash_keys(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Return a salted 64-bit hash of each key that is stable across machines."""
    multiplier = np.int64(0x2545F4914F6CDD1D)
    hashes = (keys.astype(np.int64, copy=False) ^ salt) * multiplier
    hashes ^= hashes >> 32
    hashes *= multiplier
    return hashes


def is_drawn(
    keys: np.ndarray, salt: np.ndarray | int, fraction: np.ndarray | float
) -> np.ndarray:
    """Return a mask that samples the given ``fraction`` of keys. Each salt selects a different sample."""
    return hash_keys(keys, salt) < hash_threshold(fraction)


def hash_threshold(fraction: np.ndarray | float) -> np.ndarray:
    """Return the threshold below which the given fraction of hashed keys falls."""
    return np.minimum((fraction - 0.5) * 2.0**64, np.nextafter(2.0**63, 0)).astype(
        np.int64
    )
