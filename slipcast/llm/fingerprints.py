"""Document fingerprinting based on closed syncmers.

A k-mer (here, k consecutive code points) is a closed syncmer if its minimum s-mer is at its start or end
(Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only on the k-mer itself, so a
passage produces the same anchors in every text, and consecutive anchors are at most k - s positions apart.

A fingerprint is the Base64-encoded list of a text's anchors, each stored as a delta-encoded position and a 32-bit hash.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from xxhash import xxh32_intdigest

from slipcast.llm.blocks import Columns, map_blocks
from slipcast.llm.words import rolling_min

ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])
# A prime close to 2**32 divided by the golden ratio, which gives good bit mixing in multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SPANS_SCHEMA = "array<struct<start: bigint, other_start: bigint, length: bigint>>"


@dataclass(frozen=True)
class Fingerprint:
    """The positions and hashes of a text's anchors."""

    positions: np.ndarray
    hashes: np.ndarray

    @classmethod
    def parse(cls, encoded: str | None) -> Fingerprint:
        anchors = np.frombuffer(base64.b64decode(encoded or ""), ANCHOR_DTYPE)
        return cls(np.cumsum(anchors["gap"], dtype=np.int64), anchors["hash"])

    def __str__(self) -> str:
        anchors = np.empty(len(self.hashes), ANCHOR_DTYPE)
        anchors["gap"], anchors["hash"] = (
            np.diff(self.positions, prepend=0),
            self.hashes,
        )
        return base64.b64encode(anchors.tobytes()).decode()

    def matches(self, other: Fingerprint) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching anchors in ``self`` and ``other``, ordered by position in ``self``.

        The n-th occurrence of a hash is paired with its n-th occurrence in ``other``. A pair is kept only if both
        anchors have the same position, or their next or previous anchors are also paired.
        """
        (keys, anchors), (other_keys, other_anchors) = (
            self._occurrences,
            other._occurrences,
        )
        insertion_points = other_keys.searchsorted(keys)
        is_found = other_keys.searchsorted(keys, side="right") > insertion_points
        pairs = np.sort(
            anchors[is_found] << 32 | other_anchors[insertion_points[is_found]]
        )
        self_idx = pairs >> 32
        other_idx = pairs & 0xFFFFFFFF
        is_consecutive = pairs[1:] - pairs[:-1] == (1 << 32) + 1
        is_valid = self.positions[self_idx] == other.positions[other_idx]
        is_valid[:-1] |= is_consecutive
        is_valid[1:] |= is_consecutive
        return self_idx[is_valid], other_idx[is_valid]

    def likeness(self, other: Fingerprint) -> float:
        """Return the fraction of both texts' anchors that match (Dice similarity). Two empty texts score 1."""
        n_anchors = len(self.hashes) + len(other.hashes)
        return 2 * len(self.matches(other)[0]) / n_anchors if n_anchors else 1.0

    def shared_spans(self, other: Fingerprint) -> list[tuple[int, int, int]]:
        """Return (start, start in ``other``, distance to the last anchor's start) for each run of consecutive matches."""
        self_idx, other_idx = self.matches(other)
        boundaries = (
            np.flatnonzero((np.diff(self_idx) != 1) | (np.diff(other_idx) != 1)) + 1
        )
        runs = zip(
            np.split(self.positions[self_idx], boundaries),
            np.split(other.positions[other_idx], boundaries),
        )
        return [
            (int(run[0]), int(other_run[0]), int(run[-1] - run[0]))
            for run, other_run in runs
            if len(run)
        ]

    @cached_property
    def _occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys that pack (hash, occurrence number), and the anchor index for each key."""
        indices = np.arange(len(self.hashes))
        sorted_keys = np.sort(self.hashes.astype(np.int64) << 32 | indices)
        anchors = sorted_keys & 0xFFFFFFFF
        hashes = sorted_keys - anchors
        return hashes + indices - hashes.searchsorted(hashes), anchors


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer sampling scheme with an anchor density of about ``2 / (k - s + 1)``.

    Texts with a common substring of ``2 * k - s`` code points share at least one anchor.
    """

    k: int = 32
    s: int = 8

    def __post_init__(self):
        if not (0 < self.s < self.k <= self.s + 255):
            raise ValueError("s must be positive, and k between 1 and 255 larger.")

    def fingerprint(self, text: str | None) -> Fingerprint:
        """Fingerprint a text. One too short to contain a syncmer is hashed as a single anchor; null or empty gets none."""
        code_points = np.frombuffer((text or "").encode("utf-32-le"), "<u4")
        smer_hashes = self.inner_hashes(code_points)
        last_offset = self.k - self.s
        min_hashes = rolling_min(smer_hashes, last_offset + 1)
        positions = np.flatnonzero(
            (smer_hashes[: len(min_hashes)] == min_hashes)
            | (smer_hashes[last_offset:] == min_hashes)
        )
        if text and not len(positions):
            return Fingerprint(
                np.zeros(1, np.int64),
                np.array([xxh32_intdigest(code_points)], np.uint32),
            )
        hashes = smer_hashes[last_offset:][positions]
        for offset in range(0, last_offset, self.s):
            hashes = hashes * HASH_MULTIPLIER + smer_hashes[offset:][positions]
        return Fingerprint(positions, hashes)

    def inner_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Hash every s-mer. Ordering by hash avoids biasing the minimum toward common letters."""
        n_smers = max(0, len(code_points) - self.s + 1)
        hashes = code_points[:n_smers] * HASH_MULTIPLIER
        for offset in range(1, self.s):
            hashes += code_points[offset : offset + n_smers]
            hashes *= HASH_MULTIPLIER
        return hashes ^ hashes >> 15


def fingerprint_texts(
    docs: DataFrame, compare_with: Sequence[str] = (), scheme: Syncmers = Syncmers()
) -> DataFrame:
    """Replace ``text`` with a deterministic ``fingerprint``, which is "" for a null or empty text.

    Each text column in ``compare_with``, such as a later revision, is replaced with ``<name>_fingerprint`` and
    ``near_<name>``, its similarity to ``text``. All rows are preserved, including nulls and duplicates. Other columns
    pass through unless they share a name with an output column. Fingerprint size grows with text length and is not
    capped. Empty input gives an empty result.
    """
    text_cols = ["text", *compare_with]
    output_types = {"fingerprint": "string"} | {
        f"{name}_fingerprint": "string" for name in compare_with
    }
    output_types |= {f"near_{name}": "double" for name in compare_with}
    docs = docs.drop(*output_types)

    def fingerprint_block(block: pa.RecordBatch) -> Columns:
        base, *others = (
            [scheme.fingerprint(text) for text in block[name].to_pylist()]
            for name in text_cols
        )
        encoded = [list(map(str, column)) for column in (base, *others)]
        similarities = [
            list(map(Fingerprint.likeness, base, column)) for column in others
        ]
        return [*block.drop_columns(text_cols).columns, *encoded, *similarities]

    placeholder_cols = {
        name: lit(None).cast(data_type) for name, data_type in output_types.items()
    }
    return map_blocks(
        docs,
        fingerprint_block,
        docs.drop(*text_cols).withColumns(placeholder_cols).schema,
    )


def match_fingerprints(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Compare two columns of encoded fingerprints, adding their similarity (``likeness``) and ``shared_spans``.

    A null fingerprint is treated as an empty text. Existing columns with either output name are replaced.
    """
    placeholder_cols = {
        "likeness": lit(None).cast("double"),
        "shared_spans": lit(None).cast(SPANS_SCHEMA),
    }
    pairs = pairs.drop(*placeholder_cols)

    def compare_block(block: pa.RecordBatch) -> Columns:
        parsed = [
            list(map(Fingerprint.parse, block[name].to_pylist()))
            for name in (left_col, right_col)
        ]
        return [
            *block.columns,
            list(map(Fingerprint.likeness, *parsed)),
            list(map(Fingerprint.shared_spans, *parsed)),
        ]

    return map_blocks(pairs, compare_block, pairs.withColumns(placeholder_cols).schema)
