"""Exact Jaccard similarity self-join on word shingles, with connected components for near-duplicate grouping.

1. Compute each shingle's document frequency, and prune documents with too many unique shingles to match any other.
2. Deduplicate identical shingle sets, so exact duplicates add no cost to later stages.
3. Index the sets by prefix signature (see ``signatures``). Sets that share a signature form a bucket.
4. Split oversized buckets of dissimilar sets using longer token combinations (see ``crowds``).
5. Verify candidate pairs against their full sets (see ``verification``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    isnull,
    least,
    min_by,
    struct,
)
from xxhash import xxh3_128_hexdigest

from slipcast.llm import verification
from slipcast.llm.blocks import Columns, StoredBlocks, map_blocks, materialize_blobs
from slipcast.llm.signatures import max_missing_tokens, prefix_signatures
from slipcast.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    count_pairs,
    lengths_to_offsets,
    concat_ranges,
)
from slipcast.operators.joins import lookup, union_all
from slipcast.sources.scratch import materialize

PROFILE_SCHEMA = "row_key bigint, doc_id bigint, size bigint, digest string, shingles binary, class_sizes array<int>, oddity double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their sets of ``shingle_words``-word shingles have a Jaccard index of at least ``threshold``.

    Shingles with a document frequency up to ``class_limits[0]`` are indexed individually, those up to
    ``class_limits[1]`` in pairs, and so on. The limits affect only performance, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: Sequence[int] = (32, 4096)

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are not lost to floating-point rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class JaccardJoin:
    """Index documents with ``doc_id`` and ``text`` columns for a Jaccard similarity self-join.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle becomes a single
    shingle. A null or blank text has no shingles and matches nothing. Each row is a separate document, so repeated rows
    are duplicates of each other. A null ``doc_id`` sorts last. Other columns are ignored for matching but preserved by
    ``one_per_group``. Texts are never truncated, and empty input gives empty results.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self.threshold = similarity.ratio
        self.blocks = StoredBlocks(docs)
        frequencies = self.blocks.totals(
            lambda block: _extract_shingles(block, similarity.shingle_words)[:2], np.add
        )
        self.profiles = materialize_blobs(
            self.blocks.map(
                lambda *args: _build_profiles(similarity, *args),
                PROFILE_SCHEMA,
                [frequencies],
            )
        )
        set_attributes = [
            first(name).alias(name)
            for name in ("size", "shingles", "class_sizes", "oddity")
        ]
        self.sets = materialize_blobs(
            self.profiles.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.min("row_key").alias("node"),
                F.min("doc_id").alias("set_id"),
                *set_attributes,
            )
        )
        self.buckets = _buckets(self.sets, self.threshold)

    def groups(self) -> DataFrame:
        """Return one row per document with ``n_shingles`` and ``component_id``, the lowest id in its connected component.

        ``set_id`` is the lowest id among documents with an identical shingle set, and represents them in ``pairs``.
        """
        members = self._members()
        component_ids = materialize(
            members.groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
        )
        doc_id = col("doc_id")
        singletons = self.profiles.filter("digest IS NULL").withColumns(
            {"component_id": doc_id, "set_id": doc_id}
        )
        all_docs = union_all(
            [
                lookup(members, component_ids, "group_id", spread_by="row_key"),
                singletons,
            ]
        )
        return all_docs.select(
            "doc_id", col("size").alias("n_shingles"), "component_id", "set_id"
        )

    def pairs(self) -> DataFrame:
        """Return every similar pair of distinct sets as ``set_id``, the higher ``other_id`` and their ``jaccard`` index.

        A group of n near-duplicates produces up to n * (n - 1) / 2 pairs, whereas ``groups`` needs only about n.
        """
        edges = verification.find_similar_pairs(self.buckets, self.sets, self.threshold)
        for join_key, other_key in (("node", "other"), ("other", "node")):
            set_ids = self.sets.select(
                col("node").alias(join_key), col("set_id").alias(f"{join_key}_id")
            )
            edges = lookup(edges, set_ids, join_key, spread_by=other_key)
        id_cols = "node_id", "other_id"
        return edges.select(
            least(*id_cols).alias("set_id"),
            greatest(*id_cols).alias("other_id"),
            "jaccard",
        )

    def one_per_group(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the lowest ``doc_id`` in each group. Ties keep the first row."""
        members = self._members()
        sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
        representatives = members.groupBy("group_id").agg(
            min_by("row_key", sort_key).alias("row_key")
        )
        return self.blocks.without(members.join(representatives, "row_key", "anti"))

    def _members(self) -> DataFrame:
        """Return the documents that were not pruned, each with the ``group_id`` of its connected component."""
        groups = verification.find_similar_groups(
            self.buckets, self.sets, self.threshold
        )
        sets = self.sets.select("digest", "node", "set_id").join(groups, "node", "left")
        sets = sets.select(
            "digest", "set_id", coalesce("group_id", "node").alias("group_id")
        )
        candidates = self.profiles.select("row_key", "doc_id", "size", "digest").dropna(
            subset="digest"
        )
        return materialize(
            lookup(candidates, sets, "digest", spread_by="row_key").drop("digest")
        )


def _extract_shingles(
    block: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles, their document frequencies, and (row, shingle index) pairs as two arrays."""
    words = TokenizedTexts.split(pc.ascii_lower(block["text"]))
    n_starts = np.minimum(
        words.lengths, np.maximum(words.lengths - shingle_words + 1, 1)
    )
    starts = concat_ranges(words.offsets[:-1], n_starts)
    text_ends = np.repeat(words.offsets[1:], n_starts)
    hashes = words.hashes[starts]
    for offset in range(1, shingle_words):
        hashes = hashes * HASH_MULTIPLIER + words.hashes.take(
            starts + offset, mode="clip"
        ) * (starts + offset < text_ends)
    keys, key_indices = np.unique(hashes, return_inverse=True)
    rows, key_indices, _ = count_pairs(words.rows[starts], key_indices)
    return keys, np.bincount(key_indices, minlength=len(keys)), rows, key_indices


def _build_profiles(
    similarity: SimilarityConfig,
    block: pa.RecordBatch,
    row_keys: np.ndarray,
    to_totals: Callable,
) -> Columns:
    """Compute each row's set size and, unless it is pruned, the shingles it shares with other rows, rarest first."""
    keys, local_counts, rows, key_indices = _extract_shingles(
        block, similarity.shingle_words
    )
    frequencies = to_totals(local_counts)[key_indices]
    sizes = np.bincount(rows, minlength=len(block))
    n_unique = np.bincount(rows[frequencies == 1], minlength=len(block))
    offsets = lengths_to_offsets(sizes)
    profiles = [(None,) * 4] * len(block)
    for row in np.flatnonzero(
        (sizes > 0) & (n_unique <= max_missing_tokens(sizes, similarity.ratio))
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        order = np.argsort(frequencies[row_slice], kind="stable")
        shingles = keys[key_indices[row_slice]][order]
        counts = frequencies[row_slice][order]
        class_ends = np.searchsorted(
            counts, [1, *similarity.class_limits], side="right"
        )
        class_sizes = np.diff(class_ends, append=len(counts)).tolist()
        # Stored as ``oddity`` for pivot selection: the member with the most common shingles matches the most others.
        mean_inverse_frequency = float(np.mean(1 / counts))
        profiles[row] = (
            xxh3_128_hexdigest(shingles),
            shingles[n_unique[row] :].tobytes(),
            class_sizes,
            mean_inverse_frequency,
        )
    return [row_keys, block["doc_id"], sizes, *map(list, zip(*profiles))]


def _buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``node`` and ``size`` per shared ``signature``, with the lowest-``oddity`` set as ``pivot``."""

    def build_postings(block: pa.RecordBatch) -> Columns:
        profiles = zip(
            *(block[name].to_pylist() for name in ("shingles", "class_sizes", "size"))
        )
        prefixes = [
            prefix_signatures(np.frombuffer(shingles, np.uint64), *sizes, threshold)
            for shingles, *sizes in profiles
        ]
        signatures, size_limits = map(np.concatenate, zip(*prefixes))
        row_indices = np.repeat(
            np.arange(len(block)),
            [len(row_signatures) for row_signatures, _ in prefixes],
        )
        return [
            signatures.view(np.int64),
            size_limits,
            *block.select(["node", "size", "oddity"]).take(row_indices).columns,
        ]

    set_profiles = sets.select("node", "size", "oddity", "shingles", "class_sizes")
    schema = "signature bigint, reach bigint, node bigint, size bigint, oddity double"
    postings = materialize(map_blocks(set_profiles, build_postings, schema))
    bucket_stats = (
        postings.groupBy("signature")
        .agg(
            min_by("node", "oddity").alias("pivot"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("widest"),
            count("*").alias("n_sets"),
        )
        .filter("n_sets > 1")
    )
    # min_by is non-deterministic on ties, so materialize the pivots before using them.
    members = lookup(postings, materialize(bucket_stats), "signature", spread_by="node")
    size_filtered = members.filter("smallest <= reach AND size <= widest")
    return materialize(size_filtered.select("signature", "pivot", "node", "size"))
