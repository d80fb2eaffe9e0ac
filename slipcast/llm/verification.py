"""Verify the candidates of a set-similarity join without enumerating all pairs in a bucket.

``buckets`` has columns ``signature``, ``pivot`` and each member's ``node`` and ``size``. ``sets`` has columns ``node``,
``size`` and the packed ``shingles``. Any two similar sets share a bucket, and therefore a pivot.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_contains_key,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from slipcast.llm.blocks import Columns, make_batch_builder, map_blocks
from slipcast.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from slipcast.llm.crowds import build_candidate_cells
from slipcast.llm.words import lengths_to_offsets
from slipcast.operators.joins import lookup
from slipcast.sources.scratch import materialize

# Target total weight of a tile. A set's weight is its size plus SET_OVERHEAD_WEIGHT, which bounds the sets per tile.
TILE_WEIGHT = 250_000
SET_OVERHEAD_WEIGHT = 500
# Sentinel ``part`` id shared by all the small groups in a cell.
POOL = -1


def find_similar_groups(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the connected components of the similarity graph as ``node`` and ``group_id``.

    The lowest node of each group has no row.

    Each set is first compared with its pivots, which connects most of a group of near-duplicates in linear time.
    Buckets that still contain multiple groups are then narrowed to candidate cells, where the groups are compared.
    """
    groups = connected_components(_find_pivot_edges(buckets, sets, threshold))
    members = materialize(
        buckets.join(groups, "node", "left").withColumn(
            "group_id", coalesce("group_id", "node")
        )
    )
    bucket_flags = members.groupBy("signature").agg(
        (F.min("group_id") < F.max("group_id")).alias("is_mixed")
    )
    mixed_buckets = materialize(bucket_flags.filter("is_mixed").select("signature"))
    if mixed_buckets.isEmpty():
        return groups
    unresolved_members = lookup(
        members, mixed_buckets, "signature", "semi", spread_by="node"
    )
    cross_group_edges = _compare_in_tiles(
        unresolved_members,
        sets,
        threshold,
        lambda left, right, _: build_star_edges(left, right),
        EDGE_SCHEMA,
    )
    return connected_components(cross_group_edges.union(groups))


def find_similar_pairs(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct similar pairs as ``node``, ``other`` and ``jaccard``."""

    def order_pairs(
        left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
    ) -> Columns:
        return [np.minimum(left, right), np.maximum(left, right), jaccard]

    singleton_groups = buckets.withColumn("group_id", col("node"))
    return _compare_in_tiles(
        singleton_groups, sets, threshold, order_pairs, f"{EDGE_SCHEMA}, jaccard double"
    ).distinct()


def _is_similar(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


def _unpack_shingles(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(shingles, np.uint64) for shingles in packed.to_pylist()]


def _find_pivot_edges(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def verify_pairs(pairs: pa.RecordBatch) -> Columns:
        shingle_pairs = zip(
            _unpack_shingles(pairs["shingles"]),
            _unpack_shingles(pairs["pivot_shingles"]),
        )
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in shingle_pairs]
        )
        size_sums = pairs["size"].to_numpy() + pairs["pivot_size"].to_numpy()
        return (
            pairs.select(["node", "pivot"])
            .filter(_is_similar(overlaps, size_sums, threshold))
            .columns
        )

    sets = sets.select("node", "size", "shingles")
    candidates = materialize(
        buckets.filter("node != pivot").select("node", "pivot").distinct()
    )
    pivots = sets.toDF("pivot", "pivot_size", "pivot_shingles")
    pairs = lookup(
        candidates.join(sets.hint("merge"), "node"),
        pivots,
        "pivot",
        spread_by="node",
        like=candidates,
    )
    return map_blocks(pairs, verify_pairs, EDGE_SCHEMA)


def _compare_in_tiles(
    buckets: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    build_output: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Compare sets in the same cell but different groups, passing the group ids of similar pairs to ``build_output``.

    The sets in a cell are hash-partitioned into tiles of bounded weight, and each task compares one pair of tiles. A
    large group gets dedicated tiles, which are never compared with each other.
    """
    members = build_candidate_cells(buckets, sets, threshold)
    group_weights = members.groupBy("cell", "group_id").agg(
        F.sum(col("size") + SET_OVERHEAD_WEIGHT).alias("weight")
    )
    part = when(col("weight") > TILE_WEIGHT, col("group_id")).otherwise(POOL)
    tile_counts = group_weights.groupBy("cell", part.alias("part")).agg(
        ceil(F.sum("weight") / TILE_WEIGHT).alias("n_tiles")
    )
    layout = map_from_entries(collect_list(struct("part", "n_tiles")))
    layouts = tile_counts.groupBy("cell").agg(layout.alias("layout"))

    assigned_part = when(
        map_contains_key("layout", col("group_id")), col("group_id")
    ).otherwise(POOL)
    assigned_tile = struct(
        assigned_part.alias("part"),
        pmod(xxhash64("node"), col("layout")[assigned_part]).alias("tile"),
    )
    other_tile = struct("part", "tile")
    members_with_shingles = members.join(
        sets.select("node", "shingles").hint("merge"), "node"
    )
    replicated_sets = (
        lookup(members_with_shingles, layouts, "cell", spread_by="node", like=members)
        .withColumn("home", assigned_tile)
        .select("*", explode("layout").alias("part", "n_tiles"))
        .filter(f"part = {POOL} OR part != home.part")
        .withColumn("tile", explode(sequence(lit(0), col("n_tiles") - 1)))
        .select(
            "cell",
            least("home", other_tile).alias("left_tile"),
            greatest("home", other_tile).alias("right_tile"),
            (col("home") <= other_tile).alias("is_left"),
            (col("home") >= other_tile).alias("is_right"),
            "group_id",
            "size",
            "shingles",
        )
    )
    build_batch = make_batch_builder(schema)
    tile_pair_keys = ("cell", "left_tile", "right_tile")
    # Repartition explicitly: if the join left rows partitioned by cell, Spark would run all of a cell's tiles in one task.
    return (
        replicated_sets.repartition(*tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .applyInArrow(
            lambda tiles: pa.table(
                build_batch(build_output(*_find_similar_tile_pairs(tiles, threshold)))
            ),
            schema,
        )
    )


def _find_similar_tile_pairs(
    tiles: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group ids and Jaccard index of each similar pair of a left and a right set from different groups."""
    tiles = tiles.sort_by("is_right")
    sets = _unpack_shingles(tiles["shingles"])
    group_ids = tiles["group_id"].to_numpy()
    sizes = tiles["size"].to_numpy()
    left, right = (
        pc.indices_nonzero(tiles[side]).to_numpy() for side in ("is_left", "is_right")
    )
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    right_start = offsets[len(sets) - len(right)]
    overlaps = np.empty((len(left), len(right)), np.int64)
    for i, row in enumerate(left.tolist()):
        in_left_set = np.zeros(len(unique_shingles), np.int32)
        in_left_set[shingle_ids[offsets[row] : offsets[row + 1]]] = 1
        overlaps[i] = np.add.reduceat(
            in_left_set[shingle_ids[right_start:]], offsets[right] - right_start
        )
    size_sums = sizes[left, None] + sizes[right]
    matches = np.nonzero(
        _is_similar(overlaps, size_sums, threshold)
        & (group_ids[left, None] != group_ids[right])
    )
    return (
        group_ids[left][matches[0]],
        group_ids[right][matches[1]],
        overlaps[matches] / (size_sums - overlaps)[matches],
    )
