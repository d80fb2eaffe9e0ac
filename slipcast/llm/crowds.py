"""Partition the candidates of a set-similarity join into *cells* in which each set needs few comparisons.

Initially, the sets that share a pivot form a cell. Texts generated from one template share their entire prefixes
without being similar, which skews a few cells. Overlapping skewed cells are merged into a *cluster* (the ``crowd``
column), so that a pair is not compared once per pivot, and the cluster is subdivided by the signatures from
``long_combinations``. This repeats as long as it halves the cost. No step separates two similar sets.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from slipcast.llm.blocks import (
    Columns,
    make_batch_builder,
    map_blocks,
    materialize_blobs,
)
from slipcast.llm.components import connected_components
from slipcast.llm.long_combinations import (
    ENUMERATION_COST,
    MAX_COMBINATIONS,
    SKETCH_BITS,
    SignatureScheme,
    choose_scheme,
    compute_sketches,
)
from slipcast.operators.joins import lookup, union_all
from slipcast.operators.ranking import top_k_per_group
from slipcast.sources.scratch import materialize

# A cell is skewed if it has more than this many cross-group pairs per set.
MAX_PARTNERS = 128
# Witness tokens are chosen from this many of a cluster's most informative tokens. Verification still compares the rest.
MAX_INFORMATIVE_TOKENS = 1 << 16
# Tokens that separate a smaller share of the sets carry almost no information. This floor keeps the number of tokens
# to rank from growing with the cluster.
MIN_INFORMATIVE_SHARE = 1 / 1024
# Approximate total number of tokens and signatures per lane, the salted slice of a band that one UDF call processes.
LANE_WEIGHT = 500_000

MEMBER_COLS = ("node", "size", "group_id")
SKETCH_COLS = tuple(f"sketch_{word}" for word in range(SKETCH_BITS // 64))
SCHEME_SCHEMA = "band bigint, witnesses binary, n_parts int, n_agreeing int"
SIGNATURE_SCHEMA = ", ".join(
    f"{name} bigint"
    for name in (
        "crowd",
        "band",
        *MEMBER_COLS,
        *SKETCH_COLS,
        "combination",
        "signature",
    )
)


def build_candidate_cells(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``cell``, ``node``, ``size`` and ``group_id`` rows. Similar sets from different groups share a cell."""
    cells = materialize(
        buckets.select(col("pivot").alias("cell"), *MEMBER_COLS).distinct()
    )
    finalized = []
    while not (skewed := _find_skewed_cells(cells)).isEmpty():
        # Cluster only on the first iteration, since merging subdivided cells would undo the subdivision.
        skewed = (
            skewed.withColumn("crowd", col("cell"))
            if finalized
            else _cluster_skewed_cells(cells, skewed)
        )
        members = (
            lookup(cells, skewed.select("cell", "crowd"), "cell", spread_by="node")
            .drop("cell")
            .distinct()
        )
        subdivided = materialize(_subdivide_clusters(members, sets, threshold))
        pair_counts = materialize(
            count_candidate_pairs(subdivided, "crowd", "cell").filter("n_pairs > 0")
        )
        unimproved = _find_unimproved_clusters(skewed, pair_counts)

        replaced, pair_counts = (
            lookup(df, unimproved, "crowd", "anti", spread_by="cell")
            for df in (skewed, pair_counts)
        )
        is_small = col("n_sets") <= 2 * MAX_PARTNERS
        small_cells, large_cells = (
            _join_to_cells(subdivided, pair_counts.filter(condition), "semi")
            for condition in (is_small, ~is_small)
        )
        finalized += [
            _join_to_cells(cells, replaced, "anti"),
            _filter_by_sketch(small_cells, threshold),
        ]
        cells = materialize(large_cells.select("cell", *MEMBER_COLS))
    return materialize(union_all([*finalized, cells])) if finalized else cells


def count_candidate_pairs(members: DataFrame, *keys: str) -> DataFrame:
    """Count the sets (``n_sets``) and the pairs of sets from different groups (``n_pairs``) for each key."""
    group_size = col("count").cast("double")
    n_pairs = (F.sum(group_size) ** 2 - F.sum(group_size**2)) / 2
    group_counts = members.groupBy(*keys, "group_id").count()
    return group_counts.groupBy(*keys).agg(
        F.sum("count").alias("n_sets"), n_pairs.alias("n_pairs")
    )


def _join_to_cells(members: DataFrame, cells: DataFrame, how: str) -> DataFrame:
    return lookup(members, cells.select("cell"), "cell", how, spread_by="node")


def _find_skewed_cells(cells: DataFrame) -> DataFrame:
    return materialize(
        count_candidate_pairs(cells, "cell").filter(
            col("n_pairs") > MAX_PARTNERS * col("n_sets")
        )
    )


def _cluster_skewed_cells(cells: DataFrame, skewed: DataFrame) -> DataFrame:
    """Cluster the sets connected by skewed cells, and return every cell that lies entirely within one cluster."""
    non_roots = connected_components(
        _join_to_cells(cells, skewed, "semi").select("node", "cell")
    ).select("node", "group_id")
    clusters = (
        non_roots.union(non_roots.select("group_id", "group_id"))
        .toDF("node", "crowd")
        .distinct()
    )
    is_contained = (count("crowd") == count("*")) & (F.min("crowd") == F.max("crowd"))
    cell_clusters = (
        cells.join(clusters, "node", "left")
        .groupBy("cell")
        .agg(when(is_contained, F.min("crowd")).alias("crowd"))
    )
    return materialize(
        count_candidate_pairs(cells, "cell").join(cell_clusters.dropna(), "cell")
    )


def _find_unimproved_clusters(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the clusters whose new cells would cost more than half as much as the old ones."""
    cost = col("n_pairs") + ENUMERATION_COST * col("n_sets")
    excess = after.select("crowd", (2 * cost).alias("excess")).union(
        before.select("crowd", -cost)
    )
    return materialize(
        excess.groupBy("crowd")
        .agg(F.sum("excess").alias("excess"))
        .filter("excess > 0")
        .select("crowd")
    )


def _subdivide_clusters(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split clusters by signature, returning one row per member and new cell, with the member's sketch."""
    banded = materialize_blobs(
        _assign_size_bands(
            members.join(sets.select("node", "shingles").hint("merge"), "node"),
            threshold,
        )
    )
    band_stats = _compute_band_stats(banded, threshold)
    lanes = band_stats.select(
        "band", explode(sequence(lit(0), col("n_lanes") - 1)).alias("lane")
    )
    schemes = lookup(
        lanes, _choose_band_schemes(banded, band_stats), "band", spread_by="lane"
    )
    candidates = (
        lookup(
            banded,
            band_stats.select("band", "most_slack", "n_lanes"),
            "band",
            spread_by="node",
        )
        .filter("slack + most_slack >= 0")
        .withColumn("lane", pmod("mark", "n_lanes"))
    )
    build_batch = make_batch_builder(SIGNATURE_SCHEMA)
    cogrouped = candidates.groupBy("band", "lane").cogroup(
        materialize_blobs(schemes).groupBy("band", "lane")
    )
    signatures = cogrouped.applyInArrow(
        lambda lane_members, scheme: pa.table(
            build_batch(_compute_signatures(lane_members, scheme))
        ),
        SIGNATURE_SCHEMA,
    )
    return signatures.select(
        "crowd",
        xxhash64("band", "combination", "signature").alias("cell"),
        *MEMBER_COLS,
        *SKETCH_COLS,
    )


def _assign_size_bands(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Split each cluster into size bands. A pair is compared in the smaller set's own band, flagged by ``is_home``.

    A set's ``slack`` is its share of the symmetric difference allowed for a pair, minus the tokens unique to it, scaled
    by the sum of the threshold's numerator and denominator.
    """
    size, (num, denom) = col("size"), threshold.as_integer_ratio()
    min_band, home_band = (
        length(F.bin(bound))
        for bound in (expr(f"(size * {num} + {denom - 1}) div {denom}"), size)
    )
    n_unique_tokens = expr("size - length(shingles) div 8")
    return members.withColumn(
        "size_bits", explode(sequence(min_band, home_band))
    ).select(
        *members.columns,
        xxhash64("crowd", "size_bits").alias("band"),
        (col("size_bits") == home_band).alias("is_home"),
        (size * (denom - num) - n_unique_tokens * (denom + num)).alias("slack"),
        xxhash64("node").alias("mark"),
    )


def _compute_band_stats(banded: DataFrame, threshold: Fraction) -> DataFrame:
    """Return stats for bands that can contain a similar pair, which differs in at most ``budget`` stored tokens."""
    band_stats = banded.groupBy("band").agg(
        F.max("is_home").alias("has_host"),
        F.max("slack").alias("most_slack"),
        bit_xor("mark").alias("everyone"),
        ceil(F.sum(col("size") + MAX_COMBINATIONS) / LANE_WEIGHT).alias("n_lanes"),
    )
    band_stats = band_stats.join(count_candidate_pairs(banded, "band"), "band").filter(
        "has_host AND most_slack >= 0 AND n_pairs > 0"
    )
    return materialize(
        band_stats.withColumn(
            "budget", expr(f"2 * most_slack div {sum(threshold.as_integer_ratio())}")
        )
    )


def _choose_band_schemes(banded: DataFrame, band_stats: DataFrame) -> DataFrame:
    """Choose a signature scheme for each band whose sets differ.

    A token's ``trait`` identifies how it splits the band: a hash of the sets that contain it, or of their complement.
    """

    def explode_tokens(batch: pa.RecordBatch) -> Columns:
        sets = _unpack_shingles(batch["shingles"])
        sizes = [len(shingles) for shingles in sets]
        return [
            *(batch[name].to_numpy().repeat(sizes) for name in ("band", "mark")),
            np.concatenate(sets),
        ]

    def choose_band_scheme(band_tokens: pa.Table) -> pa.Table:
        band_tokens, band = (
            band_tokens.sort_by("rank"),
            band_tokens.slice(0, 1).to_pylist()[0],
        )
        token_columns = (
            band_tokens[name].to_numpy() for name in ("token", "trait", "share")
        )
        witnesses, *counts = choose_scheme(
            *token_columns, band["budget"], band["n_partners"]
        )
        return pa.table(
            build_batch(
                [[value] for value in (band["band"], witnesses.tobytes(), *counts)]
            )
        )

    postings = map_blocks(
        banded.select("band", "mark", "shingles"),
        explode_tokens,
        "band bigint, mark bigint, token bigint",
    )
    token_stats = postings.groupBy("band", "token").agg(
        count("*").alias("n_holders"), bit_xor("mark").alias("holders")
    )
    informative_tokens = (
        lookup(token_stats, band_stats, "band", spread_by="token")
        .selectExpr(
            "band",
            "budget",
            "n_pairs / n_sets AS n_partners",
            "token",
            "least(holders, holders ^ everyone) AS trait",
            "least(n_holders, n_sets - n_holders) / n_sets AS share",
        )
        .filter(col("share") >= MIN_INFORMATIVE_SHARE)
    )
    top_tokens = top_k_per_group(
        informative_tokens,
        ["band"],
        [desc("share"), asc("trait"), asc("token")],
        MAX_INFORMATIVE_TOKENS,
        "rank",
    )
    build_batch = make_batch_builder(SCHEME_SCHEMA)
    return top_tokens.groupBy("band").applyInArrow(choose_band_scheme, SCHEME_SCHEMA)


def _compute_signatures(members: pa.Table, schemes: pa.Table) -> Columns:
    if not len(members):
        return [[] for _ in SIGNATURE_SCHEMA.split(",")]
    scheme = SignatureScheme()
    sets = _unpack_shingles(members["shingles"])
    for scheme_row in schemes.to_pylist():
        scheme = SignatureScheme(
            np.frombuffer(scheme_row["witnesses"], np.int64),
            scheme_row["n_parts"],
            scheme_row["n_agreeing"],
        )
    signatures = scheme.signatures(sets)
    rows, combinations = np.indices(signatures.shape).reshape(2, -1)
    member_columns = (
        members[name].to_numpy()[rows] for name in ("crowd", "band", *MEMBER_COLS)
    )
    return [
        *member_columns,
        *(word[rows] for word in compute_sketches(sets).T),
        combinations,
        signatures.ravel(),
    ]


def _unpack_shingles(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(shingles, np.int64) for shingles in packed.to_pylist()]


def _filter_by_sketch(small_cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep members whose size and sketch are close to another's, then deduplicate cells with identical members."""
    num, denom = threshold.as_integer_ratio()

    def is_candidate_pair(left: Column, right: Column) -> Column:
        hamming_distance = sum(
            bit_count(left[name].bitwiseXOR(right[name])) for name in SKETCH_COLS
        )
        distance = greatest(hamming_distance, F.abs(left["size"] - right["size"]))
        is_close = distance * (denom + num) <= (left["size"] + right["size"]) * (
            denom - num
        )
        return (left["group_id"] != right["group_id"]) & is_close

    cell_members = small_cells.groupBy("cell").agg(
        collect_list(struct(*MEMBER_COLS, *SKETCH_COLS)).alias("members")
    )
    candidates = F.filter(
        "members",
        lambda left: exists("members", lambda right: is_candidate_pair(left, right)),
    )
    distinct_cells = cell_members.select(
        sort_array(candidates).alias("members")
    ).distinct()
    return distinct_cells.select(
        xxhash64("members.node").alias("cell"), inline("members")
    ).select("cell", *MEMBER_COLS)
