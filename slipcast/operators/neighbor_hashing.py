"""Approximate nearest neighbor search by locality-sensitive hashing (LSH), with an adaptive number of hash tables.

Each table projects the rows onto a few seeded Gaussian directions over all features (Datar et al., 2004). Distances
between feature rows span many orders of magnitude, so no single bucket width works. Instead, the projections' bits are
interleaved into a Z-order code, which sorts the rows by their hashes at every width at once (Tao et al., 2009), and the
sorted rows are split into equal-sized buckets. Rows are compared only within a bucket, so dense clusters cause no skew.

The true neighbors of a small sample of *probes* are computed by brute force. Tables are added until the probes' recall
exceeds the target by a confidence margin. If ``MAX_TABLES`` tables are not enough, it falls back to exact search.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    stddev_pop,
)

from slipcast.functions.draws import SEED, random_fraction, hash_keys
from slipcast.functions.sparse import SparseRows
from slipcast.operators.joins import union_all
from slipcast.operators.neighbor_index import (
    with_default_space,
    run_exact_search,
    apply_per_group,
    search_schema,
    search_tile,
)
from slipcast.operators.ranking import with_row_number, top_k_per_group
from slipcast.sources.scratch import materialize

BUCKET_ROWS = 256
N_PROJECTIONS = 8
# Projections are 64-bit fixed-point numbers with this many fractional bits.
FRACTION_BITS = 15
FIRST_TABLES, MAX_TABLES = 2, 64
N_PROBES = 400
SCAN_BLOCK_ROWS = 2048
# Number of standard errors by which the probes' recall must exceed the target.
CONFIDENCE_Z_SCORE = 3


class LshResult(NamedTuple):
    """Search records in the ``run_exact_search`` format, the number of hash tables used and the probes' ``recall``."""

    searches: DataFrame
    n_tables: int
    recall: float


def run_lsh_search(
    points: DataFrame, k: int, recall: float, seed: int = SEED
) -> LshResult:
    """Search ``points`` (see ``run_exact_search``), doubling the number of hash tables until ``recall`` is reached."""
    n_points = points.count()
    entries = with_default_space(points).withColumn("radius", lit(math.inf))
    is_probe = random_fraction(["id"], "probes", seed) * n_points < N_PROBES
    true_neighbors = select_top_k_neighbors(
        _brute_force_search(entries.filter(is_probe), entries, n_points, k), k
    )
    kth_distances = materialize(
        true_neighbors.groupBy("id").agg(F.max("distance").alias("limit"))
    )

    searches, table_ids = [], range(FIRST_TABLES)
    while table_ids.stop <= MAX_TABLES:
        searches.append(
            materialize(_search_hash_tables(entries, n_points, table_ids, k, seed))
        )
        estimated_recall, std_error = _estimate_recall(
            select_top_k_neighbors(union_all(searches).filter(is_probe), k),
            kth_distances,
        )
        if estimated_recall - CONFIDENCE_Z_SCORE * std_error >= recall:
            return LshResult(union_all(searches), table_ids.stop, estimated_recall)
        table_ids = range(table_ids.stop, 2 * table_ids.stop)
    return LshResult(run_exact_search(points, k), table_ids.start, 1.0)


def select_top_k_neighbors(searches: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest distinct candidates per ``id``, as ``neighbor``, ``distance`` and ``neighbor_rank``."""
    candidates = searches.select("id", inline("found")).repartition("id").distinct()
    return top_k_per_group(
        candidates, ["id"], ["distance", "neighbor"], k, "neighbor_rank"
    )


def _brute_force_search(
    probes: DataFrame, entries: DataFrame, n_points: int, k: int
) -> DataFrame:
    """Compare the probes with all entries, one block at a time."""
    n_blocks = n_points // SCAN_BLOCK_ROWS + 1
    replicated_probes = probes.repartition(min(n_blocks, N_PROBES), "key").withColumn(
        "cell", explode(sequence(lit(0).cast("bigint"), lit(n_blocks - 1)))
    )
    blocks = entries.withColumn("cell", pmod("key", lit(n_blocks)))
    return apply_per_group(
        replicated_probes,
        ["cell"],
        partial(search_tile, k),
        search_schema(entries),
        blocks.toDF(*blocks.columns),
    )


def _estimate_recall(
    neighbors: DataFrame, kth_distances: DataFrame
) -> tuple[float, float]:
    """Return the mean fraction of each probe's results that are true neighbors, and the standard error of that mean."""
    is_true_neighbor = col("distance") <= col("limit") * (1 + 1e-12)
    probe_recalls = (
        neighbors.join(kth_distances, "id")
        .groupBy("id")
        .agg(avg(is_true_neighbor.cast("int")).alias("share"))
    )
    mean, stddev, n_probes = probe_recalls.agg(
        avg("share"), stddev_pop("share"), count("*")
    ).first()
    return (mean, stddev / math.sqrt(n_probes)) if n_probes else (1.0, 0.0)


def _search_hash_tables(
    entries: DataFrame, n_points: int, table_ids: range, k: int, seed: int
) -> DataFrame:
    @arrow_udf("binary")
    def z_order_udf(features: pa.Array, table_id: pa.Array) -> pa.Array:
        return _compute_z_order_codes(
            SparseRows.from_arrow(features), table_id.to_numpy(), seed
        )

    hashed = entries.withColumn("table", explode(lit(list(table_ids)))).withColumn(
        "code", z_order_udf("features", "table")
    )
    n_buckets = max(1, n_points // max(BUCKET_ROWS, k + 1))
    bucket_id = expr(f"cast(place AS decimal(19)) * {n_buckets} div {max(n_points, 1)}")
    bucketed = (
        with_row_number(hashed, ["table", "code", "key"], "place", start=0)
        .withColumn("cell", bucket_id)
        .drop("code")
    )
    return apply_per_group(
        bucketed,
        ["cell"],
        lambda bucket: search_tile(k, bucket, bucket),
        search_schema(entries),
    )


def _compute_z_order_codes(
    rows: SparseRows, table_ids: np.ndarray, seed: int
) -> pa.Array:
    """Interleave the bits of each row's randomly shifted projections for its hash table, most significant first."""
    row_indices = rows.entry_rows()
    projections = np.empty((rows.n_rows, N_PROJECTIONS), ">i8")
    for i in range(N_PROJECTIONS):
        salts = hash_keys(table_ids.astype(np.int64) * N_PROJECTIONS + i, seed)
        dot_products = np.bincount(
            row_indices,
            rows.values * _hash_to_gaussians(rows.features, salts[row_indices]),
            rows.n_rows,
        )
        projections[:, i] = (
            np.ldexp(dot_products, FRACTION_BITS)
            .clip(-(2.0**62), 2.0**62)
            .astype(np.int64)
            + salts
        )
    bits = np.unpackbits(projections.view(np.uint8)).reshape(
        rows.n_rows, N_PROJECTIONS, 64
    )
    buffers = [None, pa.py_buffer(np.packbits(bits.swapaxes(1, 2)))]
    return pa.Array.from_buffers(
        pa.binary(8 * N_PROJECTIONS), rows.n_rows, buffers
    ).cast(pa.binary())


def _hash_to_gaussians(features: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash each feature and salt to a standard normal value (Box-Muller), to avoid storing projection vectors."""
    hashes = hash_keys(features, salts)
    u1, u2 = (
        ((bits >> 12) + 0.5) / 2**52 + 0.5
        for bits in (hashes, hash_keys(hashes, salts))
    )
    return np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2)
