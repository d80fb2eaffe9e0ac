"""Euclidean nearest neighbor search over sparse feature rows, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    map_filter,
    map_from_entries,
    sort_array,
    struct,
    var_pop,
    when,
    xxhash64,
)

from slipcast.operators.joins import lookup
from slipcast.operators.neighbor_hashing import run_lsh_search, select_top_k_neighbors
from slipcast.operators.neighbor_index import TILE_ROWS, run_exact_search
from slipcast.session import ship_package
from slipcast.sources.scratch import materialize


def find_nearest_neighbors(
    df: DataFrame,
    ids: Sequence[str],
    k: int,
    *,
    weights: DataFrame | None = None,
    recall: float = 1,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``k`` nearest other rows as ``ids``, neighbor_rank, ``neighbor`` (an id struct) and distance.

    ``weights`` has ``feature_index`` and ``weight`` columns and scales the features before the search; missing weights
    default to 1. A ``recall`` below 1 uses locality-sensitive hashing (LSH), and only that fraction of the results is
    guaranteed to be true neighbors. Distances are exact either way. ``df`` must have unique ids and should be
    materialized, as it is read more than once.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1.")
    points = to_points(df, ids, weights)
    searches = (
        run_exact_search(points, k, tile_rows)
        if recall == 1
        else run_lsh_search(points, k, recall).searches
    )
    return select_top_k_neighbors(searches, k).select(
        "id.*", "neighbor_rank", "neighbor", "distance"
    )


def to_points(
    df: DataFrame, ids: Sequence[str], weights: DataFrame | None = None
) -> DataFrame:
    """Convert rows to the search input schema: ``id``, its hash as ``key``, and the weighted non-zero ``features``."""
    ship_package(df.sparkSession)
    points = df.select(
        struct(*ids).alias("id"), xxhash64(*ids).alias("key"), "features"
    )
    if weights is not None:
        index = col("feature_index")
        exploded = points.select(
            "id", "key", explode_outer("features").alias("feature_index", "value")
        )
        weighted = when(
            index.isNotNull(),
            struct(index, col("value") * coalesce("weight", lit(1.0))),
        )
        points = materialize(
            lookup(exploded, weights, "feature_index", "left", spread_by="key")
            .groupBy("id", "key")
            .agg(map_from_entries(sort_array(collect_list(weighted))).alias("features"))
        )
    return points.withColumn(
        "features", map_filter("features", lambda _, value: value != 0)
    )


def compute_standardization_weights(df: DataFrame) -> DataFrame:
    """Return weights that scale each feature of ``df`` to unit standard deviation. Constant features are omitted."""
    n_rows, value = df.count(), col("value")
    density = count(value) / n_rows
    variance = density * (var_pop(value) + (1 - density) * avg(value) ** 2)
    has_variance = (F.min(value) < F.max(value)) | (density < 1)
    nonzero = df.select(explode("features").alias("feature_index", "value")).filter(
        value != 0
    )
    return materialize(
        nonzero.groupBy("feature_index")
        .agg(when(has_variance, variance**-0.5).alias("weight"))
        .dropna()
    )
