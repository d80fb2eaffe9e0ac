"""Exact nearest neighbor search with a distributed k-d tree.

1. All rows start in one *cell*. Each round partitions every oversized cell into up to ``FAN_OUT`` children, by median
   splits on the widest axis of a sample. The leaf cells are the *tiles*. Many identical rows simply span many tiles.
2. Each row finds its neighbors in its own tile. The distance to the farthest of them is its search radius.
3. The row is then routed down through the cells' bounding boxes, and searches only the tiles that could contain a
   strictly closer row. Within a tile, the tree continues down to single rows.

Distances are usually dominated by the totals, then by the shares among rows with similar totals. In a dense cluster
(*crowd*) of rows with nearly equal totals the epics matter too, but there are too many to use as axes. Such rows are
therefore indexed in several *spaces*, which the first splits separate. Each pair of them is handled in the space of its
rarest common epic, or in ``CROWD_APART`` if it has none. Each space can thus assume that two rows share no rarer epic,
which allows pruning even for a frequent epic. All other rows are in ``LONERS``, and are compared with the dense rows in
``CROWD_FOR_LONERS``. Classifying a row as dense affects only the cost of the search, never the distances.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    pmod,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from slipcast.functions.draws import random_fraction
from slipcast.functions.kd_tree import NO_CHILD, KdTree, Splits
from slipcast.operators.joins import lookup, union_all, materialize_with_stats
from slipcast.operators.neighbor_tiles import (
    CROWD_APART,
    CROWD_FOR_LONERS,
    LONERS,
    N_AXES,
    ROUNDING_TOLERANCE,
    IndexEntries,
    TileSearch,
    min_box_distances,
    widest_axes,
)
from slipcast.sources.scratch import materialize

TILE_ROWS = 1024
FAN_OUT = 64
SAMPLE_ROWS = 64 * FAN_OUT
# A cell id encodes its path from the root, and 64 bits fit only this many levels.
MAX_ROUNDS = 10
# Sizes estimated from a sample target less than capacity, so that sampling error rarely forces another round.
TARGET_FILL_RATIO = 0.7
# Approximate maximum number of rows in one batch of a cell, which bounds the task size for hot cells.
PARTY_ROWS = 8192
# A grid square of the totals is dense if it has more rows than this. Rows with very many epics never count as dense.
CROWD_ROWS = 256
CROWD_WIDTH = 32
MAX_CROWD_FEATURES = 128
ENTRY_COLUMNS = ("id", "key", "features", "space", "n_rarer")
# Each task sorts its records by these columns, so that tie-breaking does not depend on shuffle order.
ENTRY_KEYS = ("key", "space", "cell")
SPLIT_PLAN_SCHEMA = "cell bigint, count bigint, axes array<bigint>, thresholds array<double>, lefts array<bigint>"


def run_exact_search(
    points: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return one record per index entry and searched tile: ``id``, ``n_compared``, ``n_boxes`` and ``found``.

    ``points`` must have a unique ``id``, its hash as ``key``, and ``features`` without zeros. They are scanned a few
    times.
    """
    entries, has_dense_clusters = _entries(points)
    tiled, depth = _assign_tiles(entries, tile_rows)
    result_schema = search_schema(points)
    corner_type = ArrayType(DoubleType())
    schema = StructType([*tiled.drop("id").schema, *result_schema]).add(
        "radius", "double"
    )
    local_results = apply_per_group(
        tiled,
        ["cell"],
        partial(_search_own_tile, k),
        schema.add("low", corner_type).add("high", corner_type),
    )
    if not depth:
        return local_results.select(*result_schema.names)

    local_results = materialize(local_results)
    parent_cell = expr(f"cell div {FAN_OUT}").alias("cell")
    levels = [local_results.dropna(subset="low").select("cell", "low", "high")]
    while len(levels) < depth:
        levels.append(
            materialize(
                levels[-1]
                .groupBy(parent_cell)
                .agg(
                    _bounding_box_corner("low", least),
                    _bounding_box_corner("high", greatest),
                )
            )
        )

    radius = (
        F.min("radius").over(Window.partitionBy("key"))
        if has_dense_clusters
        else col("radius")
    )
    queries = local_results.select(
        *ENTRY_COLUMNS, radius.alias("radius"), col("cell").alias("home"), _root_cell()
    ).where("radius > 0")
    cell_sizes = materialize_with_stats(local_results.groupBy(_root_cell()).count())
    for boxes in reversed(levels):
        child_boxes = boxes.select(
            parent_cell, col("cell").alias("child"), "low", "high"
        )
        queries = _cogroup_in_batches(
            _join_cell_sizes(queries, cell_sizes),
            _join_cell_sizes(child_boxes, cell_sizes),
            _route_to_children,
            queries.schema,
        )
        queries = materialize(
            queries.where("cell != home") if boxes is levels[0] else queries
        )
        cell_sizes = materialize_with_stats(queries.groupBy("cell").count())
    cross_tile_results = _cogroup_in_batches(
        _join_cell_sizes(queries, cell_sizes),
        _join_cell_sizes(tiled, cell_sizes),
        partial(search_tile, k),
        result_schema,
    )
    return local_results.select(*result_schema.names).union(cross_tile_results)


def with_default_space(points: DataFrame) -> DataFrame:
    return points.withColumns({"space": lit(LONERS).cast("bigint"), "n_rarer": lit(0)})


def search_schema(points: DataFrame) -> StructType:
    """Return the output schema of ``search_tile``."""
    id_type = points.schema["id"].dataType
    neighbors_type = ArrayType(
        StructType().add("neighbor", id_type).add("distance", "double")
    )
    return (
        StructType()
        .add("id", id_type)
        .add("n_compared", "long")
        .add("n_boxes", "long")
        .add("found", neighbors_type)
    )


def search_tile(k: int, seekers: pa.Table, members: pa.Table) -> pa.Table:
    """For each query row in ``seekers``, find the ``k`` nearest ``members`` within its squared ``radius``."""
    search = TileSearch(
        IndexEntries.from_arrow(seekers),
        IndexEntries.from_arrow(members),
        k,
        seekers["radius"].to_numpy(),
    )
    return pa.table(_build_search_result(search, seekers, members))


def apply_per_group(
    df: DataFrame,
    keys: list[str],
    func: Callable[..., pa.Table],
    schema: StructType,
    *other_dfs: DataFrame,
) -> DataFrame:
    """Apply ``func`` to each group of ``df``, cogrouped with one other DataFrame if given, and select columns by name.

    The groups are small but compute-heavy, so an explicit repartition stops Spark from coalescing them into one task.
    """
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = [
        input_df.repartition(n_partitions, *keys).groupBy(*keys)
        for input_df in (df, *other_dfs)
    ]

    def apply_sorted(*tables: pa.Table) -> pa.Table:
        tables = [
            table.sort_by(
                [
                    (name, "ascending")
                    for name in ENTRY_KEYS
                    if name in table.column_names
                ]
            )
            for table in tables
        ]
        return func(*tables).select(arrow_schema.names).cast(arrow_schema)

    if other_dfs:
        return (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(lambda left, right: apply_sorted(left, right), schema)
        )
    return grouped[0].applyInArrow(lambda group: apply_sorted(group), schema)


def _root_cell() -> Column:
    return lit(0).cast("bigint").alias("cell")


def _entries(points: DataFrame) -> tuple[DataFrame, bool]:
    """Return one index entry per point and space, and whether any dense cluster exists."""
    # The small offset keeps round durations off the grid boundaries.
    grid_key = xxhash64(
        *[
            rint((zeroifnull(col("features")[axis]) + 2) / CROWD_WIDTH)
            for axis in (0, 1)
        ]
    )
    dense_squares = (
        points.groupBy(grid_key.alias("square"))
        .count()
        .where(col("count") > CROWD_ROWS)
    )
    if dense_squares.isEmpty():
        return with_default_space(points), False

    flagged = lookup(
        points.withColumn("square", grid_key),
        materialize(dense_squares),
        "square",
        "left",
        spread_by="key",
    )
    is_dense = col("count").isNotNull() & (size("features") <= MAX_CROWD_FEATURES)
    flagged = materialize(flagged.select(*points.columns, is_dense.alias("in_crowd")))
    entries = union_all(
        [
            with_default_space(flagged.where("NOT in_crowd")),
            _build_inverted_index_entries(flagged.where("in_crowd")),
        ]
    )
    return materialize(entries.select(*ENTRY_COLUMNS)), True


def _build_inverted_index_entries(points: DataFrame) -> DataFrame:
    """Build two entries per point plus one per shared epic. Features are reordered to list epics first, rarest first."""
    epic_values = points.select("id", explode("features").alias("epic", "value")).where(
        col("epic") >= N_AXES
    )
    with_counts = lookup(
        epic_values,
        epic_values.groupBy("epic").agg(count("*").alias("n_uses")),
        "epic",
        spread_by="id",
    )
    sorted_epics = with_counts.groupBy("id").agg(
        sort_array(collect_list(struct("n_uses", "epic", "value")))
    )
    with_epics = points.join(
        sorted_epics.toDF("id", "epics").hint("merge"), "id", "left"
    )

    def make_entry(space: Column, n_rarer: Column) -> Column:
        return struct(space.cast("bigint").alias("space"), n_rarer.alias("n_rarer"))

    epics = coalesce("epics", array())
    axis_features = map_filter("features", lambda index, _: index < N_AXES)
    base_entries = array(
        make_entry(lit(CROWD_FOR_LONERS), lit(0)),
        make_entry(lit(CROWD_APART), size(epics)),
    )
    epic_entries = transform(
        epics,
        lambda epic, position: when(
            epic["n_uses"] > 1, make_entry(epic["epic"], position)
        ),
    )
    features = map_concat(map_from_arrays(epics["epic"], epics["value"]), axis_features)
    spaces = concat(base_entries, array_compact(epic_entries))
    return with_epics.select("id", "key", features.alias("features"), inline(spaces))


def _assign_tiles(entries: DataFrame, tile_rows: int) -> tuple[DataFrame, int]:
    """Return the entries with their tile id as ``cell``, and the number of partitioning rounds."""
    entries = entries.select(*ENTRY_COLUMNS, _root_cell())
    for depth in range(MAX_ROUNDS + 1):
        oversized_cells = (
            entries.groupBy("cell").count().where(col("count") > tile_rows)
        )
        if oversized_cells.isEmpty():
            return entries, depth
        with_sizes = _join_cell_sizes(
            entries, materialize_with_stats(oversized_cells), "left"
        )
        to_split = with_sizes.where("count IS NOT NULL")
        unsplit = with_sizes.where("count IS NULL").drop("count")
        sample = to_split.where(
            random_fraction(["key", "space"], f"round {depth}") * col("count")
            < SAMPLE_ROWS
        )
        plans = apply_per_group(
            sample,
            ["cell"],
            partial(_plan_splits, tile_rows),
            StructType.fromDDL(SPLIT_PLAN_SCHEMA),
        )
        reassigned = _cogroup_in_batches(
            to_split, plans, _apply_split_plan, entries.schema
        )
        entries = materialize(
            reassigned.unionByName(unsplit.withColumn("cell", col("cell") * FAN_OUT))
        )
    raise ValueError("Some rows cannot be told apart; their ids must be distinct.")


def _join_cell_sizes(
    df: DataFrame, cell_sizes: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup(
        df, cell_sizes, "cell", how, spread_by="key" if "key" in df.columns else "child"
    )


def _cogroup_in_batches(
    left: DataFrame, right: DataFrame, func: Callable[..., pa.Table], schema: StructType
) -> DataFrame:
    """Cogroup by ``cell``, salting its ``count`` left rows into batches and replicating its right rows to each batch."""
    n_batches = ceil(col("count") / PARTY_ROWS)
    left = left.withColumn("party", pmod(xxhash64("key", "space"), n_batches))
    right = right.withColumn("party", explode(sequence(lit(0), n_batches - 1)))
    return apply_per_group(
        left, ["cell", "party"], func, schema, right.toDF(*right.columns)
    )


def _bounding_box_corner(name: str, reducer: Callable[..., Column]) -> Column:
    """Return an aggregate for one corner of the minimum bounding box of a cell's children."""
    corners = collect_list(name)
    return aggregate(
        corners,
        corners[0],
        lambda acc, corner: zip_with(acc, corner, lambda x, y: reducer(x, y)),
    ).alias(name)


def _plan_splits(tile_rows: int, sample: pa.Table) -> pa.Table:
    """Choose a cell's splits from the largest internal nodes of a k-d tree built on its sample."""
    sample_fraction = len(sample) / sample["count"][0].as_py()
    leaf_size = (
        tile_rows
        if sample_fraction == 1
        else max(TARGET_FILL_RATIO * tile_rows * sample_fraction, len(sample) / FAN_OUT)
    )
    tree = KdTree.build(IndexEntries.from_arrow(sample).points, widest_axes, leaf_size)
    weights = tree.sizes * (tree.splits.lefts != NO_CHILD)
    is_selected = (np.argsort(-weights, stable=True).argsort() < FAN_OUT - 1) & (
        weights > 0
    )
    splits = {
        name: [field] for name, field in tree.splits.top(is_selected)._asdict().items()
    }
    return pa.table(
        {"cell": sample["cell"][:1], "count": sample["count"][:1], **splits}
    )


def _apply_split_plan(entries: pa.Table, plan: pa.Table) -> pa.Table:
    splits = Splits(*(plan[name][0].values.to_numpy() for name in Splits._fields))
    child_indices = (np.cumsum(splits.lefts == NO_CHILD) - 1)[
        splits.leaves_of(IndexEntries.from_arrow(entries).points)
    ]
    return _replace_cell_column(
        entries, entries["cell"].to_numpy() * FAN_OUT + child_indices
    )


def _route_to_children(seekers: pa.Table, boxes: pa.Table) -> pa.Table:
    """Replicate each query row to every ``child`` whose bounding box is within its search radius."""
    entries = IndexEntries.from_arrow(seekers)
    radii = seekers["radius"].to_numpy() * (1 - ROUNDING_TOLERANCE)
    corners = zip(*(boxes[name].to_numpy() for name in ("low", "high")))
    child_indices, query_indices = np.nonzero(
        [
            min_box_distances(entries.points, entries.sought, *box) < radii
            for box in corners
        ]
    )
    return _replace_cell_column(
        seekers.take(query_indices), boxes["child"].to_numpy()[child_indices]
    )


def _replace_cell_column(entries: pa.Table, cell_ids: np.ndarray) -> pa.Table:
    return entries.drop_columns("cell").append_column("cell", pa.array(cell_ids))


def _search_own_tile(k: int, tile: pa.Table) -> pa.Table:
    """Return the tile's entries with their local neighbors and squared radius. The first row holds the bounding box."""
    entries = IndexEntries.from_arrow(tile)
    search = TileSearch(entries, entries, k, np.full(len(tile), np.inf))
    corners = {"low": entries.points.min(axis=0), "high": entries.points.max(axis=0)}
    box_columns = {
        name: [corner] + [None] * (len(tile) - 1) for name, corner in corners.items()
    }
    tile_columns = dict(zip(tile.column_names, tile.columns))
    return pa.table(
        {
            **tile_columns,
            **_build_search_result(search, tile, tile),
            "radius": search.distances[:, -1],
            **box_columns,
        }
    )


def _build_search_result(
    search: TileSearch, seekers: pa.Table, members: pa.Table
) -> dict:
    counts = {"n_compared": search.n_compared, "n_boxes": search.n_boxes}
    return {"id": seekers["id"], **counts, "found": search.found(members["id"])}
