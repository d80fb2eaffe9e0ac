"""Hierarchy traversal and connected components, with an iteration count logarithmic in the longest path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    raise_error,
    struct,
    try_add,
    try_sum,
    when,
    zeroifnull,
)

from slipcast.operators.joins import lookup, union_all
from slipcast.sources.scratch import materialize


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node, given its ``id`` and ``parent``.

    A root has a null or unknown parent. Both results are null for a node that is on a cycle or leads into one.
    Uses pointer jumping: each iteration doubles the distance from an unresolved node to its tracked ancestor.
    """
    edges = materialize(
        _get_parent_edges(nodes).withColumns(
            {"depth": lit(1).cast("bigint"), "done": lit(False)}
        )
    )
    pending, n_pending = edges, edges.count()
    resolved = []
    while n_pending:
        ancestors = union_all([pending, *resolved]).select(
            col("id").alias("ancestor"),
            struct("ancestor", "depth", "done").alias("above"),
        )
        updated = materialize(
            lookup(pending, ancestors, "ancestor", "left", spread_by="id").select(
                "id",
                coalesce("above.ancestor", "ancestor").alias("ancestor"),
                (col("depth") + zeroifnull("above.depth")).alias("depth"),
                coalesce("above.done", lit(True)).alias("done"),
            )
        )
        resolved.append(updated.filter("done"))
        pending = updated.filter(~col("done"))
        prev_n_pending = n_pending
        n_pending = pending.count()
        if n_pending == prev_n_pending:
            break

    with_ancestors = nodes.select("id").join(
        union_all([pending, *resolved]), "id", "left"
    )
    is_root = col("done").isNull()
    is_resolved = col("done")
    return with_ancestors.select(
        "id",
        when(is_root, col("id")).when(is_resolved, col("ancestor")).alias("root"),
        when(is_root, 0).when(is_resolved, col("depth")).alias("depth"),
    )


def compute_subtree_sums(nodes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum the non-null ``columns`` over each node and its descendants, given nodes with ``id`` and ``parent``.

    Avoids enumerating (ancestor, descendant) pairs. In iteration k, a node holds the sum of its descendants fewer
    than 2**k steps away and propagates it to the ancestor exactly 2**k steps up. This would double-count on a cycle,
    so the nodes of a cycle instead get the sum of every node that leads into it.

    Overflow raises an error. It is propagated as null until the end, because intermediate sums may overflow on a
    cycle whose true sum does not.
    """
    sum_exprs = [
        when(count(column) == count("*"), try_sum(column)).alias(column)
        for column in columns
    ]

    def add_received_sum(column: str) -> Column:
        return try_add(
            column, when(isnull("received"), 0).otherwise(col("received")[column])
        ).alias(column)

    node_values = nodes.select("id", *columns)
    partial_sums = [node_values]
    pending = materialize(
        _get_parent_edges(nodes, *columns).withColumn("lowest", col("ancestor"))
    )
    metrics = None
    while True:
        metrics, prev_metrics = _convergence_metrics(pending), metrics
        if not metrics.n_nodes or metrics == prev_metrics:
            break
        contributions = pending.select(col("ancestor").alias("id"), *columns)
        partial_sums.append(contributions)
        received = contributions.groupBy("id").agg(struct(*sum_exprs).alias("received"))
        ancestors = pending.select(
            col("id").alias("ancestor"), struct("ancestor", "lowest").alias("above")
        )
        pending = materialize(
            lookup(pending, ancestors, "ancestor", spread_by="id")
            .join(received, "id", "left")
            .withColumn("lowest", least("lowest", "above.lowest"))
            .select("id", "above.ancestor", *map(add_received_sum, columns), "lowest")
        )

    totals = union_all(partial_sums).groupBy("id").agg(*sum_exprs)
    if metrics.n_nodes:
        cycle_sums = materialize(_compute_cycle_sums(pending, node_values, sum_exprs))
        totals = totals.join(cycle_sums, "id", "anti").unionByName(cycle_sums)
    overflow_error = raise_error(
        format_string("Overflow in the sums of the subtree of %s.", "id")
    )
    return totals.withColumns(
        {column: coalesce(column, overflow_error) for column in columns}
    )


def _get_parent_edges(nodes: DataFrame, *columns: str) -> DataFrame:
    """Return the nodes whose parent exists, with that parent as ``ancestor``."""
    children = nodes.select("id", col("parent").alias("ancestor"), *columns).dropna(
        subset="ancestor"
    )
    return lookup(
        children,
        nodes.select(col("id").alias("ancestor")),
        "ancestor",
        "semi",
        spread_by="id",
    )


def _convergence_metrics(pending: DataFrame):
    """Return three metrics that never increase between iterations.

    Once none decreases, only nodes that lead into cycles remain, their ancestors are exactly the nodes on the
    cycles, and each of those has recorded the minimum id of its cycle.
    """
    return (
        pending.groupBy("ancestor")
        .agg(
            count("*").alias("n_nodes"),
            F.sum(col("lowest").cast("decimal(38, 0)")).alias("lowest"),
        )
        .agg(
            F.sum("n_nodes").alias("n_nodes"),
            count("*").alias("n_ancestors"),
            F.sum("lowest").alias("lowest"),
        )
        .first()
    )


def _compute_cycle_sums(
    pending: DataFrame, node_values: DataFrame, sum_exprs: Sequence[Column]
) -> DataFrame:
    """For each node on a cycle, return the sums over the cycle and all nodes that lead into it."""
    cycle_ids = pending.select(col("id").alias("ancestor"), col("lowest").alias("loop"))
    members = lookup(
        pending.select("id", "ancestor"), cycle_ids, "ancestor", spread_by="id"
    )
    totals = members.join(node_values, "id").groupBy("loop").agg(*sum_exprs)
    cycle_nodes = members.select(col("ancestor").alias("id"), "loop").distinct()
    return lookup(cycle_nodes, totals, "loop", spread_by="id").drop("loop")


def connected_groups(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to the minimum id of its connected component, ``group_id``.

    ``edges`` are undirected and given as two id columns. The minimum id of a component has no output row. Edges are
    rewired into stars by alternating the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("high").alias("id"), col("low").alias("group_id"))


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("high", "low")
    rewired = lookup(edges, min_neighbors, "low", "left", spread_by="high")
    return rewired.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    rewired = lookup(edges, _min_neighbors(edges), "high", spread_by="low")
    return rewired.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()
