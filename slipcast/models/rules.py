"""Export a fitted model as a human-readable table of decision rules."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, when, zeroifnull

from slipcast.models.delay_model import DelayModel
from slipcast.models.scoring import count_rows_per_leaf
from slipcast.models.stages import build_node_table
from slipcast.operators.encoding import get_predictors
from slipcast.operators.joins import lookup


def extract_tree_rules(model: DelayModel, df: DataFrame) -> DataFrame:
    """Return one row per ``tree_no`` and ``node_no``, with ``n_rows`` counting the rows of ``df`` that reach the node.

    The root is node 1, and node k has children 2k and 2k + 1. Split nodes have a ``feature`` name, a ``gain`` and a
    ``threshold`` below which rows go to the left child. Leaves have a ``leaf_value``.
    """
    path_to_root = expr(
        "transform(sequence(0, length(bin(node)) - 1), n_up -> shiftright(node, n_up))"
    )
    path_counts = count_rows_per_leaf(df, model.ensemble).withColumn(
        "node", explode(path_to_root)
    )
    node_counts = path_counts.groupBy("tree", "node").agg(
        F.sum("n_rows").alias("n_rows")
    )

    # Stored thresholds are inclusive upper bounds for the left child; convert them to exclusive bounds.
    nodes = model.ensemble.nodes.copy()
    nodes["threshold"] = np.nextafter(nodes["threshold"], np.inf)
    table = build_node_table(df.sparkSession, model.ensemble._replace(nodes=nodes))
    table = table.withColumnRenamed("feature", "feature_index")
    feature_names = get_predictors(model.used_vocabulary)
    named_nodes = lookup(
        table, feature_names, "feature_index", "left", spread_by="tree"
    )
    is_split = col("feature_index") >= 0
    return named_nodes.join(node_counts, ["tree", "node"], "left").select(
        col("tree").alias("tree_no"),
        col("node").alias("node_no"),
        zeroifnull("n_rows").alias("n_rows"),
        "feature",
        *[when(is_split, col(name)).alias(name) for name in ("threshold", "gain")],
        when(~is_split, col("value")).alias("leaf_value"),
    )
