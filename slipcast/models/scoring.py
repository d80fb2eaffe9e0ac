"""Score feature rows with fitted trees. Trees are broadcast in groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, try_divide

from slipcast.functions.sparse import SparseRows
from slipcast.models.trees import Ensemble, find_all_leaves, iter_tree_chunks
from slipcast.operators.joins import union_all
from slipcast.session import ship_package
from slipcast.sources.scratch import materialize

THRESHOLD = 0.5


def with_probability(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add the ``probability`` of label 1. Large ensembles take one extra pass over the data per additional tree group."""
    *earlier_groups, last_group = ensemble.in_groups()
    df = df.withColumn("probability", lit(0.0))
    for group in earlier_groups:
        df = materialize(_add_tree_outputs(df, group, lambda sums: sums))
    return _add_tree_outputs(df, last_group, ensemble.link)


def _add_tree_outputs(
    df: DataFrame, group: Ensemble, link_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    bc_group = _broadcast_ensemble(df.sparkSession, group)

    @arrow_udf("double")
    def add_trees(sums: pa.Array, features: pa.Array) -> pa.Array:
        return pa.array(
            link_fn(
                bc_group.value.add_outputs(
                    sums.to_numpy(), SparseRows.from_arrow(features).by_feature()
                )
            )
        )

    return df.withColumn("probability", add_trees("probability", "features"))


def predict(
    df: DataFrame, ensemble: Ensemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``probability``, and a ``prediction`` that is 1 when the probability is strictly above the threshold."""
    return with_probability(df, ensemble).withColumn(
        "prediction", (col("probability") > threshold).cast("int")
    )


def compute_staged_losses(
    df: DataFrame, booster: Ensemble, subsets: Sequence[str]
) -> DataFrame:
    """Return ``n_rows``, mean log ``loss`` and ``accuracy`` per ``subset`` and ``n_trees``, starting from 0 trees.

    Each batch is pre-aggregated within its task, which avoids emitting one record per row and tree.
    """
    bc_booster = _broadcast_ensemble(df.sparkSession, booster)

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = bc_booster.value.outputs(
                SparseRows.from_arrow(batch["features"]).by_feature()
            )
            margins = np.cumsum(np.vstack([np.zeros(len(batch)), outputs]), axis=0)
            labels = batch["label"].to_numpy()
            losses = np.logaddexp(0, margins * (1 - 2 * labels))
            is_correct = (margins > 0) == labels
            for subset in subsets:
                in_subset = batch["subset"].to_numpy(zero_copy_only=False) == subset
                yield pa.record_batch(
                    {
                        "subset": [subset] * len(margins),
                        "n_trees": np.arange(len(margins), dtype=np.int32),
                        "n_rows": np.full(len(margins), in_subset.sum()),
                        "loss": losses[:, in_subset].sum(axis=1),
                        "hits": is_correct[:, in_subset].sum(axis=1),
                    }
                )

    n_rows = F.sum("n_rows")
    return (
        df.select("subset", "label", "features")
        .mapInArrow(
            aggregate_batches,
            "subset string, n_trees int, n_rows bigint, loss double, hits bigint",
        )
        .groupBy("subset", "n_trees")
        .agg(
            n_rows.alias("n_rows"),
            try_divide(F.sum("loss"), n_rows).alias("loss"),
            try_divide(F.sum("hits"), n_rows).alias("accuracy"),
        )
    )


def count_rows_per_leaf(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return ``n_rows`` for each leaf, keyed by ``tree`` and ``node``. Leaves that no row reaches are omitted."""

    def count_batches(
        bc_group: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = SparseRows.from_arrow(batch["features"]).by_feature()
            for nodes in iter_tree_chunks(bc_group.value.nodes):
                leaves, n_rows = np.unique(
                    find_all_leaves(nodes, columns), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "tree": nodes["tree"][leaves],
                        "node": nodes["node"][leaves],
                        "n_rows": n_rows,
                    }
                )

    bc_groups = (
        _broadcast_ensemble(df.sparkSession, group) for group in ensemble.in_groups()
    )
    schema = "tree int, node int, n_rows long"
    counts = union_all(
        df.select("features").mapInArrow(partial(count_batches, bc_group), schema)
        for bc_group in bc_groups
    )
    return counts.groupBy("tree", "node").agg(F.sum("n_rows").alias("n_rows"))


def _broadcast_ensemble(spark: SparkSession, ensemble: Ensemble) -> Broadcast:
    if len(ensemble.in_groups()) > 1:
        raise ValueError(
            f"{len(ensemble.nodes)} nodes are too many to broadcast at once."
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(ensemble)
