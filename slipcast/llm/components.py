"""Connected components for large edge lists in which most edges are redundant."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slipcast.llm.blocks import Columns, make_batch_builder, materialize_blobs
from slipcast.operators.graphs import connected_groups

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node bigint, other bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``group_id``, the smallest node in its component. That root node has no row.

    Each partition is first contracted to star graphs, which saves most iterations of the distributed algorithm.
    """
    build_batch = make_batch_builder(EDGE_SCHEMA)

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield build_batch(
                build_star_edges(
                    *(
                        column.to_numpy()
                        for column in pa.Table.from_batches(buffered).columns
                    )
                )
            )

    edges = materialize_blobs(edges)
    n_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    return connected_groups(
        edges.coalesce(n_partitions).mapInArrow(contract_partition, EDGE_SCHEMA)
    ).withColumnRenamed("id", "node")


def build_star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
