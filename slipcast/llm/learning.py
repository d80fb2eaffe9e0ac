"""Shared utilities for the text classifiers: bounded training samples, a sparse matrix and an optimizer."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from slipcast.functions.draws import random_fraction
from slipcast.llm.words import lengths_to_offsets, concat_ranges
from slipcast.sources.scratch import materialize

SPARSE_ROW_SCHEMA = "features array<int>, values array<float>"


def get_valid_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per labelled ``doc_id`` in ``docs``.

    Values other than 0 and 1 are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    return materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )


def sample_ids(ids: DataFrame, max_rows: int, salt: str) -> DataFrame:
    """Return a deterministic uniform sample of ``max_rows`` rows, or all rows if there are fewer.

    ``ids`` must be unique by ``doc_id``.
    """
    random_value = random_fraction(["doc_id"], salt)
    # Prefilter to an oversized sample so the exact limit sees few rows, regardless of the partition count.
    candidates = ids.filter(random_value * ids.count() < 2 * max_rows + 100)
    return candidates.orderBy(random_value, "doc_id").limit(max_rows)


def fetch_sample(docs: DataFrame, sampled_ids: DataFrame) -> DataFrame:
    """Join the output of ``sample_ids`` to ``docs``, deduplicating by ``doc_id`` and keeping the row that sorts last."""
    value_cols = [name for name in docs.columns if name != "doc_id"]
    joined = docs.join(broadcast(sampled_ids), "doc_id")
    return (
        joined.groupBy(*sampled_ids.columns)
        .agg(F.max(struct(*value_cols)).alias("row"))
        .select(*sampled_ids.columns, "row.*")
    )


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix. Row ``i`` holds the next ``lengths[i]`` entries of ``features`` and ``values``."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_cells(
        cls, n_rows: int, rows: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> SparseRows:
        order = np.argsort(rows, kind="stable")
        return cls(
            np.bincount(rows, minlength=n_rows),
            features[order].astype(np.int32),
            np.float32(values[order]),
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> SparseRows:
        features = table["features"].combine_chunks()
        values = table["values"].combine_chunks()
        return cls(
            features.value_lengths().to_numpy(),
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_columns(self) -> list[pa.ListArray]:
        return [
            pa.ListArray.from_arrays(self.offsets, entries)
            for entries in (self.features, self.values)
        ]

    @cached_property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def take(self, rows: np.ndarray) -> SparseRows:
        indices = concat_ranges(self.offsets[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows], self.features[indices], self.values[indices]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per feature."""
        return np.bincount(
            self.rows, self.values * weights[self.features], len(self.lengths)
        )

    def dot_transposed(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one entry per row."""
        return np.bincount(
            self.features, self.values * row_weights[self.rows], n_features
        )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single parameter array in place."""

    def __init__(self, parameters: np.ndarray, epsilon: float):
        self.parameters = parameters
        self.epsilon = epsilon
        self.mean = np.zeros_like(parameters)
        self.square = np.zeros_like(parameters)
        self.n_steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.n_steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        denominator = np.sqrt(self.square / (1 - 0.999**self.n_steps)) + self.epsilon
        self.parameters -= (
            learning_rate / (1 - 0.9**self.n_steps) * self.mean / denominator
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
