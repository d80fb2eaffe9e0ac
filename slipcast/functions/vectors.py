"""Conversions between sparse feature maps and MLlib vectors."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType

SPARSE_VECTOR_TYPE = 0


def to_ml_vector(features: Column | str, n_features: int) -> Column:
    """Convert a map from feature index to value into a sparse MLlib vector.

    Spark has no built-in function for this, but it can parse a vector from JSON without leaving the JVM.
    """
    entries = sort_array(map_entries(features))
    fields = {
        "type": lit(SPARSE_VECTOR_TYPE),
        "size": lit(n_features),
        "indices": entries["key"],
        "values": entries["value"],
    }
    vector = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def to_sparse_map(vector: Column | str) -> Column:
    """Convert a sparse or dense MLlib vector into a map from feature index to value, dropping zeros."""
    fields = unwrap_udt(vector)
    indices = coalesce(
        fields["indices"], transform(fields["values"], lambda _, index: index)
    )
    return map_filter(
        map_from_arrays(indices.cast("array<bigint>"), fields["values"]),
        lambda _, value: value != 0,
    )
