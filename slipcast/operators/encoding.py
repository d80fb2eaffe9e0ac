"""Assign each category a fixed feature index, and encode issues and feature rows with those indexes.

The vocabulary has one row per epic, so it grows with the data. It is kept as a DataFrame and applied with joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_prepend,
    array_repeat,
    col,
    concat_ws,
    create_map,
    flatten,
    lit,
    map_concat,
    map_keys,
    map_values,
    regexp_replace,
    when,
    zip_with,
)

from slipcast.functions.effort import EFFORT_COLS, late_label
from slipcast.operators.features import (
    ATTRIBUTES,
    CATEGORY_KEYS,
    EPIC,
    ROW_KEYS,
    ATTRIBUTES_WITH_STATUS,
    feature_name,
    with_feature_values,
    collect_feature_rows,
    is_total_row,
)
from slipcast.operators.joins import lookup, union_all
from slipcast.operators.ranking import with_row_number
from slipcast.session import map_concurrently
from slipcast.sources.scratch import materialize, create_small_df

# A Parquet writer holds metadata per column and row group until its task ends, and wide tables have few rows per group.
WIDE_CELLS_PER_TASK = 2**25


def fit_vocabulary(aggregates: DataFrame) -> DataFrame:
    """Return one row per observed category: attribute, category, feature_index, n_issues and column_name.

    Indexes start after the two effort totals and are grouped by attribute. Strings sort by code point, epics numerically.
    """
    categories = (
        aggregates.filter(~is_total_row())
        .groupBy(*CATEGORY_KEYS, EPIC)
        .agg(F.sum("n_issues").alias("n_issues"))
    )
    sort_keys = [
        array_position(lit(list(ATTRIBUTES_WITH_STATUS)), col("attribute")),
        EPIC,
        "category",
    ]
    indexed = with_row_number(
        categories, sort_keys, "feature_index", start=len(EFFORT_COLS)
    )
    return indexed.select(
        *CATEGORY_KEYS, "feature_index", "n_issues", _column_name().alias("column_name")
    )


def _column_name() -> Column:
    """Build a case-insensitively unique column name from ASCII letters, digits and underscores.

    Ids and capitalised words cannot collide and are left unchanged; other names are suffixed with the feature index.
    """
    sanitized = regexp_replace(feature_name(), "[^A-Za-z0-9_]", "_")
    is_collision_free = col("category").rlike(r"\A[A-Z0-9][a-z0-9]*\z")
    return when(is_collision_free, sanitized).otherwise(
        concat_ws("_", sanitized, "feature_index")
    )


def get_predictors(vocabulary: DataFrame, *columns: str) -> DataFrame:
    """Return ``feature`` and ``feature_index`` for the two effort totals and every category, plus vocabulary ``columns``."""
    totals = create_small_df(
        vocabulary.sparkSession,
        enumerate(EFFORT_COLS),
        "feature_index bigint, feature string",
    )
    return union_all(
        [
            vocabulary.select(
                feature_name().alias("feature"), "feature_index", *columns
            ),
            totals,
        ]
    )


def count_predictors(vocabulary: DataFrame) -> int:
    return len(EFFORT_COLS) + vocabulary.count()


def one_hot_encode(
    facts: DataFrame, vocabulary: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Add ``<attribute>_index``, the index of the active one-hot feature, or null for a null or unseen value."""

    def materialize_indexes(attribute: str) -> DataFrame:
        categories = vocabulary.filter(col("attribute") == attribute)
        value = col("category").try_cast(facts.schema[attribute].dataType)
        return materialize(
            categories.select(value, "feature_index").toDF(
                attribute, f"{attribute}_index"
            )
        )

    # Materialize each attribute separately so Spark sees that priorities and types, unlike epics, are small enough to broadcast.
    for attribute, indexes in zip(
        attributes,
        map_concurrently(facts.sparkSession, materialize_indexes, attributes),
    ):
        facts = lookup(facts, indexes, attribute, "left", spread_by="cod_issue")
    return facts


def encode(aggregates: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return long-format features with their ``feature_index``, dropping out-of-vocabulary categories."""
    return lookup(
        with_feature_values(aggregates),
        get_predictors(vocabulary),
        "feature",
        spread_by=ROW_KEYS,
    )


def assemble_features(
    aggregates: DataFrame, vocabulary: DataFrame, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return one record per feature row: keys, n_issues, label and ``features``, a sparse map from index to value.

    Out-of-vocabulary features and those listed in ``exclude`` are omitted from the map; the label is not affected.
    """
    indexes = vocabulary.filter(~feature_name().isin(*exclude)).select(
        *CATEGORY_KEYS, "feature_index"
    )
    rows = collect_feature_rows(
        lookup(aggregates, indexes, CATEGORY_KEYS, "left", spread_by=ROW_KEYS),
        col("feature_index"),
    )
    totals = [
        create_map(lit(index), name)
        for index, name in enumerate(EFFORT_COLS)
        if name not in exclude
    ]
    features = map_concat(
        *[
            map_col.cast("map<bigint, double>")
            for map_col in (*totals, rows.shares, rows.epic_counts)
        ]
    )
    return rows.select(
        *ROW_KEYS, "n_issues", late_label().alias("label"), features.alias("features")
    )


def pivot_features(aggregates: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pivot to one record per feature row, with the two effort totals and one column per category (0 if absent).

    The schema grows with ``vocabulary``. If there are too many epics, pass a subset of it or use the long format.
    Each partition holds about ``WIDE_CELLS_PER_TASK`` cells. Pass materialized aggregates: they are read more than once.
    """
    entries = sorted(
        vocabulary.select("feature_index", *CATEGORY_KEYS, "column_name").collect()
    )
    positions = create_small_df(
        aggregates.sparkSession,
        [
            (entry.attribute, entry.category, position)
            for position, entry in enumerate(entries)
        ],
        "attribute string, category string, place int",
    )
    rows = collect_feature_rows(
        lookup(aggregates, positions, CATEGORY_KEYS, "left", spread_by=ROW_KEYS),
        col("place"),
    )
    # Spark would size the partitions from the sparse rows, which are thousands of times smaller than the dense ones.
    n_partitions = math.ceil(
        aggregates.filter(is_total_row()).count() * len(entries) / WIDE_CELLS_PER_TASK
    )
    if n_partitions > 1:
        rows = rows.repartition(
            max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism),
            *ROW_KEYS,
        )
    features = map_concat("shares", "epic_counts")
    rows = rows.withColumn(
        "cells", _to_dense_array(map_keys(features), map_values(features), len(entries))
    )
    column_exprs = [
        f"get({'counts' if entry.attribute == EPIC else 'cells'}, {position}) AS {entry.column_name}"
        for position, entry in enumerate(entries)
    ]
    return rows.withColumn("counts", col("cells").cast("array<bigint>")).selectExpr(
        *ROW_KEYS, *EFFORT_COLS, *column_exprs
    )


def _to_dense_array(positions: Column, values: Column, width: int) -> Column:
    """Build an array with ``values`` at ascending ``positions``, filling gaps with runs of zeros rather than per element."""
    lower_bounds = array_prepend(positions, -1)
    upper_bounds = array_append(positions, width)
    zero_runs = zip_with(
        lower_bounds,
        upper_bounds,
        lambda lower, upper: array_repeat(lit(0.0), upper - lower - 1),
    )
    return flatten(zip_with(zero_runs, array_append(values, 0.0), array_append))
