"""Aggregate issues into feature rows, one per release and project.

The number of epics grows with the data, so features use long format: one record per feature row and non-zero feature.
They are derived from *category aggregates*: additive counts and sums per feature row, attribute and category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    grouping,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform_values,
    when,
)

from slipcast.functions.effort import (
    EFFORT_COLS,
    effort_aggregates,
    late_label,
    overrun_seconds,
)
from slipcast.operators.joins import lookup, union_all

EPIC = "cod_epic"
STATUS = "status"
ATTRIBUTES = ("priority", "issuetype", EPIC)
ATTRIBUTES_WITH_STATUS = ("priority", STATUS, "issuetype", EPIC)
TOTAL_ATTRIBUTE = "all"

ROW_KEYS = ("cod_version", "cod_project")
CATEGORY_KEYS = ("attribute", "category")
AGGREGATE_KEYS = (*ROW_KEYS, EPIC, *CATEGORY_KEYS)
FEATURE_COLUMNS = (*ROW_KEYS, "feature", "feature_value")


def compute_overrun_labels(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the effort totals, ``overrun``, ``label`` and any ``extra_aggs`` for each feature row."""
    totals = (
        facts.dropna(subset="cod_project")
        .groupBy(*ROW_KEYS)
        .agg(*effort_aggregates(), *extra_aggs)
    )
    return with_label(totals)


def with_label(totals: DataFrame) -> DataFrame:
    """Add ``overrun`` and ``label`` to rows that have the two effort totals."""
    return totals.withColumns({"overrun": overrun_seconds(), "label": late_label()})


def aggregate_by_category(
    facts: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Count issues and sum their effort per feature row and category. ``cod_epic`` is null except in epic aggregates.

    The ``TOTAL_ATTRIBUTE`` record covers all issues of a feature row. Issues without a project are included because
    their categories belong in the vocabulary.
    """
    string_cols = [name for name in attributes if name != EPIC]
    grouping_sets = (
        [(*ROW_KEYS, *string_cols), (*ROW_KEYS, EPIC)]
        if EPIC in attributes
        else [(*ROW_KEYS, *string_cols)]
    )
    grouped = facts.groupingSets(grouping_sets, *ROW_KEYS, *string_cols, EPIC).agg(
        when(grouping(EPIC) == 1, "").alias(TOTAL_ATTRIBUTE), *effort_aggregates()
    )
    categories = [
        struct(lit(name).alias("attribute"), col(name).cast("string").alias("category"))
        for name in (TOTAL_ATTRIBUTE, *attributes)
    ]
    # Colocate a feature row's few non-epic groups while spreading its epics, which may be numerous, across partitions.
    # Neither the per-category sums nor the shares then need another shuffle.
    partitioned = grouped.repartition(*ROW_KEYS, EPIC)
    # Sorting on one numeric column is cheap and yields long ascending runs, which ``collect_feature_rows`` sorts faster.
    partitioned = partitioned.sortWithinPartitions("cod_version")
    return merge_aggregates(
        partitioned.select("*", inline(array(*categories))).dropna(subset="category")
    )


def merge_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Merge the category aggregates of disjoint sets of issues."""
    return (
        union_all(aggregates)
        .groupBy(*AGGREGATE_KEYS)
        .agg(*[F.sum(name).alias(name) for name in ("n_issues", *EFFORT_COLS)])
    )


def is_total_row() -> Column:
    return col("attribute") == TOTAL_ATTRIBUTE


def is_epic() -> Column:
    return col("attribute") == EPIC


def feature_name() -> Column:
    """Return a category's feature name, such as ``priority_High`` or ``cod_epic_7``."""
    return concat("attribute", lit("_"), "category")


def labels_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Derive the same result as ``compute_overrun_labels`` from category aggregates."""
    totals = aggregates.filter(is_total_row()).dropna(subset="cod_project")
    return with_label(totals.select(*ROW_KEYS, "n_issues", *EFFORT_COLS))


def with_feature_values(aggregates: DataFrame) -> DataFrame:
    """Add ``feature`` and ``feature_value``: the two effort totals, a count per epic and a share per other category.

    Issues with a null category still count towards the denominator of the shares.
    """
    total_issues = F.max(when(is_total_row(), col("n_issues"))).over(
        Window.partitionBy(*ROW_KEYS, EPIC)
    )

    def feature_struct(name: Column, value: Column) -> Column:
        return struct(
            name.alias("feature"), value.cast("double").alias("feature_value")
        )

    features = when(
        is_total_row(),
        array(*[feature_struct(lit(name), col(name)) for name in EFFORT_COLS]),
    ).otherwise(
        array(feature_struct(feature_name(), col("n_issues") / col("denominator")))
    )
    return (
        aggregates.dropna(subset="cod_project")
        .withColumn("denominator", when(is_epic(), 1).otherwise(total_issues))
        .select(*aggregates.columns, inline(features))
    )


def version_features(
    facts: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the feature table in long format, with ``FEATURE_COLUMNS``."""
    return with_feature_values(aggregate_by_category(facts, attributes)).select(
        *FEATURE_COLUMNS
    )


def drop_rare_epics(aggregates: DataFrame, min_rows: int = 2) -> DataFrame:
    """Drop the aggregates of epics that occur in fewer than ``min_rows`` feature rows."""
    epics = aggregates.filter(is_epic())
    frequent_epics = (
        epics.groupBy("category")
        .agg(count("cod_project").alias("n_rows"))
        .filter(col("n_rows") >= min_rows)
    )
    return aggregates.filter(~is_epic()).unionByName(
        lookup(epics, frequent_epics, "category", "semi", spread_by=ROW_KEYS)
    )


def collect_feature_rows(aggregates: DataFrame, key: Column) -> DataFrame:
    """Return one record per feature row: keys, n_issues, effort totals and the sparse maps ``shares`` and ``epic_counts``.

    ``key`` is the map key for each category; categories with a null key are dropped.
    """
    issue_count = col("n_issues")
    return (
        aggregates.dropna(subset="cod_project")
        .filter(is_total_row() | key.isNotNull())
        .groupBy(*ROW_KEYS)
        .agg(
            *[
                F.max(when(is_total_row(), col(name))).alias(name)
                for name in ("n_issues", *EFFORT_COLS)
            ],
            collect_sorted_map(key, issue_count, ~is_total_row() & ~is_epic()).alias(
                "shares"
            ),
            collect_sorted_map(key, issue_count, is_epic()).alias("epic_counts"),
        )
        .withColumn(
            "shares",
            transform_values(
                "shares", lambda _, category_count: category_count / issue_count
            ),
        )
    )


def collect_sorted_map(key: Column, value: Column, condition: Column) -> Column:
    """Aggregate the rows that match ``condition`` into a map sorted by key."""
    return map_from_entries(
        sort_array(collect_list(when(condition, struct(key, value))))
    )
