"""Training data preparation: class weights, splits, folds, nearest neighbors and oversampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, lit, map_filter, map_values

from slipcast.functions.effort import EFFORT_COLS
from slipcast.operators import oversampling, sampling
from slipcast.operators.feature_table import FeatureTable
from slipcast.operators.features import ROW_KEYS, compute_overrun_labels
from slipcast.operators.linking import issue_facts
from slipcast.operators.neighbors import (
    find_nearest_neighbors,
    compute_standardization_weights,
)
from slipcast.operators.ranking import with_row_number
from slipcast.session import run_concurrently
from slipcast.sources.scratch import materialize
from slipcast.sources.tracker import Tracker


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the feature rows in each class (late and on time)."""
    labels = compute_overrun_labels(issue_facts(Tracker.from_folder(spark, folder)))
    return labels.groupBy("label").agg(count("*").alias("n_rows"))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature row's positive-class and balanced weights, which compensate for class imbalance."""
    rows = _load_labelled_keys(spark, folder)
    counts = sampling.class_counts(rows)
    return rows.withColumns(
        {
            "class_rows": sampling.value_by_label(counts, "bigint"),
            "positive_weight": sampling.value_by_label(
                sampling.positive_weights(counts), "double"
            ),
            "balanced_weight": sampling.value_by_label(
                sampling.balanced_weights(counts), "double"
            ),
        }
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the feature rows to a deterministic 70/30 train/test split with exact per-class proportions."""
    return sampling.stratified_split(_load_labelled_keys(spark, folder))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the feature rows to five cross-validation folds, stratified by label."""
    return sampling.stratified_folds(_load_labelled_keys(spark, folder))


def minority_neighbors(
    spark: SparkSession, folder: str, standardise: bool = False
) -> DataFrame:
    """Find the four nearest neighbors of each minority-class row within that class.

    The two effort totals dominate the distance unless ``standardise`` scales the features (see ``feature_scaling``).
    """
    return _find_minority_neighbors(spark, folder, standardise, recall=1)


def minority_neighbors_approx(
    spark: SparkSession, folder: str, standardise: bool = False, recall: float = 0.9
) -> DataFrame:
    """Approximate ``minority_neighbors`` by hashing; ``recall`` is the minimum fraction of true neighbors returned."""
    return _find_minority_neighbors(spark, folder, standardise, recall)


def smote(spark: SparkSession, folder: str, standardise: bool = False) -> DataFrame:
    """Balance the classes with SMOTE and return every row with its lineage and a summary of its features."""
    table = FeatureTable.build(Tracker.from_folder(spark, folder))
    bounds_df = table.vocabulary.groupBy("attribute").agg(
        F.min("feature_index"), F.max("feature_index")
    )
    bounds, balanced = run_concurrently(
        spark,
        bounds_df.collect,
        lambda: oversampling.smote(table.rows, standardise=standardise),
    )
    index_ranges = {attribute: (first, last) for attribute, first, last in bounds}

    def sum_features(attribute: str) -> Column:
        features = map_filter(
            "features",
            lambda index, _: index.between(*index_ranges.get(attribute, (-1, -1))),
        )
        return aggregate(map_values(features), lit(0.0), lambda acc, value: acc + value)

    summaries = materialize(
        balanced.select(
            "label",
            "copy_no",
            (col("copy_no") > 0).alias("is_synthetic"),
            *ROW_KEYS,
            *_neighbor_key_columns(),
            "gap",
            *[
                col("features")[index].alias(name)
                for index, name in enumerate(EFFORT_COLS)
            ],
            sum_features("priority").alias("priority_sum"),
            sum_features("issuetype").alias("issuetype_sum"),
            sum_features("cod_epic").alias("epic_sum"),
        )
    )
    numbered = with_row_number(
        summaries, ["label", "is_synthetic", *oversampling.SAMPLE_KEYS], "row_no"
    )
    sample_no = col("row_no") - col("label") * (summaries.count() // 2)
    return numbered.select(
        "label",
        sample_no.alias("sample_no"),
        *summaries.drop("label", "copy_no").columns,
    )


def _load_labelled_keys(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        compute_overrun_labels(issue_facts(Tracker.from_folder(spark, folder))).select(
            *ROW_KEYS, "label"
        )
    )


def _find_minority_neighbors(
    spark: SparkSession, folder: str, standardise: bool, recall: float
) -> DataFrame:
    rows = FeatureTable.build(Tracker.from_folder(spark, folder)).rows
    minority = oversampling.get_minority_rows(rows)
    weights = compute_standardization_weights(rows) if standardise else None
    neighbors = find_nearest_neighbors(
        minority, ROW_KEYS, oversampling.N_NEIGHBORS, weights=weights, recall=recall
    )
    return neighbors.select(
        *ROW_KEYS, "neighbor_rank", *_neighbor_key_columns(), "distance"
    )


def _neighbor_key_columns() -> list[Column]:
    neighbor = col("neighbor")
    return [
        neighbor["cod_version"].alias("neighbor_version"),
        neighbor["cod_project"].alias("neighbor_project"),
    ]
