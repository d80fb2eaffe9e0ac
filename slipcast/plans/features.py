"""Jobs that build the feature table in several formats and compute its labels and statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_filter,
    map_values,
    size,
    when,
    xxhash64,
)

from slipcast.functions.effort import EFFORT_COLS
from slipcast.operators import encoding, features, statistics
from slipcast.operators.feature_table import FeatureTable
from slipcast.operators.features import ATTRIBUTES, FEATURE_COLUMNS, ROW_KEYS
from slipcast.operators.joins import lookup
from slipcast.operators.linking import issue_facts, get_project_facts
from slipcast.sources.export import read_export, write_export, write_sheets
from slipcast.sources.scratch import materialize, scratch_folder
from slipcast.sources.tracker import Tracker

SKETCH_BITS = 15


def version_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main long-format table: effort totals, priority and type shares and epic counts per release and project."""
    return features.version_features(
        get_project_facts(Tracker.from_folder(spark, folder))
    )


def version_features_wide(
    spark: SparkSession,
    folder: str,
    attributes: Sequence[str] = ATTRIBUTES,
    min_epic_rows: int = 0,
) -> DataFrame:
    """Pivot the feature table to wide format, with one row per release and project and one column per feature.

    Every category gets a column, regardless of cardinality. To reduce the column count, pass fewer ``attributes`` or
    set ``min_epic_rows`` to drop epics that occur in fewer than that many feature rows.
    """
    table = FeatureTable.build(
        Tracker.from_folder(spark, folder),
        min_epic_rows=min_epic_rows,
        families=attributes,
    )
    return encoding.pivot_features(table.tallies, table.vocabulary)


def select_by_prefix(
    spark: SparkSession, folder: str, attribute: str = "priority"
) -> DataFrame:
    """Return the key columns and the wide-format columns for one attribute, such as the priority shares."""
    # Some column names end in a feature index, which depends on the category counts of the preceding attributes.
    required_attributes = ATTRIBUTES[: ATTRIBUTES.index(attribute) + 1]
    table = FeatureTable.build(
        Tracker.from_folder(spark, folder), families=required_attributes
    )
    return encoding.pivot_features(
        table.tallies, table.vocabulary.filter(col("attribute") == attribute)
    ).drop(*EFFORT_COLS)


def overrun_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the training label (whether time spent exceeds the estimate) and the overrun per release and project."""
    return features.compute_overrun_labels(
        issue_facts(Tracker.from_folder(spark, folder))
    )


def version_time_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return estimated and spent seconds per release and project, sorted by key."""
    return (
        overrun_label(spark, folder).select(*ROW_KEYS, *EFFORT_COLS).orderBy(*ROW_KEYS)
    )


def priority_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of issues by priority for each feature row."""
    return _compute_shares(
        get_project_facts(Tracker.from_folder(spark, folder)), "priority"
    )


def issuetype_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of issues by type for each feature row."""
    return _compute_shares(
        get_project_facts(Tracker.from_folder(spark, folder)), "issuetype"
    )


def status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of issues by status for each feature row. Models do not use status by default."""
    return _compute_shares(
        get_project_facts(Tracker.from_folder(spark, folder), "status"), "status"
    )


def epic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count issues by epic for each feature row."""
    facts = get_project_facts(Tracker.from_folder(spark, folder)).dropna(
        subset="cod_epic"
    )
    return facts.groupBy(*ROW_KEYS, "cod_epic").agg(count("*").alias("n_issues"))


def prune_rare_epics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the long-format table without epics that occur in only one feature row, as they have no predictive value."""
    aggregates = materialize(
        features.aggregate_by_category(
            get_project_facts(Tracker.from_folder(spark, folder))
        )
    )
    return features.with_feature_values(features.drop_rare_epics(aggregates)).select(
        *FEATURE_COLUMNS
    )


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return every priority, issue type and epic in use, with its feature index and sanitized column name."""
    return FeatureTable.build(Tracker.from_folder(spark, folder)).vocabulary


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each issue's priority, type and epic, returning the indices of the nonzero indicators."""
    facts = materialize(issue_facts(Tracker.from_folder(spark, folder)))
    vocabulary = encoding.fit_vocabulary(features.aggregate_by_category(facts))
    return encoding.one_hot_encode(facts, vocabulary).select(
        "cod_issue",
        *ROW_KEYS,
        "priority_index",
        "issuetype_index",
        col("cod_epic_index").alias("epic_index"),
        lit(vocabulary.count()).cast("bigint").alias("n_indicators"),
    )


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labeled training matrix in sparse coordinate format, with one row per stored entry."""
    table = FeatureTable.build(Tracker.from_folder(spark, folder))
    encoded = encoding.encode(table.tallies, table.vocabulary)
    labels = features.labels_from_aggregates(table.tallies).select(*ROW_KEYS, "label")
    n_features = lit(encoding.count_predictors(table.vocabulary)).cast("bigint")
    return lookup(encoded, labels, ROW_KEYS, spread_by="feature_index").select(
        *ROW_KEYS,
        "feature_index",
        "feature_value",
        n_features.alias("n_features"),
        "label",
    )


def encode_open_versions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the vocabulary of the released versions to ``output`` and use it to encode the unreleased versions."""
    released, unreleased = FeatureTable.by_release_state(
        Tracker.from_folder(spark, folder)
    )
    vocabulary_path = f"{output or scratch_folder(spark, 'history')}/vocabulary"
    released.vocabulary.write.mode("overwrite").parquet(vocabulary_path)
    encoded = encoding.encode(unreleased.tallies, spark.read.parquet(vocabulary_path))
    return encoded.select(*ROW_KEYS, "feature", "feature_index", "feature_value")


def export_features(
    spark: SparkSession, folder: str, output: str | None = None, sheets: bool = False
) -> DataFrame:
    """Export the feature table to ``output`` sorted by key, then read it back and summarize each feature row.

    If ``sheets`` is true, also write the table as spreadsheet-compatible CSV files.
    """
    output = output or scratch_folder(spark, "export")
    table = FeatureTable.build(Tracker.from_folder(spark, folder))
    write_export(table, output)
    if sheets:
        write_sheets(table, output)

    def sum_by_prefix(map_col: str, attribute: str, zero: Column) -> Column:
        filtered_map = map_filter(
            map_col, lambda name, _: name.startswith(f"{attribute}_")
        )
        return F.sum(
            aggregate(map_values(filtered_map), zero, lambda acc, value: acc + value)
        )

    summaries = (
        read_export(spark, output)
        .groupBy(*ROW_KEYS)
        .agg(
            *[F.max(name).alias(name) for name in ("row_no", *EFFORT_COLS)],
            sum_by_prefix("shares", "priority", lit(0.0)).alias("priority_sum"),
            sum_by_prefix("shares", "issuetype", lit(0.0)).alias("issuetype_sum"),
            F.sum(size("epic_counts")).alias("n_epics"),
            sum_by_prefix("epic_counts", "cod_epic", lit(0).cast("bigint")).alias(
                "epic_issues"
            ),
        )
    )
    return summaries.select("row_no", *summaries.drop("row_no").columns)


def feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's min, max, mean and scale for standardization."""
    return statistics.compute_feature_scales(
        FeatureTable.build(Tracker.from_folder(spark, folder)).tallies
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's drift between the released versions (the training data) and the unreleased versions."""
    released, unreleased = FeatureTable.by_release_state(
        Tracker.from_folder(spark, folder)
    )
    return statistics.compute_feature_drift(released.tallies, unreleased.tallies)


def feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 31 quantile cut points that split each total and share into roughly equal-frequency bins."""
    return statistics.compute_quantile_cuts(
        FeatureTable.build(Tracker.from_folder(spark, folder)).tallies
    )


def boosting_split_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Find the highest-gain split for each feature, showing how well it separates late from on-time releases."""
    return statistics.compute_root_split_gains(
        FeatureTable.build(Tracker.from_folder(spark, folder)).tallies
    )


def feature_size_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each project's feature rows, epic columns and nonzero epic values with HyperLogLog (about 1% error)."""

    def approx_distinct(column: Column | str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))

    version_epic_hash = when(
        col("cod_epic").isNotNull(), xxhash64("cod_version", "cod_epic")
    )
    return (
        get_project_facts(Tracker.from_folder(spark, folder))
        .groupBy("cod_project")
        .agg(
            count("*").alias("n_issues"),
            approx_distinct("cod_version").alias("approx_versions"),
            approx_distinct("cod_epic").alias("approx_epics"),
            approx_distinct(version_epic_hash).alias("approx_epic_cells"),
        )
    )


def _compute_shares(facts: DataFrame, attribute: str) -> DataFrame:
    shares = features.with_feature_values(
        features.aggregate_by_category(facts, [attribute])
    ).filter(~features.is_total_row())
    return shares.selectExpr(
        *ROW_KEYS,
        f"category AS {attribute}",
        "n_issues",
        "feature_value AS issue_share",
    )
