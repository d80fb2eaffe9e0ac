"""Batch jobs for the issue change feed. Rerunning with the same ``output`` continues from the stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from slipcast.functions.effort import overrun_seconds
from slipcast.operators import changes, linking
from slipcast.operators.features import ROW_KEYS, version_features
from slipcast.operators.upkeep import IssueTable, LinkedIssueTable, VersionView
from slipcast.sources.schemas import ISSUE_UPDATE
from slipcast.sources.scratch import materialize, scratch_folder
from slipcast.sources.tracker import Tracker


def validate_issue_updates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and validate changes, write the valid ones, quarantine the rest and return the validation results."""
    tracker = Tracker.from_folder(spark, folder)
    output = output or scratch_folder(spark, "validated")
    validated = materialize(changes.validate_changes(tracker.updates, tracker))
    is_valid = col("faults") == ""
    validated.filter(is_valid).select(*ISSUE_UPDATE.columns).write.mode(
        "overwrite"
    ).parquet(f"{output}/accepted.parquet")
    validated.filter(~is_valid).write.mode("overwrite").parquet(
        f"{output}/quarantine.parquet"
    )
    return validated.select(
        "cod_update", "cod_issue", "n_deliveries", is_valid.alias("accepted"), "faults"
    )


def merge_issue_updates(
    spark: SparkSession, folder: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Persist the issue snapshot, apply the change feed's upserts and deletes, and return the merged table."""
    tracker = Tracker.from_folder(spark, folder)
    issue_table = IssueTable(spark, tracker, output or scratch_folder(spark, "issues"))
    for batch_id, batch in enumerate(
        changes.split_feed_into_batches(tracker.updates, n_batches),
        issue_table.states.next_batch(),
    ):
        issue_table.apply(batch, batch_id)
    return issue_table.read()


def refresh_version_features(
    spark: SparkSession, folder: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Persist the snapshot's feature table and refresh it incrementally, recomputing only the affected releases."""
    tracker = Tracker.from_folder(spark, folder)
    output = output or scratch_folder(spark, "features")
    view = VersionView(spark, tracker, output, [*ROW_KEYS, "feature"], version_features)
    for batch_id, batch in enumerate(
        changes.split_feed_into_batches(tracker.updates, n_batches),
        view.issues.states.next_batch(),
    ):
        view.apply(batch, batch_id)
    return view.read()


def label_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature rows that the change feed adds, removes or relabels."""
    tracker = Tracker.from_folder(spark, folder)
    snapshot = changes.snapshot_to_states(
        tracker.issues.select(*LinkedIssueTable.COLUMNS)
    )
    newer_changes = materialize(
        changes.filter_newer_changes(
            changes.get_latest_changes(tracker.updates, LinkedIssueTable.COLUMNS),
            snapshot,
        )
    )

    # Flag whether each state is current before and/or after the changes, to join and aggregate both in one pass.
    superseded = newer_changes.select("cod_issue", lit(False).alias("after"))
    states = (
        snapshot.join(superseded, "cod_issue", "left")
        .withColumn("before", lit(True))
        .fillna(True, subset="after")
    )
    states = states.unionByName(
        newer_changes.withColumns({"before": lit(False), "after": ~col("deleted")})
    )
    overruns = (
        linking.get_project_facts(tracker.with_issues(states), "before", "after")
        .groupBy(*ROW_KEYS)
        .agg(
            *[
                F.sum(when(col(phase), overrun_seconds())).alias(f"overrun_{phase}")
                for phase in ("before", "after")
            ]
        )
    )

    label_before, label_after = [
        (col(f"overrun_{phase}") > 0).cast("int") for phase in ("before", "after")
    ]
    change_kind = (
        when(label_before.isNull(), "appeared")
        .when(label_after.isNull(), "vanished")
        .when(label_after == 1, "turned_late")
        .otherwise("recovered")
    )
    return overruns.filter(~label_before.eqNullSafe(label_after)).select(
        *ROW_KEYS,
        change_kind.alias("change_kind"),
        label_before.alias("label_before"),
        "overrun_before",
        label_after.alias("label_after"),
        "overrun_after",
    )
