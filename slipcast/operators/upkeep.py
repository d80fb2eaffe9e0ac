"""Tables maintained incrementally from the change feed, shared by the batch and streaming jobs.

Every ``apply`` is idempotent and safe to retry after an interruption: tables skip batches they have already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from slipcast.functions.effort import EFFORT_COLS
from slipcast.operators.changes import (
    drop_deleted_issues,
    filter_newer_changes,
    recency_key,
    snapshot_to_states,
    get_latest_changes,
)
from slipcast.operators.features import ROW_KEYS, compute_overrun_labels, with_label
from slipcast.operators.joins import lookup, union_all
from slipcast.operators.linking import (
    ISSUE_COLUMNS,
    resolve_issue_versions,
    resolve_sprint_projects,
    with_project,
)
from slipcast.sources.keyed_table import KeyedTable
from slipcast.sources.scratch import materialize
from slipcast.sources.tracker import Tracker


class IssueTable:
    """The full issue table, initialized from the snapshot."""

    def __init__(self, spark: SparkSession, tracker: Tracker, folder: str):
        self.states = KeyedTable(spark, f"{folder}/issues", ["cod_issue"])
        self.states.initialize(lambda: snapshot_to_states(tracker.issues))

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        latest = materialize(get_latest_changes(changes))
        self.states.apply(
            batch_id, filter_newer_changes(latest, self.states.read_around(latest))
        )

    def read(self) -> DataFrame:
        return drop_deleted_issues(self.states.read())


class LinkedIssueTable:
    """Issues linked to a release, with only the columns the feature rows need.

    ``changed_in`` is the id of the batch that last modified the issue.
    """

    COLUMNS = (*ISSUE_COLUMNS, "updated")

    def __init__(self, spark: SparkSession, tracker: Tracker, folder: str):
        self.sprints = resolve_sprint_projects(tracker.sprints, tracker.projects)
        self.states = KeyedTable(spark, f"{folder}/linked_issues", ["cod_issue"])
        # Links are static, so they are resolved once. A linked id with no issue yet starts as a tombstone.
        self.states.initialize(
            lambda: resolve_issue_versions(tracker)
            .join(
                snapshot_to_states(tracker.issues.select(*self.COLUMNS)),
                "cod_issue",
                "left",
            )
            .fillna(True, subset="deleted")
            .withColumn("changed_in", lit(None).cast("bigint"))
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        latest = materialize(get_latest_changes(changes, self.COLUMNS))
        existing = self.states.read_around(latest).select(
            "cod_issue", "cod_version", recency_key().alias("known")
        )
        updates = latest.join(existing, "cod_issue").filter(
            recency_key() > col("known")
        )
        self.states.apply(
            batch_id,
            updates.drop("known").withColumn(
                "changed_in", lit(batch_id).cast("bigint")
            ),
        )

    def unseen_by(self, table: KeyedTable) -> DataFrame:
        """Return the states that have changed since the last batch committed to ``table``."""
        return self.states.read().filter(col("changed_in") >= table.next_batch())

    def facts(self, states: DataFrame) -> DataFrame:
        """Convert states to issue facts by dropping deleted issues and adding the project."""
        return with_project(drop_deleted_issues(states), self.sprints)


class VersionView:
    """A materialized view that ``transform`` computes per release from issue facts.

    Each batch recomputes only the affected releases. The first of ``keys`` must be ``cod_version``.
    """

    def __init__(
        self,
        spark: SparkSession,
        tracker: Tracker,
        folder: str,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ):
        self.derive, self.links = transform, tracker.links
        self.issues = LinkedIssueTable(spark, tracker, folder)
        self.table = KeyedTable(spark, f"{folder}/view", keys)
        self.table.initialize(
            lambda: transform(self.issues.facts(self.issues.states.read()))
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.issues.apply(changes, batch_id)
        affected_versions = materialize(
            self.issues.unseen_by(self.table).select("cod_version").distinct()
        )
        filter_affected = partial(
            lookup,
            table=affected_versions,
            on="cod_version",
            how="semi",
            like=self.links,
        )
        states = filter_affected(self.issues.states.read(), spread_by="cod_issue")
        upserts = materialize(self.derive(self.issues.facts(states)))
        existing = filter_affected(
            self.table.read_around(affected_versions), spread_by=self.table.keys
        )
        self.table.apply(
            batch_id, upserts, deletes=existing.join(upserts, self.table.keys, "anti")
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LabelView:
    """Totals and labels per feature row.

    Totals are additive, so each batch retracts the contribution of every replaced state and adds the new one. Even a
    catch-all release is updated without rescanning its other issues.
    """

    SUMS = ("n_issues", *EFFORT_COLS)

    def __init__(self, spark: SparkSession, tracker: Tracker, folder: str):
        self.issues = LinkedIssueTable(spark, tracker, folder)
        self.table = KeyedTable(spark, f"{folder}/labels", ROW_KEYS)
        self.table.initialize(lambda: self._totals(self.issues.states.read()))

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.issues.apply(changes, batch_id)
        new = materialize(self.issues.unseen_by(self.table))
        old = self.issues.states.read_around(new, before=self.table.next_batch()).join(
            new, "cod_issue", "semi"
        )
        retractions = self._totals(old).select(
            *ROW_KEYS, *[(-col(name)).alias(name) for name in self.SUMS]
        )
        updated = materialize(
            with_label(
                add_to_stored_sums(
                    self.table, union_all([retractions, self._totals(new)]), self.SUMS
                )
            )
        )
        self.table.apply(
            batch_id,
            updated.filter("n_issues > 0"),
            deletes=updated.filter("n_issues = 0"),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _totals(self, states: DataFrame) -> DataFrame:
        return compute_overrun_labels(self.issues.facts(states))


def add_to_stored_sums(
    table: KeyedTable, deltas: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each key in ``deltas``, sum ``columns`` over its delta rows and its stored row, if any."""
    if table.exists():
        deltas = materialize(deltas)
        deltas = union_all(
            [deltas, table.read_around(deltas).join(deltas, table.keys, "semi")]
        )
    return deltas.groupBy(*table.keys).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
