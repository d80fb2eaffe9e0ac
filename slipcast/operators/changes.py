"""Validate the issue change feed and resolve the latest state of each issue.

States are ordered by ``updated`` (nulls first), then by ``cod_update``, which is null for snapshot rows.
This is a total order, so the result does not depend on duplicates, arrival order or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    length,
    lit,
    struct,
    when,
)

from slipcast.operators.joins import lookup, union_all
from slipcast.operators.ranking import top_k_per_group
from slipcast.sources.schemas import FOREIGN_KEYS, ISSUE
from slipcast.sources.scratch import materialize
from slipcast.sources.tracker import Tracker


def recency_key() -> Column:
    """Return the sort key that orders the states of an issue. Null fields sort first."""
    return struct("updated", "cod_update")


def snapshot_to_states(issues: DataFrame) -> DataFrame:
    """Convert snapshot rows to the state schema so that they can be compared with changes."""
    return issues.withColumns(
        {"cod_update": lit(None).cast("bigint"), "deleted": lit(False)}
    )


def get_latest_changes(
    changes: DataFrame, columns: Sequence[str] = tuple(ISSUE.columns)
) -> DataFrame:
    """Return the latest change for each issue, with ``columns``, cod_update and a non-null ``deleted``."""
    states = changes.select(
        *columns, "cod_update", col("deleted").eqNullSafe(True).alias("deleted")
    )
    return top_k_per_group(
        states,
        ["cod_issue"],
        [desc_nulls_last("updated"), desc("cod_update")],
        1,
        "age",
    ).drop("age")


def filter_newer_changes(latest_changes: DataFrame, states: DataFrame) -> DataFrame:
    """Keep the changes that are newer than their issue's current state, or whose issue has no state yet."""
    incoming_keys = latest_changes.select(
        "cod_issue", recency_key().alias("challenger")
    )
    up_to_date_states = states.join(incoming_keys, "cod_issue").filter(
        recency_key() >= col("challenger")
    )
    return latest_changes.join(up_to_date_states, "cod_issue", "anti")


def drop_deleted_issues(states: DataFrame) -> DataFrame:
    """Return the non-deleted issues. Deleted ones keep a tombstone in ``states`` so a stale change cannot restore them."""
    return states.filter(~col("deleted")).drop("cod_update", "deleted")


def merge_issue_changes(issues: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all upserts and deletes in ``changes`` to ``issues`` in a single pass."""
    newer_changes = filter_newer_changes(
        get_latest_changes(changes), snapshot_to_states(issues)
    )
    return issues.join(newer_changes, "cod_issue", "anti").unionByName(
        drop_deleted_issues(newer_changes)
    )


def split_feed_into_batches(changes: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into batches that cover equal intervals of arrival time."""
    min_received, max_received = changes.agg(
        F.min("received"), F.max("received")
    ).first()
    if min_received is None:
        return [changes] * n_batches
    boundaries = [
        min_received + (max_received - min_received) * i / n_batches
        for i in range(1, n_batches)
    ]
    past_boundary = [
        col("received") >= lit(boundary.isoformat()).cast("timestamp_ntz")
        for boundary in boundaries
    ]
    return [
        changes.filter(started & ~ended)
        for started, ended in zip(
            [lit(True), *past_boundary], [*past_boundary, lit(False)]
        )
    ]


def validate_changes(changes: DataFrame, tracker: Tracker) -> DataFrame:
    """Deduplicate changes and add ``n_deliveries`` and ``faults``, the columns that fail length or foreign key checks.

    A parent id is valid if it appears as an issue in either the snapshot or the change feed.
    """
    deduplicated = materialize(
        changes.groupBy(*changes.columns).agg(count("*").alias("n_deliveries"))
    )
    foreign_keys = [key for key in FOREIGN_KEYS if key.child is ISSUE]
    id_dfs = [
        tracker.table(key.parent).select(lit(key.column), key.parent.key)
        for key in foreign_keys
    ]
    id_dfs.append(deduplicated.select(lit("cod_parent"), "cod_issue").distinct())
    valid_ids = union_all(df.toDF("column", "id") for df in id_dfs)
    referenced_ids = deduplicated.unpivot(
        "cod_update", [key.column for key in foreign_keys], "column", "id"
    ).dropna()
    fk_violations = (
        lookup(
            referenced_ids, valid_ids, ["column", "id"], "anti", spread_by="cod_update"
        )
        .groupBy("cod_update")
        .agg(collect_list("column").alias("unknown"))
    )
    is_invalid = {
        column: length(column) > limit for column, limit in ISSUE.text_limits.items()
    }
    is_invalid |= {
        key.column: array_contains("unknown", key.column) for key in foreign_keys
    }
    invalid_columns = concat_ws(
        ",", *[when(is_invalid[column], column) for column in sorted(is_invalid)]
    )
    return deduplicated.join(fk_violations, "cod_update", "left").select(
        *deduplicated.columns, invalid_columns.alias("faults")
    )
