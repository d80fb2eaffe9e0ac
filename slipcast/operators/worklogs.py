"""Aggregate worklog entries by worklog, project and day, and reconcile them with issues.

Entries are always aggregated before joins, so a skewed worklog is reduced to at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from slipcast.functions.durations import duration_seconds
from slipcast.functions.effort import ESTIMATE_COL, TIME_SPENT_COL, total
from slipcast.operators.features import ROW_KEYS
from slipcast.operators.joins import lookup, union_all
from slipcast.operators.ranking import with_running_sums
from slipcast.sources.scratch import materialize

WORKLOG_TOTAL_COLUMNS = ("n_entries", "n_unread", "logged_seconds")


def aggregate_worklog_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Return the entry count, the count of missing or unparseable durations and the logged seconds per group."""
    return (
        entries.select(
            *group_cols, duration_seconds(col("time_spent")).alias("seconds")
        )
        .dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_entries"),
            (count("*") - count("seconds")).alias("n_unread"),
            total("seconds").alias("logged_seconds"),
        )
    )


def aggregate_by_worklog_day(entries: DataFrame) -> DataFrame:
    """Aggregate entries by worklog and ``work_date``."""
    return aggregate_worklog_entries(
        entries.withColumn("work_date", col("created").cast("date")),
        "cod_worklog",
        "work_date",
    )


def aggregate_by_project_day(
    entries: DataFrame, worklog_projects: DataFrame
) -> DataFrame:
    """Aggregate entries by project and day. ``worklog_projects`` must hold distinct (cod_worklog, cod_project) pairs."""
    return (
        aggregate_by_worklog_day(entries)
        .join(worklog_projects, "cod_worklog")
        .groupBy("cod_project", "work_date")
        .agg(*[F.sum(name).alias(name) for name in WORKLOG_TOTAL_COLUMNS])
    )


def reconcile_worklogs(
    issues: DataFrame, worklogs: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compare each issue's time spent with its logged time, and its stored entry count with the reported count."""
    worklog_totals = aggregate_worklog_entries(entries, "cod_worklog").join(
        worklogs.select("cod_worklog", "total"), "cod_worklog", "full"
    )
    return (
        lookup(issues, worklog_totals, "cod_worklog", "left", spread_by="cod_issue")
        .fillna(0, subset=WORKLOG_TOTAL_COLUMNS)
        .select(
            "cod_issue",
            TIME_SPENT_COL,
            *WORKLOG_TOTAL_COLUMNS,
            (zeroifnull(TIME_SPENT_COL) - col("logged_seconds")).alias("difference"),
            (col("total") - col("n_entries")).alias("missing_entries"),
        )
    )


def compute_burnup(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute daily and cumulative logged seconds per feature row, and flag the first day over the estimate.

    ``facts`` must include ``cod_worklog``. A worklog shared by several issues in a feature row is counted once per
    issue, because each issue also contributes its estimate.
    """
    row_worklogs = materialize(
        facts.groupBy(*ROW_KEYS, "cod_worklog").agg(
            count("*").alias("n_issues"), total(ESTIMATE_COL).alias(ESTIMATE_COL)
        )
    )
    estimates = row_worklogs.groupBy(*ROW_KEYS).agg(
        F.sum(ESTIMATE_COL).alias(ESTIMATE_COL)
    )
    valid_worklog_days = aggregate_by_worklog_day(entries).filter(
        col("n_entries") > col("n_unread")
    )
    daily_totals = (
        lookup(row_worklogs, valid_worklog_days, "cod_worklog", spread_by=ROW_KEYS)
        .groupBy(*ROW_KEYS, "work_date")
        .agg(F.sum(col("n_issues") * col("logged_seconds")).alias("logged_seconds"))
    )
    # Each window partition has at most one row per calendar day.
    cumulative_window = (
        Window.partitionBy(*ROW_KEYS)
        .orderBy("work_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exceeds_estimate = col("running_seconds") > col(ESTIMATE_COL)
    return (
        daily_totals.withColumn(
            "running_seconds", F.sum("logged_seconds").over(cumulative_window)
        )
        .join(estimates, list(ROW_KEYS))
        .withColumn(
            "first_over",
            exceeds_estimate
            & (count_if(exceeds_estimate).over(cumulative_window) == 1),
        )
    )


def compute_timespent_at_cutoff(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each feature row's ``timespent`` from the entries created at or before the ``cutoff`` in ``facts``.

    Shared worklogs are counted as in ``compute_burnup``. Cutoffs are unioned with the entries and take their value
    from a running sum, which avoids a many-to-many join on worklogs with many entries and many feature rows.
    """
    entry_totals = aggregate_worklog_entries(entries, "cod_worklog", "created").select(
        "cod_worklog", "created", "logged_seconds"
    )
    cutoffs = facts.dropna(subset="cod_worklog").groupBy(
        *ROW_KEYS, "cod_worklog", col("cutoff").alias("created")
    )
    # Entries have null row keys and nulls sort first, so an entry created exactly at a cutoff is included.
    events = union_all([entry_totals, cutoffs.count()]).fillna(
        0, subset="logged_seconds"
    )
    cutoff_totals = with_running_sums(
        events, ["cod_worklog"], ["created", *ROW_KEYS], ["logged_seconds"]
    ).dropna(subset="count")
    return cutoff_totals.groupBy(*ROW_KEYS).agg(
        F.sum(col("count") * col("running_logged_seconds")).alias(TIME_SPENT_COL)
    )
