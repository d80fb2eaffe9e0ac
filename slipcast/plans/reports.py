"""Descriptive reports on effort overruns. None of them requires a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    grouping_id,
    lit,
    percentile_approx,
    struct,
    trunc,
    try_divide,
)

from slipcast.functions.effort import (
    ESTIMATE_COL,
    TIME_SPENT_COL,
    EFFORT_COLS,
    effort_aggregates,
    is_late,
    late_label,
    overrun_seconds,
)
from slipcast.operators.features import (
    ROW_KEYS,
    is_epic,
    compute_overrun_labels,
    labels_from_aggregates,
    aggregate_by_category,
)
from slipcast.operators.joins import lookup
from slipcast.operators.linking import get_project_facts, resolve_sprint_projects
from slipcast.operators.ranking import top_k_per_group
from slipcast.operators.worklogs import compute_burnup
from slipcast.sources.scratch import materialize
from slipcast.sources.tracker import Tracker

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def project_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate release overrun frequency and size per project; projects without issues get zero totals."""
    tracker = Tracker.from_folder(spark, folder)
    metrics = (
        compute_overrun_labels(get_project_facts(tracker))
        .groupBy("cod_project")
        .agg(
            count("*").alias("n_rows"),
            F.sum("label").alias("n_late"),
            *[F.sum(name).alias(name) for name in ("n_issues", *EFFORT_COLS)],
            F.sum(col("overrun") * col("label")).alias("late_seconds"),
        )
    )
    return (
        tracker.projects.selectExpr("cod_project", "key AS project_key")
        .join(metrics, "cod_project", "left")
        .fillna(0)
        .withColumn("late_share", try_divide("n_late", "n_rows"))
    )


def top_overruns(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return each project's top ``k`` late releases by overrun, with the issue that contributed most to each."""
    tracker = Tracker.from_folder(spark, folder)
    worst_issue = F.min(struct((-overrun_seconds()).alias("slack"), "cod_issue")).alias(
        "worst"
    )
    late_releases = compute_overrun_labels(
        get_project_facts(tracker), worst_issue
    ).filter("label = 1")
    return (
        top_k_per_group(
            late_releases,
            ["cod_project"],
            [desc("overrun"), "cod_version"],
            k,
            "overrun_rank",
        )
        .join(tracker.versions.select("cod_version", "name"), "cod_version")
        .selectExpr(
            "cod_project",
            "overrun_rank",
            "cod_version",
            "name AS version_name",
            "overrun",
            "worst.cod_issue AS worst_issue",
            "-worst.slack AS worst_overrun",
        )
    )


def epic_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the late rate of the releases containing each epic; ``lift`` is its ratio to the overall rate."""
    tracker = Tracker.from_folder(spark, folder)
    category_counts = materialize(
        aggregate_by_category(get_project_facts(tracker), ["cod_epic"])
    )
    labels = labels_from_aggregates(category_counts).select(*ROW_KEYS, "label")
    base_rate = labels.agg(avg("label")).scalar()
    metrics = (
        lookup(
            category_counts.filter(is_epic()), labels, ROW_KEYS, spread_by="category"
        )
        .groupBy("cod_epic")
        .agg(
            F.sum("n_issues").alias("n_issues"),
            F.sum(overrun_seconds()).alias("own_overrun"),
            count("*").alias("n_rows"),
            F.sum("label").alias("n_late"),
            avg("label").alias("late_share"),
        )
    )
    return metrics.join(tracker.epics, "cod_epic", "left").select(
        "cod_epic",
        col("name").alias("epic_name"),
        *metrics.columns[1:],
        try_divide("late_share", base_rate).alias("lift"),
    )


def category_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute issue overrun rates over a cube of priority and issue type; ``grain`` names the grouping set."""
    grains = lit(["both", "priority", "issuetype", "all"])
    metrics = (
        get_project_facts(Tracker.from_folder(spark, folder))
        .groupBy("priority", "issuetype")
        .agg(*effort_aggregates(), count_if(is_late()).alias("n_over"))
    )
    sums = [F.sum(name).alias(name) for name in metrics.columns[2:]]
    return (
        metrics.cube("priority", "issuetype")
        .agg(grains[grouping_id()].alias("grain"), *sums)
        .select(
            "grain",
            *metrics.columns,
            (col("n_over") / col("n_issues")).alias("over_share"),
        )
    )


def monthly_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each project's monthly and cumulative share of late releases, by planned release month."""
    tracker = Tracker.from_folder(spark, folder)
    month = trunc(col("release_date").cast("date"), "month")
    running_window = Window.partitionBy("cod_project").orderBy("release_month")
    return (
        compute_overrun_labels(get_project_facts(tracker))
        .join(
            tracker.versions.dropna(subset="release_date").select(
                "cod_version", "release_date"
            ),
            "cod_version",
        )
        .groupBy("cod_project", month.alias("release_month"))
        .agg(
            count("*").alias("n_rows"),
            F.sum("label").alias("n_late"),
            avg("label").alias("late_share"),
            F.sum("overrun").alias("overrun"),
        )
        .withColumn(
            "running_late_share",
            F.sum("n_late").over(running_window) / F.sum("n_rows").over(running_window),
        )
    )


def sprint_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overrun label per sprint, which gives an earlier warning than the release-level label."""
    tracker = Tracker.from_folder(spark, folder)
    metrics = tracker.issues.groupBy("cod_sprint").agg(
        *effort_aggregates(), count("resolution_date").alias("n_resolved")
    )
    metric_cols = ["n_issues", "n_resolved", *EFFORT_COLS]
    return (
        resolve_sprint_projects(tracker.sprints, tracker.projects)
        .join(metrics, "cod_sprint", "left")
        .fillna(0, subset=metric_cols)
        .select("cod_sprint", "cod_project", *metric_cols, late_label().alias("label"))
    )


def version_burnup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each release's daily burn-up of logged time and flag the first day it exceeds the estimate."""
    tracker = Tracker.from_folder(spark, folder)
    return compute_burnup(get_project_facts(tracker, "cod_worklog"), tracker.entries)


def schedule_slip(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days from each release's planned date to its last issue resolution, with its overrun label."""
    tracker = Tracker.from_folder(spark, folder)
    release_dates = tracker.versions.select("cod_version", "release_date")
    project_facts = get_project_facts(tracker, "resolution_date")
    facts = lookup(
        project_facts,
        release_dates,
        "cod_version",
        spread_by="cod_issue",
        like=tracker.links,
    )
    release_day = col("release_date").cast("date")
    metrics = compute_overrun_labels(
        facts,
        F.max("release_date").alias("release_date"),
        count_if(col("resolution_date").isNull()).alias("n_unresolved"),
        F.max("resolution_date").alias("last_resolution"),
        count_if(col("resolution_date").cast("date") > release_day).alias(
            "n_resolved_late"
        ),
    )
    slip_days = datediff(col("last_resolution").cast("date"), release_day).alias(
        "slip_days"
    )
    return metrics.select(
        *ROW_KEYS,
        "label",
        "release_date",
        "n_unresolved",
        "last_resolution",
        slip_days,
        "n_resolved_late",
    )


def compute_overrun_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each project's approximate p50, p90 and p99 of the per-issue ratio of time spent to estimate."""
    quantiles = percentile_approx(
        col(TIME_SPENT_COL) / col(ESTIMATE_COL), list(QUANTILES.values()), 10000
    )
    return (
        get_project_facts(Tracker.from_folder(spark, folder))
        .filter((col(ESTIMATE_COL) > 0) & col(TIME_SPENT_COL).isNotNull())
        .groupBy("cod_project")
        .agg(
            count("*").alias("n_issues"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
