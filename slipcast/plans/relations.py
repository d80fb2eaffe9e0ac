"""Jobs over table relationships: parent joins, child lists, issue hierarchies and worklog entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slipcast.functions.durations import duration_parse_status, duration_seconds
from slipcast.functions.effort import TIME_SPENT_COL, EFFORT_COLS, late_label
from slipcast.operators.graphs import compute_subtree_sums, find_roots
from slipcast.operators.joins import lookup
from slipcast.operators.linking import match_sprints_to_projects
from slipcast.operators.relations import join_parent, paginate_children
from slipcast.operators.worklogs import reconcile_worklogs
from slipcast.sources.schemas import (
    EPIC,
    ISSUE,
    LINK,
    PROJECT,
    SPRINT,
    VERSION,
    WORKLOG,
    WORKLOG_ENTRY,
)
from slipcast.sources.tracker import Tracker


def issue_epic_join(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each issue with the key, name and summary of its epic."""
    tracker = Tracker.from_folder(spark, folder)
    issues = tracker.issues.selectExpr("cod_issue", "key AS issue_key", "cod_epic")
    epics = tracker.epics.selectExpr(
        "cod_epic", "key AS epic_key", "name AS epic_name", "summary AS epic_summary"
    )
    return join_parent(issues, epics, "cod_epic")


def issue_worklog_join(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each issue with the pagination metadata of its worklog."""
    tracker = Tracker.from_folder(spark, folder)
    return join_parent(
        tracker.issues.select("cod_issue", TIME_SPENT_COL, "cod_worklog"),
        tracker.worklogs,
        "cod_worklog",
    )


def worklog_entry_join(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each worklog entry with the pagination metadata of its worklog."""
    tracker = Tracker.from_folder(spark, folder)
    entries = tracker.entries.select(
        "cod_worklog_entry", "author", "created", "time_spent", "cod_worklog"
    )
    return join_parent(entries, tracker.worklogs, "cod_worklog")


def issue_parent_join(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each issue with the key, type, status, epic and sprint of its direct parent."""
    issues = Tracker.from_folder(spark, folder).issues
    parents = issues.selectExpr(
        "cod_issue AS cod_parent",
        "key AS parent_key",
        "issuetype AS parent_issuetype",
        "status AS parent_status",
        "cod_epic AS parent_epic",
        "cod_sprint AS parent_sprint",
    )
    return join_parent(issues.select("cod_issue", "cod_parent"), parents, "cod_parent")


def nest_children(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the child IDs of each epic, sprint, worklog, release and project into pages of 1,000."""
    tracker = Tracker.from_folder(spark, folder)
    tracker.open(EPIC, ISSUE, LINK, PROJECT, SPRINT, VERSION, WORKLOG, WORKLOG_ENTRY)
    links = lookup(
        tracker.links,
        tracker.issues,
        "cod_issue",
        "semi",
        spread_by="cod_version_issue",
    )
    distinct_links = links.select("cod_version", "cod_issue").distinct()

    def select_keys(
        parents: DataFrame, join_key: str, children: DataFrame, child_key: str
    ) -> tuple[DataFrame, DataFrame]:
        return parents.select(join_key), children.select(join_key, child_key)

    return paginate_children(
        {
            "epic_issues": select_keys(
                tracker.epics, "cod_epic", tracker.issues, "cod_issue"
            ),
            "sprint_issues": select_keys(
                tracker.sprints, "cod_sprint", tracker.issues, "cod_issue"
            ),
            "worklog_issues": select_keys(
                tracker.worklogs, "cod_worklog", tracker.issues, "cod_issue"
            ),
            "version_issues": select_keys(
                tracker.versions, "cod_version", distinct_links, "cod_issue"
            ),
            "worklog_entries": select_keys(
                tracker.worklogs, "cod_worklog", tracker.entries, "cod_worklog_entry"
            ),
            "project_versions": select_keys(
                tracker.projects, "cod_project", tracker.versions, "cod_version"
            ),
        }
    )


def project_sprint_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each project's name-matched sprint IDs into pages of 1,000, for lists too large for one record."""
    tracker = Tracker.from_folder(spark, folder)
    matches = match_sprints_to_projects(tracker.sprints, tracker.projects).select(
        "cod_project", "cod_sprint"
    )
    pages = paginate_children(
        {"project_sprints": (tracker.projects.select("cod_project"), matches)}
    )
    return pages.selectExpr(
        "parent_id AS cod_project",
        "page_no",
        "n_children AS n_sprints",
        "child_ids AS sprint_ids",
    )


def issue_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each issue's root and depth; ``looped`` flags issues whose parent chain contains a cycle."""
    issues = Tracker.from_folder(spark, folder).issues
    roots = find_roots(issues.selectExpr("cod_issue AS id", "cod_parent AS parent"))
    return roots.selectExpr(
        "id AS cod_issue",
        "root AS root_issue",
        "int(depth) AS depth",
        "root IS NULL AS looped",
    )


def issue_subtree_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up issue count, estimate and time spent over each issue and all its descendants, and label overruns."""
    issues = Tracker.from_folder(spark, folder).issues.fillna(0, subset=EFFORT_COLS)
    nodes = issues.selectExpr(
        "cod_issue AS id", "cod_parent AS parent", "1L AS n_issues", *EFFORT_COLS
    )
    sums = compute_subtree_sums(nodes, ["n_issues", *EFFORT_COLS])
    return sums.select(
        col("id").alias("cod_issue"),
        "n_issues",
        *EFFORT_COLS,
        late_label().alias("label"),
    )


def worklog_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each worklog entry's duration into seconds, with the parse status in ``outcome``."""
    raw_duration = col("time_spent")
    return Tracker.from_folder(spark, folder).entries.select(
        "cod_worklog_entry",
        "cod_worklog",
        raw_duration,
        duration_seconds(raw_duration).alias("logged_seconds"),
        duration_parse_status(raw_duration).alias("outcome"),
    )


def worklog_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each issue's time spent, which the label is derived from, against its worklog entries."""
    tracker = Tracker.from_folder(spark, folder)
    return reconcile_worklogs(tracker.issues, tracker.worklogs, tracker.entries)
