"""Jobs for each step of joining issues to projects and releases, and for reporting unmatched issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, min_by, sort_array

from slipcast.operators import linking
from slipcast.operators.features import ROW_KEYS
from slipcast.operators.graphs import connected_groups
from slipcast.operators.joins import lookup
from slipcast.sources.tracker import Tracker


def sprint_project_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each sprint to the projects whose key occurs in its name; ``chosen`` flags the one assigned to its issues."""
    tracker = Tracker.from_folder(spark, folder)
    sprint_window = Window.partitionBy("cod_sprint")
    return linking.match_sprints_to_projects(tracker.sprints, tracker.projects).select(
        "cod_sprint",
        "cod_project",
        col("key").alias("project_key"),
        col("name").alias("sprint_name"),
        count("*").over(sprint_window).alias("n_matches"),
        (col("cod_project") == F.min("cod_project").over(sprint_window)).alias(
            "chosen"
        ),
    )


def project_sprint_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each project's matching sprint IDs into one array. Use ``project_sprint_pages`` to avoid the size limit."""
    tracker = Tracker.from_folder(spark, folder)
    return (
        linking.match_sprints_to_projects(tracker.sprints, tracker.projects)
        .groupBy("cod_project")
        .agg(
            count("*").alias("n_sprints"),
            sort_array(collect_list("cod_sprint")).alias("sprint_ids"),
        )
    )


def issue_sprint_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join issues to sprints, adding the sprint name and state."""
    tracker = Tracker.from_folder(spark, folder)
    return _join_issues_to_sprints(tracker).select(
        "cod_issue", "cod_sprint", "sprint_name", "sprint_state"
    )


def issue_link_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join release links to issues, adding the issue key. Duplicate links are preserved."""
    tracker = Tracker.from_folder(spark, folder)
    joined = lookup(
        tracker.links, tracker.issues, "cod_issue", spread_by="cod_version_issue"
    )
    return joined.select(
        "cod_version_issue", "cod_version", "cod_issue", col("key").alias("issue_key")
    )


def link_version_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join links to releases, adding the release name and ``released`` flag."""
    tracker = Tracker.from_folder(spark, folder)
    joined = lookup(
        tracker.links, tracker.versions, "cod_version", spread_by="cod_version_issue"
    )
    return joined.selectExpr(
        "cod_version_issue",
        "cod_issue",
        "cod_version",
        "name AS version_name",
        "released",
    )


def version_project_join(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join releases to projects, adding the project key."""
    return _join_versions_to_projects(Tracker.from_folder(spark, folder))


def issue_version_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join sprints, issues, links, releases and the releases' projects, returning one row per matched link."""
    tracker = Tracker.from_folder(spark, folder)
    version_links = lookup(
        tracker.links,
        _join_versions_to_projects(tracker),
        "cod_version",
        spread_by="cod_version_issue",
    )
    sprint_issues = _join_issues_to_sprints(tracker)
    return lookup(
        version_links,
        sprint_issues,
        "cod_issue",
        spread_by="cod_version_issue",
        like=tracker.links,
    ).select(
        "cod_version_issue",
        "cod_issue",
        "cod_sprint",
        "sprint_name",
        "cod_version",
        "version_name",
        "cod_project",
        "project_key",
    )


def eligible_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return the issues that appear in ``issue_version_paths``, with one row per issue regardless of link count."""
    tracker = Tracker.from_folder(spark, folder)
    sprint_issues = lookup(
        tracker.issues, tracker.sprints, "cod_sprint", "semi", spread_by="cod_issue"
    )
    return sprint_issues.join(
        linking.resolve_issue_versions(tracker), "cod_issue", "semi"
    ).select(*linking.ISSUE_COLUMNS)


def issue_project(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the project from the sprint name for each issue that has a sprint; null if no project matches."""
    tracker = Tracker.from_folder(spark, folder)
    issues = linking.with_project(
        tracker.issues,
        linking.resolve_sprint_projects(tracker.sprints, tracker.projects),
    )
    return issues.select("cod_issue", "cod_sprint", "cod_project")


def issue_first_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return each issue's first link to an existing release, with its total link and release counts."""
    tracker = Tracker.from_folder(spark, folder)
    first_link = F.min("cod_version_issue").alias("cod_version_issue")
    return (
        lookup(
            tracker.links,
            tracker.versions,
            "cod_version",
            "semi",
            spread_by="cod_version_issue",
        )
        .groupBy("cod_issue", "cod_version")
        .agg(first_link, count("*").alias("n_links"))
        .groupBy("cod_issue")
        .agg(
            first_link,
            min_by("cod_version", "cod_version_issue").alias("cod_version"),
            F.sum("n_links").alias("n_links"),
            count("*").alias("n_versions"),
        )
        .join(tracker.issues, "cod_issue", "semi")
    )


def issue_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per eligible issue, with the project of its sprint and the release of its first link."""
    return linking.issue_facts(Tracker.from_folder(spark, folder))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the issue facts with non-null feature row keys, dropping those without a project."""
    return linking.get_project_facts(Tracker.from_folder(spark, folder))


def issue_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each issue excluded from the feature table, with the exclusion reason and its effort values."""
    return linking.find_excluded_issues(Tracker.from_folder(spark, folder))


def project_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature rows whose sprint-derived project differs from the project that owns the release."""
    tracker = Tracker.from_folder(spark, folder)
    owner_projects = tracker.versions.select(
        "cod_version", col("cod_project").alias("owner_project")
    )
    return (
        linking.get_project_facts(tracker)
        .groupBy(*ROW_KEYS)
        .agg(count("*").alias("n_issues"))
        .withColumn(
            "version_issues", F.sum("n_issues").over(Window.partitionBy("cod_version"))
        )
        .join(owner_projects, "cod_version")
        .filter(~col("cod_project").eqNullSafe(col("owner_project")))
        .select(*ROW_KEYS, "owner_project", "n_issues", "version_issues")
        .withColumn("issue_share", col("n_issues") / col("version_issues"))
    )


def coupled_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of releases linked by shared issues. Such releases tend to be delayed together."""
    tracker = Tracker.from_folder(spark, folder)
    versions = tracker.versions.select("cod_version")
    links = tracker.links.dropna(subset="cod_issue")
    valid_links = lookup(
        links, versions, "cod_version", "semi", spread_by="cod_version_issue"
    )
    # Connect each issue's releases to the one with the lowest ID, so only one edge per link is needed.
    hubs = (
        valid_links.groupBy("cod_issue")
        .agg(F.min("cod_version").alias("hub"), F.max("cod_version").alias("highest"))
        .filter("hub < highest")
    )
    edges = lookup(
        valid_links, hubs, "cod_issue", spread_by="cod_version_issue"
    ).select("cod_version", "hub")

    components = connected_groups(edges).withColumnRenamed("id", "cod_version")
    component_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    version_components = versions.join(components, "cod_version", "left").withColumn(
        "group_id", coalesce("group_id", "cod_version")
    )
    with_sizes = lookup(
        version_components, component_sizes, "group_id", "left", spread_by="cod_version"
    )
    return with_sizes.select("cod_version", "group_id", "group_size").fillna(
        1, subset="group_size"
    )


def _join_issues_to_sprints(tracker: Tracker) -> DataFrame:
    sprints = tracker.sprints.selectExpr(
        "cod_sprint", "name AS sprint_name", "state AS sprint_state"
    )
    return lookup(
        tracker.issues.select("cod_issue", "cod_sprint"),
        sprints,
        "cod_sprint",
        spread_by="cod_issue",
    )


def _join_versions_to_projects(tracker: Tracker) -> DataFrame:
    joined = lookup(
        tracker.versions, tracker.projects, "cod_project", spread_by="cod_version"
    )
    return joined.selectExpr(
        "cod_version", "name AS version_name", "cod_project", "key AS project_key"
    )
