"""Resolve each issue to one project and one release.

The schema provides neither directly. Sprints have no project column, so the project is inferred from the project key
in the sprint name. An issue may be linked to any number of releases, so its first link is used.
"""

from __future__ import annotations

import json
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    bool_or,
    col,
    collect_set,
    explode,
    from_json,
    inline,
    lit,
    min_by,
    sequence,
    transform,
    when,
)

from slipcast.functions.effort import ESTIMATE_COL, TIME_SPENT_COL
from slipcast.operators.joins import lookup, lookup_flag
from slipcast.sources.schemas import ISSUE, LINK, PROJECT, SPRINT, VERSION
from slipcast.sources.scratch import materialize
from slipcast.sources.tracker import Tracker

ISSUE_COLUMNS = (
    "cod_issue",
    ESTIMATE_COL,
    TIME_SPENT_COL,
    "priority",
    "cod_sprint",
    "cod_epic",
    "issuetype",
)
FACT_COLUMNS = (*ISSUE_COLUMNS, "cod_project", "cod_version")
# All source tables and columns that the issue facts depend on.
FACT_INPUTS = {
    ISSUE: ISSUE_COLUMNS,
    SPRINT: ("cod_sprint", "name"),
    LINK: ("cod_version_issue", "cod_version", "cod_issue"),
    VERSION: ("cod_version", "cod_project"),
    PROJECT: ("cod_project", "key"),
}

MAX_INLINE_PROJECTS = 500


def match_sprints_to_projects(sprints: DataFrame, projects: DataFrame) -> DataFrame:
    """Every sprint and project where the key occurs literally in the name: cod_sprint, name, cod_project, key."""
    matches = _build_inline_match_expr(projects)
    if matches is None:
        return _match_by_substring(sprints, projects)
    return sprints.select("cod_sprint", "name", inline(matches))


def resolve_sprint_projects(sprints: DataFrame, projects: DataFrame) -> DataFrame:
    """Return each sprint with the lowest project id whose key matches its name, or null if none matches."""
    matches = _build_inline_match_expr(projects)
    if matches is not None:
        return sprints.select(
            "cod_sprint", array_min(matches["cod_project"]).alias("cod_project")
        )
    min_project = F.min("cod_project").alias("cod_project")
    resolved = (
        _match_by_substring(sprints, projects.groupBy("key").agg(min_project))
        .groupBy("cod_sprint")
        .agg(min_project)
    )
    return sprints.select("cod_sprint").join(resolved, "cod_sprint", "left")


def _build_inline_match_expr(projects: DataFrame) -> Column | None:
    """Build a join-free expression for the projects that match ``name``, or return None if too many to inline."""
    project_rows = projects.select("cod_project", "key").take(MAX_INLINE_PROJECTS + 1)
    if len(project_rows) > MAX_INLINE_PROJECTS:
        return None
    projects_json = json.dumps([project.asDict() for project in project_rows])
    candidates = from_json(
        lit(projects_json), "array<struct<cod_project: bigint, key: string>>"
    )
    return F.filter(candidates, lambda project: col("name").contains(project["key"]))


def _match_by_substring(sprints: DataFrame, projects: DataFrame) -> DataFrame:
    """Match any number of projects with an equi-join on the sprint name's substrings of each distinct key length."""
    key_lengths = projects.agg(collect_set(F.length("key"))).scalar()
    name, length = col("name"), col("length")
    start_positions = sequence(lit(1), F.length(name) - length + 1)
    substrings = array_distinct(
        transform(start_positions, lambda start: name.substr(start, length))
    )
    candidates = (
        sprints.select("cod_sprint", name, key_lengths.alias("lengths"))
        .select("cod_sprint", name, explode("lengths").alias("length"))
        .filter(length <= F.length(name))
        .select("cod_sprint", name, explode(substrings).alias("key"))
    )
    matched = lookup(
        candidates, projects.select("key", "cod_project"), "key", spread_by="cod_sprint"
    )
    return matched.select("cod_sprint", "name", "cod_project", "key")


def filter_valid_links(
    links: DataFrame, versions: DataFrame, projects: DataFrame
) -> DataFrame:
    """Keep the links to existing releases; ``owned`` flags whether the release belongs to an existing project."""
    project_flags = projects.select("cod_project", lit(True).alias("owned"))
    releases = lookup(
        versions, project_flags, "cod_project", "left", spread_by="cod_version"
    ).select("cod_version", col("owned").isNotNull().alias("owned"))
    links = links.dropna(subset="cod_issue")
    return lookup_flag(
        links, releases, "cod_version", "owned", spread_by="cod_version_issue"
    )


def first_link_aggregates() -> list[Column]:
    """Return aggregates that select an issue's first valid link; ``owned`` is true if it is true for any link."""
    return [
        F.min("cod_version_issue").alias("cod_version_issue"),
        min_by("cod_version", "cod_version_issue").alias("cod_version"),
        bool_or("owned").alias("owned"),
    ]


def first_links(tracker: Tracker) -> DataFrame:
    """Return the first valid link for each issue id that has one."""
    return (
        filter_valid_links(tracker.links, tracker.versions, tracker.projects)
        .groupBy("cod_issue")
        .agg(*first_link_aggregates())
    )


def resolve_issue_versions(tracker: Tracker) -> DataFrame:
    """Return the release for each issue id with at least one link that resolves to a project.

    The release comes from the first link, even if only a later link resolves to a project.
    """
    if tracker.resolved_links:
        return tracker.resolved_links()
    return first_links(tracker).filter("owned").select("cod_issue", "cod_version")


def with_cached_issue_versions(tracker: Tracker) -> Tracker:
    """Return an equivalent tracker that materializes ``resolve_issue_versions`` on first use.

    The cached result stays valid regardless of changes to the issue table.
    """
    get_cached_versions = cache(lambda: materialize(resolve_issue_versions(tracker)))
    return Tracker(
        tracker.spark, lambda _, table: tracker.table(table), get_cached_versions
    )


def with_project(issues: DataFrame, sprint_projects: DataFrame) -> DataFrame:
    """Keep the issues whose sprint exists, and add that sprint's project, which may be null."""
    return lookup(issues, sprint_projects, "cod_sprint", spread_by="cod_issue")


def issue_facts(tracker: Tracker, *extra_columns: str) -> DataFrame:
    """Return one row per issue that has a sprint and a release, with ``FACT_COLUMNS`` and any extra issue columns."""
    tracker.open(*FACT_INPUTS)
    extra_columns = [name for name in extra_columns if name not in ISSUE_COLUMNS]
    issues = tracker.issues.select(*ISSUE_COLUMNS, *extra_columns)
    sprint_issues = with_project(
        issues, resolve_sprint_projects(tracker.sprints, tracker.projects)
    )
    return sprint_issues.join(resolve_issue_versions(tracker), "cod_issue").select(
        *FACT_COLUMNS, *extra_columns
    )


def get_project_facts(tracker: Tracker, *extra_columns: str) -> DataFrame:
    """Return the issue facts that have a project and therefore contribute to a feature row."""
    return issue_facts(tracker, *extra_columns).dropna(subset="cod_project")


def find_excluded_issues(tracker: Tracker) -> DataFrame:
    """Return the issues excluded from all feature rows, each with the first ``reason`` that applies."""
    sprints = resolve_sprint_projects(tracker.sprints, tracker.projects).withColumn(
        "has_sprint", lit(True)
    )
    reason = (
        when(col("has_sprint").isNull(), "no_sprint")
        .when(col("cod_version").isNull(), "no_version")
        .when(~col("owned"), "no_version_project")
        .when(col("cod_project").isNull(), "no_sprint_project")
    )
    return (
        lookup(tracker.issues, sprints, "cod_sprint", "left", spread_by="cod_issue")
        .join(first_links(tracker), "cod_issue", "left")
        .select("cod_issue", reason.alias("reason"), ESTIMATE_COL, TIME_SPENT_COL)
        .dropna(subset="reason")
    )
