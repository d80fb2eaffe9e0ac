"""Streaming jobs that maintain tables in ``output`` and return them. A job resumes if restarted on the same folder.

With a trigger ``interval``, such as "5 minutes", a job runs until it is stopped; without one it processes the available
data and exits. No job uses a watermark, so late-arriving changes and worklog entries are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from slipcast.functions.effort import ESTIMATE_COL, TIME_SPENT_COL
from slipcast.models.delay_model import DelayModel
from slipcast.models.recipes import ensure_risk_model
from slipcast.models.risk import compute_version_risks
from slipcast.operators import linking
from slipcast.operators.changes import merge_issue_changes
from slipcast.operators.features import (
    FEATURE_COLUMNS,
    ROW_KEYS,
    with_feature_values,
    is_epic,
    merge_aggregates,
    aggregate_by_category,
)
from slipcast.operators.joins import union_all
from slipcast.operators.upkeep import LabelView, VersionView, add_to_stored_sums
from slipcast.operators.worklogs import WORKLOG_TOTAL_COLUMNS, aggregate_by_project_day
from slipcast.sources.keyed_table import KeyedTable
from slipcast.sources.schemas import ISSUE, ISSUE_UPDATE, LINK, WORKLOG_ENTRY
from slipcast.sources.scratch import materialize, scratch_folder
from slipcast.sources.tracker import Tracker
from slipcast.streaming.runner import run_foreach_batch, read_stream

STATE_COLUMNS = ("status", ESTIMATE_COL, TIME_SPENT_COL, "cod_epic", "cod_sprint")


def stream_issue_state(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest state and distinct change count of every changed issue, including deleted issues."""
    output = output or scratch_folder(spark, "issue-state")
    state = struct(
        "updated",
        "cod_update",
        col("deleted").eqNullSafe(True).alias("deleted"),
        *STATE_COLUMNS,
    )
    latest_states = (
        read_stream(spark, folder, ISSUE_UPDATE)
        .select("cod_update", "cod_issue", state.alias("state"))
        .dropDuplicates(["cod_update"])
        .groupBy("cod_issue")
        .agg(F.max("state").alias("state"), count("*").alias("n_changes"))
        .select("cod_issue", "state.*", "n_changes")
        .select(
            "cod_issue", "cod_update", "updated", "deleted", *STATE_COLUMNS, "n_changes"
        )
    )
    table = KeyedTable(spark, f"{output}/states", ["cod_issue"])
    # A replayed batch must still be computed, or Spark would not commit its state store for that batch.
    run_foreach_batch(
        latest_states,
        lambda df, batch_id: table.apply(batch_id, materialize(df)),
        output,
        interval,
    )
    table.initialize(lambda: spark.createDataFrame([], latest_states.schema))
    return table.read()


def stream_issue_facts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the issue facts from separate issue and link streams, whose records may arrive in any order.

    A stream-stream join would keep every link in state. Instead, the ``arrivals`` table stores one record per issue:
    the issue itself, its lowest link so far, and whether any link has resolved to a project. Skew is measured per
    batch, so a release with a sudden spike in links is immediately spread across tasks.
    """
    output = output or scratch_folder(spark, "issue-facts")
    tracker = Tracker.from_folder(spark, folder)
    sprints = linking.resolve_sprint_projects(tracker.sprints, tracker.projects)
    issues = read_stream(spark, folder, ISSUE).select(
        *linking.ISSUE_COLUMNS, lit(False).alias("is_link")
    )
    stream = union_all(
        [issues, read_stream(spark, folder, LINK).withColumn("is_link", lit(True))]
    )
    arrivals, table = (
        KeyedTable(spark, f"{output}/{name}", ["cod_issue"])
        for name in ("arrivals", "facts")
    )

    def merge_records(*dfs: DataFrame) -> DataFrame:
        issue_aggs = [F.max(name).alias(name) for name in linking.ISSUE_COLUMNS[1:]]
        return (
            union_all(dfs)
            .groupBy("cod_issue")
            .agg(*issue_aggs, *linking.first_link_aggregates())
        )

    def aggregate_by_issue(df: DataFrame) -> DataFrame:
        links = linking.filter_valid_links(
            df.filter("is_link").select(*LINK.columns),
            tracker.versions,
            tracker.projects,
        )
        return merge_records(df.filter("NOT is_link"), links)

    def build_facts(records: DataFrame) -> DataFrame:
        return linking.with_project(records.filter("owned"), sprints).select(
            *linking.FACT_COLUMNS
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = materialize(aggregate_by_issue(materialize(batch_df)))
        if arrivals.exists():
            # The merge is idempotent, so a replayed batch can safely read what its first attempt wrote.
            records = materialize(
                merge_records(
                    records,
                    arrivals.read_around(records).join(records, "cod_issue", "semi"),
                )
            )
        arrivals.apply(batch_id, records)
        table.apply(batch_id, build_facts(records))

    run_foreach_batch(stream, process_batch, output, interval)
    table.initialize(
        lambda: build_facts(
            aggregate_by_issue(spark.createDataFrame([], stream.schema))
        )
    )
    return table.read()


def stream_version_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the long-format feature table as issues arrive. Features are stored with their running aggregates."""
    output = output or scratch_folder(spark, "version-features")
    tracker = Tracker.from_folder(spark, folder)
    sprints = linking.resolve_sprint_projects(tracker.sprints, tracker.projects)
    versions = materialize(linking.resolve_issue_versions(tracker))
    table = KeyedTable(spark, f"{output}/features", [*ROW_KEYS, "feature"])

    def build_upserts(issues: DataFrame) -> DataFrame:
        aggregates = aggregate_by_category(
            linking.with_project(issues, sprints).join(versions, "cod_issue")
        )
        if not table.exists():
            return with_feature_values(aggregates)
        # A new issue changes all the shares of its feature row, but only the count of its own epic.
        scope = when(is_epic(), col("category")).otherwise("")
        aggregates = materialize(aggregates).withColumn("scope", scope)
        existing = (
            table.read_around(aggregates)
            .filter(col("feature") != TIME_SPENT_COL)
            .withColumn("scope", scope)
        )
        return with_feature_values(
            merge_aggregates(
                aggregates, existing.join(aggregates, [*ROW_KEYS, "scope"], "semi")
            )
        )

    issues = read_stream(spark, folder, ISSUE).select(*linking.ISSUE_COLUMNS)
    run_foreach_batch(
        issues,
        lambda df, batch_id: table.apply(batch_id, build_upserts(df)),
        output,
        interval,
    )
    table.initialize(lambda: build_upserts(spark.createDataFrame([], issues.schema)))
    return table.read().select(*FEATURE_COLUMNS)


def stream_logged_time(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain logged time per project and day as worklog entries arrive. Late entries count by their event date."""
    output = output or scratch_folder(spark, "logged-time")
    facts = linking.get_project_facts(Tracker.from_folder(spark, folder), "cod_worklog")
    worklog_projects = materialize(
        facts.select("cod_worklog", "cod_project").dropna().distinct()
    )
    table = KeyedTable(spark, f"{output}/days", ["cod_project", "work_date"])

    def build_upserts(entries: DataFrame) -> DataFrame:
        return add_to_stored_sums(
            table,
            aggregate_by_project_day(entries, worklog_projects),
            WORKLOG_TOTAL_COLUMNS,
        )

    entries = read_stream(spark, folder, WORKLOG_ENTRY).select(
        "cod_worklog", "created", "time_spent"
    )
    run_foreach_batch(
        entries,
        lambda df, batch_id: table.apply(batch_id, build_upserts(df)),
        output,
        interval,
    )
    table.initialize(lambda: build_upserts(spark.createDataFrame([], entries.schema)))
    return table.read()


def stream_overrun_labels(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain totals and labels per feature row, starting from the snapshot, as issues are edited, moved or deleted."""
    output = output or scratch_folder(spark, "overrun-labels")
    view = LabelView(spark, Tracker.from_folder(spark, folder), output)
    run_foreach_batch(
        read_stream(spark, folder, ISSUE_UPDATE), view.apply, output, interval
    )
    return view.read()


def stream_delay_risk(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Maintain each release's delay risk, rescoring it whenever its issues change.

    The model is loaded from ``model_folder``; without one, a model is first fitted on the snapshot. When the stream
    ends, a ``batch_risk`` column is added for reconciliation by batch-scoring the final issues with the same model.
    """
    output = output or scratch_folder(spark, "delay-risk")
    tracker = linking.with_cached_issue_versions(Tracker.from_folder(spark, folder))
    model = DelayModel.load(
        spark, model_folder or ensure_risk_model(spark, tracker, f"{output}/model")
    )
    if missing_cols := set(model.attributes) - set(linking.ISSUE_COLUMNS):
        raise ValueError(
            f"The model needs {', '.join(missing_cols)}, which this stream does not keep."
        )

    def score_versions(facts: DataFrame) -> DataFrame:
        return compute_version_risks(model.score(aggregate_by_category(facts))).select(
            "cod_version", "n_rows", "n_issues", "delay_risk"
        )

    view = VersionView(spark, tracker, output, ["cod_version"], score_versions)
    run_foreach_batch(
        read_stream(spark, folder, ISSUE_UPDATE), view.apply, output, interval
    )

    final_facts = linking.issue_facts(
        tracker.with_issues(merge_issue_changes(tracker.issues, tracker.updates))
    )
    batch_risks = score_versions(final_facts).selectExpr(
        "cod_version", "delay_risk AS batch_risk"
    )
    return view.read().join(batch_risks, "cod_version", "full")
