"""Tests for every batch job with a SQL equivalent against its reference query, on sample, edge-case and empty tables."""

import pytest

from slipcast.plans import (
    changes,
    changes_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    linking,
    linking_sql,
    quality,
    quality_sql,
    relations,
    relations_sql,
    reports,
    reports_sql,
    sampling,
    sampling_sql,
)
from slipcast.session import session_settings
from tests.support import assert_same_rows, run_jobs, run_sql

SQL_BY_JOB = {
    quality.table_scan: quality_sql.TABLE_SCAN,
    quality.reference_audit: quality_sql.REFERENCE_AUDIT,
    linking.sprint_project_match: linking_sql.SPRINT_PROJECT_MATCH,
    linking.project_sprint_lists: linking_sql.PROJECT_SPRINT_LISTS,
    linking.issue_sprint_join: linking_sql.ISSUE_SPRINT_JOIN,
    linking.issue_link_join: linking_sql.ISSUE_LINK_JOIN,
    linking.link_version_join: linking_sql.LINK_VERSION_JOIN,
    linking.version_project_join: linking_sql.VERSION_PROJECT_JOIN,
    linking.issue_version_paths: linking_sql.ISSUE_VERSION_PATHS,
    linking.eligible_issues: linking_sql.ELIGIBLE_ISSUES,
    linking.issue_project: linking_sql.ISSUE_PROJECT,
    linking.issue_first_version: linking_sql.ISSUE_FIRST_VERSION,
    linking.issue_facts: linking_sql.ISSUE_FACTS,
    linking.drop_null_keys: linking_sql.PROJECT_FACTS,
    linking.issue_exclusions: linking_sql.ISSUE_EXCLUSIONS,
    linking.project_conflicts: linking_sql.PROJECT_CONFLICTS,
    linking.coupled_versions: linking_sql.COUPLED_VERSIONS,
    relations.issue_epic_join: relations_sql.ISSUE_EPIC_JOIN,
    relations.issue_worklog_join: relations_sql.ISSUE_WORKLOG_JOIN,
    relations.worklog_entry_join: relations_sql.WORKLOG_ENTRY_JOIN,
    relations.issue_parent_join: relations_sql.ISSUE_PARENT_JOIN,
    relations.nest_children: relations_sql.NEST_CHILDREN,
    relations.project_sprint_pages: relations_sql.PROJECT_SPRINT_PAGES,
    relations.issue_hierarchy: relations_sql.ISSUE_HIERARCHY,
    relations.issue_subtree_totals: relations_sql.ISSUE_SUBTREE_TOTALS,
    relations.worklog_durations: relations_sql.WORKLOG_DURATIONS,
    relations.worklog_reconciliation: relations_sql.WORKLOG_RECONCILIATION,
    features.version_features: features_sql.VERSION_FEATURES,
    features.overrun_label: features_sql.OVERRUN_LABEL,
    features.version_time_totals: features_sql.VERSION_TIME_TOTALS,
    features.priority_share: features_sql.PRIORITY_SHARE,
    features.issuetype_share: features_sql.ISSUETYPE_SHARE,
    features.status_share: features_sql.STATUS_SHARE,
    features.epic_counts: features_sql.EPIC_COUNTS,
    features.prune_rare_epics: features_sql.PRUNE_RARE_EPICS,
    features.category_vocabulary: features_sql.CATEGORY_VOCABULARY,
    features.one_hot: features_sql.ONE_HOT,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.encode_open_versions: features_sql.ENCODE_OPEN_VERSIONS,
    features.export_features: features_sql.EXPORT_FEATURES,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.feature_scaling: features_sql.FEATURE_SCALING,
    features.boosting_split_gains: features_sql.BOOSTING_SPLIT_GAINS,
    sampling.class_counts: sampling_sql.CLASS_COUNTS,
    sampling.class_weights: sampling_sql.CLASS_WEIGHTS,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.accuracy: evaluation_sql.ACCURACY,
    evaluation.accuracy_by_project: evaluation_sql.ACCURACY_BY_PROJECT,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    reports.project_overruns: reports_sql.PROJECT_OVERRUNS,
    reports.top_overruns: reports_sql.TOP_OVERRUNS,
    reports.epic_overruns: reports_sql.EPIC_OVERRUNS,
    reports.category_overruns: reports_sql.CATEGORY_OVERRUNS,
    reports.monthly_overruns: reports_sql.MONTHLY_OVERRUNS,
    reports.sprint_overruns: reports_sql.SPRINT_OVERRUNS,
    reports.version_burnup: reports_sql.VERSION_BURNUP,
    reports.schedule_slip: reports_sql.SCHEDULE_SLIP,
    changes.validate_issue_updates: changes_sql.VALIDATE_ISSUE_UPDATES,
    changes.merge_issue_updates: changes_sql.MERGE_ISSUE_UPDATES,
    changes.refresh_version_features: changes_sql.MERGED_VERSION_FEATURES,
    changes.label_changes: changes_sql.LABEL_CHANGES,
}

NO_BROADCAST_NON_UTC_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}
SETTINGS_BY_FOLDER = {
    "small_folder": {},
    "awkward_folder": NO_BROADCAST_NON_UTC_SETTINGS,
    "empty_folder": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_FOLDER)
def runs(spark, request):
    folder = request.getfixturevalue(request.param)
    settings = SETTINGS_BY_FOLDER[request.param]
    with session_settings(spark, settings):
        return folder, settings, run_jobs(spark, SQL_BY_JOB, folder)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql_without_cartesian_or_nested_loop_joins(runs, job):
    folder, settings, futures = runs
    df, rows = futures[job].result()
    columns, expected = run_sql(SQL_BY_JOB[job], folder)
    assert df.columns == columns
    assert_same_rows(rows, expected)

    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert settings != NO_BROADCAST_NON_UTC_SETTINGS or "Broadcast" not in plan
