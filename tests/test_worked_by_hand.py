"""Tests that check jobs against hand-calculated results on a small synthetic tracker dataset."""

from datetime import date, datetime

import pytest

from slipcast.operators.worklogs import compute_timespent_at_cutoff
from slipcast.plans import changes, features, relations, reports
from slipcast.sources.schemas import (
    ISSUE,
    ISSUE_UPDATE,
    LINK,
    PROJECT,
    SPRINT,
    VERSION,
    WORKLOG,
    WORKLOG_ENTRY,
)
from slipcast.sources.scratch import create_small_df
from slipcast.sources.tracker import Tracker
from tests.support import assert_same_rows, write_tables
from tests.trackers import make_records

HOUR = 3600
ONE_PROJECT = {
    PROJECT: make_records("cod_project key", [(1, "APP")]),
    SPRINT: make_records("cod_sprint name", [(1, "APP 1")]),
}


def may_datetime(day, hour=12):
    return datetime(2024, 5, day, hour)


def links(issue_version_pairs):
    return make_records(
        "cod_version_issue cod_issue cod_version",
        [(n, n, version) for n, version in issue_version_pairs],
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Release 10 has issues 1 and 2, which share a worklog. Releases 20 and 30 have one issue each, and 40 has none."""
    tables = {
        **ONE_PROJECT,
        VERSION: make_records(
            "cod_version cod_project released release_date",
            [
                (10, 1, True, may_datetime(10, 9)),
                (20, 1, True, may_datetime(10)),
                (30, 1, None, None),
                (40, 1, False, None),
            ],
        ),
        LINK: links([(1, 10), (2, 10), (3, 20), (4, 30), (5, 40)]),
        ISSUE: make_records(
            "cod_issue cod_sprint time_original_estimate timespent cod_worklog resolution_date updated",
            [
                (1, 1, 3 * HOUR, 5 * HOUR, 1, may_datetime(10, 23), may_datetime(1)),
                (2, 1, 1 * HOUR, None, 1, may_datetime(13, 1), may_datetime(1)),
                (3, 1, 2 * HOUR, 2 * HOUR, 2, may_datetime(8), may_datetime(1)),
                (4, 1, None, 0, None, None, may_datetime(1)),
            ],
        ),
        WORKLOG: make_records("cod_worklog total", [(1, 4)]),
        WORKLOG_ENTRY: make_records(
            "cod_worklog_entry cod_worklog created time_spent",
            [
                (1, 1, may_datetime(3), "30m"),
                (2, 1, may_datetime(1), "1h"),
                (3, 1, may_datetime(1, 18), "1h"),
                (4, 1, may_datetime(2), "n/a"),
                (5, 1, may_datetime(4), "1d"),
                (6, 2, None, "1h"),
            ],
        ),
        ISSUE_UPDATE: make_records(
            "cod_update received deleted cod_issue updated cod_sprint time_original_estimate timespent",
            [
                (1, may_datetime(20), False, 2, may_datetime(20), 1, 2 * HOUR, None),
                (
                    2,
                    may_datetime(20),
                    False,
                    3,
                    may_datetime(20),
                    1,
                    2 * HOUR,
                    2 * HOUR + 1,
                ),
                (3, may_datetime(21), False, 3, may_datetime(19), 1, 9 * HOUR, 0),
                (4, may_datetime(20), True, 4, may_datetime(20), None, None, None),
                (5, may_datetime(20), False, 5, may_datetime(20), 1, HOUR, 0),
            ],
        ),
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), tables)


def test_burnup_counts_shared_worklog_per_issue_and_flags_first_day_over_estimate(
    spark, folder
):
    assert sorted(reports.version_burnup(spark, folder).collect()) == [
        (10, 1, date(2024, 5, 1), 4 * HOUR, 4 * HOUR, 4 * HOUR, False),
        (10, 1, date(2024, 5, 3), 1 * HOUR, 5 * HOUR, 4 * HOUR, True),
        (10, 1, date(2024, 5, 4), 16 * HOUR, 21 * HOUR, 4 * HOUR, False),
    ]


def test_timespent_includes_entries_at_cutoff_and_excludes_later_or_undated_entries(
    spark, folder
):
    issues = [
        (10, 1, 1, may_datetime(3)),
        (10, 1, 1, may_datetime(3)),
        (11, 1, 1, may_datetime(3, 11)),
        (20, 1, 2, may_datetime(9)),
    ]
    facts_df = create_small_df(
        spark,
        issues,
        "cod_version int, cod_project int, cod_worklog bigint, cutoff timestamp_ntz",
    )
    timespent_df = compute_timespent_at_cutoff(
        facts_df, Tracker.from_folder(spark, folder).entries
    )
    assert sorted(timespent_df.collect()) == [
        (10, 1, 5 * HOUR),
        (11, 1, 2 * HOUR),
        (20, 1, 0),
    ]


def test_schedule_slip_is_measured_in_calendar_days(spark, folder):
    assert sorted(reports.schedule_slip(spark, folder).collect()) == [
        (10, 1, 1, may_datetime(10, 9), 0, may_datetime(13, 1), 3, 1),
        (20, 1, 0, may_datetime(10), 0, may_datetime(8), -2, 0),
        (30, 1, 0, None, 1, None, None, 0),
    ]


def test_reconciliation_includes_undated_and_orphaned_worklog_entries(spark, folder):
    assert sorted(relations.worklog_reconciliation(spark, folder).collect()) == [
        (1, 5 * HOUR, 5, 1, 10.5 * HOUR, -5.5 * HOUR, -1),
        (2, None, 5, 1, 10.5 * HOUR, -10.5 * HOUR, -1),
        (3, 2 * HOUR, 1, 0, HOUR, HOUR, None),
        (4, 0, 0, 0, 0, 0, None),
    ]


def test_label_changes_reports_each_change_type(spark, folder):
    assert sorted(changes.label_changes(spark, folder).collect()) == [
        (10, 1, "recovered", 1, HOUR, 0, 0),
        (20, 1, "turned_late", 0, 0, 1, 1),
        (30, 1, "vanished", 0, 0, None, None),
        (40, 1, "appeared", None, None, 0, -HOUR),
    ]


def test_feature_drift_is_maximal_when_open_and_released_distributions_do_not_overlap(
    spark, folder
):
    assert sorted(features.feature_drift(spark, folder).collect()) == [
        ("time_original_estimate", 2, 0, 3 * HOUR, 0, 1),
        ("timespent", 2, 0, 3.5 * HOUR, 0, 1),
    ]


def test_split_gain_for_perfectly_separable_labels(spark, tmp_path):
    """Nine releases estimated at 4s take 1s to 9s: four are on time (G = 2, H = 1), five late (G = -2.5, H = 1.25)."""
    tables = {
        **ONE_PROJECT,
        VERSION: make_records(
            "cod_version cod_project", [(n, 1) for n in range(1, 10)]
        ),
        LINK: links((n, n) for n in range(1, 10)),
        ISSUE: make_records(
            "cod_issue cod_sprint time_original_estimate timespent",
            [(n, 1, 4, n) for n in range(1, 10)],
        ),
    }
    expected_gain = 1.9**2 / 2 + 2.4**2 / 2.25 - 0.4**2 / 3.25
    gains_df = features.boosting_split_gains(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        gains_df.collect(), [("timespent", 4.0, expected_gain, 4, 5, 0, 5)]
    )
