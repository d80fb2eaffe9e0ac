import pytest

from slipcast.plans import features_sql, forecasting, linking_sql, relations_sql
from tests.support import assert_same_rows, roc_auc, run_jobs, run_sql

KNOWN_AT_MIDPOINT_SQL = f"""
WITH cutoffs AS (
  SELECT cod_version, start_date + to_microseconds(date_diff('microsecond', start_date, release_date) // 2) AS cutoff
  FROM tb_version WHERE start_date <= release_date
),
bookings AS (
  SELECT e.cod_worklog, created, logged_seconds
  FROM ({relations_sql.WORKLOG_DURATIONS}) JOIN tb_worklog_entry e USING (cod_worklog_entry)
),
issues AS (
  SELECT cod_version, cod_project, cutoff, (created <= cutoff) IS TRUE AS is_known, i.time_original_estimate,
         (SELECT sum(logged_seconds) FROM bookings b
          WHERE b.cod_worklog = i.cod_worklog AND b.created <= cutoff) AS spent
  FROM ({linking_sql.PROJECT_FACTS}) JOIN cutoffs USING (cod_version) JOIN tb_issue i USING (cod_issue)
)
SELECT cod_version, cod_project, cutoff, count(*) FILTER (is_known),
       coalesce(sum(issues.time_original_estimate) FILTER (is_known), 0), coalesce(sum(spent) FILTER (is_known), 0),
       label
FROM issues JOIN ({features_sql.OVERRUN_LABEL}) USING (cod_version, cod_project) GROUP BY ALL
"""
YEARLY_HISTORY_SQL = f"""
SELECT cod_version, l.cod_project, year(release_date), label, count(*) OVER past, coalesce(sum(label) OVER past, 0)
FROM ({features_sql.OVERRUN_LABEL}) l JOIN tb_version USING (cod_version) WHERE release_date IS NOT NULL
WINDOW past AS (ORDER BY year(release_date) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


@pytest.fixture(scope="module")
def rows_of(spark, medium_folder):
    futures = run_jobs(
        spark,
        [forecasting.midpoint_forecast, forecasting.yearly_backtest],
        medium_folder,
    )
    return lambda job: futures[job].result()[1]


def auc_from_rows(rows):
    assert all(row.prediction == (row.probability > 0.5) for row in rows)
    return roc_auc([row.label for row in rows], [row.probability for row in rows])


def test_midpoint_forecast_matches_sql_and_beats_chance(rows_of, medium_folder):
    rows = rows_of(forecasting.midpoint_forecast)
    assert_same_rows(
        [(*row[:6], row.label) for row in rows],
        run_sql(KNOWN_AT_MIDPOINT_SQL, medium_folder)[1],
    )
    assert auc_from_rows([row for row in rows if row.subset == "test"]) >= 0.55


def test_backtest_scores_only_years_with_both_classes_in_history(
    rows_of, medium_folder
):
    rows = rows_of(forecasting.yearly_backtest)
    assert_same_rows(
        [row[:6] for row in rows], run_sql(YEARLY_HISTORY_SQL, medium_folder)[1]
    )
    assert all(
        (row.probability is not None) == (0 < row.n_history_late < row.n_history)
        for row in rows
    )
    assert auc_from_rows([row for row in rows if row.probability is not None]) >= 0.55


def test_backtest_is_empty_without_releases(spark, empty_folder):
    assert forecasting.yearly_backtest(spark, empty_folder).collect() == []
