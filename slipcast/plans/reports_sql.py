"""DuckDB SQL equivalents of the overrun reports."""

from slipcast.plans.features_sql import OVERRUN_LABEL
from slipcast.plans.linking_sql import PROJECT_FACTS, SPRINT_PROJECTS
from slipcast.plans.relations_sql import LOGGED_ENTRIES

_ISSUE_OVERRUNS = f"""
SELECT *, coalesce(timespent, 0) - coalesce(time_original_estimate, 0) AS own_overrun FROM ({PROJECT_FACTS})
"""

_TOTALS = """
coalesce(sum(time_original_estimate), 0)::BIGINT AS time_original_estimate,
coalesce(sum(timespent), 0)::BIGINT AS timespent
"""

PROJECT_OVERRUNS = f"""
SELECT cod_project, key AS project_key, count(label) AS n_rows, count(*) FILTER (label = 1) AS n_late,
       coalesce(sum(n_issues), 0)::BIGINT AS n_issues, {_TOTALS},
       coalesce(sum(overrun) FILTER (label = 1), 0)::BIGINT AS late_seconds, avg(label) AS late_share
FROM tb_project LEFT JOIN ({OVERRUN_LABEL}) USING (cod_project)
GROUP BY cod_project, key
"""

TOP_OVERRUNS = f"""
WITH worst AS (
  SELECT DISTINCT ON (cod_version, cod_project)
         cod_version, cod_project, cod_issue AS worst_issue, own_overrun AS worst_overrun
  FROM ({_ISSUE_OVERRUNS}) ORDER BY own_overrun DESC, cod_issue
)
SELECT l.cod_project,
       (row_number() OVER (PARTITION BY l.cod_project ORDER BY overrun DESC, cod_version))::INT AS overrun_rank,
       cod_version, name AS version_name, overrun, worst_issue, worst_overrun
FROM ({OVERRUN_LABEL}) l JOIN worst USING (cod_version, cod_project) JOIN tb_version USING (cod_version)
WHERE label = 1
QUALIFY overrun_rank <= 10
"""

EPIC_OVERRUNS = f"""
WITH labels AS (SELECT cod_version, cod_project, label FROM ({OVERRUN_LABEL}))
SELECT *, n_late / n_rows AS late_share, n_late / n_rows / nullif((SELECT avg(label) FROM labels), 0) AS lift
FROM (
  SELECT cod_epic, name AS epic_name, count(*) AS n_issues, sum(own_overrun)::BIGINT AS own_overrun,
         count(DISTINCT (cod_version, cod_project)) AS n_rows,
         count(DISTINCT (cod_version, cod_project)) FILTER (label = 1) AS n_late
  FROM ({_ISSUE_OVERRUNS}) JOIN labels USING (cod_version, cod_project) LEFT JOIN tb_epic USING (cod_epic)
  WHERE cod_epic IS NOT NULL
  GROUP BY cod_epic, name
)
"""

CATEGORY_OVERRUNS = f"""
SELECT ['both', 'priority', 'issuetype', 'all'][grouping(priority, issuetype) + 1] AS grain, priority, issuetype,
       count(*) AS n_issues, {_TOTALS}, count(*) FILTER (own_overrun > 0) AS n_over,
       avg((own_overrun > 0)::INT) AS over_share
FROM ({_ISSUE_OVERRUNS})
GROUP BY CUBE (priority, issuetype) HAVING count(*) > 0
"""

MONTHLY_OVERRUNS = f"""
SELECT *, sum(n_late) OVER so_far / sum(n_rows) OVER so_far AS running_late_share
FROM (
  SELECT l.cod_project, date_trunc('month', release_date)::DATE AS release_month, count(*) AS n_rows,
         sum(label)::BIGINT AS n_late, avg(label) AS late_share, sum(overrun)::BIGINT AS overrun
  FROM ({OVERRUN_LABEL}) l JOIN tb_version USING (cod_version)
  WHERE release_date IS NOT NULL GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY cod_project ORDER BY release_month)
"""

SPRINT_OVERRUNS = f"""
SELECT *, (timespent > time_original_estimate)::INT AS label
FROM (
  SELECT cod_sprint, cod_project, count(cod_issue) AS n_issues, count(resolution_date) AS n_resolved, {_TOTALS}
  FROM ({SPRINT_PROJECTS}) LEFT JOIN tb_issue USING (cod_sprint) GROUP BY cod_sprint, cod_project
)
"""

VERSION_BURNUP = f"""
WITH days AS (
  SELECT cod_version, cod_project, work_date, sum(logged_seconds)::BIGINT AS logged_seconds
  FROM ({PROJECT_FACTS}) JOIN tb_issue USING (cod_issue) JOIN ({LOGGED_ENTRIES}) USING (cod_worklog)
  WHERE logged_seconds IS NOT NULL GROUP BY ALL
),
running AS (
  SELECT days.*,
         (sum(logged_seconds) OVER (PARTITION BY cod_version, cod_project ORDER BY work_date))::BIGINT
           AS running_seconds,
         time_original_estimate
  FROM days JOIN ({OVERRUN_LABEL}) USING (cod_version, cod_project)
)
SELECT *, work_date IS NOT DISTINCT FROM min(work_date) FILTER (running_seconds > time_original_estimate)
                                           OVER (PARTITION BY cod_version, cod_project) AS first_over
FROM running
"""

SCHEDULE_SLIP = f"""
SELECT cod_version, f.cod_project, label, release_date, count(*) - count(resolution_date) AS n_unresolved,
       max(resolution_date) AS last_resolution, (max(resolution_date)::DATE - release_date::DATE)::INT AS slip_days,
       count(*) FILTER (resolution_date::DATE > release_date::DATE) AS n_resolved_late
FROM ({PROJECT_FACTS}) f
JOIN ({OVERRUN_LABEL}) USING (cod_version, cod_project)
JOIN tb_issue USING (cod_issue)
JOIN tb_version USING (cod_version)
GROUP BY cod_version, f.cod_project, label, release_date
"""
