"""DuckDB reference SQL for the final state of two streaming jobs. The others match the output of a batch job."""

from slipcast.plans.linking_sql import PROJECT_FACTS
from slipcast.plans.relations_sql import LOGGED_ENTRIES

ISSUE_STATES = """
SELECT DISTINCT ON (cod_issue)
       cod_issue, cod_update, updated, coalesce(deleted, false) AS deleted, status, time_original_estimate, timespent,
       cod_epic, cod_sprint, count(DISTINCT cod_update) OVER (PARTITION BY cod_issue) AS n_changes
FROM tb_issue_update
ORDER BY updated DESC NULLS LAST, cod_update DESC
"""

LOGGED_TIME = f"""
SELECT cod_project, work_date, count(*) AS n_entries, count(*) - count(logged_seconds) AS n_unread,
       coalesce(sum(logged_seconds), 0)::BIGINT AS logged_seconds
FROM (SELECT DISTINCT cod_project, cod_worklog FROM ({PROJECT_FACTS}) JOIN tb_issue USING (cod_issue))
JOIN ({LOGGED_ENTRIES}) USING (cod_worklog)
GROUP BY cod_project, work_date
"""
