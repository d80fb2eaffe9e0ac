"""DuckDB SQL reference queries for the change feed jobs."""

import re

from slipcast.plans.features_sql import OVERRUN_LABEL, VERSION_FEATURES

VALIDATE_ISSUE_UPDATES = """
SELECT cod_update, cod_issue, count(*) AS n_deliveries, faults = '' AS accepted, faults
FROM (
  SELECT cod_update, cod_issue, concat_ws(',',
    if(length(assignee) > 255, 'assignee', NULL),
    if(cod_epic IS NOT NULL AND cod_epic NOT IN (SELECT cod_epic FROM tb_epic), 'cod_epic', NULL),
    if(cod_parent IS NOT NULL AND cod_parent NOT IN (
      SELECT cod_issue FROM tb_issue UNION SELECT cod_issue FROM tb_issue_update), 'cod_parent', NULL),
    if(cod_sprint IS NOT NULL AND cod_sprint NOT IN (SELECT cod_sprint FROM tb_sprint), 'cod_sprint', NULL),
    if(cod_worklog IS NOT NULL AND cod_worklog NOT IN (SELECT cod_worklog FROM tb_worklog), 'cod_worklog', NULL),
    if(length(issuetype) > 255, 'issuetype', NULL),
    if(length(key) > 255, 'key', NULL),
    if(length(priority) > 255, 'priority', NULL),
    if(length(status) > 255, 'status', NULL),
    if(length(summary) > 255, 'summary', NULL)) AS faults
  FROM tb_issue_update
)
GROUP BY cod_update, cod_issue, faults
"""

MERGE_ISSUE_UPDATES = """
SELECT * EXCLUDE (cod_update, received, deleted)
FROM (
  SELECT DISTINCT ON (cod_issue) * FROM (FROM tb_issue UNION ALL BY NAME FROM tb_issue_update)
  ORDER BY updated DESC NULLS LAST, cod_update DESC NULLS LAST
)
WHERE deleted IS NOT TRUE
"""


def _over_merged_issues(query: str) -> str:
    rewritten_query = re.sub(r"\btb_issue\b", "merged", query)
    return f"WITH merged AS ({MERGE_ISSUE_UPDATES}) SELECT * FROM ({rewritten_query})"


MERGED_VERSION_FEATURES = _over_merged_issues(VERSION_FEATURES)
MERGED_OVERRUN_LABEL = _over_merged_issues(OVERRUN_LABEL)

LABEL_CHANGES = f"""
SELECT cod_version, cod_project,
       CASE WHEN b.label IS NULL THEN 'appeared' WHEN a.label IS NULL THEN 'vanished'
            WHEN a.label = 1 THEN 'turned_late' ELSE 'recovered' END AS change_kind,
       b.label AS label_before, b.overrun AS overrun_before, a.label AS label_after, a.overrun AS overrun_after
FROM ({OVERRUN_LABEL}) b FULL JOIN ({MERGED_OVERRUN_LABEL}) a USING (cod_version, cod_project)
WHERE a.label IS DISTINCT FROM b.label
"""
