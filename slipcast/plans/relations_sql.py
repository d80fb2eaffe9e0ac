"""DuckDB SQL equivalents of the relationship jobs."""

from slipcast.plans.linking_sql import SPRINT_PROJECT_MATCH

ISSUE_EPIC_JOIN = """
SELECT cod_issue, i.key AS issue_key, i.cod_epic, e.cod_epic IS NOT NULL AS found,
       e.key AS epic_key, e.name AS epic_name, e.summary AS epic_summary
FROM tb_issue i LEFT JOIN tb_epic e ON i.cod_epic = e.cod_epic
"""

ISSUE_WORKLOG_JOIN = """
SELECT cod_issue, timespent, i.cod_worklog, w.cod_worklog IS NOT NULL AS found, start_at, max_results, total
FROM tb_issue i LEFT JOIN tb_worklog w ON i.cod_worklog = w.cod_worklog
"""

WORKLOG_ENTRY_JOIN = """
SELECT cod_worklog_entry, author, created, time_spent, e.cod_worklog, w.cod_worklog IS NOT NULL AS found,
       start_at, max_results, total
FROM tb_worklog_entry e LEFT JOIN tb_worklog w ON e.cod_worklog = w.cod_worklog
"""

ISSUE_PARENT_JOIN = """
SELECT i.cod_issue, i.cod_parent, p.cod_issue IS NOT NULL AS found, p.key AS parent_key,
       p.issuetype AS parent_issuetype, p.status AS parent_status, p.cod_epic AS parent_epic,
       p.cod_sprint AS parent_sprint
FROM tb_issue i LEFT JOIN tb_issue p ON i.cod_parent = p.cod_issue
"""

_PAGINATE_PAIRS = """
SELECT relation, parent_id, (place // 1000)::INT AS page_no, max(n_children) AS n_children,
       coalesce(list(child_id ORDER BY child_id) FILTER (child_id IS NOT NULL), []) AS child_ids
FROM (
  SELECT *, row_number() OVER (PARTITION BY relation, parent_id ORDER BY child_id) - 1 AS place,
         count(child_id) OVER (PARTITION BY relation, parent_id) AS n_children
  FROM pairs
)
GROUP BY relation, parent_id, page_no
"""

NEST_CHILDREN = f"""
WITH pairs(relation, parent_id, child_id) AS (
  SELECT 'epic_issues', cod_epic, cod_issue FROM tb_epic LEFT JOIN tb_issue USING (cod_epic)
  UNION SELECT 'sprint_issues', cod_sprint, cod_issue FROM tb_sprint LEFT JOIN tb_issue USING (cod_sprint)
  UNION SELECT 'worklog_issues', cod_worklog, cod_issue FROM tb_worklog LEFT JOIN tb_issue USING (cod_worklog)
  UNION SELECT 'version_issues', cod_version, cod_issue
        FROM tb_version LEFT JOIN (FROM tb_version_issue SEMI JOIN tb_issue USING (cod_issue)) USING (cod_version)
  UNION SELECT 'worklog_entries', cod_worklog, cod_worklog_entry
        FROM tb_worklog LEFT JOIN tb_worklog_entry USING (cod_worklog)
  UNION SELECT 'project_versions', cod_project, cod_version FROM tb_project LEFT JOIN tb_version USING (cod_project)
)
{_PAGINATE_PAIRS}
"""

PROJECT_SPRINT_PAGES = f"""
WITH pairs(relation, parent_id, child_id) AS (
  SELECT '', cod_project, cod_sprint FROM tb_project LEFT JOIN ({SPRINT_PROJECT_MATCH}) USING (cod_project)
)
SELECT parent_id AS cod_project, page_no, n_children AS n_sprints, child_ids AS sprint_ids FROM ({_PAGINATE_PAIRS})
"""

ISSUE_HIERARCHY = """
WITH RECURSIVE below(cod_issue, root_issue, depth) AS (
  SELECT cod_issue, cod_issue, 0 FROM tb_issue i ANTI JOIN tb_issue p ON i.cod_parent = p.cod_issue
  UNION ALL
  SELECT i.cod_issue, root_issue, depth + 1 FROM below JOIN tb_issue i ON i.cod_parent = below.cod_issue
)
SELECT cod_issue, root_issue, depth, root_issue IS NULL AS looped FROM tb_issue LEFT JOIN below USING (cod_issue)
"""

ISSUE_SUBTREE_TOTALS = """
WITH RECURSIVE members(top, member) AS (
  SELECT cod_issue, cod_issue FROM tb_issue
  UNION
  SELECT top, cod_issue FROM members JOIN tb_issue ON cod_parent = member
)
SELECT *, (timespent > time_original_estimate)::INT AS label
FROM (
  SELECT top AS cod_issue, count(*) AS n_issues,
         coalesce(sum(time_original_estimate), 0)::BIGINT AS time_original_estimate,
         coalesce(sum(timespent), 0)::BIGINT AS timespent
  FROM members JOIN tb_issue ON tb_issue.cod_issue = member GROUP BY top
)
"""

WORKLOG_DURATIONS = """
SELECT cod_worklog_entry, cod_worklog, time_spent,
       CASE WHEN outcome = 'ok' THEN list_sum([
         term[:-2]::BIGINT
           * CASE term[-1] WHEN 'w' THEN 144000 WHEN 'd' THEN 28800 WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END
         FOR term IN regexp_extract_all(lower(time_spent), '[0-9]{1,9}[wdhms]')
       ])::BIGINT END AS logged_seconds,
       outcome
FROM (
  SELECT *, CASE WHEN regexp_full_match(coalesce(time_spent, ''), ' *') THEN 'missing'
                 WHEN regexp_full_match(time_spent, '( *[0-9]{1,9}[wdhmsWDHMS])+ *') THEN 'ok'
                 ELSE 'unreadable' END AS outcome
  FROM tb_worklog_entry
)
"""

LOGGED_ENTRIES = f"""
SELECT e.cod_worklog, created::DATE AS work_date, logged_seconds
FROM tb_worklog_entry e JOIN ({WORKLOG_DURATIONS}) USING (cod_worklog_entry)
WHERE created IS NOT NULL
"""

WORKLOG_RECONCILIATION = f"""
SELECT cod_issue, timespent, n_entries, n_unread, logged_seconds,
       coalesce(timespent, 0) - logged_seconds AS difference, total - n_entries AS missing_entries
FROM (
  SELECT cod_issue, timespent, cod_worklog, count(cod_worklog_entry) AS n_entries,
         count(cod_worklog_entry) - count(logged_seconds) AS n_unread,
         coalesce(sum(logged_seconds), 0)::BIGINT AS logged_seconds
  FROM tb_issue LEFT JOIN ({WORKLOG_DURATIONS}) USING (cod_worklog)
  GROUP BY cod_issue, timespent, cod_worklog
)
LEFT JOIN tb_worklog USING (cod_worklog)
"""
