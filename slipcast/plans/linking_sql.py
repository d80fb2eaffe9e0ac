"""DuckDB SQL equivalents of the linking jobs."""

SPRINT_PROJECT_MATCH = """
SELECT cod_sprint, cod_project, p.key AS project_key, s.name AS sprint_name,
       count(*) OVER sprint AS n_matches, cod_project = min(cod_project) OVER sprint AS chosen
FROM tb_sprint s JOIN tb_project p ON contains(s.name, p.key)
WINDOW sprint AS (PARTITION BY cod_sprint)
"""

SPRINT_PROJECTS = """
SELECT cod_sprint, min(cod_project) AS cod_project
FROM tb_sprint s LEFT JOIN tb_project p ON contains(s.name, p.key)
GROUP BY cod_sprint
"""

PROJECT_SPRINT_LISTS = f"""
SELECT cod_project, count(*) AS n_sprints, list(cod_sprint ORDER BY cod_sprint) AS sprint_ids
FROM ({SPRINT_PROJECT_MATCH}) GROUP BY cod_project
"""

ISSUE_SPRINT_JOIN = """
SELECT cod_issue, cod_sprint, name AS sprint_name, state AS sprint_state
FROM tb_issue JOIN tb_sprint USING (cod_sprint)
"""

ISSUE_LINK_JOIN = """
SELECT cod_version_issue, cod_version, cod_issue, key AS issue_key
FROM tb_version_issue JOIN tb_issue USING (cod_issue)
"""

LINK_VERSION_JOIN = """
SELECT cod_version_issue, cod_issue, cod_version, name AS version_name, released
FROM tb_version_issue JOIN tb_version USING (cod_version)
"""

VERSION_PROJECT_JOIN = """
SELECT cod_version, name AS version_name, cod_project, key AS project_key
FROM tb_version JOIN tb_project USING (cod_project)
"""

ISSUE_VERSION_PATHS = f"""
SELECT cod_version_issue, cod_issue, cod_sprint, sprint_name, cod_version, version_name, cod_project, project_key
FROM tb_version_issue
JOIN ({ISSUE_SPRINT_JOIN}) USING (cod_issue)
JOIN ({VERSION_PROJECT_JOIN}) USING (cod_version)
"""

ELIGIBLE_ISSUES = f"""
SELECT cod_issue, time_original_estimate, timespent, priority, cod_sprint, cod_epic, issuetype
FROM tb_issue WHERE cod_issue IN (SELECT cod_issue FROM ({ISSUE_VERSION_PATHS}))
"""

ISSUE_PROJECT = f"""
SELECT cod_issue, cod_sprint, cod_project FROM tb_issue JOIN ({SPRINT_PROJECTS}) USING (cod_sprint)
"""

ISSUE_FIRST_VERSION = """
SELECT cod_issue, min(cod_version_issue) AS cod_version_issue, arg_min(cod_version, cod_version_issue) AS cod_version,
       count(*) AS n_links, count(DISTINCT cod_version) AS n_versions
FROM tb_version_issue JOIN tb_issue USING (cod_issue) JOIN tb_version USING (cod_version)
GROUP BY cod_issue
"""

ISSUE_FACTS = f"""
SELECT issue.*, cod_project, cod_version
FROM ({ELIGIBLE_ISSUES}) issue
JOIN ({SPRINT_PROJECTS}) USING (cod_sprint)
JOIN ({ISSUE_FIRST_VERSION}) USING (cod_issue)
"""

PROJECT_FACTS = f"SELECT * FROM ({ISSUE_FACTS}) WHERE cod_project IS NOT NULL"

ISSUE_EXCLUSIONS = f"""
SELECT cod_issue,
       CASE WHEN cod_issue NOT IN (SELECT cod_issue FROM ({ISSUE_SPRINT_JOIN})) THEN 'no_sprint'
            WHEN cod_issue NOT IN (SELECT cod_issue FROM ({ISSUE_FIRST_VERSION})) THEN 'no_version'
            WHEN cod_issue NOT IN (SELECT cod_issue FROM ({ELIGIBLE_ISSUES})) THEN 'no_version_project'
            ELSE 'no_sprint_project' END AS reason,
       time_original_estimate, timespent
FROM tb_issue WHERE cod_issue NOT IN (SELECT cod_issue FROM ({PROJECT_FACTS}))
"""

PROJECT_CONFLICTS = f"""
WITH pairs AS (
  SELECT cod_version, cod_project, count(*) AS n_issues,
         (sum(count(*)) OVER (PARTITION BY cod_version))::BIGINT AS version_issues
  FROM ({PROJECT_FACTS}) GROUP BY cod_version, cod_project
)
SELECT cod_version, pairs.cod_project, v.cod_project AS owner_project, n_issues, version_issues,
       n_issues / version_issues AS issue_share
FROM pairs JOIN tb_version v USING (cod_version)
WHERE pairs.cod_project IS DISTINCT FROM v.cod_project
"""

COUPLED_VERSIONS = """
WITH RECURSIVE links AS (SELECT cod_issue, cod_version FROM tb_version_issue JOIN tb_version USING (cod_version)),
edges AS (SELECT DISTINCT a.cod_version AS here, b.cod_version AS there FROM links a JOIN links b USING (cod_issue)),
reached(origin, cod_version) AS (
  SELECT cod_version, cod_version FROM tb_version WHERE cod_version NOT IN (SELECT here FROM edges WHERE there < here)
  UNION
  SELECT origin, there FROM reached JOIN edges ON here = cod_version WHERE there > origin
)
SELECT cod_version, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY cod_version
"""
