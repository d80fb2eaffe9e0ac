"""DuckDB SQL reference queries for the feature jobs."""

from slipcast.plans.linking_sql import ISSUE_FACTS, PROJECT_FACTS

OVERRUN_LABEL = f"""
SELECT *, timespent - time_original_estimate AS overrun, (timespent > time_original_estimate)::INT AS label
FROM (
  SELECT cod_version, cod_project, count(*) AS n_issues,
         coalesce(sum(time_original_estimate), 0)::BIGINT AS time_original_estimate,
         coalesce(sum(timespent), 0)::BIGINT AS timespent
  FROM ({PROJECT_FACTS}) GROUP BY cod_version, cod_project
)
"""

VERSION_TIME_TOTALS = f"SELECT cod_version, cod_project, time_original_estimate, timespent FROM ({OVERRUN_LABEL})"

_SHARE_TEMPLATE = f"""
SELECT cod_version, cod_project, i.{{column}}, count(*) AS n_issues,
       count(*) / sum(count(*)) OVER (PARTITION BY cod_version, cod_project) AS issue_share
FROM ({PROJECT_FACTS}) JOIN tb_issue i USING (cod_issue)
GROUP BY cod_version, cod_project, i.{{column}}
QUALIFY i.{{column}} IS NOT NULL
"""
PRIORITY_SHARE = _SHARE_TEMPLATE.format(column="priority")
ISSUETYPE_SHARE = _SHARE_TEMPLATE.format(column="issuetype")
STATUS_SHARE = _SHARE_TEMPLATE.format(column="status")

EPIC_COUNTS = f"""
SELECT cod_version, cod_project, cod_epic, count(*) AS n_issues
FROM ({PROJECT_FACTS}) WHERE cod_epic IS NOT NULL GROUP BY ALL
"""

VERSION_FEATURES = f"""
SELECT cod_version, cod_project, unnest(['time_original_estimate', 'timespent']) AS feature,
       unnest([time_original_estimate, timespent])::DOUBLE AS feature_value
FROM ({OVERRUN_LABEL})
UNION ALL SELECT cod_version, cod_project, 'priority_' || priority, issue_share FROM ({PRIORITY_SHARE})
UNION ALL SELECT cod_version, cod_project, 'issuetype_' || issuetype, issue_share FROM ({ISSUETYPE_SHARE})
UNION ALL SELECT cod_version, cod_project, 'cod_epic_' || cod_epic, n_issues FROM ({EPIC_COUNTS})
"""

PRUNE_RARE_EPICS = f"""
SELECT * FROM ({VERSION_FEATURES})
QUALIFY NOT starts_with(feature, 'cod_epic_') OR count(*) OVER (PARTITION BY feature) >= 2
"""

_VOCABULARY_FROM_FACTS = """
SELECT attribute, category, row_number() OVER (ORDER BY family, epic, category) + 1 AS feature_index, n_issues
FROM (
  SELECT 1 AS family, 'priority' AS attribute, priority AS category, NULL AS epic, count(*) AS n_issues
  FROM facts GROUP BY priority
  UNION ALL SELECT 2, 'issuetype', issuetype, NULL, count(*) FROM facts GROUP BY issuetype
  UNION ALL SELECT 3, 'cod_epic', cod_epic::VARCHAR, cod_epic, count(*) FROM facts GROUP BY cod_epic
)
WHERE category IS NOT NULL
"""

_PREDICTORS_FROM_FACTS = f"""
SELECT attribute || '_' || category AS feature, feature_index FROM ({_VOCABULARY_FROM_FACTS})
UNION ALL VALUES ('time_original_estimate', 0), ('timespent', 1)
"""

PREDICTORS = f"WITH facts AS ({ISSUE_FACTS}) {_PREDICTORS_FROM_FACTS}"

CATEGORY_VOCABULARY = f"""
WITH facts AS ({ISSUE_FACTS})
SELECT *, attribute || '_' || regexp_replace(category, '[^A-Za-z0-9_]', '_', 'g')
          || if(regexp_full_match(category, '[A-Z0-9][a-z0-9]*'), '', '_' || feature_index) AS column_name
FROM ({_VOCABULARY_FROM_FACTS})
"""

ONE_HOT = f"""
WITH vocabulary AS ({CATEGORY_VOCABULARY})
SELECT cod_issue, cod_version, cod_project,
       p.feature_index AS priority_index, t.feature_index AS issuetype_index, e.feature_index AS epic_index,
       (SELECT count(*) FROM vocabulary) AS n_indicators
FROM ({ISSUE_FACTS})
LEFT JOIN vocabulary p ON p.attribute = 'priority' AND p.category = priority
LEFT JOIN vocabulary t ON t.attribute = 'issuetype' AND t.category = issuetype
LEFT JOIN vocabulary e ON e.attribute = 'cod_epic' AND e.category = cod_epic::VARCHAR
"""

FEATURE_MATRIX = f"""
WITH predictors AS ({PREDICTORS})
SELECT cod_version, cod_project, feature_index, feature_value, (SELECT count(*) FROM predictors) AS n_features, label
FROM ({VERSION_FEATURES}) JOIN predictors USING (feature) JOIN ({OVERRUN_LABEL}) USING (cod_version, cod_project)
"""

ENCODE_OPEN_VERSIONS = f"""
WITH history AS (SELECT cod_version FROM tb_version WHERE released),
facts AS (FROM ({ISSUE_FACTS}) SEMI JOIN history USING (cod_version))
SELECT cod_version, cod_project, feature, feature_index, feature_value
FROM ({VERSION_FEATURES}) ANTI JOIN history USING (cod_version) JOIN ({_PREDICTORS_FROM_FACTS}) USING (feature)
"""

EXPORT_FEATURES = f"""
SELECT row_number() OVER (ORDER BY cod_version, cod_project) AS row_no, cod_version, cod_project,
       coalesce(sum(time_original_estimate), 0)::BIGINT AS time_original_estimate,
       coalesce(sum(timespent), 0)::BIGINT AS timespent,
       count(priority) / count(*) AS priority_sum, count(issuetype) / count(*) AS issuetype_sum,
       count(DISTINCT cod_epic) AS n_epics, count(cod_epic) AS epic_issues
FROM ({PROJECT_FACTS}) GROUP BY cod_version, cod_project
"""

FEATURE_SCALING = f"""
WITH columns AS (
  SELECT feature, list_resize(list(coalesce(feature_value, 0)), (SELECT count(*) FROM ({OVERRUN_LABEL})), 0) AS cells
  FROM ({PREDICTORS}) LEFT JOIN ({VERSION_FEATURES}) USING (feature) GROUP BY feature
)
SELECT feature, count(*) FILTER (value <> 0) AS n_nonzero, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM (SELECT feature, unnest(cells) AS value FROM columns) GROUP BY feature
"""

BOOSTING_SPLIT_GAINS = f"""
WITH labels AS ({OVERRUN_LABEL}),
cells AS (
  SELECT feature, feature_value AS value, 1 AS n, label AS late
  FROM ({VERSION_FEATURES}) JOIN labels USING (cod_version, cod_project)
),
with_zeros AS (
  FROM cells
  UNION ALL
  SELECT feature, 0, (SELECT count(*) FROM labels) - sum(n), (SELECT sum(label) FROM labels) - sum(late)
  FROM cells GROUP BY feature
),
sides AS (
  SELECT DISTINCT feature, value AS split_value,
         (sum(n) OVER up_to)::BIGINT AS n_left, (sum(n) OVER whole - sum(n) OVER up_to)::BIGINT AS n_right,
         (sum(late) OVER up_to)::BIGINT AS late_left,
         (sum(late) OVER whole - sum(late) OVER up_to)::BIGINT AS late_right
  FROM with_zeros WHERE n > 0
  WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
),
gains AS (
  SELECT feature, split_value,
         greatest(abs(n_left / 2 - late_left) - 0.1, 0) ** 2 / (n_left / 4 + 1)
         + greatest(abs(n_right / 2 - late_right) - 0.1, 0) ** 2 / (n_right / 4 + 1)
         - greatest(abs((n_left + n_right) / 2 - late_left - late_right) - 0.1, 0) ** 2 / ((n_left + n_right) / 4 + 1)
           AS gain,
         n_left, n_right, late_left, late_right
  FROM sides WHERE n_left >= 4 AND n_right >= 4
)
SELECT DISTINCT ON (feature) *
FROM (FROM gains QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-9)
ORDER BY feature, split_value
"""

FEATURE_DRIFT = f"""
WITH features AS ({VERSION_FEATURES}),
cells AS (
  SELECT feature, coalesce(feature_value, 0) AS value, released IS TRUE AS is_history
  FROM (SELECT cod_version, l.cod_project, released FROM ({OVERRUN_LABEL}) l JOIN tb_version USING (cod_version))
  JOIN (SELECT DISTINCT feature FROM features) ON true
  LEFT JOIN features USING (cod_version, cod_project, feature)
),
gaps AS (
  SELECT *, sum(is_history::INT) OVER up_to / nullif(sum(is_history::INT) OVER whole, 0)
            - sum(1 - is_history::INT) OVER up_to / nullif(sum(1 - is_history::INT) OVER whole, 0) AS gap
  FROM cells WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (is_history AND value <> 0) AS history_nonzero,
       count(*) FILTER (NOT is_history AND value <> 0) AS open_nonzero,
       avg(value) FILTER (is_history) AS history_mean, avg(value) FILTER (NOT is_history) AS open_mean,
       max(abs(gap)) AS drift
FROM gaps GROUP BY feature
"""
