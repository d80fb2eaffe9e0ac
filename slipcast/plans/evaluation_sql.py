"""DuckDB SQL reference queries for the baseline evaluations."""

from slipcast.plans.features_sql import OVERRUN_LABEL
from slipcast.plans.linking_sql import PROJECT_FACTS

_OVERDUE_PREDICTIONS = f"""
SELECT l.cod_project, label, coalesce(overdue, false)::INT AS prediction
FROM ({OVERRUN_LABEL}) l JOIN tb_version USING (cod_version)
"""

_CONFUSION_COUNTS = """
count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 1 AND prediction = 0) AS fn
"""

_METRICS = """
coalesce(tp / nullif(tp + fp, 0), 1) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 1) AS recall_score,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 1) AS f1_score
"""

CLASSIFICATION_REPORT = f"""
WITH predictions AS ({_OVERDUE_PREDICTIONS}),
counts AS (
  SELECT '1' AS report_row, {_CONFUSION_COUNTS} FROM predictions
  UNION ALL
  SELECT '0', {_CONFUSION_COUNTS} FROM (SELECT 1 - label AS label, 1 - prediction AS prediction FROM predictions)
),
classes AS (SELECT report_row, {_METRICS}, tp + fn AS support FROM counts WHERE tp + fp + fn > 0)
FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, avg((label = prediction)::INT), count(*) FROM predictions HAVING count(*) > 0
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes HAVING count(*) > 0
"""

ACCURACY = f"""
SELECT count(*) AS n_rows, {_CONFUSION_COUNTS}, coalesce(avg((label = prediction)::INT), 1) AS accuracy
FROM ({_OVERDUE_PREDICTIONS})
"""

ACCURACY_BY_PROJECT = f"""
SELECT cod_project, count(*) AS n_rows, {_CONFUSION_COUNTS}, avg((label = prediction)::INT) AS accuracy,
       greatest(avg(label), 1 - avg(label)) AS majority_share
FROM ({_OVERDUE_PREDICTIONS}) GROUP BY cod_project
"""

THRESHOLD_SWEEP = f"""
WITH releases AS (
  SELECT (coalesce(sum(timespent), 0) > coalesce(sum(time_original_estimate), 0))::INT AS label, count(*) AS n_issues,
         count(*) FILTER (coalesce(timespent, 0) > coalesce(time_original_estimate, 0)) AS n_over
  FROM ({PROJECT_FACTS}) GROUP BY cod_version, cod_project
),
predictions AS (
  SELECT threshold_pct, label, (100 * n_over > threshold_pct * n_issues)::INT AS prediction
  FROM (SELECT *, unnest(range(0, 101, 5)) AS threshold_pct FROM releases)
)
SELECT *, {_METRICS}, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 1) AS accuracy
FROM (
  SELECT threshold_pct::INT AS threshold_pct, {_CONFUSION_COUNTS}
  FROM range(0, 101, 5) thresholds(threshold_pct) LEFT JOIN predictions USING (threshold_pct) GROUP BY threshold_pct
)
"""
