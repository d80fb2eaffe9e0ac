"""DuckDB SQL equivalents of the class count and class weight jobs."""

from slipcast.plans.features_sql import OVERRUN_LABEL

CLASS_COUNTS = f"SELECT label, count(*) AS n_rows FROM ({OVERRUN_LABEL}) GROUP BY label"

CLASS_WEIGHTS = f"""
SELECT cod_version, cod_project, label, count(*) OVER same_label AS class_rows,
       if(label = 0, 1, sum(1 - label) OVER () / count(*) OVER same_label) AS positive_weight,
       count(*) OVER () / (count(*) OVER same_label * count(DISTINCT label) OVER ()) AS balanced_weight
FROM ({OVERRUN_LABEL})
WINDOW same_label AS (PARTITION BY label)
"""
