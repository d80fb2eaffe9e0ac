"""DuckDB SQL equivalents of the data quality checks."""

from slipcast.sources.schemas import FOREIGN_KEYS, SNAPSHOT_TABLES, TEXT

TABLE_SCAN = "UNION ALL".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{data_type.simpleString()}' AS data_type,
           count(*) AS n_rows, count(*) - count({column}) AS n_null,
           if({data_type == TEXT}, max(length({column}::VARCHAR)), NULL)::INT AS max_length,
           if({data_type == TEXT}, count(*) FILTER (length({column}::VARCHAR) > {table.text_limits.get(column, 0)}),
              NULL) AS n_too_long
    FROM {table.name}
    """ for table in SNAPSHOT_TABLES for column, data_type in table.columns.items())

REFERENCE_AUDIT = "UNION ALL".join(f"""(
    WITH children AS (SELECT {key.column} AS id FROM {key.child.name}),
    parents AS (SELECT {key.parent.key} AS id FROM {key.parent.name})
    SELECT '{key.child.name}' AS child_table, '{key.column}' AS child_column, '{key.parent.name}' AS parent_table,
           count(*) AS n_rows, count(*) - count(id) AS n_null,
           (SELECT count(id) FROM children ANTI JOIN parents USING (id)) AS n_dangling,
           (SELECT count(*) FROM parents ANTI JOIN children USING (id)) AS n_childless,
           (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM children JOIN parents USING (id) GROUP BY id))
             AS max_children
    FROM children
    )""" for key in FOREIGN_KEYS)
