"""DuckDB SQL for the column profile expected of a complete database snapshot."""

from slipcast.sources.schemas import SNAPSHOT_TABLES, TEXT

CONTENT_PROFILE = "UNION ALL".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
           if({data_type == TEXT}, coalesce(sum(length({column}::VARCHAR)), 0), NULL)::BIGINT AS total_length
    FROM {table.name}
    """ for table in SNAPSHOT_TABLES for column, data_type in table.columns.items())
