"""Helpers for writing small tables and comparing results."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from slipcast.plans.features_sql import FEATURE_MATRIX
from slipcast.sources.schemas import ISSUE_UPDATE, SNAPSHOT_TABLES
from slipcast.sources.scratch import create_small_df
from slipcast.sources.tracker import table_path

ALL_TABLES = (*SNAPSHOT_TABLES, ISSUE_UPDATE)


def add_file(folder, table, rows):
    """Append rows, given as dicts, to a table as a new Parquet file. Missing columns are null."""
    path = Path(table_path(str(folder), table))
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, since a streaming query may be watching the folder.
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path / "_incoming"
    )
    (path / "_incoming").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder, rows_by_table):
    """Write all tables to a folder. Tables missing from ``rows_by_table`` are written empty."""
    for table in ALL_TABLES:
        add_file(folder, table, rows_by_table.get(table, []))
    return str(folder)


def run_sql(sql, folder):
    """Run a DuckDB query over a folder of tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def load_feature_matrix(folder):
    """Return the dense feature matrix, labels and (version, project) keys computed by the reference SQL."""
    versions, projects, indexes, values, widths, labels = zip(
        *run_sql(FEATURE_MATRIX, folder)[1]
    )
    keys, row_indexes = np.unique(
        np.column_stack([versions, projects, labels]), axis=0, return_inverse=True
    )
    matrix = np.zeros((len(keys), widths[0]))
    matrix[row_indexes, indexes] = values
    return matrix, keys[:, 2], keys[:, :2]


def run_jobs(spark, jobs, folder):
    """Run jobs in a thread pool and return a future per job, holding its DataFrame and rows or its exception."""

    def run_job(job):
        df = job(spark, folder)
        return df, df.collect()

    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def assert_matches_sql(df, sql, folder):
    columns, expected = run_sql(sql, folder)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a tolerance for floats. Non-float columns must form a unique key."""

    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def roc_auc(labels, scores):
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(list(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def make_classification_data(n_rows, seed):
    """Generate a feature matrix and labels. Each distinct value gets its own bin; one feature is constant and one all zero."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((n_rows, 24))
    matrix[:, :2] = rng.integers(-4, 20, (n_rows, 2)) * 900
    matrix[:, 2:5] = rng.choice([0, 0.25, 0.5, 1], (n_rows, 3))
    matrix[:, 5] = 1
    matrix[:, 7:] = np.minimum(rng.poisson(0.15, (n_rows, 17)), 3)
    signal = (
        (matrix[:, 1] - matrix[:, 0]) / 4000 + 2 * matrix[:, 9] - matrix[:, 2] - 0.7
    )
    return matrix, (signal + rng.normal(0, 0.5, n_rows) > 0).astype(int)


def make_features_df(spark, matrix, labels=None):
    """Convert a dense matrix to a DataFrame with ``id``, ``label`` and sparse ``features`` columns."""
    labels = np.zeros(len(matrix), int) if labels is None else labels
    records = [
        (
            row_id,
            int(label),
            [(index, float(value)) for index, value in enumerate(row) if value],
        )
        for row_id, (row, label) in enumerate(zip(matrix, labels))
    ]
    return create_small_df(
        spark, records, "id bigint, label int, features map<bigint, double>"
    )


def dense(features, width):
    return np.array([features.get(index, 0.0) for index in range(width)])
