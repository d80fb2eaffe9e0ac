"""The tracker's tables as DataFrames with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from slipcast.session import map_concurrently
from slipcast.sources import schemas
from slipcast.sources.schemas import Table


def table_path(folder: str, table: Table) -> str:
    """Return the path of ``table`` under ``folder``: either a single Parquet file or a directory of them."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table, raising ``SchemaError`` rather than filling a missing column with nulls."""
    path = table_path(folder, table)
    df = spark.read.parquet(path)
    if df.schema == table.schema:
        return df
    table.check(df.schema)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


class Tracker:
    """A snapshot of the tracker and its change feed. Each table is loaded lazily on first access.

    ``resolved_links``, if given, returns the issue-to-release mapping, to avoid recomputing it from the links.
    """

    def __init__(
        self,
        spark: SparkSession,
        reader: Callable[[SparkSession, Table], DataFrame],
        resolved_links: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.table = cache(lambda table: reader(spark, table))
        self.resolved_links = resolved_links

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Tracker:
        return cls(spark, lambda _, table: read_table(spark, folder, table))

    def with_issues(self, issues: DataFrame) -> Tracker:
        """Return a copy of this tracker with the issue table replaced by ``issues``."""
        return Tracker(
            self.spark,
            lambda _, table: issues if table is schemas.ISSUE else self.table(table),
            self.resolved_links,
        )

    def open(self, *tables: Table) -> list[DataFrame]:
        """Load several tables concurrently, since each needs a file listing and a small job to check its schema."""
        return map_concurrently(self.spark, self.table, tables)

    @property
    def projects(self) -> DataFrame:
        return self.table(schemas.PROJECT)

    @property
    def sprints(self) -> DataFrame:
        return self.table(schemas.SPRINT)

    @property
    def versions(self) -> DataFrame:
        return self.table(schemas.VERSION)

    @property
    def epics(self) -> DataFrame:
        return self.table(schemas.EPIC)

    @property
    def issues(self) -> DataFrame:
        return self.table(schemas.ISSUE)

    @property
    def links(self) -> DataFrame:
        return self.table(schemas.LINK)

    @property
    def worklogs(self) -> DataFrame:
        return self.table(schemas.WORKLOG)

    @property
    def entries(self) -> DataFrame:
        return self.table(schemas.WORKLOG_ENTRY)

    @property
    def updates(self) -> DataFrame:
        return self.table(schemas.ISSUE_UPDATE)
