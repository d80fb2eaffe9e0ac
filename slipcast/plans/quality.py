"""Data quality checks for table files, which have no database to enforce schema constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipcast.operators.joins import union_all
from slipcast.operators.profiling import length_profile
from slipcast.operators.relations import audit_foreign_key
from slipcast.sources.schemas import FOREIGN_KEYS, SNAPSHOT_TABLES
from slipcast.sources.tracker import Tracker


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read every table with its declared schema and count the nulls and length violations per column."""
    tables = Tracker.from_folder(spark, folder).open(*SNAPSHOT_TABLES)
    return union_all(map(length_profile, tables, SNAPSHOT_TABLES))


def reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report nulls, dangling references, unreferenced parents and max children per parent for each foreign key."""
    tracker = Tracker.from_folder(spark, folder)
    return union_all(
        audit_foreign_key(tracker, foreign_key) for foreign_key in FOREIGN_KEYS
    )
