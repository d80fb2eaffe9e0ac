"""A merge-on-read Parquet table that supports upserts and deletes by key, in numbered, idempotent batches.

Each batch is written to its own folder and is committed only once Spark writes its ``_SUCCESS`` marker. A batch
stores only its changed rows, and readers merge those into the latest full snapshot, so a small batch never rewrites a
large table. Snapshots are range-partitioned by key, so a batch can also skip files that contain none of its keys.
Concurrent writers are not supported.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from slipcast.operators.joins import union_all
from slipcast.operators.ranking import top_k_per_group
from slipcast.sources.scratch import hadoop_path

FULL, CHANGES = "full", "changes"
INITIAL_SNAPSHOT_BATCH_ID = -1
# Approximate upper bound on the number of key range predicates pushed down to the Parquet reader per batch.
N_KEY_RANGES = 64


class Commit(NamedTuple):
    batch: int
    kind: str
    path: str


class KeyedTable:
    """A table in ``folder`` with primary key ``keys``. Keys must be non-null, and the first must be an integer.

    An instance sees the batches committed before it was created, plus its own commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        batches_per_copy: int = 20,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.batches_per_copy = batches_per_copy
        file_system, pattern = hadoop_path(spark, f"{folder}/batch_*/_SUCCESS")
        markers = file_system.globStatus(pattern) or []
        self._commits = sorted(
            self._commit(marker.getPath().getParent().getName()) for marker in markers
        )

    def exists(self) -> bool:
        return bool(self._commits)

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed one."""
        return (
            max(
                (commit.batch for commit in self._commits),
                default=INITIAL_SNAPSHOT_BATCH_ID,
            )
            + 1
        )

    def initialize(self, build_snapshot: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot if the table does not exist yet."""
        if not self.exists():
            self._write(build_snapshot(), INITIAL_SNAPSHOT_BATCH_ID, FULL)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were before the given batch ID."""
        snapshot, *deltas = self._live_commits(before)
        base_df = self.spark.read.schema(self._schema).parquet(snapshot.path)
        if not deltas:
            return base_df
        schema = base_df.select(
            "*", lit(False).alias("_deleted"), lit(0).cast("bigint").alias("_batch")
        ).schema
        changes = self.spark.read.schema(schema).parquet(
            *[commit.path for commit in deltas]
        )
        latest = (
            top_k_per_group(changes, self.keys, [desc("_batch")], 1, "_age")
            if len(deltas) > 1
            else changes
        )
        return self._overlay(base_df, latest)

    def read_around(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the rows whose first key occurs in ``keys_df``, using key ranges to skip files.

        Join the result to get exact matches. ``keys_df`` should be materialized, as it is scanned more than once.
        """
        df, key = self.read(before), self.keys[0]
        # With one file per commit there is little to skip, and computing the ranges would cost more than it saves.
        if len(df.inputFiles()) <= len(self._live_commits(before)):
            return df
        min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return df.limit(0)
        bucket = expr(f"{key} div {(max_key - min_key) // N_KEY_RANGES + 1}")
        bounds = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        return df.filter(
            reduce(
                operator.or_, (col(key).between(low, high) for _, low, high in bounds)
            )
        )

    def apply(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Commit a batch (IDs start at 0), skipping a replay of the last. No key may be both upserted and deleted."""
        last_id = self.next_batch() - 1
        if batch_id < last_id:
            raise ValueError(
                f"{self.folder} is at batch {last_id}, so batch {batch_id} cannot come from the same source."
            )
        if batch_id == last_id:
            return
        if not self.exists():
            self._write(upserts, batch_id, FULL)
            return
        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            changes = union_all(
                [changes, deletes.select(*self.keys, lit(True).alias("_deleted"))]
            )
        if len(self._live_commits()) < self.batches_per_copy:
            self._write(
                changes.withColumn("_batch", lit(batch_id).cast("bigint")),
                batch_id,
                CHANGES,
            )
        else:
            self._write(self._overlay(self.read(), changes), batch_id, FULL)

    def superseded_folders(self) -> list[str]:
        """Return the folders a cleanup job can delete: those not needed by new readers or a retry of the last batch."""
        commits = self._commits
        retained = (
            self._live_commits(before=commits[-1].batch) if len(commits) > 1 else []
        )
        return [commit.path for commit in commits[:-1] if commit not in retained]

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(self._live_commits()[0].path).schema

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes, self.keys, "anti").select(*base_df.columns)
        return unchanged_df.unionByName(
            changes.filter(~col("_deleted")).select(*base_df.columns)
        )

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> None:
        if kind == FULL:
            df = df.sort(*self.keys)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        commit = self._commit(f"batch_{batch_id}_{kind}_{uuid.uuid4().hex}")
        writer.parquet(commit.path)
        self._commits.append(commit)

    def _commit(self, folder_name: str) -> Commit:
        _, batch_id, kind, _ = folder_name.split("_")
        return Commit(int(batch_id), kind, f"{self.folder}/{folder_name}")

    def _live_commits(self, before: int | None = None) -> list[Commit]:
        """Return the latest full snapshot and the delta commits that follow it."""
        commits = [
            commit
            for commit in self._commits
            if before is None or commit.batch < before
        ]
        if not commits:
            raise FileNotFoundError(f"No table has been stored in {self.folder}.")
        return commits[
            max(i for i, commit in enumerate(commits) if commit.kind == FULL) :
        ]
