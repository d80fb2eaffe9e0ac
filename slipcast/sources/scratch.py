"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import RDD, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slipcast.session import is_local

_scope_folders: ContextVar[list[str]] = ContextVar("scope_folders")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be left unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="slipcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def hadoop_path(spark: SparkSession | SparkContext, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique temporary folder that is deleted when the application exits."""
    folder = f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    _scope_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so that long-running jobs do not accumulate them."""
    created_folders: list[str] = []
    token = _scope_folders.set(created_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in created_folders:
            file_system, jvm_path = hadoop_path(spark, folder)
            file_system.delete(jvm_path, True)
            file_system.cancelDeleteOnExit(jvm_path)


def release_rdd(rdd: RDD) -> None:
    """Unpersist an RDD that is no longer needed and delete its checkpoint files, if any."""
    rdd.unpersist()
    if rdd.isCheckpointed():
        file_system, jvm_path = hadoop_path(rdd.context, rdd.getCheckpointFile())
        file_system.delete(jvm_path, True)


def materialize(
    df: DataFrame, options: Mapping[str, str] | None = None, split_by: str | None = None
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. ``options`` are passed to the Parquet writer.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate size statistics.
    The output is partitioned by the ``split_by`` column, if given, so that filters on it use partition pruning.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "table")
    df.write.mode("append").options(**(options or {})).parquet(
        folder, partitionBy=split_by
    )
    return spark.read.schema(df.schema).parquet(folder)


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as scores. Using Arrow gives the optimizer a known size."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, record)) for record in records], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
