"""Helpers for reading a table as a file stream and writing a stream to a table with ``foreachBatch``."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from slipcast.sources.schemas import Table
from slipcast.sources.scratch import scratch_scope
from slipcast.sources.tracker import table_path

BYTES_PER_BATCH = 8 * 2**30
NO_INPUT_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_stream(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read the table's Parquet files as a stream with the declared schema, regardless of file age.

    Raises ``SchemaError`` if the existing files are missing a column, which would otherwise be read as null.
    """
    try:
        table.check(spark.read.parquet(table_path(input_dir, table)).schema)
    except AnalysisException as error:
        if error.getCondition() not in NO_INPUT_ERROR_CLASSES:
            raise
    # File streams require a directory or a glob. A glob matching only this table also supports single-file tables.
    parent, _, name = re.sub(
        r"([*?\[\]{}\\])", r"\\\1", table_path(input_dir, table)
    ).rpartition("/")
    reader = spark.readStream.schema(table.schema).options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )
    return reader.parquet(f"{parent}/{{{name}}}").select(*table.columns)


def run_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> None:
    """Call ``batch_fn`` with each micro-batch and its batch ID.

    Runs indefinitely if a trigger ``interval`` is given, otherwise until all available input is processed.

    The checkpoint is stored under ``output_dir``. On restart, Spark replays the unfinished batch with the same rows
    and ID, so a ``batch_fn`` that commits idempotently by batch ID processes every row exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
