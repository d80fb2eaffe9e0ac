r"""Read and write comma-separated dumps in the text format of PostgreSQL's ``COPY ... (DELIMITER ',', HEADER)``.

A null is ``\N``, and a backslash escapes commas, line breaks and itself. Unlike quoted CSV this keeps every record
on one line, so files of any size are splittable and a malformed record cannot corrupt the next one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from slipcast.session import session_settings
from slipcast.sources.schemas import TEXT, SchemaError, Table
from slipcast.sources.scratch import materialize
from slipcast.sources.tracker import table_path

NULL = "\\N"
ESCAPED_BACKSLASH = "\\\\"
# Escape sequences for the special characters other than backslash.
ESCAPES = {
    ",": "\\,",
    "\b": "\\b",
    "\f": "\\f",
    "\n": "\\n",
    "\r": "\\r",
    "\t": "\\t",
    "\v": "\\v",
}
FIELD_PATTERN = r"(?s)\G((?:[^,\\]++|\\.)*+),"
# CSV options that write a single column verbatim. Unlike the text writer, the CSV writer adds a header to every file.
RAW_CSV_OPTIONS = {
    "sep": "\t",
    "quote": "",
    "escapeQuotes": False,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Each task keeps two writers open, for valid and invalid records. At this limit Spark falls back to an in-memory sort.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class LoadedDump(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def write_dump(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as dump files, each with a header."""
    fields = [
        _escape(df[name]) if dtype == "string" else df[name].cast("string")
        for name, dtype in df.dtypes
    ]
    record = concat_ws(",", *[coalesce(field, lit(NULL)) for field in fields])
    df.select(record.alias(",".join(df.columns))).write.csv(
        folder, header=True, **RAW_CSV_OPTIONS
    )


def parse_dump(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the ``record`` column into a typed struct ``row`` and an array of validation errors, ``faults``.

    Each error is either ``field count`` or the name of a column with an uncastable value or a null primary key.
    """
    record = col("record")
    regex_split = regexp_extract_all(concat(record, lit(",")), lit(FIELD_PATTERN))
    fields = when(
        record.contains(ESCAPES[","]) | record.endswith("\\"), regex_split
    ).otherwise(split(record, ","))
    raw_values = {
        name: nullif(get("fields", i), lit(NULL))
        for i, name in enumerate(table.columns)
    }
    typed_values = {
        name: (
            _unescape(raw_values[name])
            if data_type == TEXT
            else raw_values[name].try_cast(data_type)
        )
        for name, data_type in table.columns.items()
    }
    is_well_formed = (size("fields") == len(table.columns)) & (
        array_join("fields", ",") == record
    )
    column_errors = [
        when(
            col("row")[name].isNull()
            & (raw_values[name].isNotNull() | lit(name == table.key)),
            name,
        )
        for name, data_type in table.columns.items()
        if data_type != TEXT
    ]
    errors = when(is_well_formed, array_compact(array(*column_errors))).otherwise(
        array(lit("field count"))
    )
    return (
        lines.withColumn("fields", fields)
        .withColumn(
            "row", struct(*[value.alias(name) for name, value in typed_values.items()])
        )
        .withColumn("faults", errors)
        .drop("fields")
    )


def load_dump(
    spark: SparkSession, dump_path: str, table: Table, folder: str
) -> LoadedDump:
    """Load a dump as a Parquet table in ``folder``, writing invalid records verbatim to a quarantine table."""
    lines = spark.read.text(dump_path).select(
        col("value").alias("record"), col("_metadata.file_name").alias("file")
    )
    header = ",".join(table.columns)
    first_line = lines.filter("_metadata.file_block_start = 0").first()
    if first_line and first_line.record != header:
        raise SchemaError(
            f"{table.name}: {first_line.file} does not begin with the header {header}"
        )

    is_valid = col("is_fit")
    parsed = parse_dump(lines.filter(col("record") != header), table).withColumn(
        "is_fit", size("faults") == 0
    )
    # Partition by validity so that the table and quarantine writes each scan only their own records.
    with session_settings(spark, CONCURRENT_WRITER_SETTINGS):
        records = materialize(
            parsed.withColumn("record", when(~is_valid, col("record"))),
            split_by="is_fit",
        )
    valid_path = table_path(folder, table)
    quarantine_path = f"{folder}/{table.name}_quarantine.parquet"
    records.filter(is_valid).select("row.*").write.mode("overwrite").parquet(valid_path)
    records.filter(~is_valid).drop("row", "is_fit").write.mode("overwrite").parquet(
        quarantine_path
    )
    return LoadedDump(
        spark.read.parquet(valid_path), spark.read.parquet(quarantine_path)
    )


def _escape(text: Column) -> Column:
    for character, escape_seq in {"\\": ESCAPED_BACKSLASH, **ESCAPES}.items():
        text = replace(text, lit(character), lit(escape_seq))
    return text


def _unescape(text: Column) -> Column:
    """Decode escape sequences, splitting on escaped backslashes first so they cannot start another sequence."""

    def unescape_segment(segment: Column) -> Column:
        for character, escape_seq in ESCAPES.items():
            segment = replace(segment, lit(escape_seq), lit(character))
        return segment

    unescaped = array_join(transform(split(text, r"\\\\"), unescape_segment), "\\")
    return when(text.contains("\\"), unescaped).otherwise(text)
