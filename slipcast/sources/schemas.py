"""Schemas of the issue tracker's tables: columns, types, string length limits and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()

DEFAULT_TEXT_LIMIT = 255

# Maps each declared type to the source types that convert to it losslessly.
COMPATIBLE_TYPES = {
    BIGINT: {"long", "integer", "short", "byte"},
    INT: {"integer", "short", "byte"},
    TEXT: {"string", "varchar", "char"},
    BOOLEAN: {"boolean"},
    TIMESTAMP: {"timestamp_ntz", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when a source is missing a declared column or stores it with an incompatible type."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key."""

    name: str
    columns: dict[str, DataType]
    longer_texts: dict[str, int] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def text_limits(self) -> dict[str, int]:
        """The maximum length, in code points, that the database accepts for each text column."""
        text_cols = [
            name for name, data_type in self.columns.items() if data_type == TEXT
        ]
        return {
            name: self.longer_texts.get(name, DEFAULT_TEXT_LIMIT) for name in text_cols
        }

    def check(self, source_schema: StructType) -> None:
        """Raise ``SchemaError`` unless ``source_schema`` has every declared column with a compatible type."""
        actual_types = {
            column.name.lower(): column.dataType for column in source_schema
        }
        errors = []
        for name, expected in self.columns.items():
            if name not in actual_types:
                errors.append(f"column {name} is missing")
            elif actual_types[name].typeName() not in COMPATIBLE_TYPES[expected]:
                errors.append(
                    f"column {name} is {actual_types[name].simpleString()}, not {expected.simpleString()}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the primary key of ``parent``."""

    child: Table
    column: str
    parent: Table


PROJECT = Table("tb_project", {"cod_project": BIGINT, "key": TEXT, "board_id": BIGINT})
COMPONENT = Table("tb_component", {"cod_component": BIGINT, "name": TEXT})
SPRINT = Table(
    "tb_sprint",
    {
        "cod_sprint": BIGINT,
        "name": TEXT,
        "state": TEXT,
        "start_date": TIMESTAMP,
        "end_date": TIMESTAMP,
        "complete_date": TIMESTAMP,
        "goal": TEXT,
    },
    longer_texts={"state": 500, "goal": 1000},
)
VERSION = Table(
    "tb_version",
    {
        "cod_version": BIGINT,
        "description": TEXT,
        "name": TEXT,
        "archived": BOOLEAN,
        "released": BOOLEAN,
        "start_date": TIMESTAMP,
        "release_date": TIMESTAMP,
        "overdue": BOOLEAN,
        "user_start_date": TEXT,
        "user_release_date": TEXT,
        "cod_project": BIGINT,
    },
    longer_texts={"description": 10000},
)
EPIC = Table(
    "tb_epic", {"cod_epic": BIGINT, "name": TEXT, "summary": TEXT, "key": TEXT}
)
ISSUE = Table(
    "tb_issue",
    {
        "cod_issue": BIGINT,
        "key": TEXT,
        "time_original_estimate": BIGINT,
        "time_estimate": BIGINT,
        "work_ratio": BIGINT,
        "cod_worklog": BIGINT,
        "status": TEXT,
        "timespent": BIGINT,
        "resolution_date": TIMESTAMP,
        "updated": TIMESTAMP,
        "created": TIMESTAMP,
        "flagged": BOOLEAN,
        "assignee": TEXT,
        "priority": TEXT,
        "issuetype": TEXT,
        "summary": TEXT,
        "cod_epic": BIGINT,
        "cod_sprint": BIGINT,
        "cod_parent": BIGINT,
    },
)
LINK = Table(
    "tb_version_issue",
    {"cod_version_issue": BIGINT, "cod_version": BIGINT, "cod_issue": BIGINT},
)
WORKLOG = Table(
    "tb_worklog",
    {"cod_worklog": BIGINT, "start_at": INT, "max_results": INT, "total": INT},
)
WORKLOG_ENTRY = Table(
    "tb_worklog_entry",
    {
        "cod_worklog_entry": BIGINT,
        "self_url": TEXT,
        "author": TEXT,
        "created": TIMESTAMP,
        "updated": TIMESTAMP,
        "time_spent": TEXT,
        "cod_worklog": BIGINT,
    },
)
ISSUE_UPDATE = Table(
    "tb_issue_update",
    {"cod_update": BIGINT, "received": TIMESTAMP, "deleted": BOOLEAN, **ISSUE.columns},
)

SNAPSHOT_TABLES = (
    PROJECT,
    COMPONENT,
    SPRINT,
    VERSION,
    EPIC,
    ISSUE,
    LINK,
    WORKLOG,
    WORKLOG_ENTRY,
)

FOREIGN_KEYS = (
    ForeignKey(VERSION, "cod_project", PROJECT),
    ForeignKey(ISSUE, "cod_epic", EPIC),
    ForeignKey(ISSUE, "cod_sprint", SPRINT),
    ForeignKey(ISSUE, "cod_worklog", WORKLOG),
    ForeignKey(ISSUE, "cod_parent", ISSUE),
    ForeignKey(LINK, "cod_version", VERSION),
    ForeignKey(LINK, "cod_issue", ISSUE),
    ForeignKey(WORKLOG_ENTRY, "cod_worklog", WORKLOG),
)
