"""Column expressions for estimated time, time spent and the derived late label. Null durations are treated as zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

ESTIMATE_COL = "time_original_estimate"
TIME_SPENT_COL = "timespent"
EFFORT_COLS = (ESTIMATE_COL, TIME_SPENT_COL)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return zeroifnull(F.sum(column))


def effort_aggregates() -> list[Column]:
    """Return aggregate expressions for the issue count, total estimate and total time spent."""
    return [
        count("*").alias("n_issues"),
        total(ESTIMATE_COL).alias(ESTIMATE_COL),
        total(TIME_SPENT_COL).alias(TIME_SPENT_COL),
    ]


def overrun_seconds() -> Column:
    """Return time spent minus the estimate, in seconds. The result is negative when under the estimate."""
    return zeroifnull(TIME_SPENT_COL) - zeroifnull(ESTIMATE_COL)


def is_late() -> Column:
    """Return whether time spent is strictly greater than the estimate."""
    return zeroifnull(TIME_SPENT_COL) > zeroifnull(ESTIMATE_COL)


def late_label() -> Column:
    """Return the training label: 1 for late, 0 for on time."""
    return is_late().cast("int")
