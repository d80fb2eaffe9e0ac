"""Parse human-entered duration strings such as ``1d 2h 30m``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    substring,
    trim,
    when,
)

# Seconds per unit of working time: a week is five days and a day is eight hours.
UNIT_SECONDS = {"w": 144000, "d": 28800, "h": 3600, "m": 60, "s": 1}

TERM_PATTERN = "[0-9]{1,9}[wdhmsWDHMS]"
DURATION_PATTERN = rf"\A *+(?:{TERM_PATTERN} *+)++\z"


def duration_seconds(text: Column) -> Column:
    """Parse a duration into seconds. Return null unless the string consists only of valid terms and ASCII spaces."""
    units = UNIT_SECONDS | {
        unit.upper(): seconds for unit, seconds in UNIT_SECONDS.items()
    }
    unit_seconds = map_from_arrays(lit(list(units)), lit(list(units.values())))

    def add_term(acc: Column, term: Column) -> Column:
        amount = substring(term, lit(1), octet_length(term) - 1).cast("bigint")
        return acc + amount * unit_seconds[substring(term, -1, 1)]

    terms = regexp_extract_all(text, lit(TERM_PATTERN), 0)
    return when(
        text.rlike(DURATION_PATTERN), aggregate(terms, lit(0).cast("bigint"), add_term)
    )


def duration_parse_status(text: Column) -> Column:
    """Return ``ok`` for a valid duration, ``missing`` for a null or blank value, and ``unreadable`` otherwise."""
    is_blank = text.isNull() | (trim(text) == "")
    return (
        when(is_blank, "missing")
        .when(text.rlike(DURATION_PATTERN), "ok")
        .otherwise("unreadable")
    )
