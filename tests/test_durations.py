from pyspark.sql.functions import col

from slipcast.functions.durations import duration_parse_status, duration_seconds
from slipcast.sources.scratch import create_small_df

# These worklog durations, both valid and malformed, are synthetic test data.
SECONDS_BY_DURATION = {
    "1w": 144000,
    "1d 2h 30m": 37800,
    "1H30M": 5400,
    " 5s  5s ": 10,
    "0m": 0,
    "999999999w": 999999999 * 144000,
}
MISSING_DURATIONS = [None, "", "   "]
INVALID_DURATIONS = [
    "1.5h",
    "1,5h",
    "2 h",
    "90",
    "-30m",
    "h",
    "1h 5",
    "1h\n",
    "\t",
    "1h\u00a02m",
    "1234567890s",
    "\u0661h",
]


def test_parses_duration_only_when_entire_string_is_valid(spark):
    expected = {text: (seconds, "ok") for text, seconds in SECONDS_BY_DURATION.items()}
    expected |= dict.fromkeys(MISSING_DURATIONS, (None, "missing")) | dict.fromkeys(
        INVALID_DURATIONS, (None, "unreadable")
    )
    df = create_small_df(spark, zip(expected), "text string")
    text_col = col("text")
    parsed_rows = df.select(
        text_col, duration_seconds(text_col), duration_parse_status(text_col)
    ).collect()
    assert {row.text: row[1:] for row in parsed_rows} == expected
