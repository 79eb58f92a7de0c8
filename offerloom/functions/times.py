"""Expressions for wall-clock timestamps, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    substring,
    to_date,
    trunc,
    try_make_timestamp_ntz,
    when,
    year,
)

from offerloom.functions.text import is_full_match

# Format of a listing's capture timestamp in CSV files.
MINUTE_TIMESTAMP_FORMAT = "yyyyMMddHHmm"


def to_minute(time: Column | str) -> Column:
    """Truncate the timestamp to the minute."""
    extractors = (year, month, dayofmonth, hour, minute)
    return make_timestamp_ntz(*(extract(time) for extract in extractors), lit(0))


def week_start(time: Column | str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return trunc(to_date(time), "week")


def parse_minute_stamp(stamp: Column | str) -> Column:
    """Parse a ``yyyyMMddHHmm`` string as a timestamp, or return null if it is invalid."""
    spans = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2))
    parts = (substring(stamp, start, length).try_cast("int") for start, length in spans)
    return when(
        is_full_match(stamp, "(?!0000)[0-9]{12}"),
        try_make_timestamp_ntz(*parts, lit(0)),
    )
