"""Extract UTC calendar fields from epoch seconds, using integer arithmetic to avoid overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

# The first second of 1900 and the last of 9999. Out-of-range values are usually milliseconds passed by mistake.
FIRST_CALENDAR_SECOND = -2_208_988_800
LAST_CALENDAR_SECOND = 253_402_300_799

# Spark stores timestamps as 64-bit microsecond counts.
LAST_TIMESTAMP_SECOND = (2**63 - 1) // 10**6

# The Unix epoch was a Thursday, three days after Monday.
_EPOCH_DAYS_AFTER_MONDAY = 3


def utc_weekday(seconds: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday). Defined for every bigint."""
    days_after_thursday = F.floor(
        F.pmod(seconds, F.lit(SECONDS_PER_WEEK)) / SECONDS_PER_DAY
    )
    return ((days_after_thursday + _EPOCH_DAYS_AFTER_MONDAY) % 7 + 1).cast("int")


def utc_date(seconds: Column) -> Column:
    """Return the UTC date, or null outside the years 1900 to 9999."""
    return F.when(
        _is_in_calendar_range(seconds),
        F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int")),
    )


def utc_instant_text(seconds: Column) -> Column:
    """Format epoch seconds as ISO 8601, such as '2020-02-29T12:00:00Z', or return null outside the timestamp range.

    The result is a string because most clients, including Python, can't represent timestamps after the year 9999.
    """
    utc_string = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")
    iso_string = F.concat(F.translate(utc_string, " ", "T"), F.lit("Z"))
    return F.when(
        seconds.between(-LAST_TIMESTAMP_SECOND, LAST_TIMESTAMP_SECOND), iso_string
    )


def _is_in_calendar_range(seconds: Column) -> Column:
    return seconds.between(FIRST_CALENDAR_SECOND, LAST_CALENDAR_SECOND)
