"""Report times.

The log prints times as ``MM/DD/YYYY hh:mm AM``. Other text (ISO-like
values, ``TBD``, ``''``) has no time. Times are built from their parts with
``try_make_timestamp_ntz`` so that they never depend on the session time zone
(no daylight-saving gaps) and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit month, day, hour (01-12) and minute, four-digit year, AM or PM.
REPORT_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2} (AM|PM)\z"


def _parts(col: Column):
    """Whether a text is a report time, and its parts, which only count if it is: each has its fixed place then."""

    def part(start: int, length: int) -> Column:
        return col.substr(start, length).try_cast("int")

    hour12 = part(12, 2)
    pm = col.substr(18, 2) == "PM"
    hour24 = F.when(hour12.between(1, 12), (hour12 % 12) + F.when(pm, 12).otherwise(0))
    return col.rlike(REPORT_TIME_PATTERN), part(7, 4), part(1, 2), part(4, 2), hour24, part(15, 2)


def report_time(col: Column | str) -> Column:
    """Wall-clock report time as TIMESTAMP_NTZ, null when the text is not a time."""
    c = F.col(col) if isinstance(col, str) else col
    matched, year, month, day, hour, minute = _parts(c)
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(matched & hour.isNotNull() & minute.between(0, 59), ts)


def report_instant_utc(col: Column | str) -> Column:
    """The report time read as UTC, as an absolute TIMESTAMP (comparable to load times)."""
    c = F.col(col) if isinstance(col, str) else col
    matched, year, month, day, hour, minute = _parts(c)
    ts = F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))
    return F.when(matched & hour.isNotNull() & minute.between(0, 59), ts)


def report_date(col: Column | str) -> Column:
    """Calendar date of the report time."""
    return F.to_date(report_time(col))


def hours_between(start: Column, end: Column) -> Column:
    """end - start in hours (minute resolution), as a double."""
    return F.timestamp_diff("MINUTE", start, end).cast("double") / F.lit(60.0)
