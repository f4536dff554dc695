"""Time expressions on wall-clock (``TIMESTAMP_NTZ``) values, free of any zone conversion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Provider text formats: permits send milliseconds, weather sends minutes.
MILLIS_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"
MINUTES_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"

MICROS_PER_MINUTE = 60_000_000.0


def _parse_exact(text: Column, pattern: str) -> Column:
    # The pattern keeps the accepted shape exact; try_cast gives NULL for
    # impossible values such as a 30th of February instead of failing.
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_millis_ntz(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` text as TIMESTAMP_NTZ; NULL when NULL or unreadable."""
    return _parse_exact(text, MILLIS_TEXT_PATTERN)


def parse_minutes_ntz(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` text as TIMESTAMP_NTZ; NULL when NULL or unreadable."""
    return _parse_exact(text, MINUTES_TEXT_PATTERN)


def pickup_day(ts: Column) -> Column:
    """The calendar day of a wall-clock timestamp."""
    return F.to_date(ts)


def hour_floor(ts: Column) -> Column:
    """The wall-clock hour of a TIMESTAMP_NTZ value, as TIMESTAMP_NTZ.

    Built from the value's own fields: ``date_trunc`` would pass through the
    session time zone and move hours that fall in a daylight-saving gap.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def whole_seconds(ts: Column) -> Column:
    """Seconds since the epoch with the fraction cut off, read without zone conversion."""
    return F.unix_timestamp(ts)


def micro_of_second(ts: Column) -> Column:
    """The microseconds within the second of a wall-clock value."""
    return (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long") % 1_000_000


def duration_micros(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end``, free of the session time zone.

    ``timestamp_diff`` on TIMESTAMP_NTZ passes through the session zone and
    counts a daylight-saving change; whole epoch seconds of wall-clock values
    plus the microsecond fields do not.
    """
    seconds = whole_seconds(end) - whole_seconds(start)
    return seconds * 1_000_000 + (micro_of_second(end) - micro_of_second(start))


def duration_minutes(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` to the microsecond."""
    return duration_micros(start, end) / F.lit(MICROS_PER_MINUTE)


def month_text(ts: Column) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp, from its own fields (no session zone)."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def as_date(day: date | str) -> date:
    return day if isinstance(day, date) else date.fromisoformat(day)


def date_lit(day: date | str) -> Column:
    return F.lit(as_date(day))
