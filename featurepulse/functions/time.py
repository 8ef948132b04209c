"""Time expressions that never depend on the session time zone.

Spark renders ``TIMESTAMP`` values in the session zone, and ``to_date`` or
``date_trunc`` on them follow that zone too.  Event days and hours here are
UTC by definition, so they are computed from the instant's microseconds since
the epoch with exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Accepted event-time text: an ISO-8601 calendar date, optionally followed by
# 'T' or one space and hh:mm, hh:mm:ss or hh:mm:ss.fraction (1 to 9 digits),
# optionally ending in 'Z' or an offset +hh:mm / -hh:mm.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)
# Strict parse of a shape-checked text that always ends in a zone.
_PARSE_FORMAT = "yyyy-MM-dd[['T'][' ']HH:mm[:ss[.SSSSSSSSS]]]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp; midnight belongs to the day it starts."""
    micros = F.unix_micros(_col(ts))
    # The numerator is an exact multiple of a day; rounding the quotient keeps
    # it exact even where a double cannot hold every microsecond count.
    days = F.round((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def week_start(day: Column | str) -> Column:
    """Monday on or before a date (1970-01-01 was a Thursday)."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.unix_date(d) + F.lit(3), F.lit(7)))


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")


def parse_event_time(text: Column | str) -> Column:
    """Parse ISO-8601 event-time text to a UTC instant, null when it does not parse.

    One regular expression (:data:`EVENT_TIME_PATTERN`) decides whether the
    text has an accepted shape; a single strict parse then reads it.  Text
    without a zone gets 'Z' appended, so every parse carries an explicit
    offset and the result never depends on the session zone.  Impossible
    dates (2026-02-30) and times (24:00) give null; fraction digits below a
    microsecond are dropped.
    """
    t = _col(text)
    has_zone = (F.length(t) > 10) & (t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-"))
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(zoned, F.lit(_PARSE_FORMAT)))
