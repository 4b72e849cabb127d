"""Clock, day truncation, day-first date parsing and validity tests.

All timestamps are ``timestamp_ntz``: no time zone is ever applied.  The run
clock ``as_of`` is always an explicit argument, read once per run, and enters
plans as a literal so that Catalyst folds it and pushes comparisons down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = "dt.datetime | dt.date | str"


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a datetime, date or ISO text."""
    text = _as_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def midnight_literal(as_of) -> Column:
    """Midnight that starts the day of ``as_of``, as ``timestamp_ntz``."""
    d = _as_datetime(as_of)
    return ts_literal(dt.datetime(d.year, d.month, d.day))


def day_literal(as_of) -> Column:
    """The calendar day of ``as_of`` as a ``date`` literal."""
    d = _as_datetime(as_of)
    return F.lit(d.date().isoformat()).cast("date")


def day_of(col: Column | str) -> Column:
    """The calendar day of a timestamp: the time of day is dropped."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def truncate_to_day(col: Column | str) -> Column:
    """The timestamp at 00:00:00 of the same day, still ``timestamp_ntz``."""
    return day_of(col).cast("timestamp_ntz")


def month_of(col: Column | str) -> Column:
    """First day of the month of a timestamp, as a ``date``."""
    return F.trunc(day_of(col), "month")


# Day-first pattern of the report periods, e.g. '16/10/2025'.
DAY_FIRST_PATTERN = "d/M/yyyy"


def period_time(value) -> dt.datetime:
    """A period bound given as day/month/four-digit-year text (midnight of that day) or as a date or datetime."""
    if not (isinstance(value, str) and "/" in value):
        return _as_datetime(value)
    parsed = dt.datetime.strptime(value.strip(), "%d/%m/%Y")
    if parsed.year < 1000:
        raise ValueError(f"expected a four-digit year in {value!r}")
    return parsed


def parse_day_first(text: str) -> Column:
    """Parse day/month/four-digit-year text to midnight of that day."""
    return ts_literal(period_time(text))


def period_bound(value) -> Column:
    """A period bound as a literal; see :func:`period_time`."""
    return ts_literal(period_time(value))


def valid_at(valid_from: Column | str, valid_to: Column | str, as_of) -> Column:
    """Raw bounds contain midnight of the run day; null bounds are never valid."""
    lo = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    hi = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    m = midnight_literal(as_of)
    return (lo <= m) & (hi >= m)


def valid_on_day(valid_from: Column | str, valid_to: Column | str, as_of) -> Column:
    """Bounds counted in whole days contain the run day; null bounds never do."""
    d = day_literal(as_of)
    return (day_of(valid_from) <= d) & (day_of(valid_to) >= d)


def in_period(col: Column | str, start, end) -> Column:
    """Half-open period: ``start <= col < end`` on the stored value."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= period_bound(start)) & (c < period_bound(end))


def period_days(start, end) -> tuple[dt.date, dt.date]:
    """First and last calendar day touched by the half-open period ``[start, end)``."""
    return period_time(start).date(), (period_time(end) - dt.timedelta(microseconds=1)).date()
