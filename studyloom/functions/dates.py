"""Date column expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> _dt.date:
    """Parse a ``yyyy-mm-dd`` string (or pass a date through)."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def week_start(day) -> _dt.date:
    """Monday on or before ``day``."""
    d = as_date(day)
    return d - _dt.timedelta(days=d.weekday())


def month_start(day) -> _dt.date:
    return as_date(day).replace(day=1)
