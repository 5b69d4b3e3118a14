"""Time helpers for zone-free (``timestamp_ntz``) event times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_datetime(value: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Parse a point in time given as datetime, date or ISO text; None is now."""
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def one_year_before(value: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Same wall time one calendar year earlier; 29 February becomes the 28th."""
    t = as_datetime(value)
    try:
        return t.replace(year=t.year - 1)
    except ValueError:
        return t.replace(year=t.year - 1, day=28)


def hour_floor(c: Column | str) -> Column:
    """Floor a ``timestamp_ntz`` to the hour without going through a zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )
