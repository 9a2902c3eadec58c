"""Calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def month_label(d) -> Column:
    """yyyy-MM label of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")


def day_start(ts) -> Column:
    """Midnight of a timestamp's day, as a timestamp without zone."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def months_before(as_of, months: int) -> Column:
    """Calendar cutoff ``months`` before ``as_of`` (29 Feb minus a year is 28 Feb)."""
    if isinstance(as_of, (dt.date, str)):
        as_of = F.lit(str(as_of)).cast("date")
    return F.add_months(as_of, -months)


_EPOCH = "1970-01-01 00:00:00"


def utc_instant(ts) -> Column:
    """A zone-less UTC wall-clock time as an instant (TIMESTAMP), whatever the session zone.

    Stream watermarks and event-time windows need instants; the shop's times
    are stored without a zone and mean UTC.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))
    return F.timestamp_micros(micros)


def utc_wall_clock(instant) -> Column:
    """The inverse of ``utc_instant``: an instant as a zone-less UTC time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.lit(_EPOCH).cast("timestamp_ntz"))
