"""Calendar fields of wall-clock timestamps.

Timestamps are ``TIMESTAMP_NTZ``; every field is derived from the zone-free date or from the
NTZ value itself, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a DATE (the main table's partition value)."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_name(ts: Column | str) -> Column:
    """Full English month name, e.g. ``December``."""
    return F.date_format(F.to_date(_col(ts)), "MMMM")


def year_of(ts: Column | str) -> Column:
    return F.year(F.to_date(_col(ts))).cast("long")


def month_key(ts: Column | str, pad: bool = False) -> Column:
    """Year followed by month number: ``20241`` unpadded (the default), ``202401`` padded."""
    d = F.to_date(_col(ts))
    if pad:
        return F.date_format(d, "yyyyMM")
    return F.concat(F.year(d).cast("string"), F.month(d).cast("string"))


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``; time of day is ignored; may be negative."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def iso_weekday(ts: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(F.to_date(_col(ts))) + 1).cast("int")


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the timestamp's date (pure date arithmetic, no zone involved)."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, F.weekday(d))


def utc_wall_clock(instant: Column | str) -> Column:
    """The UTC wall-clock time of an instant (``TIMESTAMP``) as ``TIMESTAMP_NTZ``, whatever the
    session time zone."""
    seconds = (F.unix_micros(_col(instant)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def hour_start(ts: Column | str) -> Column:
    """The wall-clock timestamp truncated to the hour, staying ``TIMESTAMP_NTZ``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
