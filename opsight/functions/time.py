"""Time helpers that do not depend on the session time zone.

Bucketing is done on epoch microseconds, so hours, days and windows are UTC
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_floor(col, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    step = int(seconds * 1_000_000)
    us = F.unix_micros(_c(col))
    return F.timestamp_micros(F.floor(us / F.lit(step)) * F.lit(step))


def utc_date(col) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(MICROS["day"])).cast("int"))


def utc_week_start(col) -> Column:
    """The Monday (UTC) of the week holding a timestamp."""
    d = utc_date(col)
    # 1970-01-01 was a Thursday: unix_date + 3 counts days since a Monday.
    return F.date_sub(d, ((F.unix_date(d) + F.lit(3)) % F.lit(7)).cast("int"))


def ts_literal(text: str) -> Column:
    """A UTC timestamp literal from 'YYYY-MM-DD hh:mm:ss'."""
    return F.timestamp_micros(F.lit(_iso_to_micros(text)))


def _iso_to_micros(text: str) -> int:
    from datetime import datetime, timezone

    dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_hour_of_day(col) -> Column:
    """Hour of day (0-23) in UTC."""
    return ((F.floor(F.unix_micros(_c(col)) / F.lit(MICROS["hour"]))) % F.lit(24)).cast("int")


def utc_iso(col) -> Column:
    """ISO-8601 text of a timestamp in UTC with microseconds and a Z suffix."""
    c = _c(col)
    us = F.unix_micros(c)
    secs = F.floor(us / F.lit(1_000_000))
    frac = F.lpad((us - secs * F.lit(1_000_000)).cast("string"), 6, "0")
    day = F.date_from_unix_date(F.floor(us / F.lit(MICROS["day"])).cast("int"))
    sod = secs - F.floor(us / F.lit(MICROS["day"])) * F.lit(86_400)
    hh = F.lpad(F.floor(sod / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor((sod % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((sod % 60).cast("string"), 2, "0")
    return F.concat(day.cast("string"), F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), frac, F.lit("Z"))
