"""Join helpers that Spark lacks natively: interval (range) joins on time.

Spark plans a join on ``a.ts BETWEEN b.lo AND b.hi`` as a nested loop. Adding
a time-bucket equi key turns it into a hash or sort-merge join: each interval
row is copied once per bucket it overlaps, each point row carries its own
bucket, and the exact condition is applied after the equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(ts: Column, bucket_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_us)).cast("bigint")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    point_ts: str,
    lo: Column,
    hi: Column,
    keys: list[tuple[str, str]] | None = None,
    bucket_minutes: float = 60.0,
    how: str = "inner",
    hi_inclusive: bool = True,
) -> DataFrame:
    """Rows of ``points`` whose ``point_ts`` lies in ``[lo, hi]`` of an interval
    row (``[lo, hi)`` when ``hi_inclusive`` is false), matched also on
    ``keys`` pairs ``(points column, intervals column)``.

    ``lo`` and ``hi`` are expressions over ``intervals``. Column names of the
    two sides must not clash, except for the key columns used. ``how`` may be
    ``inner`` or ``left`` (left keeps unmatched intervals, with null point
    columns).
    """
    bucket_us = int(bucket_minutes * 60_000_000)
    keys = keys or []
    iv = intervals.select(
        "*",
        lo.alias("_lo"),
        hi.alias("_hi"),
    ).select(
        "*",
        F.explode(F.sequence(_bucket(F.col("_lo"), bucket_us), _bucket(F.col("_hi"), bucket_us))).alias("_bucket"),
    )
    pt = points.select("*", _bucket(F.col(point_ts), bucket_us).alias("_pbucket"))
    cond = [iv["_bucket"] == pt["_pbucket"]]
    for pk, ik in keys:
        cond.append(pt[pk] == iv[ik])
    within = (pt[point_ts] >= iv["_lo"]) & ((pt[point_ts] <= iv["_hi"]) if hi_inclusive else (pt[point_ts] < iv["_hi"]))
    if how == "inner":
        j = iv.join(pt, cond).filter(within)
        return j.drop("_lo", "_hi", "_bucket", "_pbucket")
    if how == "left":
        j = iv.join(pt, cond + [within], "left")
        return j.drop("_lo", "_hi", "_bucket", "_pbucket")
    raise ValueError(f"unsupported join type {how}")
