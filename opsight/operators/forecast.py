"""Forecasts from daily and weekly rhythm.

A bucket of the coming week is predicted by the median of the counts at the same time of
the week in recent weeks, and of their neighbours. Medians shrug off outages and surges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["service", "balancer"]
STEP_US, DAY, WEEK = 300_000_000, 288, 2016


def bucket_counts(traffic: DataFrame) -> DataFrame:
    """Requests per series and five-minute bucket, numbered from the epoch."""
    valid = traffic.dropDuplicates(["count_id"]).filter(F.col("requests") >= 0)
    return valid.groupBy(*SERIES, F.floor(F.unix_micros("bucket_start") / F.lit(STEP_US)).alias("bucket")).agg(F.sum("requests").alias("requests"))


def predict_week(counts: DataFrame, first: int, weeks: int = 4, around: int = 2) -> DataFrame:
    """``(series, bucket, predicted)`` for the week from bucket ``first`` on, from the
    ``weeks`` before it.

    A time of the week never seen takes the median of its time of day, and a time of day
    never seen that of the series. Series without counts in those weeks use all earlier
    ones; those without any have no rows.
    """
    past = counts.filter(F.col("bucket") < first)
    newest = past.groupBy(*SERIES).agg(F.max("bucket").alias("newest"))
    recent = past.join(newest, SERIES).filter(F.col("bucket") > F.least(F.col("newest"), F.lit(first - 1)) - weeks * WEEK)
    near = recent.select(*SERIES, "requests", F.explode(F.sequence(F.col("bucket") - around, F.col("bucket") + around)).alias("bucket"))
    median = lambda rows, span, name: rows.groupBy(*SERIES, F.pmod("bucket", F.lit(span)).alias(f"of_{name}")).agg(F.median("requests").alias(name))
    wanted = newest.select(*SERIES, F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(first + WEEK - 1).cast("bigint"))).alias("bucket"))
    wanted = wanted.withColumns({"of_week": F.pmod("bucket", F.lit(WEEK)), "of_day": F.pmod("bucket", F.lit(DAY)), "of_all": F.lit(0).cast("bigint")})
    for span, name in ((WEEK, "week"), (DAY, "day"), (1, "all")):
        wanted = wanted.join(median(near if name == "week" else recent, span, name), [*SERIES, f"of_{name}"], "left")
    return wanted.select(*SERIES, "bucket", F.coalesce("week", "day", "all").alias("predicted"))


def weekly_forecast(traffic: DataFrame) -> DataFrame:
    """The week up to the latest count, predicted from the time before it, and the week after."""
    counts = bucket_counts(traffic)
    end = counts.agg(F.max("bucket")).first()[0] or 0
    parts = [predict_week(counts, first).withColumn("future", F.lit(future)) for first, future in ((end - WEEK + 1, False), (end + 1, True))]
    return parts[0].unionByName(parts[1]).join(counts, [*SERIES, "bucket"], "left").select(
        *SERIES, F.timestamp_micros(F.col("bucket") * STEP_US).alias("bucket_start"), "future", F.col("requests").alias("actual"), "predicted"
    )
