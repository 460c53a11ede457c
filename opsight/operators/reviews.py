"""Reviews of request logs: what changes did to a service, and which errors it has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.time import MICROS
from opsight.operators.joins import interval_join
from opsight.operators.rca import recent_changes, signatures_in
from opsight.session import stored

# Accuracy of the latency summaries: ranks are right within about 0.4 percent.
SKETCH = 1000


def _latency_step(latency) -> Column:
    """A whole number that never falls as the latency grows, about 11 to a doubling."""
    highest = 2**63 - 1
    return F.when(F.isnan(latency), highest).when(F.col(latency) > 0, F.floor(F.ln(latency) * 16)).when(F.col(latency) == 0, -highest)


def change_regressions(changes: DataFrame, logs: DataFrame, hours: int = 1, more_errors: float = 0.05, slower: float = 1.5) -> DataFrame:
    """Each change with its service's logs in the ``hours`` before and after it.

    ``regressed`` tells whether the share of failed requests rose by over ``more_errors``
    or the median latency to over ``slower`` times what it was; null if neither is seen
    and a figure is missing.

    A log counts for every change near it, and the more changes, the more often. So logs
    are first counted by steps of latency where they meet the changes, and only those in
    the step that holds the median are then counted by their exact latency.
    """
    span = F.expr(f"INTERVAL {hours} HOURS")
    done = changes.dropDuplicates(["change_id"]).select("change_id", "service", F.lower("kind").alias("kind"), "ts")
    seen = logs.select(F.col("ts").alias("log_ts"), F.col("service").alias("log_service"), "status", F.when(F.col("latency_ms") >= 0, F.col("latency_ms")).alias("latency"))
    seen = stored(seen.withColumn("step", _latency_step("latency")), "reviewed-logs")
    side, here = ["change_id", "after"], Window.partitionBy("change_id", "after")
    asked = done.select("change_id", "service", "ts", F.explode(F.array(F.lit(False), F.lit(True))).alias("after"))

    def near(sides: DataFrame) -> DataFrame:
        """The logs of each side of a change."""
        start = F.when(F.col("after"), F.col("ts")).otherwise(F.col("ts") - span)
        return interval_join(seen, sides, "log_ts", start, start + span, keys=[("log_service", "service")], hi_inclusive=False)

    steps = near(asked).groupBy(*side, "step").agg(F.count("*").alias("n"), F.count_if(F.col("status") >= 500).alias("failed"), F.count("status").alias("judged"))
    timed = F.when(F.col("step").isNotNull(), F.col("n"))
    steps = steps.withColumns({"_below": F.sum(timed).over(here.orderBy("step")) - timed, "_timed": F.sum(timed).over(here)})
    place = (F.col("_timed") - 1) / 2
    middle = (F.col("_below") <= F.ceil(place)) & (F.col("_below") + F.col("n") > F.floor(place))
    sides = stored(steps.groupBy(*side).agg(
        *[F.sum(c).alias(c) for c in ("n", "failed", "judged")], F.max("_timed").alias("_timed"),
        *[f(F.when(middle, F.col(c))).alias(name) for name, f, c in (("_from", F.min, "step"), ("_to", F.max, "step"), ("_below", F.min, "_below"))],
    ), "change-sides")
    central = near(asked.join(sides.select(*side, "_timed", "_from", "_to", "_below"), side)).filter(F.col("step").between(F.col("_from"), F.col("_to")))
    ranked = central.groupBy(*side, "_timed", "_below", "latency").agg(F.count("*").alias("_c")).withColumn("_upto", F.col("_below") + F.sum("_c").over(here.orderBy("latency")))
    low, high = (F.min(F.when(F.col("_upto") > rank(place), F.col("latency"))) for rank in (F.floor, F.ceil))
    sides = sides.join(ranked.groupBy(*side).agg((low + (high - low) / 2).alias("latency")), side, "left")
    of = lambda column, after: F.max(F.when(F.col("after") == after, F.col(column)))
    names = {"n": "requests", "failed": "failed", "judged": "judged", "latency": "latency"}
    wide = sides.groupBy("change_id").agg(*[of(c, after).alias(f"{name}_{side}") for side, after in (("before", False), ("after", True)) for c, name in names.items()])
    share = lambda side: F.try_divide(f"failed_{side}", f"judged_{side}")
    # Fractions are compared by their counts, so rounding can't tip the verdict.
    rise = F.col("failed_after") * F.col("judged_before") - F.col("failed_before") * F.col("judged_after")
    both = F.col("judged_before") * F.col("judged_after")
    worse = F.when(both > 0, rise * 10_000 > both * round(more_errors * 10_000))
    return done.join(wide, "change_id", "left").select(
        "change_id", "service", "kind", "ts", *[F.coalesce(f"requests_{s}", F.lit(0)).cast("bigint").alias(f"requests_{s}") for s in ("before", "after")],
        share("before").alias("error_share_before"), share("after").alias("error_share_after"), "latency_before", "latency_after",
        (worse | (F.col("latency_after") > slower * F.col("latency_before"))).alias("regressed"),
    )


def error_patterns(logs: DataFrame, changes: DataFrame, lookback_minutes: float = 60.0) -> DataFrame:
    """Distinct error messages of each service, numbers aside, with their count, first and
    last appearance, the change before the first one, and whether their cause is known."""
    pattern = F.btrim(F.regexp_replace(F.regexp_extract("message", r"\A[^\r\n]*", 0), "[0-9]+", "#"), F.lit(" \t"))
    found = logs.filter((F.col("level") == "ERROR") & F.col("message").isNotNull()).groupBy("service", pattern.alias("pattern")).agg(
        F.count("*").alias("logs"), F.count_distinct("trace_id").alias("traces"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.bool_or(F.size(signatures_in("message")) > 0).alias("known"),
    )
    before = recent_changes(found.select(F.struct("service", "pattern").alias("incident_id"), "service", F.col("first_seen").alias("started_at")), changes, lookback_minutes)
    before = before.select("incident_id.service", "incident_id.pattern", "change_id")
    return found.join(before, ["service", "pattern"], "left")


def latency_summaries(logs: DataFrame) -> DataFrame:
    """Per service and UTC hour, the number of requests and a quantile sketch of their latency."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(MICROS["hour"])) * F.lit(MICROS["hour"]))
    return logs.filter(F.col("latency_ms") >= 0).groupBy("service", hour.alias("hour")).agg(
        F.count("*").alias("n"), F.expr(f"kll_sketch_agg_double(latency_ms, {SKETCH})").alias("sketch")
    )


def latency_rollup(summaries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Latency percentiles by hour and day of each service, service group and the whole
    platform, merged from hourly summaries without reading a log again."""
    day = F.timestamp_micros(F.floor(F.unix_micros("hour") / F.lit(MICROS["day"])) * F.lit(MICROS["day"]))
    level = lambda name, of: F.struct(F.lit(name).alias("level"), of.alias("name"))
    grain = lambda name, start: F.struct(F.lit(name).alias("grain"), start.alias("bucket_start"))
    levels = F.array_compact(F.array(
        level("service", F.col("service")), F.when(F.col("service_group").isNotNull(), level("group", F.col("service_group"))), level("platform", F.lit("all"))
    ))
    spread = summaries.join(catalog.select("service", "service_group"), "service", "left").select("n", "sketch", F.explode(levels).alias("l"), "hour")
    spread = spread.select("n", "sketch", "l.*", F.explode(F.array(grain("hour", F.col("hour")), grain("day", day))).alias("g")).select("n", "sketch", "level", "name", "g.*")
    merged = spread.groupBy("level", "name", "grain", "bucket_start").agg(F.sum("n").alias("n"), F.expr(f"kll_merge_agg_double(sketch, {SKETCH})").alias("sketch"))
    at = F.expr("kll_sketch_get_quantile_double(sketch, array(0.5D, 0.95D, 0.99D))")
    return merged.withColumn("at", at).select("level", "name", "grain", "bucket_start", "n", *[F.col("at")[i].alias(p) for i, p in enumerate(("p50", "p95", "p99"))])
