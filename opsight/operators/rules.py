"""Rule-based detection: sustained limits, failure bursts, composite conditions,
error rates, business-calendar scaling and the named rule set."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.time import utc_floor
from opsight.operators.curation import SERIES
from opsight.operators.decision import incident_members
from opsight.operators.joins import interval_join

MINUTE_US = 60_000_000


def _runs(points: DataFrame, limit: float, max_gap_minutes: float | None, keys=SERIES) -> DataFrame:
    """Mark maximal runs of consecutive points above ``limit`` in each series.

    A point at or below the limit, or a gap over ``max_gap_minutes`` between
    neighbours, ends a run. Adds ``_run`` (run number within the series, on
    above-limit points) and ``run_start``.
    """
    w = Window.partitionBy(*keys).orderBy("ts", "point_id")
    above = F.col("value") > F.lit(float(limit))
    prev_above = F.lag(above).over(w)
    prev_ts = F.lag(F.unix_micros("ts")).over(w)
    start = above & (prev_above.isNull() | ~prev_above)
    if max_gap_minutes is not None:
        start = start | (above & (F.unix_micros("ts") - prev_ts > F.lit(int(max_gap_minutes * MINUTE_US))))
    marked = points.select("*", above.alias("_above"), start.alias("_start"))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.select(
        "*",
        F.sum(F.col("_start").cast("int")).over(running).alias("_run"),
        F.last(F.when(F.col("_start"), F.col("ts")), ignorenulls=True).over(running).alias("run_start"),
    )
    return marked.filter("_above")


def sustained(
    points: DataFrame,
    limit: float = 85.0,
    duration_minutes: float = 10.0,
    max_gap_minutes: float | None = None,
    keys=SERIES,
) -> DataFrame:
    """Runs above ``limit`` lasting at least ``duration_minutes``.

    One row per firing run: ``run_start``, ``run_end``, ``fired_at`` (first
    point at least the duration after the start), ``points`` and ``peak``.
    """
    runs = _runs(points, limit, max_gap_minutes, keys)
    dur = int(duration_minutes * MINUTE_US)
    elapsed = F.unix_micros("ts") - F.unix_micros("run_start")
    g = runs.groupBy(*keys, "_run").agg(
        F.min("run_start").alias("run_start"),
        F.max("ts").alias("run_end"),
        F.min(F.when(elapsed >= F.lit(dur), F.col("ts"))).alias("fired_at"),
        F.count("*").alias("points"),
        F.max("value").alias("peak"),
    )
    return g.filter(F.col("fired_at").isNotNull()).drop("_run")


def failed_attempts(
    events: DataFrame, key: str = "user_id", within_minutes: float = 10.0, n: int = 5, block_minutes: float = 60.0
) -> DataFrame:
    """Rows where the key's failures in ``(ts - within, ts]`` number more than ``n``.

    ``events`` holds only failures. Adds ``count`` and keeps firing rows.
    A busy key is split into time blocks of ``block_minutes``; each block also
    receives, as context, the previous block's rows from its last ``within``
    minutes, so every count is exact while no task holds the whole key.
    """
    span = int(within_minutes * MINUTE_US)
    blk = max(int(block_minutes * MINUTE_US), span)
    us = F.unix_micros("ts")
    b = F.floor(us / F.lit(blk))
    tail = (us - b * F.lit(blk)) >= F.lit(blk - span)
    copies = F.when(tail, F.array(F.struct(b.alias("blk"), F.lit(False).alias("ctx")), F.struct((b + 1).alias("blk"), F.lit(True).alias("ctx")))).otherwise(
        F.array(F.struct(b.alias("blk"), F.lit(False).alias("ctx")))
    )
    x = events.select("*", F.explode(copies).alias("_c")).select("*", F.col("_c.blk").alias("_blk"), F.col("_c.ctx").alias("_ctx")).drop("_c")
    w = Window.partitionBy(key, "_blk").orderBy(F.unix_micros("ts")).rangeBetween(-(span - 1), 0)
    counted = x.withColumn("count", F.count("*").over(w)).filter(~F.col("_ctx")).drop("_blk", "_ctx")
    return counted.filter(F.col("count") > F.lit(n))


def login_failures(logs: DataFrame, path: str = "/auth/login", status: int = 401) -> DataFrame:
    return logs.filter((F.col("status") == status) & (F.col("path") == path) & F.col("user_id").isNotNull())


def bursts(firings: DataFrame, key: str = "user_id", gap_minutes: float = 10.0) -> DataFrame:
    """Merge a key's firing rows into bursts while each is at most ``gap_minutes``
    after the previous one. A busy key is split into time blocks, as for incidents."""
    members = incident_members(firings.withColumn("point_id", F.col("log_id")), gap_minutes, key)
    return members.groupBy(key, "incident_id").agg(
        F.min("ts").alias("first_fired_at"),
        F.max("ts").alias("last_fired_at"),
        F.count("*").alias("firings"),
        F.max("count").alias("max_count"),
    ).drop("incident_id")


def composite(points: DataFrame, catalog: DataFrame, cpu_limit: float = 85.0) -> DataFrame:
    """Pod-minutes where mean CPU exceeds ``cpu_limit`` and mean latency exceeds
    the service's latency objective."""
    minute = utc_floor("ts", 60).alias("minute")
    per = points.filter(F.col("metric_name").isin("cpu_usage", "latency_p95")).groupBy("service", "instance", minute).agg(
        F.avg(F.when(F.col("metric_name") == "cpu_usage", F.col("value"))).alias("avg_cpu"),
        F.avg(F.when(F.col("metric_name") == "latency_p95", F.col("value"))).alias("avg_latency"),
    )
    slo = catalog.select("service", "slo_latency_ms")
    j = per.join(slo, "service")
    return j.filter(
        (F.col("avg_cpu") > F.lit(float(cpu_limit))) & (F.col("avg_latency") > F.col("slo_latency_ms"))
    ).select("service", "instance", "minute", "avg_cpu", "avg_latency")


def error_rate(logs: DataFrame, every_seconds: int = 300, limit: float = 0.05) -> DataFrame:
    """Tumbling windows where a service's share of status >= 500 exceeds ``limit``."""
    g = logs.filter(F.col("status").isNotNull()).groupBy(
        "service", utc_floor("ts", every_seconds).alias("window_start")
    ).agg(F.count("*").alias("requests"), F.count_if(F.col("status") >= 500).alias("errors"))
    g = g.withColumn("error_rate", F.col("errors") / F.col("requests"))
    return g.filter(F.col("error_rate") > F.lit(float(limit)))


def apply_calendar(breaches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tag each breach with the covering business event of largest limit factor
    and re-test it against the scaled limit."""
    cal = calendar.select("event_id", "name", "starts", "ends", "services", "limit_factor")
    hits = interval_join(
        breaches.select("point_id", "service", "ts"), cal, "ts", F.col("starts"), F.col("ends"), bucket_minutes=1440.0, hi_inclusive=False
    ).filter(F.col("services").isNull() | F.array_contains("services", F.col("service")))
    best = hits.groupBy("point_id").agg(
        F.max(F.struct(F.col("limit_factor").alias("f"), (-F.col("event_id")).alias("neg_id"), F.col("name").alias("name"))).alias("_ev")
    )
    g = breaches.select("point_id", "service", "ts", "value", "limit_value").join(best, "point_id", "left")
    scaled = F.when(F.col("_ev").isNotNull(), F.col("limit_value") * F.col("_ev.f")).otherwise(F.col("limit_value"))
    return g.select(
        "point_id",
        "service",
        "ts",
        F.col("_ev.name").alias("event_name"),
        scaled.alias("scaled_limit"),
        (F.col("value") > scaled).alias("still_breach"),
    )


@dataclass
class Rule:
    """A named detection rule with its actions."""

    name: str
    conditions: dict
    actions: dict = field(default_factory=lambda: {"alert": True, "log_event": True})


# The shipped rule set: sustained high CPU, and repeated failed access attempts.
DEFAULT_RULES = [
    Rule(
        "High CPU Usage Detection",
        {"cpu_above": 85, "for_minutes": 10},
    ),
    Rule(
        "Unauthorized Access Attempt",
        {"failed_logins_above": 5, "within_minutes": 10},
    ),
]

RULE_OUTPUT = ["rule_name", "service", "instance", "user_id", "fired_at", "observed", "alert", "log_event"]


def evaluate_rules(points: DataFrame, logs: DataFrame, rules=None) -> DataFrame:
    """Run a named rule set; one row per firing with the rule's actions."""
    rules = rules or DEFAULT_RULES
    out = None
    for rule in rules:
        c = rule.conditions
        acts = [F.lit(bool(rule.actions.get("alert", False))).alias("alert"), F.lit(bool(rule.actions.get("log_event", False))).alias("log_event")]
        if "cpu_above" in c:
            cpu = points.filter(F.col("metric_name") == "cpu_usage")
            fired = sustained(cpu, c["cpu_above"], c["for_minutes"], None)
            part = fired.select(
                F.lit(rule.name).alias("rule_name"),
                "service",
                "instance",
                F.lit(None).cast("bigint").alias("user_id"),
                "fired_at",
                ((F.unix_micros("fired_at") - F.unix_micros("run_start")) / F.lit(float(MINUTE_US))).alias("observed"),
                *acts,
            )
        elif "failed_logins_above" in c:
            fired = failed_attempts(login_failures(logs), "user_id", c["within_minutes"], c["failed_logins_above"])
            part = fired.select(
                F.lit(rule.name).alias("rule_name"),
                "service",
                F.lit(None).cast("string").alias("instance"),
                "user_id",
                F.col("ts").alias("fired_at"),
                F.col("count").cast("double").alias("observed"),
                *acts,
            )
        else:
            continue
        out = part if out is None else out.unionByName(part)
    return out
