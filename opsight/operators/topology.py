"""Service topology: dependency tables, trace-derived service maps, reachability,
blast radius, health states and failure cascades.

**Upstream** means callers and **downstream** means callees. Reachability is
computed once per service on the (small) service graph by bounded frontier
joins, then joined to incidents, so the work per incident is one equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.time import utc_floor
from opsight.operators.joins import interval_join

HEALTH_STATES = ["healthy", "degraded", "warning", "critical"]


def topology_edges(catalog: DataFrame) -> DataFrame:
    """Distinct ``(caller, callee)`` edges from the catalog's dependency lists."""
    return catalog.select(
        F.col("service").alias("caller"), F.explode(F.array_distinct("depends_on")).alias("callee")
    ).distinct()


def topology_nodes(catalog: DataFrame) -> DataFrame:
    """One row per catalog service or callee-only name with sorted callers and
    callees, and leaf and isolated flags."""
    edges = topology_edges(catalog)
    names = catalog.select("service", F.lit(True).alias("in_catalog")).unionByName(
        edges.select(F.col("callee").alias("service"), F.lit(False).alias("in_catalog"))
    )
    nodes = names.groupBy("service").agg(F.bool_or("in_catalog").alias("in_catalog"))
    out_ = edges.groupBy(F.col("caller").alias("service")).agg(F.array_sort(F.collect_set("callee")).alias("callees"))
    in_ = edges.groupBy(F.col("callee").alias("service")).agg(F.array_sort(F.collect_set("caller")).alias("callers"))
    empty = F.array().cast("array<string>")
    j = nodes.join(out_, "service", "left").join(in_, "service", "left")
    j = j.select(
        "service", "in_catalog", F.coalesce("callees", empty).alias("callees"), F.coalesce("callers", empty).alias("callers")
    )
    return j.select(
        "*",
        (F.size("callees") == 0).alias("is_leaf"),
        ((F.size("callees") == 0) & (F.size("callers") == 0)).alias("is_isolated"),
    )


def reachability(edges: DataFrame, hops: int = 2) -> DataFrame:
    """``(service, direction, target, distance)``: services within ``hops`` edges
    upstream (callers) and downstream (callees), at least distance, excluding
    the service itself."""
    down = edges.select(F.col("caller").alias("src"), F.col("callee").alias("dst"))
    up = edges.select(F.col("callee").alias("src"), F.col("caller").alias("dst"))
    out = None
    for direction, step in (("downstream", down), ("upstream", up)):
        frontier = step.select("src", "dst", F.lit(1).alias("distance"))
        reached = frontier
        for d in range(2, hops + 1):
            nxt = frontier.alias("f").join(step.alias("s"), F.col("f.dst") == F.col("s.src")).select(
                F.col("f.src").alias("src"), F.col("s.dst").alias("dst"), F.lit(d).alias("distance")
            )
            nxt = nxt.join(reached.select("src", "dst"), ["src", "dst"], "left_anti").distinct()
            reached = reached.unionByName(nxt)
            frontier = nxt
        part = reached.filter(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min("distance").alias("distance"))
        part = part.select(
            F.col("src").alias("service"), F.lit(direction).alias("direction"), F.col("dst").alias("target"), "distance"
        )
        out = part if out is None else out.unionByName(part)
    return out


def service_map(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Call edges inferred from traces: a span whose parent span is in the same
    trace is a call from the parent's service to its own."""
    child = logs.select(
        "trace_id", "parent_span_id", F.col("service").alias("callee"), "latency_ms", "status", "ts"
    ).filter(F.col("parent_span_id").isNotNull())
    parent = logs.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("service").alias("caller"))
    calls = child.join(parent, ["trace_id", "parent_span_id"])
    lat = F.when(F.col("latency_ms").isNotNull() & (F.col("latency_ms") >= 0), F.col("latency_ms"))
    g = calls.groupBy("caller", "callee").agg(
        F.count("*").alias("calls"),
        F.avg(lat).alias("avg_latency_ms"),
        F.count_if(F.col("status") >= 500).alias("error_calls"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    declared = topology_edges(catalog).withColumn("declared", F.lit(True))
    return g.join(declared, ["caller", "callee"], "left").withColumn(
        "declared", F.coalesce("declared", F.lit(False))
    )


def blast_radius(incidents: DataFrame, reach: DataFrame) -> DataFrame:
    """Services within the reach of each incident's service, both directions."""
    return incidents.select("incident_id", "service").join(reach, "service").select(
        "incident_id", "direction", F.col("target").alias("service"), F.col("distance").cast("int").alias("distance")
    )


def active_hours(incidents: DataFrame) -> DataFrame:
    """``(hour, incident_id, service)`` for each UTC hour an incident's
    ``[started_at, ended_at]`` meets."""
    us = 3_600_000_000
    return incidents.select(
        "incident_id",
        "service",
        F.explode(
            F.sequence(F.unix_micros(utc_floor("started_at", 3600)), F.unix_micros(utc_floor("ended_at", 3600)), F.lit(us).cast("bigint"))
        ).alias("_h"),
    ).select(F.timestamp_micros("_h").alias("hour"), "incident_id", "service")


def service_health(incidents: DataFrame, reach: DataFrame, catalog: DataFrame) -> DataFrame:
    """Health of every catalog service in each hour with an active incident:
    critical if failing, warning if upstream of a failure, degraded if
    downstream, else healthy; the worst state wins."""
    act = active_hours(incidents).select("hour", "service").distinct()
    failing = act.select("hour", "service", F.lit(3).alias("_rank"))
    near = act.join(reach, "service").select(
        "hour",
        F.col("target").alias("service"),
        F.when(F.col("direction") == "upstream", 2).otherwise(1).alias("_rank"),
    )
    ranks = failing.unionByName(near).groupBy("hour", "service").agg(F.max("_rank").alias("_rank"))
    # Every catalog service is listed in every active hour, from one row with all of them.
    every = catalog.groupBy(F.lit(1).alias("_all")).agg(F.collect_set("service").alias("_services"))
    hours = act.select("hour", F.lit(1).alias("_all")).distinct()
    grid = hours.join(every, "_all").select("hour", F.explode("_services").alias("service"))
    j = grid.join(ranks, ["hour", "service"], "left")
    r = F.coalesce("_rank", F.lit(0))
    state = F.element_at(F.array(*[F.lit(s) for s in HEALTH_STATES]), r + 1)
    return j.select("hour", "service", state.alias("state"))


def cascades(incidents: DataFrame, edges: DataFrame, within_minutes: float = 10.0) -> DataFrame:
    """Incident pairs where the effect's service directly calls the cause's
    service and the effect starts within ``within_minutes`` after the cause."""
    cause = incidents.select(
        F.col("incident_id").alias("cause_incident_id"), F.col("service").alias("cause_service"), F.col("started_at").alias("cause_start")
    )
    callers = cause.join(edges, cause["cause_service"] == edges["callee"]).select(
        "cause_incident_id", "cause_service", "cause_start", F.col("caller").alias("effect_service")
    )
    effect = incidents.select(
        F.col("incident_id").alias("effect_incident_id"), F.col("service").alias("_eff_svc"), F.col("started_at").alias("effect_start")
    )
    j = interval_join(
        effect,
        callers,
        "effect_start",
        F.col("cause_start"),
        F.col("cause_start") + F.expr(f"INTERVAL {int(within_minutes * 60)} SECONDS"),
        keys=[("_eff_svc", "effect_service")],
        bucket_minutes=within_minutes,
    )
    return j.select(
        "cause_incident_id",
        "effect_incident_id",
        "cause_service",
        "effect_service",
        ((F.unix_micros("effect_start") - F.unix_micros("cause_start")) / F.lit(1_000_000.0)).alias("lag_seconds"),
    )
