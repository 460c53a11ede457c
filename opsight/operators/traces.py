"""Labelled request data for detector evaluation: call paths along the service
graph, whole-trace anomaly flags, derived span fields, and fault overlays.

Every random draw is a hash of (seed, id, purpose), so a row's values depend
only on its own ids and never on partitioning or execution order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.common import hash_unit
from opsight.operators.joins import interval_join

# Level weights of generated spans.
LEVEL_WEIGHTS = [("INFO", 0.75), ("WARN", 0.20), ("ERROR", 0.05)]
# Uniform ranges (low, high) of span fields for normal and anomalous traces.
RANGES = {
    "latency_ms": ((20.0, 200.0), (300.0, 1200.0)),
    "cpu": ((20.0, 70.0), (80.0, 100.0)),
    "memory": ((30.0, 75.0), (85.0, 100.0)),
}
# HTTP statuses and message texts that a span of each level draws from.
STATUSES = {"INFO": [200, 201, 204], "WARN": [429, 408], "ERROR": [500, 502, 503]}
MESSAGES = {
    "INFO": ["Request served", "Response sent from cache", "Record stored"],
    "WARN": ["Caller is over its quota", "Reply took longer than planned"],
    "ERROR": ["Call to a dependency failed", "Request aborted by an internal fault"],
}
THROUGHPUT = (50, 200)


def ordered_edges(catalog: DataFrame) -> DataFrame:
    """``(caller, pos, callee)`` with callees in listed order, repeats once."""
    return catalog.select(F.col("service").alias("caller"), F.posexplode(F.array_distinct("depends_on")).alias("pos", "callee"))


def call_paths(edges: DataFrame, root: str) -> DataFrame:
    """Every call path from ``root`` as ``(path, order)`` arrays; a path that
    reaches a service already on it ends there. Frontier joins on the (small)
    service graph, until none grows."""
    spark = edges.sparkSession
    frontier = spark.createDataFrame([([root], [])], "path array<string>, order array<int>")
    paths = frontier
    e = F.broadcast(edges)
    while True:
        grow = frontier.filter(
            F.size(F.array_distinct("path")) == F.size("path")
        ).join(e, F.element_at("path", -1) == F.col("caller")).select(
            F.concat("path", F.array("callee")).alias("path"), F.concat("order", F.array("pos")).alias("order")
        )
        if grow.limit(1).count() == 0:
            break
        paths = paths.unionByName(grow)
        frontier = grow
    return paths


def span_table(paths: DataFrame) -> DataFrame:
    """Spans in pre-order (callees in listed order): ``span_no`` from 1, the
    parent's number, service and depth."""
    w = Window.orderBy("order")
    numbered = paths.select("path", "order", F.row_number().over(w).alias("span_no"))
    parent = numbered.select(F.col("path").alias("_pp"), F.col("span_no").alias("parent_span_no"))
    j = numbered.join(parent, F.slice("path", 1, F.size("path") - 1) == F.col("_pp"), "left")
    return j.select(
        F.col("span_no").cast("int").alias("span_no"),
        F.col("parent_span_no").cast("int").alias("parent_span_no"),
        F.element_at("path", -1).alias("service"),
        (F.size("path") - 1).cast("int").alias("depth"),
    )


def _uniform(u, lo_hi) -> F.Column:
    lo, hi = lo_hi
    return F.round(F.lit(lo) + F.lit(hi - lo) * u, 2)


def endpoints(logs: DataFrame) -> DataFrame:
    """``(service, paths)``: the request paths that logs have for each service, sorted."""
    return logs.groupBy("service").agg(F.array_sort(F.collect_set("path")).alias("paths"))


def _pick(options: F.Column, u: F.Column) -> F.Column:
    """The element of an array that a draw in [0, 1) falls on; null if there is none."""
    return F.get(options, F.floor(u * F.size(options)).cast("int"))


def expand_traces(requests: DataFrame, spans: list[tuple], paths: DataFrame, seed: int = 42, ratio: float = 0.07) -> DataFrame:
    """One row per request and span: the span tree is a bounded list (one entry
    per call path of the service graph) exploded into every request. ``paths`` has
    the :func:`endpoints` that a span of each service may call."""
    tree = F.array(
        *[
            F.struct(
                F.lit(s).cast("int").alias("span_no"),
                F.lit(p).cast("int").alias("parent_span_no"),
                F.lit(svc).alias("service"),
                F.lit(d).cast("int").alias("depth"),
            )
            for s, p, svc, d in spans
        ]
    )
    r = requests.select("request_id", (hash_unit(F.lit(seed), F.col("request_id"), F.lit("anomaly")) < F.lit(ratio)).alias("is_anomaly"))
    x = r.select("request_id", "is_anomaly", F.explode(tree).alias("_s")).select("request_id", "is_anomaly", "_s.*")
    lv = hash_unit(F.lit(seed), F.col("request_id"), F.col("span_no"), F.lit("level"))
    cum = 0.0
    level = None
    for name, wgt in LEVEL_WEIGHTS:
        cum += wgt
        level = F.when(lv < F.lit(cum), F.lit(name)) if level is None else level.when(lv < F.lit(cum), F.lit(name))
    level = level.otherwise(F.lit(LEVEL_WEIGHTS[-1][0]))
    fields = {}
    for name, (normal, flagged) in RANGES.items():
        u = hash_unit(F.lit(seed), F.col("request_id"), F.col("span_no"), F.lit(name))
        fields[name] = F.when(F.col("is_anomaly"), _uniform(u, flagged)).otherwise(_uniform(u, normal))

    def draw(purpose: str) -> F.Column:
        return hash_unit(F.lit(seed), F.col("request_id"), F.col("span_no"), F.lit(purpose))

    def by_level(options: dict[str, list]) -> F.Column:
        return F.create_map(*[c for name, values in options.items() for c in (F.lit(name), F.array(*map(F.lit, values)))])[F.col("level")]

    low, high = THROUGHPUT
    return x.withColumn("level", level).join(paths, "service", "left").select(
        "request_id", "span_no", "parent_span_no", "service", "depth", "is_anomaly", "level",
        fields["latency_ms"].alias("latency_ms"), fields["cpu"].alias("cpu"), fields["memory"].alias("memory"),
        _pick(F.col("paths"), draw("path")).alias("path"),
        _pick(by_level(MESSAGES), draw("message")).alias("message"),
        _pick(by_level(STATUSES), draw("status")).cast("bigint").alias("status"),
        F.floor(F.lit(low) + draw("throughput") * (high - low + 1)).cast("bigint").alias("throughput"),
    )


def inject_faults(points: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Multiply values of the points a scenario covers (same service and metric,
    ``start <= ts < end``) by its factor; overlapping scenarios multiply."""
    sc = scenarios.select(
        F.col("service").alias("_ssvc"), F.col("metric_name").alias("_smetric"), "start", "end", "factor"
    ).withColumn("_sid", F.monotonically_increasing_id())
    p = points.select("point_id", "ts", "service", "metric_name", "value")
    j = interval_join(
        p, sc, "ts", F.col("start"), F.col("end"), keys=[("service", "_ssvc"), ("metric_name", "_smetric")], hi_inclusive=False
    )
    hits = j.groupBy("point_id").agg(F.product("factor").alias("_f"))
    out = p.join(hits, "point_id", "left")
    return out.select(
        "point_id", "ts", "service", "metric_name",
        F.when(F.col("_f").isNotNull(), F.col("value") * F.col("_f")).otherwise(F.col("value")).alias("value"),
        F.col("_f").isNotNull().alias("injected"),
    )
