"""Normalisation: canonical metric points, clean logs and time-series preparation.

Canonical points are the common input of every metric detector. A **series** is
``(service, instance, metric_name)`` ordered by ``ts`` then ``point_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.common import stripped
from opsight.functions.time import utc_date, utc_floor

SERIES = ["service", "instance", "metric_name"]

# Unit conversions to the standard unit of each metric:
# (metric_name, stored unit, operation, operand, standard unit).
UNIT_FACTORS = [
    ("cpu_usage", "%", "*", 1.0, "%"),
    ("cpu_usage", "ratio", "*", 100.0, "%"),
    ("memory_usage", "MiB", "*", 1.0, "MiB"),
    ("memory_usage", "MB", "*", 0.95367431640625, "MiB"),
    ("memory_usage", "GiB", "*", 1024.0, "MiB"),
    ("memory_usage", "bytes", "/", 1048576.0, "MiB"),
    ("latency_p95", "ms", "*", 1.0, "ms"),
    ("latency_p95", "s", "*", 1000.0, "ms"),
    ("latency_p95", "us", "/", 1000.0, "ms"),
    ("request_rate", "req/s", "*", 1.0, "req/s"),
    ("request_rate", "req/min", "/", 60.0, "req/s"),
    ("error_count", "count", "*", 1.0, "count"),
]

POINT_COLUMNS = [
    "point_id",
    "ts",
    "service",
    "instance",
    "metric_name",
    "value",
    "unit",
    "environment",
    "team",
    "service_group",
    "received_at",
    "dt",
]


def convert_units(metric: Column, unit: Column, value: Column) -> tuple[Column, Column]:
    """Value and unit in standard units; both null for an unknown unit."""
    conv = std = None
    for m, u, op, operand, s_unit in UNIT_FACTORS:
        cond = (metric == m) & (unit == u)
        v = value * F.lit(operand) if op == "*" else value / F.lit(operand)
        if conv is None:
            conv, std = F.when(cond, v), F.when(cond, F.lit(s_unit))
        else:
            conv, std = conv.when(cond, v), std.when(cond, F.lit(s_unit))
    return conv, std


def first_delivery(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the copy with the smallest ``order`` value.

    Done as an aggregate on a struct whose first field is ``order`` so the
    choice is a total order (exact repeats are interchangeable) and partial
    aggregation collapses local copies before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(key).agg(packed).select(key, "_first.*").select(*df.columns)


def curate_points(metric_points: DataFrame, catalog: DataFrame, keep: tuple = (), metrics: tuple | None = None) -> DataFrame:
    """Raw agent samples -> canonical points (metric curation).

    One row per ``point_id``: the earliest delivery, dropped when its value is
    null or negative or its unit is unknown; values in standard units,
    environment trimmed and lower-cased, team and group from the catalog, and
    ``dt`` the UTC date of ``ts``. ``keep`` names extra raw columns carried
    from the earliest delivery (such as the ``is_anomaly`` label). With
    ``metrics``, only points of those metric names are kept. Copies may differ
    in any column, so they are collapsed first.
    """
    cols = ["point_id", "ts", "service", "instance", "metric_name", "value", "unit", "environment", "received_at", *keep]
    first = first_delivery(metric_points.select(*cols), "point_id", "received_at")
    if metrics:
        first = first.filter(F.col("metric_name").isin(*metrics))
    kept = first.filter(F.col("value").isNotNull() & (F.col("value") >= 0))
    value, unit = convert_units(F.col("metric_name"), F.col("unit"), F.col("value"))
    conv = kept.select(
        "point_id",
        "ts",
        "service",
        "instance",
        "metric_name",
        value.alias("value"),
        unit.alias("unit"),
        F.lower(stripped("environment")).alias("environment"),
        "received_at",
        *keep,
    ).filter(F.col("unit").isNotNull())
    dims = catalog.select("service", "team", "service_group")
    out = conv.join(dims, "service", "left").withColumn("dt", utc_date("ts"))
    return out.select(*POINT_COLUMNS, *keep)


def labelled_points(metric_points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Canonical points with the ``is_anomaly`` label of their earliest copy, as ``label``."""
    return curate_points(metric_points, catalog, keep=("is_anomaly",)).withColumnRenamed("is_anomaly", "label")


def normalize_level(col) -> Column:
    c = F.upper(stripped(col))
    return F.when(c == "WARNING", F.lit("WARN")).otherwise(c)


def clean_message(col: str) -> Column:
    """The text without white space at its end."""
    return F.regexp_replace(col, r"(?U)(?<!\s)\s+\z", "")


LOG_COLUMNS = [
    "log_id",
    "ts",
    "trace_id",
    "span_id",
    "parent_span_id",
    "service",
    "level",
    "path",
    "message",
    "status",
    "latency_ms",
    "user_id",
]


def clean_logs(app_logs: DataFrame) -> DataFrame:
    """Request logs with repeated deliveries dropped, levels upper-cased and trimmed
    (WARNING -> WARN), and trailing white space removed from messages."""
    base = app_logs.select(*LOG_COLUMNS).dropDuplicates(["log_id"])
    return base.select(
        "log_id",
        "ts",
        "trace_id",
        "span_id",
        "parent_span_id",
        "service",
        normalize_level("level").alias("level"),
        "path",
        clean_message("message").alias("message"),
        "status",
        "latency_ms",
        "user_id",
    )


def to_points(points: DataFrame, logs: DataFrame) -> DataFrame:
    """One long table for all sources: agent points plus request latency from logs."""
    agent = points.select(
        F.lit("agent").alias("source"), "point_id", "ts", "service", "instance", "metric_name", "value", "unit"
    )
    from_logs = logs.filter(F.col("latency_ms").isNotNull() & (F.col("latency_ms") >= 0)).select(
        F.lit("log").alias("source"),
        F.col("log_id").alias("point_id"),
        "ts",
        "service",
        F.lit(None).cast("string").alias("instance"),
        F.lit("request_latency").alias("metric_name"),
        F.col("latency_ms").alias("value"),
        F.lit("ms").alias("unit"),
    )
    return agent.unionByName(from_logs)


def resample(points: DataFrame, every_seconds: int = 300, keys=("service", "metric_name")) -> DataFrame:
    """A regular grid per series of mean values, forward-filling empty buckets.

    Points are first reduced to one row per (series, bucket), so the grid and
    the fill window only see buckets, never raw points.
    """
    keys = list(keys)
    step = every_seconds * 1_000_000
    agg = points.groupBy(*keys, utc_floor("ts", every_seconds).alias("bucket_start")).agg(
        F.avg("value").alias("_mean"), F.count("*").alias("points")
    )
    span = agg.groupBy(*keys).agg(
        F.min(F.unix_micros("bucket_start")).alias("_lo"), F.max(F.unix_micros("bucket_start")).alias("_hi")
    )
    grid = span.select(
        *keys, F.explode(F.sequence("_lo", "_hi", F.lit(step).cast("bigint"))).alias("_us")
    ).select(*keys, F.timestamp_micros("_us").alias("bucket_start"))
    joined = grid.join(agg, keys + ["bucket_start"], "left")
    w = Window.partitionBy(*keys).orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *keys,
        "bucket_start",
        F.last("_mean", ignorenulls=True).over(w).alias("value"),
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        F.col("_mean").isNull().alias("filled"),
    )


def recent(points: DataFrame, as_of: Column, ttl_hours: float = 24, n: int = 10) -> DataFrame:
    """Hot view: the latest ``n`` points of each series inside the TTL before ``as_of``."""
    lo = as_of - F.expr(f"INTERVAL {int(ttl_hours * 3600)} SECONDS")
    inside = points.filter((F.col("ts") > lo) & (F.col("ts") <= as_of))
    w = Window.partitionBy(*SERIES).orderBy(F.col("ts").desc(), F.col("point_id").desc())
    return (
        inside.withColumn("recency", F.row_number().over(w))
        .filter(F.col("recency") <= n)
        .select(*SERIES, "recency", "point_id", "ts", "value")
    )


def retention_tiers(points: DataFrame, as_of_date: Column, hot_days=1, cold_days=30, archive_days=365) -> DataFrame:
    """Label each (dt, service) partition hot, cold, archive or expired by age."""
    parts = points.groupBy("dt", "service").agg(F.count("*").alias("rows"))
    age = F.datediff(as_of_date, F.col("dt"))
    tier = (
        F.when(age < hot_days, "hot")
        .when(age < cold_days, "cold")
        .when(age < archive_days, "archive")
        .otherwise("expired")
    )
    return parts.select("dt", "service", "rows", age.cast("int").alias("age_days"), tier.alias("tier"))
