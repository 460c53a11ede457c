"""What a pod did in a minute: mean of each metric, and which detectors fired.

Rows are kept as sums, so the points of a minute may come in several parts. A model of
normal behaviour is fitted for each day on all days before it and saved as a version of
its own, so a later day never changes a score.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.time import utc_floor
from opsight.operators import ml

METRICS = ["cpu_usage", "memory_usage", "latency_p95", "request_rate", "error_count"]
KEYS = ["service", "instance", "minute"]
PARTS_SCHEMA = "service string, instance string, minute timestamp, " + ", ".join(f"{m}_sum double, {m}_n bigint" for m in METRICS) + ", stat boolean, rule boolean, label boolean"
ROWS_SCHEMA = "service string, instance string, minute timestamp, " + ", ".join(f"{m} double" for m in METRICS) + ", stat boolean, rule boolean, label boolean"
# Trees of a model, rows for each, and the share of its training rows that may exceed its limit.
TREES, PER_TREE, ABOVE = 100, 256, 0.01
# Bands of equal width that scores, which lie in (0, 1], are counted in.
BANDS = 10_000


def minute_parts(points: DataFrame) -> DataFrame:
    """Sums per pod and minute of points with the flags ``stat``, ``rule`` and ``label``."""
    of = lambda m: F.when(F.col("metric_name") == m, F.col("value"))
    sums = [c for m in METRICS for c in (F.coalesce(F.sum(of(m)), F.lit(0.0)).alias(f"{m}_sum"), F.count(of(m)).alias(f"{m}_n"))]
    return points.groupBy("service", "instance", utc_floor("ts", 60).alias("minute")).agg(*sums, *[F.bool_or(c).alias(c) for c in ("stat", "rule", "label")])


def merged(parts: DataFrame) -> DataFrame:
    """One row per pod and minute from several parts."""
    sums = [F.sum(f"{m}_{x}").alias(f"{m}_{x}") for m in METRICS for x in ("sum", "n")]
    return parts.groupBy(*KEYS).agg(*sums, *[F.bool_or(c).alias(c) for c in ("stat", "rule", "label")])


def complete(parts: DataFrame) -> DataFrame:
    """Means of the minutes that have every metric. They are rounded, so the order of
    adding up doesn't show."""
    has_all = F.least(*[F.col(f"{m}_n") for m in METRICS]) > 0
    return parts.filter(has_all).select(*KEYS, *[F.round(F.col(f"{m}_sum") / F.col(f"{m}_n"), 6).alias(m) for m in METRICS], "stat", "rule", "label")


def score_limit(scores: DataFrame) -> float:
    """The smallest ``score`` that at most ``ABOVE`` of the rows exceed.

    Rows are counted per narrow band of scores, and only the band that holds the limit is
    sorted, so no task sorts them all.
    """
    band = F.floor(F.col("score") * BANDS)
    counts = sorted(scores.groupBy(band).count().collect())
    rank = max(math.ceil(sum(n for _, n in counts) * (1 - ABOVE)) - 1, 0)
    for low, n in counts:
        if rank < n:
            break
        rank -= n
    upto = F.sum("count").over(Window.orderBy("score"))
    return scores.filter(band == low).groupBy("score").count().withColumn("upto", upto).filter(F.col("upto") > rank).agg(F.min("score")).first()[0]


def save_model(history: DataFrame, path: str, seed: int = 42) -> bool:
    """Fit a forest on pod-minutes and save its nodes at ``path``, with the limit that at
    most ``ABOVE`` of those rows exceed. Under ``PER_TREE`` rows nothing is saved."""
    total = history.count()
    if total < PER_TREE:
        return False
    nodes = ml.fit_isolation_forest(history, METRICS, KEYS, TREES, PER_TREE, seed, total).toPandas()
    scores = ml.score_isolation_forest(history.select(*METRICS), nodes, METRICS, PER_TREE).persist()
    limit = score_limit(scores)
    scores.unpersist()
    history.sparkSession.createDataFrame(nodes, ml.FOREST_SCHEMA).withColumn("score_limit", F.lit(limit)).coalesce(1).write.mode("overwrite").parquet(path)
    return True


def scored(rows: DataFrame, path: str | None) -> DataFrame:
    """``score`` of each pod-minute by the model at ``path``, and ``ml``: whether it
    exceeds the model's limit. Without a model there is no score."""
    if path is None:
        return rows.drop(*METRICS).withColumns({"score": F.lit(None).cast("double"), "ml": F.lit(False)})
    model = rows.sparkSession.read.schema(f"{ml.FOREST_SCHEMA}, score_limit double").parquet(path).toPandas()
    return ml.score_isolation_forest(rows, model, METRICS, PER_TREE).withColumn("ml", F.col("score") > F.lit(float(model.score_limit[0])))


def days(rows: DataFrame) -> list[dt.date]:
    """The UTC days that the rows fall on, in order."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("minute") / F.lit(86_400_000_000)).cast("int"))
    return sorted(r[0] for r in rows.select(day).distinct().collect())
