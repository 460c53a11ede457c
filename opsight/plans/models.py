"""Model-based and seasonal detection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.functions.time import utc_floor, utc_hour_of_day
from opsight.operators import curation, decision, density, detection, ml, timeseries
from opsight.operators.curation import labelled_points
from opsight.operators.pod_minutes import METRICS
from opsight.plans import base
from opsight.session import stored
from opsight.sources.tables import read

POSITION = ["cpu_usage", "memory_usage", "latency_p95"]


def series_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Classical additive decomposition of each service metric's 5-minute grid."""
    return timeseries.decompose_classical(curation.resample(base.points(spark, root)))


def seasonal_residual_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Buckets whose decomposition residual falls outside interquartile fences."""
    return timeseries.residual_outliers(series_decomposition(spark, root))


def stl_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Loess-based seasonal-trend decomposition of each service metric's grid."""
    return timeseries.decompose_stl(curation.resample(base.points(spark, root)))


def spectral_residual_scores(spark: SparkSession, root: str) -> DataFrame:
    """Spectral residual saliency scores of each pod's minute series."""
    return timeseries.spectral_residual(base.points(spark, root))


def _pod_minutes(spark, root):
    cat = read(spark, root, "service_catalog")
    pts = labelled_points(read(spark, root, "metric_points"), cat)
    return pts.groupBy("service", "instance", utc_floor("ts", 60).alias("minute")).agg(
        *[F.avg(F.when(F.col("metric_name") == m, F.col("value"))).alias(m) for m in METRICS],
        F.bool_or("label").alias("label"),
    )


def isolation_forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest anomaly score of every complete pod-minute metric vector."""
    rows = _pod_minutes(spark, root).dropna(subset=METRICS)
    scored = ml.isolation_forest(spark, rows, METRICS, ["service", "instance", "minute"], trees=100, per_tree=256, seed=42)
    return scored.select("service", "instance", "minute", "score", "label")


def random_cut_forest_scores(spark: SparkSession, root: str, shingle: int = 4) -> DataFrame:
    """Random-cut-forest scores of 4-minute CPU and latency shingles per pod."""
    pm = _pod_minutes(spark, root).select("service", "instance", "minute", "cpu_usage", "latency_p95", "label").dropna(
        subset=["cpu_usage", "latency_p95"]
    )
    w = Window.partitionBy("service", "instance").orderBy("minute")
    cols = []
    for lag in range(shingle - 1, -1, -1):
        cols.append(F.lag("cpu_usage", lag).over(w).alias(f"f{2 * (shingle - 1 - lag)}"))
        cols.append(F.lag("latency_p95", lag).over(w).alias(f"f{2 * (shingle - 1 - lag) + 1}"))
    first = F.lag("minute", shingle - 1).over(w)
    sh = pm.select("service", "instance", "minute", "label", first.alias("_first"), *cols)
    sh = sh.filter(
        F.col("_first").isNotNull()
        & ((F.unix_micros("minute") - F.unix_micros("_first")) == F.lit((shingle - 1) * 60_000_000))
    ).drop("_first")
    scored = ml.random_cut_forest(spark, sh, 2 * shingle, ["service", "instance", "minute"], trees=50, per_tree=256, seed=42)
    return scored.select("service", "instance", "minute", "score", "label")


def _flagship_confirmed(spark, root):
    fr = base.frame(spark, root)
    v = decision.vote(fr, families=base.FLAGSHIP_FAMILIES).filter("confirmed")
    return v


def anomaly_kmeans_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """k-means clusters of confirmed anomalies by metric, hour and scores."""
    v = _flagship_confirmed(spark, root)
    feats = stored(v.select(
        "point_id",
        *[(F.col("metric_name") == m).cast("double").alias(f"m_{m}") for m in METRICS],
        (utc_hour_of_day("ts") / F.lit(23.0)).alias("hour"),
        F.log1p(F.col("value") / F.col("b_mean")).alias("spike"),
        F.log1p(F.abs(F.col("value") - F.col("b_mean")) / F.col("b_std")).alias("z"),
    ), "anomalies")
    cols = [c for c in feats.columns if c != "point_id"]
    stats = feats.agg(*[F.avg(c).alias(f"mu_{c}") for c in cols], *[F.stddev_samp(c).alias(f"sd_{c}") for c in cols]).collect()[0]

    def std(c):
        mu, sd = stats[f"mu_{c}"], stats[f"sd_{c}"]
        if mu is None or sd is None or sd <= 0:
            return F.lit(0.0).alias(c)
        return ((F.col(c) - F.lit(mu)) / F.lit(sd)).alias(c)

    z = feats.select("point_id", *[std(c) for c in cols])
    return ml.kmeans_clusters(spark, z, cols, k=k, seed=42)


def anomaly_dbscan_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Density clusters in time of each service's confirmed anomalies."""
    return ml.dbscan_time(_flagship_confirmed(spark, root), 5.0, 3)


def pod_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each complete pod-minute with the logarithms of its CPU, memory and latency."""
    rows = _pod_minutes(spark, root).dropna(subset=METRICS)
    return rows.select("service", "instance", "minute", *[F.log1p(m).alias(m) for m in POSITION])


def pod_behaviour_modes(spark: SparkSession, root: str, eps: float = 0.1, min_pts: int = 10) -> DataFrame:
    """The operating modes of each service, as density clusters of its pod-minutes by CPU,
    memory and latency together. Pod-minutes without a mode are unusual."""
    found = density.density_clusters(pod_positions(spark, root), "service", ["minute", "instance"], POSITION, eps, min_pts)
    return found.select("service", "instance", "minute", "is_core", F.col("cluster").alias("mode"))
