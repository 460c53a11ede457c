"""Detection jobs: canonical points, trailing detectors, the vote and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.time import ts_literal
from opsight.operators import curation, decision, detection
from opsight.plans import base
from opsight.sources.tables import read


def metric_curation(spark: SparkSession, root: str) -> DataFrame:
    """Canonical points: one per sample, standard units, team and group attached."""
    return base.points(spark, root)


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Points more than 3 trailing standard deviations from the trailing mean."""
    return detection.zscore(detection.with_baseline(base.points(spark, root)))


def trailing_mean_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Points above twice the trailing mean of their series."""
    return detection.spike(detection.with_baseline(base.points(spark, root)))


def ewma_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Points far from the exponentially weighted mean of earlier points."""
    return detection.ewma(detection.with_baseline(base.points(spark, root)))


def rate_of_change_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Points rising more than 50 percent over the previous point."""
    return detection.rate_of_change(detection.with_baseline(base.points(spark, root)))


def threshold_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Points above CPU 90 percent or their service's latency objective."""
    limited = detection.with_limit(base.points(spark, root), read(spark, root, "service_catalog"))
    return detection.threshold(limited)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Points outside the exact interquartile fences of their whole series."""
    return detection.iqr(base.points(spark, root))


def iqr_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Points outside interquartile fences from sketched quartiles."""
    return detection.iqr(base.points(spark, root), approx=True)


VOTE_COLUMNS = [
    "point_id",
    "ts",
    "service",
    "instance",
    "metric_name",
    "value",
    "methods_triggered",
    "score_components",
    "confidence",
    "confirmed",
]


def signal_vote(spark: SparkSession, root: str) -> DataFrame:
    """Weighted family vote over z-score, EWMA, spike and threshold signals."""
    return base.votes(spark, root).select(*VOTE_COLUMNS)


def severity_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Severity of each confirmed anomaly by its ratio to the trailing mean."""
    return base.confirmed(spark, root).select("point_id", "ratio", "severity")


def incident_grouping(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed anomalies merged into incidents per service."""
    return base.incidents(spark, root).drop("instances")


def incident_detection(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: z-score and spike detectors, vote, severity, incidents per service."""
    inc = base.incidents(spark, root, families=base.FLAGSHIP_FAMILIES)
    return inc.select(
        "service", "started_at", "ended_at", "anomalies", "metrics", "instances", "severity", "confidence"
    )


def incident_ranking(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top incidents by severity, size and the service's false-alarm history."""
    rates = decision.false_alarm_rates(read(spark, root, "past_incidents"), read(spark, root, "incident_feedback"))
    return decision.rank_incidents(base.incidents(spark, root), rates, k)


def recent_hot_view(spark: SparkSession, root: str, as_of: str = "2026-03-15 12:00:00") -> DataFrame:
    """Latest ten points of each series in the 24 hours before ``as_of``."""
    return curation.recent(base.points(spark, root), ts_literal(as_of))


def retention_tiers(spark: SparkSession, root: str, as_of: str = "2026-03-16") -> DataFrame:
    """Hot, cold, archive or expired label per (dt, service) partition."""
    return curation.retention_tiers(base.points(spark, root), F.to_date(F.lit(as_of)))


def series_resample(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute grid per (service, metric) with forward fill."""
    return curation.resample(base.points(spark, root))


def log_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Clean logs: one row per log id, normalised level, trimmed message."""
    return base.logs(spark, root)


def points_reshape(spark: SparkSession, root: str) -> DataFrame:
    """Agent points and log latencies in one long table."""
    return curation.to_points(base.points(spark, root), base.logs(spark, root))


def run_metric_curation(spark: SparkSession, root: str, lake_path: str, table: str = "curated_points") -> DataFrame:
    """Write canonical points as partitioned Parquet (replacing only the dates
    and services of this run) and register them as a catalog table."""
    from opsight.sources import lake

    lake.write_curated(base.points(spark, root), lake_path)
    return lake.register_lake(spark, lake_path, table)


def run_incident_detection(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Flagship with its outputs: confirmed anomalies as day-partitioned JSON,
    the incidents table, and one confirmation event per incident."""
    from opsight.sources import lake

    conf = base.confirmed(spark, root, families=base.FLAGSHIP_FAMILIES).select(
        "point_id", "ts", "service", "instance", "metric_name", "value", "confidence", "severity", "methods_triggered", "score_components"
    )
    lake.write_results(conf, f"{out_root}/anomalies", "ts")
    inc = incident_detection(spark, root)
    inc.write.mode("overwrite").parquet(f"{out_root}/incidents")
    events = inc.select(
        F.lit("anomaly.confirmed").alias("event"),
        F.concat("service", F.lit("@"), F.unix_micros("started_at").cast("string")).alias("incident_id"),
        "service",
        "started_at",
        "severity",
        "confidence",
    )
    lake.write_results(events, f"{out_root}/events", "started_at")
    return inc
