"""Shared building blocks of the named jobs: canonical points, detector flags,
confirmed anomalies and incidents, each derived lazily from a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import curation, decision, detection
from opsight.session import stored
from opsight.sources.tables import read

INCIDENT_GAP_MINUTES = 10.0


def points(spark: SparkSession, root: str, metrics: tuple | None = None) -> DataFrame:
    """Canonical metric points, optionally of some metrics only."""
    return curation.curate_points(read(spark, root, "metric_points"), read(spark, root, "service_catalog"), metrics=metrics)


def logs(spark: SparkSession, root: str) -> DataFrame:
    """Clean request logs."""
    return curation.clean_logs(read(spark, root, "app_logs"))


def frame(spark: SparkSession, root: str, pts: DataFrame | None = None) -> DataFrame:
    """Canonical points with every trailing detector's flag."""
    pts = points(spark, root) if pts is None else pts
    return detection.detector_frame(pts, read(spark, root, "service_catalog"))


def votes(spark: SparkSession, root: str, fr: DataFrame | None = None, families=None, keep_all=False) -> DataFrame:
    """Per-point family vote over the detector flags."""
    fr = frame(spark, root) if fr is None else fr
    return decision.vote(fr, families=families, keep_all=keep_all)


# The two flagship detectors: z-score (statistical) and trailing-mean spike (rule).
FLAGSHIP_FAMILIES = {"ml": [], "stat": ["f_zscore"], "rule": ["f_spike"]}


def confirmed(spark: SparkSession, root: str, families=None, fr: DataFrame | None = None) -> DataFrame:
    """Confirmed anomalies with severity."""
    v = votes(spark, root, fr=fr, families=families)
    return decision.assign_severity(v.filter("confirmed"))


def anomalies(spark: SparkSession, root: str, families=None) -> DataFrame:
    """What incidents are made of: the confirmed anomalies, written to the shared
    checkpoint folder, since grouping them takes several looks."""
    columns = ["point_id", "ts", "service", "instance", "metric_name", "severity", "confidence"]
    return stored(confirmed(spark, root, families=families).select(*columns), "anomalies")


def incidents(spark: SparkSession, root: str, families=None) -> DataFrame:
    """Incidents of the confirmed anomalies, split by quiet gaps over 10 minutes.

    Response jobs read incidents several times (routing, suppression, enrichment,
    ranking), so they are detected once per call and written to the shared
    checkpoint folder; each call sees the lake as it is then.
    """
    return stored(decision.group_incidents(anomalies(spark, root, families), INCIDENT_GAP_MINUTES), "incidents")
