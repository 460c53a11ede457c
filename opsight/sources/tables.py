"""Reading the telemetry tables of a lake folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy, so
column pruning and filter pushdown reach the scan from whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "metric_points",
    "app_logs",
    "raw_files",
    "ingest_messages",
    "change_events",
    "past_incidents",
    "incident_feedback",
    "incident_actions",
    "fault_reviews",
    "remedy_outcomes",
    "kb_pages",
    "traffic_counts",
    "service_catalog",
    "oncall_shifts",
    "ops_calendar",
)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load table ``name`` from lake folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Lake:
    """Lazy accessor for the tables of one lake folder: ``Lake(spark, root).metric_points``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read(self.spark, self.root, name)
