"""Reviews and reports: changes to roll back, errors without explanation, latency, traffic ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsight.operators import forecast, reviews
from opsight.plans import base
from opsight.session import scratch_path
from opsight.sources.tables import read


def change_regression_review(spark: SparkSession, root: str) -> DataFrame:
    """Errors and latency of a service in the hour before and after each change."""
    return reviews.change_regressions(read(spark, root, "change_events"), base.logs(spark, root))


def error_pattern_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each service's distinct errors, when they began, after which change, and whether they are known."""
    return reviews.error_patterns(base.logs(spark, root), read(spark, root, "change_events"))


def latency_rollup(spark: SparkSession, root: str, summaries: str | None = None) -> DataFrame:
    """Latency percentiles by hour and day for services, groups and the platform.

    The hourly summaries are written to ``summaries`` (by default a scratch table), from
    which other reports can be made without the logs.
    """
    path = summaries or scratch_path(spark, "latency")
    hourly = reviews.latency_summaries(base.logs(spark, root))
    hourly.write.mode("overwrite").parquet(path)
    return reviews.latency_rollup(spark.read.schema(hourly.schema).parquet(path), read(spark, root, "service_catalog"))


def traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each balancer's traffic for the coming week, with a backtest on the last one."""
    return forecast.weekly_forecast(read(spark, root, "traffic_counts"))
