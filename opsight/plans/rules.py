"""Rule jobs: sustained CPU, login bursts, composite conditions, error rates,
calendar tagging and the named rule set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import detection, rules
from opsight.plans import base
from opsight.sources.tables import read


def sustained_high_cpu(spark: SparkSession, root: str, limit=90.0, duration_minutes=5.0, max_gap_minutes=2.0) -> DataFrame:
    """CPU runs above 90 percent lasting 5 minutes; a gap over 2 minutes ends a run."""
    cpu = base.points(spark, root, metrics=("cpu_usage",))
    out = rules.sustained(cpu, limit, duration_minutes, max_gap_minutes)
    return out.select("service", "instance", "run_start", "run_end", "fired_at", "points", "peak")


def failed_login_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of more than five failed logins per user within ten minutes."""
    fired = rules.failed_attempts(rules.login_failures(base.logs(spark, root)), "user_id", 10.0, 5)
    return rules.bursts(fired, "user_id", 10.0)


def composite_cpu_latency(spark: SparkSession, root: str) -> DataFrame:
    """Pod-minutes with mean CPU above 85 and latency above the objective."""
    pts = base.points(spark, root, metrics=("cpu_usage", "latency_p95"))
    return rules.composite(pts, read(spark, root, "service_catalog"))


def error_rate_windows(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows whose HTTP error share exceeds 5 percent."""
    return rules.error_rate(base.logs(spark, root))


def calendar_tagging(spark: SparkSession, root: str) -> DataFrame:
    """Threshold breaches tagged with covering business events and re-tested."""
    limited = detection.with_limit(base.points(spark, root), read(spark, root, "service_catalog"))
    return rules.apply_calendar(detection.threshold(limited), read(spark, root, "ops_calendar"))


def rule_engine_run(spark: SparkSession, root: str) -> DataFrame:
    """The shipped rule set: sustained CPU above 85 for 10 minutes, more than five
    failed logins in 10 minutes."""
    return rules.evaluate_rules(base.points(spark, root, metrics=("cpu_usage",)), base.logs(spark, root))
