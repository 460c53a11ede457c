"""Review jobs against reference SQL, and the latency report against exact ranks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsight.operators import reviews
from opsight.plans import base
from opsight.plans import reviews as jobs
from opsight.plans import reviews_sql

from .conftest import assert_matches_sql


@pytest.mark.parametrize("job, sql, keys", [
    (jobs.change_regression_review, reviews_sql.CHANGE_REGRESSION_REVIEW_SQL, ["change_id"]),
    (jobs.error_pattern_catalog, reviews_sql.ERROR_PATTERN_CATALOG_SQL, ["service", "pattern"]),
])
def test_reviews_match_sql(spark, lake, job, sql, keys):
    assert_matches_sql(job(spark, lake), sql, lake, keys)


def test_change_verdicts(spark):
    # Made-up changes: one adds failures, one only just reaches the limit, one slows the service, one has no logs after it.
    at = lambda minute: F.timestamp_micros(F.lit(minute * 60_000_000))
    changes = spark.range(4).select(F.col("id").alias("change_id"), F.concat(F.lit("s"), "id").alias("service"), F.lit("Deploy").alias("kind"), at(600).alias("ts"))
    rows = []
    for service, (failed, latency) in {"s0": (2, 10.0), "s1": (1, 10.0), "s2": (0, 15.1), "s3": (0, None)}.items():
        rows += [(service, 599, 200, 10.0)] * 20
        rows += [(service, 600, 500 if n < failed else 200, latency) for n in range(20) if latency]
    logs = spark.createDataFrame(rows, "service string, m long, status long, latency_ms double").withColumn("ts", F.timestamp_micros(F.col("m") * 60_000_000))
    found = {r.change_id: (r.requests_after, r.regressed) for r in reviews.change_regressions(changes, logs).collect()}
    assert found == {0: (20, True), 1: (20, False), 2: (20, True), 3: (0, None)}


def test_medians_of_overlapping_changes(spark):
    # Made-up changes a minute apart, so most logs count for all of them. Values repeat, and some are 0 or missing.
    rng = np.random.default_rng(5)
    minutes = rng.integers(500, 720, 900)
    latency = [None if x < 0.1 else 0.0 if x < 0.2 else round(float(v), 1) for x, v in zip(rng.random(900), rng.exponential(40, 900))]
    at = F.timestamp_micros(F.col("m") * 60_000_000)
    logs = spark.createDataFrame([("s", int(m), 200, v) for m, v in zip(minutes, latency)], "service string, m long, status long, latency_ms double").withColumn("ts", at)
    changes = spark.range(580, 640).select(F.col("id").alias("change_id"), F.lit("s").alias("service"), F.lit("deploy").alias("kind"), F.col("id").alias("m")).withColumn("ts", at)
    found = reviews.change_regressions(changes, logs).collect()
    assert len(found) == 60
    for r in found:
        for low, count, median in ((r.change_id - 60, r.requests_before, r.latency_before), (r.change_id, r.requests_after, r.latency_after)):
            side = [v for m, v in zip(minutes, latency) if low <= m < low + 60]
            assert count == len(side)
            assert median == pytest.approx(np.median([v for v in side if v is not None]))


def test_latency_report(spark, lake):
    report = jobs.latency_rollup(spark, lake).toPandas()
    logs = base.logs(spark, lake).filter("latency_ms >= 0").select("service", "ts", "latency_ms").toPandas()
    groups = dict(spark.read.parquet(f"{lake}/service_catalog.parquet").select("service", "service_group").collect())
    seen = 0
    for grain, unit in (("hour", "h"), ("day", "D")):
        for level, name in (("service", logs.service), ("group", logs.service.map(groups)), ("platform", logs.service.map(lambda s: "all"))):
            found = report[(report.level == level) & (report.grain == grain)].set_index(["name", "bucket_start"])
            for key, values in logs.latency_ms.groupby([name, logs.ts.dt.floor(unit)]):
                row, values = found.loc[key], np.sort(values.to_numpy())
                assert row.n == len(values)
                for q, p in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
                    low, high = np.searchsorted(values, p) + 1, np.searchsorted(values, p, "right")
                    want, off = math.ceil(q * len(values)), 0.01 * len(values)
                    assert low <= high and low - off <= want <= high + off
                seen += 1
    assert seen == len(report)
