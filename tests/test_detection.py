"""Detection jobs against their reference SQL, and detector edge cases."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from opsight.operators import decision, detection
from opsight.plans import base
from opsight.plans import detection as jobs
from opsight.plans import detection_sql
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.metric_curation, detection_sql.CANONICAL_POINTS_SQL, ["point_id"]),
    (jobs.zscore_outliers, detection_sql.ZSCORE_OUTLIERS_SQL, ["point_id"]),
    (jobs.trailing_mean_spikes, detection_sql.TRAILING_MEAN_SPIKES_SQL, ["point_id"]),
    (jobs.incident_detection, detection_sql.INCIDENT_DETECTION_SQL, ["service", "started_at"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, lake, job, sql, keys):
    assert_matches_sql(job(spark, lake), sql, lake, keys)


def _series(spark, values, start=dt.datetime(2026, 3, 1), step_s=60, metric="cpu_usage"):
    rows = [
        (i + 1, start + dt.timedelta(seconds=i * step_s), "svc", "pod-1", metric, float(v))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "point_id long, ts timestamp, service string, instance string, metric_name string, value double")


def test_zscore_needs_twenty_points_and_spread(spark):
    flat = _series(spark, [10.0] * 30 + [100.0])
    # Zero spread: no z-score signal, but a spike.
    b = detection.with_baseline(flat)
    assert detection.zscore(b).count() == 0
    assert [r.point_id for r in detection.spike(b).collect()] == [31]
    short = _series(spark, [10.0, 11.0] * 9 + [100.0])
    assert detection.zscore(detection.with_baseline(short)).count() == 0


def test_baselines_stream_across_batches_and_series(spark):
    rng = random.Random(4)
    values = {pod: [None if rng.random() < 0.1 else rng.uniform(0, 90) for _ in range(length)] for pod, length in (("a", 40), ("b", 3), ("c", 65))}
    start = dt.datetime(2026, 3, 1)
    rows = [(hash((pod, i)), start + dt.timedelta(seconds=i), "svc", pod, "cpu_usage", v, i) for pod, vs in values.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "point_id long, ts timestamp, service string, instance string, metric_name string, value double, i int")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        b = detection.with_baseline(df, window=10, min_points=4)
        # Each value has to go to the detectors' moments, but no list of the values before it.
        assert "collect_list" not in b._jdf.queryExecution().toString()
        got = {(r.instance, r.i): r for r in b.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert len(got) == len(rows)
    for (pod, i), r in got.items():
        before = [v for v in values[pod][max(i - 10, 0):i] if v is not None]
        assert r.b_n == len(before)
        if len(before) < 4:
            assert (r.b_mean, r.b_std, r.ewma, r.ew_std) == (None,) * 4
            continue
        weights = [0.3 * 0.7**age for age in range(len(before))][::-1]
        mean = sum(w * v for w, v in zip(weights, before)) / sum(weights)
        spread = math.sqrt(sum(w * (v - mean) ** 2 for w, v in zip(weights, before)) / sum(weights))
        assert (r.b_mean, r.b_std, r.ewma, r.ew_std) == pytest.approx((statistics.mean(before), statistics.stdev(before), mean, spread))


def test_points_are_read_once_for_incidents(spark, small_lake):
    found = base.anomalies(spark, small_lake)
    assert found.count() > 0
    assert not [f for f in decision.group_incidents(found).inputFiles() if "metric_points" in f]


def test_cpu_jump_confirms_by_two_families(spark):
    vals = [50.0 + (i % 3) for i in range(40)] + [95.0]
    b = detection.with_baseline(_series(spark, vals))
    fr = b.select("*", detection.zscore_flags(b).alias("f_zscore"), detection.spike_flags(b).alias("f_spike"))
    v = decision.vote(fr, families={"ml": [], "stat": ["f_zscore"], "rule": ["f_spike"]}).collect()
    # 95 is not above twice ~51, so only the z-score fires: 0.35, not confirmed.
    assert [(r.point_id, r.confirmed, r.confidence) for r in v] == [(41, False, 0.35)]


def test_vote_weights_and_patterns(spark):
    rows = [(1, True, True, False), (2, True, False, True), (3, False, True, True), (4, True, False, False)]
    df = spark.createDataFrame(rows, "point_id long, m boolean, s boolean, r boolean")
    out = {
        r.point_id: (round(r.confidence, 2), r.confirmed, r.methods_triggered)
        for r in decision.vote(df, families={"ml": ["m"], "stat": ["s"], "rule": ["r"]}).collect()
    }
    assert out[1] == (0.75, True, ["ml", "statistical"])
    assert out[2] == (0.65, True, ["ml", "rule"])
    assert out[3] == (0.6, True, ["rule", "statistical"])
    assert out[4] == (0.4, False, ["ml"])


def test_grouping_gap_is_inclusive(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [
        (1, t0, "a", "p", "cpu_usage", "high", 0.6),
        (2, t0 + dt.timedelta(minutes=10), "a", "p", "latency_p95", "low", 0.6),
        (3, t0 + dt.timedelta(minutes=20, seconds=1), "a", "p", "cpu_usage", "critical", 0.75),
    ]
    df = spark.createDataFrame(
        rows, "point_id long, ts timestamp, service string, instance string, metric_name string, severity string, confidence double"
    )
    inc = sorted(decision.group_incidents(df, 10).collect(), key=lambda r: r.started_at)
    assert [(r.anomalies, r.severity, r.metrics) for r in inc] == [
        (2, "high", ["cpu_usage", "latency_p95"]),
        (1, "critical", ["cpu_usage"]),
    ]
    assert inc[0].incident_id == "a@" + str(int((t0 - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))


def test_five_metrics_one_incident(spark):
    t0 = dt.datetime(2026, 3, 1)
    metrics = ["cpu_usage", "memory_usage", "latency_p95", "request_rate", "error_count"]
    rows = [(i + 1, t0 + dt.timedelta(seconds=i), "a", "p", m, "high", 0.6) for i, m in enumerate(metrics)]
    df = spark.createDataFrame(
        rows, "point_id long, ts timestamp, service string, instance string, metric_name string, severity string, confidence double"
    )
    inc = decision.group_incidents(df, 10).collect()
    assert len(inc) == 1 and inc[0].anomalies == 5 and inc[0].metrics == sorted(metrics)


def test_severity_bands(spark):
    df = spark.createDataFrame(
        [(1, 12.0, 2.0), (2, 8.0, 2.0), (3, 4.0, 2.0), (4, 3.0, 2.0), (5, 3.0, None), (6, 3.0, 0.0)],
        "point_id long, value double, b_mean double",
    )
    sev = {r.point_id: r.severity for r in decision.assign_severity(df).collect()}
    assert sev == {1: "critical", 2: "high", 3: "medium", 4: "low", 5: "low", 6: "low"}


def test_ewma_matches_direct_formula(spark, small_lake):
    import numpy as np

    pts = jobs.metric_curation(spark, small_lake).toPandas().sort_values(["service", "instance", "metric_name", "ts", "point_id"])
    alpha, k = 0.3, 3.0
    expected = {}
    for _, g in pts.groupby(["service", "instance", "metric_name"]):
        v = g["value"].to_numpy()
        ids = g["point_id"].to_numpy()
        for i in range(len(v)):
            hist = v[max(0, i - 50) : i][::-1]
            if len(hist) < 20:
                continue
            w = alpha * (1 - alpha) ** np.arange(len(hist))
            m = (w * hist).sum() / w.sum()
            sd = np.sqrt((w * (hist - m) ** 2).sum() / w.sum())
            if sd > 0 and abs(v[i] - m) > k * sd:
                expected[int(ids[i])] = (m, sd)
    got = {r.point_id: (r.ewma, r.ew_std) for r in jobs.ewma_deviation(spark, small_lake).collect()}
    assert set(got) == set(expected)
    for pid, (m, sd) in expected.items():
        assert abs(got[pid][0] - m) <= 1e-9 * max(1.0, abs(m)) and abs(got[pid][1] - sd) <= 1e-9 * max(1.0, sd)


MORE = [
    (jobs.log_normalization, "CLEAN_LOGS_SQL", ["log_id"]),
    (jobs.threshold_breaches, "THRESHOLD_BREACHES_SQL", ["point_id"]),
    (jobs.rate_of_change_jumps, "RATE_OF_CHANGE_JUMPS_SQL", ["point_id"]),
    (jobs.iqr_outliers, "IQR_OUTLIERS_SQL", ["point_id"]),
    (jobs.retention_tiers, "RETENTION_TIERS_SQL", ["dt", "service"]),
    (jobs.recent_hot_view, "RECENT_HOT_VIEW_SQL", ["service", "instance", "metric_name", "recency"]),
]


@pytest.mark.parametrize("job,name,keys", MORE, ids=[m[1] for m in MORE])
def test_more_jobs_match_sql(spark, lake, job, name, keys):
    assert_matches_sql(job(spark, lake), getattr(detection_sql, name), lake, keys)


def test_rules_match_sql(spark, lake):
    from opsight.plans import rules as rule_jobs
    from opsight.plans import response as resp

    assert_matches_sql(rule_jobs.composite_cpu_latency(spark, lake), detection_sql.COMPOSITE_CPU_LATENCY_SQL, lake, ["service", "instance", "minute"])
    assert_matches_sql(rule_jobs.error_rate_windows(spark, lake), detection_sql.ERROR_RATE_WINDOWS_SQL, lake, ["service", "window_start"])
    assert_matches_sql(resp.metric_correlations(spark, lake), detection_sql.METRIC_CORRELATIONS_SQL, lake, ["service", "metric_a", "metric_b"])


def test_block_split_sessions_match_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    gaps = rng.choice([1, 5, 9, 10, 11, 30, 90, 200], size=300)
    t = np.cumsum(gaps) * 60.0
    t0 = dt.datetime(2026, 3, 1)
    rows = [(i + 1, t0 + dt.timedelta(seconds=float(x)), "a" if i % 3 else "b", "p", "cpu_usage", "low", 0.6) for i, x in enumerate(t)]
    df = spark.createDataFrame(
        rows, "point_id long, ts timestamp, service string, instance string, metric_name string, severity string, confidence double"
    )
    got = {r.point_id: r.incident_id for r in decision.incident_members(df, 10, block_minutes=45).collect()}
    expected = {}
    for svc in ("a", "b"):
        start = prev = None
        for ts, pid in sorted((r[1], r[0]) for r in rows if r[2] == svc):
            if prev is None or (ts - prev).total_seconds() > 600:
                start = ts
            prev = ts
            expected[pid] = f"{svc}@{int((start - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)}"
    assert got == expected


def test_rule_jobs_match_sql(spark, lake):
    from opsight.plans import rules as rule_jobs

    assert_matches_sql(rule_jobs.sustained_high_cpu(spark, lake), detection_sql.SUSTAINED_HIGH_CPU_SQL, lake, ["service", "instance", "run_start"])
    assert_matches_sql(rule_jobs.failed_login_bursts(spark, lake), detection_sql.FAILED_LOGIN_BURSTS_SQL, lake, ["user_id", "first_fired_at"])
