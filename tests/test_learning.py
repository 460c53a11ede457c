"""Training rows, splits, response times, tuned limits and weights, and model comparison."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest

from opsight.operators import curation, feedback

T0 = dt.datetime(2026, 3, 2)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_features_of_the_half_hour_before(spark):
    past = spark.createDataFrame([("i", "api", at(60)), ("quiet", "web", at(60)), ("unreviewed", "api", at(60))], "incident_id string, service string, opened_at timestamp")
    reviews = spark.createDataFrame([("i", True), ("quiet", None)], "incident_id string, is_false_positive boolean")
    values = [("api", "cpu_usage", 50.0, 30), ("api", "cpu_usage", 70.0, 60), ("api", "cpu_usage", 99.0, 29.9), ("api", "cpu_usage", 99.0, 60.1), ("api", "error_count", 2.0, 40), ("api", "error_count", 3.0, 41), ("db", "cpu_usage", 99.0, 50)]
    points = spark.createDataFrame([(s, m, v, at(t)) for s, m, v, t in values], "service string, metric_name string, value double, ts timestamp")
    got = {r.incident_id: (r.is_false_positive, r.avg_cpu, r.max_cpu, r.avg_latency, r.sum_errors) for r in feedback.training_set(past, reviews, points).collect()}
    assert got == {"i": (True, 60.0, 70.0, None, 5.0), "quiet": (None, None, None, None, None)}


def test_split_stays_when_data_grow(spark):
    split = lambda n: {r.incident_id: r.split for r in feedback.split_dataset(spark.createDataFrame([(f"i{k}",) for k in range(n)], "incident_id string")).collect()}
    few, many = split(500), split(4000)
    assert few.items() <= many.items()
    for name, share in (("train", 0.7), ("validation", 0.15), ("test", 0.15)):
        assert list(many.values()).count(name) / 4000 == pytest.approx(share, abs=0.03)


def test_weekly_response_times(spark):
    past = spark.createDataFrame([("a", at(0), at(4)), ("b", None, at(10)), ("c", at(0), at(7 * 1440))], "incident_id string, started_at timestamp, opened_at timestamp")
    states = spark.createDataFrame([("a", at(6), at(64)), ("b", None, at(30))], "incident_id string, acknowledged_at timestamp, resolved_at timestamp")
    got = {str(r.week)[:10]: tuple(r)[1:] for r in feedback.response_times(past, states).collect()}
    assert got == {"2026-03-02": (2, 4.0, 2.0, 40.0), "2026-03-09": (1, 7.0 * 1440, None, None)}


def test_lowest_limit_with_few_false_alarms(spark):
    schema = "is_false_positive boolean, max_cpu double"
    rows = spark.createDataFrame([(True, 72.0), (False, 78.0), (False, 95.0), (False, None), (True, 70.0)], schema)
    got = {r.cpu_limit: (r.flagged, r.false_pos, r.chosen) for r in feedback.tune_thresholds(rows, spark).collect()}
    assert got == {70.0: (3, 1, False), 75.0: (2, 0, True), 80.0: (1, 0, False), 85.0: (1, 0, False), 90.0: (1, 0, False), 95.0: (0, 0, False)}
    bad = feedback.tune_thresholds(spark.createDataFrame([(True, 99.0)], schema), spark)
    assert [r.cpu_limit for r in bad.filter("chosen").collect()] == [95.0]


def _f1(tp, fp, fn):
    return 2 * tp / (2 * tp + fp + fn) if tp else None


def test_vote_weights_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(*(rng.random() < p for p in (0.5, 0.3, 0.2)), rng.random() < 0.4) for _ in range(300)]
    expected = {}
    for a in range(1, 19):
        for b in range(1, 20 - a):
            w = (a, b, 20 - a - b)
            sure = [sum(r[:3]) >= 2 or sum(x for x, f in zip(w, r) if f) > 14 for r in rows]
            hits = [sum(s == want and r[3] == label for s, r in zip(sure, rows)) for want, label in ((True, True), (True, False), (False, True))]
            expected[tuple(round(x / 20, 2) for x in w)] = _f1(*hits)
    got = feedback.tune_weights(spark.createDataFrame(rows, "ml boolean, stat boolean, rule boolean, label boolean"), spark).collect()
    assert {(r.w_ml, r.w_stat, r.w_rule): r.f1 for r in got} == pytest.approx(expected)
    away = lambda w: round(sum((x - d) ** 2 for x, d in zip(w, (0.4, 0.35, 0.25))), 6)
    best = min(expected, key=lambda w: (-round(expected[w], 12), away(w), -w[0], -w[1]))
    assert [(r.w_ml, r.w_stat, r.w_rule) for r in got if r.chosen] == [best]


def test_models_compared_on_a_stable_sample(spark):
    rng = random.Random(5)
    rows = [(i, rng.random() < 0.5, rng.random() < 0.5, rng.random() < 0.3) for i in range(3000)]
    sample = [r for r in rows if int(hashlib.md5(str(r[0]).encode()).hexdigest()[:8], 16) / 2**32 < 0.1]
    flags = spark.createDataFrame(rows, "point_id long, old boolean, new boolean, label boolean")
    got = {r.version: r for r in feedback.compare_models(flags, "old", "new").collect()}
    f1 = {n: _f1(*[sum(r[c] == a and r[3] == b for r in sample) for a, b in ((True, True), (True, False), (False, True))]) for n, c in (("current", 1), ("candidate", 2))}
    assert {n: r.f1 for n, r in got.items()} == pytest.approx(f1)
    assert got["current"].sample_points == len(sample)
    assert {r.recommendation for r in got.values()} == {"promote" if f1["candidate"] >= f1["current"] else "rollback"}


def test_one_table_of_agent_and_request_points(spark):
    agent = spark.createDataFrame([(1, T0, "api", "pod", "cpu_usage", 5.0, "percent")], "point_id long, ts timestamp, service string, instance string, metric_name string, value double, unit string")
    logs = spark.createDataFrame([(1, T0, "api", 7.5), (2, T0, "api", -1.0), (3, T0, "api", None)], "log_id long, ts timestamp, service string, latency_ms double")
    got = {(r.source, r.point_id, r.metric_name, r.value, r.instance) for r in curation.to_points(agent, logs).collect()}
    assert got == {("agent", 1, "cpu_usage", 5.0, "pod"), ("log", 1, "request_latency", 7.5, None)}


def test_grid_fills_gaps_with_the_last_mean(spark):
    values = [(1, 10.0), (4, 20.0), (16, 40.0)]
    points = spark.createDataFrame([("api", "cpu_usage", at(m), v) for m, v in values], "service string, metric_name string, ts timestamp, value double")
    got = [(r.bucket_start, r.value, r.points, r.filled) for r in curation.resample(points).orderBy("bucket_start").collect()]
    assert got == [(at(0), 15.0, 2, False), (at(5), 15.0, 0, True), (at(10), 15.0, 0, True), (at(15), 40.0, 1, False)]
