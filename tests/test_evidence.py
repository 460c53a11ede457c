"""Evidence around incidents: log lines, changes, causes, signatures, similar incidents,
timelines, impact and metrics that lead others."""

from __future__ import annotations

import datetime as dt
import math
import random

from opsight.operators import rca, topology
from opsight.plans import response

T0 = dt.datetime(2026, 3, 1)
INCIDENT = "incident_id string, service string, started_at timestamp, ended_at timestamp"


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_log_snippets_errors_first(spark):
    inc = spark.createDataFrame([("i", "api", at(60), at(70))], INCIDENT)
    lines = [
        (1, "api", 54.9, "ERROR"), (2, "api", 55, "WARN"), (3, "api", 75, "ERROR"), (4, "api", 65, "ERROR"),
        (5, "api", 65, "INFO"), (6, "web", 65, "ERROR"), (7, "api", 75.1, "ERROR"), (8, "api", 65, None),
    ]
    logs = spark.createDataFrame([(i, s, at(m), level, "text") for i, s, m, level in lines], "log_id long, service string, ts timestamp, level string, message string")
    for n, expected in ((10, [4, 3, 2]), (2, [4, 3])):
        assert [r.log_id for r in rca.log_snippets(inc, logs, n=n).orderBy("rank").collect()] == expected


def test_latest_change_in_the_hour_before(spark):
    inc = spark.createDataFrame([("a", "api", at(60), at(70)), ("w", "web", at(60), at(61)), ("s", "store", at(60), at(61))], INCIDENT)
    changes = [("c0", 0, "api"), ("c1", 30, "api"), ("c2", 30, "api"), ("c2", 30, "api"), ("c3", 60.1, "api"), ("c4", 0, "web"), ("c5", -0.1, "store")]
    ch = spark.createDataFrame([(i, at(m), s, "Deploy", "v1") for i, m, s in changes], "change_id string, ts timestamp, service string, kind string, version string")
    got = {r.incident_id: (r.change_id, r.kind, r.minutes_before) for r in rca.recent_changes(inc, ch).collect()}
    assert got == {"a": ("c2", "deploy", 30.0), "w": ("c4", "deploy", 60.0), "s": (None, None, None)}


def test_causes_by_onset_depth_and_change(spark):
    inc = spark.createDataFrame(
        [("web1", "web", at(60), at(80)), ("api1", "api", at(50), at(90)), ("db1", "db", at(55), at(70)), ("db0", "db", at(29), at(30))], INCIDENT
    )
    edges = spark.createDataFrame([("web", "api"), ("api", "db")], "caller string, callee string")
    changed = spark.createDataFrame([("db1", "c1"), ("web1", None)], "incident_id string, change_id string")
    rows = rca.rank_causes(inc, topology.reachability(edges, 2), changed).filter("incident_id = 'web1'").orderBy("rank").collect()
    # api starts first, one call away; db is two away and was changed; web only has its own incident.
    assert [(r.service, r.cause_incident_id, round(r.score, 9), r.has_change) for r in rows] == [
        ("api", "api1", 0.65, False), ("db", "db1", 0.5, True), ("web", "web1", 0.0, False)
    ]


def test_signatures_in_any_case(spark):
    texts = ["java.lang.OutOfMemoryError", "Timeout: connection REFUSED", "all well", None]
    logs = spark.createDataFrame([(i, "api", T0, t) for i, t in enumerate(texts)], "log_id long, service string, ts timestamp, message string")
    got = sorted((r.log_id, r.signature) for r in rca.match_signatures(logs).collect())
    assert got == [(0, "out_of_memory"), (1, "dependency_down"), (1, "slow_dependency")]


def test_similar_incidents_match_brute_force(spark):
    rng = random.Random(4)
    names, services = ["cpu", "memory", "latency", "errors"], ["api", "web", "db"]
    draw = lambda: rng.sample(names, rng.randint(0, 3))
    # Few instants, so many are equal; one set of symptoms is far more frequent than others.
    past = [(f"p{i:03}", rng.choice(services), at(60 * rng.randint(0, 90)), ["cpu"] if i % 2 else draw(), f"cause {i}") for i in range(150)]
    now = [(f"i{i:02}", rng.choice(services), at(60 * rng.randint(-1, 95)), draw()) for i in range(40)]
    old = spark.createDataFrame(
        [(i, s, t, [f"{m}: high" for m in ms] + ["log: error"], c, None) for i, s, t, ms, c in past],
        "incident_id string, service string, opened_at timestamp, symptoms array<string>, root_cause string, resolution string",
    )
    inc = spark.createDataFrame(now, "incident_id string, service string, started_at timestamp, metrics array<string>")
    expected = set()
    for i, service, start, metrics in now:
        found = []
        for p, other, opened, symptoms, _ in past:
            shared = len(set(metrics) & set(symptoms))
            if shared and opened < start:
                found.append((-shared / len(set(metrics) | set(symptoms)), other != service, -(opened - T0).total_seconds(), p))
        expected |= {(i, n, f[3], round(-f[0], 9)) for n, f in enumerate(sorted(found)[:3], 1)}
    got = rca.similar_incidents(inc, old).collect()
    assert {(r.incident_id, r["rank"], r.past_incident_id, round(r.similarity, 9)) for r in got} == expected
    assert len(got) == len(expected) > 60 and all(r.root_cause == f"cause {int(r.past_incident_id[1:])}" for r in got)


def test_timeline_order_at_equal_times(spark):
    change = spark.createDataFrame([("i", "7", at(1), "v2"), ("j", None, None, None)], "incident_id string, change_id string, change_ts timestamp, version string")
    members = spark.createDataFrame([("i", at(1), "8", "cpu"), ("i", at(0), "9", "cpu")], "incident_id string, ts timestamp, point_id string, metric_name string")
    lines = spark.createDataFrame([("i", at(1), "1", "ERROR")], "incident_id string, ts timestamp, log_id string, level string")
    got = [(r.seq, r.kind, r.ref_id) for r in rca.timeline(change, members, lines).orderBy("seq").collect()]
    assert got == [(1, "anomaly", "9"), (2, "change", "7"), (3, "anomaly", "8"), (4, "log", "1")]


def test_impact_counts_callers_too(spark):
    inc = spark.createDataFrame([("i", "db", at(0), at(10)), ("quiet", "web", at(50), at(51))], INCIDENT)
    edges = spark.createDataFrame([("web", "db")], "caller string, callee string")
    catalog = spark.createDataFrame([("db", 100.0), ("web", 200.0)], "service string, slo_latency_ms double")
    requests = [
        ("db", 0, 200, 50.0, 1), ("db", 10, 500, 50.0, 2), ("web", 5, 200, 250.0, 2), ("web", 5, 503, None, 3),
        ("web", 5, None, 150.0, 4), ("web", 11, 500, 10.0, 5), ("other", 5, 500, 10.0, 6), ("db", 5, 500, 1.0, None),
    ]
    logs = spark.createDataFrame(
        [(n, at(m), s, c, ms, u) for n, (s, m, c, ms, u) in enumerate(requests)], "log_id long, ts timestamp, service string, status int, latency_ms double, user_id long"
    )
    for approx, users in ((False, "users"), (True, "users_approx")):
        got = {r.incident_id: (r.services, r.requests, r.failed, r[users]) for r in rca.impact(inc, topology.reachability(edges, 2), logs, catalog, approx).collect()}
        assert got == {"i": (["db", "web"], 6, 4, 2), "quiet": (["web"], 0, 0, 0)}


def test_leader_found_at_its_lag(spark):
    rng = random.Random(1)
    lead = [rng.random() for _ in range(60)]
    rows = [("api", "queue", at(m), lead[m]) for m in range(60)] + [("api", "latency", at(m), 5 * lead[m - 4] + 1) for m in range(4, 60)]
    means = spark.createDataFrame(rows, "service string, metric_name string, minute timestamp, value double")
    got = {(r.leader, r.follower): r for r in rca.leading_indicators(means).collect()}
    assert got["queue", "latency"].best_lag_minutes == 4 and math.isclose(got["queue", "latency"].best_r, 1.0)
    assert got["latency", "queue"].best_r < 0.9


def test_context_reads_the_logs_once(spark, small_lake):
    """The parts of an incident's context share its log lines; none goes through all logs again."""
    files = response.rca_context_payload(spark, small_lake).inputFiles()
    assert any("/snippets-" in f for f in files) and not any("app_logs" in f for f in files)
