"""Cause accuracy, remedy rates, the scorecard, and routing by policy, on small inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from opsight.operators import alerting, rules, targets, traces

# A Monday, 07:00 at UTC+07:00.
T0 = dt.datetime(2026, 3, 2)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_cause_accuracy(spark):
    reviews = [
        (1, 1, "web", "api", None, at(0), at(90)),
        (1, 2, "web", "store", 7, at(0), at(90)),
        (1, 2, "web", "store", 7, at(0), at(90)),
        (2, 1, "api", "api", None, at(0), at(10)),
        (3, 1, "web", "web", 8, at(500), at(510)),
        (4, 1, "web", "web", None, at(0), at(90)),
        (4, 2, "web", None, None, at(0), at(90)),
    ]
    reviews = spark.createDataFrame(
        reviews, "review_id long, revision long, service string, cause_service string, change_id long, impact_start timestamp, impact_end timestamp"
    )
    incidents = [("w1", "web", at(-70), at(0)), ("w2", "web", at(30), at(200)), ("s1", "store", at(-75), at(-70)), ("a1", "api", at(10.5), at(11))]
    incidents = spark.createDataFrame(incidents, "incident_id string, service string, started_at timestamp, ended_at timestamp")
    causes = [("w1", 1, "store", "s1", 0.9), ("w1", 2, "web", "w1", 0.5), ("w2", 1, "web", "w2", 0.5)]
    causes = spark.createDataFrame(causes, "incident_id string, rank int, service string, cause_incident_id string, score double")
    changes = spark.createDataFrame([("s1", 7), ("w1", None)], "incident_id string, change_id long")
    got = {r.review_id: tuple(r)[3:] for r in targets.cause_accuracy(reviews, incidents, causes, changes).collect()}
    assert got == {1: ("w1", "store", 0.9, 1, True, True), 2: (None,) * 6, 3: (None,) * 6}


def test_remedy_rates(spark):
    rows = [
        (1, "i1", "restart", 0, 4, "recovered"),
        (1, "i1", "restart", 0, 4, "recovered"),
        (2, "i1", "restart", 0, 8, "recovered"),
        (3, "i2", "restart", 0, None, "improved"),
        (4, None, "rollback", 0, None, "recovered"),
        (5, "i2", "rollback", 0, 3, None),
        (6, "gone", "rollback", 0, 9, "worse"),
    ]
    rows = [(i, inc, a, at(s), None if e is None else at(e), o) for i, inc, a, s, e, o in rows]
    outcomes = spark.createDataFrame(rows, "outcome_id long, incident_id string, action string, applied_at timestamp, settled_at timestamp, outcome string")
    past = spark.createDataFrame([("i1", ["cpu", None, "cpu"]), ("i2", ["cpu", "log"])], "incident_id string, symptoms array<string>")
    got = {(r.symptom, r.action): tuple(r)[2:] for r in targets.remedy_rates(outcomes, past).collect()}
    assert got == {
        ("any", "restart"): (3, 2, pytest.approx(2 / 3), 6.0, 1),
        ("any", "rollback"): (2, 1, 0.5, None, 2),
        ("cpu", "restart"): (3, 2, pytest.approx(2 / 3), 6.0, 1),
        ("log", "restart"): (1, 0, 0.0, None, 1),
    }


def test_scorecard(spark):
    figures = spark.createDataFrame([(0.95, 0.01, None, 0.7)], "detection_rate double, false_positive_rate double, useful_remedies double, alert_reduction double")
    got = {r.target: r.met for r in targets.scorecard([figures]).collect()}
    assert got == {"detection_rate": False, "false_positive_rate": True, "useful_remedies": None, "alert_reduction": True}


def test_routing_by_policy(spark):
    actions = [
        (1, "acknowledged", "p1", 0), (2, "resolved", "p1", 60), (3, "acknowledged", "p1", 70), (4, "reopened", "p1", 80), (5, "acknowledged", "p1", 100),
    ]
    actions = spark.createDataFrame([(i, a, inc, at(m)) for i, a, inc, m in actions], "action_id long, action string, incident_id string, ts timestamp")
    past = spark.createDataFrame([("p1", "api")], "incident_id string, service string")
    spans = alerting.acknowledged_spans(past, actions)
    rows = [(m, "api", "high", ["cpu_usage"]) for m in (-1, 0, 59, 60, 75, 80, 100, 340, 341)]
    rows += [(0, "web", s, ["latency_p95", "error_count"]) for s in ("critical", "high", "medium", "low")]
    rows += [(60, "web", s, ["latency_p95"]) for s in ("high", "medium")]
    inc = [(f"{svc}{m}{sev}", svc, sev, at(m), metrics) for m, svc, sev, metrics in rows]
    inc = spark.createDataFrame(inc, "incident_id string, service string, severity string, started_at timestamp, metrics array<string>")
    routed = alerting.route_by_policy(inc, spark.createDataFrame([("web", "shop")], "service string, team string"), spans).collect()
    assert {r.incident_id for r in routed if r.silenced} == {f"api{m}high" for m in (0, 59, 100, 340)}
    assert all(r.channel == "log" for r in routed if r.silenced)
    channels = lambda name: {r.channel for r in routed if r.incident_id == name}
    assert channels("api75high") == {"chat:unowned", "ticket:load"}
    assert channels("web0critical") == {"pager", "chat:shop"} and channels("web0low") == {"log"}
    assert channels("web0high") == {"pager", "chat:shop", "ticket:failure"} and channels("web0medium") == {"ticket:failure"}
    assert channels("web60high") == {"chat:shop", "ticket:latency"} and channels("web60medium") == {"chat:shop"}


def test_largest_calendar_event_scales_the_limit(spark):
    breaches = spark.createDataFrame([(1, "api", at(5), 150.0, 100.0), (2, "web", at(5), 150.0, 100.0), (3, "api", at(10), 150.0, 100.0)],
                                     "point_id long, service string, ts timestamp, value double, limit_value double")
    events = [(1, "sale", at(0), at(10), None, 1.2), (2, "launch", at(-3000), at(10), ["api"], 2.0), (3, "party", at(-3000), at(10), ["api"], 2.0)]
    events = spark.createDataFrame(events, "event_id long, name string, starts timestamp, ends timestamp, services array<string>, limit_factor double")
    got = {r.point_id: (r.event_name, r.scaled_limit, r.still_breach) for r in rules.apply_calendar(breaches, events).collect()}
    assert got == {1: ("launch", 200.0, False), 2: ("sale", 120.0, True), 3: (None, 100.0, True)}


def test_generated_spans_draw_by_level(spark):
    requests = spark.range(1, 3001).withColumnRenamed("id", "request_id")
    paths = traces.endpoints(spark.createDataFrame([("web", "/b"), ("web", "/a"), ("web", "/a")], "service string, path string"))
    spans = traces.expand_traces(requests, [(1, None, "web", 0), (2, 1, "api", 1)], paths).toPandas()
    for level, share in traces.LEVEL_WEIGHTS:
        part = spans[spans.level == level]
        assert set(part.status) == set(traces.STATUSES[level]) and set(part.message) == set(traces.MESSAGES[level])
        assert len(part) / len(spans) == pytest.approx(share, abs=0.03)
    assert set(spans.path[spans.service == "web"]) == {"/a", "/b"} and spans.path[spans.service == "api"].isna().all()
    assert (spans.throughput.min(), spans.throughput.max()) == (50, 200)
    assert spans.groupby("request_id").is_anomaly.nunique().eq(1).all() and spans.is_anomaly.mean() == pytest.approx(0.07, abs=0.02)
