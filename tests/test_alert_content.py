"""What alerts and dashboards say: people, runbooks, digests, payloads, hourly and daily figures."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from opsight.operators import alerting, decision, topology

T0 = dt.datetime(2026, 3, 1)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_person_runbook_and_cause(spark):
    inc = spark.createDataFrame([("i", "api", at(60)), ("j", "api", at(61)), ("k", "web", at(60))], "incident_id string, service string, started_at timestamp")
    shifts = spark.createDataFrame(
        [(1, "api", "ann", "primary", at(0), at(120)), (2, "api", "bob", "override", at(30), at(61)), (3, "api", "cid", "primary", at(50), at(60)), (4, "web", "dee", "primary", at(61), at(99))],
        "shift_id long, service string, person string, role string, starts timestamp, ends timestamp",
    )
    books = spark.createDataFrame([("api", "old", at(0), 1), ("api", "other", at(5), 3), ("api", "new", at(5), 2)], "service string, url string, updated_at timestamp, page_id long")
    causes = spark.createDataFrame([("i", 1, "db"), ("i", 2, "api"), ("j", 1, "api")], "incident_id string, rank int, service string")
    got = {r.incident_id: (r.oncall, r.runbook_url, r.top_cause) for r in alerting.enrich_alerts(inc, shifts, books, causes).collect()}
    assert got == {"i": ("bob", "new", "db"), "j": ("ann", "new", "api"), "k": (None, None, None)}


def test_overflow_goes_to_a_digest(spark):
    alerts = [("a", "pager", "high", 0.2), ("b", "pager", "critical", 0.9), ("c", "pager", "high", 1.0), ("d", "log", "low", 0.0), ("e", "ticket", "high", 0.5), ("f", "pager", "low", 0.1)]
    routed = spark.createDataFrame([(i, c, s, at(t / 60)) for i, c, s, t in alerts], "incident_id string, channel string, severity string, started_at timestamp")
    got = sorted(((r.second - T0).seconds, r.channel, r.kind, r.incident_id or "", r.digest_count) for r in alerting.throttle(routed).collect())
    assert got == [(0, "pager", "alert", "b", None), (0, "pager", "digest", "", 2), (0, "ticket", "alert", "e", None), (1, "pager", "alert", "c", None)]


def test_title_and_body(spark):
    routed = spark.createDataFrame([("i", "api", "high", "chat:#alerts"), ("i", "api", "high", "pager")], "incident_id string, service string, severity string, channel string")
    inc = spark.createDataFrame([("i", T0, ["cpu_usage", "latency_p95"])], "incident_id string, started_at timestamp, metrics array<string>")
    enriched = spark.createDataFrame([("i", None, "http://kb/1", "db")], "incident_id string, oncall string, runbook_url string, top_cause string")
    rows = {r.channel: r for r in alerting.alert_payloads(routed, inc, enriched).collect()}
    assert {r.title for r in rows.values()} == {"[High] api cpu_usage, latency_p95 - likely db"}
    body = json.loads(rows["chat:#alerts"].body)
    assert body["format"] == "chat" and json.loads(rows["pager"].body)["format"] == "page"
    assert body["oncall"] is None and body["runbook_url"] == "http://kb/1" and body["metrics"] == ["cpu_usage", "latency_p95"]
    assert body["started_at"].startswith("2026-03-01T00:00:00")


def test_hourly_overview(spark):
    values = [("api", "latency_p95", 50.0, 0), ("api", "latency_p95", 150.0, 59), ("api", "cpu_usage", 10.0, 1), ("api", "cpu_usage", 30.0, 2), ("api", "latency_p95", 90.0, 1440), ("new", "latency_p95", 1.0, 0)]
    points = spark.createDataFrame([(s, m, v, at(t)) for s, m, v, t in values], "service string, metric_name string, value double, ts timestamp")
    confirmed = spark.createDataFrame([("api", at(59))], "service string, ts timestamp")
    catalog = spark.createDataFrame([("api", 100.0)], "service string, slo_latency_ms double")
    got = {(r.service, r.hour): tuple(r)[2:] for r in alerting.service_overview(points, confirmed, catalog).collect()}
    assert got["api", T0] == pytest.approx((20.0, 100.0, 145.0, 1, None, 0.5))
    assert got["api", at(1440)] == pytest.approx((None, 90.0, 90.0, 0, 100.0, 1.0))
    assert got["new", T0] == pytest.approx((None, 1.0, 1.0, 0, None, None))


def test_daily_ingest_health(spark):
    arrivals = [(1, 0, 0.5), (1, 0, 0.5), (2, 0, 11), (3, 1439, 1441)]
    raw = spark.createDataFrame([(i, at(t), at(r)) for i, t, r in arrivals], "point_id long, ts timestamp, received_at timestamp")
    confirmed = spark.createDataFrame([(at(1),), (at(2),)], "ts timestamp")
    sent = [(1, "alert_sent", 3), (1, "alert_sent", 3), (2, "resolved", 4), (3, "alert_sent", 2880)]
    actions = spark.createDataFrame([(i, a, at(t)) for i, a, t in sent], "action_id long, action string, ts timestamp")
    got = {str(r.day): tuple(r)[1:] for r in alerting.pipeline_health(raw, confirmed, actions).collect()}
    assert got == {"2026-03-01": (3, 1, 1, 30.0, 2, 1), "2026-03-02": (1, 0, 0, 120.0, 0, 0), "2026-03-03": (0, 0, 0, None, 0, 1)}


def test_incident_rank_breaks_ties(spark):
    rows = [("a", "x", "high", 5, 0), ("b", "y", "high", 5, 0), ("c", "y", "high", 9, 0), ("d", "x", "critical", 1, 0), ("e", "y", "high", 5, -1), ("f", "x", "low", 99, 0)]
    inc = spark.createDataFrame([(i, s, v, n, at(t)) for i, s, v, n, t in rows], "incident_id string, service string, severity string, anomalies long, started_at timestamp")
    rates = spark.createDataFrame([("x", 0.5)], "service string, fp_rate double")
    ranked = decision.rank_incidents(inc, rates, 5).orderBy("rank").collect()
    assert [r.incident_id for r in ranked] == ["d", "c", "e", "b", "a"] and ranked[1].fp_rate == 0.0


def test_calls_seen_in_traces(spark):
    spans = [
        ("t1", "1", None, "web", 90.0, 200), ("t1", "2", "1", "api", 50.0, 500), ("t1", "3", "1", "api", None, 200),
        ("t2", "2", "1", "api", 10.0, 200), ("t2", "9", None, "api", 5.0, 200), ("t2", "3", "9", "db", -1.0, None),
    ]
    logs = spark.createDataFrame([(*s, at(n)) for n, s in enumerate(spans)], "trace_id string, span_id string, parent_span_id string, service string, latency_ms double, status int, ts timestamp")
    catalog = spark.createDataFrame([("web", ["api"]), ("api", [])], "service string, depends_on array<string>")
    got = {(r.caller, r.callee): (r.calls, r.avg_latency_ms, r.error_calls, r.declared) for r in topology.service_map(logs, catalog).collect()}
    assert got == {("web", "api"): (2, 50.0, 1, True), ("api", "db"): (1, None, 0, False)}


def test_cascade_reaches_direct_callers_only(spark):
    starts = [("db", 0), ("api", 10), ("web", 5), ("api", 10.1), ("api", -1)]
    inc = spark.createDataFrame([(f"{s}{m}", s, at(m)) for s, m in starts], "incident_id string, service string, started_at timestamp")
    edges = spark.createDataFrame([("api", "db"), ("web", "api")], "caller string, callee string")
    got = {(r.cause_incident_id, r.effect_incident_id, r.lag_seconds) for r in topology.cascades(inc, edges).collect()}
    assert got == {("db0", "api10", 600.0), ("api-1", "web5", 360.0)}
