"""Topology, blast radius, routing, suppression, lifecycle and delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opsight.operators import alerting, topology

T0 = dt.datetime(2026, 3, 1)

# Two entry points share one service, which has a store; one service stands alone.
CATALOG_ROWS = [("web", ["api"]), ("batch", ["api"]), ("api", ["store"]), ("store", []), ("lone", [])]


def _catalog(spark):
    return spark.createDataFrame(CATALOG_ROWS, "service string, depends_on array<string>")


def test_nodes_keep_leaves_and_isolated(spark):
    nodes = {r.service: r for r in topology.topology_nodes(_catalog(spark)).collect()}
    assert nodes["api"].callers == ["batch", "web"] and not nodes["api"].is_leaf
    assert nodes["store"].is_leaf and nodes["lone"].is_isolated


def test_blast_radius_two_hops(spark):
    reach = topology.reachability(topology.topology_edges(_catalog(spark)), 2)
    inc = spark.createDataFrame([("i1", "api")], "incident_id string, service string")
    got = sorted((r.direction, r.service, r.distance) for r in topology.blast_radius(inc, reach).collect())
    assert got == [("downstream", "store", 1), ("upstream", "batch", 1), ("upstream", "web", 1)]


def test_health_states(spark):
    reach = topology.reachability(topology.topology_edges(_catalog(spark)), 2)
    inc = spark.createDataFrame([("i1", "api", T0, T0)], "incident_id string, service string, started_at timestamp, ended_at timestamp")
    st = {r.service: r.state for r in topology.service_health(inc, reach, _catalog(spark)).collect()}
    assert st == {"api": "critical", "web": "warning", "batch": "warning", "store": "degraded", "lone": "healthy"}


def test_routing_row_counts(spark):
    inc = spark.createDataFrame(
        [(f"i{s}", "svc", s) for s in ("critical", "high", "medium", "low")], "incident_id string, service string, severity string"
    )
    r = alerting.route_alerts(inc, alerting.routes_table(spark)).groupBy("severity").agg(F.count("*").alias("n"), F.bool_and("log_only").alias("lo"))
    got = {x.severity: (x.n, x.lo) for x in r.collect()}
    assert got == {"critical": (2, False), "high": (2, False), "medium": (1, False), "low": (1, True)}


def test_suppression_sessions_and_escalation(spark):
    m = dt.timedelta(minutes=1)
    rows = [
        ("a1", "a", T0, T0 + 5 * m, "medium"),
        ("a2", "a", T0 + 20 * m, T0 + 25 * m, "medium"),
        ("a3", "a", T0 + 40 * m, T0 + 41 * m, "critical"),
        ("a4", "a", T0 + 120 * m, T0 + 121 * m, "low"),
    ]
    inc = spark.createDataFrame(rows, "incident_id string, service string, started_at timestamp, ended_at timestamp, severity string")
    got = {r.incident_id: (r.kept, r.reason) for r in alerting.suppress_alerts(inc, 30).collect()}
    assert got == {"a1": (True, "first"), "a2": (False, "repeat"), "a3": (True, "escalation"), "a4": (True, "first")}


def _actions(spark, rows):
    return spark.createDataFrame(
        [(i + 1, a, inc, T0 + dt.timedelta(minutes=t), ch) for i, (a, inc, t, ch) in enumerate(rows)],
        "action_id long, action string, incident_id string, ts timestamp, channel string",
    )


def test_lifecycle_state_machine(spark):
    acts = _actions(
        spark,
        [
            ("alert_sent", "x", 0, "pager"), ("acknowledged", "x", 1, None), ("resolved", "x", 2, None),
            ("reopened", "x", 3, None), ("acknowledged", "x", 4, None),
            ("alert_sent", "y", 0, "pager"), ("resolved", "y", 1, None), ("acknowledged", "y", 2, None),
        ],
    )
    past = spark.createDataFrame([("x",), ("y",), ("z",)], "incident_id string")
    st = {r.incident_id: (r.state, r.reopens, r.resolved_at) for r in alerting.alert_state(past, acts).collect()}
    assert st["x"] == ("acknowledged", 1, None)
    assert st["y"] == ("resolved", 0, T0 + dt.timedelta(minutes=1))
    assert st["z"] == ("open", 0, None)


def test_delivery_backoff_and_dead_letter(spark):
    rows = [("alert_sent", "a", 0, "chat")] + [("delivery_failed", "a", i + 1, "chat") for i in range(3)]
    rows += [("alert_sent", "b", 0, "pager")] + [("delivery_failed", "b", i + 1, "pager") for i in range(5)]
    rows += [("alert_sent", "c", 0, "ticket"), ("delivered", "c", 1, "ticket")]
    got = {r.incident_id: r for r in alerting.delivery_status(_actions(spark, rows)).collect()}
    assert got["a"].status == "retry" and got["a"].email_fallback
    assert got["a"].next_attempt_at == T0 + dt.timedelta(minutes=3, seconds=240)
    assert got["b"].status == "dead_letter" and got["b"].next_attempt_at is None
    assert got["c"].status == "delivered" and not got["c"].email_fallback
