"""Incident response jobs: topology, blast radius, root-cause evidence and
ranking, alert routing, suppression, payloads and delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import alerting, decision, knowledge, rca, topology
from opsight.plans import base
from opsight.session import stored
from opsight.sources.tables import read


def _catalog(spark, root):
    return read(spark, root, "service_catalog")


def _edges(spark, root):
    return topology.topology_edges(_catalog(spark, root))


def _reach(spark, root):
    return topology.reachability(_edges(spark, root), 2)


def topology_tables(spark: SparkSession, root: str) -> DataFrame:
    """Nodes of the declared service graph with callers, callees and flags."""
    return topology.topology_nodes(_catalog(spark, root))


def service_map_from_traces(spark: SparkSession, root: str) -> DataFrame:
    """Call edges inferred from traces, compared with the declared graph."""
    return topology.service_map(base.logs(spark, root), _catalog(spark, root))


def blast_radius(spark: SparkSession, root: str) -> DataFrame:
    """Services within two hops up- and downstream of each incident."""
    return topology.blast_radius(base.incidents(spark, root), _reach(spark, root))


def service_health_map(spark: SparkSession, root: str) -> DataFrame:
    """Hourly health state of every catalog service while incidents are active."""
    return topology.service_health(base.incidents(spark, root), _reach(spark, root), _catalog(spark, root))


def failure_cascades(spark: SparkSession, root: str) -> DataFrame:
    """Incidents spreading to direct callers within ten minutes."""
    return topology.cascades(base.incidents(spark, root), _edges(spark, root), 10.0)


def log_snippets(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten error and warning lines around each incident."""
    return rca.log_snippets(base.incidents(spark, root), base.logs(spark, root))


def _changes(spark, root, inc=None):
    inc = base.incidents(spark, root) if inc is None else inc
    return rca.recent_changes(inc, read(spark, root, "change_events"), 60.0)


def recent_change_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Latest change of the incident's service in the hour before it started."""
    return _changes(spark, root)


def _causes(spark, root, inc=None):
    inc = base.incidents(spark, root) if inc is None else inc
    return rca.rank_causes(inc, _reach(spark, root), _changes(spark, root, inc))


def cause_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Candidate root-cause services per incident, scored and ranked."""
    return _causes(spark, root)


def error_signature_matches(spark: SparkSession, root: str) -> DataFrame:
    """Known error texts in logs mapped to a likely cause and action."""
    return rca.match_signatures(base.logs(spark, root))


def similar_past_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Three most similar earlier past incidents per incident."""
    return rca.similar_incidents(base.incidents(spark, root), read(spark, root, "past_incidents"))


def incident_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Ordered changes, anomalies and log lines per incident."""
    conf = base.anomalies(spark, root)
    members = decision.incident_members(conf, base.INCIDENT_GAP_MINUTES)
    inc = stored(decision.group_incidents(conf, base.INCIDENT_GAP_MINUTES), "incidents")
    snippets = rca.log_snippets(inc, base.logs(spark, root))
    return rca.timeline(_changes(spark, root, inc), members, snippets)


def incident_impact(spark: SparkSession, root: str) -> DataFrame:
    """Requests, failures and distinct failing users across affected services."""
    return rca.impact(base.incidents(spark, root), _reach(spark, root), base.logs(spark, root), _catalog(spark, root))


def incident_impact_approx(spark: SparkSession, root: str) -> DataFrame:
    """As incident_impact with sketched distinct users."""
    return rca.impact(base.incidents(spark, root), _reach(spark, root), base.logs(spark, root), _catalog(spark, root), approx=True)


def metric_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each pair of a service's metrics on minute means."""
    return rca.correlate(rca.minute_means(base.points(spark, root)))


def leading_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Best lag (0-10 minutes) at which one metric predicts another."""
    return rca.leading_indicators(rca.minute_means(base.points(spark, root)))


def alert_routing(spark: SparkSession, root: str) -> DataFrame:
    """Channels of each incident by severity."""
    return alerting.route_alerts(base.incidents(spark, root), alerting.routes_table(spark))


def alert_suppression(spark: SparkSession, root: str) -> DataFrame:
    """First-of-session and escalation alerts kept; repeats suppressed."""
    return alerting.suppress_alerts(base.incidents(spark, root), 30.0)


def alert_policy_routing(spark: SparkSession, root: str) -> DataFrame:
    """Channels of each kept alert by severity, kind, team and office hours; silent
    where someone already looks after the service."""
    inc = base.incidents(spark, root)
    kept = alerting.suppress_alerts(inc, 30.0).filter("kept").select("incident_id")
    looked_after = alerting.acknowledged_spans(read(spark, root, "past_incidents"), read(spark, root, "incident_actions"))
    return alerting.route_by_policy(inc.join(kept, "incident_id"), _catalog(spark, root), looked_after)


def alert_throttle_digest(spark: SparkSession, root: str) -> DataFrame:
    """One alert per channel and second; the overflow folded into digests."""
    inc = base.incidents(spark, root)
    kept = alerting.suppress_alerts(inc, 30.0).filter("kept").select("incident_id")
    routed = alerting.route_alerts(inc, alerting.routes_table(spark)).join(kept, "incident_id")
    routed = routed.join(inc.select("incident_id", "started_at"), "incident_id")
    return alerting.throttle(routed, 1)


def _runbooks(spark, root):
    latest = knowledge.latest_versions(read(spark, root, "kb_pages"))
    meta = knowledge.doc_metadata(latest, _catalog(spark, root))
    graph = knowledge.knowledge_graph(meta, _catalog(spark, root), _edges(spark, root), read(spark, root, "past_incidents"))
    rb = graph.filter(F.col("rel") == "has_runbook").select(F.col("src").alias("service"), F.col("dst").cast("bigint").alias("page_id"))
    return rb.join(meta.select("page_id", "url", "updated_at"), "page_id")


def _enriched(spark, root, inc=None):
    inc = base.incidents(spark, root) if inc is None else inc
    return alerting.enrich_alerts(inc, read(spark, root, "oncall_shifts"), _runbooks(spark, root), _causes(spark, root, inc))


LIVE_CONTEXT = (
    "incident_id string, oncall string, runbook_url string, top_cause string, change_id bigint, change_kind string, "
    "minutes_since_change double, log_lines array<string>"
)


def live_context(spark: SparkSession, root: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """What explains incidents as they close: a function of them and of all incidents
    around, that returns ``LIVE_CONTEXT`` rows with the person on call, runbook, likely
    cause, latest change and first error lines. Each call reads the logs, changes and
    shifts known by then; runbooks are looked up once."""
    runbooks = stored(_runbooks(spark, root), "runbooks")

    def explain(closed: DataFrame, around: DataFrame) -> DataFrame:
        changes = rca.recent_changes(around, read(spark, root, "change_events"))
        causes = rca.rank_causes(around, _reach(spark, root), changes)
        lines = rca.log_snippets(closed, base.logs(spark, root), n=3).groupBy("incident_id").agg(
            F.array_sort(F.collect_list(F.struct("rank", "message"))).getField("message").alias("log_lines")
        )
        change = changes.select("incident_id", "change_id", F.col("kind").alias("change_kind"), F.col("minutes_before").alias("minutes_since_change"))
        known = alerting.enrich_alerts(closed, read(spark, root, "oncall_shifts"), runbooks, causes)
        return known.join(change, "incident_id", "left").join(lines, "incident_id", "left").withColumn("log_lines", F.coalesce("log_lines", F.array().cast("array<string>")))

    return explain


def oncall_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """On-call person, newest runbook link and top cause per incident."""
    return _enriched(spark, root)


def alert_payload_render(spark: SparkSession, root: str) -> DataFrame:
    """Title and channel body of each routed alert."""
    inc = base.incidents(spark, root)
    routed = alerting.route_alerts(inc, alerting.routes_table(spark))
    return alerting.alert_payloads(routed, inc, _enriched(spark, root, inc))


def alert_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Outbox rows of kept incidents per channel, with on-call person, runbook and title."""
    inc = base.incidents(spark, root)
    kept = alerting.suppress_alerts(inc, 30.0).filter("kept").select("incident_id")
    routed = alerting.route_alerts(inc, alerting.routes_table(spark)).join(kept, "incident_id")
    enriched = _enriched(spark, root, inc)
    payload = alerting.alert_payloads(routed, inc, enriched)
    out = routed.join(enriched.select("incident_id", "oncall", "runbook_url"), "incident_id", "left").join(
        payload.select("incident_id", "channel", "title"), ["incident_id", "channel"], "left"
    )
    return out.select("incident_id", "service", "severity", "channel", "oncall", "runbook_url", "title")


def delivery_retry_status(spark: SparkSession, root: str) -> DataFrame:
    """Delivered, retry with backoff, email fallback or dead letter per delivery."""
    return alerting.delivery_status(read(spark, root, "incident_actions"))


def alert_lifecycle_state(spark: SparkSession, root: str) -> DataFrame:
    """Final alert state, transition times and reopen count per past incident."""
    return alerting.alert_state(read(spark, root, "past_incidents"), read(spark, root, "incident_actions"))


def service_overview_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Hourly dashboard rows per service."""
    pts = base.points(spark, root)
    conf = base.votes(spark, root, fr=base.frame(spark, root, pts)).filter("confirmed")
    return alerting.service_overview(pts, conf, _catalog(spark, root))


def ingest_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily ingest volume, repeats, lateness, delay, anomalies and alerts."""
    conf = base.votes(spark, root).filter("confirmed")
    return alerting.pipeline_health(read(spark, root, "metric_points"), conf, read(spark, root, "incident_actions"))


def latency_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketched hourly latency percentiles per service."""
    return alerting.latency_percentiles(base.logs(spark, root))


def _context(spark, root):
    from opsight.operators import reports

    inc = base.incidents(spark, root)
    # A few lines per incident, out of all logs: several parts of the context read them.
    snippets = stored(rca.log_snippets(inc, base.logs(spark, root)), "snippets")
    latest = knowledge.latest_versions(read(spark, root, "kb_pages"))
    chunks = stored(knowledge.chunk(knowledge.extract_text(latest)), "chunks")
    meta = knowledge.doc_metadata(latest, _catalog(spark, root))
    sigs = rca.match_signatures(snippets.join(inc.select("incident_id", "service"), "incident_id").dropDuplicates(["log_id"]))
    return reports.rca_context(
        inc, snippets, _changes(spark, root, inc), topology.blast_radius(inc, _reach(spark, root)),
        _causes(spark, root, inc), chunks, meta, sigs,
    )


def rca_context_payload(spark: SparkSession, root: str) -> DataFrame:
    """One reasoning payload per incident."""
    return _context(spark, root)


def root_cause_reports(spark: SparkSession, root: str) -> DataFrame:
    """One template root-cause report per incident."""
    from opsight.operators import reports

    return reports.rca_report(_context(spark, root))


def alert_noise_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per service and UTC day: incidents, alerts kept after suppression and
    the share of repeat alerts suppressed (the noise the quiet period removes)."""
    from opsight.functions.time import utc_date

    inc = base.incidents(spark, root)
    sup = alerting.suppress_alerts(inc, 30.0).join(inc.select("incident_id", "started_at"), "incident_id")
    g = sup.groupBy("service", utc_date("started_at").alias("day")).agg(
        F.count("*").alias("incidents"),
        F.count_if("kept").alias("kept"),
        F.count_if(F.col("reason") == "escalation").alias("escalations"),
    )
    return g.withColumn("suppressed_share", (F.col("incidents") - F.col("kept")) / F.col("incidents"))
