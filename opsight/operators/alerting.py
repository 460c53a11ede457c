"""Alerting and reporting: enrichment, routing, suppression, throttling,
payloads, delivery state, incident lifecycle and dashboard tables.

These operators produce outbox and status tables; sending is the caller's job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.functions.common import severity_rank
from opsight.functions.time import utc_date, utc_floor, utc_hour_of_day, utc_iso
from opsight.operators.joins import interval_join
from opsight.operators.quantiles import exact_percentiles

# Channels per severity: critical pages and posts to the critical channel; high
# posts to the alerts channel and opens a ticket; medium posts to notifications;
# low is only logged.
DEFAULT_ROUTES = [
    ("critical", "pager"),
    ("critical", "chat:#critical-alerts"),
    ("high", "chat:#alerts"),
    ("high", "ticket"),
    ("medium", "chat:#notifications"),
    ("low", "log"),
]


def routes_table(spark: SparkSession, routes=None) -> DataFrame:
    return spark.createDataFrame(routes or DEFAULT_ROUTES, "severity string, channel string")


def route_alerts(incidents: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per incident and channel of its severity; ``log_only`` for the log channel."""
    j = incidents.join(routes, "severity")
    return j.select("incident_id", "service", "severity", "channel", (F.col("channel") == "log").alias("log_only"))


def oncall(incidents: DataFrame, shifts: DataFrame) -> DataFrame:
    """The person on call for the incident's service at its start: an override
    beats a primary, then the latest start, then the larger shift id."""
    sh = shifts.select(F.col("service").alias("_svc"), "person", "role", "starts", "ends", "shift_id")
    cond = (F.col("_svc") == F.col("service")) & (F.col("starts") <= F.col("started_at")) & (F.col("started_at") < F.col("ends"))
    j = incidents.select("incident_id", "service", "started_at").join(sh, cond, "left")
    pick = F.max(
        F.when(
            F.col("person").isNotNull(),
            F.struct(
                F.when(F.col("role") == "override", 1).otherwise(0).alias("o"),
                F.col("starts").alias("s"),
                F.col("shift_id").alias("id"),
                F.col("person").alias("person"),
            ),
        )
    )
    return j.groupBy("incident_id").agg(pick.alias("_p")).select("incident_id", F.col("_p.person").alias("oncall"))


def enrich_alerts(incidents: DataFrame, shifts: DataFrame, runbooks: DataFrame, causes: DataFrame) -> DataFrame:
    """Incident with on-call person, newest runbook link and top-ranked cause.

    ``runbooks`` holds ``(service, url, updated_at, page_id)``; ``causes`` the
    ranked candidates.
    """
    rb = runbooks.groupBy("service").agg(
        F.max(F.struct(F.col("updated_at"), (-F.col("page_id")).alias("neg_id"), F.col("url"))).alias("_r")
    ).select("service", F.col("_r.url").alias("runbook_url"))
    top = causes.filter(F.col("rank") == 1).select("incident_id", F.col("service").alias("top_cause"))
    base = incidents.select("incident_id", "service")
    return (
        base.join(oncall(incidents, shifts), "incident_id", "left")
        .join(rb, "service", "left")
        .join(top, "incident_id", "left")
        .select("incident_id", "service", "oncall", "runbook_url", "top_cause")
    )


def suppress_alerts(incidents: DataFrame, quiet_minutes: float = 30.0) -> DataFrame:
    """Sessions of each service's incidents: an incident starting more than
    ``quiet_minutes`` after the largest end so far opens a session. Keeps each
    session's first incident and any escalation above all earlier severities
    of its session; suppresses the rest as repeats."""
    w = Window.partitionBy("service").orderBy("started_at", "incident_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(F.unix_micros("ended_at")).over(before)
    opens = prev_end.isNull() | (F.unix_micros("started_at") > prev_end + F.lit(int(quiet_minutes * 60_000_000)))
    m = incidents.select("incident_id", "service", "started_at", "severity", opens.alias("_opens"))
    m = m.withColumn("_sess", F.sum(F.col("_opens").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ws = Window.partitionBy("service", "_sess").orderBy("started_at", "incident_id")
    m = m.select(
        "*",
        F.first("started_at").over(ws.rowsBetween(Window.unboundedPreceding, 0)).alias("session_start"),
        F.max(severity_rank("severity")).over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_sev"),
    )
    esc = severity_rank("severity") > F.col("_prev_sev")
    reason = F.when(F.col("_opens"), "first").when(esc, "escalation").otherwise("repeat")
    return m.select("incident_id", "service", "session_start", (reason != "repeat").alias("kept"), reason.alias("reason"))


def acknowledged_spans(past: DataFrame, actions: DataFrame, hours: float = 4.0) -> DataFrame:
    """``(ack_service, lo, hi)``: when a service's trouble counts as being looked after.

    Each acknowledgement of an incident that isn't resolved holds for ``hours``, or
    until the incident is resolved or reopened.
    """
    a = actions.dropDuplicates(["action_id"]).filter(F.col("action").isin("acknowledged", "resolved", "reopened"))
    w = Window.partitionBy("incident_id").orderBy("ts", "action_id")
    turn = F.col("action") != "acknowledged"
    before = F.last(F.when(turn, F.col("action")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(F.when(turn, F.col("ts")), ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    spans = a.withColumns({"_before": before, "_after": F.unix_micros(after)}).filter(~turn & F.coalesce(F.col("_before") != "resolved", F.lit(True)))
    end = F.least(F.unix_micros("ts") + F.lit(int(hours * 3_600_000_000)), F.col("_after") - 1)
    spans = spans.select("incident_id", F.col("ts").alias("lo"), F.timestamp_micros(end).alias("hi")).filter("lo <= hi")
    return spans.join(past.select("incident_id", F.col("service").alias("ack_service")), "incident_id").drop("incident_id")


def route_by_policy(incidents: DataFrame, catalog: DataFrame, acknowledged: DataFrame, zone_hours: int = 7) -> DataFrame:
    """One row per incident and channel, by severity, kind of trouble, owning team and
    office hours (Monday to Friday, 8 to 17 o'clock, ``zone_hours`` ahead of UTC).

    Incidents that start within one of the service's :func:`acknowledged_spans` are
    silenced: they are only logged.
    """
    inc = incidents.select("incident_id", "service", "severity", "started_at", "metrics")
    known = interval_join(
        inc.select("incident_id", "service", "started_at"), acknowledged, "started_at", F.col("lo"), F.col("hi"), keys=[("service", "ack_service")]
    ).select("incident_id", F.lit(True).alias("_known")).distinct()
    j = inc.join(known, "incident_id", "left").join(catalog.select("service", "team"), "service", "left")
    local = F.timestamp_micros(F.unix_micros("started_at") + F.lit(zone_hours * 3_600_000_000))
    office = (F.weekday(utc_date(local)) < 5) & utc_hour_of_day(local).between(8, 16)
    kind = F.when(F.array_contains("metrics", "error_count"), "failure").when(F.array_contains("metrics", "latency_p95"), "latency").otherwise("load")
    chat, ticket = F.concat(F.lit("chat:"), F.coalesce("team", F.lit("unowned"))), F.concat(F.lit("ticket:"), kind)
    pager, silenced = F.lit("pager"), F.coalesce("_known", F.lit(False))
    channels = (
        F.when(silenced | (F.col("severity") == "low"), F.array(F.lit("log")))
        .when(F.col("severity") == "critical", F.array(pager, chat))
        .when(F.col("severity") == "high", F.array_compact(F.array(chat, ticket, F.when(~office, pager))))
        .when(F.col("severity") == "medium", F.array(F.when(office, chat).otherwise(ticket)))
    )
    return j.select("incident_id", "service", "severity", F.explode(channels).alias("channel"), silenced.alias("silenced"))


def throttle(routed: DataFrame, per_seconds: int = 1) -> DataFrame:
    """Per channel and send second, the top alert (severity, then start, then id)
    is sent; the rest fold into one digest row with their count."""
    r = routed.filter(F.col("channel") != "log").withColumn("second", utc_floor("started_at", per_seconds))
    w = Window.partitionBy("channel", "second").orderBy(
        severity_rank("severity").desc_nulls_last(), F.col("started_at"), F.col("incident_id")
    )
    ranked = r.withColumn("_rn", F.row_number().over(w))
    sent = ranked.filter("_rn = 1").select(
        "channel", "second", F.lit("alert").alias("kind"), "incident_id", F.lit(None).cast("bigint").alias("digest_count")
    )
    digest = (
        ranked.filter("_rn > 1")
        .groupBy("channel", "second")
        .agg(F.count("*").alias("digest_count"))
        .select("channel", "second", F.lit("digest").alias("kind"), F.lit(None).cast("string").alias("incident_id"), "digest_count")
    )
    return sent.unionByName(digest)


def alert_title(severity: Column, service: Column, metrics: Column, cause: Column) -> Column:
    sev = F.concat(F.upper(F.substring(severity, 1, 1)), F.substring(severity, 2, 1 << 20))
    return F.concat(F.lit("["), sev, F.lit("] "), service, F.lit(" "), F.array_join(metrics, ", "), F.lit(" - likely "), cause)


def alert_payloads(routed: DataFrame, incidents: DataFrame, enriched: DataFrame) -> DataFrame:
    """Title ``[Severity] service symptom - likely cause`` and a JSON body per channel."""
    j = routed.join(incidents.select("incident_id", "started_at", "metrics"), "incident_id").join(
        enriched.select("incident_id", "oncall", "runbook_url", "top_cause"), "incident_id", "left"
    )
    title = alert_title(F.col("severity"), F.col("service"), F.col("metrics"), F.col("top_cause"))
    style = (
        F.when(F.col("channel") == "pager", "page")
        .when(F.col("channel").startswith("chat:"), "chat")
        .when(F.col("channel") == "ticket", "ticket")
        .otherwise("log")
    )
    body = F.to_json(
        F.struct(
            F.col("incident_id"),
            F.col("severity"),
            F.col("service"),
            utc_iso("started_at").alias("started_at"),
            F.col("top_cause"),
            F.col("oncall"),
            F.col("runbook_url"),
            F.col("channel"),
            style.alias("format"),
            F.col("metrics"),
        ),
        {"ignoreNullFields": "false"},
    )
    return j.select("incident_id", "channel", title.alias("title"), body.alias("body"))


def delivery_status(actions: DataFrame, max_tries: int = 5, fallback_after: int = 3, backoff_seconds: float = 30.0) -> DataFrame:
    """Per (incident, channel) with an alert sent: delivered, dead letter after
    ``max_tries`` failures, else retry at last failure + backoff x 2^failures;
    email fallback once ``fallback_after`` failures pile up undelivered."""
    a = actions.dropDuplicates(["action_id"]).filter(F.col("channel").isNotNull())
    g = a.groupBy("incident_id", "channel").agg(
        F.count_if(F.col("action") == "alert_sent").alias("_sent"),
        F.count_if(F.col("action") == "delivery_failed").alias("failures"),
        F.bool_or(F.col("action") == "delivered").alias("_delivered"),
        F.max(F.when(F.col("action") == "delivery_failed", F.col("ts"))).alias("_last_fail"),
        F.max(F.when(F.col("action") == "alert_sent", F.col("ts"))).alias("_sent_ts"),
    ).filter(F.col("_sent") > 0)
    status = F.when(F.col("_delivered"), "delivered").when(F.col("failures") >= max_tries, "dead_letter").otherwise("retry")
    base_ts = F.coalesce("_last_fail", "_sent_ts")
    delay_us = (F.lit(backoff_seconds * 1_000_000.0) * F.pow(F.lit(2.0), F.col("failures"))).cast("bigint")
    nxt = F.when(status == "retry", F.timestamp_micros(F.unix_micros(base_ts) + delay_us))
    return g.select(
        "incident_id",
        "channel",
        "failures",
        status.alias("status"),
        nxt.alias("next_attempt_at"),
        ((~F.col("_delivered")) & (F.col("failures") >= fallback_after)).alias("email_fallback"),
    )


def alert_state(incidents: DataFrame, actions: DataFrame) -> DataFrame:
    """Final alert state per incident (open, acknowledged, resolved) from its
    actions in time order: acknowledged holds unless resolved, resolved closes,
    reopened opens again."""
    a = actions.dropDuplicates(["action_id"]).select("incident_id", "action", "ts", "action_id")
    pos = F.struct("ts", "action_id")
    g = a.groupBy("incident_id").agg(
        F.max(F.when(F.col("action").isin("resolved", "reopened"), F.struct(pos.alias("p"), F.col("action").alias("a")))).alias("_last"),
        F.max(F.when(F.col("action") == "acknowledged", pos)).alias("_last_ack"),
        F.min(F.when(F.col("action") == "alert_sent", F.col("ts"))).alias("first_alert_at"),
        F.min(F.when(F.col("action") == "acknowledged", F.col("ts"))).alias("acknowledged_at"),
        F.max(F.when(F.col("action") == "resolved", F.col("ts"))).alias("_last_resolved"),
        F.count_if(F.col("action") == "reopened").alias("reopens"),
    )
    resolved = F.col("_last.a") == "resolved"
    acked = F.col("_last_ack").isNotNull() & (F.col("_last").isNull() | (F.col("_last_ack") > F.col("_last.p")))
    state = F.when(F.coalesce(resolved, F.lit(False)), "resolved").when(acked, "acknowledged").otherwise("open")
    out = incidents.select("incident_id").join(g, "incident_id", "left")
    return out.select(
        "incident_id",
        state.alias("state"),
        "first_alert_at",
        "acknowledged_at",
        F.when(state == "resolved", F.col("_last_resolved")).alias("resolved_at"),
        F.coalesce("reopens", F.lit(0)).cast("bigint").alias("reopens"),
    )


def service_overview(points: DataFrame, confirmed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hourly dashboard rows per service: CPU and latency summaries, confirmed
    anomalies, the same hour a day earlier and latency objective compliance."""
    slo = catalog.select("service", "slo_latency_ms")
    p = points.select("service", "metric_name", "value", utc_floor("ts", 3600).alias("hour")).join(slo, "service", "left")
    lat = F.when(F.col("metric_name") == "latency_p95", F.col("value"))
    p95 = exact_percentiles(p.withColumn("_lat", lat), ["service", "hour"], "_lat", [0.95]).withColumnRenamed("p_0", "p95_latency")
    g = p.groupBy("service", "hour").agg(
        F.avg(F.when(F.col("metric_name") == "cpu_usage", F.col("value"))).alias("avg_cpu"),
        F.avg(lat).alias("avg_latency"),
        F.count(lat).alias("_nlat"),
        F.count_if((F.col("metric_name") == "latency_p95") & (F.col("value") <= F.col("slo_latency_ms"))).alias("_ok"),
        F.max("slo_latency_ms").alias("_slo"),
    )
    g = g.join(p95, ["service", "hour"], "left")
    anomalies = confirmed.groupBy("service", utc_floor("ts", 3600).alias("hour")).agg(F.count("*").alias("anomalies"))
    prev = g.select(
        "service",
        (F.col("hour") + F.expr("INTERVAL 24 HOURS")).alias("hour"),
        F.col("avg_latency").alias("prev_day_avg_latency"),
    )
    j = g.join(anomalies, ["service", "hour"], "left").join(prev, ["service", "hour"], "left")
    share = F.when((F.col("_nlat") > 0) & F.col("_slo").isNotNull(), F.col("_ok") / F.col("_nlat"))
    return j.select(
        "service",
        "hour",
        "avg_cpu",
        "avg_latency",
        "p95_latency",
        F.coalesce("anomalies", F.lit(0)).cast("bigint").alias("anomalies"),
        "prev_day_avg_latency",
        share.alias("slo_ok_share"),
    )


def pipeline_health(raw_points: DataFrame, confirmed: DataFrame, actions: DataFrame, late_minutes: float = 10.0) -> DataFrame:
    """Daily ingest health: rows received, repeats, late rows, median delay,
    confirmed anomalies by event date and alerts sent."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    r = raw_points.select("point_id", utc_date("received_at").alias("day"), delay.alias("_d"))
    vol = r.groupBy("day").agg(
        F.count("*").alias("rows"),
        (F.count("*") - F.count_distinct("point_id")).alias("repeated_rows"),
        F.count_if(F.col("_d") > F.lit(late_minutes * 60.0)).alias("late_rows"),
    )
    med = exact_percentiles(r, ["day"], "_d", [0.5]).withColumnRenamed("p_0", "median_delay_s")
    vol = vol.join(med, "day", "left")
    an = confirmed.groupBy(utc_date("ts").alias("day")).agg(F.count("*").alias("anomalies"))
    al = (
        actions.dropDuplicates(["action_id"])
        .filter(F.col("action") == "alert_sent")
        .groupBy(utc_date("ts").alias("day"))
        .agg(F.count("*").alias("alerts_sent"))
    )
    j = vol.join(an, "day", "full").join(al, "day", "full")
    return j.select(
        "day",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        "median_delay_s",
        F.coalesce("anomalies", F.lit(0)).cast("bigint").alias("anomalies"),
        F.coalesce("alerts_sent", F.lit(0)).cast("bigint").alias("alerts_sent"),
    )


def latency_percentiles(logs: DataFrame, every_seconds: int = 3600, accuracy: int = 10000) -> DataFrame:
    """Sketched p50, p95 and p99 of request latency per service and hour, with
    the exact count; rank error is about ``n / accuracy``."""
    ok = logs.filter(F.col("latency_ms").isNotNull() & (F.col("latency_ms") >= 0))
    g = ok.groupBy("service", utc_floor("ts", every_seconds).alias("hour")).agg(
        F.count("*").alias("n"), F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_q")
    )
    return g.select("service", "hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
