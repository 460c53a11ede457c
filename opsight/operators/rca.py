"""Root-cause analysis as table operators: evidence around each incident
(log lines, recent changes, correlated metrics, known error signatures,
similar past incidents), cause ranking, timelines and impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.time import utc_floor
from opsight.operators.joins import interval_join


def _interval(seconds: float) -> Column:
    return F.expr(f"INTERVAL {int(seconds)} SECONDS")


def log_snippets(incidents: DataFrame, logs: DataFrame, around_minutes: float = 5.0, n: int = 10) -> DataFrame:
    """Up to ``n`` ERROR then WARN lines of the incident's service within
    ``around_minutes`` of the incident, by time then log id."""
    cand = logs.filter(F.col("level").isin("ERROR", "WARN")).select(
        "log_id", F.col("ts").alias("log_ts"), F.col("service").alias("log_service"), "level", "message"
    )
    inc = incidents.select("incident_id", "service", "started_at", "ended_at")
    j = interval_join(
        cand,
        inc,
        "log_ts",
        F.col("started_at") - _interval(around_minutes * 60),
        F.col("ended_at") + _interval(around_minutes * 60),
        keys=[("log_service", "service")],
    )
    w = Window.partitionBy("incident_id").orderBy(
        F.when(F.col("level") == "ERROR", 0).otherwise(1), "log_ts", "log_id"
    )
    ranked = j.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        "incident_id", F.col("rank").cast("int").alias("rank"), "log_id", F.col("log_ts").alias("ts"), "level", "message"
    )


def recent_changes(incidents: DataFrame, changes: DataFrame, lookback_minutes: float = 60.0) -> DataFrame:
    """The latest change of the incident's service in ``[started_at - lookback,
    started_at]`` (ties to the larger change id); null columns when none."""
    ch = changes.dropDuplicates(["change_id"]).select(
        "change_id", F.col("ts").alias("change_ts"), F.col("service").alias("change_service"), "kind", "version"
    )
    inc = incidents.select("incident_id", "service", "started_at")
    j = interval_join(
        ch,
        inc,
        "change_ts",
        F.col("started_at") - _interval(lookback_minutes * 60),
        F.col("started_at"),
        keys=[("change_service", "service")],
        how="left",
    )
    best = j.groupBy("incident_id", "started_at").agg(
        F.max(F.when(F.col("change_id").isNotNull(), F.struct("change_ts", "change_id", "kind", "version"))).alias("_c")
    )
    return best.select(
        "incident_id",
        F.col("_c.change_id").alias("change_id"),
        F.lower("_c.kind").alias("kind"),
        F.col("_c.version").alias("version"),
        F.col("_c.change_ts").alias("change_ts"),
        ((F.unix_micros("started_at") - F.unix_micros("_c.change_ts")) / F.lit(60_000_000.0)).alias("minutes_before"),
    )


def rank_causes(
    incidents: DataFrame,
    reach: DataFrame,
    changes_found: DataFrame,
    before_minutes: float = 30.0,
    weights=(0.5, 0.3, 0.2),
) -> DataFrame:
    """Candidate root-cause services per incident: its own service, and each
    downstream service within reach whose incident J starts between
    ``before_minutes`` before the incident and its end (earliest J).

    score = w_first * (J starts first) + w_depth * distance / 2 + w_change *
    (a recent change precedes J).
    """
    inc = incidents.select("incident_id", "service", "started_at", "ended_at")
    own = inc.select(
        "incident_id", "service", F.col("incident_id").alias("cause_incident_id"), F.col("started_at").alias("j_start"), F.lit(0).alias("distance")
    )
    down = reach.filter(F.col("direction") == "downstream")
    targets = inc.join(down, "service").select(
        "incident_id", "started_at", "ended_at", F.col("target").alias("t_service"), "distance"
    )
    others = incidents.select(
        F.col("incident_id").alias("j_id"), F.col("service").alias("j_service"), F.col("started_at").alias("j_start")
    )
    j = interval_join(
        others,
        targets,
        "j_start",
        F.col("started_at") - _interval(before_minutes * 60),
        F.col("ended_at"),
        keys=[("j_service", "t_service")],
    )
    earliest = j.groupBy("incident_id", "t_service", "distance").agg(F.min(F.struct("j_start", "j_id")).alias("_j"))
    cand = earliest.select(
        "incident_id",
        F.col("t_service").alias("service"),
        F.col("_j.j_id").alias("cause_incident_id"),
        F.col("_j.j_start").alias("j_start"),
        "distance",
    ).unionByName(own)
    has = changes_found.filter(F.col("change_id").isNotNull()).select(
        F.col("incident_id").alias("cause_incident_id"), F.lit(True).alias("has_change")
    )
    cand = cand.join(has, "cause_incident_id", "left").withColumn("has_change", F.coalesce("has_change", F.lit(False)))
    w_inc = Window.partitionBy("incident_id")
    first = (F.col("j_start") == F.min("j_start").over(w_inc)).cast("double")
    wf, wd, wc = (float(x) for x in weights)
    score = F.lit(wf) * first + F.lit(wd) * (F.col("distance") / F.lit(2.0)) + F.lit(wc) * F.col("has_change").cast("double")
    scored = cand.withColumn("score", score)
    w = Window.partitionBy("incident_id").orderBy(F.col("score").desc(), F.col("service"))
    return scored.select(
        "incident_id",
        F.row_number().over(w).cast("int").alias("rank"),
        "service",
        "cause_incident_id",
        "score",
        "has_change",
    )


# Known error signatures: (name, texts any of which must occur case-insensitively,
# likely cause, recommended action).
SIGNATURES = [
    ("out_of_memory", ["outofmemory"], "Memory exhausted in the service process", "Raise the memory limit or fix the leak, then restart the pods"),
    ("pool_exhausted", ["connection pool exhausted"], "Connection pool exhausted", "Increase the pool size and look for leaked connections"),
    ("slow_dependency", ["exceeded deadline", "timeout"], "A dependency responds too slowly", "Check the slow dependency and tune timeouts and retries"),
    ("db_deadlock", ["deadlock"], "Database deadlock", "Review transaction ordering and retry deadlocked statements"),
    ("rate_limited", ["rate limit exceeded"], "Requests are rate limited", "Raise the quota or back off the callers"),
    ("dependency_down", ["connection refused", "unavailable"], "A dependency is down", "Restore the dependency or fail over"),
]


def signatures_in(message: str, signatures=None) -> Column:
    """The known signatures in a message, with cause and action; none in a null message."""
    hits = []
    for name, texts, cause, action in signatures or SIGNATURES:
        found = F.lit(False)
        for text in texts:
            found = found | F.contains(F.lower(F.col(message)), F.lit(text.lower()))
        hits.append(F.when(found, F.struct(F.lit(name).alias("signature"), F.lit(cause).alias("cause"), F.lit(action).alias("action"))))
    return F.array_compact(F.array(*hits))


def match_signatures(logs: DataFrame, signatures=None) -> DataFrame:
    """One row per log line and matching known signature, with cause and action.

    Signatures are few and fixed, so matching is a projection plus explode:
    no join and no shuffle.
    """
    base = logs.filter(F.col("message").isNotNull()).select("log_id", "service", "ts", signatures_in("message", signatures).alias("_hits"))
    return base.select("log_id", "service", "ts", F.explode("_hits").alias("_h")).select(
        "log_id", "service", "ts", "_h.signature", "_h.cause", "_h.action"
    )


def _latest_before(asked: DataFrame, past: DataFrame, keys: list[str], k: int, block_hours: int = 24) -> DataFrame:
    """``(incident_id, past)``: the ``k`` latest past incidents with the same ``keys`` that
    were opened before each asked one (ties to the smaller id).

    Each key's history is cut into blocks of time, which hand on their last ``k``, so one
    that most incidents share is spread over many tasks.
    """
    block = lambda us: F.floor(F.col(us) / F.lit(block_hours * 3_600_000_000))
    here = [*keys, "_blk"]

    def last_rows(order: Window) -> Column:
        return F.array_compact(F.array("_past", *[F.lag("_past", n).over(order) for n in range(1, k)]))

    wp = Window.partitionBy(*here).orderBy("_us", F.col("_past.past_incident_id").desc())
    p = past.withColumn("_blk", block("_us")).withColumns({"_run": last_rows(wp), "_end": F.lead("_us").over(wp).isNull()})
    events = asked.select(*keys, "_us", block("_us").alias("_blk"), "incident_id", F.lit(0).alias("_kind")).unionByName(
        p.select(*here, "_us", "_run", F.lit(1).alias("_kind"), F.col("_past.past_incident_id").alias("_id")), allowMissingColumns=True
    )
    wb = Window.partitionBy(*keys).orderBy("_blk")
    ends = p.filter("_end").select(*here, "_run")
    ends = ends.select(*here, F.slice(F.flatten(F.array_compact(F.array("_run", *[F.lag("_run", n).over(wb) for n in range(1, k)]))), 1, k).alias("_upto"))
    earlier = F.last("_upto", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
    blocks = asked.select(*keys, block("_us").alias("_blk")).distinct().join(ends, here, "full").withColumn("_earlier", earlier).drop("_upto")
    # An incident asked about comes before past ones of the same instant.
    we = Window.partitionBy(*here).orderBy("_us", "_kind", F.col("_id").desc()).rowsBetween(Window.unboundedPreceding, 0)
    now = events.withColumn("_run", F.last("_run", ignorenulls=True).over(we)).filter("_kind = 0").join(blocks, here)
    return now.select("incident_id", F.explode(F.slice(F.flatten(F.array_compact(F.array("_run", "_earlier"))), 1, k)).alias("past"))


def similar_incidents(incidents: DataFrame, past: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` past incidents opened before each incident whose symptom sets
    are most alike (Jaccard over metric names), preferring the same service,
    then the latest.

    Many incidents share few distinct symptom sets, so only those are compared. For each
    set like its own, an incident then looks up the latest ones before it, of its service
    and of any, instead of meeting the whole history.
    """
    cur = incidents.select("incident_id", "service", F.unix_micros("started_at").alias("_us"), F.array_sort(F.array_distinct("metrics")).alias("_a"))
    kinds = F.array_sort(F.array_distinct(F.filter(F.transform("symptoms", lambda s: F.substring_index(s, ":", 1)), lambda x: x != "log")))
    pst = past.select(
        "service", kinds.alias("_b"), F.unix_micros("opened_at").alias("_us"),
        F.struct(F.col("incident_id").alias("past_incident_id"), F.col("service").alias("past_service"), "opened_at", "root_cause", "resolution", kinds.alias("_b")).alias("_past"),
    )
    a, b = cur.select("_a").distinct(), pst.select("_b").distinct()
    shared = a.select("_a", F.explode("_a").alias("_s")).join(b.select("_b", F.explode("_b").alias("_s")), "_s").groupBy("_a", "_b").agg(F.count("*").alias("_i"))
    alike = shared.select("_a", "_b", (F.col("_i") / (F.size("_a") + F.size("_b") - F.col("_i"))).alias("similarity"))
    asked = cur.join(alike, "_a")
    found = _latest_before(asked, pst, ["_b"], k).unionByName(_latest_before(asked, pst, ["_b", "service"], k)).distinct()
    own = cur.select("incident_id", "service", "_a")
    j = found.select("incident_id", "past.*").join(own, "incident_id").join(alike, ["_a", "_b"])
    w = Window.partitionBy("incident_id").orderBy(
        F.col("similarity").desc(),
        F.when(F.col("past_service") == F.col("service"), 0).otherwise(1),
        F.col("opened_at").desc(),
        F.col("past_incident_id"),
    )
    return (
        j.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("incident_id", F.col("rank").cast("int").alias("rank"), "past_incident_id", "similarity", "root_cause", "resolution")
    )


def timeline(change: DataFrame, members: DataFrame, snippets: DataFrame) -> DataFrame:
    """Ordered events per incident: its change, its anomalies and its log lines.

    Order: ts, then change < anomaly < log, then reference id.
    """
    c = change.filter(F.col("change_id").isNotNull()).select(
        "incident_id", F.col("change_ts").alias("ts"), F.lit("change").alias("kind"), F.col("change_id").alias("ref_id"), F.col("version").alias("detail"), F.lit(0).alias("_o")
    )
    a = members.select(
        "incident_id", "ts", F.lit("anomaly").alias("kind"), F.col("point_id").alias("ref_id"), F.col("metric_name").alias("detail"), F.lit(1).alias("_o")
    )
    lg = snippets.select(
        "incident_id", "ts", F.lit("log").alias("kind"), F.col("log_id").alias("ref_id"), F.col("level").alias("detail"), F.lit(2).alias("_o")
    )
    u = c.unionByName(a).unionByName(lg)
    w = Window.partitionBy("incident_id").orderBy("ts", "_o", "ref_id")
    return u.select("incident_id", F.row_number().over(w).cast("int").alias("seq"), "ts", "kind", "ref_id", "detail")


def impact(incidents: DataFrame, reach: DataFrame, logs: DataFrame, catalog: DataFrame, approx: bool = False) -> DataFrame:
    """Requests, failures and distinct failing users of each incident across
    its service and upstream callers within reach, during the incident."""
    inc = incidents.select("incident_id", "service", "started_at", "ended_at")
    up = reach.filter(F.col("direction") == "upstream").select("service", F.col("target").alias("affected"))
    affected = inc.select("incident_id", "service", "started_at", "ended_at", F.col("service").alias("affected")).unionByName(
        inc.join(up, "service").select("incident_id", "service", "started_at", "ended_at", "affected")
    )
    services = affected.groupBy("incident_id").agg(F.array_sort(F.collect_set("affected")).alias("services"))
    slo = catalog.select(F.col("service").alias("log_service"), "slo_latency_ms")
    lg = logs.select("log_id", F.col("ts").alias("log_ts"), F.col("service").alias("log_service"), "status", "latency_ms", "user_id").join(
        slo, "log_service", "left"
    )
    j = interval_join(
        lg,
        affected.select("incident_id", "affected", "started_at", "ended_at"),
        "log_ts",
        F.col("started_at"),
        F.col("ended_at"),
        keys=[("log_service", "affected")],
    )
    failed = (F.col("status") >= 500) | (F.col("latency_ms") > F.col("slo_latency_ms"))
    failed = F.coalesce(failed, F.lit(False))
    users = F.when(failed, F.col("user_id"))
    agg_users = (F.approx_count_distinct(users, 0.01) if approx else F.count_distinct(users)).alias(
        "users_approx" if approx else "users"
    )
    counts = j.groupBy("incident_id").agg(F.count("*").alias("requests"), F.count_if(failed).alias("failed"), agg_users)
    ucol = "users_approx" if approx else "users"
    out = services.join(counts, "incident_id", "left")
    return out.select(
        "incident_id",
        "services",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce(ucol, F.lit(0)).cast("bigint").alias(ucol),
    )


def minute_means(points: DataFrame) -> DataFrame:
    """Mean value per (service, metric_name, UTC minute) over all instances."""
    return points.groupBy("service", "metric_name", utc_floor("ts", 60).alias("minute")).agg(F.avg("value").alias("value"))


def _pearson(x: str, y: str, min_n: int) -> list[Column]:
    n = F.count("*")
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    r = F.when((n >= min_n) & (sx != 0) & (sy != 0), F.covar_samp(x, y) / (sx * sy))
    return [n.alias("n"), r.alias("r")]


def correlate(means: DataFrame, min_n: int = 3) -> DataFrame:
    """Pearson correlation of each pair of a service's metrics over the minutes
    where both have a mean."""
    a = means.select("service", "minute", F.col("metric_name").alias("metric_a"), F.col("value").alias("xa"))
    b = means.select("service", "minute", F.col("metric_name").alias("metric_b"), F.col("value").alias("xb"))
    j = a.join(b, ["service", "minute"]).filter(F.col("metric_a") < F.col("metric_b"))
    return j.groupBy("service", "metric_a", "metric_b").agg(*_pearson("xa", "xb", min_n))


def leading_indicators(means: DataFrame, max_lag_minutes: int = 10, min_n: int = 30) -> DataFrame:
    """The lag in ``0..max_lag`` minutes at which each metric best predicts each
    other metric of the same service (largest Pearson r, ties to the smaller lag)."""
    lead = means.select(
        "service",
        F.col("metric_name").alias("leader"),
        F.col("value").alias("xa"),
        F.explode(F.sequence(F.lit(0), F.lit(max_lag_minutes))).alias("lag"),
        "minute",
    ).withColumn("minute", F.col("minute") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("lag")))
    fol = means.select("service", "minute", F.col("metric_name").alias("follower"), F.col("value").alias("xb"))
    j = lead.join(fol, ["service", "minute"]).filter(F.col("leader") != F.col("follower"))
    per = j.groupBy("service", "leader", "follower", "lag").agg(*_pearson("xa", "xb", min_n)).filter(F.col("r").isNotNull())
    best = per.groupBy("service", "leader", "follower").agg(F.max(F.struct(F.col("r"), (-F.col("lag")).alias("neg_lag"))).alias("_b"))
    return best.select(
        "service", "leader", "follower", (-F.col("_b.neg_lag")).cast("int").alias("best_lag_minutes"), F.col("_b.r").alias("best_r")
    )
