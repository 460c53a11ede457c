"""Decision: merge detector signals, vote by family, grade severity, group incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.common import severity_name, severity_rank

# Vote weight of each detector family.
DEFAULT_WEIGHTS = {"ml": 0.40, "stat": 0.35, "rule": 0.25}
# Family names as reported in methods_triggered, in sorted order.
FAMILY_NAMES = {"ml": "ml", "rule": "rule", "stat": "statistical"}
# Which detector flags feed which family in the default configuration.
DEFAULT_FAMILIES = {"ml": [], "stat": ["f_zscore", "f_ewma"], "rule": ["f_spike", "f_threshold"]}


def _any(flags: list[str]) -> Column:
    if not flags:
        return F.lit(False)
    out = F.col(flags[0])
    for f in flags[1:]:
        out = out | F.col(f)
    return out


def vote(
    frame: DataFrame,
    families: dict | None = None,
    weights: dict | None = None,
    min_methods: int = 2,
    min_score: float = 0.70,
    keep_all: bool = False,
) -> DataFrame:
    """Weighted family vote per point.

    ``families`` maps family (ml, stat, rule) to the boolean flag columns that
    feed it. Adds ``methods_triggered`` (sorted fired family names),
    ``score_components`` (the weight of each fired family, else 0),
    ``confidence`` (their sum) and ``confirmed`` (at least ``min_methods``
    families, or confidence above ``min_score``). Keeps only points where a
    family fired unless ``keep_all``.
    """
    families = families or DEFAULT_FAMILIES
    weights = weights or DEFAULT_WEIGHTS
    fired = {f: _any(families.get(f, [])) for f in ("ml", "stat", "rule")}
    out = frame.select("*", *[fired[f].alias(f"_fam_{f}") for f in fired])
    comp = {f: F.when(F.col(f"_fam_{f}"), F.lit(float(weights[f]))).otherwise(F.lit(0.0)) for f in fired}
    n_fired = sum(F.col(f"_fam_{f}").cast("int") for f in ("ml", "stat", "rule"))
    names = F.array_compact(
        F.array(*[F.when(F.col(f"_fam_{f}"), F.lit(FAMILY_NAMES[f])) for f in ("ml", "rule", "stat")])
    )
    confidence = comp["ml"] + comp["stat"] + comp["rule"]
    out = out.select(
        "*",
        names.alias("methods_triggered"),
        F.struct(comp["ml"].alias("ml"), comp["stat"].alias("stat"), comp["rule"].alias("rule")).alias(
            "score_components"
        ),
        confidence.alias("confidence"),
        ((n_fired >= min_methods) | (confidence > F.lit(float(min_score)))).alias("confirmed"),
        (n_fired > 0).alias("_any_family"),
    )
    if not keep_all:
        out = out.filter("_any_family")
    return out.drop("_any_family", *[f"_fam_{f}" for f in fired])


def assign_severity(anomalies: DataFrame, bands=(2.0, 4.0, 6.0)) -> DataFrame:
    """Grade by ``ratio = value / trailing mean``: medium, high and critical start at
    the three ``bands`` (inclusive); low below them or without a positive baseline."""
    ratio = F.when(F.col("b_mean") > 0, F.col("value") / F.col("b_mean"))
    med, high, crit = (float(b) for b in bands)
    sev = (
        F.when(ratio >= crit, "critical").when(ratio >= high, "high").when(ratio >= med, "medium").otherwise("low")
    )
    return anomalies.withColumn("ratio", ratio).withColumn("severity", sev)


def incident_members(
    anomalies: DataFrame, gap_minutes: float = 10.0, key: str = "service", block_minutes: float = 60.0
) -> DataFrame:
    """Each anomaly with the ``incident_id`` of its incident.

    Per ``key`` in ts order (point_id breaks ties), a gap longer than
    ``gap_minutes`` to the previous anomaly opens a new incident; a gap of
    exactly that length stays in it. The id is ``<key>@<epoch micros of the
    first ts>``.

    A busy service is not handled by one task: anomalies are first split into
    time blocks of ``block_minutes`` and sessionised inside each block; then
    one row per block decides whether the block's first session continues the
    previous block's last one, and chains of continuing blocks take the start
    of the block that opened them.
    """
    gap_us = int(gap_minutes * 60_000_000)
    blk_us = int(block_minutes * 60_000_000)
    us = F.unix_micros("ts")
    a = anomalies.withColumn("_us", us).withColumn("_blk", F.floor(F.col("_us") / F.lit(blk_us)))
    w = Window.partitionBy(key, "_blk").orderBy("_us", "point_id")
    prev = F.lag("_us").over(w)
    a = a.withColumn("_open", prev.isNull() | (F.col("_us") - prev > F.lit(gap_us)))
    a = a.withColumn(
        "_lstart", F.last(F.when(F.col("_open"), F.col("_us")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    blocks = a.groupBy(key, "_blk").agg(
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        F.count_if("_open").alias("_n_open"),
        F.max(F.when(F.col("_open"), F.col("_us"))).alias("_last_start"),
    )
    wb = Window.partitionBy(key).orderBy("_blk")
    prev_last = F.lag("_last").over(wb)
    blocks = blocks.withColumn("_cont", prev_last.isNotNull() & (F.col("_first") - prev_last <= F.lit(gap_us)))
    breaks = ~((F.col("_n_open") == 1) & F.col("_cont"))
    blocks = blocks.withColumn(
        "_chain", F.last(F.when(breaks, F.col("_last_start")), ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, 0))
    )
    blocks = blocks.withColumn(
        "_first_global", F.when(F.col("_cont"), F.lag("_chain").over(wb)).otherwise(F.col("_first"))
    ).select(key, "_blk", "_first", "_first_global")
    j = a.join(blocks, [key, "_blk"])
    start = F.when(F.col("_lstart") == F.col("_first"), F.col("_first_global")).otherwise(F.col("_lstart"))
    out = j.withColumn("incident_id", F.concat(F.col(key), F.lit("@"), start.cast("string")))
    return out.drop("_us", "_blk", "_open", "_lstart", "_first", "_first_global")


def group_incidents(anomalies: DataFrame, gap_minutes: float = 10.0, key: str = "service") -> DataFrame:
    """Merge each service's anomalies into incidents split by quiet gaps longer
    than ``gap_minutes`` (see :func:`incident_members`).

    Input needs ``point_id, ts, service, instance, metric_name, severity,
    confidence``. One row per incident.
    """
    members = incident_members(anomalies, gap_minutes, key)
    g = members.groupBy("incident_id", key).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("anomalies"),
        F.array_sort(F.collect_set("metric_name")).alias("metrics"),
        F.count_distinct("instance").alias("instances"),
        F.max(severity_rank("severity")).alias("_sev"),
        F.max("confidence").alias("confidence"),
        F.min_by("point_id", F.struct("ts", "point_id")).alias("first_point_id"),
    )
    return g.select(
        "incident_id",
        key,
        "started_at",
        "ended_at",
        "anomalies",
        "metrics",
        "instances",
        severity_name("_sev").alias("severity"),
        "confidence",
        "first_point_id",
    )


def latest_feedback(feedback: DataFrame, require: str | None = None) -> DataFrame:
    """The latest review per incident (largest submitted_at, then feedback_id).

    Repeated rows count once; with ``require`` only reviews where that answer
    is non-null take part.
    """
    fb = feedback.dropDuplicates(["feedback_id"])
    if require:
        fb = fb.filter(F.col(require).isNotNull())
    w = Window.partitionBy("incident_id").orderBy(F.col("submitted_at").desc(), F.col("feedback_id").desc())
    return fb.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def false_alarm_rates(past_incidents: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per service, the share of reviewed past incidents whose latest review with
    an answer says false positive."""
    fb = latest_feedback(feedback, require="is_false_positive").select("incident_id", "is_false_positive")
    j = past_incidents.select("incident_id", "service").join(fb, "incident_id")
    return j.groupBy("service").agg(
        (F.count_if(F.col("is_false_positive")) / F.count("*")).alias("fp_rate")
    )


def rank_incidents(incidents: DataFrame, fp_rates: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` incidents by severity, anomaly count, service false-alarm rate
    (lower first), start time and id."""
    j = incidents.join(fp_rates, "service", "left").withColumn("fp_rate", F.coalesce("fp_rate", F.lit(0.0)))
    order = [
        severity_rank("severity").desc_nulls_last(),
        F.col("anomalies").desc(),
        F.col("fp_rate").asc(),
        F.col("started_at").asc(),
        F.col("incident_id").asc(),
    ]
    top = j.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "incident_id", "service", "severity", "anomalies", "fp_rate"
    )
