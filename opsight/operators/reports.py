"""Root-cause context payloads and template reports, one row per incident.

Each piece of evidence is aggregated per incident first (bounded lists: top log
lines, top passages, ranked causes), then joined on the incident id, so no
join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions.time import utc_iso
from opsight.operators import knowledge, rca


def _listed(df: DataFrame, key: str, order: str, value: Column, name: str) -> DataFrame:
    """Per key, ``value`` collected in ``order``."""
    return df.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), value.alias("v")))), lambda s: s["v"]).alias(name)
    )


def rca_context(
    incidents: DataFrame,
    snippets: DataFrame,
    changes: DataFrame,
    blast: DataFrame,
    causes: DataFrame,
    chunks: DataFrame,
    pages_meta: DataFrame,
    signatures: DataFrame,
    passages: int = 3,
) -> DataFrame:
    """One reasoning payload per incident: anomaly summary, topology, log lines,
    recent change, search keywords, retrieved passages and prompt text."""
    inc = incidents.select("incident_id", "service", "started_at", "ended_at", "anomalies", "metrics", "severity", "confidence")
    logs = _listed(snippets, "incident_id", "rank", F.concat_ws(" ", "level", "message"), "log_lines")
    up = _listed(blast.filter(F.col("direction") == "upstream"), "incident_id", "distance", F.col("service"), "upstream")
    down = _listed(blast.filter(F.col("direction") == "downstream"), "incident_id", "distance", F.col("service"), "downstream")
    top = causes.filter(F.col("rank") <= 3)
    cause_list = _listed(top, "incident_id", "rank", F.struct("service", "score", "has_change"), "causes")
    sig = snippets.select("incident_id", "log_id", "message").join(signatures.select("log_id", "signature", "cause", "action"), "log_id")
    sigs = sig.groupBy("incident_id").agg(
        F.array_sort(F.collect_set("signature")).alias("signatures"),
        F.array_sort(F.collect_set("action")).alias("signature_actions"),
        F.array_sort(F.collect_set("cause")).alias("signature_causes"),
    )
    query_text = inc.join(logs, "incident_id", "left").select(
        "incident_id",
        F.concat_ws(" ", F.col("service"), F.array_join("metrics", " "), F.array_join(F.coalesce("log_lines", F.array().cast("array<string>")), " ")).alias("text"),
    )
    hits = knowledge.vector_search(query_text, chunks, passages).join(
        chunks.select("page_id", "chunk_no", "section", F.col("text").alias("passage")), ["page_id", "chunk_no"]
    ).join(pages_meta.select("page_id", "title", "url"), "page_id", "left")
    docs = _listed(hits, "incident_id", "rank", F.struct("page_id", "chunk_no", "title", "url", "section", "passage", "similarity"), "passages")
    ch = changes.select("incident_id", F.struct("change_id", "kind", "version", "change_ts", "minutes_before").alias("change"))
    j = (
        inc.join(logs, "incident_id", "left")
        .join(up, "incident_id", "left")
        .join(down, "incident_id", "left")
        .join(cause_list, "incident_id", "left")
        .join(sigs, "incident_id", "left")
        .join(docs, "incident_id", "left")
        .join(ch, "incident_id", "left")
    )
    empty = F.array().cast("array<string>")
    keywords = F.array_distinct(
        F.concat(F.array(F.col("service")), F.col("metrics"), F.coalesce("signatures", empty))
    )
    prompt = F.format_string(
        "Incident %s on %s (%s severity) from %s to %s: %d anomalous points in %s. "
        "Upstream: %s. Downstream: %s. Recent change: %s. Log evidence: %s. From the knowledge base: %s. "
        "Name the most likely root cause and the next actions.",
        F.col("incident_id"), F.col("service"), F.col("severity"),
        utc_iso("started_at"), utc_iso("ended_at"),
        F.col("anomalies"), F.array_join("metrics", ", "),
        F.coalesce(F.array_join("upstream", ", "), F.lit("none")), F.coalesce(F.array_join("downstream", ", "), F.lit("none")),
        F.coalesce(F.concat_ws(" ", F.col("change.kind"), F.col("change.version")), F.lit("none")),
        F.coalesce(F.array_join("log_lines", " | "), F.lit("none")),
        F.coalesce(F.array_join(F.transform("passages", lambda p: F.concat_ws(": ", p["title"], p["passage"])), " | "), F.lit("none")),
    )
    return j.select(
        "incident_id",
        "service",
        F.struct("started_at", "ended_at", "anomalies", "metrics", "severity", "confidence").alias("anomaly"),
        F.coalesce("upstream", empty).alias("upstream"),
        F.coalesce("downstream", empty).alias("downstream"),
        F.coalesce("log_lines", empty).alias("log_lines"),
        "change",
        "causes",
        F.coalesce("signature_causes", empty).alias("signature_causes"),
        F.coalesce("signature_actions", empty).alias("signature_actions"),
        keywords.alias("keywords"),
        "passages",
        prompt.alias("prompt"),
    )


def rca_report(context: DataFrame, reasoner=None) -> DataFrame:
    """The root-cause report per incident from its context payload.

    Without a ``reasoner`` the report is a template: the top-ranked cause
    service, strengthened by a recent change and known error signatures. A
    ``reasoner`` is a function DataFrame -> DataFrame (for instance a
    ``mapInPandas`` over a model) returning ``incident_id`` and
    ``root_cause_hypothesis``, which replaces the template text.
    """
    top = F.element_at("causes", 1)
    change_txt = F.when(
        F.col("change").isNotNull() & F.col("change.change_id").isNotNull(),
        F.format_string(" after %s %s %.0f minutes earlier", F.col("change.kind"), F.coalesce(F.col("change.version"), F.lit("")), F.col("change.minutes_before")),
    ).otherwise(F.lit(""))
    sig_txt = F.when(F.size("signature_causes") > 0, F.concat(F.lit("; logs point to: "), F.array_join("signature_causes", ", "))).otherwise(F.lit(""))
    hypothesis = F.concat(F.lit("Fault in "), F.coalesce(top["service"], F.col("service")), change_txt, sig_txt)
    conf = F.least(
        F.lit(1.0),
        F.coalesce(top["score"], F.lit(0.0)) * F.lit(0.6)
        + F.when(F.size("signature_causes") > 0, F.lit(0.2)).otherwise(F.lit(0.0))
        + F.col("anomaly.confidence") * F.lit(0.2),
    )
    evidence = F.array_compact(
        F.concat(
            F.array(
                F.format_string("%d anomalous points in %s", F.col("anomaly.anomalies"), F.array_join("anomaly.metrics", ", ")),
                F.when(F.col("change.change_id").isNotNull(), F.concat(F.lit("change "), F.col("change.kind"), F.lit(" "), F.coalesce(F.col("change.version"), F.lit("")))),
            ),
            "log_lines",
        )
    )
    rollback = F.when(F.col("change.kind") == "deploy", F.array(F.lit("Roll back the recent deploy"))).otherwise(F.array().cast("array<string>"))
    scale = F.when(F.array_contains("anomaly.metrics", "cpu_usage"), F.array(F.lit("Scale out the service"))).otherwise(F.array().cast("array<string>"))
    actions = F.array_distinct(F.concat(rollback, F.col("signature_actions"), scale, F.array(F.lit("Check the service dashboard and recent logs"))))
    docs = F.transform(F.coalesce("passages", F.array().cast("array<struct<page_id:bigint,chunk_no:int,title:string,url:string,section:string,passage:string,similarity:double>>")), lambda p: F.coalesce(p["url"], p["page_id"].cast("string")))
    out = context.select(
        "incident_id",
        "service",
        hypothesis.alias("root_cause_hypothesis"),
        conf.alias("confidence"),
        evidence.alias("evidence"),
        actions.alias("recommended_actions"),
        F.array_distinct(docs).alias("related_docs"),
        F.array_sort(F.array_distinct(F.concat("upstream", "downstream"))).alias("blast_radius"),
    )
    if reasoner is not None:
        better = reasoner(context).select("incident_id", F.col("root_cause_hypothesis").alias("_h"))
        out = out.join(better, "incident_id", "left").withColumn(
            "root_cause_hypothesis", F.coalesce("_h", "root_cause_hypothesis")
        ).drop("_h")
    return out
