"""Jobs that keep their results: alert outbox, rule results, knowledge base, settings,
models and validated messages.

Every job may run again: rows are added by key, or the days that they belong to are
replaced, so a repeated run leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.common import latest_per_key
from opsight.operators import alerting, envelopes, feedback, knowledge
from opsight.plans import base, knowledge as knowledge_jobs, learning, response, rules
from opsight.session import stored
from opsight.sources.lake import add_rows, stored_rows, write_results
from opsight.sources.tables import read

# What is stored of each chunk, beside its key and vector.
CHUNK = ["page_id", "title", "section", "text", "words", "url", "author", "labels", "services"]


def dispatch_alerts(spark: SparkSession, root: str, outbox: str, suppressed: str) -> None:
    """Add new alerts to the outbox, by incident and channel, and the suppressed
    incidents to a side table, with the reason."""
    add_rows(response.alert_dispatch(spark, root), outbox, ["incident_id", "channel"])
    quiet = alerting.suppress_alerts(base.incidents(spark, root), 30.0).filter("not kept")
    add_rows(quiet.select("incident_id", "service", "session_start", "reason"), suppressed, ["incident_id"])


def record_rule_firings(spark: SparkSession, root: str, results: str, events: str) -> None:
    """Write the rule firings by day, and one log event for each that asks for it."""
    fired = rules.rule_engine_run(spark, root)
    write_results(fired, results, "fired_at")
    subject = F.coalesce("instance", F.concat(F.lit("user "), F.col("user_id").cast("string")))
    text = F.format_string("%s: %s on %s, observed %.1f", F.col("rule_name"), subject, F.col("service"), F.col("observed"))
    write_results(fired.filter("log_event").select("fired_at", "service", F.lit("WARN").alias("level"), text.alias("message")), events, "fired_at")


def _add_chunks(found: DataFrame, path: str) -> None:
    """Add the chunks that the table at ``path`` doesn't have, each with its vector.

    ``source`` names the page or incident that a chunk is from. Words are weighed by the
    newest chunks of every source, old and new; vectors stored earlier stay as they are.
    """
    keys = ["source", "version", "chunk_no"]
    before = stored_rows(found.sparkSession, path, found.schema).select(*keys, "text")
    new = stored(found.join(before.select(*keys), keys, "left_anti").select(*found.columns), "chunks")
    every = before.unionByName(new.select(*keys, "text"))
    newest = every.groupBy("source").agg(F.max("version").alias("version"))
    vectors = knowledge.embed(new, keys=keys, corpus=every.join(newest, ["source", "version"]))
    # Stored before it is added: the table can't be read while it is written.
    stored(new.join(vectors, keys).select(*found.columns, "embedding"), "vectors").write.mode("append").parquet(path)


def update_knowledge_base(spark: SparkSession, root: str, chunks: str, edges: str, versions: str) -> None:
    """Chunk and embed the pages whose text changed since the last run, with their
    metadata, and add new graph edges.

    Chunks carry their page version, so earlier ones stay as history; ``versions``
    remembers what has been chunked.
    """
    pages = knowledge.latest_versions(read(spark, root, "kb_pages")).withColumn("body_hash", F.sha2("body", 256))
    done = stored_rows(spark, versions, "page_id bigint, version bigint, body_hash string")
    last = latest_per_key(done, ["page_id"], [F.desc("version")]).select("page_id", "body_hash")
    todo = pages.join(last, ["page_id", "body_hash"], "left_anti")
    about = knowledge.doc_metadata(todo, read(spark, root, "service_catalog")).select("page_id", "version", "title", "url", "author", "labels", "services")
    source = F.concat(F.lit("page "), F.col("page_id").cast("string")).alias("source")
    _add_chunks(knowledge.chunk(knowledge.extract_text(todo)).join(about, "page_id").select(source, "version", "chunk_no", *CHUNK), chunks)
    add_rows(knowledge_jobs.knowledge_graph_edges(spark, root), edges, ["src_type", "src", "rel", "dst_type", "dst"])
    # Last, so pages of a run that failed are chunked again.
    add_rows(stored(todo.select("page_id", "version", "body_hash"), "versions"), versions, ["page_id", "version"])


def add_resolved_incidents(spark: SparkSession, root: str, chunks: str) -> None:
    """Add what newly resolved incidents taught to the chunks of the knowledge base."""
    docs = knowledge_jobs.resolved_incident_docs(spark, root)
    cut = knowledge.chunk(docs.select(F.col("incident_id").alias("page_id"), "text")).withColumnRenamed("page_id", "source")
    about = docs.select(F.col("incident_id").alias("source"), F.col("incident_id").alias("title"), F.array("service").alias("services"))
    none = {"page_id": "bigint", "url": "string", "author": "string"}
    rows = cut.join(about, "source").withColumns({n: F.lit(None).cast(t) for n, t in none.items()} | {
        "version": F.lit(1).cast("bigint"), "labels": F.array(F.lit("resolved incident")),
    })
    _add_chunks(rows.select("source", "version", "chunk_no", *CHUNK), chunks)


def publish_cpu_limit(spark: SparkSession, root: str, settings: str, version: int) -> None:
    """Publish the tuned CPU limit as settings ``version``, with its time and the value before."""
    schema = "version bigint, cpu_limit double, previous_value double, published_at timestamp"
    before = latest_per_key(
        stored_rows(spark, settings, schema).filter(F.col("version") < version).withColumn("setting", F.lit("cpu_limit")), ["setting"], [F.desc("version")]
    ).select("setting", F.col("cpu_limit").alias("previous_value"))
    chosen = learning.threshold_tuning(spark, root).filter("chosen").select(F.lit("cpu_limit").alias("setting"), "cpu_limit")
    row = chosen.join(before, "setting", "left").select(
        F.lit(version).cast("bigint").alias("version"), "cpu_limit", "previous_value", F.current_timestamp().alias("published_at")
    )
    add_rows(row, settings, ["version"])


def train_false_positive_model(spark: SparkSession, root: str, models: str, version: int) -> DataFrame:
    """Save the fitted classifier and its cross-validation scores under ``version``;
    returns the scored held-out incidents."""
    labelled = feedback.split_dataset(learning.labelled_incidents(spark, root))
    scored, model = feedback.fp_classifier(labelled, read(spark, root, "past_incidents"))
    if model is not None:
        model.bestModel.write().overwrite().save(f"{models}/version={version}/model")
        penalties = [next(v for p, v in tried.items() if p.name == "regParam") for tried in model.getEstimatorParamMaps()]
        scores = spark.createDataFrame(list(zip(penalties, map(float, model.avgMetrics))), "penalty double, roc_area double")
        scores.write.mode("overwrite").json(f"{models}/version={version}/scores")
    return scored


def file_messages(spark: SparkSession, root: str, good: str, quarantine: str) -> None:
    """Split broker messages, by day of publishing, into valid envelopes and a
    quarantine that tells what is wrong with each."""
    messages = read(spark, root, "ingest_messages")
    write_results(envelopes.envelopes(messages).drop("year", "month", "day", "hour"), good, "published_at")
    bad = envelopes.validate(envelopes.decode(messages)).filter("not is_valid")
    write_results(bad.select("msg_id", "topic", "published_at", "reasons", F.base64("payload").alias("payload")), quarantine, "published_at")
