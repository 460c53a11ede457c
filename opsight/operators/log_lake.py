"""One log table from request logs, uploaded files and live stream events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions.common import stripped
from opsight.functions.time import utc_date
from opsight.operators.curation import clean_message, normalize_level
from opsight.operators.envelopes import numeric_value, parse_timestamp
from opsight.operators.filters import vfield

SHARED = ["source", "record_id", "ts", "service", "level", "message", "status", "latency_ms"]


def from_requests(logs: DataFrame) -> DataFrame:
    """Clean request logs in the shared columns."""
    return logs.withColumns({"source": F.lit("app"), "record_id": F.col("log_id").cast("string")}).select(*SHARED)


def from_files(records: DataFrame) -> DataFrame:
    """Parsed records of uploaded files ``(file_key, line_no, record)``.

    A status or latency counts if it is a number or a numeric string, a status only
    if it is whole as well.
    """
    field = lambda name: vfield(F.col("record"), name)
    text = lambda name: F.try_variant_get(field(name), "$", "string")
    status = numeric_value(field("status_code"))
    return records.select(
        F.lit("file").alias("source"),
        F.concat("file_key", F.lit("#"), F.col("line_no").cast("string")).alias("record_id"),
        parse_timestamp(field("timestamp")).alias("ts"),
        F.when(F.schema_of_variant(field("service")) == "STRING", text("service")).alias("service"),
        text("severity").alias("level"),
        text("message").alias("message"),
        F.when(status == F.floor(status), status).try_cast("bigint").alias("status"),
        numeric_value(field("response_time_ms")).alias("latency_ms"),
    )


def from_events(events: DataFrame) -> DataFrame:
    """Landed stream events of type log, whose value is the message."""
    return events.filter(F.col("type") == "log").select(
        F.lit("stream").alias("source"), F.col("event_id").alias("record_id"), F.col("event_ts").alias("ts"), "service", "level",
        F.try_variant_get(F.parse_json("value_text"), "$", "string").alias("message"),
        F.lit(None).cast("bigint").alias("status"), F.lit(None).cast("double").alias("latency_ms"),
    )


def unify(parts: list[DataFrame], catalog: DataFrame) -> DataFrame:
    """All records with levels, messages and services written alike, the service's
    group, the UTC date ``dt``, and ``reason``: why a record can't be filed, else null."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    service = F.lower(stripped("service"))
    rows = rows.withColumns(
        {"service": F.when(service != "", service), "level": normalize_level("level"), "message": clean_message("message"), "dt": utc_date("ts")}
    )
    reason: Column = F.when(F.col("service").isNull(), "no_service").when(F.col("ts").isNull(), "no_time")
    groups = catalog.select("service", "service_group")
    return rows.join(groups, "service", "left").select(
        "source", "record_id", "ts", "service", "service_group", "level", "message", "status", "latency_ms", "dt", reason.alias("reason")
    )
