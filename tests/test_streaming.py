"""Streaming jobs on small inputs made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from opsight.plans import base, response
from opsight.streaming.state import BatchState


def _samples(spark, rows):
    """Samples of (point_id, value, minute received), each measured on arrival."""
    parts = [(i, value, f"2024-01-01 00:{minute:02}:00") for i, value, minute in rows]
    df = spark.createDataFrame(parts, "point_id bigint, value double, at string").withColumn("at", F.to_timestamp("at"))
    return df.select(
        "point_id", F.col("at").alias("ts"), F.lit("api").alias("service"), F.lit("pod-1").alias("instance"), F.lit("cpu_usage").alias("metric_name"),
        "value", F.lit("%").alias("unit"), F.lit("prod").alias("environment"), F.col("at").alias("received_at"), F.struct("at", "point_id").alias("seq"),
    )


def test_lost_state_is_an_error(spark, tmp_path):
    state = BatchState(str(tmp_path), "open", "n bigint")
    assert state.read(spark, -1).count() == 0
    with pytest.raises(AnalysisException):
        state.read(spark, 3).count()


def test_live_context_agrees_with_the_batch_jobs(spark, small_lake):
    incidents = base.incidents(spark, small_lake)
    got = {r.incident_id: r for r in response.live_context(spark, small_lake)(incidents, incidents).select(*spark.createDataFrame([], response.LIVE_CONTEXT).columns).collect()}
    people = {r.incident_id: r for r in response.oncall_enrichment(spark, small_lake).collect()}
    changes = {r.incident_id: r.change_id for r in response.recent_change_lookup(spark, small_lake).collect()}
    assert got.keys() == people.keys() and got
    for i, r in got.items():
        assert (r.oncall, r.runbook_url, r.top_cause, r.change_id) == (people[i].oncall, people[i].runbook_url, people[i].top_cause, changes[i])
    lines = [r for r in response.log_snippets(spark, small_lake).filter("rank <= 3").collect()]
    assert sum(len(r.log_lines) for r in got.values()) == len(lines)
