"""Nothing is dropped early: copies that disagree, deep call graphs, repeated headers, strict JSON."""

import datetime as dt

import pytest

from opsight.operators import curation, traces
from opsight.plans import base

POINT = "point_id long, ts timestamp, service string, instance string, metric_name string, value double, unit string, environment string, received_at timestamp"


def test_copies_are_collapsed_before_metrics_are_chosen(spark):
    t = dt.datetime(2026, 3, 2)
    rows = [(1, t, "s", "p", "memory_usage", 5.0, "MiB", "prod", t), (1, t, "s", "p", "cpu_usage", 99.0, "%", "prod", t + dt.timedelta(hours=1))]
    catalog = spark.createDataFrame([("s", "team", "group")], "service string, team string, service_group string")
    assert curation.curate_points(spark.createDataFrame(rows, POINT), catalog, metrics=("cpu_usage",)).count() == 0


def test_call_paths_have_no_depth_limit(spark):
    edges = spark.createDataFrame([(f"s{n}", 0, f"s{n + 1}") for n in range(40)], "caller string, pos int, callee string")
    assert traces.call_paths(edges, "s0").count() == 41


def test_incidents_follow_the_lake(spark, small_lake, tmp_path):
    for name in ("metric_points", "service_catalog"):
        table = spark.read.parquet(f"{small_lake}/{name}.parquet")
        (table.limit(0) if name == "metric_points" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert base.incidents(spark, str(tmp_path)).count() == 0
    spark.read.parquet(f"{small_lake}/metric_points.parquet").write.mode("append").parquet(f"{tmp_path}/metric_points.parquet")
    assert base.incidents(spark, str(tmp_path)).count() > 0
