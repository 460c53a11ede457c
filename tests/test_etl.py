"""Raw uploads: format sniffing, parsing and the Python-compatible filter."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import re

import duckdb
from opsight.sources import objects


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_key string, body string")


# Records below are made up for the test.
BASE = {"timestamp": "2026-03-02T00:00:00Z", "service": "identity-svc", "severity": "ERROR", "message": "x"}


def _rec(**kw):
    d = dict(BASE)
    d.update(kw)
    return json.dumps({k: v for k, v in d.items() if v is not ...})


def _plain_filter(body):
    """Straight Python version of the shipped filter over one object."""
    sev, svc = ["INFO", "WARN", "ERROR"], ["checkout-api", "wallet-svc", "identity-svc"]

    def ok(r):
        if not isinstance(r, dict) or any(f not in r for f in ("timestamp", "service", "message")):
            return False
        if not isinstance(r.get("severity"), str) or r["severity"] not in sev:
            return False
        if not isinstance(r.get("service"), str) or r["service"] not in svc:
            return False
        v = r.get("response_time_ms")
        if "response_time_ms" not in r or isinstance(v, str) or not isinstance(v, (int, float)) or not v > 2000:
            return False
        return "status_code" in r and not (r["status_code"] == 200 and not isinstance(r["status_code"], str))

    s = body.strip()
    fmt = "jsonl" if s.startswith("{") and re.search(r"[\r\n]", s) else ("json" if s.startswith("{") else "csv")
    lines = re.split(r"\r\n|\r|\n", re.sub(r"(\r\n|\r|\n)\Z", "", body)) if body else []
    recs = []
    if fmt == "jsonl":
        for i, ln in enumerate(lines, 1):
            try:
                recs.append((i, json.loads(ln)))
            except ValueError:
                pass
    elif fmt == "json":
        try:
            recs.append((1, json.loads(body)))
        except ValueError:
            pass
    elif lines:
        names = next(csv.reader([lines[0]])) if lines[0] else [""]
        for i, ln in enumerate(lines[1:], 2):
            if ln == "":
                continue
            cells = next(csv.reader([ln]))
            if len(cells) > len(names):
                continue
            recs.append((i, {n: (int(c) if c is not None and re.fullmatch("[0-9]+", c) else c) for n, c in zip(names, cells + [None] * (len(names) - len(cells)))}))
    return [(i, r) for i, r in recs if ok(r)]


def test_object_keys_stay_inside_the_folder(spark, tmp_path):
    rows = spark.createDataFrame([("../../x", "a", 2), ("../../x", "b", 1), ("/y//z", None, 1)], "key string, text string, n int")
    objects.write_objects(rows, f"file:{tmp_path}/o", ["n"])
    assert (tmp_path / "o/%2E%2E/%2E%2E/x").read_text() == "b\na" and (tmp_path / "o/y/z").read_bytes() == b""


def test_curated_lake_round_trip(spark, small_lake, tmp_path):
    from opsight.plans import detection

    path = str(tmp_path / "curated")
    table = detection.run_metric_curation(spark, small_lake, path, "curated_points_test")
    expected = detection.metric_curation(spark, small_lake)
    got = table.select(*expected.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    # Re-running replaces the touched partitions instead of duplicating them.
    detection.run_metric_curation(spark, small_lake, path, "curated_points_test")
    assert spark.read.parquet(path).count() == expected.count()


def test_incident_outputs_written(spark, small_lake, tmp_path):
    from opsight.plans import detection

    out = str(tmp_path / "results")
    inc = detection.run_incident_detection(spark, small_lake, out)
    assert spark.read.json(f"{out}/events").count() == inc.count()
    assert spark.read.parquet(f"{out}/incidents").count() == inc.count()
    n_conf = sum(r.anomalies for r in inc.collect())
    assert spark.read.json(f"{out}/anomalies").count() == n_conf
