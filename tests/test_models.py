"""Envelopes, percentile fences, density clusters and k-means laws."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np

from opsight.operators import detection, ml

T0 = dt.datetime(2026, 3, 1)


def test_iqr_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(50, 5, 200)) + [120.0, -30.0]
    rows = [(i, T0 + dt.timedelta(minutes=i), "s", "p", "cpu_usage", float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "point_id long, ts timestamp, service string, instance string, metric_name string, value double")
    q1, q3 = np.percentile(vals, [25, 75])
    exp = {i for i, v in enumerate(vals) if v < q1 - 1.5 * (q3 - q1) or v > q3 + 1.5 * (q3 - q1)}
    assert {r.point_id for r in detection.iqr(df).collect()} == exp


def _brute_dbscan(ts, ids, eps, min_pts):
    n = len(ts)
    nb = [[j for j in range(n) if abs(ts[i] - ts[j]) <= eps] for i in range(n)]
    core = [len(nb[i]) >= min_pts for i in range(n)]
    label = [None] * n
    for i in sorted(range(n), key=lambda k: ids[k]):
        if not core[i] or label[i] is not None:
            continue
        comp, stack = [], [i]
        label[i] = -1
        while stack:
            k = stack.pop()
            comp.append(k)
            for j in nb[k]:
                if core[j] and label[j] is None:
                    label[j] = -1
                    stack.append(j)
        cid = min(ids[k] for k in comp)
        for k in comp:
            label[k] = cid
    out = {}
    for i in range(n):
        if core[i]:
            out[ids[i]] = label[i]
        else:
            near = [label[j] for j in nb[i] if core[j]]
            out[ids[i]] = min(near) if near else None
    return out


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    mins = sorted(rng.uniform(0, 300, 60).round(1))
    ids = list(rng.permutation(1000)[:60] + 1)
    rows = [(int(i), "s", T0 + dt.timedelta(minutes=float(m))) for i, m in zip(ids, mins)]
    df = spark.createDataFrame(rows, "point_id long, service string, ts timestamp")
    expected = _brute_dbscan([m * 60 for m in mins], [int(i) for i in ids], 300, 3)
    assert {r.point_id: r.cluster_id for r in ml.dbscan_time(df, 5, 3).collect()} == expected
    assert {r.point_id: r.cluster_id for r in ml.dbscan_time(df, 5, 3, block_minutes=12).collect()} == expected


def test_kmeans_laws(spark):
    rng = np.random.default_rng(1)
    pts = np.vstack([rng.normal(c, 0.3, (30, 2)) for c in ((0, 0), (5, 5), (0, 5))])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "point_id long, a double, b double")
    got = ml.kmeans_clusters(spark, df, ["a", "b"], k=3, seed=1).toPandas().sort_values("point_id")
    lab = got.cluster.to_numpy()
    cents = np.array([pts[lab == c].mean(axis=0) for c in range(3)])
    assert all((lab == c).any() for c in range(3))
    d = np.linalg.norm(pts[:, None, :] - cents[None, :, :], axis=2)
    assert (d.argmin(axis=1) == lab).all()
    assert np.allclose(d[np.arange(len(pts)), lab], got.distance.to_numpy())


def test_kmeans_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for pdf in batches:
            computed.add(len(pdf))
            yield pdf

    df = spark.range(40).selectExpr("id as point_id", "double(id % 7) as a").mapInPandas(seen, "point_id long, a double")
    assert ml.kmeans_clusters(spark, df, ["a"], k=3, seed=1).count() == 40
    assert computed.value == 40


def test_exact_percentiles_match_numpy(spark):
    from opsight.operators.quantiles import exact_percentiles

    rng = np.random.default_rng(2)
    rows = [(int(k), float(v)) for k in range(4) for v in np.concatenate([rng.exponential(50, 2000 * (k + 1)).round(2), np.zeros(500 * k)])]
    rows += [(9, 1.0), (8, 2.0), (8, 2.0), (8, 5.0)]
    df = spark.createDataFrame(rows, "k long, x double")
    got = {r.k: (r.p_0, r.p_1) for r in exact_percentiles(df, ["k"], "x", [0.5, 0.95]).collect()}
    for k in {r[0] for r in rows}:
        xs = np.array([v for kk, v in rows if kk == k])
        assert np.allclose(got[k], np.percentile(xs, [50, 95]), rtol=1e-12)


def _py_reasons(payload: bytes):
    """Straight Python version of the envelope rules."""
    import math
    import re

    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return ["bad_utf8"]
    try:
        d = json.loads(text)
    except ValueError:
        return ["bad_json"]
    if not isinstance(d, dict):
        return ["bad_json"]
    out = []
    if not isinstance(d.get("id"), str):
        out.append("missing_id")
    svc = next((d[k] for k in ("service", "service_id", "service_name") if k in d), None)
    if not (isinstance(svc, str) and svc != ""):
        out.append("missing_service")
    ts = d.get("timestamp")
    frac = r"(\.\d+)?"
    ok_ts = (isinstance(ts, int) and not isinstance(ts, bool)) or (
        isinstance(ts, str)
        and (
            re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}" + frac + r"(Z|[+-]\d{2}:?\d{2})?", ts)
            or re.fullmatch(r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}" + frac, ts)
        )
    )
    if not ok_ts:
        out.append("bad_timestamp")
    typ = d.get("type")
    if typ not in ("metric", "log", "apm") or not isinstance(typ, str):
        out.append("bad_type")
        return out
    v = d.get("value")
    if typ in ("metric", "apm"):
        if not isinstance(d.get("metric_name"), str):
            out.append("missing_metric_name")
        num = None
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            num = float(v)
        elif isinstance(v, str):
            try:
                num = float(v)
            except ValueError:
                num = None
        if num is None or not math.isfinite(num):
            out.append("bad_value")
    elif not isinstance(v, str):
        out.append("bad_value")
    return out
