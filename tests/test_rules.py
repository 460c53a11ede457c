"""Rule detectors on hand-built series."""

from __future__ import annotations

import datetime as dt

from opsight.operators import rules

T0 = dt.datetime(2026, 3, 1)


def _cpu(spark, values, step_s=60, start=T0):
    rows = [(i + 1, start + dt.timedelta(seconds=i * step_s), "svc", "pod", "cpu_usage", float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "point_id long, ts timestamp, service string, instance string, metric_name string, value double")


def test_sustained_needs_full_duration(spark):
    fires = rules.sustained(_cpu(spark, [95] * 11), 85, 10).collect()
    assert len(fires) == 1 and fires[0].fired_at == T0 + dt.timedelta(minutes=10) and fires[0].points == 11
    assert rules.sustained(_cpu(spark, [95] * 10), 85, 10).count() == 0


def test_sustained_gap_and_dip_end_runs(spark):
    pts = _cpu(spark, [95] * 6 + [80] + [95] * 6)
    assert rules.sustained(pts, 90, 5).count() == 2
    gap = _cpu(spark, [95] * 3, step_s=180)
    assert rules.sustained(gap, 90, 5, max_gap_minutes=2).count() == 0
    assert rules.sustained(gap, 90, 5, max_gap_minutes=3).count() == 1


def _failures(spark, minutes):
    rows = [(i + 1, T0 + dt.timedelta(minutes=m), 7, "identity-svc") for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, "log_id long, ts timestamp, user_id long, service string")


def test_failed_attempts_strictly_more_than_n(spark):
    six = rules.failed_attempts(_failures(spark, [0, 1, 2, 3, 4, 5]), "user_id", 10, 5).collect()
    assert [r["count"] for r in six] == [6]
    assert rules.failed_attempts(_failures(spark, [0, 1, 2, 3, 4]), "user_id", 10, 5).count() == 0
    # The window is (ts - 10 minutes, ts]: a failure exactly 10 minutes back is out.
    assert rules.failed_attempts(_failures(spark, [0, 10, 10.5, 11, 12, 13]), "user_id", 10, 5).count() == 0


def test_bursts_merge_nearby_firings(spark):
    fired = rules.failed_attempts(_failures(spark, list(range(0, 8)) + list(range(40, 47))), "user_id", 10, 5)
    b = sorted(rules.bursts(fired).collect(), key=lambda r: r.first_fired_at)
    assert [(r.firings, r.max_count) for r in b] == [(3, 8), (2, 7)]


def test_failed_attempts_blocks_are_exact(spark):
    import numpy as np

    rng = np.random.default_rng(4)
    mins = sorted(rng.uniform(0, 600, 400).round(3))
    fails = _failures(spark, mins)
    blocked = {r.log_id: r["count"] for r in rules.failed_attempts(fails, "user_id", 10, 2, block_minutes=15).collect()}
    expected = {}
    for i, m in enumerate(mins):
        c = sum(1 for x in mins if m - 10 < x <= m)
        if c > 2:
            expected[i + 1] = c
    assert blocked == expected
