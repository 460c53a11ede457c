"""Density clusters over several features against a brute-force version."""

from __future__ import annotations

import numpy as np
import pytest

from opsight.operators import density
from opsight.plans import models


def _plain_clusters(ids, pos, eps, min_pts):
    """``{id: (is_core, cluster)}`` of one group by comparing all rows."""
    near = np.linalg.norm(pos[:, None] - pos[None], axis=2) <= eps
    core = near.sum(axis=1) >= min_pts
    cluster, number = {}, 0
    for start in sorted(np.flatnonzero(core), key=lambda i: ids[i]):
        if start in cluster:
            continue
        number += 1
        cluster[start], todo = number, [start]
        while todo:
            for j in np.flatnonzero(near[todo.pop()] & core):
                if j not in cluster:
                    cluster[j] = number
                    todo.append(j)
    beside = lambda i: min((cluster[j] for j in np.flatnonzero(near[i] & core)), default=None)
    return {ids[i]: (bool(core[i]), cluster[i] if core[i] else beside(i)) for i in range(len(ids))}


@pytest.mark.parametrize("dims", [2, 3])
def test_clusters_match_brute_force(spark, dims):
    rng = np.random.default_rng(dims)
    groups = {
        # Blobs, a chain of rows, two crowds a little more than eps apart, and scattered rows.
        "mixed": np.vstack([
            rng.normal(0, 0.04, (80, dims)), rng.normal(0.4, 0.06, (60, dims)),
            np.linspace(1, 2, 60)[:, None] * np.ones(dims) + rng.normal(0, 0.003, (60, dims)),
            np.vstack([rng.uniform(-0.02, 0, (40, dims)), rng.uniform(0, 0.02, (40, dims)) + np.eye(dims)[0] * 0.101]) - 3,
            rng.uniform(-1, 3, (40, dims)),
        ]),
        "copies": np.repeat(rng.uniform(-1, 1, (3, dims)), [30, 4, 5], axis=0),
        "lone": np.zeros((1, dims)),
    }
    rows, expected = [], {}
    for name, pos in groups.items():
        ids = rng.permutation(len(pos)).tolist()
        rows += [(name, i, *map(float, p)) for i, p in zip(ids, pos)]
        expected |= {(name, i): found for i, found in _plain_clusters(ids, pos, 0.1, 5).items()}
    rows += [("lone", 7, None, *[0.0] * (dims - 1)), ("lone", 8, float("nan"), *[0.0] * (dims - 1))]
    expected |= {("lone", 7): (False, None), ("lone", 8): (False, None)}
    features = [f"f{i}" for i in range(dims)]
    df = spark.createDataFrame(rows, "service string, id bigint, " + ", ".join(f"{f} double" for f in features))
    got = density.density_clusters(df, "service", ["id"], features, 0.1, 5).collect()
    assert len(got) == len(expected)
    assert {(r.service, r.id): (r.is_core, r.cluster) for r in got} == expected
    assert len({c for _, c in expected.values()}) > 5


def test_no_rows(spark):
    df = spark.createDataFrame([], "service string, id bigint, a double")
    assert density.density_clusters(df, "service", ["id"], ["a"], 0.1, 5).count() == 0


def test_modes_of_pods_match_brute_force(spark, small_lake):
    got = models.pod_behaviour_modes(spark, small_lake).toPandas()
    rows = models.pod_positions(spark, small_lake).toPandas()
    assert len(got) == len(rows) > 0
    got = {(r.service, r.minute, r.instance): (r.is_core, None if np.isnan(r.mode) else int(r.mode)) for r in got.itertuples()}
    for service, of in rows.groupby("service"):
        ids = list(zip(of["minute"], of["instance"]))
        plain = _plain_clusters(ids, of[models.POSITION].to_numpy(), 0.1, 10)
        assert {i: got[(service, *i)] for i in ids} == plain


def test_cells_joined_through_others_are_not_compared_closely(spark):
    side = 0.1 / 2**0.5
    places = [0, 1, 2, 3, 4, 6]  # The last is too far from its neighbour for a plain link.
    cells = spark.createDataFrame([("a", [i, 0], [(i + 0.5) * side, 0.5 * side]) for i in places], "service string, cell array<bigint>, one array<double>")
    near = density._near_cells(cells.select("service", "cell"), "service", 2)
    roots, left = density._plainly_joined(cells, near, "service", 2, 0.1)
    assert {(r.node.cell[0], r.root.cell[0]) for r in roots.collect()} == {(i, 0) for i in (1, 2, 3, 4)}
    assert {(r.cell[0], r.other[0]) for r in left.collect()} == {(4, 6)}
