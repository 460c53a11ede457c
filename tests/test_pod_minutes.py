"""Live detection with saved forests, over samples that arrive at once and in parts."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from opsight.operators import detection, ml, pod_minutes
from opsight.operators.quantiles import exact_percentiles


@pytest.fixture(scope="module")
def samples(spark, small_lake):
    return spark.read.parquet(f"{small_lake}/metric_points.parquet").withColumn("seq", F.struct("received_at", "point_id"))


def test_percentiles_equal_numpy(spark):
    draw = np.random.default_rng(1)
    values = {"a": draw.integers(0, 20, 501).astype(float), "b": draw.normal(size=100) ** 9, "c": np.array([3.0])}
    rows = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs] + [("a", None), ("d", None)], "k string, v double")
    qs = [0.0, 0.25, 0.5, 0.99, 1.0]
    for continuous, method in ((True, "linear"), (False, "inverted_cdf")):
        found = {r.k: r[1:] for r in exact_percentiles(rows, ["k"], "v", qs, continuous).collect()}
        assert set(found) == set(values)
        for k, vs in values.items():
            assert np.allclose(found[k], np.quantile(vs, qs, method=method))


def test_limit_that_few_scores_exceed(spark):
    draw = np.random.default_rng(2)
    for scores in (draw.uniform(0.3, 0.8, 1201), 0.5 + draw.integers(0, 30, 500) / 1e6, np.array([1.0])):
        limit = pod_minutes.score_limit(spark.createDataFrame([(float(x),) for x in scores], "score double"))
        assert limit == np.quantile(scores, 1 - pod_minutes.ABOVE, method="inverted_cdf")


def test_forest_score_follows_each_tree(spark):
    """Rows end at the leaves that a plain walk finds, also in trees of unequal branches."""
    draw = np.random.default_rng(3)
    rows = spark.createDataFrame([(i, *map(float, draw.gamma(2.0, size=2))) for i in range(300)] + [(300, float("nan"), 1.0)], "id long, a double, b double")
    nodes = ml.fit_isolation_forest(rows.filter("id < 300"), ["a", "b"], ["id"], trees=5, per_tree=64).toPandas()
    tree = {(n.tree, n.node): n for n in nodes.itertuples()}

    def length(t, row):
        n, depth = tree[t, 0], 0
        while n.feature >= 0:
            n, depth = tree[t, n.left if row[1 + n.feature] < n.threshold else n.right], depth + 1
        return depth + ml.avg_path(n.size)

    found = {r.id: r.score for r in ml.score_isolation_forest(rows, nodes, ["a", "b"], 64).collect()}
    for row in rows.collect():
        assert np.isclose(found[row.id], 2 ** (-np.mean([length(t, row) for t in range(5)]) / ml.avg_path(64)))
