"""Unsupervised anomaly models: isolation forest, random cut forest, k-means
and density clusters of anomalies.

Forests are fitted on bounded hash samples (a fixed number of rows per tree):
the sample rows are drawn by a seeded hash of each row's key, so a fit depends
only on the data and the seed, never on partitioning. Trees are fitted in a
grouped pandas function (one tree per group), the fitted forest is small and
broadcast, and scoring runs in Arrow batches over the partitions.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.session import stored

EULER = 0.5772156649015329
FOREST_SCHEMA = "tree int, node long, feature int, threshold double, left long, right long, size long"


def avg_path(n: float) -> float:
    """Average unsuccessful-search path length of a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def hash_sample(df: DataFrame, key_cols: list[str], trees: int, per_tree: int, seed: int, total: int | None = None) -> DataFrame:
    """For each tree, the ``per_tree`` rows with the smallest seeded hash of the key.

    Rows are first thinned by a hash threshold sized for about 4x the needed
    rows, so only candidates are ranked.
    """
    n = total if total is not None else df.count()
    frac = min(1.0, 4.0 * per_tree / max(n, 1))
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
    draw = F.abs(F.xxhash64(F.lit(seed), F.col("tree"), key)) / F.lit(float(2**63))
    cand = df.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).withColumn("_u", draw).filter(F.col("_u") < F.lit(frac))
    w = Window.partitionBy("tree").orderBy("_u", *key_cols)
    return cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per_tree).drop("_r", "_u")


def _fit_isolation_tree(features: list[str], per_tree: int, seed: int):
    height = int(math.ceil(math.log2(max(per_tree, 2))))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, t])
        nodes = []  # (feature, threshold, left, right, size)

        def build(rows, depth):
            idx = len(nodes)
            nodes.append(None)
            if depth >= height or len(rows) <= 1:
                nodes[idx] = (-1, 0.0, -1, -1, len(rows))
                return idx
            lo, hi = rows.min(axis=0), rows.max(axis=0)
            cand = np.where(hi > lo)[0]
            if len(cand) == 0:
                nodes[idx] = (-1, 0.0, -1, -1, len(rows))
                return idx
            f = int(rng.choice(cand))
            thr = float(rng.uniform(lo[f], hi[f]))
            mask = rows[:, f] < thr
            left = build(rows[mask], depth + 1)
            right = build(rows[~mask], depth + 1)
            nodes[idx] = (f, thr, left, right, len(rows))
            return idx

        build(x, 0)
        return pd.DataFrame(
            {
                "tree": t,
                "node": np.arange(len(nodes)),
                "feature": [n[0] for n in nodes],
                "threshold": [n[1] for n in nodes],
                "left": [n[2] for n in nodes],
                "right": [n[3] for n in nodes],
                "size": [n[4] for n in nodes],
            }
        )

    return fit


def _levelled(tree: tuple, extra: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """A tree with all leaves moved down to the same depth, so that rows descend it together:
    its height, the feature and threshold of each inner node, and the path length that
    each leaf stands for. ``extra`` is what a leaf adds for the rows left in it."""
    feature, threshold, left, right, size = tree
    nodes, inner, leaves = [(0, 0, 0)], [], []
    while nodes:
        node, place, depth = nodes.pop()
        if feature[node] >= 0:
            inner.append((place, feature[node], threshold[node]))
            nodes += [(left[node], 2 * place + 1, depth + 1), (right[node], 2 * place + 2, depth + 1)]
        else:
            leaves.append((place, depth, depth + extra[min(size[node], len(extra) - 1)]))
    height = max(depth for _, depth, _ in leaves)
    features, thresholds, lengths = np.zeros(2**height - 1, dtype=np.int64), np.full(2**height - 1, np.inf), np.zeros(2**height)
    for place, f, limit in inner:
        features[place], thresholds[place] = f, limit
    for place, depth, length in leaves:
        below = 2 ** (height - depth)
        first = (place + 1) * below - 2**height
        lengths[first : first + below] = length
    return height, features, thresholds, lengths


def _score_isolation(features: list[str], forest: dict, per_tree: int, out_cols: list[str]):
    c = avg_path(per_tree)
    extra = np.array([avg_path(i) for i in range(per_tree + 1)])
    # Prepared here, so workers need no package code.
    trees = [_levelled(forest[k], extra) for k in sorted(forest)]

    def score(batches):
        for pdf in batches:
            x = np.ascontiguousarray(pdf[features].to_numpy(dtype=float)).ravel()
            row = np.arange(len(pdf)) * len(features)
            h = np.zeros(len(pdf))
            for height, feature, threshold, length in trees:
                node = np.zeros(len(pdf), dtype=np.int64)
                for _ in range(height):
                    right = ~(x.take(row + feature.take(node)) < threshold.take(node))
                    node = 2 * node + 1 + right
                h += length.take(node - len(feature))
            eh = h / len(trees)
            out = pdf[out_cols].copy()
            out["score"] = np.power(2.0, -eh / c) if c > 0 else 1.0
            yield out

    return score


def fit_isolation_forest(rows: DataFrame, features: list[str], key_cols: list[str], trees: int = 100, per_tree: int = 256, seed: int = 42, total: int | None = None) -> DataFrame:
    """The nodes of an isolation forest: at most ``trees`` x 2 ``per_tree`` rows, whatever the data size."""
    sample = hash_sample(rows.select(*key_cols, *features), key_cols, trees, per_tree, seed, total)
    return sample.groupBy("tree").applyInPandas(_fit_isolation_tree(features, per_tree, seed), FOREST_SCHEMA)


def score_isolation_forest(rows: DataFrame, nodes: pd.DataFrame, features: list[str], per_tree: int = 256) -> DataFrame:
    """``rows`` without their features, with the ``score`` in (0, 1] that a fitted forest gives them."""
    forest = {}
    for t, g in nodes.sort_values(["tree", "node"]).groupby("tree"):
        forest[int(t)] = tuple(g[c].to_numpy(kind) for c, kind in (("feature", np.int64), ("threshold", float), ("left", np.int64), ("right", np.int64), ("size", np.int64)))
    kept = [f for f in rows.schema.fields if f.name not in features]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "score double"])
    return rows.mapInPandas(_score_isolation(features, forest, per_tree, [f.name for f in kept]), schema)


def isolation_forest(
    spark: SparkSession, rows: DataFrame, features: list[str], key_cols: list[str], trees: int = 100, per_tree: int = 256, seed: int = 42
) -> DataFrame:
    """Isolation forest scores (Liu et al., 2008) in (0, 1] for every row."""
    total = rows.count()
    nodes = fit_isolation_forest(rows, features, key_cols, trees, per_tree, seed, total).toPandas()
    return score_isolation_forest(rows, nodes, features, min(per_tree, max(total, 1)))


def _rcf_fn(dims: int, per_tree: int, seed: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = pdf[[f"f{i}" for i in range(dims)]].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, t, 1])
        nodes = []

        def build(rows):
            idx = len(nodes)
            nodes.append(None)
            lo, hi = rows.min(axis=0), rows.max(axis=0)
            span = hi - lo
            if len(rows) <= 1 or span.sum() <= 0:
                nodes[idx] = (-1, 0.0, -1, -1, len(rows))
                return idx
            # Random cut: dimension chosen in proportion to its range.
            f = int(rng.choice(dims, p=span / span.sum()))
            thr = float(rng.uniform(lo[f], hi[f]))
            mask = rows[:, f] <= thr
            if mask.all() or (~mask).all():
                mask = rows[:, f] < thr
            left = build(rows[mask])
            right = build(rows[~mask])
            nodes[idx] = (f, thr, left, right, len(rows))
            return idx

        build(x)
        return pd.DataFrame(
            {
                "tree": t,
                "node": np.arange(len(nodes)),
                "feature": [n[0] for n in nodes],
                "threshold": [n[1] for n in nodes],
                "left": [n[2] for n in nodes],
                "right": [n[3] for n in nodes],
                "size": [n[4] for n in nodes],
            }
        )

    return fit


def _rcf_score(dims: int, forest: dict, out_cols: list[str]):
    trees = [forest[k] for k in sorted(forest)]

    def codisp(tree, x):
        feat, thr, left, right, size = tree
        n = len(x)
        node = np.zeros(n, dtype=np.int64)
        best = np.zeros(n)
        active = feat[node] >= 0
        while active.any():
            a = np.where(active)[0]
            f = feat[node[a]]
            go_left = x[a, f] <= thr[node[a]]
            child = np.where(go_left, left[node[a]], right[node[a]])
            sib = np.where(go_left, right[node[a]], left[node[a]])
            # Displacement if the points reaching this child collude with x.
            disp = size[sib] / (size[child] + 1.0)
            best[a] = np.maximum(best[a], disp)
            node[a] = child
            active = feat[node] >= 0
        return best

    def score(batches):
        for pdf in batches:
            x = pdf[[f"f{i}" for i in range(dims)]].to_numpy(dtype=float)
            s = np.zeros(len(pdf))
            for tree in trees:
                s += codisp(tree, x)
            out = pdf[out_cols].copy()
            out["raw"] = s / len(trees)
            yield out

    return score


def random_cut_forest(
    spark: SparkSession, shingles: DataFrame, dims: int, key_cols: list[str], trees: int = 50, per_tree: int = 256, seed: int = 42
) -> DataFrame:
    """Collusive-displacement scores (Guha et al., 2016) of shingles ``f0..f{dims-1}``,
    averaged over trees; a point's displacement at each ancestor is the
    sibling's size over the size of the branch it falls in (counting itself)."""
    n = shingles.count()
    feats = [f"f{i}" for i in range(dims)]
    sample = hash_sample(shingles.select(*key_cols, *feats), key_cols, trees, per_tree, seed, n)
    schema = "tree int, node long, feature int, threshold double, left long, right long, size long"
    pdf = sample.groupBy("tree").applyInPandas(_rcf_fn(dims, per_tree, seed), schema).toPandas().sort_values(["tree", "node"])
    forest = {}
    for t, g in pdf.groupby("tree"):
        forest[int(t)] = tuple(g[c].to_numpy() for c in ("feature", "threshold", "left", "right", "size"))
        forest[int(t)] = (
            forest[int(t)][0].astype(np.int64),
            forest[int(t)][1].astype(float),
            forest[int(t)][2].astype(np.int64),
            forest[int(t)][3].astype(np.int64),
            forest[int(t)][4].astype(np.int64),
        )
    out_cols = [c for c in shingles.columns if c not in feats]
    fields = [f for f in shingles.schema.fields if f.name in out_cols]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", raw double"
    raw = shingles.mapInPandas(_rcf_score(dims, forest, out_cols), schema).persist()
    mx = raw.agg(F.max("raw")).collect()[0][0]
    scale = F.col("raw") / F.lit(mx) if mx else F.lit(0.0)
    return raw.withColumn("score", scale).drop("raw")


def _with_neighbour_blocks(df: DataFrame, us: Column, blk_us: int, eps: int) -> DataFrame:
    """Each row in its own time block, plus context copies in the neighbouring
    block when it lies within ``eps`` of that block's edge."""
    b = F.floor(us / F.lit(blk_us))
    off = us - b * F.lit(blk_us)
    own = F.struct(b.alias("blk"), F.lit(False).alias("ctx"))
    prev = F.when(off <= F.lit(eps), F.struct((b - 1).alias("blk"), F.lit(True).alias("ctx")))
    nxt = F.when(off >= F.lit(blk_us - eps), F.struct((b + 1).alias("blk"), F.lit(True).alias("ctx")))
    x = df.select("*", F.explode(F.array_compact(F.array(own, prev, nxt))).alias("_c"))
    return x.select("*", F.col("_c.blk").alias("_blk"), F.col("_c.ctx").alias("_ctx")).drop("_c")


def dbscan_time(anomalies: DataFrame, eps_minutes: float = 5.0, min_pts: int = 3, key: str = "service", block_minutes: float = 60.0) -> DataFrame:
    """DBSCAN on time per service. In one dimension, cores within eps of each
    other form runs in time order, so clusters are gaps-and-islands over cores;
    a border point joins the nearest core on either side within eps (the
    smaller cluster id when both are).

    Neighbourhoods are counted in time blocks that carry, as context, the
    neighbouring blocks' rows within eps of their edge, and core runs are
    sessionised block-wise, so a busy service spreads over many tasks.
    """
    from opsight.operators.decision import incident_members

    eps = int(eps_minutes * 60_000_000)
    blk_us = max(int(block_minutes * 60_000_000), 2 * eps)
    base = anomalies.select("point_id", key, "ts")
    x = _with_neighbour_blocks(base, F.unix_micros("ts"), blk_us, eps)
    near = Window.partitionBy(key, "_blk").orderBy(F.unix_micros("ts")).rangeBetween(-eps, eps)
    counted = x.withColumn("_n", F.count("*").over(near)).filter(~F.col("_ctx")).drop("_blk", "_ctx")
    a = counted.withColumn("is_core", F.col("_n") >= min_pts).drop("_n")
    cores = a.filter("is_core")
    runs = incident_members(cores, eps_minutes, key, block_minutes)
    ids = runs.groupBy("incident_id").agg(F.min("point_id").alias("cluster_id"))
    cores = runs.join(ids, "incident_id").select("point_id", "cluster_id")
    j = a.join(cores, "point_id", "left")
    y = _with_neighbour_blocks(j, F.unix_micros("ts"), blk_us, eps)
    us = F.unix_micros("ts")
    w = Window.partitionBy(key, "_blk").orderBy("ts", "point_id")
    core_pos = F.when(F.col("is_core"), F.struct(us.alias("t"), F.col("cluster_id").alias("c")))
    before = F.last(core_pos, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(core_pos, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    y = y.withColumn("_b", before).withColumn("_a", after).filter(~F.col("_ctx"))
    cb = F.when(us - F.col("_b.t") <= F.lit(eps), F.col("_b.c"))
    ca = F.when(F.col("_a.t") - us <= F.lit(eps), F.col("_a.c"))
    border = F.least(cb, ca)
    return y.select(
        "point_id", key, "ts", "is_core", F.when(F.col("is_core"), F.col("cluster_id")).otherwise(border).alias("cluster_id")
    )


def kmeans_clusters(spark: SparkSession, rows: DataFrame, features: list[str], k: int = 8, seed: int = 42, max_rounds: int = 1000) -> DataFrame:
    """k-means with exact fixed-point laws: each centroid is the mean of its
    members and each row sits at its nearest centroid (ties to the lower id).

    Starts from MLlib's k-means||, then runs Lloyd rounds until no assignment
    changes; an emptied cluster is re-seeded at the row farthest from its
    centroid. ``k`` shrinks to the number of distinct feature rows. Raises if
    assignments still change after ``max_rounds``.

    ``rows`` are computed once and stored. A round is one pass over them, which
    compares each row's cluster under the centroids before and after.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    data = stored(rows.select("point_id", *[F.col(c).cast("double").alias(c) for c in features]), "kmeans")
    distinct = data.select(*features).distinct().limit(k).count()
    k = max(1, min(k, distinct))
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(data)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(vec)
    cents = [list(map(float, c)) for c in model.clusterCenters()]

    def nearest(cents) -> Column:
        """The squared distance to the nearest centroid, and which that is."""
        apart = [functools.reduce(lambda s, d: s + d, [(F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(features, at)]) for at in cents]
        return F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("cluster")) for i, d in enumerate(apart)]))

    before = None
    for _ in range(max_rounds):
        placed = data.withColumns({"_now": nearest(cents), "_before": F.lit(None) if before is None else nearest(before)["cluster"]})
        stats = placed.groupBy("_now.cluster").agg(
            *[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)], F.count_if(~F.col("_now.cluster").eqNullSafe(F.col("_before"))).alias("moved")
        ).collect()
        new = [None] * k
        for r in stats:
            new[r["cluster"]] = [float(r[f"m{i}"]) for i in range(len(features))]
        empty = [i for i in range(k) if new[i] is None]
        if empty:
            far = placed.orderBy(F.col("_now.d").desc()).limit(len(empty)).select(*features).collect()
            for i, r in zip(empty, far):
                new[i] = list(map(float, r))
        elif not any(r["moved"] for r in stats):
            break
        before, cents = cents, new
    else:
        raise RuntimeError(f"k-means did not settle in {max_rounds} rounds")
    return data.select("point_id", nearest(cents).alias("_now")).select("point_id", F.col("_now.cluster").alias("cluster"), F.sqrt("_now.d").alias("distance"))
