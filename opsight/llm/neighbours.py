"""Nearest vectors by cosine: an inverted index whose lists are scanned dimension by dimension.

Vectors are scaled to length 1 and rotated at random, so any few of their dimensions
estimate the whole distance. A list is scanned in blocks of columns, and after each
block candidates go whose distance so far can't well end below that of the nearest
ones found. What survives is scored exactly on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.common import hash_unit
from opsight.llm.corpus import stored

# Rows that fit the lists' centres, at most; and lists, at most.
SAMPLE, LISTS = 20_000, 1024
# Candidates and queries that meet in one task, at most about.
CANDIDATES, QUERIES = 20_000, 2_000
# Columns read between tests, candidates read in full first, and standard errors by which a partial distance must exceed the limit.
COLUMNS, FIRST, ERRORS = 16, 64, 2.1


def usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means."""
    rows, draw = unit(sample), np.random.default_rng(7)
    middle = rows[draw.choice(len(rows), min(lists, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (rows @ middle.T).argmax(axis=1)
        total = np.zeros_like(middle)
        np.add.at(total, nearest, rows)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        middle = np.where(length > 1e-12, total / np.maximum(length, 1e-12), middle)
    return middle


def cosines(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Row by row, so equal vectors score the same wherever they stand."""
    return (rows * query).sum(axis=1) / np.sqrt((rows * rows).sum(axis=1)) / np.sqrt((query * query).sum())


def scan(rows: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the rotated unit ``rows`` (one column per row of the array) that may be among the k nearest."""
    size = len(query)
    first = ((rows[:, :FIRST] - query[:, None]) ** 2).sum(axis=0)
    limit = np.partition(first, k - 1)[k - 1] if len(first) >= k else np.inf
    left, so_far = np.arange(rows.shape[1]), np.zeros(rows.shape[1])
    for at in range(0, size, COLUMNS):
        block = slice(at, at + COLUMNS)
        so_far = so_far + ((rows[block][:, left] - query[block, None]) ** 2).sum(axis=0)
        read = min(at + COLUMNS, size)
        slack = (1 + ERRORS / np.sqrt(read)) ** 2 if read < size else 1 + 1e-9
        keep = so_far * size / read <= limit * slack + 1e-12
        left, so_far = left[keep], so_far[keep]
    if len(left) > k:  # all of them now have whole distances; ties stay
        left = left[so_far <= np.partition(so_far, k - 1)[k - 1] * (1 + 1e-9) + 1e-12]
    return left


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, probed: float = 0.7, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest others of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` marks the query rows; every other row is a candidate, as are queries
    for each other. Each query is compared within the share ``probed`` of the lists
    whose centres are nearest. Equal scores go by smaller id. Vectors that are null or
    zero, hold null or non-finite components, or are not as long as the most common
    length take no part. Rows that share the query's id count as its own. With fewer
    than ``k`` candidates, all of them found are returned; an empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    lengths = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if lengths is None:
        return empty
    size, total = lengths
    good = good.where(F.size("vector") == size)
    sample = good.select("vector", hash_unit("centres", "id", F.col("id")).alias("draw")).where(F.col("draw") < 1.5 * SAMPLE / total)
    middle = centres(_matrix(sample.orderBy("draw").limit(SAMPLE).select("vector").toArrow()["vector"]), min(LISTS, max(1, round(total**0.5))))
    probes = max(1, round(probed * len(middle)))
    turned = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]

    @F.arrow_udf("array<int>")
    def lists(column: pa.Array, asks: pa.Array) -> pa.Array:
        near = unit(_matrix(column)) @ middle.T
        home = near.argmax(axis=1)
        return pa.array([np.argpartition(-row, probes - 1)[:probes].tolist() if ask else [own] for row, own, ask in zip(near, home.tolist(), asks.to_pylist())], pa.list_(pa.int32()))

    index = stored(good.select("id", "vector", "asks", lists("vector", F.lit(False)).getItem(0).alias("list")), "lists")
    queries = stored(index.where("asks").select("id", "vector", F.explode(lists("vector", F.lit(True))).alias("list")), "queries")
    # One list may hold most rows: its candidates and its queries are cut into pieces,
    # and each piece of one meets each piece of the other.
    pieces = (
        index.groupBy("list").agg(F.ceil(F.count("*") / CANDIDATES).alias("parts"))
        .join(queries.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).alias("turns")), "list")
    )
    cut = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    candidates = index.join(F.broadcast(pieces), "list").select("id", "vector", "list", cut("parts").alias("part"), every("turns").alias("turn"))
    asking = queries.join(F.broadcast(pieces), "list").select("id", "vector", "list", every("parts").alias("part"), cut("turns").alias("turn"))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(rows) and len(queries):
            ids, plain = rows["id"].to_numpy(), _matrix(rows["vector"])
            columns = np.ascontiguousarray((unit(plain) @ turned).T)
            asked = _matrix(queries["vector"])
            for own, query, rotated in zip(queries["id"].to_pylist(), asked, unit(asked) @ turned):
                # One more than asked for: the query itself may be among them.
                near = scan(columns, rotated, k + int((ids == own).sum()))
                near = near[ids[near] != own]
                score = cosines(plain[near], query)
                best = np.lexsort((ids[near], -score))[:k]
                found += zip([own] * len(best), ids[near][best].tolist(), score[best].tolist())
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, zip(*found), (pa.int64(), pa.int64(), pa.float64()))))) if found else none

    none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    keys = ["list", "part", "turn"]
    found = candidates.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
