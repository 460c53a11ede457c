"""Ranked lexical search of all documents for many queries at once.

Queries share terms, so terms are summed up along a graph: what several queries hold
together becomes a node, whose partial score is worked out once for each document and
then used by all of them. Documents are read once per block of queries, and each task
keeps only the best documents of each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from opsight.llm.corpus import stored, text_of
from opsight.session import scratch_path

# Terms of the queries that are answered together, repeats included; a longer query is a block of its own.
TERMS = 1 << 15
# Bytes of a text cut into words at a time, and partial scores held at a time.
BLOCK, CELLS = 1 << 20, 1 << 22
# Stands for a null id, which comes last.
LAST = (1 << 63) - 1
# Letters in lower case, digits and all of non-ASCII characters stay; the rest separates.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text, in blocks, so memory doesn't follow the longest text."""
    text, at = text.translate(_FOLDED), 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def shared_sums(queries: list[list[int]], size: int) -> tuple[list[np.ndarray], list[list[int]]]:
    """Rewrite sums of nodes 0 to ``size`` so that what queries share is added up once.

    Returns rounds of new nodes, numbered on from ``size``, each as the pair of nodes that
    it adds, and the queries in these terms. Terms of many queries stand first in each,
    so that shared ones are neighbours; in each round, neighbours that occur again
    elsewhere become a node.
    """
    held = Counter(node for query in queries for node in set(query))
    queries = [sorted(query, key=lambda node: (-held[node], node)) for query in queries]
    rounds = []
    while True:
        again = {pair for pair, times in Counter(pair for query in queries for pair in zip(query, query[1:])).items() if times > 1}
        if not again:
            return rounds, queries
        made: dict[tuple[int, int], int] = {}
        for n, query in enumerate(queries):
            queries[n], at = [], 0
            while at < len(query):
                pair = tuple(query[at : at + 2])
                queries[n].append(made.setdefault(pair, size + len(made)) if pair in again else query[at])
                at += 1 + (pair in again)
        rounds.append(np.array(list(made)))
        size += len(made)


def _blocks(queries: DataFrame) -> Iterator[list[tuple[Row, list[bytes]]]]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        words = [word for part in terms(row[1].encode()) for word in part]
        if block and size + len(words) > TERMS:
            yield block
            block, size = [], 0
        block.append((row, words))
        size += len(words)
    if block:
        yield block


def _counted(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """``(id, n, terms, times)``: all terms of each document, and how often it holds each known one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held = [], []
            for text in batch.column(1):
                size, found = 0, Counter()
                for block in terms(text.as_py()):
                    size += len(block)
                    found.update(map(known.get, block))
                found.pop(None, None)
                sizes.append(size)
                held.append(found)
            yield pa.record_batch({
                "id": batch.column(0), "n": pa.array(sizes, pa.int64()),
                "terms": pa.array([list(f) for f in held], pa.list_(pa.int32())), "times": pa.array([list(f.values()) for f in held], pa.list_(pa.int64())),
            })

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<long>")


def _best(counted: DataFrame, queries: list[list[int]], size: int, k: int) -> DataFrame:
    """``(query, id, score)``: for each query, the best documents of each task."""
    docs, words = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * holding.get(term, 0) + 1))) for term in range(size)])
    rounds, sums = shared_sums(queries, size)
    nodes = size + sum(map(len, rounds))
    parts, starts = np.concatenate(sums), np.cumsum([0] + [len(s) for s in sums[:-1]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, of = np.zeros((len(sums), k), np.int64), np.full((len(sums), k), LAST)
        step = max(1, CELLS // (nodes + len(parts)))
        for batch in (b.slice(at, step) for b in batches for at in range(0, len(b), step)):
            ids, n = (batch.column(c).to_numpy() for c in (0, 1))
            term, times = (batch.column(c).flatten().to_numpy() for c in (2, 3))
            doc = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
            length = 75 + 25 * n * docs // words
            partial = np.zeros((nodes, len(ids)), np.int64)
            partial[term, doc] = weight[term] * (10**9 * times // (1000 * times + 12 * length[doc]))
            at = size
            for pairs in rounds:
                partial[at : at + len(pairs)] = partial[pairs[:, 0]] + partial[pairs[:, 1]]
                at += len(pairs)
            total = np.add.reduceat(partial[parts], starts)
            hopeful = total >= np.maximum(best[:, -1:], 1)
            for query in np.flatnonzero(hopeful.any(axis=1)):
                found = np.concatenate([best[query], total[query, hopeful[query]]])
                held = np.concatenate([of[query], ids[hopeful[query]]])
                order = np.lexsort((held, -found))[:k]
                best[query], of[query] = found[order], held[order]
        query, place = np.nonzero(best)
        yield pa.record_batch({"query": pa.array(query, pa.int64()), "id": pa.array(of[query, place]), "score": pa.array(best[query, place])})

    return counted.where("size(terms) > 0").mapInArrow(score, "query long, id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query: the query's id, ``rank``, ``id_col``, ``score``.

    ``queries`` has two columns, id and text. Terms are runs of letters, digits and
    non-ASCII characters, A-Z in lower case. A document's score sums, over the query's
    terms with repeats, the term's rarity times its saturated count, damped by the
    document's length (BM25 in whole numbers); only scores above 0 count. Equal scores go
    by smaller id, null last. Null and empty texts have no terms. Repeated documents and
    repeated queries each count as their own; without documents or queries there are no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), text_of(text_col).cast("binary").alias("text"))
    asked = queries.select(queries[queries.columns[0]], text_of(queries[queries.columns[1]]))
    name = asked.schema[0]
    path = scratch_path(spark, "found")
    schema = StructType([name]).add("rank", "integer").add(id_col, "long").add("score", "long")
    spark.createDataFrame([], schema).write.parquet(path)
    for block in _blocks(asked):
        number: dict[bytes, int] = {}
        block = [(row[0], [number.setdefault(word, len(number)) for word in words]) for row, words in block if words]
        if not block:
            continue
        counted = stored(_counted(texts, number), "terms")
        names = spark.createDataFrame([(n, row) for n, (row, _) in enumerate(block)], StructType([StructField("query", LongType()), StructField("name", name.dataType)]))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        found = _best(counted, [words for _, words in block], len(number), k).withColumn("rank", place).where(F.col("rank") <= k)
        # As many rows as the block has queries.
        found.join(F.broadcast(names), "query").select(
            F.col("name").alias(name.name), "rank", F.nullif("id", F.lit(LAST)).alias(id_col), "score"
        ).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
