"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, run through up to
``repeats`` times. A document's virtual finish time is the source's running word
count divided by the source's target, so at time 1 every source has given its
target and the whole budget is spent: sorted by finish time, the mix ends there.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from opsight.llm.corpus import numbered, stored, text_of

# The queue of a source is cut into this many stretches of the shuffled order, each
# summed up by a task of its own, so one source can hold most documents.
STRETCH_BITS = 10


@F.arrow_udf(LongType())
def _words(text: pa.Array) -> pa.Array:
    # Of bytes, split() takes the six ASCII white-space characters.
    return pa.array([len(t.as_py().split()) for t in text], pa.int64())


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space."""
    return _words(text_of(text).cast("binary"))


def source_targets(sizes: DataFrame, weights: list[float], repeats: int) -> DataFrame:
    """Add ``target`` to one row ``(source, source_size)`` per source.

    Sources in order take the weights in turn. The budget is the sum of all sizes; a
    target stops at ``repeats`` times its source, and the excess goes to the others by
    weight. With sources in order of limit to weight, the level that the budget
    reaches is the highest of what each one would get if all before it were full.
    """
    turn = (F.row_number().over(Window.orderBy("source")) - 1) % len(weights)
    rows = sizes.withColumns({"weight": F.array(*map(F.lit, weights))[turn].cast("double"), "limit": F.col("source_size") * float(repeats)})
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    after, everything = filled.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    full = F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit")
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - full) / F.sum("weight").over(after))
    return rows.withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight"))).drop("weight", "limit", "level")


def queue(rows: DataFrame, weights: list[float], repeats: int) -> DataFrame:
    """Finish times of stored rows ``(row, id, source, size)``.

    Adds ``source_size``, ``target`` and ``times``: the virtual finish times, one for
    each time that the mix takes the document.
    """
    # A struct orders null sources last and joins them like any other.
    source = F.struct(F.isnull("source").alias("missing"), F.coalesce("source", F.lit("")).alias("name"))
    dealt = F.xxhash64(F.lit("mix"), "id")
    docs = rows.select("row", "id", source.alias("source"), "size", dealt.alias("dealt"), F.shiftrightunsigned(dealt, 64 - STRETCH_BITS).alias("stretch"))
    stretches = docs.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    targets = source_targets(stretches.groupBy("source").agg(F.sum("words").alias("source_size")), weights, repeats)
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words").join(targets, "source")
    order = Window.partitionBy("source", "stretch").orderBy("dealt", "id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.sum("size").over(order)
    ends = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda n: n * F.col("source_size") + F.col("end"))
    # The last document of a source is taken if that brings the source nearer to its target.
    times = F.transform(F.filter(ends, lambda e: e - F.col("size") / 2 <= F.col("target")), lambda e: F.try_divide(e, "target"))
    return docs.join(starts, ["source", "stretch"]).withColumn("end", end).select(
        "row", "id", "size", "source_size", "target", times.alias("times")
    )


def mix_sources(
    docs: DataFrame, weights: list[float], repeats: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """What a mix takes: ``id_col``, ``size``, ``source_size``, ``target``, ``taken``.

    ``size`` counts words and ``taken`` the words that the mix takes of the document,
    repeats included. Sources take ``weights`` in turn in code-point order, null last.
    Each source misses its target by at most half of its last document. The
    shuffled order comes from the id, so reruns agree. Null and empty texts have size
    0; repeated rows count one by one; an empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
        ),
        "sizes",
    )
    return queue(rows, weights, repeats).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.coalesce(F.size("times"), F.lit(0))).alias("taken")
    )


def mixed(docs: DataFrame, weights: list[float], repeats: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix: each document as often as taken, in order of finish time.

    Documents without words are left out.
    """
    rows = numbered(docs)
    doc = F.col("doc")
    sizes = stored(rows.select("row", doc[id_col].alias("id"), doc[source_col].alias("source"), word_count(doc[text_col]).alias("size")), "sizes")
    taken = queue(sizes, weights, repeats).where("size > 0").select("row", F.explode("times").alias("time"))
    # What is taken grows with the corpus, so it is never broadcast.
    return rows.join(taken.hint("merge"), "row").orderBy("time", "row").select("doc.*")
