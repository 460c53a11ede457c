"""Repeated lines: of a line that many documents share, one document keeps its copy.

Hashes of the lines are range-partitioned, with documents and positions in order behind
each, so that one pass over the sorted rows meets the copy that stays first. Lines that
make up a large share of all are known from a sketch; what decides about them is summed
up in parts and broadcast. Texts take no part in this: what comes back to a document is a
bitmap of the lines that it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.llm.corpus import compact_rows, frequent, stored, text_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def split_lines(text: Column) -> Column:
    """Lines of a text; an empty text is one empty line."""
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """What equal lines agree in: no blanks around them, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _repeats(lines: DataFrame, min_docs: int) -> DataFrame:
    """``(row, pos)`` of the stored ``lines`` that go."""
    hashes = ["line", "check"]
    common = F.col("line").isin(frequent(lines, "line"))
    ordered = lines.where(~common).repartitionByRange(*hashes).sortWithinPartitions(*hashes, F.desc("doc"), "pos")
    group = Window.partitionBy(*hashes)
    rare = ordered.withColumn("nth", F.dense_rank().over(group.orderBy(F.desc("doc")))).withColumn("docs", F.max("nth").over(group)).where(f"nth > 1 and docs >= {min_docs}")
    facts = lines.where(common).groupBy(*hashes).agg(F.max("doc").alias("keeper"), F.count_distinct("doc").alias("docs")).where(f"docs >= {min_docs}")
    often = lines.join(F.broadcast(facts), hashes).where("doc != keeper")
    return rare.select("doc.row", "pos").unionAll(often.select("doc.row", "pos"))


def _bitmaps(repeats: DataFrame) -> DataFrame:
    """``(row, keep)``: 64 lines to a number, a bit set for each line that stays; nothing after the last line that goes."""
    word = F.shiftright("pos", 6).alias("word")
    words = repeats.repartition("row").groupBy("row", word).agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("gone"))
    held = words.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("word", "gone"))).alias("held"))

    def filled(this: Column, n: Column) -> Column:
        before = F.when(n == 0, -1).otherwise(F.get("held", n - 1)["word"])
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), this["word"] - before - 1), F.array(F.bitwise_not(this["gone"])))

    return held.select("row", F.flatten(F.transform("held", filled)).alias("keep"))


def deduplicate_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_lines``, ``n_dropped``, ``text`` (the lines that stay).

    Lines are equal when they agree but for blanks at their ends and the case of A-Z. Of a
    line of ``min_chars`` code points or more that ``min_docs`` documents hold, only the
    document with the largest id keeps its copies, all of them. Null ids count as
    smallest; rows of the same id are documents of their own, the last of which keeps
    the line. A null text is one empty line; an empty table gives an empty result.
    """
    rows = compact_rows(docs)
    doc = F.col("doc")
    text = text_of(doc[text_col])
    key = line_key(F.col("line"))
    lines = stored(
        rows.select(F.struct(doc[id_col].alias("id"), "row").alias("doc"), F.posexplode(split_lines(text)).alias("pos", "line"))
        .where(F.char_length(key) >= min_chars)
        # Two unlike hashes together tell lines apart: 96 bits.
        .select("doc", "pos", F.xxhash64(key).alias("line"), F.crc32(key.cast("binary")).alias("check")),
        "lines",
    )
    # A bitmap is far smaller than its text, so those of a partition fit in memory.
    marked = rows.select("row", doc[id_col].alias("id"), text.alias("text")).join(_bitmaps(_repeats(lines, min_docs)).hint("shuffle_hash"), "row", "left")
    stays = lambda line, n: F.coalesce(F.getbit(F.get("keep", F.shiftright(n, 6)), n % 64), F.lit(1)) == 1
    every = split_lines(F.col("text"))
    gone = F.aggregate("keep", F.lit(0).cast("long"), lambda n, word: n + F.bit_count(F.bitwise_not(word)))
    return marked.select(
        F.col("id").alias(id_col), F.size(every).cast("long").alias("n_lines"), F.coalesce(gone, F.lit(0).cast("long")).alias("n_dropped"),
        F.when(F.isnull("keep"), F.col("text")).otherwise(F.array_join(F.filter(every, stays), "\n")).alias("text"),
    )
