"""Exact duplicates by digest, with frequent digests settled without a shuffle.

A Misra-Gries style frequent-items sketch names the digests that may be heavy. Their
counts and winners are then taken exactly, by partial aggregates, and broadcast;
all other digests meet in an ordinary shuffle, where groups are small because the
sketch misses no digest above its error bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.llm.corpus import numbered, stored, text_of

# Heavy digests that are broadcast at most, and items that the sketch tracks: no
# digest with more than about 1/3000 of all rows is missed.
HEAVY, TRACKED = 1000, 4096


def squeezed(text: Column) -> Column:
    """The text without ASCII white space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def group_by_digest(digests: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows ``(row, id, n_chars, digest)``.

    ``digests`` must be stored: it is read three times. The longest original text
    stays, then the smallest id (null last), then the first row.
    """
    top = digests.agg(F.expr(f"approx_top_k(digest, {HEAVY}, {TRACKED})").alias("top")).first()["top"] or []
    is_heavy = F.col("digest").isin([x["item"] for x in top if x["count"] > 1])
    place = [F.desc("n_chars"), F.asc_nulls_last("id"), F.asc("row")]
    best = F.min(F.struct(-F.col("n_chars"), F.isnull("id"), F.col("id").alias("id"), F.col("row").alias("row")))
    winners = digests.where(is_heavy).groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    settled = digests.join(F.broadcast(winners), "digest").select(
        "row", "id", "digest", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept")
    )
    group = Window.partitionBy("digest")
    rest = digests.where(~is_heavy).select(
        "row", "id", "digest",
        F.first("id").over(group.orderBy(*place)).alias("keep_id"),
        F.count("*").over(group).alias("group_size"),
        (F.row_number().over(group.orderBy(*place)) == 1).alias("kept"),
    )
    return settled.unionAll(rest)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they agree after ASCII white space is deleted; null counts
    as empty, and all empty texts are equal. Of rows repeated in full, one is kept.
    An empty table gives an empty result.
    """
    text = text_of(text_col)
    digests = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.char_length(text).alias("n_chars"), F.sha2(squeezed(text), 256).alias("digest")
        ),
        "digests",
    )
    return group_by_digest(digests).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the kept document of each group of equal texts only."""
    rows = numbered(docs)
    text = text_of(F.col("doc")[text_col])
    digests = stored(
        rows.select("row", F.col("doc")[id_col].alias("id"), F.char_length(text).alias("n_chars"), F.sha2(squeezed(text), 256).alias("digest")), "digests"
    )
    dropped = group_by_digest(digests).where("not kept").select("row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
