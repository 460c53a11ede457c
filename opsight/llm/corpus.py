"""Row identity and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from opsight.session import scratch_path

# A word is a maximal run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Frequent values that are handled apart at most, and values that the sketch tracks.
HEAVY, TRACKED = 1000, 4096


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Cuts lineage: later stages, and retries after a lost executor, start from the
    files instead of from the inputs.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as rows ``(row, doc)``: a unique, lasting key and all columns in a struct.

    Rows keep their identity even when ids repeat or are null, and operator columns
    can't clash with the table's own. Rows of files are known by file and position;
    rows from elsewhere are numbered and stored.
    """
    doc = F.struct("*").alias("doc")
    try:
        return docs.select(F.struct("_metadata.file_path", "_metadata.row_index").alias("row"), doc)
    except AnalysisException:
        return stored(docs.select(F.monotonically_increasing_id().alias("row"), doc), "rows")


def compact_rows(docs: DataFrame) -> DataFrame:
    """As :func:`numbered`, with the hash of the file's path in place of the path: for keys stored many times."""
    rows = numbered(docs)
    if isinstance(rows.schema["row"].dataType, LongType):
        return rows
    return rows.select(F.struct(F.xxhash64("row.file_path").alias("file"), "row.row_index").alias("row"), "doc")


def frequent(rows: DataFrame, column: str) -> list:
    """Values that may fill a large share of ``rows``, ``HEAVY`` at most.

    They come from a frequent-items sketch that misses no value of more than about one in
    3,000 rows, so the groups of all others are small.
    """
    top = rows.agg(F.expr(f"approx_top_k({column}, {HEAVY}, {TRACKED})").alias("top")).first()["top"] or []
    return [x["item"] for x in top if x["count"] > 1]


def join_groups(rows: DataFrame, facts: DataFrame, group: str) -> DataFrame:
    """Join stored ``rows`` to what is known of their ``group``; null is a group like others.

    ``facts`` are stored too, with a row ``(of, members, ...)`` per group. Groups of more
    than a thousandth of all rows, fewer than a thousand, are broadcast; the others meet
    in a shuffle.
    """
    total = facts.agg(F.sum("members")).first()[0] or 0
    same = F.col(group).eqNullSafe(F.col("of"))
    large = F.broadcast(facts.where(F.col("members") > total / 1000))
    small = facts.where(F.col("members") <= total / 1000)
    return rows.join(large, same).unionAll(rows.join(large, same, "left_anti").join(small, same)).drop("of", "members")


def with_group_sum(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` summed over all of the stored ``rows`` with equal ``group``."""
    return join_groups(rows, stored(rows.groupBy(F.col(group).alias("of")).agg(F.sum(value).alias(name), F.count("*").alias("members")), "sums"), group)


def place_in_files() -> Column:
    """Where a row stands in a table read from files: the number of its file, then the row in it.

    Spark numbers the files of a sorted table in order, so sorting by this gives back the
    order in which the table was written.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return F.struct(part.alias("part"), F.col("_metadata.row_index").alias("row"))


def text_of(col: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
