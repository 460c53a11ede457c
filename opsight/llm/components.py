"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.corpus import stored


def _stars(links: DataFrame) -> DataFrame:
    """One round: every node passes its neighbours on to the smallest among them."""
    ends = links.unionAll(links.select("b", "a"))
    least = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
    large = ends.where("b > a").join(least, "a").select(F.col("to").alias("a"), "b").distinct()
    least = large.groupBy("b").agg(F.min("a").alias("to"))
    small = large.join(least, "b").where("a > to").select(F.col("to").alias("a"), F.col("a").alias("b"))
    return small.unionAll(least.select(F.col("to").alias("a"), "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots themselves.

    ``links`` has two columns of comparable type; ``root`` is the smallest node that
    ``node`` reaches. Links may repeat and run either way; links from a node to
    itself and links with a null end are ignored. Alternates between linking larger
    neighbours and smaller ones to the smallest known node until each component is a
    star; every round is a stored table.
    """
    a, b = links.columns
    now = stored(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(f"`{a}` is not null and `{b}` is not null and a < b").distinct(), "links")
    state = None
    while (last := state) != (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        if last is None and not state[0]:
            break
        now = stored(_stars(now), "links")
    return now.select(F.col("b").alias("node"), F.col("a").alias("root"))
