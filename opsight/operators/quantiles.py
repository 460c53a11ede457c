"""Exact percentiles without gathering a group's rows in one place.

Spark's exact ``percentile`` merges every distinct value of a group in one buffer. Here
rows are first reduced to counts per value, in parts before the shuffle; a running sum over
the sorted values then finds those at the wanted ranks. Sorting spills to disk, so no
group has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str], value: str, qs: list[float], continuous: bool = True) -> DataFrame:
    """Percentiles ``p_<i>`` of ``value`` per ``keys`` group, for each fraction in ``qs``;
    nulls are ignored.

    Continuous percentiles interpolate between the two nearest values. Others are the
    smallest value that at least that share of the group doesn't exceed.
    """
    counts = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull()).groupBy(*keys, "_v").agg(F.count("*").alias("_c"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumns({"_upto": F.sum("_c").over(group.orderBy("_v")), "_n": F.sum("_c").over(group)})

    def at(rank):
        """The value at a rank counted from 0."""
        return F.min(F.when(F.col("_upto") > rank, F.col("_v")))

    found = []
    for i, q in enumerate(qs):
        place = (F.col("_n") - 1) * F.lit(float(q)) if continuous else F.greatest(F.ceil(F.col("_n") * F.lit(float(q))) - 1, F.lit(0))
        low, high, part = at(F.floor(place)), at(F.ceil(place)), F.first(place - F.floor(place))
        found.append((low + part * (high - low)).alias(f"p_{i}"))
    return ranked.groupBy(*keys).agg(*found)
