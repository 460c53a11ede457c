"""Column helpers: stable hash draws, severity order, latest rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Severity grades from mildest to worst.
SEVERITIES = ["low", "medium", "high", "critical"]


def hash_unit(*parts) -> Column:
    """A uniform draw in [0, 1) from the first 8 hex digits of an MD5 digest.

    ``parts`` are joined by ':' before hashing, so a draw depends only on the
    row's own values (seed, id, purpose) and never on partitioning.
    """
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    text = cols[0] if len(cols) == 1 else F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text.cast("string")), 1, 8), 16, 10).cast("double") / F.lit(
        4294967296.0
    )


def severity_rank(col) -> Column:
    """1 for low up to 4 for critical; null for anything else."""
    c = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    expr = F.when(c == "low", 1)
    for i, name in enumerate(SEVERITIES[1:], start=2):
        expr = expr.when(c == name, i)
    return expr


def severity_name(rank_col) -> Column:
    """Inverse of :func:`severity_rank`."""
    r = F.col(rank_col) if isinstance(rank_col, str) else rank_col
    expr = F.when(r == 1, "low")
    for i, name in enumerate(SEVERITIES[1:], start=2):
        expr = expr.when(r == i, name)
    return expr


def stripped(col) -> Column:
    """The text without white space at its ends. The end is matched only where no white
    space stands before, so the time taken follows the length of the text."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"(?U)^\s+|(?<!\s)\s+\z", "")


def micros(col) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def minutes_between(later, earlier) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(60_000_000.0)


def seconds_between(later, earlier) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(1_000_000.0)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order`` (a total order)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
