"""Allow and block rules on URLs, resolved by a sorted sweep over reversed hosts.

``www.example.com`` becomes the key ``com.example.www.``, so a host and all its
subdomains form one interval of keys, and intervals of nested rules nest. Rules
are cut at their interval ends into segments that carry the stack of rules open
there; sorted together with the URLs, each URL takes the stack of the last
segment start before it, and the longest rule of the stack whose path fits wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.llm.corpus import shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Scheme up to the first "://", then host and path.
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host in lower case; empty for null or a text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path without query and fragment; empty where the URL has none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def rule_segments(rules: DataFrame) -> DataFrame:
    """``(key, stack)``: from each key on, the open rules until the next key.

    ``rules``: ``host``, ``path``, ``verdict``. Rules with a null or empty host
    are ignored, a null path counts as empty, repeated rules count once and, of
    equal rules with different verdicts, ``block`` holds.
    """
    rules = (
        rules.where("host <> ''")
        .groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.max("verdict").alias("verdict"))
    )
    nodes = rules.groupBy(host_key(F.col("host")).alias("key")).agg(
        F.collect_list(F.struct(F.concat("host", "path").alias("rule"), "path", "verdict", F.length("host").alias("depth"))).alias("own")
    )
    # The keys of a node's parents are its own leading labels.
    labels = F.split(F.expr("left(key, length(key) - 1)"), r"\.", -1)
    above = nodes.select(
        "key", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))).alias("parent")
    )
    stacks = (
        above.join(nodes.withColumnRenamed("key", "parent"), "parent")
        .groupBy("key")
        .agg(
            F.flatten(F.collect_list("own")).alias("stack"),
            F.flatten(F.collect_list(F.when(F.col("parent") != F.col("key"), F.col("own")))).alias("outer"),
        )
    )
    # "/" follows "." in code order: the first key after all subdomains.
    end = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    return stacks.select("key", "stack").unionAll(stacks.select(end, "outer"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict``.

    The longest fitting rule wins (of equal length, that with the longer host);
    where none fits, ``rule`` is null and ``default`` holds. Null URLs and texts
    that are no URL have an empty host and path and so fit no rule. Repeated rows
    are judged one by one; an empty table gives an empty result.

    URLs are dealt to sweeps by a hash of id and URL, so a host that holds most
    rows spreads over all of them; each sweep gets its own copy of the segments.
    """
    url = F.col(url_col)
    sweeps = 4 * shuffle_partitions(pages.sparkSession)
    urls = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path")).select(
        F.pmod(F.xxhash64("id", "host", "path"), F.lit(sweeps)).cast("int").alias("sweep"),
        host_key(F.col("host")).alias("key"), F.lit(1).alias("is_url"), "id", "host", "path",
    )
    starts = rule_segments(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("sweep"), "key", F.lit(0).alias("is_url"), "stack"
    )
    order = Window.partitionBy("sweep").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        urls.unionByName(starts, allowMissingColumns=True)
        .withColumn("open", F.last("stack", ignorenulls=True).over(order))
        .where("is_url = 1")
    )
    fits = F.filter("open", lambda r: F.startswith(F.col("path"), r["path"]))
    ranked = F.transform(fits, lambda r: F.struct(F.length(r["rule"]).alias("n"), r["depth"].alias("depth"), r["rule"].alias("rule"), r["verdict"].alias("verdict")))
    return swept.withColumn("best", F.array_max(ranked)).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
