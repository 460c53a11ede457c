"""Secrets in texts: sure patterns, and weak ones that count only in company.

A password-like assignment, a cloud access key or a long hexadecimal run is reported
wherever it stands. A user name, an unlabelled 40-character key or an endpoint says
little alone; such a candidate is reported only when the parts that complete a
credential stand within the same scope of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.llm.corpus import text_of

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind: role in a credential, text that any match holds, pattern, test on the match.
# The assignment's value needs 6 characters; a shorter match still uses up its text.
BASE = {
    "assign": ("secret", None, rf"(?i)(password|passwd|secret|token|api_?key){_VALUE}", lambda m, value: F.length(value) >= 6),
    "access": ("identifier", "AKIA", r"(AKIA[A-Z0-9]{16,})", None),
    "hex": ("secret", None, r"([0-9a-f]{24,})", None),
}
# A scheme is short, so a long run of letters isn't read again from each of them.
WEAK = {
    "user": ("identifier", None, rf"(?i)\b(username|user|login|client_id|account){_VALUE}", lambda m, value: F.length(value) >= 3),
    "key": (
        "secret", None, r"(?<![A-Za-z0-9+/=])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])",
        lambda m, value: m.rlike("[a-z]") & m.rlike("[A-Z]") & m.rlike("[0-9]"),
    ),
    "endpoint": ("endpoint", "://", r"""([A-Za-z][A-Za-z0-9+.-]{0,30}://[^\x20\x09-\x0D"'<>]+)""", None),
}
KINDS = {**BASE, **WEAK}
ORDER = {kind: n for n, kind in enumerate(KINDS)}


def _matches(text: Column, kind: str) -> Column:
    """Per match of ``kind``: its number, the text length before it since the last match, its own length, and whether it passes."""
    _, needle, pattern, test = KINDS[kind]
    between, groups = F.split(text, pattern, -1), 2 if "(?i)" in pattern else 1
    found = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m, n: F.struct(
            F.lit(kind).alias("kind"), n.alias("n"), F.length(F.get(between, n)).alias("gap"), F.length(m).alias("size"),
            (test(m, F.regexp_extract(m, pattern, groups)) if test else F.lit(True)).alias("passes"),
        ),
    )
    # Most texts have no match, which one look shows.
    return F.when(F.contains(text, F.lit(needle)) if needle else F.rlike(text, F.lit(pattern)), found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 300) -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, an array of ``(start, order, kind, end)``.

    Offsets count code points, the end is exclusive, spans come by start and then in
    the order of ``KINDS``. Matches of one kind don't overlap, those of two kinds may.
    The weak kinds are kept if at most ``reach`` characters away there is, for an
    identifier, a secret; for a secret, an identifier; for an endpoint, both. What
    counts is the gap between two spans, however long they are. Null and
    empty texts have no spans, repeated rows are scanned one by one, and an empty
    table gives an empty result.

    The nearest matches come from running extremes over the positions, so the work
    grows with the number of matches, also in a text that is full of them.
    """
    empty = F.array().cast("array<struct<kind:string,n:int,gap:int,size:int,passes:boolean>>")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    matches = F.concat(*[F.coalesce(_matches(F.col("text"), kind), empty) for kind in KINDS])
    found = rows.select("row", "id", F.explode_outer(matches).alias("m")).select("row", "id", "m.*")
    ends = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0))
    placed = found.withColumn("end", ends).withColumn("start", F.col("end") - F.col("size"))
    before, after = (Window.partitionBy("row").orderBy(start).rangeBetween(Window.unboundedPreceding, 0) for start in (F.asc("start"), F.desc("start")))
    role, order = (F.create_map(*[F.lit(x) for kind in KINDS for x in (kind, of[kind])])[F.col("kind")] for of in ({k: v[0] for k, v in KINDS.items()}, ORDER))

    def near(wanted: str) -> Column:
        # Of the spans that start no later, the one that reaches furthest is nearest; of the others, the first.
        of_role = lambda edge: F.when(F.col("passes") & (F.col("role") == wanted), F.col(edge))
        last_end, next_start = F.max(of_role("end")).over(before), F.min(of_role("start")).over(after)
        return F.coalesce(last_end >= F.col("start") - reach, F.lit(False)) | F.coalesce(next_start <= F.col("end") + reach, F.lit(False))

    linked = placed.withColumns({"role": role, "order": order}).withColumns({"by_id": near("identifier"), "by_secret": near("secret")})
    complete = (
        F.col("kind").isin(list(BASE))
        | (F.col("role") == "identifier") & F.col("by_secret")
        | (F.col("role") == "secret") & F.col("by_id")
        | (F.col("role") == "endpoint") & F.col("by_id") & F.col("by_secret")
    )
    span = F.when(F.col("passes") & complete, F.struct("start", "order", "kind", "end"))
    return linked.groupBy("row").agg(F.first("id").alias(id_col), F.array_sort(F.collect_list(span)).alias("spans")).drop("row")
