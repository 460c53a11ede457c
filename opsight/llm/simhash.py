"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.llm.components import components
from opsight.llm.corpus import numbered, stored, text_of
from opsight.llm.hamming import near_pairs

SEED = 42
# Shingles hashed and counted at a time, so memory doesn't follow the longest text.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Bitwise majority of the XXH64 values of all word shingles, repeats included.

    A-Z count as a-z. A text of fewer words than ``shingle`` is one shingle, and a text
    without words has fingerprint 0. Signed, as Spark's long.
    """
    words = text.lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        count = min(BLOCK, total - at)
        runs = zip(*(words[at + k : at + k + count] for k in range(shingle))) if len(words) > shingle else [words]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), "<u8", count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint of a text column as a long; null counts as empty."""

    @F.arrow_udf("long")
    def each(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return each(text_of(text).cast("binary"))


def group_by_fingerprint(rows: DataFrame, distance: int) -> DataFrame:
    """Representative ``(first_id, first_row)`` of each of the rows' groups, by ``print``.

    ``rows``: stored ``(row, id, print)``. Equal fingerprints are one class, so copies
    never meet each other; only class representatives are linked.
    """
    first = F.min(F.struct(F.isnull("id").alias("missing"), F.col("id"), F.col("row")))
    classes = stored(rows.groupBy("print").agg(first.alias("first")), "fingerprints")
    roots = components(near_pairs(classes, distance))
    member = classes.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    groups = member.groupBy("root").agg(F.min("first").alias("of"))
    return member.join(groups, "root").select("print", F.col("of.id").alias("first_id"), F.col("of.row").alias("first_row"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that a document reaches over links, itself
    included (null only if the whole group has no id). All texts without words share
    fingerprint 0. An empty table gives an empty result.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("print")), "prints")
    return rows.join(group_by_fingerprint(rows, distance), "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("first_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id of each group only."""
    numbers = numbered(docs)
    rows = stored(numbers.select("row", F.col("doc")[id_col].alias("id"), fingerprints(F.col("doc")[text_col], shingle).alias("print")), "prints")
    kept = group_by_fingerprint(rows, distance).select(F.col("first_row").alias("row")).distinct()
    return numbers.join(kept, "row", "left_semi").select("doc.*")
