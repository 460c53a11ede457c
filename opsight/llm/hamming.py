"""Pairs of 64-bit fingerprints within a few bits, by the general pigeonhole principle.

The bits are split into parts with thresholds that add up to ``distance - parts + 1``:
two fingerprints within the distance then agree to within the threshold in at least
one part. Each fingerprint is probed in every part with all values within the
threshold, and pairs that meet are verified. Parts and thresholds only decide how
much work that takes, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64
# Cost of shuffling a probe, in verified candidates.
PROBE_COST = 20.0


def _bit_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((BITS, BITS))
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
        total += bits.T @ bits
    yield pa.record_batch({"products": pa.array([total.ravel()], pa.list_(pa.float64()))})


def bit_products(prints: DataFrame) -> np.ndarray:
    """How often bits i and j are both set, over all fingerprints: 64 x 64."""
    cells = prints.select("print").mapInArrow(_bit_products, "products array<double>").select(F.posexplode("products").alias("cell", "n"))
    found = cells.groupBy("cell").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BITS * BITS)
    for cell, n in found:
        out[cell] = n
    return out.reshape(BITS, BITS)


def group_bits(products: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Deal the bits to equally large parts, each grown from the bits that correlate with it most."""
    share = np.diag(products) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(products / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for k in range(parts):
        part = [left.pop(0)]
        while len(part) < (BITS + parts - 1 - k) // parts:
            part.append(left.pop(int(np.argmax(related[np.ix_(left, part)].sum(axis=1)))))
        out.append(sorted(part))
    return out


def part_costs(part: list[int], share: np.ndarray, rows: int, most: int) -> list[float]:
    """Estimated cost of a part for each threshold from -1 (not probed) to ``most``."""
    differ = [1.0]  # chance that a random pair differs in 0, 1, ... bits of the part
    for p in 2 * share[part] * (1 - share[part]):
        differ = [x * (1 - p) + y * p for x, y in zip([*differ, 0.0], [0.0, *differ])]
    near, probes = np.cumsum(differ), np.cumsum([comb(len(part), t) for t in range(most + 1)])
    return [0.0, *(PROBE_COST * rows * (1 + probes[t]) + rows**2 / 2 * near[t] for t in range(most + 1))]


def plan(products: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts with their thresholds, of least estimated cost over all numbers of parts."""
    share, found = np.diag(products) / max(rows, 1), []
    for parts in range(1, distance + 2):
        groups = group_bits(products, rows, parts)
        # best[s]: cost and thresholds of the parts so far, whose thresholds + 1 add up to s.
        best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            costs, grown = part_costs(group, share, rows, min(distance, 3)), {}
            for spent, (cost, chosen) in best.items():
                for t, more in enumerate(costs, start=-1):
                    if spent + t + 1 <= distance + 1:
                        grown[spent + t + 1] = min(grown.get(spent + t + 1, (np.inf, ())), (cost + more, (*chosen, t)))
            best = grown
        if distance + 1 in best:
            found.append((best[distance + 1][0], [(g, t) for g, t in zip(groups, best[distance + 1][1]) if t >= 0]))
    return min(found)[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """``(a, b)`` with a < b for all fingerprints at most ``distance`` bits apart.

    ``prints``: stored, one distinct non-null long ``print`` per row. A pair may come
    more than once.
    """
    products, rows = bit_products(prints), prints.count()
    index, probes = [], []
    for n, (bits, threshold) in enumerate(plan(products, rows, distance)):
        own = F.col("print").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        flips = [_signed(sum(1 << b for b in some)) for t in range(threshold + 1) for some in combinations(bits, t)]
        index.append(F.struct(F.lit(n).alias("part"), own.alias("key")))
        probes += [F.struct(F.lit(n).alias("part"), own.bitwiseXOR(F.lit(x)).alias("key")) for x in flips]
    left = prints.select(F.col("print").alias("a"), F.inline(F.array(*probes)))
    right = prints.select(F.col("print").alias("b"), F.inline(F.array(*index)))
    return left.join(right, ["part", "key"]).where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")
