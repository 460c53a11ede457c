"""Document quality without labels: heuristic labellers, reconciled and generalised.

Each labeller votes good or bad on what it can see, or abstains. Expectation
maximisation over the votes of all documents estimates how far each can be trusted
and gives every pattern of votes a chance of being good; these chances train a
linear scorer on hashed trigrams and hashed levels of the labellers' measures.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from opsight.functions.common import hash_unit
from opsight.llm.bytegrams import DIMENSIONS, logistic, profile
from opsight.llm.corpus import text_of

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(rb"!#$%&*+<=>@[\]^_`{|}~", np.uint8))
_CLUTTER = np.array([b < 128 and not chr(b).isalnum() and not chr(b).isspace() for b in range(256)])
_ENDS = (b".", b"!", b"?", b".\"", b":")
# Measure: from which level it votes bad, if ever, and in which range it votes good.
LABELLERS = {
    "capitals": (0.3, (0.0, 0.2)),  # share of A-Z among ASCII letters
    "symbols": (0.03, (0.0, 0.015)),  # share of symbols among bytes
    "clutter": (0.15, (0.0, 0.12)),  # share of bytes that are no letter, digit or white space
    "repeats": (0.3, (0.0, 0.05)),  # share of words equal to the word before
    "runs": (1.0, (0.0, 0.0)),  # whether a word stands five times in a row
    "sentences": (None, (0.02, 0.6)),  # share of words that end a sentence
}
LEVELS = 16


def measures(data: bytes) -> np.ndarray:
    """Values of the labellers' measures, each between 0 and 1."""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, small = counts[65:91].sum(), counts[97:123].sum()
    words = data.split()
    n, repeated = max(len(words), 1), bytes(map(eq, words, words[1:]))
    return np.array([
        capitals / max(capitals + small, 1),
        counts[_SYMBOLS].sum() / max(len(data), 1),
        counts[_CLUTTER].sum() / max(len(data), 1),
        sum(repeated) / n,
        float(b"\1" * 4 in repeated),
        sum(map(bytes.endswith, words, [_ENDS] * len(words))) / n,
    ])


def votes(values: np.ndarray) -> list[int]:
    """1 for good, 0 for bad, 2 for no opinion, by labeller."""
    return [0 if bad and v >= bad else 1 if low <= v <= high else 2 for v, (bad, (low, high)) in zip(values, LABELLERS.values())]


def reconcile(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Chance that documents with each pattern of votes are good.

    ``patterns``: one row of votes each. A document is good or has one of as many
    kinds of fault as there are labellers, since a text full of repeated words looks
    fine to one that counts capitals. Starts from the kinds that were voted for, then
    alternates between how each labeller votes on each kind and what the votes say
    of each pattern, until nothing changes.
    """
    bad = patterns == 0
    faulty = bad.any(axis=1, keepdims=True)
    kinds = np.where(faulty, 0.9 * bad / np.maximum(bad.sum(axis=1, keepdims=True), 1), 0.1 / patterns.shape[1])
    share = np.hstack([np.where(faulty, 0.1, 0.9), kinds])
    voted = (patterns[:, :, None] == np.arange(3)).astype(float)
    for _ in range(rounds):
        weight = share * counts[:, None]
        rates = (np.einsum("pc,pvk->cvk", weight, voted) + 0.01) / (weight.sum(axis=0)[:, None, None] + 0.03)
        log = np.log(weight.sum(axis=0) + 0.01) + np.einsum("pvk,cvk->pc", voted, np.log(rates))
        last, share = share, np.exp(log - log.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        if np.abs(last - share).max() < 1e-9:
            break
    return share[:, 0]


def features(data: bytes) -> np.ndarray:
    """Hashed trigrams, and the level of each measure as one more hashed feature."""
    row = profile(data)
    for n, value in enumerate(measures(data)):
        row[(n * LEVELS + min(int(np.sqrt(value) * LEVELS), LEVELS - 1)) * 2654435761 % DIMENSIONS] += 0.5
    return row


@F.arrow_udf(StringType())
def _pattern(text: pa.Array) -> pa.Array:
    return pa.array(["".join(map(str, votes(measures(t.as_py())))) for t in text], pa.string())


@F.arrow_udf(BinaryType())
def _features(text: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py()).tobytes() for t in text], pa.binary())


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = 4000) -> np.ndarray:
    """Weights of the linear scorer.

    Labellers are judged over all documents; the scorer is trained on about ``rows``
    of them, half from each side of the verdict, chosen by a hash of the id.
    """
    text = text_of(text_col)
    counts = docs.select(_pattern(text.cast("binary")).alias("pattern")).groupBy("pattern").count().orderBy("pattern").collect()
    if not counts:
        return np.zeros(DIMENSIONS + 1, np.float32)
    numbers = np.array([r[1] for r in counts], float)
    chance = reconcile(np.array([list(map(int, r[0])) for r in counts]), numbers)
    share = {r[0]: rows / 2 / max(numbers[(chance >= 0.5) == (c >= 0.5)].sum(), 1) for r, c in zip(counts, chance)}
    drawn = docs.select(hash_unit("quality", F.xxhash64(F.col(id_col), text)).alias("draw"), text.cast("binary").alias("text"))
    drawn = drawn.where(F.col("draw") < max(share.values())).select("draw", _pattern("text").alias("pattern"), "text")
    levels = F.create_map(*[F.lit(x) for item in share.items() for x in item])
    sample = drawn.where(F.col("draw") < levels[F.col("pattern")]).select("pattern", _features("text").alias("row")).toPandas()
    if sample.empty:
        return np.zeros(DIMENSIONS + 1, np.float32)
    labels = dict(zip((r[0] for r in counts), chance))
    return logistic(np.frombuffer(b"".join(sample["row"]), np.float32).reshape(len(sample), -1), sample["pattern"].map(labels).to_numpy(np.float32))


def scores(text: Column, weights: np.ndarray) -> Column:
    """Chance from 0 to 1 that a text is good; 0 for null and for texts without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = (features(data) @ weights[:-1] + weights[-1] if (data := t.as_py()).strip() else -np.inf for t in texts)
        return pa.array(1 / (1 + np.exp(-np.fromiter(found, float, len(texts)))))

    return score(text_of(text).cast("binary"))


def classify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: ``id_col``, ``quality`` from 0 to 1, ``kept`` (at least ``least``).

    Repeated rows are scored one by one; an empty table gives an empty result.
    """
    scored = docs.select(F.col(id_col), scores(F.col(text_col), fit(docs, id_col, text_col)).alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= least)


def good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` without the documents that :func:`classify` rejects."""
    return docs.where(scores(F.col(text_col), fit(docs, id_col, text_col)) >= least)
