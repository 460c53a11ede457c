"""Cross-entropy difference: how much more a text reads like a target than like the corpus.

Two models of words, each given the word before it, share one vocabulary: one is counted
over target texts, the other over all documents and brought to the target's size. A
document's score is the mean of the target model's loss less the corpus model's, over its
words.

Texts are packed into blocks of about half a million words. Blocks deal out their counts of
words and pairs by code, so each is summed up in one place, in one entry per block
however common it is, and get back the sums for what they hold. Nothing is brought
together in one task or on the driver, though the counts grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.corpus import shuffle_partitions, stored, text_of

# Words to a block, and entries that are summed up in one task, at most about.
WORDS, PART = 1 << 19, 1 << 20
# Counts that the less specific model is worth: of words for pairs, of the corpus for the target's words.
PAIRS_FROM_WORDS, TARGET_FROM_CORPUS = 10.0, 1000.0
# Bytes of a text taken at a time, so memory doesn't follow the longest text.
BYTES = 1 << 20
BLANK = re.compile(rb"[\x20\x09-\x0D]")
_LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C17
_STEP, _BACK = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ codes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return codes ^ codes >> np.uint64(31)


def word_codes(text: bytes) -> Iterator[np.ndarray]:
    """64-bit codes of a text's words, in stretches."""
    at = 0
    while at < len(text):
        blank = BLANK.search(text, at + BYTES)
        end = blank.start() if blank else len(text)
        letters = np.frombuffer(text, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff((letters != 32) & ((letters < 9) | (letters > 13)), prepend=False, append=False))
        # A word's hash is a polynomial of its bytes, taken from running sums over the stretch.
        powers = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(letters), base)]))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[letters] * powers(_STEP)[:-1])])
        yield _mixed((sums[edges[1::2]] - sums[edges[::2]]) * powers(_BACK)[edges[::2]])
        at = end


def _packed(numbers: np.ndarray) -> bytes:
    """Bytes by significance, which compress well where numbers are small."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _blocks(texts: DataFrame) -> DataFrame:
    """Texts ``(id, text)`` as stored blocks: each stretch of up to ``WORDS`` words with its document, and all words as numbers in a vocabulary."""
    id_type = texts.schema[0].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = doc = TaskContext.get().partitionId() << 32
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            vocabulary, words = np.unique(np.concatenate([codes for *_, codes in held]), return_inverse=True)
            columns = {
                "block": pa.array([block], pa.int64()), "doc": pa.array([[d for d, *_ in held]], pa.list_(pa.int64())),
                "id": pa.array([[i for _, i, _ in held]], pa.list_(kind)), "size": pa.array([[len(c) for *_, c in held]], pa.list_(pa.int64())),
                "vocabulary": pa.array([_packed(np.diff(vocabulary, prepend=np.uint64(0)))], pa.binary()),
                "words": pa.array([_packed(words.astype(np.uint32))], pa.binary()),
            }
            return pa.record_batch(columns)

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, text in zip(batch.column(0), batch.column(1)):
                doc += 1
                # Every stretch starts with code 0, the place before the first word.
                for codes in word_codes(text.as_py()) if len(text.as_py()) else [np.zeros(0, np.uint64)]:
                    held.append((doc, key.as_py(), np.concatenate([np.zeros(1, np.uint64), codes])))
                    size += len(codes) + 1
                    if size >= WORDS:
                        yield packed()
                        held, size, block = [], 0, block + 1
        if held:
            yield packed()

    schema = f"block long, doc array<long>, id array<{id_type}>, size array<long>, vocabulary binary, words binary"
    return stored(texts.mapInArrow(pack, schema), "blocks")


def _entries(vocabulary: bytes, words: bytes, bits: int) -> tuple[np.ndarray, ...]:
    """Words of a block, their pairs as numbers, the first ``bits`` of the codes of all words and pairs in order, that order, and how often each occurs."""
    known = np.cumsum(_unpacked(vocabulary, np.uint64), dtype=np.uint64)
    words = _unpacked(words, np.uint32)
    short = np.uint64(64 - bits)
    codes, pairs, times = np.unique(_mixed(known[np.roll(words, 1)] * _STEP + known[words] + np.uint64(1)) >> short, return_inverse=True, return_counts=True)
    codes = np.concatenate([known >> short, codes])
    order = np.argsort(codes, kind="stable")
    return words, pairs, codes[order], order, np.concatenate([np.bincount(words, minlength=len(known)), times])[order].astype(np.uint32)


def _dealt(blocks: DataFrame, parts: int, bits: int, target: bool) -> DataFrame:
    """Each block's counts, cut by code into ``parts``."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(len(batch))):
            _, _, codes, _, times = _entries(row["vocabulary"], row["words"], bits)
            cuts = np.searchsorted((codes >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
            held = [(p, slice(cuts[p], cuts[p + 1])) for p in np.flatnonzero(np.diff(cuts)).tolist()]
            yield pa.record_batch({
                "part": pa.array([p for p, _ in held], pa.int32()), "block": pa.array([row["block"]] * len(held), pa.int64()), "target": pa.array([target] * len(held)),
                "codes": pa.array([_packed(np.diff(codes[s], prepend=np.uint64(0))) for _, s in held], pa.binary()), "times": pa.array([_packed(times[s]) for _, s in held], pa.binary()),
            })

    return blocks.select("block", "vocabulary", "words").mapInArrow(deal, "part int, block long, target boolean, codes binary, times binary")


def _summed(part: pa.Table) -> pa.Table:
    """For each piece of a part that came from documents, the counts of its entries in all documents and in all targets."""
    target = part["target"].to_numpy()
    codes = [np.cumsum(_unpacked(c.as_py(), np.uint64), dtype=np.uint64) for c in part["codes"]]
    known, place = np.unique(np.concatenate(codes), return_inverse=True)
    places = np.split(place, np.cumsum([len(c) for c in codes])[:-1])
    sums = np.zeros((2, len(known)), np.int64)
    for of, at, times in zip(target.astype(int), places, part["times"]):
        np.add.at(sums[of], at, _unpacked(times.as_py(), np.uint32))
    mine = part.filter(pa.array(~target))
    back = [[_packed(sums[of, at]) for at, other in zip(places, target) if not other] for of in (0, 1)]
    return pa.table({"block": mine["block"], "part": mine["part"], "everywhere": pa.array(back[0], pa.binary()), "wanted": pa.array(back[1], pa.binary())})


def _own(doc: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """For each word or pair, how often its own document holds it."""
    _, place, times = np.unique(doc * (int(entry.max()) + 1) + entry, return_inverse=True, return_counts=True)
    return times[place]


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens`` (words), ``loss_difference``.

    ``target`` has one column of texts. The lower the difference, the more a document
    reads like them. A document's own words don't count in the corpus model that judges
    it, and words that neither another document nor the target holds are no evidence:
    they count as 0. Texts without words have a null difference; null texts count as
    empty. Texts over ``BYTES`` are cut between words, and no word is judged by one
    before the cut. Repeated rows are scored one by one; an empty table gives an empty result.
    """
    blocks = _blocks(docs.select(F.col(id_col).alias("id"), text_of(text_col).cast("binary").alias("text")))
    wanted = _blocks(target.select(F.lit(0).alias("id"), text_of(target.columns[0]).cast("binary").alias("text")))
    length = F.aggregate("size", F.lit(0).cast("long"), lambda total, n: total + n - 1)
    total, of_target = (x.agg(F.sum(length)).first()[0] or 0 for x in (blocks, wanted))
    parts = max(shuffle_partitions(docs.sparkSession), (total + of_target) // PART + 1)
    share = min(1.0, of_target / max(total, 1))
    # Codes are as long as the corpus needs for one word or pair in 65,000 at most to share another's.
    bits = min(64, 16 + max(16, (total + of_target).bit_length() + 1))
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(block: pa.Table, sums: pa.Table) -> pa.Table:
        block, sums = block.to_pylist()[0], sums.sort_by("part")
        words, pairs, _, order, _ = _entries(block["vocabulary"], block["words"], bits)
        everywhere, in_target = np.zeros((2, len(order)))
        for counts, column in ((everywhere, "everywhere"), (in_target, "wanted")):
            counts[order] = np.concatenate([_unpacked(s.as_py(), np.int64) for s in sums[column]])
        stretch = np.repeat(np.arange(len(block["size"])), block["size"])
        doc = np.unique(block["doc"], return_inverse=True)[1][stretch]
        pair, before = pairs + int(words.max()) + 1, np.roll(words, 1)
        own = _own(doc, words)
        # Every word has one after it, the next text's start at the end of a text, so its count is also that of its pairs.
        others, after = everywhere[words] - own, everywhere[before] - np.roll(own, 1)
        corpus_word = np.maximum(others, 1) / max(total, 1)
        target_word = (in_target[words] + TARGET_FROM_CORPUS * corpus_word) / (of_target + TARGET_FROM_CORPUS)
        # Counts are brought to the target's size, so that neither model is surer only because it has read more.
        corpus = (share * (everywhere[pair] - _own(doc, pair)) + PAIRS_FROM_WORDS * corpus_word) / (share * after + PAIRS_FROM_WORDS)
        loss = np.log(corpus) - np.log((in_target[pair] + PAIRS_FROM_WORDS * target_word) / (in_target[before] + PAIRS_FROM_WORDS))
        first = np.concatenate([[0], np.cumsum(block["size"])[:-1]]).astype(int)
        loss[first] = 0
        loss[(others <= 0) & (in_target[words] == 0)] = 0
        return pa.table({
            "doc": pa.array(block["doc"], pa.int64()), "id": pa.array(block["id"], kinds[0]),
            "n": pa.array(np.array(block["size"]) - 1, pa.int64()), "loss": pa.array(np.add.reduceat(loss, first)),
        })

    kinds = [blocks.limit(0).select(F.explode("id")).toArrow().schema.field(0).type]
    sums = _dealt(blocks, parts, bits, False).unionAll(_dealt(wanted, parts, bits, True)).groupBy("part").applyInArrow(_summed, "block long, part int, everywhere binary, wanted binary")
    scored = blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(score, f"doc long, id {id_type}, n long, loss double")
    of_docs = scored.groupBy("doc").agg(F.first("id").alias("id"), F.sum("n").alias("n"), F.sum("loss").alias("loss"))
    return of_docs.select(F.col("id").alias(id_col), F.col("n").alias("n_tokens"), F.try_divide("loss", "n").alias("loss_difference"))
