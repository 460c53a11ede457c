"""Line de-duplication, ranked search and vector codes against plain versions on small made-up tables."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsight.llm import corpus, line_dedup, ranked_search, vector_codes
from opsight.llm.corpus import with_group_sum

BLANK = " \t\n\x0b\x0c\r"
lowered = lambda s: re.sub("[A-Z]+", lambda m: m[0].lower(), s)


def plain_lines(docs: list[tuple[int, str | None]], min_chars: int, min_docs: int) -> dict:
    holders = defaultdict(set)
    key = lambda line: lowered(line.strip(BLANK))
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    gone = lambda doc, line: len(key(line)) >= min_chars and len(holders[key(line)]) >= min_docs and max(holders[key(line)]) != doc
    found = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        stay = [line for line in lines if not gone(doc, line)]
        found[doc] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    return found


def odd_documents() -> list[tuple[int, str | None]]:
    draw = random.Random(2)
    shared = [f"  Shared Line number {n} É\t" for n in range(12)] + ["short", "", "\x0b Shared Line number 3 É"]
    docs = [(n, "\n".join(draw.choices([*shared, f"only in document {n} here"], k=draw.randint(1, 200)))) for n in range(60)]
    return [*docs, (60, None), (61, ""), (62, "\n"), (63, "x" * 500_000 + "\nshared line number 1 É"), (64, "SHARED LINE NUMBER 2 É\n" * 30_000)]


@pytest.mark.parametrize("heavy", [0, 1000])
def test_repeated_lines(spark, monkeypatch, heavy):
    docs = odd_documents()
    if not heavy:  # every line takes the way through the sorted ranges
        monkeypatch.setattr(line_dedup, "frequent", lambda rows, column: [])
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, row string, line int").repartition(5)
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.deduplicate_lines(table).collect()}
    assert found == plain_lines(docs, 20, 3)
    assert line_dedup.deduplicate_lines(table.where("doc_id < 0")).count() == 0


def plain_search(docs, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text or ""))
    counts = {doc: Counter(terms(text)) for doc, text in docs}
    length = {doc: c.total() for doc, c in counts.items()}
    n_docs, words = sum(n > 0 for n in length.values()), sum(length.values())
    held = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            score = 0
            for t in terms(text):
                if c[t]:
                    m = 75 + 25 * length[doc] * n_docs // words
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score]
    return sorted(found)


@pytest.mark.parametrize("together", [1 << 15, 40])
def test_ranked_search(spark, monkeypatch, together):
    monkeypatch.setattr(ranked_search, "TERMS", together)
    monkeypatch.setattr(ranked_search, "CELLS", 3000)
    draw = random.Random(4)
    vocabulary = [f"w{int(draw.paretovariate(0.8))}É" for _ in range(400)]
    text = lambda n: draw.choice(" -\n\0").join(draw.choices(vocabulary, k=n)).upper()
    docs = [(n, text(draw.randint(0, 80))) for n in range(300)]
    docs += [(300 + n, docs[n % 3][1]) for n in range(40)] + [(400, None), (401, ""), (402, "-- \0"), (403, "w1É " * 600_000)]
    items = [(n, text(draw.randint(1, 20))) for n in range(30)] + [(30, ""), (31, None), (32, "nowhere"), (33, docs[5][1] * 2)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(4)
    asked = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_search.search(table, asked, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 7)
    assert ranked_search.search(table.where("doc_id < 0"), asked).count() == ranked_search.search(table, asked.where("item_id < 0")).count() == 0


def test_shared_sums_keep_each_sum():
    draw = random.Random(6)
    queries = [draw.choices(range(30), k=draw.randint(1, 40)) for _ in range(50)]
    rounds, sums = ranked_search.shared_sums([list(q) for q in queries], 30)
    parts = [Counter([n]) for n in range(30)]
    for pairs in rounds:
        parts += [parts[a] + parts[b] for a, b in pairs]
    assert [sum((parts[n] for n in s), Counter()) for s in sums] == [Counter(q) for q in queries]
    assert sum(map(len, sums)) + sum(map(len, rounds)) < 0.8 * sum(map(len, queries))


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    ids = sorted(vectors)
    whole = np.array([[math.floor(256 * x) for x in vectors[i]] for i in ids]).reshape(len(ids), parts, -1)
    books = whole[:entries].swapaxes(0, 1).copy()
    distances = lambda: ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        codes = distances().argmin(axis=2)
        for part in range(parts):
            for entry in range(len(books[part])):
                mine = whole[codes[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(axis=0) // len(mine)
    return {i: (bytes(c.tolist()), int(e)) for i, c, e in zip(ids, distances().argmin(axis=2), distances().min(axis=2).sum(axis=1))}, books


def test_vector_codes(spark):
    draw = np.random.default_rng(3)
    vectors = {n: (draw.integers(-3, 4, 12) / draw.choice([16, 64, 3])).astype(np.float32).tolist() for n in range(700)}
    vectors[3] = vectors[5] = vectors[300]  # equal entries and repeated vectors
    vectors[9] = [1e30, *vectors[9][1:]]
    nan, inf = float("nan"), float("inf")
    odd = [(-1, None), (-2, []), (-3, [nan] * 12), (-4, [inf] + [0.0] * 11), (-5, [None] + [0.0] * 11), (-6, [1.0, 2.0])]
    table = spark.createDataFrame([(*v, v[0] % 3 or None, 7) for v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, label int, code int").repartition(4)
    codes, books = vector_codes.compress(table, parts=4, entries=16, keep=("label",))
    vectors[9] = [vector_codes.LARGEST / 256, *vectors[9][1:]]
    want, want_books = plain_codes(vectors, 4, 16, 2)
    rows = codes.collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in rows} == want and len(rows) == len(want)
    assert (books == want_books).all() and all(r.label == (r.vec_id % 3 or None) for r in rows)
    few, books = vector_codes.compress(table.where("vec_id in (1, 2, -1)"), parts=5)
    assert {r.error for r in few.collect()} == {0} and books.shape == (5, 2, 3)
    assert vector_codes.compress(table.where("vec_id < 0 and vec_id > -6"))[0].count() == 0


def test_sums_of_groups(spark):
    rows = spark.createDataFrame([(n, None if n % 4 == 0 else n if n % 4 == 1 else n % 4, n) for n in range(8000)], "id int, label int, error int")
    sums = Counter()
    for r in rows.collect():
        sums[r.label] += r.error
    found = with_group_sum(corpus.stored(rows, "rows"), "label", "error", "total").collect()
    assert len(found) == 8000 and all(r.total == sums[r.label] for r in found)
