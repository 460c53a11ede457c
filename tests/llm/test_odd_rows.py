"""Every operator on nulls, empty and long texts, repeated rows, empty tables and clashing column names."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from opsight.llm import exact_dedup, language_id, lm_scoring, mixing, neighbours, quality, secret_scan, sentencepieces, simhash, url_filters

SCHEMA = "doc_id long, text string, lang string, source string, row int, digest string, size int, id string, print int, stretch string, doc string"
CLASH = (1, "x", 2, "y", 3, "z", "d")
TEXTS = [
    (1, "The river ran past the old mill and the children watched it go.", "en", "a"),
    (1, "The river ran past the old mill and the children watched it go.", "en", "a"),
    (2, "Der Fluss lief an der alten Muehle vorbei und die Kinder sahen zu.", "de", None),
    (3, "", None, "b"),
    (4, None, "en", "b"),
    (None, "Short.", "en", "a"),
    (5, " \t\n ", "en", ""),
    (6, "word " * 300_000, "en", "a"),
    (7, "漢字 😀 ▁ \u0000", "ja", "c"),
]


def model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


OPERATORS = {
    "exact": exact_dedup.exact_duplicates,
    "near": simhash.near_duplicates,
    "secrets": secret_scan.find_secrets,
    "mix": lambda d: mixing.mix_sources(d, [5, 2, 1]),
    "quality": quality.classify,
    "tokens": lambda d: sentencepieces.encode_texts(d, model()),
    "likeness": lambda d: lm_scoring.cross_entropy_difference(d, d.where("lang = 'en'").select("text")),
    "language": lambda d: d.select("doc_id", language_id.predictions(F.col("text"), language_id.fit(d)).alias("found")),
}
FILTERS = {
    "exact": exact_dedup.without_duplicates,
    "near": simhash.without_near_duplicates,
    "quality": quality.good_documents,
    "mix": lambda d: mixing.mixed(d, [5, 2, 1]),
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*t, *CLASH) for t in TEXTS], SCHEMA).repartition(3)


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(docs, name):
    found = sorted((r["doc_id"] or 0 for r in OPERATORS[name](docs).collect()))
    assert found == sorted(t[0] or 0 for t in TEXTS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(docs, name):
    assert OPERATORS[name](docs.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_the_columns_of_documents(docs, name):
    out = FILTERS[name](docs)
    assert out.columns == docs.columns
    rows = {tuple(r) for r in docs.collect()}
    assert all(tuple(r) in rows for r in out.collect())
    assert FILTERS[name](docs.where("doc_id < 0")).count() == 0


def test_copies_of_a_row_leave_one(spark, docs, tmp_path):
    docs.write.parquet(f"file://{tmp_path}/docs")
    for rows in (docs, spark.read.parquet(f"file://{tmp_path}/docs")):
        for keep in (exact_dedup.without_duplicates, simhash.without_near_duplicates):
            assert keep(rows).where("doc_id = 1").count() == 1
            assert keep(rows).where("doc_id in (2, 6, 7)").count() == 3


def test_odd_urls(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/x/", "allow"), (None, "/", "block"), ("", "/", "block"), ("b.org", None, "block")], "host string, path string, verdict string")
    urls = [None, "", "no url", "http://A.net/x/1?q", "http://w.a.net/y", "http://xa.net/x/", "http://net", "s://b.org", "http://c.b.org/#z", "http://a.net/x/1?q"]
    pages = spark.createDataFrame([(n, u, "h") for n, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules).collect()}
    assert found[0] == found[1] == found[2] == ("", "", None, "allow")
    assert found[3] == found[9] == ("a.net", "/x/1", "a.net/x/", "allow")
    assert found[4] == ("w.a.net", "/y", "net/", "block") and found[5][2] == "net/"
    assert found[6] == ("net", "", None, "allow")
    assert found[7][2:] == found[8][2:] == ("b.org", "block")
    assert url_filters.judge_urls(pages.where("page_id < 0"), rules).count() == 0
    assert url_filters.judge_urls(pages, rules.where("host = 'none'")).count() == len(urls)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0]), (10, [])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, list string")
    found = neighbours.nearest(vectors, F.col("vec_id") == 0, k=5, probed=1.0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 1.0), (2, 1.0), (3, 0.0)]
    assert neighbours.nearest(vectors.where("vec_id = 4"), F.col("vec_id") == 0).count() == 0
