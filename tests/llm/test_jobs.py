"""Corpus jobs on whole small tables against plain versions, and the pipeline's order."""

import hashlib
import os
import random
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from opsight.llm import jobs, mixing, secret_scan
from opsight.llm.corpus import stored

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def test_url_verdicts(spark, lake):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.url_verdicts(spark, lake).collect()}
    pages = spark.read.parquet(f"{lake}/pages.parquet").select("page_id", "url").collect()
    assert len(found) == len(pages)
    for page, url in pages:
        _, is_url, rest = (url or "").partition("://")
        rest = rest.split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = (host.lower(), slash + path) if is_url else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert found[page] == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_token_digests(spark, small_lake):
    model = sentencepiece.SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"))
    texts = dict(spark.read.parquet(f"{small_lake}/documents.parquet").select("doc_id", "text").collect())
    for r in jobs.token_digests(spark, small_lake).collect():
        ids = model.encode(texts[r.doc_id] or "", add_eos=True)
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


@pytest.mark.parametrize("seed", range(3))
def test_targets_equal_sharing_step_by_step(spark, seed):
    draw = random.Random(seed)
    sizes, weights = {f"s{n:02}": draw.choice([1, 10, 100, 1000]) * draw.randint(1, 9) for n in range(11)}, [5, 2, 1]
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows, weights, 3).collect()}
    weight = {s: weights[n % 3] for n, s in enumerate(sizes)}
    target, left = {}, dict(sizes)
    while left:
        share = (sum(sizes.values()) - sum(target.values())) / sum(weight[s] for s in left)
        full = [s for s in left if share * weight[s] >= 3 * sizes[s]]
        for s in full or list(left):
            target[s] = 3 * sizes[s] if full else share * weight[s]
            del left[s]
    assert found == pytest.approx(target)


def test_tokens_keep_the_order_of_the_mix(spark, small_lake):
    docs = spark.read.parquet(f"{small_lake}/documents.parquet")
    mixed = stored(mixing.mixed(docs, [5, 2, 1]).repartitionByRange(7, F.monotonically_increasing_id()), "mix")
    order = [r.doc_id for r in mixing.mixed(docs, [5, 2, 1]).select("doc_id").collect()]
    tokens = corpus_pipeline.tokenise(spark, mixed, small_lake).repartition(5)
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == order


def test_pipeline(spark, small_lake):
    out = corpus_pipeline.run(spark, small_lake)
    assert out.columns == ["position", "doc_id", "ids", "starts"]
    rows = out.toPandas()
    assert len(rows) and rows.position.map(lambda p: (p["part"], p["row"])).is_unique
    docs = spark.read.parquet(f"{small_lake}/documents.parquet")
    assert set(rows.doc_id) < {r.doc_id for r in docs.select("doc_id").collect()}


def test_secrets_beside_a_long_run_of_letters(spark):
    # An encoded image made up for the test.
    text = "https://a.example/x " + "aZ9+" * 250_000
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.spans == []
