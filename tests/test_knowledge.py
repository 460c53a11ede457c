"""Page text extraction, chunking, vectors and search."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from opsight.operators import knowledge

# A small page made up for the test.
HTML = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<nav><a href="/home">Home</a></nav>
<h1>Runbook &amp; notes</h1><h2>Steps</h2><p>Restart the <b>pods</b>.</p>
<pre><code>kubectl rollout undo deploy/x</code></pre>
<table><tr><th>metric</th><th>limit</th></tr><tr><td>cpu</td><td>90</td></tr></table>
<p>See <a href="https://kb/pages/12">this</a>.</p>
<div class="footer">&copy; 2026</div></body></html>"""


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, version long, format string, body string")


def test_html_extraction(spark):
    out = knowledge.extract_text(_pages(spark, [(1, 1, "html", HTML)])).collect()[0]
    assert out.text.split("\n") == [
        "# Runbook & notes",
        "## Steps",
        "Restart the pods.",
        "```",
        "kubectl rollout undo deploy/x",
        "```",
        "metric | limit",
        "cpu | 90",
        "See this.",
    ]
    assert out.headings == ["Runbook & notes", "Steps"]


def test_entities_are_decoded(spark):
    body = "<p>caf&eacute; isn&rsquo;t &#8364;5 &#x1F600; a&nbsp;b&#160;c &amp;eacute; &lt;b&gt;</p>"
    pages = _pages(spark, [(1, 1, "html", body), (2, 1, "html", None), (3, 1, "markdown", "caf&eacute;")])
    text = {r.page_id: r.text for r in knowledge.extract_text(pages).collect()}
    assert text[1] == "café isn’t €5 😀 a b c &eacute; <b>"
    assert text[3] == "caf&eacute;"


def test_chunks_split_long_sections(spark):
    body = "intro words here\n# Title\n" + " ".join(f"w{i}" for i in range(450)) + "\n## Empty\n## Tail\nlast words"
    texts = knowledge.extract_text(_pages(spark, [(1, 1, "markdown", body)]))
    ch = knowledge.chunk(texts).orderBy("chunk_no").collect()
    assert [(c.chunk_no, c.section, c.words) for c in ch] == [(0, None, 3), (1, "Title", 200), (2, "Title", 200), (3, "Title", 50), (4, "Tail", 2)]
    assert ch[2].text.split()[0] == "w200"


def test_embeddings_unit_length(spark):
    chunks = spark.createDataFrame(
        [(1, 0, "cpu high on checkout"), (1, 1, "memory leak in cart"), (2, 0, "")], "page_id long, chunk_no int, text string"
    )
    vec = {(r.page_id, r.chunk_no): r.embedding for r in knowledge.embed(chunks).collect()}
    assert len(vec[(1, 0)]) == 768
    assert math.isclose(math.sqrt(sum(x * x for x in vec[(1, 0)])), 1.0, rel_tol=1e-6)
    assert all(x == 0 for x in vec[(2, 0)])


def test_search_finds_matching_chunk(spark):
    chunks = spark.createDataFrame(
        [(1, 0, "database deadlock on ledger writes"), (2, 0, "cache warming for media origin"), (3, 0, "pods restart loop")],
        "page_id long, chunk_no int, text string",
    )
    q = spark.createDataFrame([("INC-1", "ledger deadlock")], "incident_id string, text string")
    exact = knowledge.vector_search(q, chunks, 1).collect()
    approx = knowledge.vector_search_approx(q, chunks, 1).collect()
    fused = knowledge.hybrid_search(q, chunks, 1).collect()
    assert exact[0].page_id == approx[0].page_id == fused[0].page_id == 1
    assert math.isclose(exact[0].similarity, approx[0].similarity)


def test_refresh_detects_changes(spark):
    pages = _pages(spark, [(1, 1, "markdown", "a"), (1, 2, "markdown", "a"), (1, 3, "markdown", "b"), (1, 3, "markdown", "b")])
    got = [(r.version, r.change, r.reprocess) for r in knowledge.refresh_docs(pages).orderBy("version").collect()]
    assert got == [(1, "new", True), (2, "unchanged", False), (3, "changed", True)]


def test_search_in_pieces_finds_the_same(spark, monkeypatch):
    words = ["disk", "full", "node", "restart", "queue", "lag", "api", "slow"]
    texts = [" ".join(words[(n * k) % 8] for k in range(1, 5)) for n in range(60)]
    chunks = spark.createDataFrame([(n // 3, n % 3, t) for n, t in enumerate(texts)], "page_id long, chunk_no int, text string")
    queries = spark.createDataFrame([(f"i{n}", " ".join(words[n : n + 2])) for n in range(7)] + [("none", "unheard")], "incident_id string, text string")
    vectors = {(r.page_id, r.chunk_no): r.embedding for r in knowledge.embed(chunks).collect()}
    whole = {(r.incident_id, r["rank"]): tuple(r)[2:] for r in knowledge.vector_search(queries, chunks, 5).collect()}
    monkeypatch.setattr(knowledge, "CHUNKS", 9)
    monkeypatch.setattr(knowledge, "QUERIES", 2)
    assert {(r.incident_id, r["rank"]): tuple(r)[2:] for r in knowledge.vector_search(queries, chunks, 5).collect()} == whole
    # A query that is itself a chunk's text is that chunk's vector.
    own = spark.createDataFrame([("q", texts[5])], "incident_id string, text string")
    for r in knowledge.vector_search(own, chunks, 5).collect():
        cosine = sum(a * b for a, b in zip(vectors[1, 2], vectors[r.page_id, r.chunk_no]))
        assert math.isclose(r.similarity, cosine, abs_tol=1e-6)


def test_searches_move_no_pairs(spark, monkeypatch):
    """Each query shares a word with each chunk; what is left of a piece is ``k`` rows per query."""
    texts = [f"outage w{n % 7} w{n % 11} " + "pad " * (n % 5) for n in range(120)]
    chunks = spark.createDataFrame([(n, 0, t) for n, t in enumerate(texts)], "page_id long, chunk_no int, text string")
    asked = [f"outage w{n} w{n + 1} outage" for n in range(8)]
    queries = spark.createDataFrame([(f"i{n}", t) for n, t in enumerate(asked)], "incident_id string, text string")
    monkeypatch.setattr(knowledge, "CHUNKS", 50)
    monkeypatch.setattr(knowledge, "QUERIES", 3)
    found = knowledge.keyword_matches(queries, chunks, 4)
    assert found.count() == 3 * 8 * 4
    assert knowledge.nearest_chunks(queries, chunks, 4, probe=2).count() <= 3 * 8 * 4

    words = [t.split() for t in texts]
    mean = sum(map(len, words)) / len(words)

    def bm25(query, doc):
        total = 0.0
        for w in set(query.split()):
            held, tf = sum(w in d for d in words), doc.count(w)
            total += math.log(1 + (len(words) - held + 0.5) / (held + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        return total

    for r in knowledge.top_k(found, "bm25", 4).collect():
        best = sorted((-round(bm25(asked[int(r.incident_id[1:])], d), 9), n) for n, d in enumerate(words))[r["rank"] - 1]
        assert best[1] == r.page_id and math.isclose(-best[0], r.bm25, abs_tol=1e-8)
