"""Knowledge base: clean text from wiki pages, heading chunks, metadata,
hashed TF-IDF vectors, retrieval (exact cosine, LSH, BM25 fusion), an entity
graph and its lookups.

Pages are independent documents of bounded size, so text work is done on each
row with built-in string and array functions; corpus statistics (document
frequencies, chunk counts) are Spark aggregates joined back.
"""

from __future__ import annotations

import html

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.common import stripped
from opsight.session import stored

DIM = 768
# Chunks and queries that meet in one task, at most about.
CHUNKS, QUERIES = 20_000, 5_000

HEADING = r"^#{1,3} "


def latest_versions(pages: DataFrame) -> DataFrame:
    """Each page's largest version; repeated rows count once."""
    w = Window.partitionBy("page_id").orderBy(F.col("version").desc())
    return pages.dropDuplicates(["page_id", "version"]).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def decoded(text: Column) -> Column:
    """Text with all named and numeric HTML entities as characters; no-break spaces become plain ones."""

    def decode(texts: pa.Array) -> pa.Array:
        return pa.array([t and html.unescape(t).replace("\xa0", " ") for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string")(text)


def html_to_text(body: Column) -> Column:
    """HTML to text lines: drops head, script, style, nav and footer-class
    elements; h1-h3 become '#'-prefixed lines; paragraphs, table rows and
    code blocks become lines; other tags are removed keeping their text;
    entities are decoded."""
    t = body
    t = F.regexp_replace(t, r"(?is)<head\b.*?</head\s*>", "")
    t = F.regexp_replace(t, r"(?is)<(script|style|nav)\b[^>]*>.*?</\1\s*>", "")
    t = F.regexp_replace(t, r"(?is)<(\w+)\b[^>]*\bclass\s*=\s*[\"']?footer[\"']?[^>]*>.*?</\1\s*>", "")
    t = F.regexp_replace(t, r"(?is)<pre\b[^>]*>(.*?)</pre\s*>", "\n```\n$1\n```\n")
    for n in (1, 2, 3):
        t = F.regexp_replace(t, rf"(?is)<h{n}\b[^>]*>(.*?)</h{n}\s*>", "\n" + "#" * n + " $1\n")
    t = F.regexp_replace(t, r"(?is)</t[dh]\s*>\s*<t[dh]\b[^>]*>", " | ")
    t = F.regexp_replace(t, r"(?is)</?(tr|p|br|table|div|li|ul|ol)\b[^>]*>", "\n")
    t = F.regexp_replace(t, r"(?s)<[^>]*>", "")
    return decoded(t)


def clean_lines(text: Column) -> Column:
    """Lines trimmed of white space, empty lines dropped."""
    lines = F.split(text, r"\r\n|\r|\n", -1)
    trimmed = F.transform(lines, stripped)
    return F.filter(trimmed, lambda l: l != "")


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per distinct (page_id, version): clean ``text`` and ``headings``."""
    p = pages.dropDuplicates(["page_id", "version"])
    raw = F.when(F.lower("format") == "html", html_to_text(F.col("body"))).otherwise(F.col("body"))
    out = p.select("page_id", "version", clean_lines(raw).alias("_lines"))
    heads = F.transform(
        F.filter("_lines", lambda l: l.rlike(HEADING)), lambda l: F.regexp_replace(l, r"^#{1,3} +", "")
    )
    return out.select("page_id", "version", F.array_join("_lines", "\n").alias("text"), heads.alias("headings"))


def chunk(texts: DataFrame, max_words: int = 200) -> DataFrame:
    """One chunk per heading section (lines before the first heading form a
    section with null heading); sections over ``max_words`` words are cut into
    consecutive pieces. ``chunk_no`` numbers a page's chunks from 0."""
    lines = texts.select("page_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    is_head = F.col("line").rlike(HEADING)
    w = Window.partitionBy("page_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.select(
        "page_id",
        "pos",
        "line",
        is_head.alias("_h"),
        F.sum(is_head.cast("int")).over(w).alias("sec"),
    )
    sec = lines.groupBy("page_id", "sec").agg(
        F.max(F.when(F.col("_h"), F.regexp_replace("line", r"^#{1,3} +", ""))).alias("section"),
        F.array_sort(F.collect_list(F.when(~F.col("_h"), F.struct("pos", "line")))).alias("_body"),
    )
    words = F.flatten(
        F.transform("_body", lambda s: F.filter(F.split(s["line"], r"(?U)\s+"), lambda x: x != ""))
    )
    sec = sec.select("page_id", "sec", "section", words.alias("_w"))
    sec = sec.filter(F.size("_w") > 0)
    pieces = sec.select(
        "page_id",
        "sec",
        "section",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.floor((F.size("_w") - 1) / max_words).cast("int")),
                lambda k: F.slice("_w", k * max_words + 1, max_words),
            )
        ).alias("piece", "_p"),
    )
    wc = Window.partitionBy("page_id").orderBy("sec", "piece")
    return pieces.select(
        "page_id",
        (F.row_number().over(wc) - 1).cast("int").alias("chunk_no"),
        "section",
        F.array_join("_p", " ").alias("text"),
        F.size("_p").cast("int").alias("words"),
    )


def doc_metadata(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Title, URL, author, update time, sorted labels, services mentioned
    (case-insensitive, in title or body) and linked page numbers."""
    svc = catalog.select(F.col("service").alias("_svc"))
    hay = F.lower(F.concat_ws("\n", F.col("title"), F.col("body")))
    mentions = latest.select("page_id", hay.alias("_hay")).join(svc, F.contains(F.col("_hay"), F.lower(F.col("_svc"))))
    services = mentions.groupBy("page_id").agg(F.array_sort(F.collect_set("_svc")).alias("services"))
    targets = F.regexp_extract_all(F.col("body"), F.lit(r"(?:href\s*=\s*[\"']|\]\()[^\"')\s]*/pages/(\d+)(?=[\"')])"), 1)
    links = F.array_sort(
        F.array_distinct(F.filter(F.transform(targets, lambda x: x.cast("bigint")), lambda x: x != F.col("page_id")))
    )
    base = latest.select(
        "page_id",
        "version",
        "space",
        "title",
        "url",
        "author",
        "updated_at",
        F.array_sort(F.array_distinct(F.coalesce("labels", F.array().cast("array<string>")))).alias("labels"),
        links.alias("links"),
    )
    j = base.join(services, "page_id", "left")
    return j.select(
        "page_id",
        "version",
        "space",
        "title",
        "url",
        "author",
        "updated_at",
        "labels",
        F.coalesce("services", F.array().cast("array<string>")).alias("services"),
        "links",
    )


def refresh_docs(pages: DataFrame) -> DataFrame:
    """Per (page, version): new for the first version, changed when the body
    differs from the previous version's, else unchanged."""
    p = pages.dropDuplicates(["page_id", "version"]).select("page_id", "version", F.sha2("body", 256).alias("_h"))
    w = Window.partitionBy("page_id").orderBy("version")
    p = p.select("page_id", "version", "_h", F.lag("version").over(w).alias("previous_version"), F.lag("_h").over(w).alias("_ph"))
    change = F.when(F.col("previous_version").isNull(), "new").when(F.col("_h") != F.col("_ph"), "changed").otherwise("unchanged")
    return p.select("page_id", "version", "previous_version", change.alias("change"), (change != "unchanged").alias("reprocess"))


def tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def token_bucket(tok: Column, dim: int = DIM) -> Column:
    """Hash bucket of a token: first 8 hex digits of its MD5, modulo ``dim``."""
    return (F.conv(F.substring(F.md5(tok), 1, 8), 16, 10).cast("bigint") % F.lit(dim)).cast("int")


def bucket_counts(docs: DataFrame, keys: list[str], text: str = "text", dim: int = DIM) -> DataFrame:
    """Term counts per document and hash bucket."""
    t = docs.select(*keys, F.explode(tokens(F.col(text))).alias("tok"))
    return t.groupBy(*keys, token_bucket(F.col("tok"), dim).alias("bucket")).agg(F.count("*").alias("tf"))


def idf_table(chunk_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Smoothed inverse document frequency per bucket: ln((N + 1) / (df + 1)) + 1."""
    n = chunk_counts.select(*keys).distinct().count()
    df = chunk_counts.groupBy("bucket").agg(F.count("*").alias("_df"))
    return df.select("bucket", (F.log(F.lit(float(n + 1)) / (F.col("_df") + 1)) + 1).alias("idf")), n


def sparse_weights(counts: DataFrame, idf: DataFrame, keys: list[str]) -> DataFrame:
    """Unit-length TF-IDF weights ``(keys, bucket, w)``; buckets unseen in the
    corpus get no weight."""
    j = counts.join(F.broadcast(idf), "bucket")
    j = j.withColumn("_w", F.col("tf") * F.col("idf"))
    norm = Window.partitionBy(*keys)
    j = j.withColumn("_n", F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(norm)))
    return j.select(*keys, "bucket", (F.col("_w") / F.col("_n")).alias("w"))


def dense(sparse: DataFrame, docs: DataFrame, keys: list[str], dim: int = DIM) -> DataFrame:
    """Dense float vectors from sparse weights; all zeros for documents without tokens."""
    g = sparse.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("bucket", "w"))).alias("_m"))
    j = docs.select(*keys).join(g, keys, "left")
    vec = F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: F.coalesce(F.element_at(F.coalesce(F.col("_m"), F.create_map().cast(f"map<int,double>")), i), F.lit(0.0)).cast("float"),
    )
    return j.select(*keys, vec.alias("embedding"))


def embed(chunks: DataFrame, dim: int = DIM, keys: tuple = ("page_id", "chunk_no"), corpus: DataFrame | None = None) -> DataFrame:
    """768-dimension hashed TF-IDF vector per chunk, scaled to unit length. Words are
    weighed by how few chunks of ``corpus`` have them, by default ``chunks`` itself."""
    keys = list(keys)
    counts = bucket_counts(chunks, keys, dim=dim)
    idf, _ = idf_table(counts if corpus is None else bucket_counts(corpus, keys, dim=dim), keys)
    return dense(sparse_weights(counts, idf, keys), chunks, keys, dim)


def incident_queries(past: DataFrame) -> DataFrame:
    """Search text per past incident: its title and symptoms joined by spaces."""
    return past.select("incident_id", F.concat_ws(" ", F.col("title"), F.array_join("symptoms", " ")).alias("text"))


def best_matches(queries: DataFrame, chunks: DataFrame, k: int, score: str, probe: int | None = None) -> DataFrame:
    """Candidates ``(incident_id, page_id, chunk_no, score)`` for the ``k`` chunks of largest
    positive score for each query: the sum, over the terms they share, of the term's
    weight in the query times its weight in the chunk.

    Both sides hold a row per term, with its weight ``w`` above 0. They are cut into
    pieces; each piece of one meets each piece of the other in one task, which looks up
    the chunks of each term and leaves ``k`` chunks per query, so pairs never leave a
    task. Scores are rounded, so equal texts tie however they were added up. With
    ``probe``, only chunks that have one of a query's ``probe`` heaviest terms count.
    """
    ck, term = ["page_id", "chunk_no"], next(c for c in chunks.columns if c not in ("page_id", "chunk_no", "w"))

    def vectors(rows: DataFrame, keys: list[str]) -> DataFrame:
        entries = F.sort_array(F.collect_list(F.struct((-F.col("w")).alias("w"), F.col(term).alias("term"))))
        return stored(rows.groupBy(*keys).agg(entries.alias("_v")).select(*keys, F.col("_v.term").alias("terms"), F.transform("_v.w", lambda w: -w).alias("w")), "search")

    docs, asked = vectors(chunks, ck), vectors(queries, ["incident_id"])
    parts, turns = (max(1, -(-side.count() // most)) for side, most in ((docs, CHUNKS), (asked, QUERIES)))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    docs = docs.select("*", F.pmod(F.xxhash64(*ck), F.lit(parts)).cast("int").alias("part"), every(turns).alias("turn"))
    asked = asked.select("*", every(parts).alias("part"), F.pmod(F.xxhash64("incident_id"), F.lit(turns)).cast("int").alias("turn"))

    def search(docs: pa.Table, asked: pa.Table) -> pa.Table:
        pages, numbers = docs["page_id"].to_numpy(), docs["chunk_no"].to_numpy()
        terms, wanted = (t["terms"].combine_chunks().flatten() for t in (docs, asked))
        known = pc.unique(wanted)
        # The chunks of each wanted term, one term after the other.
        at = pc.fill_null(pc.index_in(terms, value_set=known), len(known)).to_numpy(zero_copy_only=False)
        order = np.argsort(at, kind="stable")
        ends = np.searchsorted(at[order], np.arange(len(known) + 1))
        row = np.repeat(np.arange(len(docs)), docs["terms"].combine_chunks().value_lengths().to_numpy())[order]
        weight = docs["w"].combine_chunks().flatten().to_numpy()[order]
        place = pc.index_in(wanted, value_set=known).to_numpy(zero_copy_only=False)
        factor = asked["w"].combine_chunks().flatten().to_numpy()
        stops = np.cumsum(asked["terms"].combine_chunks().value_lengths().to_numpy())
        rows, query, scores = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        for n, (low, high) in enumerate(zip([0, *stops], stops)):
            total, reached = np.zeros(len(docs)), None
            for i in range(low, high):
                if i - low == probe:
                    reached = total > 0
                of_term = slice(ends[place[i]], ends[place[i] + 1])
                total[row[of_term]] += factor[i] * weight[of_term]
            near = np.round(total if reached is None else total * reached, 12)
            found = np.flatnonzero(near > 0)
            if len(found) > k:
                found = found[near[found] >= np.partition(near[found], -k)[-k]]
            best = found[np.lexsort((numbers[found], pages[found], -near[found]))[:k]]
            rows.append(best)
            query.append(np.full(len(best), n))
            scores.append(near[best])
        best = pa.array(np.concatenate(rows))
        return pa.table({
            "incident_id": asked["incident_id"].take(pa.array(np.concatenate(query))), "page_id": docs["page_id"].take(best),
            "chunk_no": docs["chunk_no"].take(best), score: np.concatenate(scores),
        })

    pieces = docs.groupBy("part", "turn").cogroup(asked.groupBy("part", "turn"))
    return pieces.applyInArrow(search, f"incident_id string, page_id bigint, chunk_no int, {score} double")


def nearest_chunks(queries: DataFrame, chunks: DataFrame, k: int, dim: int = DIM, probe: int | None = None) -> DataFrame:
    """Candidates ``(incident_id, page_id, chunk_no, similarity)`` for the ``k`` chunks of
    largest positive cosine to each query (see :func:`best_matches`)."""
    ck = ["page_id", "chunk_no"]
    counts = stored(bucket_counts(chunks, ck, dim=dim), "search")
    idf, _ = idf_table(counts, ck)
    asked = sparse_weights(bucket_counts(queries, ["incident_id"], dim=dim), idf, ["incident_id"])
    return best_matches(asked, sparse_weights(counts, idf, ck), k, "similarity", probe)


def top_k(scores: DataFrame, score: str, k: int, query: str = "incident_id") -> DataFrame:
    w = Window.partitionBy(query).orderBy(F.col(score).desc(), F.col("page_id"), F.col("chunk_no"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def vector_search(queries: DataFrame, chunks: DataFrame, k: int = 5) -> DataFrame:
    """Exact top-``k`` chunks by cosine per query (ties by page, then chunk)."""
    return top_k(nearest_chunks(queries, chunks, k), "similarity", k).select("incident_id", "rank", "page_id", "chunk_no", "similarity")


def keyword_matches(queries: DataFrame, chunks: DataFrame, k: int, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Candidates ``(incident_id, page_id, chunk_no, bm25)`` for the ``k`` chunks of largest
    positive BM25 over each query's distinct tokens (see :func:`best_matches`)."""
    ck = ["page_id", "chunk_no"]
    toks = chunks.select(*ck, tokens(F.col("text")).alias("_t")).withColumn("dl", F.size("_t"))
    stats = toks.agg(F.count("*").alias("n"), F.avg("dl").alias("avgdl")).first()
    post = stored(toks.select(*ck, "dl", F.explode("_t").alias("tok")).groupBy(*ck, "dl", "tok").agg(F.count("*").alias("tf")), "search")
    df = post.groupBy("tok").agg(F.count("*").alias("_df"))
    idf = F.log(1 + (F.lit(float(stats.n)) - F.col("_df") + 0.5) / (F.col("_df") + 0.5))
    asked = queries.select("incident_id", F.explode(F.array_distinct(tokens(F.col("text")))).alias("tok")).join(df, "tok")
    share = F.col("tf") * (k1 + 1) / (F.col("tf") + F.lit(k1) * (1 - b + b * F.col("dl") / F.lit(float(stats.avgdl or 1))))
    return best_matches(asked.select("incident_id", "tok", idf.alias("w")), post.select(*ck, "tok", share.alias("w")), k, "bm25")


def hybrid_search(queries: DataFrame, chunks: DataFrame, k: int = 5, depth: int = 50, rrf_k: int = 60) -> DataFrame:
    """Reciprocal-rank fusion of the BM25 and cosine rankings, each cut to ``depth``."""
    chunks = stored(chunks.select("page_id", "chunk_no", "text"), "search")
    kw = top_k(keyword_matches(queries, chunks, depth), "bm25", depth)
    vec = top_k(nearest_chunks(queries, chunks, depth), "similarity", depth)
    u = kw.select("incident_id", "page_id", "chunk_no", "rank").unionByName(
        vec.select("incident_id", "page_id", "chunk_no", "rank")
    )
    fused = u.groupBy("incident_id", "page_id", "chunk_no").agg(F.sum(1.0 / (F.lit(rrf_k) + F.col("rank"))).alias("fused"))
    return top_k(fused, "fused", k).select("incident_id", "rank", "page_id", "chunk_no", "fused")


def knowledge_graph(meta: DataFrame, catalog: DataFrame, edges: DataFrame, past: DataFrame, runbook_space: str = "RUNBOOKS") -> DataFrame:
    """Typed edges: service has_runbook / documented_in page, service owned_by
    team, service depends_on service, incident related_to_incident service."""
    ms = meta.select("page_id", "space", F.explode("services").alias("service"))
    pages = ms.select(
        F.lit("service").alias("src_type"),
        F.col("service").alias("src"),
        F.when(F.col("space") == runbook_space, "has_runbook").otherwise("documented_in").alias("rel"),
        F.lit("page").alias("dst_type"),
        F.col("page_id").cast("string").alias("dst"),
    )
    owned = catalog.select(
        F.lit("service").alias("src_type"), F.col("service").alias("src"), F.lit("owned_by").alias("rel"), F.lit("team").alias("dst_type"), F.col("team").alias("dst")
    )
    deps = edges.select(
        F.lit("service").alias("src_type"), F.col("caller").alias("src"), F.lit("depends_on").alias("rel"), F.lit("service").alias("dst_type"), F.col("callee").alias("dst")
    )
    rel = past.select(
        F.lit("incident").alias("src_type"),
        F.col("incident_id").alias("src"),
        F.lit("related_to_incident").alias("rel"),
        F.lit("service").alias("dst_type"),
        F.explode("affected_services").alias("dst"),
    )
    return pages.unionByName(owned).unionByName(deps).unionByName(rel).distinct()


def graph_lookup(graph: DataFrame, meta: DataFrame, past: DataFrame, catalog: DataFrame, n: int = 3) -> DataFrame:
    """Per catalog service: runbook page ids, up to ``n`` experts (authors of
    linked pages, most pages first) and its ``n`` latest related past incidents."""
    svc = catalog.select("service")
    docs = graph.filter(F.col("rel").isin("has_runbook", "documented_in")).select(
        F.col("src").alias("service"), "rel", F.col("dst").cast("bigint").alias("page_id")
    )
    runbooks = docs.filter(F.col("rel") == "has_runbook").groupBy("service").agg(
        F.array_sort(F.collect_set("page_id")).alias("runbooks")
    )
    authors = docs.select("service", "page_id").distinct().join(meta.select("page_id", "author"), "page_id").filter(
        F.col("author").isNotNull()
    )
    per = authors.groupBy("service", "author").agg(F.count("*").alias("_pages"))
    w = Window.partitionBy("service").orderBy(F.col("_pages").desc(), F.col("author"))
    experts = per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).groupBy("service").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "author"))), lambda s: s["author"]).alias("experts")
    )
    rel = graph.filter(F.col("rel") == "related_to_incident").select(F.col("dst").alias("service"), F.col("src").alias("incident_id"))
    rel = rel.join(past.select("incident_id", "opened_at"), "incident_id")
    wi = Window.partitionBy("service").orderBy(F.col("opened_at").desc(), F.col("incident_id"))
    recent = rel.withColumn("_r", F.row_number().over(wi)).filter(F.col("_r") <= n).groupBy("service").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "incident_id"))), lambda s: s["incident_id"]).alias("recent_incidents")
    )
    empty_s = F.array().cast("array<string>")
    j = svc.join(runbooks, "service", "left").join(experts, "service", "left").join(recent, "service", "left")
    return j.select(
        "service",
        F.coalesce("runbooks", F.array().cast("array<bigint>")).alias("runbooks"),
        F.coalesce("experts", empty_s).alias("experts"),
        F.coalesce("recent_incidents", empty_s).alias("recent_incidents"),
    )


def add_resolutions(past: DataFrame, latest_fb: DataFrame, pages: DataFrame) -> DataFrame:
    """Resolved past incidents with unrefuted causes, as new documents, unless
    the incident id already occurs in a page body.

    Ids have the form ``INC-<n>``; every ``INC-`` digit run in page bodies is
    expanded to all its digit prefixes, so substring occurrence becomes an
    equi-join instead of a scan of all (incident, page) pairs.
    """
    fb = latest_fb.select("incident_id", "root_cause_correct")
    cand = past.filter(F.col("resolution").isNotNull()).join(fb, "incident_id", "left").filter(
        F.col("root_cause_correct").isNull() | F.col("root_cause_correct")
    )
    found = pages.select(F.explode(F.regexp_extract_all("body", F.lit(r"INC-(\d+)"), 1)).alias("_d")).distinct()
    mentioned = found.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.length("_d")), lambda i: F.concat(F.lit("INC-"), F.substring("_d", 1, i)))).alias("incident_id")
    ).distinct()
    keep = cand.join(mentioned, "incident_id", "left_anti")
    text = F.concat(
        F.col("title"), F.lit(". Cause: "), F.coalesce("root_cause", F.lit("unknown")), F.lit(". Resolution: "), F.col("resolution")
    )
    return keep.select("incident_id", "service", text.alias("text"))


def vector_search_approx(queries: DataFrame, chunks: DataFrame, k: int = 5, probe: int = 8) -> DataFrame:
    """Approximate top-``k`` by cosine for large corpora.

    Candidates are the chunks sharing one of the query's ``probe`` heaviest
    buckets; common, low-weight buckets are never used to find candidates.
    Candidates are scored by their exact cosine over all shared buckets.
    """
    return top_k(nearest_chunks(queries, chunks, k, probe=probe), "similarity", k).select(
        "incident_id", "rank", "page_id", "chunk_no", "similarity"
    )
