"""Corpus jobs with their production settings: ``job(spark, lake_root) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm import (
    exact_dedup, language_id, line_dedup, lm_scoring, mixing, neighbours, quality, ranked_search, secret_scan, sentencepieces, simhash, url_filters, vector_codes,
)
from opsight.llm.corpus import stored, with_group_sum

# Host, path and verdict of the crawl rules.
CRAWL_RULES = "VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"
# Weights that sources take in turn.
SOURCE_WEIGHTS = [5, 2, 1]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    return url_filters.judge_urls(_table(spark, root, "pages"), spark.sql(f"SELECT * FROM {CRAWL_RULES}"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle=4, distance=4)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each group of texts equal but for white space."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Positions of secrets in each document, with counts and a digest of the sure ones."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = secret_scan.find_secrets(_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE],
        F.sha2(listed(of_kinds(*secret_scan.BASE)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much more each document reads like the conversations than like the corpus."""
    return lm_scoring.cross_entropy_difference(_table(spark, root, "documents"), _table(spark, root, "conversations").select("text"))


def token_digests(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of their decoded text.

    ``model`` is the path of a SentencePiece model, by default the 32,000-piece model
    in the folder that TOKENIZER_DIR names.
    """
    path = Path(model or Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
    tokens = sentencepieces.encode_texts(_table(spark, root, "documents"), path.read_bytes())
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a training mix takes, by source weights."""
    return mixing.mix_sources(_table(spark, root, "documents"), SOURCE_WEIGHTS, repeats=3)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is good text, and whether it is kept."""
    return quality.classify(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; every fourth or so is held out of training."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.predictions(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because others repeat them, with a digest of what stays."""
    return line_dedup.deduplicate_lines(_table(spark, root, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def passage_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to find leaked test passages."""
    return ranked_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark").select("item_id", "text"), k=20)


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen-byte code of each vector with its error, alone and summed over its label."""
    codes, books = vector_codes.compress(_table(spark, root, "embeddings"), parts=16, entries=64, rounds=2, keep=("label",))
    coded = stored(codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label"), "codes")
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return with_group_sum(coded, "label", "error", "label_error").select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
