"""From raw documents to training tokens: filter, de-duplicate, mix, tokenise.

Each stage takes ``(spark, docs, lake_root)`` and returns a frame; between stages
the documents are written as Parquet and read again, so a lost executor costs no
more than the stage at hand.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm import exact_dedup, mixing, quality, sentencepieces, simhash
from opsight.llm.corpus import place_in_files, stored
from opsight.llm.jobs import SOURCE_WEIGHTS


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, trained on these documents, accepts."""
    return quality.good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of texts equal but for white space."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of texts with near SimHash fingerprints."""
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in training order, sources by weight; small sources repeat up to three times."""
    return mixing.mixed(docs, SOURCE_WEIGHTS, repeats=3)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with the original byte at which each token starts.

    ``position`` is the document's place in the mix: sorted by it, the rows are in
    training order, however they are stored.
    """
    model = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    placed = docs.select(F.struct(place_in_files().alias("position"), "doc_id").alias("doc"), "text")
    return sentencepieces.encode_texts(placed, model.read_bytes(), id_col="doc").select("doc.*", "ids", "starts")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the ``documents`` table of a lake folder."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, root)
        if number < len(STAGES):
            docs = stored(docs, "documents")
    return docs
