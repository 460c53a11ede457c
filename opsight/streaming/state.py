"""Per-batch state tables for ``foreachBatch`` jobs.

Structured Streaming numbers micro-batches 0, 1, 2, ... and replays a batch
with the same id after a failure. State written for batch ``n`` goes to its own
folder ``<root>/<name>/batch=<n>`` and is read back by batch ``n + 1``, so a
replayed batch reads the same input state and overwrites the same output: the
job is idempotent without any external lock.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchState:
    """Versioned state table ``name`` under ``root``."""

    def __init__(self, root: str, name: str, schema: str):
        self.root = root.rstrip("/")
        self.name = name
        self.schema = schema

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{self.name}/batch={batch_id}"

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """State as left by batch ``batch_id``: empty before the first batch, and an
        error if a later batch finds none, since going on without it would lose data."""
        if batch_id < 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path(batch_id))

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What all batches before ``batch_id`` wrote."""
        if batch_id <= 0:
            return spark.createDataFrame([], self.schema)
        written = spark.read.schema(f"{self.schema}, batch bigint").parquet(f"{self.root}/{self.name}")
        return written.filter(F.col("batch") < batch_id).drop("batch")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))


def read_all(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Union of every batch's output of table ``name``."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}").select(*empty.columns)
    except AnalysisException:
        return empty
