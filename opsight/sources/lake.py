"""Lake sinks: raw landing, curated Parquet, result zones, and catalog registration.

Writes partition by the columns queries filter on, so readers prune folders
(a ``dt`` predicate beside each time range, ``service`` beside each service).
Rows are rebalanced by the partition columns first, so each partition folder
holds few, large files, and a folder with very many rows is still shared out
among several tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsight.functions.time import utc_date


def _gathered(df: DataFrame, columns: tuple) -> DataFrame:
    return df.hint("rebalance", *map(F.col, columns))


def write_curated(points: DataFrame, path: str, partitions: tuple = ("dt", "service")) -> None:
    """Compressed Parquet partitioned by date and service; only the partitions
    present in ``points`` are replaced (dynamic partition overwrite)."""
    spark = points.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (
        _gathered(points, partitions)
        .write.mode("overwrite")
        .option("compression", "zstd")
        .partitionBy(*partitions)
        .parquet(path)
    )


def register_lake(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Register a partitioned Parquet folder as a catalog table and discover its
    partitions, so it can be queried with SQL by name.

    The table has the columns of all partitions: one that the lake gained since the
    last call is added, and is null in older partitions.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", mergeSchema="true")
    else:
        known = set(spark.table(name).columns)
        new = [f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.option("mergeSchema", "true").parquet(path).schema if f.name not in known]
        if new:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def land_raw(events: DataFrame, path: str, ts: str = "event_ts", kind: str = "type") -> None:
    """Raw JSON split by type and UTC year, month, day and hour of ``ts``."""
    us = F.unix_micros(F.col(ts))
    d = utc_date(F.col(ts))
    out = events.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn("day", F.dayofmonth(d)).withColumn(
        "hour", (F.floor(us / F.lit(3_600_000_000)) % 24).cast("int")
    )
    parts = (kind, "year", "month", "day", "hour")
    _gathered(out, parts).write.mode("append").partitionBy(*parts).json(path)


def write_results(df: DataFrame, path: str, ts: str) -> None:
    """Result rows (anomalies, reports, feedback, graph snapshots) as JSON
    partitioned by the UTC year, month and day of ``ts``; nulls are kept. The days
    in ``df`` are replaced, so a repeated run leaves each result once."""
    d = utc_date(F.col(ts))
    out = df.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn("day", F.dayofmonth(d))
    days = ("year", "month", "day")
    writer = _gathered(out, days).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("ignoreNullFields", "false").partitionBy(*days).json(path)


def stored_rows(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The rows of a result table, none if it has not been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_rows(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` the table at ``path`` doesn't have yet."""
    known = stored_rows(df.sparkSession, path, df.schema).select(*keys)
    df.join(known, keys, "left_anti").select(*df.columns).write.mode("append").parquet(path)


def read_json_objects(spark: SparkSession, path: str) -> DataFrame:
    """One record per file holding a single JSON object (compact or pretty-printed)."""
    from opsight.sources.raw_files import json_text, read_objects

    objs = read_objects(spark, path)
    return objs.select("file_key", F.lit(1).cast("bigint").alias("line_no"), F.try_parse_json(json_text("body")).alias("record")).filter(
        F.col("record").isNotNull()
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of CSV files with a header row: all-digit cells become integers,
    missing trailing cells null; lines with extra cells are left out."""
    from opsight.sources.raw_files import parse_raw, read_objects, records

    objs = read_objects(spark, path)
    return records(parse_raw(objs)).filter(F.col("format") == "csv").select("file_key", "line_no", "record")
