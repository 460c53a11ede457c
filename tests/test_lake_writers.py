"""Lake sinks: a run that is repeated leaves the same content."""

from __future__ import annotations

from pyspark.sql import functions as F

from opsight.sources import lake


def test_results_written_twice_are_there_once(spark, tmp_path):
    rows = spark.range(50).select("id", F.timestamp_seconds(F.col("id") * 7200).alias("ts"))
    for _ in range(2):
        lake.write_results(rows, str(tmp_path / "results"), "ts")
    assert sorted(r.id for r in spark.read.json(str(tmp_path / "results")).collect()) == list(range(50))


def test_a_lake_that_gains_columns_reads_as_one_table(spark, tmp_path):
    path = f"{tmp_path}/lake"
    rows = lambda day, **more: spark.createDataFrame([(1, "api", day)], "n int, service string, dt string").withColumns(more).select("n", *more, "dt", "service")
    lake.write_curated(rows("2026-03-01"), path)
    assert lake.register_lake(spark, path, "growing_lake").columns == ["n", "dt", "service"]
    lake.write_curated(rows("2026-03-02", region=F.lit("eu")), path)
    found = lake.register_lake(spark, path, "growing_lake").select("n", "region", F.dayofmonth("dt").alias("day")).collect()
    assert sorted(map(tuple, found), key=lambda r: r[2]) == [(1, None, 1), (1, "eu", 2)]
    spark.sql("DROP TABLE growing_lake")
    assert set(lake.register_lake(spark, path, "growing_lake_anew").columns) == {"n", "region", "dt", "service"}
