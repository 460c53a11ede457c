"""Traffic forecasts against last week's counts, and field changes of uploads against a plain loop."""

import datetime as dt
import json

from pyspark.sql import functions as F

from opsight.operators import forecast
from opsight.plans import reviews


def test_forecast_beats_last_week(spark, lake):
    found = reviews.traffic_forecast(spark, lake).withColumn("bucket", F.unix_micros("bucket_start") / forecast.STEP_US).toPandas()
    assert found.predicted.notna().all() and (found.predicted >= 0).all()
    keys = ["service", "balancer", "bucket"]
    assert not found.duplicated(keys).any() and (found.groupby(["service", "balancer", "future"]).size() == forecast.WEEK).all()
    assert found[found.future].actual.isna().all()
    counts = forecast.bucket_counts(spark.read.parquet(f"{lake}/traffic_counts.parquet")).toPandas()
    before = counts.assign(bucket=counts.bucket + forecast.WEEK).rename(columns={"requests": "before"})
    both = found[~found.future].merge(before, on=keys).dropna(subset=["actual"])
    assert len(both) and (both.predicted - both.actual).abs().sum() <= 0.9 * (both.before - both.actual).abs().sum()


def test_backtest_ignores_the_week_it_predicts(spark):
    # Made-up counts: one series with a steady daily rhythm, one that starts in the last week.
    rows = [(n, n, "a", 100 + n % forecast.DAY) for n in range(3 * forecast.WEEK)] + [(-n, n, "b", 5) for n in range(3 * forecast.WEEK - 50, 3 * forecast.WEEK)]
    traffic = spark.createDataFrame(rows, "count_id long, n long, service string, requests long").withColumns(
        {"balancer": F.lit("x"), "bucket_start": F.timestamp_micros(F.col("n") * forecast.STEP_US)}
    )
    changed = traffic.withColumn("requests", F.when(F.col("n") >= 2 * forecast.WEEK, 0).otherwise(F.col("requests")))
    first, second = (forecast.weekly_forecast(t).filter("not future").select("service", "bucket_start", "predicted") for t in (traffic, changed))
    first, second = (sorted(map(tuple, x.collect())) for x in (first, second))
    assert first == second and {service for service, *_ in first} == {"a"}
    assert forecast.weekly_forecast(traffic).filter("future and service = 'b' and predicted = 5").count() == forecast.WEEK
    assert forecast.weekly_forecast(traffic.limit(0)).count() == 0
