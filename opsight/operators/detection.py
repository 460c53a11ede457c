"""Statistical and rule detectors over trailing windows of each series.

All trailing detectors share one sort of each series: mean, spread, the
exponentially weighted moments and the previous value come out of one pass over
the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.operators.curation import SERIES

POINT_OUT = ["point_id", "ts", "service", "instance", "metric_name", "value"]


def series_order(keys=SERIES) -> Window:
    return Window.partitionBy(*keys).orderBy("ts", "point_id")


def with_baseline(
    points: DataFrame, window: int = 50, min_points: int = 20, alpha: float = 0.3, keys=SERIES
) -> DataFrame:
    """Add the trailing baseline of each point: the previous up to ``window``
    points of its series, excluding itself.

    Adds ``b_n``, ``b_mean``, ``b_std`` (sample), ``ewma``, ``ew_std`` and
    ``prev_value``. Baseline columns are null when fewer than ``min_points``
    earlier points exist.

    In the exponential moments, the j-th previous point (j = 1 nearest) weighs
    ``alpha * (1 - alpha)^(j - 1)``, over the sum of all weights.
    """
    w = series_order(keys)
    # The window leaves each series sorted in one task, so its values stream through the
    # moments in order; only they and their places go there.
    placed = points.select("*", F.lag("value", 1).over(w).alias("prev_value"), F.row_number().over(w).alias("_place"))
    moments = _trailing_moments(window, min_points, float(alpha))(F.col("value").cast("double"), F.col("_place"))
    return placed.withColumn("_m", moments).select(*points.columns, "_m.*", "prev_value")


def _trailing_moments(window: int, min_points: int, alpha: float):
    """A function of the values of sorted series and their places (1 opens a series), which
    gives the moments of the up to ``window`` values before each."""
    keep = 1.0 - alpha

    def moments(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        before, before_known = np.zeros(window), np.zeros(window, dtype=bool)
        # What the weights of so many points sum to.
        weights = np.array([1.0 - keep**m for m in range(window + 1)])
        for values, places in batches:
            known = np.concatenate([before_known, values.is_valid().to_numpy(zero_copy_only=False)])
            x = np.concatenate([before, values.fill_null(0.0).to_numpy(zero_copy_only=False)])
            place = places.to_numpy(zero_copy_only=False)
            size = len(place)

            def history():
                """The values ``window``, ..., 1 places before each row, and whether they count."""
                for back in range(window, 0, -1):
                    at = slice(window - back, window - back + size)
                    yield x[at], known[at] & (place > back)

            n = np.zeros(size, dtype=np.int64)
            total, mean, squares, recent, spread = (np.zeros(size) for _ in range(5))
            with np.errstate(all="ignore"):
                for value, counts in history():
                    n += counts
                    total += np.where(counts, value, 0.0)
                    delta = np.where(counts, value - mean, 0.0)
                    step = delta / np.maximum(n, 1)
                    mean += step
                    squares += delta * (delta - step)
                    recent = np.where(counts, recent * keep + alpha * value, recent)
                recent /= weights[n]
                for value, counts in history():
                    off = value - recent
                    spread = np.where(counts, spread * keep + alpha * off * off, spread)
                found = [total / n, np.sqrt(squares / (n - 1)), recent, np.sqrt(spread / weights[n])]
            few = [n < max(min_points, least) for least in (1, 2, 1, 1)]
            columns = [pa.array(n), *(pa.array(column, mask=mask) for column, mask in zip(found, few))]
            yield pa.StructArray.from_arrays(columns, names=["b_n", "b_mean", "b_std", "ewma", "ew_std"])
            before, before_known = x[size:], known[size:]

    # Each value's result depends on the rows before it, so no filter may move ahead.
    return F.arrow_udf(moments, "b_n bigint, b_mean double, b_std double, ewma double, ew_std double").asNondeterministic()


def zscore_flags(b: DataFrame, k: float = 3.0) -> Column:
    return (F.col("b_std") > 0) & (F.abs(F.col("value") - F.col("b_mean")) > F.lit(k) * F.col("b_std"))


def spike_flags(b: DataFrame, factor: float = 2.0) -> Column:
    return (F.col("b_mean") > 0) & (F.col("value") > F.lit(factor) * F.col("b_mean"))


def ewma_flags(b: DataFrame, k: float = 3.0) -> Column:
    return (F.col("ew_std") > 0) & (F.abs(F.col("value") - F.col("ewma")) > F.lit(k) * F.col("ew_std"))


def jump_flags(b: DataFrame, pct: float = 0.5) -> Column:
    prev = F.col("prev_value")
    return (prev > 0) & ((F.col("value") - prev) / prev > F.lit(pct))


def zscore(baselined: DataFrame, k: float = 3.0) -> DataFrame:
    """Points more than ``k`` sample standard deviations from the trailing mean."""
    return baselined.filter(zscore_flags(baselined, k)).select(
        *POINT_OUT,
        F.col("b_mean").alias("baseline_mean"),
        F.col("b_std").alias("baseline_std"),
        (F.abs(F.col("value") - F.col("b_mean")) / F.col("b_std")).alias("score"),
    )


def spike(baselined: DataFrame, factor: float = 2.0) -> DataFrame:
    """Points above ``factor`` times the trailing mean."""
    return baselined.filter(spike_flags(baselined, factor)).select(
        *POINT_OUT,
        F.col("b_mean").alias("baseline_mean"),
        (F.col("value") / F.col("b_mean")).alias("score"),
    )


def ewma(baselined: DataFrame, k: float = 3.0) -> DataFrame:
    """Points far from the exponentially weighted mean of the earlier points."""
    return baselined.filter(ewma_flags(baselined, k)).select(
        *POINT_OUT,
        "ewma",
        "ew_std",
        (F.abs(F.col("value") - F.col("ewma")) / F.col("ew_std")).alias("score"),
    )


def rate_of_change(baselined: DataFrame, pct: float = 0.5) -> DataFrame:
    """Points that rise more than ``pct`` over the previous point of the series."""
    prev = F.col("prev_value")
    return baselined.filter(jump_flags(baselined, pct)).select(
        *POINT_OUT, prev.alias("previous_value"), ((F.col("value") - prev) / prev).alias("change_ratio")
    )


def with_limit(points: DataFrame, catalog: DataFrame, cpu_limit: float = 90.0) -> DataFrame:
    """Attach ``limit_value``: ``cpu_limit`` for CPU, the service's latency objective
    for latency, null otherwise (services outside the catalog have no latency limit)."""
    slo = catalog.select("service", F.col("slo_latency_ms").alias("_slo"))
    joined = points.join(slo, "service", "left")
    lim = F.when(F.col("metric_name") == "cpu_usage", F.lit(float(cpu_limit))).when(
        F.col("metric_name") == "latency_p95", F.col("_slo")
    )
    return joined.withColumn("limit_value", lim).drop("_slo")


def threshold_flags() -> Column:
    return F.col("limit_value").isNotNull() & (F.col("value") > F.col("limit_value"))


def threshold(limited: DataFrame) -> DataFrame:
    """Points strictly above their fixed limit."""
    return limited.filter(threshold_flags()).select(
        *POINT_OUT, "limit_value", (F.col("value") - F.col("limit_value")).alias("excess")
    )


def detector_frame(points: DataFrame, catalog: DataFrame, window=50, min_points=20, alpha=0.3, cpu_limit=90.0) -> DataFrame:
    """Canonical points with every trailing detector's flag, in one pass.

    Flags: ``f_zscore``, ``f_ewma`` (statistical family), ``f_spike``,
    ``f_threshold`` (rule family) and ``f_jump`` (rate of change).
    """
    b = with_baseline(points, window, min_points, alpha)
    b = with_limit(b, catalog, cpu_limit)
    return b.select(
        "*",
        F.coalesce(zscore_flags(b), F.lit(False)).alias("f_zscore"),
        F.coalesce(ewma_flags(b), F.lit(False)).alias("f_ewma"),
        F.coalesce(spike_flags(b), F.lit(False)).alias("f_spike"),
        F.coalesce(threshold_flags(), F.lit(False)).alias("f_threshold"),
        F.coalesce(jump_flags(b), F.lit(False)).alias("f_jump"),
    )


def iqr(points: DataFrame, k: float = 1.5, keys=SERIES, approx: bool = False, accuracy: int = 10000, min_points: int = 4) -> DataFrame:
    """Points strictly outside ``[q1 - k iqr, q3 + k iqr]`` of their whole series.

    ``approx=False`` uses exact continuous percentiles; ``approx=True`` uses
    the bounded-memory quantile sketch of ``percentile_approx`` for very long
    series (rank error about ``1 / accuracy`` of the series length).
    """
    keys = list(keys)
    if approx:
        q = F.percentile_approx("value", [0.25, 0.75], accuracy)
    else:
        q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75)))
    stats = points.groupBy(*keys).agg(q.alias("_q"), F.count("*").alias("_n")).filter(
        F.col("_n") >= min_points
    )
    stats = stats.select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    joined = points.join(stats, keys)
    spread = F.col("q3") - F.col("q1")
    out = (F.col("value") < F.col("q1") - F.lit(k) * spread) | (F.col("value") > F.col("q3") + F.lit(k) * spread)
    return joined.filter(out).select("point_id", "service", "instance", "metric_name", "ts", "value", "q1", "q3")
