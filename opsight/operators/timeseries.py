"""Seasonal decomposition and spectral methods on regular per-series grids.

Classical decomposition is all window functions. STL and the spectral
residual need a whole series at once, so they run as grouped pandas functions,
one series per group; series are grids of buckets or minute means, so a group
holds one value per time step, not raw points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.time import utc_floor


def decompose_classical(grid: DataFrame, period: int = 288, step_seconds: int = 300, keys=("service", "metric_name")) -> DataFrame:
    """Trend (centred 2 x period moving average), seasonal (phase means of the
    detrended values, centred) and residual of a regular grid."""
    keys = list(keys)
    half = period // 2
    w = Window.partitionBy(*keys).orderBy("bucket_start")
    inner = w.rowsBetween(-(half - 1), half - 1)
    full = w.rowsBetween(-half, half)
    trend = F.when(
        F.count("value").over(full) == 2 * half + 1,
        F.sum("value").over(inner) / F.lit(float(period))
        + (F.lag("value", half).over(w) + F.lead("value", half).over(w)) / F.lit(2.0 * period),
    )
    day_us = step_seconds * period * 1_000_000
    phase = (F.unix_micros("bucket_start") % F.lit(day_us)) / F.lit(step_seconds * 1_000_000)
    g = grid.select(*keys, "bucket_start", "value", trend.alias("trend"), phase.cast("int").alias("phase"))
    g = g.withColumn("_detr", F.col("value") - F.col("trend"))
    means = g.groupBy(*keys, "phase").agg(F.avg("_detr").alias("_pm"))
    centre = means.groupBy(*keys).agg(F.avg("_pm").alias("_c"))
    seas = means.join(centre, keys).select(*keys, "phase", (F.col("_pm") - F.col("_c")).alias("seasonal"))
    j = g.join(seas, keys + ["phase"], "left")
    return j.select(
        *keys,
        "bucket_start",
        "value",
        "trend",
        "seasonal",
        (F.col("value") - F.col("trend") - F.col("seasonal")).alias("residual"),
    )


def residual_outliers(decomposed: DataFrame, k: float = 1.5, keys=("service", "metric_name")) -> DataFrame:
    """Buckets whose residual lies outside the interquartile fences of its series."""
    keys = list(keys)
    r = decomposed.filter(F.col("residual").isNotNull())
    q = r.groupBy(*keys).agg(F.percentile("residual", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    q = q.select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    j = r.join(q, keys)
    spread = F.col("q3") - F.col("q1")
    out = (F.col("residual") < F.col("q1") - k * spread) | (F.col("residual") > F.col("q3") + k * spread)
    return j.filter(out).select(*keys, "bucket_start", "residual", "q1", "q3")


def _stl_fn(period: int, seasonal_span: int, robust_iters: int, inner_iters: int, keys: list[str]):
    """Grouped function computing STL (Cleveland et al., 1990) for one series."""

    def loess(y, span, degree=1, weights=None):
        """Local linear regression with tricube weights over the ``span``
        nearest points; on a regular grid they form a contiguous window."""
        n = len(y)
        q = min(span, n)
        w_ext = np.ones(n) if weights is None else weights
        out = np.empty(n)
        for i in range(n):
            lo = min(max(0, i - (q - 1) // 2), n - q)
            xi = np.arange(lo, lo + q, dtype=float)
            yi = y[lo : lo + q]
            d = np.abs(xi - i)
            h = max(d.max(), 1e-12) * max(1.0, span / n)
            u = np.clip(d / h, 0, 1)
            wt = (1 - u ** 3) ** 3 * w_ext[lo : lo + q]
            sw = wt.sum()
            if sw <= 0:
                out[i] = yi.mean()
                continue
            mx = np.sum(wt * xi) / sw
            my = np.sum(wt * yi) / sw
            if degree == 0:
                out[i] = my
                continue
            vx = np.sum(wt * (xi - mx) ** 2)
            b = np.sum(wt * (xi - mx) * (yi - my)) / vx if vx > 0 else 0.0
            out[i] = my + b * (i - mx)
        return out

    def moving_average(y, m):
        c = np.convolve(y, np.ones(m) / m, mode="valid")
        return c

    def stl(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket_start").reset_index(drop=True)
        y = pdf["value"].to_numpy(dtype=float)
        n = len(y)
        p = period
        out = pdf[keys + ["bucket_start", "value"]].copy()
        if n < 2 * p:
            out["trend"] = np.nan
            out["seasonal"] = np.nan
            out["residual"] = np.nan
            return out
        trend_span = int(np.ceil(1.5 * p / (1 - 1.5 / seasonal_span)))
        trend_span += (trend_span + 1) % 2
        low_span = p + 1 + (p % 2)
        trend = np.zeros(n)
        rw = np.ones(n)
        seasonal = np.zeros(n)
        for _ in range(robust_iters + 1):
            for _ in range(inner_iters):
                detr = y - trend
                # Cycle-subseries smoothing, extended one period at both ends.
                c = np.zeros(n + 2 * p)
                for k in range(p):
                    sub = detr[k::p]
                    wsub = rw[k::p]
                    m = len(sub)
                    if m == 0:
                        continue
                    ext = np.concatenate([[sub[0]], sub, [sub[-1]]])
                    wext = np.concatenate([[wsub[0]], wsub, [wsub[-1]]])
                    sm = loess(ext, seasonal_span, 1, wext)
                    c[k::p][: m + 2] = sm[: len(c[k::p])]
                lowpass = moving_average(moving_average(moving_average(c, p), p), 3)
                lowpass = loess(lowpass, low_span, 1)
                seasonal = c[p : p + n] - lowpass[:n]
                trend = loess(y - seasonal, trend_span, 1, rw)
            resid = y - trend - seasonal
            h = 6 * np.median(np.abs(resid))
            u = np.abs(resid) / h if h > 0 else np.zeros(n)
            rw = np.where(u < 1, (1 - u ** 2) ** 2, 0.0)
        out["trend"] = trend
        out["seasonal"] = seasonal
        out["residual"] = y - trend - seasonal
        return out

    return stl


def decompose_stl(grid: DataFrame, period: int = 288, seasonal_span: int = 7, robust_iters: int = 1, inner_iters: int = 2,
                  keys=("service", "metric_name")) -> DataFrame:
    """STL decomposition of each series on its regular grid; series shorter than
    two periods get null parts."""
    keys = list(keys)
    schema = ", ".join([f"{k} string" for k in keys]) + ", bucket_start timestamp, value double, trend double, seasonal double, residual double"
    fn = _stl_fn(period, seasonal_span, robust_iters, inner_iters, keys)
    return grid.select(*keys, "bucket_start", "value").groupBy(*keys).applyInPandas(fn, schema)


def _sr_fn(min_minutes: int, history: int, threshold: float, keys: list[str]):
    def sr(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("minute").reset_index(drop=True)
        out = pdf[keys + ["minute"]].copy()
        n = len(pdf)
        if n < min_minutes:
            return out.assign(saliency=np.nan, score=np.nan, is_anomaly=False).iloc[0:0]
        x = pdf["value"].to_numpy(dtype=float)
        f = np.fft.fft(x)
        a = np.abs(f)
        ph = np.angle(f)
        lg = np.log(np.maximum(a, 1e-300))
        # Centred 3-point moving average, shorter at the ends.
        s = np.convolve(lg, np.ones(3), mode="same")
        cnt = np.convolve(np.ones(n), np.ones(3), mode="same")
        r = lg - s / cnt
        sal = np.abs(np.fft.ifft(np.exp(r + 1j * ph)))
        csum = np.concatenate([[0.0], np.cumsum(sal)])
        idx = np.arange(n)
        lo = np.maximum(0, idx - history)
        cnt_prev = idx - lo
        with np.errstate(divide="ignore", invalid="ignore"):
            m = np.where(cnt_prev > 0, (csum[idx] - csum[lo]) / np.maximum(cnt_prev, 1), np.nan)
            score = (sal - m) / m
        out["saliency"] = sal
        out["score"] = score
        out["is_anomaly"] = np.nan_to_num(score, nan=-np.inf) > threshold
        return out

    return sr


def spectral_residual(points: DataFrame, min_minutes: int = 32, history: int = 21, threshold: float = 3.0,
                      keys=("service", "instance", "metric_name")) -> DataFrame:
    """Spectral residual saliency (Ren et al., 2019) of each series of minute
    means; score compares a minute's saliency with the mean of the previous
    ``history`` minutes."""
    keys = list(keys)
    means = points.groupBy(*keys, utc_floor("ts", 60).alias("minute")).agg(F.avg("value").alias("value"))
    schema = ", ".join([f"{k} string" for k in keys]) + ", minute timestamp, saliency double, score double, is_anomaly boolean"
    return means.groupBy(*keys).applyInPandas(_sr_fn(min_minutes, history, threshold, keys), schema)
