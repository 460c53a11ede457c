"""Reference SQL (DuckDB dialect) for the detection jobs, used as test oracles.

Each constant states one job's result directly in SQL over the lake tables,
registered as views under their table names.
"""

# Canonical points: earliest delivery per point_id, valid values, standard units.
CANONICAL_POINTS_SQL = """
SELECT point_id, ts, service, instance, metric_name, value, unit, environment,
       team, service_group, received_at, dt
FROM (
  SELECT f.point_id, f.ts, f.service, f.instance, f.metric_name,
    CASE
      WHEN f.metric_name = 'cpu_usage' AND f.unit = '%' THEN f.value
      WHEN f.metric_name = 'cpu_usage' AND f.unit = 'ratio' THEN f.value * 100.0
      WHEN f.metric_name = 'memory_usage' AND f.unit = 'MiB' THEN f.value
      WHEN f.metric_name = 'memory_usage' AND f.unit = 'MB' THEN f.value * 0.95367431640625
      WHEN f.metric_name = 'memory_usage' AND f.unit = 'GiB' THEN f.value * 1024.0
      WHEN f.metric_name = 'memory_usage' AND f.unit = 'bytes' THEN f.value / 1048576.0
      WHEN f.metric_name = 'latency_p95' AND f.unit = 'ms' THEN f.value
      WHEN f.metric_name = 'latency_p95' AND f.unit = 's' THEN f.value * 1000.0
      WHEN f.metric_name = 'latency_p95' AND f.unit = 'us' THEN f.value / 1000.0
      WHEN f.metric_name = 'request_rate' AND f.unit = 'req/s' THEN f.value
      WHEN f.metric_name = 'request_rate' AND f.unit = 'req/min' THEN f.value / 60.0
      WHEN f.metric_name = 'error_count' AND f.unit = 'count' THEN f.value
    END AS value,
    CASE
      WHEN f.metric_name = 'cpu_usage' AND f.unit IN ('%', 'ratio') THEN '%'
      WHEN f.metric_name = 'memory_usage' AND f.unit IN ('MiB', 'MB', 'GiB', 'bytes') THEN 'MiB'
      WHEN f.metric_name = 'latency_p95' AND f.unit IN ('ms', 's', 'us') THEN 'ms'
      WHEN f.metric_name = 'request_rate' AND f.unit IN ('req/s', 'req/min') THEN 'req/s'
      WHEN f.metric_name = 'error_count' AND f.unit = 'count' THEN 'count'
    END AS unit,
    lower(trim(f.environment)) AS environment,
    c.team, c.service_group, f.received_at,
    CAST(timezone('UTC', f.ts) AS DATE) AS dt
  FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY received_at) AS rn
      FROM metric_points
    ) WHERE rn = 1
  ) f
  LEFT JOIN service_catalog c ON c.service = f.service
  WHERE f.value IS NOT NULL AND f.value >= 0
) WHERE unit IS NOT NULL
"""

# Trailing baseline of every canonical point: previous up to 50 points, needing 20.
BASELINE_SQL = f"""
SELECT *,
  CASE WHEN b_n >= 20 THEN b_mean0 END AS b_mean,
  CASE WHEN b_n >= 20 THEN b_std0 END AS b_std
FROM (
  SELECT p.*,
    count(value) OVER w AS b_n,
    avg(value) OVER w AS b_mean0,
    stddev_samp(value) OVER w AS b_std0
  FROM ({CANONICAL_POINTS_SQL}) p
  WINDOW w AS (PARTITION BY service, instance, metric_name ORDER BY ts, point_id
               ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
)
"""

ZSCORE_OUTLIERS_SQL = f"""
SELECT point_id, ts, service, instance, metric_name, value,
       b_mean AS baseline_mean, b_std AS baseline_std, abs(value - b_mean) / b_std AS score
FROM ({BASELINE_SQL})
WHERE b_std > 0 AND abs(value - b_mean) > 3 * b_std
"""

TRAILING_MEAN_SPIKES_SQL = f"""
SELECT point_id, ts, service, instance, metric_name, value,
       b_mean AS baseline_mean, value / b_mean AS score
FROM ({BASELINE_SQL})
WHERE b_mean > 0 AND value > 2 * b_mean
"""

# Flagship: z-score and spike both fire (two families), severity from the ratio,
# incidents split by gaps over 10 minutes.
INCIDENT_DETECTION_SQL = f"""
WITH conf AS (
  SELECT *, 0.35 + 0.25 AS confidence,
    CASE WHEN value / b_mean >= 6 THEN 4 WHEN value / b_mean >= 4 THEN 3
         WHEN value / b_mean >= 2 THEN 2 ELSE 1 END AS sev
  FROM ({BASELINE_SQL})
  WHERE b_std > 0 AND abs(value - b_mean) > 3 * b_std AND b_mean > 0 AND value > 2 * b_mean
), marked AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY service ORDER BY ts, point_id) IS NULL
            OR ts - lag(ts) OVER (PARTITION BY service ORDER BY ts, point_id) > INTERVAL 10 MINUTE
            THEN 1 ELSE 0 END AS new_inc
  FROM conf
), numbered AS (
  SELECT *, sum(new_inc) OVER (PARTITION BY service ORDER BY ts, point_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inc
  FROM marked
)
SELECT service, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS anomalies,
       list_sort(list_distinct(list(metric_name))) AS metrics,
       count(DISTINCT instance) AS instances,
       CASE max(sev) WHEN 4 THEN 'critical' WHEN 3 THEN 'high' WHEN 2 THEN 'medium' ELSE 'low' END AS severity,
       max(confidence) AS confidence
FROM numbered GROUP BY service, inc
"""

# Clean logs: one row per log id, trimmed upper-case level, trailing blanks removed.
CLEAN_LOGS_SQL = """
SELECT log_id, ts, trace_id, span_id, parent_span_id, service,
  CASE WHEN upper(regexp_replace(level, '^\\s+|\\s+$', '', 'g')) = 'WARNING' THEN 'WARN'
       ELSE upper(regexp_replace(level, '^\\s+|\\s+$', '', 'g')) END AS level,
  path, regexp_replace(message, '\\s+$', '') AS message, status, latency_ms, user_id
FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY received_at) AS rn FROM app_logs)
WHERE rn = 1
"""

THRESHOLD_BREACHES_SQL = f"""
SELECT point_id, ts, service, instance, metric_name, value, limit_value, value - limit_value AS excess
FROM (
  SELECT p.*, CASE WHEN p.metric_name = 'cpu_usage' THEN 90.0
                   WHEN p.metric_name = 'latency_p95' THEN c.slo_latency_ms END AS limit_value
  FROM ({CANONICAL_POINTS_SQL}) p LEFT JOIN service_catalog c ON c.service = p.service
) WHERE value > limit_value
"""

RATE_OF_CHANGE_JUMPS_SQL = f"""
SELECT point_id, ts, service, instance, metric_name, value, prev AS previous_value, (value - prev) / prev AS change_ratio
FROM (
  SELECT *, lag(value) OVER (PARTITION BY service, instance, metric_name ORDER BY ts, point_id) AS prev
  FROM ({CANONICAL_POINTS_SQL})
) WHERE prev > 0 AND (value - prev) / prev > 0.5
"""

IQR_OUTLIERS_SQL = f"""
WITH p AS ({CANONICAL_POINTS_SQL}),
q AS (
  SELECT service, instance, metric_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM p GROUP BY ALL HAVING count(*) >= 4
)
SELECT p.point_id, p.service, p.instance, p.metric_name, p.ts, p.value, q.q1, q.q3
FROM p JOIN q USING (service, instance, metric_name)
WHERE p.value < q.q1 - 1.5 * (q.q3 - q.q1) OR p.value > q.q3 + 1.5 * (q.q3 - q.q1)
"""

COMPOSITE_CPU_LATENCY_SQL = f"""
SELECT service, instance, minute, avg_cpu, avg_latency FROM (
  SELECT p.service, p.instance, make_timestamp(CAST(floor(epoch_us(p.ts) / 60000000) AS BIGINT) * 60000000) AS minute,
         avg(CASE WHEN metric_name = 'cpu_usage' THEN value END) AS avg_cpu,
         avg(CASE WHEN metric_name = 'latency_p95' THEN value END) AS avg_latency
  FROM ({CANONICAL_POINTS_SQL}) p WHERE metric_name IN ('cpu_usage', 'latency_p95') GROUP BY ALL
) x JOIN service_catalog c USING (service)
WHERE avg_cpu > 85 AND avg_latency > c.slo_latency_ms
"""

ERROR_RATE_WINDOWS_SQL = f"""
SELECT * FROM (
  SELECT service, make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS window_start,
         count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors,
         count(*) FILTER (WHERE status >= 500) / count(*) AS error_rate
  FROM ({CLEAN_LOGS_SQL}) WHERE status IS NOT NULL GROUP BY ALL
) WHERE error_rate > 0.05
"""

RETENTION_TIERS_SQL = f"""
SELECT dt, service, count(*) AS rows, CAST(DATE '2026-03-16' - dt AS INTEGER) AS age_days,
  CASE WHEN DATE '2026-03-16' - dt < 1 THEN 'hot' WHEN DATE '2026-03-16' - dt < 30 THEN 'cold'
       WHEN DATE '2026-03-16' - dt < 365 THEN 'archive' ELSE 'expired' END AS tier
FROM ({CANONICAL_POINTS_SQL}) GROUP BY dt, service
"""

RECENT_HOT_VIEW_SQL = f"""
SELECT service, instance, metric_name, CAST(recency AS INTEGER) AS recency, point_id, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY service, instance, metric_name ORDER BY ts DESC, point_id DESC) AS recency
  FROM ({CANONICAL_POINTS_SQL})
  WHERE ts > TIMESTAMPTZ '2026-03-15 12:00:00+00' - INTERVAL 24 HOUR AND ts <= TIMESTAMPTZ '2026-03-15 12:00:00+00'
) WHERE recency <= 10
"""

METRIC_CORRELATIONS_SQL = f"""
WITH m AS (
  SELECT service, metric_name, CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS minute, avg(value) AS v
  FROM ({CANONICAL_POINTS_SQL}) GROUP BY ALL
)
SELECT a.service, a.metric_name AS metric_a, b.metric_name AS metric_b, count(*) AS n,
  CASE WHEN count(*) >= 3 AND stddev_samp(a.v) <> 0 AND stddev_samp(b.v) <> 0
       THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS r
FROM m a JOIN m b ON a.service = b.service AND a.minute = b.minute AND a.metric_name < b.metric_name
GROUP BY ALL
"""

SUSTAINED_HIGH_CPU_SQL = f"""
WITH m AS (
  SELECT *, value > 90 AS above,
    lag(value > 90) OVER w AS prev_above, lag(ts) OVER w AS prev_ts
  FROM ({CANONICAL_POINTS_SQL}) WHERE metric_name = 'cpu_usage'
  WINDOW w AS (PARTITION BY service, instance, metric_name ORDER BY ts, point_id)
), r AS (
  SELECT *, sum(CASE WHEN above AND (prev_above IS NULL OR NOT prev_above OR ts - prev_ts > INTERVAL 2 MINUTE) THEN 1 ELSE 0 END)
    OVER (PARTITION BY service, instance, metric_name ORDER BY ts, point_id ROWS UNBOUNDED PRECEDING) AS run
  FROM m
), a AS (SELECT * FROM r WHERE above),
g AS (SELECT service, instance, run, min(ts) AS run_start, max(ts) AS run_end, count(*) AS points, max(value) AS peak FROM a GROUP BY ALL)
SELECT g.service, g.instance, g.run_start, g.run_end, min(a.ts) AS fired_at, g.points, g.peak
FROM g JOIN a ON a.service = g.service AND a.instance = g.instance AND a.run = g.run AND a.ts >= g.run_start + INTERVAL 5 MINUTE
GROUP BY g.service, g.instance, g.run, g.run_start, g.run_end, g.points, g.peak
"""

# Failed logins counted over (ts - 10 minutes, ts] per user.
LOGIN_FAILURE_COUNTS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY ts
                         RANGE BETWEEN INTERVAL 599999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS cnt
FROM ({CLEAN_LOGS_SQL}) WHERE status = 401 AND path = '/auth/login' AND user_id IS NOT NULL
"""

FAILED_LOGIN_BURSTS_SQL = f"""
WITH f AS (SELECT * FROM ({LOGIN_FAILURE_COUNTS_SQL}) WHERE cnt > 5),
b AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY ts, log_id ROWS UNBOUNDED PRECEDING) AS burst
  FROM (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, log_id) AS prev FROM f)
)
SELECT user_id, min(ts) AS first_fired_at, max(ts) AS last_fired_at, count(*) AS firings, max(cnt) AS max_count
FROM b GROUP BY user_id, burst
"""
