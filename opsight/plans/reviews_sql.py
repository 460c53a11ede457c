"""Reference SQL of the review jobs, for DuckDB over the same tables."""

from opsight.plans.detection_sql import CLEAN_LOGS_SQL

CHANGE_REGRESSION_REVIEW_SQL = f"""
WITH logs AS ({CLEAN_LOGS_SQL}),
changes AS (SELECT DISTINCT change_id, service, lower(kind) AS kind, ts FROM change_events),
sides AS (
  SELECT c.change_id, l.ts >= c.ts AS after, count(*) AS n, count(*) FILTER (l.status >= 500) / nullif(count(l.status), 0) AS share,
    20 * count(*) FILTER (l.status >= 500) AS failed, count(l.status) AS judged, quantile_cont(l.latency_ms, 0.5) FILTER (l.latency_ms >= 0) AS latency
  FROM changes c JOIN logs l ON l.service = c.service AND l.ts >= c.ts - INTERVAL 1 HOUR AND l.ts < c.ts + INTERVAL 1 HOUR
  GROUP BY ALL)
SELECT c.change_id, c.service, c.kind, c.ts, coalesce(b.n, 0) AS requests_before, coalesce(a.n, 0) AS requests_after,
  b.share AS error_share_before, a.share AS error_share_after, b.latency AS latency_before, a.latency AS latency_after,
  (CASE WHEN a.judged > 0 AND b.judged > 0 THEN a.failed * b.judged - b.failed * a.judged > a.judged * b.judged END)
    OR a.latency > 1.5 * b.latency AS regressed
FROM changes c LEFT JOIN sides b ON b.change_id = c.change_id AND NOT b.after LEFT JOIN sides a ON a.change_id = c.change_id AND a.after
"""

ERROR_PATTERN_CATALOG_SQL = f"""
WITH logs AS ({CLEAN_LOGS_SQL}),
patterns AS (
  SELECT service, trim(regexp_replace(regexp_extract(message, '^[^\\r\\n]*'), '[0-9]+', '#', 'g'), ' ' || chr(9)) AS pattern,
    count(*) AS logs, count(DISTINCT trace_id) AS traces, min(ts) AS first_seen, max(ts) AS last_seen,
    bool_or(regexp_matches(lower(message),
      'outofmemory|connection pool exhausted|exceeded deadline|timeout|deadlock|rate limit exceeded|connection refused|unavailable')) AS known
  FROM logs WHERE level = 'ERROR' AND message IS NOT NULL GROUP BY ALL)
SELECT p.*, (SELECT arg_max(c.change_id, (c.ts, c.change_id)) FROM change_events c
  WHERE c.service = p.service AND c.ts BETWEEN p.first_seen - INTERVAL 1 HOUR AND p.first_seen) AS change_id
FROM patterns p
"""
