"""Reference SQL (DuckDB dialect) for topology, alerting, knowledge and
feedback jobs, used as test oracles over the lake tables."""

TOPOLOGY_TABLES_SQL = """
WITH e AS (SELECT DISTINCT service AS caller, unnest(depends_on) AS callee FROM service_catalog),
n AS (
  SELECT service, bool_or(in_cat) AS in_catalog FROM (
    SELECT service, true AS in_cat FROM service_catalog UNION ALL SELECT callee, false FROM e
  ) GROUP BY service
),
o AS (SELECT caller AS service, list_sort(list(DISTINCT callee)) AS callees FROM e GROUP BY caller),
i AS (SELECT callee AS service, list_sort(list(DISTINCT caller)) AS callers FROM e GROUP BY callee)
SELECT n.service, n.in_catalog, coalesce(o.callees, []::VARCHAR[]) AS callees, coalesce(i.callers, []::VARCHAR[]) AS callers,
  coalesce(len(o.callees), 0) = 0 AS is_leaf, coalesce(len(o.callees), 0) = 0 AND coalesce(len(i.callers), 0) = 0 AS is_isolated
FROM n LEFT JOIN o USING (service) LEFT JOIN i USING (service)
"""

DELIVERY_RETRY_STATUS_SQL = """
WITH a AS (SELECT DISTINCT * FROM incident_actions WHERE channel IS NOT NULL),
g AS (
  SELECT incident_id, channel,
    count(*) FILTER (WHERE action = 'alert_sent') AS sent,
    count(*) FILTER (WHERE action = 'delivery_failed') AS failures,
    bool_or(action = 'delivered') AS delivered,
    max(ts) FILTER (WHERE action = 'delivery_failed') AS last_fail,
    max(ts) FILTER (WHERE action = 'alert_sent') AS sent_ts
  FROM a GROUP BY ALL
)
SELECT incident_id, channel, failures,
  CASE WHEN delivered THEN 'delivered' WHEN failures >= 5 THEN 'dead_letter' ELSE 'retry' END AS status,
  CASE WHEN NOT delivered AND failures < 5
       THEN make_timestamp(epoch_us(coalesce(last_fail, sent_ts)) + CAST(30000000 * pow(2, failures) AS BIGINT)) END AS next_attempt_at,
  NOT delivered AND failures >= 3 AS email_fallback
FROM g WHERE sent > 0
"""

KNOWLEDGE_BASE_REFRESH_SQL = """
SELECT page_id, version, prev_version AS previous_version,
  CASE WHEN prev_version IS NULL THEN 'new' WHEN body IS DISTINCT FROM prev_body THEN 'changed' ELSE 'unchanged' END AS change,
  prev_version IS NULL OR body IS DISTINCT FROM prev_body AS reprocess
FROM (
  SELECT page_id, version, body,
    lag(version) OVER (PARTITION BY page_id ORDER BY version) AS prev_version,
    lag(body) OVER (PARTITION BY page_id ORDER BY version) AS prev_body
  FROM (SELECT DISTINCT page_id, version, body FROM kb_pages)
)
"""

DETECTION_QUALITY_RATES_SQL = """
WITH fb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC, feedback_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM incident_feedback)
  ) WHERE rn = 1
),
j AS (
  SELECT p.incident_id, p.service, date_trunc('week', timezone('UTC', p.opened_at))::DATE AS week, fb.*
  FROM past_incidents p JOIN fb USING (incident_id)
),
top AS (
  SELECT week, service AS top_fp_service FROM (
    SELECT week, service, row_number() OVER (PARTITION BY week ORDER BY count(*) DESC, service) AS r
    FROM j WHERE is_false_positive GROUP BY week, service
  ) WHERE r = 1
)
SELECT week, count(*) AS reviewed,
  count(*) FILTER (WHERE is_false_positive) / nullif(count(is_false_positive), 0) AS fp_rate,
  count(*) FILTER (WHERE root_cause_correct) / nullif(count(root_cause_correct), 0) AS rc_accuracy,
  count(*) FILTER (WHERE remediation_effective) / nullif(count(remediation_effective), 0) AS remedy_rate,
  any_value(top_fp_service) AS top_fp_service
FROM j LEFT JOIN top USING (week) GROUP BY week
"""
