"""DuckDB statements of what the CRM history, audit, spend and export-quality
jobs compute, used to test them.  Same views as ``daily_sql``, plus
``campaign_spend``.  They use self-joins and window functions, a different
route from the Spark jobs' aggregations."""

from __future__ import annotations

from leadlake.plans.daily_sql import _MONTHS, CLEAN_LEADS, CRM_VALIDATION, FIRST_TOUCH_ALL_DATES, ONE_LEAD_PER_USER

CRM_HISTORY = f"""
SELECT snapshot_date, analytics_user_id, crm_id, status, date, lead_score, product_interest FROM ({CLEAN_LEADS})
QUALIFY row_number() OVER (PARTITION BY snapshot_date, crm_id ORDER BY line_no) = 1
"""

SEQUENCED_HISTORY = f"""
SELECT h.*, s.seq FROM ({CRM_HISTORY}) h
JOIN (SELECT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date) AS seq FROM (SELECT DISTINCT snapshot_date FROM crm_snapshots)) s
USING (snapshot_date)
"""

NEW_LEADS_PER_SNAPSHOT = f"""
WITH h AS ({SEQUENCED_HISTORY}),
snaps AS (SELECT DISTINCT snapshot_date, seq FROM h)
SELECT s.snapshot_date,
  (SELECT count(DISTINCT crm_id) FROM h WHERE h.seq = s.seq) AS leads,
  (SELECT count(*) FROM (SELECT crm_id FROM h GROUP BY crm_id HAVING min(seq) = s.seq)) AS new_leads,
  (SELECT count(*) FROM h p WHERE p.seq = s.seq - 1
     AND NOT EXISTS (SELECT 1 FROM h c WHERE c.seq = s.seq AND c.crm_id = p.crm_id)) AS gone_leads
FROM snaps s
"""

LEAD_STATUS_TRANSITIONS = f"""
WITH h AS ({SEQUENCED_HISTORY})
SELECT c.snapshot_date, p.status AS from_status, c.status AS to_status, count(*) AS leads
FROM h c JOIN h p ON p.crm_id = c.crm_id AND p.seq = c.seq - 1
WHERE p.status <> c.status
GROUP BY 1, 2, 3
"""

LEADS_CURRENT_STATE = f"""
SELECT crm_id, analytics_user_id, status, date, lead_score, product_interest,
  min(snapshot_date) OVER (PARTITION BY crm_id) AS first_snapshot_date, snapshot_date AS last_snapshot_date
FROM ({CRM_HISTORY})
QUALIFY row_number() OVER (PARTITION BY crm_id ORDER BY snapshot_date DESC) = 1
"""

LEAD_SCD2_HISTORY = f"""
WITH h AS ({SEQUENCED_HISTORY}),
marked AS (
  SELECT *, CASE WHEN lag(seq) OVER w = seq - 1
                  AND lag(analytics_user_id) OVER w = analytics_user_id
                  AND lag(status) OVER w = status
                  AND lag(lead_score) OVER w = lead_score THEN 0 ELSE 1 END AS starts
  FROM h WINDOW w AS (PARTITION BY crm_id ORDER BY seq)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY crm_id ORDER BY seq) AS run FROM marked),
seqs AS (SELECT DISTINCT snapshot_date, seq FROM h)
SELECT r.crm_id, min(r.snapshot_date) AS valid_from,
  (SELECT snapshot_date FROM seqs WHERE seqs.seq = max(r.seq) + 1) AS valid_to,
  any_value(r.analytics_user_id) AS analytics_user_id, any_value(r.status) AS status, any_value(r.lead_score) AS lead_score
FROM runs r GROUP BY r.crm_id, r.run
"""

_TIERED = f"""
SELECT l.snapshot_date, l.lead_score,
  CASE WHEN list_contains(r.converted_statuses, l.status) THEN 'CONVERTED'
       WHEN list_contains(r.qualified_statuses, l.status) AND l.lead_score >= r.qualified_lead_score_threshold THEN 'QUALIFIED'
       WHEN list_contains(r.nurturing_statuses, l.status) THEN 'NURTURING'
       ELSE 'COLD' END AS tier
FROM ({ONE_LEAD_PER_USER}) l, (SELECT * FROM lead_rules WHERE rule_set = 'default') r
"""

CLASSIFICATION_BY_SNAPSHOT = f"""
WITH t AS ({_TIERED})
SELECT s.snapshot_date, k.tier AS lead_classification,
  (SELECT count(*) FROM t WHERE t.snapshot_date = s.snapshot_date AND t.tier = k.tier) AS leads
FROM (SELECT DISTINCT snapshot_date FROM t) s, (VALUES ('CONVERTED'), ('QUALIFIED'), ('NURTURING'), ('COLD')) k(tier)
"""

LEAD_SCORE_PERCENTILES = f"""
WITH t AS ({_TIERED}),
ranked AS (
  SELECT snapshot_date, tier, lead_score,
    count(*) OVER (PARTITION BY snapshot_date, tier ORDER BY lead_score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
    count(*) OVER (PARTITION BY snapshot_date, tier) AS n
  FROM t
)
SELECT snapshot_date, tier AS lead_classification, any_value(n) AS leads, min(lead_score) AS min_score,
  min(lead_score) FILTER (WHERE at_or_below >= 0.5 * n) AS p50,
  min(lead_score) FILTER (WHERE at_or_below >= 0.9 * n) AS p90,
  max(lead_score) AS max_score
FROM ranked GROUP BY 1, 2
"""

CRM_AUDIT_FLAGS = f"""
WITH v AS (SELECT c.snapshot_date, c.line_no, coalesce(c.crm_id, '') AS crm_id, v.reason
           FROM crm_snapshots c JOIN ({CRM_VALIDATION}) v USING (snapshot_date, line_no)),
firsts AS (SELECT snapshot_date, line_no FROM ({CLEAN_LEADS})
           QUALIFY row_number() OVER (PARTITION BY snapshot_date, crm_id ORDER BY line_no) = 1),
leads AS (SELECT snapshot_date, line_no FROM ({ONE_LEAD_PER_USER}))
SELECT v.snapshot_date, v.line_no, v.crm_id, v.reason,
  v.reason IS NULL AND f.line_no IS NULL AS is_duplicate,
  f.line_no IS NOT NULL AND l.line_no IS NULL AS is_extra_lead,
  l.line_no IS NOT NULL AS is_lead
FROM v
LEFT JOIN firsts f USING (snapshot_date, line_no)
LEFT JOIN leads l USING (snapshot_date, line_no)
"""

CAMPAIGN_SPEND_LATEST = """
SELECT day, platform, ad_account_id, account_id, campaign_name, impressions, clicks, cost_micros, currency,
  timezone('UTC', pulled_at) AS pulled_at
FROM campaign_spend
QUALIFY row_number() OVER (PARTITION BY day, ad_account_id, campaign_name
                           ORDER BY pulled_at DESC, cost_micros DESC, impressions DESC, clicks DESC) = 1
"""

DUPLICATE_EXPORT_LINES = """
SELECT 'ga4' AS source_system, account_id, dt, count(*) AS rows, count(DISTINCT line) AS distinct_payloads,
  count(*) - count(DISTINCT line) AS repeated
FROM ga4_lines WHERE report = 'sessions' GROUP BY 2, 3
UNION ALL
SELECT 'adobe', account_id, dt, count(*), count(DISTINCT p), count(*) - count(DISTINCT p)
FROM (SELECT account_id, dt,
        {'a': report_suite_id, 'b': account_name, 'c': date, 'd': custom_user_id, 'e': marketing_channel, 'f': campaign, 'g': visits} AS p
      FROM adobe_sessions WHERE report = 'sessions')
GROUP BY 2, 3
"""

ACCOUNT_TRAFFIC_QUALITY = f"""
WITH ga4 AS (
  SELECT account_id, dt, CAST(line AS JSON) AS j FROM ga4_lines WHERE report = 'sessions'
),
adobe AS (
  SELECT *, regexp_extract(date, '^([A-Za-z]{{3}}) +([0-9]{{1,2}}), +([0-9]{{4}})$', ['m', 'd', 'y']) AS p
  FROM adobe_sessions WHERE report = 'sessions'
),
adobe_dates AS (
  SELECT *, list_position({_MONTHS}, lower(p.m)) AS mon, try_cast(p.d AS INT) AS dd, try_cast(p.y AS INT) AS yy FROM adobe
),
rows AS (
  SELECT 'ga4' AS source_system, account_id, dt,
    coalesce(json_extract_string(j, '$.custom_dimension_user_id'), '') AS uid,
    CASE WHEN json_exists(j, '$.date') THEN json_extract_string(j, '$.date') ELSE '' END AS date,
    CASE WHEN json_exists(j, '$.sessions') THEN CAST(json_extract(j, '$.sessions') AS BIGINT) ELSE 0 END AS sessions
  FROM ga4
  UNION ALL
  SELECT 'adobe', account_id, dt, coalesce(custom_user_id, ''),
    CASE WHEN mon IS NOT NULL AND mon > 0 AND dd BETWEEN 1 AND day(last_day(make_date(yy, mon, 1)))
         THEN strftime(make_date(yy, mon, dd), '%Y-%m-%d') ELSE '' END,
    visits
  FROM adobe_dates
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS visit
  FROM rows
)
SELECT source_system, account_id, dt, count(*) AS rows, count(*) FILTER (WHERE uid = '') AS anonymous,
  count(*) FILTER (WHERE visit IS NULL) AS bad_date, count(*) FILTER (WHERE sessions IS NULL) AS null_sessions,
  count(*) FILTER (WHERE visit < CAST(dt AS DATE)) AS late
FROM dated GROUP BY 1, 2, 3
"""

_WS_KEY = r"lower(regexp_replace(campaign_name, '^[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'))"

CAMPAIGN_COST_PER_LEAD = f"""
WITH spend AS ({CAMPAIGN_SPEND_LATEST}),
costs AS (
  SELECT {_WS_KEY} AS campaign_key, currency, CAST(sum(cost_micros) AS DOUBLE) / 1000000 AS cost, sum(clicks) AS clicks
  FROM spend GROUP BY 1, 2
),
leads AS (
  SELECT {_WS_KEY} AS campaign_key, count(*) AS leads
  FROM (SELECT f.campaign_name FROM ({ONE_LEAD_PER_USER}) l JOIN ({FIRST_TOUCH_ALL_DATES}) f USING (analytics_user_id)
        WHERE l.snapshot_date = (SELECT max(snapshot_date) FROM crm_snapshots) AND f.campaign_name IS NOT NULL)
  GROUP BY 1
)
SELECT c.campaign_key, c.currency, c.cost, CAST(c.clicks AS BIGINT) AS clicks, coalesce(l.leads, 0) AS leads,
  CASE WHEN coalesce(l.leads, 0) > 0 THEN c.cost / l.leads END AS cost_per_lead
FROM costs c LEFT JOIN leads l USING (campaign_key)
"""
