"""DuckDB statements of what the daily job and its reports compute, used to test them.

Each constant is a query over the input tables registered as views under
their own names (``ga4_lines``, ``adobe_sessions``, ``crm_snapshots``,
``lead_rules``, ``tracked_accounts``) for the default run date and the
'default' rule set.  They restate the rules independently of the Spark code:
window functions for "first row", JSON path tests for absent keys, and an
explicit calendar check for Adobe dates.
"""

from __future__ import annotations

from leadlake.functions.text import UNICODE_DIGIT_VALUES, UNICODE_DIGITS

RUN_DATE = "2026-04-13"

# Python's str.isspace() set, written as RE2 classes: ASCII controls, the
# information separators, NEL and every Unicode separator (\p{Z}).
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f}\x{85}\p{Z}]"

CRM_VALIDATION = f"""
SELECT snapshot_date, line_no,
  CASE
    WHEN analytics_user_id IS NULL OR regexp_replace(analytics_user_id, '^{_WS}+|{_WS}+$', '', 'g') = ''
      THEN 'missing_analytics_user_id'
    WHEN lead_score IS NULL OR lead_score = '' THEN NULL
    WHEN regexp_full_match(translate(regexp_replace(lead_score, '^{_WS}+|{_WS}+$', '', 'g'), '{UNICODE_DIGITS}', '{UNICODE_DIGIT_VALUES}'), '[+-]?[0-9]+(_[0-9]+)*')
         AND try_cast(replace(translate(regexp_replace(lead_score, '^{_WS}+|{_WS}+$', '', 'g'), '{UNICODE_DIGITS}', '{UNICODE_DIGIT_VALUES}'), '_', '') AS BIGINT) IS NOT NULL
      THEN NULL
    ELSE 'invalid_lead_score'
  END AS reason
FROM crm_snapshots
"""

CLEAN_LEADS = f"""
SELECT c.snapshot_date, c.line_no,
  regexp_replace(c.analytics_user_id, '^{_WS}+|{_WS}+$', '', 'g') AS analytics_user_id,
  coalesce(c.crm_id, '') AS crm_id, coalesce(c.status, '') AS status, coalesce(c.date, '') AS date,
  CASE WHEN c.lead_score IS NULL OR c.lead_score = '' THEN 0
       ELSE CAST(replace(translate(regexp_replace(c.lead_score, '^{_WS}+|{_WS}+$', '', 'g'), '{UNICODE_DIGITS}', '{UNICODE_DIGIT_VALUES}'), '_', '') AS BIGINT) END AS lead_score,
  nullif(c.product_interest, '') AS product_interest
FROM crm_snapshots c JOIN ({CRM_VALIDATION}) v USING (snapshot_date, line_no)
WHERE v.reason IS NULL
"""

ONE_LEAD_PER_USER = f"""
WITH dedup AS (
  SELECT * FROM ({CLEAN_LEADS})
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, crm_id ORDER BY line_no) = 1
)
SELECT * FROM dedup
QUALIFY row_number() OVER (PARTITION BY snapshot_date, analytics_user_id ORDER BY line_no) = 1
"""

_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


_LISTED = "account_id IN (SELECT account_id FROM tracked_accounts WHERE listed)"


def _analytics(dt_filter: str, account_filter: str = _LISTED) -> str:
    """Unified analytics columns (plus ``processing_date``) of 'sessions'
    rows whose export date passes ``dt_filter`` and whose account passes
    ``account_filter`` (listed accounts by default)."""
    return f"""
WITH ga4 AS (
  SELECT dt, CAST(line AS JSON) AS j FROM ga4_lines
  WHERE report = 'sessions' AND {dt_filter} AND {account_filter}
),
adobe AS (
  SELECT *, regexp_extract(date, '^([A-Za-z]{{3}}) +([0-9]{{1,2}}), +([0-9]{{4}})$', ['m', 'd', 'y']) AS p
  FROM adobe_sessions
  WHERE report = 'sessions' AND {dt_filter} AND {account_filter}
),
adobe_dates AS (
  SELECT *, list_position({_MONTHS}, lower(p.m)) AS mon, try_cast(p.d AS INT) AS dd, try_cast(p.y AS INT) AS yy FROM adobe
)
SELECT coalesce(json_extract_string(j, '$.custom_dimension_user_id'), '') AS analytics_user_id,
  CASE WHEN json_exists(j, '$.date') THEN json_extract_string(j, '$.date') ELSE '' END AS date,
  json_extract_string(j, '$.campaign_name') AS campaign_name,
  json_extract_string(j, '$.property_id') AS account_id,
  json_extract_string(j, '$.property_name') AS account_name,
  CASE WHEN json_exists(j, '$.source_medium') THEN json_extract_string(j, '$.source_medium') ELSE '' END AS source_medium,
  CASE WHEN json_exists(j, '$.sessions') THEN CAST(json_extract(j, '$.sessions') AS BIGINT) ELSE 0 END AS sessions,
  'ga4' AS source_system, CAST(dt AS DATE) AS processing_date
FROM ga4
UNION ALL
SELECT coalesce(custom_user_id, '') AS analytics_user_id,
  CASE WHEN mon IS NOT NULL AND mon > 0 AND dd BETWEEN 1 AND day(last_day(make_date(yy, mon, 1)))
       THEN strftime(make_date(yy, mon, dd), '%Y-%m-%d') ELSE '' END AS date,
  campaign AS campaign_name, report_suite_id AS account_id, account_name,
  marketing_channel AS source_medium, visits AS sessions, 'adobe' AS source_system, CAST(dt AS DATE) AS processing_date
FROM adobe_dates
"""


ANALYTICS_FOR_DAY = f"""
SELECT analytics_user_id, date, campaign_name, account_id, account_name, source_medium, sessions, source_system
FROM ({_analytics(f"dt = '{RUN_DATE}'")})
"""

ANALYTICS_ALL_DATES = _analytics("TRUE")

FIRST_TOUCH_FOR_DAY = f"""
WITH a AS ({ANALYTICS_FOR_DAY}),
ids AS (SELECT analytics_user_id, count(*) AS touches FROM a WHERE analytics_user_id <> '' GROUP BY 1),
eligible AS (
  SELECT analytics_user_id, date, campaign_name FROM a
  WHERE analytics_user_id <> '' AND date IS NOT NULL AND date <> '' AND campaign_name IS NOT NULL AND campaign_name <> ''
),
firsts AS (
  SELECT analytics_user_id, date AS first_touch_date, campaign_name FROM eligible
  QUALIFY row_number() OVER (PARTITION BY analytics_user_id ORDER BY date COLLATE "C", campaign_name COLLATE "C") = 1
)
SELECT ids.analytics_user_id, firsts.first_touch_date, firsts.campaign_name, ids.touches
FROM ids LEFT JOIN firsts USING (analytics_user_id)
"""

_DAY_LEADS = f"""
SELECT l.*, f.campaign_name, f.analytics_user_id IS NOT NULL AS matched
FROM ({ONE_LEAD_PER_USER}) l
LEFT JOIN ({FIRST_TOUCH_FOR_DAY}) f USING (analytics_user_id)
WHERE l.snapshot_date = (SELECT max(snapshot_date) FROM crm_snapshots WHERE snapshot_date <= '{RUN_DATE}')
"""

_TIER = """
CASE WHEN list_contains(r.converted_statuses, l.status) THEN 'CONVERTED'
     WHEN list_contains(r.qualified_statuses, l.status) AND l.lead_score >= r.qualified_lead_score_threshold THEN 'QUALIFIED'
     WHEN list_contains(r.nurturing_statuses, l.status) THEN 'NURTURING'
     ELSE 'COLD' END
"""

DAILY_RECORDS = f"""
SELECT analytics_user_id, date, '' AS crm_id, '' AS status, CAST(0 AS BIGINT) AS lead_score,
  CAST(NULL AS VARCHAR) AS product_interest, campaign_name, account_id, account_name, source_medium, sessions,
  CAST(0 AS BIGINT) AS conversions, CAST(0.0 AS DOUBLE) AS total_revenue, source_system,
  '' AS lead_classification, DATE '{RUN_DATE}' AS processing_date, '' AS pipeline_run_id
FROM ({ANALYTICS_FOR_DAY})
UNION ALL
SELECT l.analytics_user_id, l.date, l.crm_id, l.status, l.lead_score, l.product_interest, l.campaign_name,
  '' AS account_id, '' AS account_name, '' AS source_medium, CAST(0 AS BIGINT) AS sessions,
  CAST(0 AS BIGINT) AS conversions, CAST(0.0 AS DOUBLE) AS total_revenue, 'crm' AS source_system,
  {_TIER} AS lead_classification, DATE '{RUN_DATE}' AS processing_date, '' AS pipeline_run_id
FROM ({_DAY_LEADS}) l, (SELECT * FROM lead_rules WHERE rule_set = 'default') r
"""

RUN_COUNTERS = f"""
WITH a AS ({ANALYTICS_FOR_DAY}),
s AS (SELECT max(snapshot_date) AS snap FROM crm_snapshots WHERE snapshot_date <= '{RUN_DATE}'),
v AS (SELECT * FROM ({CRM_VALIDATION}) WHERE snapshot_date = (SELECT snap FROM s)),
l AS (SELECT l.*, {_TIER} AS tier FROM ({_DAY_LEADS}) l, (SELECT * FROM lead_rules WHERE rule_set = 'default') r)
SELECT 'ga4/records_processed' AS metric, (SELECT count(*) FROM a WHERE source_system = 'ga4') AS value
UNION ALL SELECT 'adobe/records_processed', (SELECT count(*) FROM a WHERE source_system = 'adobe')
UNION ALL SELECT 'crm/records_processed', (SELECT count(*) FROM v WHERE reason IS NULL)
UNION ALL SELECT 'crm/records_discarded', (SELECT count(*) FROM v WHERE reason IS NOT NULL)
UNION ALL SELECT 'join/crm_matched', (SELECT count(*) FROM l WHERE matched)
UNION ALL SELECT 'join/crm_no_match', (SELECT count(*) FROM l WHERE NOT matched)
UNION ALL SELECT 'classify/converted', (SELECT count(*) FROM l WHERE tier = 'CONVERTED')
UNION ALL SELECT 'classify/qualified', (SELECT count(*) FROM l WHERE tier = 'QUALIFIED')
UNION ALL SELECT 'classify/nurturing', (SELECT count(*) FROM l WHERE tier = 'NURTURING')
UNION ALL SELECT 'classify/cold', (SELECT count(*) FROM l WHERE tier = 'COLD')
"""

CLEAN_LEADS_FIRST_PER_CRM_ID = f"""
SELECT * FROM ({CLEAN_LEADS})
QUALIFY row_number() OVER (PARTITION BY snapshot_date, crm_id ORDER BY line_no) = 1
"""

PREPARED_LEADS_OF_LATEST_SNAPSHOT = f"""
SELECT analytics_user_id, crm_id, status, date, lead_score, product_interest
FROM ({CLEAN_LEADS_FIRST_PER_CRM_ID})
WHERE snapshot_date = (SELECT max(snapshot_date) FROM crm_snapshots)
"""

CLASSIFIED_LEADS = f"""
SELECT l.snapshot_date, l.crm_id, l.status, l.lead_score, {_TIER} AS lead_classification
FROM ({ONE_LEAD_PER_USER}) l, (SELECT * FROM lead_rules WHERE rule_set = 'default') r
"""

ENRICHED_LEADS_FOR_DAY = f"""
SELECT crm_id, analytics_user_id, status, date, lead_score, product_interest, campaign_name FROM ({_DAY_LEADS})
"""

LEAD_MATCH_FOR_DAY = f"""
SELECT crm_id, analytics_user_id, matched FROM ({_DAY_LEADS})
"""

MATCH_RATE_FOR_DAY = f"""
SELECT matched, total,
  CASE WHEN total > 0 THEN matched / total END AS match_rate,
  total > 0 AND matched / total < 0.70 AS alert
FROM (SELECT count(*) FILTER (WHERE matched) AS matched, count(*) AS total FROM ({_DAY_LEADS}))
"""

UNIFIED_ANALYTICS_FOR_DAY = f"""
SELECT analytics_user_id, date, '' AS crm_id, '' AS status, CAST(0 AS BIGINT) AS lead_score,
  CAST(NULL AS VARCHAR) AS product_interest, campaign_name, account_id, account_name, source_medium, sessions,
  CAST(0 AS BIGINT) AS conversions, CAST(0.0 AS DOUBLE) AS total_revenue, source_system,
  '' AS lead_classification, DATE '{RUN_DATE}' AS processing_date, '' AS pipeline_run_id
FROM ({ANALYTICS_FOR_DAY})
"""

_UNIFIED_SELECT = """
SELECT analytics_user_id, date, '' AS crm_id, '' AS status, CAST(0 AS BIGINT) AS lead_score,
  CAST(NULL AS VARCHAR) AS product_interest, campaign_name, account_id, account_name, source_medium, sessions,
  CAST(0 AS BIGINT) AS conversions, CAST(0.0 AS DOUBLE) AS total_revenue, source_system,
  '' AS lead_classification, processing_date, '' AS pipeline_run_id
"""

UNIFIED_ANALYTICS_ALL_DATES = f"{_UNIFIED_SELECT} FROM ({ANALYTICS_ALL_DATES})"

FIRST_TOUCH_ALL_DATES = f"""
WITH a AS ({ANALYTICS_ALL_DATES}),
ids AS (SELECT analytics_user_id, count(*) AS touches, min(processing_date) AS first_dt FROM a WHERE analytics_user_id <> '' GROUP BY 1),
firsts AS (
  SELECT analytics_user_id, date AS first_touch_date, campaign_name FROM a
  WHERE analytics_user_id <> '' AND date IS NOT NULL AND date <> '' AND campaign_name IS NOT NULL AND campaign_name <> ''
  QUALIFY row_number() OVER (PARTITION BY analytics_user_id ORDER BY date COLLATE "C", campaign_name COLLATE "C") = 1
)
SELECT ids.analytics_user_id, firsts.first_touch_date, firsts.campaign_name, ids.touches, ids.first_dt
FROM ids LEFT JOIN firsts USING (analytics_user_id)
"""

SESSIONS_BY_CHANNEL_DAILY = f"""
SELECT processing_date, source_system, source_medium, count(*) AS rows, coalesce(sum(sessions), 0) AS sessions,
  count(*) FILTER (WHERE sessions IS NULL) AS null_sessions,
  count(DISTINCT analytics_user_id) FILTER (WHERE analytics_user_id <> '') AS users
FROM ({ANALYTICS_ALL_DATES}) GROUP BY 1, 2, 3
"""

CROSS_SOURCE_USERS = f"""
SELECT analytics_user_id, count(*) FILTER (WHERE source_system = 'ga4') AS ga4_rows,
  count(*) FILTER (WHERE source_system = 'adobe') AS adobe_rows, min(processing_date) AS first_dt
FROM ({ANALYTICS_ALL_DATES}) WHERE analytics_user_id <> '' GROUP BY 1
HAVING count(*) FILTER (WHERE source_system = 'ga4') > 0 AND count(*) FILTER (WHERE source_system = 'adobe') > 0
"""

LATE_ARRIVING_SESSIONS = f"""
SELECT source_system, CAST(processing_date - CAST(date AS DATE) AS INT) AS lag_days, count(*) AS rows,
  coalesce(sum(sessions), 0) AS sessions
FROM ({ANALYTICS_ALL_DATES})
WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""

TOP_CAMPAIGNS_BY_ACCOUNT = f"""
SELECT account_id, CAST(rank AS INT) AS rank, campaign_name, sessions FROM (
  SELECT account_id, campaign_name, sum(coalesce(sessions, 0)) AS sessions,
    row_number() OVER (PARTITION BY account_id ORDER BY sum(coalesce(sessions, 0)) DESC, campaign_name COLLATE "C") AS rank
  FROM ({ANALYTICS_ALL_DATES})
  WHERE account_id IS NOT NULL AND campaign_name IS NOT NULL AND campaign_name <> ''
  GROUP BY 1, 2
) WHERE rank <= 5
"""

SESSIONS_ROLLUP = f"""
SELECT CAST(3 - grouping(source_system) - grouping(account_id) - grouping(source_medium) AS INT) AS level,
  source_system, account_id, source_medium, count(*) AS rows, coalesce(sum(sessions), 0) AS sessions
FROM ({ANALYTICS_ALL_DATES})
GROUP BY ROLLUP (source_system, account_id, source_medium)
"""

DEAD_LETTER_REASONS_BY_SNAPSHOT = f"""
WITH v AS ({CRM_VALIDATION}),
ranked AS (
  SELECT snapshot_date, row_number() OVER (PARTITION BY snapshot_date, crm_id ORDER BY line_no) AS k FROM ({CLEAN_LEADS})
),
snaps AS (SELECT DISTINCT snapshot_date FROM crm_snapshots)
SELECT s.snapshot_date, r.reason,
  CASE WHEN r.reason = 'duplicate_crm_id'
       THEN (SELECT count(*) FROM ranked WHERE ranked.snapshot_date = s.snapshot_date AND k > 1)
       ELSE (SELECT count(*) FROM v WHERE v.snapshot_date = s.snapshot_date AND v.reason = r.reason) END AS records
FROM snaps s, (VALUES ('missing_analytics_user_id'), ('invalid_lead_score'), ('duplicate_crm_id')) r(reason)
"""

# ---- scans and per-source normalization (every account and date) ----------

SCAN_GA4 = """
SELECT account_id, dt, file_name, line_no,
  json_extract_string(j, '$.property_id') AS property_id,
  json_extract_string(j, '$.property_name') AS property_name,
  json_extract_string(j, '$.date') AS date,
  json_extract_string(j, '$.custom_dimension_user_id') AS custom_dimension_user_id,
  json_extract_string(j, '$.source_medium') AS source_medium,
  json_extract_string(j, '$.campaign_name') AS campaign_name,
  CAST(json_extract(j, '$.sessions') AS BIGINT) AS sessions,
  list_filter(['property_id', 'property_name', 'date', 'custom_dimension_user_id', 'source_medium', 'campaign_name', 'sessions'],
              lambda k: NOT json_exists(j, '$.' || k)) AS absent_keys
FROM (SELECT *, CAST(line AS JSON) AS j FROM ga4_lines WHERE report = 'sessions')
"""

SCAN_ADOBE = """
SELECT account_id, dt, file_name, row_no, report_suite_id, account_name, date, custom_user_id, marketing_channel, campaign, visits
FROM adobe_sessions WHERE report = 'sessions'
"""

SCAN_CRM_LATEST = """
SELECT line_no, analytics_user_id, crm_id, status, date, lead_score, last_interaction_days, product_interest
FROM crm_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM crm_snapshots)
"""

SCAN_RULES_DEFAULT = """
SELECT rule_set, converted_statuses, qualified_statuses, qualified_lead_score_threshold, nurturing_statuses
FROM lead_rules WHERE rule_set = 'default'
"""

SCAN_ACCOUNT_PARTITIONS = f"""
SELECT 'ga4' AS source_system, account_id, file_name, count(*) AS rows FROM ga4_lines
WHERE report = 'sessions' AND dt = '{RUN_DATE}' AND account_id IN (SELECT account_id FROM tracked_accounts WHERE listed)
GROUP BY 2, 3
UNION ALL
SELECT 'adobe', account_id, file_name, count(*) FROM adobe_sessions
WHERE report = 'sessions' AND dt = '{RUN_DATE}' AND account_id IN (SELECT account_id FROM tracked_accounts WHERE listed)
GROUP BY 2, 3
"""

NORMALIZED_GA4 = f"""
{_UNIFIED_SELECT} FROM ({_analytics("TRUE", "TRUE")}) WHERE source_system = 'ga4'
"""

NORMALIZED_ADOBE = f"""
{_UNIFIED_SELECT} FROM ({_analytics("TRUE", "TRUE")}) WHERE source_system = 'adobe'
"""

UNSTAMPED_RECORDS_FOR_DAY = f"""
SELECT * REPLACE (CAST(NULL AS DATE) AS processing_date) FROM ({DAILY_RECORDS})
"""

CONFORMED_LEADS_FOR_DAY = f"""
SELECT analytics_user_id, date, crm_id, status, lead_score, product_interest, campaign_name,
  '' AS account_id, '' AS account_name, '' AS source_medium, CAST(0 AS BIGINT) AS sessions,
  CAST(0 AS BIGINT) AS conversions, CAST(0.0 AS DOUBLE) AS total_revenue, 'crm' AS source_system,
  '' AS lead_classification, CAST(NULL AS DATE) AS processing_date, '' AS pipeline_run_id
FROM ({_DAY_LEADS})
"""

CAMPAIGN_LEAD_FUNNEL_FOR_DAY = f"""
SELECT campaign_name, count(*) AS leads,
  count(*) FILTER (WHERE lead_classification = 'CONVERTED') AS converted,
  count(*) FILTER (WHERE lead_classification = 'QUALIFIED') AS qualified,
  count(*) FILTER (WHERE lead_classification = 'NURTURING') AS nurturing,
  count(*) FILTER (WHERE lead_classification = 'COLD') AS cold
FROM ({DAILY_RECORDS}) WHERE source_system = 'crm' GROUP BY 1
"""

def _tier_under(rule_set: str, alias: str) -> str:
    return f"""
(SELECT CASE WHEN list_contains(r.converted_statuses, l.status) THEN 'CONVERTED'
     WHEN list_contains(r.qualified_statuses, l.status) AND l.lead_score >= r.qualified_lead_score_threshold THEN 'QUALIFIED'
     WHEN list_contains(r.nurturing_statuses, l.status) THEN 'NURTURING'
     ELSE 'COLD' END FROM lead_rules r WHERE r.rule_set = '{rule_set}') AS {alias}"""


RULE_SET_COMPARISON = f"""
SELECT tier_a, tier_b, count(*) AS leads FROM (
  SELECT {_tier_under("default", "tier_a")}, {_tier_under("strict", "tier_b")}
  FROM ({ONE_LEAD_PER_USER}) l WHERE l.snapshot_date = (SELECT max(snapshot_date) FROM crm_snapshots)
) GROUP BY 1, 2
"""

ENRICHED_LEADS_HISTORY_FOR_DAY = f"""
WITH a AS (SELECT * FROM ({ANALYTICS_ALL_DATES}) WHERE processing_date <= DATE '{RUN_DATE}' AND analytics_user_id <> ''),
seen AS (SELECT DISTINCT analytics_user_id FROM a),
firsts AS (
  SELECT analytics_user_id, date AS first_touch_date, campaign_name FROM a
  WHERE date IS NOT NULL AND date <> '' AND campaign_name IS NOT NULL AND campaign_name <> ''
  QUALIFY row_number() OVER (PARTITION BY analytics_user_id ORDER BY date COLLATE "C", campaign_name COLLATE "C") = 1
)
SELECT l.crm_id, l.analytics_user_id, f.first_touch_date, f.campaign_name, s.analytics_user_id IS NOT NULL AS matched
FROM ({ONE_LEAD_PER_USER}) l
LEFT JOIN firsts f USING (analytics_user_id)
LEFT JOIN seen s USING (analytics_user_id)
WHERE l.snapshot_date = (SELECT max(snapshot_date) FROM crm_snapshots WHERE snapshot_date <= '{RUN_DATE}')
"""

# Dead letters of every snapshot without the run timestamp; raw_record
# compares by parsed JSON value.
DEAD_LETTERS_ALL_SNAPSHOTS = f"""
SELECT c.snapshot_date, v.reason, 'crm' AS source_system,
  CAST(json_object('analytics_user_id', c.analytics_user_id, 'crm_id', c.crm_id, 'status', c.status, 'date', c.date,
                   'lead_score', c.lead_score, 'last_interaction_days', c.last_interaction_days,
                   'product_interest', c.product_interest) AS VARCHAR) AS raw_record
FROM crm_snapshots c JOIN ({CRM_VALIDATION}) v USING (snapshot_date, line_no)
WHERE v.reason IS NOT NULL
UNION ALL
SELECT snapshot_date, 'duplicate_crm_id', 'crm',
  CAST(json_object('analytics_user_id', analytics_user_id, 'crm_id', crm_id, 'status', status, 'date', date,
                   'lead_score', lead_score, 'product_interest', product_interest) AS VARCHAR)
FROM ({CLEAN_LEADS})
QUALIFY row_number() OVER (PARTITION BY snapshot_date, crm_id ORDER BY line_no) > 1
"""
