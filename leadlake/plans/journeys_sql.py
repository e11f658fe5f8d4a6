"""DuckDB statements of the lead journey reports, over the input tables
registered as views under their own names.  They state the results by comparing
all rows, which suits small tables only."""

from leadlake.plans.daily_sql import ONE_LEAD_PER_USER, UNIFIED_ANALYTICS_ALL_DATES
from leadlake.plans.history_sql import CRM_HISTORY, SEQUENCED_HISTORY


def _real_date(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({column} AS DATE) END"


TOUCHES_BEFORE_STATUS_CHANGE = f"""
WITH h AS ({SEQUENCED_HISTORY}),
changes AS (
  SELECT c.crm_id, c.snapshot_date, c.analytics_user_id, p.status AS from_status, c.status AS to_status
  FROM h c JOIN h p ON p.crm_id = c.crm_id AND p.seq = c.seq - 1
  WHERE p.status <> c.status AND c.crm_id <> ''),
visits AS (SELECT analytics_user_id, campaign_name, {_real_date("date")} AS day FROM ({UNIFIED_ANALYTICS_ALL_DATES}) WHERE campaign_name <> '')
SELECT c.crm_id, c.snapshot_date, v.campaign_name, any_value(c.from_status) AS from_status, any_value(c.to_status) AS to_status,
  count(v.day) AS touches, max(v.day) AS last_touch
FROM changes c LEFT JOIN visits v ON v.analytics_user_id = c.analytics_user_id
  AND v.day BETWEEN CAST(c.snapshot_date AS DATE) - 14 AND CAST(c.snapshot_date AS DATE) - 1
GROUP BY 1, 2, 3
"""

TIME_TO_CONVERSION = f"""
WITH h AS (
  SELECT *, {_real_date("date")} AS created,
    coalesce(list_contains((SELECT converted_statuses FROM lead_rules WHERE rule_set = 'default'), status), FALSE) AS won
  FROM ({CRM_HISTORY}) WHERE crm_id <> ''),
observed AS (
  SELECT date_diff('day', created, CAST(snapshot_date AS DATE)) // 7 AS age_weeks, won FROM h
  WHERE created <= CAST(snapshot_date AS DATE)
    AND EXISTS (SELECT 1 FROM h e WHERE e.crm_id = h.crm_id AND e.snapshot_date < h.snapshot_date)
    AND NOT EXISTS (SELECT 1 FROM h e WHERE e.crm_id = h.crm_id AND e.snapshot_date < h.snapshot_date AND e.won)),
ages AS (SELECT age_weeks, count(*) AS at_risk, count(*) FILTER (WHERE won) AS converted FROM observed GROUP BY 1)
SELECT a.age_weeks, a.at_risk, a.converted,
  1 - (SELECT product(1 - b.converted / b.at_risk) FROM ages b WHERE b.age_weeks <= a.age_weeks) AS share_converted
FROM ages a
"""

LEAD_ID_TYPOS = f"""
WITH known AS (
  SELECT analytics_user_id AS known_id, count(*) AS known_rows FROM ({UNIFIED_ANALYTICS_ALL_DATES})
  WHERE analytics_user_id <> '' GROUP BY 1),
leads AS (
  SELECT crm_id, analytics_user_id FROM ({ONE_LEAD_PER_USER})
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM crm_snapshots) AND analytics_user_id NOT IN (SELECT known_id FROM known))
SELECT crm_id, known_id, analytics_user_id, known_rows, count(*) OVER (PARTITION BY crm_id, analytics_user_id) AS candidates
FROM leads JOIN known ON abs(length(analytics_user_id) - length(known_id)) <= 1 AND damerau_levenshtein(analytics_user_id, known_id) = 1
"""

AUDIENCE_REACH_BY_SPAN = f"""
WITH users AS (
  SELECT DISTINCT processing_date, campaign_name, analytics_user_id FROM ({UNIFIED_ANALYTICS_ALL_DATES})
  WHERE analytics_user_id <> '' AND campaign_name <> ''),
spans AS (
  SELECT DISTINCT CAST(processing_date - (days - 1) AS DATE) AS from_date, processing_date AS to_date
  FROM users, (VALUES (7), (28)) AS lengths(days))
SELECT from_date, to_date, campaign_name, CAST(count(DISTINCT analytics_user_id) AS DOUBLE) AS reach
FROM spans JOIN users ON processing_date BETWEEN from_date AND to_date
GROUP BY GROUPING SETS ((from_date, to_date, campaign_name), (from_date, to_date))
"""
