"""The daily job's core results against independent DuckDB statements, on the
sf0.01 tables and on the copy with nulls, repeated rows and repeated keys."""

import math
from collections import Counter

import duckdb
import pytest

from leadlake import jobs
from leadlake.plans import daily_sql, history_sql, journeys_sql

TABLES = ["ga4_lines", "adobe_sessions", "crm_snapshots", "lead_rules", "tracked_accounts", "campaign_spend"]
CASES = [
    ("validate_crm", daily_sql.CRM_VALIDATION, jobs.crm_validation),
    ("one_lead_per_user", daily_sql.ONE_LEAD_PER_USER, jobs.crm_one_lead_per_user),
    ("first_touch", daily_sql.FIRST_TOUCH_FOR_DAY, jobs.first_touch_for_day),
    ("daily_records", daily_sql.DAILY_RECORDS, jobs.stamped_records_for_day),
    ("run_counters", daily_sql.RUN_COUNTERS, jobs.run_counters),
    ("normalize_crm", daily_sql.CLEAN_LEADS, jobs.crm_clean_rows),
    ("dedup_crm", daily_sql.CLEAN_LEADS_FIRST_PER_CRM_ID, jobs.crm_first_per_crm_id),
    ("prepare_crm", daily_sql.PREPARED_LEADS_OF_LATEST_SNAPSHOT, jobs.prepare_crm_latest),
    ("classify_leads", daily_sql.CLASSIFIED_LEADS, jobs.classified_leads),
    ("enrich_leads", daily_sql.ENRICHED_LEADS_FOR_DAY, jobs.enriched_leads_for_day),
    ("lead_match_status", daily_sql.LEAD_MATCH_FOR_DAY, jobs.lead_match_for_day),
    ("match_rate_alert", daily_sql.MATCH_RATE_FOR_DAY, jobs.match_rate_alert),
    ("build_analytics", daily_sql.UNIFIED_ANALYTICS_FOR_DAY, jobs.analytics_for_day),
    ("union_analytics", daily_sql.UNIFIED_ANALYTICS_ALL_DATES, jobs.analytics_all_dates),
    ("first_touch_history", daily_sql.FIRST_TOUCH_ALL_DATES, jobs.first_touch_all_dates),
    ("sessions_by_channel_daily", daily_sql.SESSIONS_BY_CHANNEL_DAILY, jobs.sessions_by_channel_daily),
    ("cross_source_users", daily_sql.CROSS_SOURCE_USERS, jobs.cross_source_users),
    ("late_arriving_sessions", daily_sql.LATE_ARRIVING_SESSIONS, jobs.late_arriving_sessions),
    ("top_campaigns_by_account", daily_sql.TOP_CAMPAIGNS_BY_ACCOUNT, jobs.top_campaigns_by_account),
    ("sessions_rollup", daily_sql.SESSIONS_ROLLUP, jobs.sessions_rollup),
    ("dead_letter_reasons_by_snapshot", daily_sql.DEAD_LETTER_REASONS_BY_SNAPSHOT, jobs.dead_letter_reasons_by_snapshot),
    ("crm_history", history_sql.CRM_HISTORY, jobs.crm_history_table),
    ("new_leads_per_snapshot", history_sql.NEW_LEADS_PER_SNAPSHOT, jobs.new_leads_per_snapshot),
    ("lead_status_transitions", history_sql.LEAD_STATUS_TRANSITIONS, jobs.lead_status_transitions),
    ("leads_current_state", history_sql.LEADS_CURRENT_STATE, jobs.leads_current_state),
    ("lead_scd2_history", history_sql.LEAD_SCD2_HISTORY, jobs.lead_scd2_history),
    ("classification_by_snapshot", history_sql.CLASSIFICATION_BY_SNAPSHOT, jobs.classification_by_snapshot),
    ("lead_score_percentiles", history_sql.LEAD_SCORE_PERCENTILES, jobs.lead_score_percentiles),
    ("crm_audit_flags", history_sql.CRM_AUDIT_FLAGS, jobs.crm_audit),
    ("campaign_spend_latest", history_sql.CAMPAIGN_SPEND_LATEST, jobs.campaign_spend_latest),
    ("duplicate_export_lines", history_sql.DUPLICATE_EXPORT_LINES, jobs.duplicate_export_lines),
    ("account_traffic_quality", history_sql.ACCOUNT_TRAFFIC_QUALITY, jobs.account_traffic_quality),
    ("campaign_cost_per_lead", history_sql.CAMPAIGN_COST_PER_LEAD, jobs.campaign_cost_per_lead_latest),
    ("scan_ga4", daily_sql.SCAN_GA4, jobs.scan_ga4),
    ("scan_adobe", daily_sql.SCAN_ADOBE, jobs.scan_adobe),
    ("scan_crm", daily_sql.SCAN_CRM_LATEST, jobs.scan_crm_latest),
    ("scan_rules", daily_sql.SCAN_RULES_DEFAULT, jobs.scan_rules),
    ("scan_account_partitions", daily_sql.SCAN_ACCOUNT_PARTITIONS, jobs.scan_account_partitions),
    ("normalize_ga4", daily_sql.NORMALIZED_GA4, jobs.normalize_ga4_lines),
    ("normalize_adobe", daily_sql.NORMALIZED_ADOBE, jobs.normalize_adobe_rows),
    ("union_all_records", daily_sql.UNSTAMPED_RECORDS_FOR_DAY, jobs.unstamped_records_for_day),
    ("conform_record", daily_sql.CONFORMED_LEADS_FOR_DAY, jobs.conformed_leads_for_day),
    ("campaign_lead_funnel", daily_sql.CAMPAIGN_LEAD_FUNNEL_FOR_DAY, jobs.campaign_lead_funnel),
    ("rule_set_comparison", daily_sql.RULE_SET_COMPARISON, jobs.rule_set_comparison),
    ("enrich_leads_history", daily_sql.ENRICHED_LEADS_HISTORY_FOR_DAY, jobs.enriched_leads_history),
    ("touches_before_status_change", journeys_sql.TOUCHES_BEFORE_STATUS_CHANGE, jobs.touches_before_status_change),
    ("time_to_conversion", journeys_sql.TIME_TO_CONVERSION, jobs.time_to_conversion),
    ("lead_id_typos", journeys_sql.LEAD_ID_TYPOS, jobs.unmatched_lead_id_typos),
]


def _value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _bag(rows):
    return Counter(tuple(_value(v) for v in r) for r in rows)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, data_dir, folder_name, name, sql, job):
    folder = f"{data_dir}/{folder_name}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert _bag(got) == _bag(expected)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_dead_letters_match_duckdb(spark, data_dir, folder_name):
    import json

    folder = f"{data_dir}/{folder_name}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")

    def canon(rows):
        return Counter((s, r, src, json.dumps(json.loads(raw), sort_keys=True)) for s, r, src, raw in rows)

    expected = con.execute(daily_sql.DEAD_LETTERS_ALL_SNAPSHOTS).fetchall()
    got = jobs.crm_dead_letters_all(spark, folder).select("snapshot_date", "reason", "source_system", "raw_record").collect()
    assert canon(map(tuple, got)) == canon(expected)
    stamps = {r[0] for r in jobs.crm_dead_letters_all(spark, folder).select("error_timestamp").collect()}
    assert len(stamps) == 1 and next(iter(stamps)).endswith("+00:00")


def test_approximate_queries_within_their_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(f"CREATE VIEW a AS {daily_sql.ANALYTICS_ALL_DATES}")

    exact_users = dict(con.execute(
        "SELECT campaign_name, count(DISTINCT analytics_user_id) FROM a "
        "WHERE campaign_name IS NOT NULL AND campaign_name <> '' AND analytics_user_id <> '' GROUP BY 1").fetchall())
    got = {r["campaign_name"]: r["users"] for r in jobs.approx_distinct_users(spark, folder).collect()}
    assert set(got) == set(exact_users)
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in exact_users.items())

    counts = dict(con.execute(
        "SELECT campaign_name, count(*) FROM a WHERE campaign_name IS NOT NULL AND campaign_name <> '' GROUP BY 1").fetchall())
    total = sum(counts.values())
    heavy = {r["campaign_name"]: r["rows"] for r in jobs.top_campaigns_by_share(spark, folder).collect()}
    for c, n in counts.items():
        if n >= 0.01 * total:
            assert abs(heavy[c] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert c not in heavy

    values = {}
    for src, acc, s in con.execute("SELECT source_system, account_id, sessions FROM a WHERE sessions IS NOT NULL").fetchall():
        values.setdefault((src, acc), []).append(s)
    for r in jobs.approx_session_percentiles(spark, folder).collect():
        group = sorted(values[(r["source_system"], r["account_id"])])
        assert r["rows"] == len(group)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            # The target is the nearest rank ceil(q * n); q * n itself is fractional for small groups.
            target = math.ceil(q * len(group))
            ranks = [i + 1 for i, v in enumerate(group) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(group)


def test_audience_reach_is_close_to_exact_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    exact = {r[:3]: r[3] for r in con.execute(journeys_sql.AUDIENCE_REACH_BY_SPAN).fetchall()}
    found = {tuple(r)[:3]: r.reach for r in jobs.audience_reach_by_span(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
