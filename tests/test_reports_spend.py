import datetime as dt
import json

from pyspark.sql import functions as F

from leadlake import jobs
from leadlake.plans import traffic
from leadlake.plans.daily import build_analytics
from leadlake.plans.reprocess import reprocess_dead_letters
from leadlake.plans.spend import campaign_cost_per_lead, latest_pulls, update_spend_table, upsert_spend
from leadlake.schemas import CAMPAIGN_SPEND_SCHEMA
from leadlake.sources.accounts import account_partitions
from tests.helpers import adobe_rows, ga4_rows, inputs, rows_of


def _pull(day, campaign, cost, pulled, impressions=10, clicks=1, currency="USD"):
    return (dt.date(2026, 4, day), "ads", 7, "acme", campaign, impressions, clicks, cost, currency, dt.datetime(2026, 4, pulled, 3))


def test_latest_pull_wins_with_tie_rules(spark):
    pulls = spark.createDataFrame(
        [
            _pull(1, "spring", 100, 2), _pull(1, "spring", 150, 5), _pull(1, "spring", 150, 5),   # restated, repeated
            _pull(1, "Spring ", 90, 2),                                                           # another name
            _pull(2, "x", 10, 3), _pull(2, "x", 30, 3), _pull(2, "x", 30, 3, impressions=99),     # same pull time
        ],
        CAMPAIGN_SPEND_SCHEMA,
    )
    got = rows_of(latest_pulls(pulls), "campaign_name", "cost_micros", "impressions")
    assert got == [("Spring ", 90, 10), ("spring", 150, 10), ("x", 30, 99)]


def test_incremental_upsert_equals_one_merge(spark, scratch):
    pulls = spark.createDataFrame([_pull(1, "a", 1, 2), _pull(1, "a", 2, 9), _pull(3, "b", 5, 4)], CAMPAIGN_SPEND_SCHEMA)
    root = f"{scratch}/spend"
    update_spend_table(spark, pulls.where(F.dayofmonth("pulled_at") < 5), root)
    twice = update_spend_table(spark, pulls, root)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, upsert_spend(None, pulls).collect()))
    assert sorted(map(tuple, update_spend_table(spark, pulls, root).collect())) == sorted(map(tuple, twice.collect()))


def test_cost_per_lead(spark):
    spend = spark.createDataFrame([_pull(1, " Spring", 2_000_000, 2), _pull(2, "spring", 1_000_000, 3, currency="EUR"), _pull(3, "none", 5, 3)], CAMPAIGN_SPEND_SCHEMA)
    leads = spark.createDataFrame([("u1", "SPRING"), ("u2", "spring "), ("u3", None)], "analytics_user_id string, campaign_name string")
    got = {(r["campaign_key"], r["currency"]): (r["cost"], r["leads"], r["cost_per_lead"]) for r in campaign_cost_per_lead(spend, leads).collect()}
    assert got[("spring", "USD")] == (2.0, 2, 1.0) and got[("spring", "EUR")] == (1.0, 2, 0.5)
    assert got[("none", "USD")] == (5e-06, 0, None)


def _line(**kw):
    base = {"property_id": "111", "property_name": "Acme"}
    base.update(kw)
    return json.dumps(base)


def test_traffic_reports(spark):
    # Made-up export lines and rows.
    lines = [
        _line(custom_dimension_user_id="u1", date="2026-04-11", sessions=2, source_medium="g / cpc", campaign_name="a"),
        _line(custom_dimension_user_id="u1", date="2026-04-11", sessions=2, source_medium="g / cpc", campaign_name="a"),
        _line(custom_dimension_user_id="u2", date="20260413", sessions=None, source_medium="g / cpc"),
        _line(date="2026-04-14", sessions=1),
    ]
    ga4 = ga4_rows(spark, lines).unionByName(ga4_rows(spark, [_line(custom_dimension_user_id="u9")], account="gone"))
    adobe = adobe_rows(spark, [("s", "S", "Apr 13, 2026", "u1", "Email", "b", 3), ("s", "S", "Apr 13, 2026", "u1", "Email", "b", 3), ("s", "S", None, None, None, None, None)])
    i = inputs(spark, ga4=ga4, adobe=adobe)
    quality = {(r["source_system"], r["account_id"]): r for r in traffic.account_traffic_quality(traffic.export_rows(i)).collect()}
    g = quality[("ga4", "acme")]
    assert (g["rows"], g["anonymous"], g["bad_date"], g["null_sessions"], g["late"]) == (4, 1, 1, 1, 2)
    assert ("ga4", "gone") in quality                                   # unlisted accounts are reported too
    a = quality[("adobe", "acme")]
    assert (a["rows"], a["anonymous"], a["bad_date"], a["null_sessions"], a["late"]) == (3, 1, 1, 1, 0)
    dups = {r["source_system"]: (r["rows"], r["distinct_payloads"], r["repeated"]) for r in traffic.duplicate_export_lines(i).where("account_id = 'acme'").collect()}
    assert dups == {"ga4": (4, 3, 1), "adobe": (3, 2, 1)}
    analytics = build_analytics(i)
    lag = dict(((s, d), (n, t)) for s, d, n, t in rows_of(traffic.late_arriving_sessions(analytics), "source_system", "lag_days", "rows", "sessions"))
    assert lag == {("ga4", 2): (2, 4), ("ga4", -1): (1, 1), ("adobe", 0): (2, 6)}
    channel = {r["source_medium"]: (r["rows"], r["sessions"], r["null_sessions"], r["users"]) for r in traffic.sessions_by_channel_daily(analytics).where("source_system = 'ga4'").collect()}
    assert channel == {"g / cpc": (3, 4, 1, 2), "": (1, 1, 0, 0)}
    both = rows_of(traffic.cross_source_users(analytics), "analytics_user_id", "ga4_rows", "adobe_rows")
    assert both == [("u1", 2, 2)]
    kept = traffic.dedupe_analytics_by_user(analytics)
    assert kept.groupBy("processing_date", "analytics_user_id", "date").count().where("analytics_user_id != '' AND count > 1").count() == 0
    assert kept.where("analytics_user_id = ''").count() == 2


def test_top_campaigns_rank_ties_by_name(spark):
    rows = [("acc", c, s) for c, s in [("b", 5), ("a", 5), ("c", 9), ("d", 1), ("e", 1), ("f", None), ("g", 0)]]
    df = spark.createDataFrame(rows, "account_id string, campaign_name string, sessions bigint")
    got = rows_of(traffic.top_campaigns_by_account(df), "rank", "campaign_name", "sessions")
    assert got == [(1, "c", 9), (2, "a", 5), (3, "b", 5), (4, "d", 1), (5, "e", 1)]


def test_account_partitions_select_listed_files_of_one_date(spark):
    accounts = [("acme", "Acme", ["111"], None, True, dt.date(2025, 1, 1)), ("gone", "Gone", ["9"], None, False, dt.date(2025, 1, 1))]
    ga4 = ga4_rows(spark, [_line(), _line()]).unionByName(ga4_rows(spark, [_line()], account="gone")).unionByName(
        ga4_rows(spark, [_line()], dt="2026-04-12")).unionByName(ga4_rows(spark, [_line()], report="engagement"))
    i = inputs(spark, ga4=ga4, accounts=accounts)
    got = rows_of(account_partitions(i.ga4_lines, i.adobe_sessions, i.tracked_accounts, "2026-04-13"), "source_system", "account_id", "rows")
    assert got == [("ga4", "acme", 2)]


def test_reprocessing_recovers_fixed_scores(spark):
    raw = lambda uid, score: json.dumps({"analytics_user_id": uid, "crm_id": "c", "status": "lead", "date": "", "lead_score": score, "last_interaction_days": "", "product_interest": ""})
    dl = spark.createDataFrame(
        [("invalid_lead_score", "crm", raw("u1", "70.0"), "t", "2026-04-13"), ("invalid_lead_score", "crm", raw("u2", "abc"), "t", "2026-04-13"),
         ("missing_analytics_user_id", "crm", raw(" ", "1"), "t", "2026-04-13"), ("duplicate_crm_id", "crm", "{}", "t", "2026-04-13")],
        "reason string, source_system string, raw_record string, error_timestamp string, date string",
    )
    out = {json.loads(r["raw_record"])["analytics_user_id"]: r for r in reprocess_dead_letters(dl).collect()}
    assert set(out) == {"u1", "u2", " "}
    assert out["u1"]["recovered"] and out["u1"]["lead_score"] == 70
    assert not out["u2"]["recovered"] and out["u2"]["new_reason"] == "invalid_lead_score"


def test_all_date_plans_agree_with_single_date_runs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    day = jobs.DEFAULT_RUN_DATE
    by_date = jobs.campaign_funnel_by_date(spark, folder).where(F.col("processing_date") == day).drop("processing_date")
    assert sorted(map(tuple, by_date.collect()), key=str) == sorted(map(tuple, jobs.campaign_lead_funnel(spark, folder).collect()), key=str)
    series = jobs.match_rate_by_date(spark, folder)
    assert series.count() == 56
    one = series.where(F.col("run_date") == day).drop("run_date").collect()
    assert list(map(tuple, one)) == list(map(tuple, jobs.match_rate_alert(spark, folder).collect()))
    first = series.where(F.col("run_date") == "2026-03-02").first()
    assert first["total"] == 0 and first["match_rate"] is None and first["alert"] is False


def test_report_orders(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = jobs.leads_report(spark, folder).select("lead_classification", "lead_score").collect()
    keys = [(r[0], -r[1]) for r in rows]
    assert keys == sorted(keys) and rows[0][0] == "" and len({r[0] for r in rows}) > 2
    stamps = [r[0] for r in jobs.dead_letter_report(spark, folder).select("error_timestamp").collect()]
    assert stamps == sorted(stamps, reverse=True) and len(stamps) > 0
