import datetime
import json

from leadlake import jobs
from leadlake.plans.dashboard import read_dashboard_table, write_dashboard_table
from leadlake.schemas import CAMPAIGN_SPEND_SCHEMA
from leadlake.sources.rules import load_rule_set
from tests.helpers import crm_rows, ga4_rows, inputs


def _line(user, date, campaign):
    return json.dumps({"property_id": "1", "property_name": "A", "custom_dimension_user_id": user, "date": date, "campaign_name": campaign, "sessions": 1})


def test_every_record_names_its_errors(spark, scratch):
    ga4 = ga4_rows(spark, [_line("u1", "2026-04-12", " Spring "), _line("u1", "2026-04-31", "a"), _line("", None, None)])
    crm = crm_rows(spark, [
        (1, " u1 ", "c1", "converted", "d", "7", "", "x"),
        (2, "u1", "c1", "converted", "d", "7", "", ""),
        (3, None, "c1", "odd", None, "7", "", None),
        (4, "u4", None, "Converted", "d", "x", "", None),
        (5, "u5", None, None, "d", "", "", None),
    ])
    at = datetime.datetime(2026, 4, 1)
    spend = [(at.date(), "ads", 1, "acme", name, 10, 2, cost, "EUR", at + datetime.timedelta(hours=cost)) for name, cost in (("SPRING", 1), ("SPRING", 2), ("winter", 3))]
    i = inputs(spark, ga4=ga4, crm=crm)
    i = type(i)(**{**i.__dict__, "campaign_spend": spark.createDataFrame(spend, CAMPAIGN_SPEND_SCHEMA)})
    for _ in range(2):
        write_dashboard_table(spark, i, load_rule_set(i.lead_rules), f"{scratch}/table")
    rows = read_dashboard_table(spark, f"{scratch}/table").collect()
    found = sorted((r.source_system, r.analytics_user_id, r.campaign_key, r.lead_score, r.lead_classification, r.cost, r.errors) for r in rows if r.source_system != "ga4")
    assert [f for f in found if f[0] == "ads"] == [("ads", None, "spring", None, None, 2e-6, []), ("ads", None, "winter", None, None, 3e-6, ["unknown_campaign"])]
    assert sorted(map(str, (f[1:5] + (f[6],) for f in found if f[0] == "crm"))) == sorted(map(str, [
        ("u1", "spring", 7, "CONVERTED", []),
        ("u1", "spring", 7, "CONVERTED", ["duplicate_crm_id"]),
        ("", None, None, None, ["missing_analytics_user_id", "unknown_status"]),
        ("u4", None, None, None, ["invalid_lead_score", "unknown_status"]),
        ("u5", None, 0, "COLD", ["unknown_status", "not_in_analytics"]),
    ]))
    assert sorted((r.date or "", r.campaign_key or "", r.errors) for r in rows if r.source_system == "ga4") == [
        ("", "", ["invalid_date"]), ("2026-04-12", "spring", []), ("2026-04-31", "a", ["invalid_date"])]


def test_no_record_of_real_tables_is_dropped(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = jobs.dashboard_table(spark, folder)
    crm = spark.read.parquet(f"{folder}/crm_snapshots.parquet")
    newest = crm.agg({"snapshot_date": "max"}).first()[0]
    lines = found.where("source_system = 'crm'")
    assert lines.count() == crm.where(crm.snapshot_date == newest).count()
    assert found.where("source_system IN ('ga4', 'adobe')").count() == jobs.analytics_all_dates(spark, folder).count()
    assert found.where("cost IS NOT NULL").count() == jobs.campaign_spend_latest(spark, folder).count()
    duplicates = jobs.crm_duplicate_rows(spark, folder).where(f"snapshot_date = '{newest}'").count()
    assert lines.where("array_contains(errors, 'duplicate_crm_id')").count() == duplicates
