"""Incremental jobs when data arrives late, repeatedly or out of order."""

import datetime as dt
import json

import pytest

from leadlake.functions.dates import adobe_date_to_iso
from leadlake.operators.quality import crm_dead_letters
from leadlake.plans.daily import build_analytics
from leadlake.plans.reprocess import readmit_recovered
from leadlake.plans.spend import update_spend_table
from leadlake.schemas import CAMPAIGN_SPEND_SCHEMA
from leadlake.streaming import jobs as sj
from tests.helpers import adobe_rows, crm_rows, ga4_rows, inputs, rows_of


def _line(date="2026-03-03", campaign="spring", **more):
    return json.dumps({"property_id": "1", "property_name": "A", "custom_dimension_user_id": "u", "date": date, "campaign_name": campaign, "sessions": 1} | more)


def test_campaign_days_survive_a_source_that_runs_ahead_and_a_far_future_visit(spark, scratch):
    sources = sj.StreamSources(ga4=f"{scratch}/ga4", adobe=f"{scratch}/adobe", max_files_per_trigger=1)
    accounts = inputs(spark).tracked_accounts
    deliveries = [
        (ga4_rows(spark, [_line("2026-03-03"), _line("2027-01-01")], dt="2026-03-03"), adobe_rows(spark, [("s", "S", "Apr 20, 2026", "u", "Email", "spring", 2)], dt="2026-04-20")),
        (ga4_rows(spark, [_line("2026-03-03"), _line("2026-03-04"), _line("2026-02-20")], dt="2026-03-04"), None),
        (ga4_rows(spark, [_line("2026-03-07")], dt="2026-03-07"), None),
    ]
    for ga4, adobe in deliveries:
        ga4.write.mode("append").parquet(sources.ga4)
        if adobe is not None:
            adobe.write.mode("append").parquet(sources.adobe)
        query = sj.start_campaign_sessions_daily(spark, sources, accounts, f"{scratch}/out", f"{scratch}/ckpt")
        query.awaitTermination()
        assert query.exception() is None
    found = {str(r.visit_date): (r.rows, r.sessions) for r in sj.read_campaign_sessions_daily(spark, f"{scratch}/out").collect()}
    assert found == {"2026-03-03": (2, 2), "2026-03-04": (1, 1), "2026-03-07": (1, 1), "2026-04-20": (1, 2), "2027-01-01": (1, 1)}
    final = sj.read_campaign_sessions_daily(spark, f"{scratch}/out", final_only=True)
    assert [str(r.visit_date) for r in final.collect()] == ["2026-03-03"]


def test_an_old_snapshot_can_still_get_crm_lines(spark, scratch):
    lines = [(1, "u1", "c1", "lead", "", "1", "", ""), (2, "", "c2", "lead", "", "1", "", "")]
    later = [(3, "u3", "c1", "lead", "", "1", "", ""), (4, "", "c4", "lead", "", "1", "", "")]
    for rows, snapshot in ((lines, "2026-01-05"), (lines, "2026-04-13"), (later, "2026-01-05")):
        crm_rows(spark, rows, snapshot).write.mode("append").parquet(f"{scratch}/crm")
        query = sj.start_crm_rejects(spark, f"{scratch}/crm", f"{scratch}/out", f"{scratch}/ckpt")
        query.awaitTermination()
        assert query.exception() is None
    assert rows_of(sj.read_crm_rejects(spark, f"{scratch}/out"), "snapshot_date", "reason", "records") == [
        ("2026-01-05", "duplicate_crm_id", 1), ("2026-01-05", "missing_analytics_user_id", 2), ("2026-04-13", "missing_analytics_user_id", 1)]


def test_a_second_pull_on_the_same_day_replaces_the_first(spark, scratch):
    def pull(hour, cost):
        row = (dt.date(2026, 4, 1), "ads", 1, "acme", "spring", 10, 1, cost, "EUR", dt.datetime(2026, 4, 2, hour))
        return spark.createDataFrame([row], CAMPAIGN_SPEND_SCHEMA)

    costs = [update_spend_table(spark, pull(hour, cost), f"{scratch}/spend").first().cost_micros for hour, cost in ((9, 100), (17, 250), (12, 180))]
    assert costs == [100, 250, 250]


def test_malformed_lines_fail_only_the_runs_that_use_them(spark):
    good = ga4_rows(spark, [_line(note={"date": 5}), _line(note='"date": 5')])
    # Lines broken on purpose.
    broken = [_line() + " x", _line() + _line(), _line() + "," + _line(), _line().replace('"', "'"), _line(date=20260303), _line(campaign_name={"a": 1}), _line(sessions="x"), "", "[]", "null"]
    for line in broken:
        other = ga4_rows(spark, [line], account="unlisted")
        assert build_analytics(inputs(spark, ga4=good.unionByName(other))).count() == 2
        for action in ("count", "collect"):
            with pytest.raises(Exception, match="(?i)malformed"):
                getattr(build_analytics(inputs(spark, ga4=ga4_rows(spark, [line]))), action)()


def test_nothing_may_follow_an_adobe_date(spark):
    dates = spark.createDataFrame([("Apr 7, 2026",), ("Apr 7, 2026\n",)], "d string")
    assert [r[0] for r in dates.select(adobe_date_to_iso(dates["d"])).collect()] == ["2026-04-07", ""]


def test_recovered_lines_take_their_place_among_the_leads(spark):
    lines = [(1, "u1", "c1", "a", "", "70.0", "", ""), (2, "u2", "c1", "b", "", "5", "", ""), (3, "u3", "c2", "c", "", "7", "", ""),
             (4, "u4", "c2", "d", "", " 8.00 ", "", ""), (5, "u5", "c3", "e", "", "70.5", "", ""), (6, "", "c4", "f", "", "9.0", "", ""), (7, "u7", "c5", "g", "", "7e1", "", ""), (8, "u8", "c6", "h", "", "70d", "", "")]
    crm = crm_rows(spark, lines)
    stored = crm_dead_letters(crm).withColumnRenamed("snapshot_date", "date").drop("line_no")
    again = readmit_recovered(crm, stored)
    assert rows_of(again.leads, "crm_id", "status", "lead_score", "recovered") == [("c1", "a", 70, True), ("c2", "c", 7, False)]
    left = sorted((r.reason, json.loads(r.raw_record)["status"]) for r in again.dead_letters.collect())
    assert left == [("duplicate_crm_id", "b"), ("duplicate_crm_id", "d"), ("invalid_lead_score", "e"), ("invalid_lead_score", "g"), ("invalid_lead_score", "h"), ("missing_analytics_user_id", "f")]
    twice = readmit_recovered(crm, again.dead_letters)
    assert twice.dead_letters.count() == 6 and rows_of(twice.leads, "crm_id", "status") == [("c1", "a"), ("c2", "c")]
