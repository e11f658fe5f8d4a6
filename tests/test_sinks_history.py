import json
import os

from pyspark.sql import functions as F
from leadlake.plans.daily import plan_daily
from leadlake.plans.run import backfill
from leadlake.sinks.dead_letter import read_dead_letters, write_dead_letters
from leadlake.sinks.leads_table import read_leads_table, write_leads_partition, write_leads_partitions
from tests.helpers import crm_rows, ga4_rows, inputs, rows_of


def _line(uid):
    return json.dumps({"property_id": "1", "property_name": "A", "custom_dimension_user_id": uid, "date": "2026-04-13", "campaign_name": "c"})


def test_partition_rerun_replaces_only_its_date(spark, scratch):
    ga4 = ga4_rows(spark, [_line("a"), _line("b")], dt="2026-04-13").unionByName(ga4_rows(spark, [_line("c")], dt="2026-04-14"))
    crm = crm_rows(spark, [(1, "a", "c1", "form_completed", "", "75", "", "")], snapshot="2026-04-06")
    i = inputs(spark, ga4=ga4, crm=crm)
    root = f"{scratch}/leads"
    write_leads_partition(plan_daily(i, ["2026-04-13"], "default").records(), root, "2026-04-13")
    write_leads_partition(plan_daily(i, ["2026-04-14"], "default").records(), root, "2026-04-14")
    write_leads_partition(plan_daily(i, ["2026-04-13"], "strict").records(), root, "2026-04-13")
    table = read_leads_table(spark, root)
    got = rows_of(table.where("source_system = 'crm'"), "processing_date", "lead_classification")
    assert [(str(d), c) for d, c in got] == [("2026-04-13", "COLD"), ("2026-04-14", "QUALIFIED")]
    assert table.where("processing_date = '2026-04-13'").count() == 3
    # An empty rerun leaves the date empty and other dates untouched.
    write_leads_partition(plan_daily(i, ["2026-04-13"]).records().limit(0), root, "2026-04-13")
    table = read_leads_table(spark, root)
    assert table.where("processing_date = '2026-04-13'").count() == 0
    assert table.where("processing_date = '2026-04-14'").count() == 2
    assert table.columns[-2:] == ["processing_date", "pipeline_run_id"]


def test_many_dates_are_written_without_a_file_from_every_task(spark, scratch):
    ga4 = ga4_rows(spark, [_line(f"u{n}") for n in range(40)], dt="2026-04-13")
    ga4 = ga4.unionByName(ga4.withColumn("dt", F.lit("2026-04-14")))
    records = plan_daily(inputs(spark, ga4=ga4), ["2026-04-13", "2026-04-14"]).records().repartition(16)
    write_leads_partitions(records, f"{scratch}/leads")
    table = read_leads_table(spark, f"{scratch}/leads")
    assert table.count() == 80 and len(table.inputFiles()) == 2


def test_dead_letter_files_keep_nulls_and_rerun(spark, scratch):
    crm = crm_rows(spark, [(1, "", "c1", None, None, None, None, None)], snapshot="2026-04-06")
    i = inputs(spark, crm=crm, ga4=ga4_rows(spark, [_line("a")]))
    root = f"{scratch}/dl"
    for d in ["2026-04-13", "2026-04-13"]:
        write_dead_letters(plan_daily(i, [d]).dead_letters(), root, d)
    rows = read_dead_letters(spark, root).collect()
    assert len(rows) == 1 and rows[0]["date"] == "2026-04-13"
    files = [f for f in os.listdir(f"{root}/date=2026-04-13") if f.endswith(".json")]
    text = "".join(open(f"{root}/date=2026-04-13/{f}").read() for f in files)
    payload = json.loads(json.loads(text.splitlines()[0])["raw_record"])
    assert payload["status"] is None and "product_interest" in payload


def test_backfill_resumes_without_doubling(spark, scratch):
    ga4 = ga4_rows(spark, [_line("a")], dt="2026-04-13").unionByName(ga4_rows(spark, [_line("a")], dt="2026-04-14"))
    i = inputs(spark, ga4=ga4, crm=crm_rows(spark, [(1, "a", "c1", "lead", "", "1", "", "")], snapshot="2026-04-13"))
    roots = (f"{scratch}/leads", f"{scratch}/dl", f"{scratch}/progress")
    first = backfill(spark, i, *roots, run_dates=["2026-04-13"])
    again = backfill(spark, i, *roots, run_dates=["2026-04-13", "2026-04-14"], dates_per_job=1)
    assert first.finished == ["2026-04-13"] and again.skipped == ["2026-04-13"] and again.finished == ["2026-04-14"]
    table = read_leads_table(spark, roots[0])
    assert rows_of(table.groupBy("processing_date").count(), "processing_date", "count") == [
        (__import__("datetime").date(2026, 4, 13), 2), (__import__("datetime").date(2026, 4, 14), 2)]


def _history(spark):
    rows = [
        ("2026-03-09", "u1", "c1", "lead", "", 1, None),
        ("2026-03-16", "u1", "c1", "lead", "", 1, None),
        ("2026-03-23", "u1", "c1", "email_opened", "", 1, None),
        ("2026-04-06", "u1", "c1", "email_opened", "", 1, None),   # absent on 03-30: a new stretch
        ("2026-03-09", "u2", "c2", "lead", "", 5, None),
        ("2026-03-16", "u3", "c3", "lead", "", 5, None),
        ("2026-03-30", "u4", "c4", "lead", "", 5, None),
    ]
    return spark.createDataFrame(rows, "snapshot_date string, analytics_user_id string, crm_id string, status string, date string, lead_score bigint, product_interest string")


def test_run_daily_writes_both_outputs_and_reports(spark, scratch):
    from leadlake.plans.run import run_daily

    ga4 = ga4_rows(spark, [_line("a"), _line("a"), _line("")], dt="2026-04-13")
    crm = crm_rows(spark, [
        (1, "a", "c1", "converted", "", "1", "", ""),
        (2, "b", "c2", "lead", "", "1", "", ""),
        (3, "", "c3", "lead", "", "1", "", ""),
        (4, "d", "c2", "lead", "", "1", "", ""),
    ], snapshot="2026-04-13")
    i = inputs(spark, ga4=ga4, crm=crm)
    for _ in range(2):
        result = run_daily(spark, i, "2026-04-13", f"{scratch}/leads", f"{scratch}/dl")
    assert result.counters == {
        "ga4/records_processed": 3, "adobe/records_processed": 0, "crm/records_processed": 3,
        "crm/records_discarded": 1, "join/crm_matched": 1, "join/crm_no_match": 1,
        "classify/converted": 1, "classify/qualified": 0, "classify/nurturing": 0, "classify/cold": 1,
    }
    assert result.match_rate == 0.5 and result.alert
    assert read_leads_table(spark, f"{scratch}/leads").count() == 5
    assert rows_of(read_dead_letters(spark, f"{scratch}/dl"), "reason") == [("duplicate_crm_id",), ("missing_analytics_user_id",)]


def test_backfill_clears_dates_of_an_unfinished_attempt(spark, scratch):

    ga4 = ga4_rows(spark, [_line("a")], dt="2026-04-13")
    i = inputs(spark, ga4=ga4.unionByName(ga4_rows(spark, [_line("z")], dt="2026-04-14")))
    roots = (f"{scratch}/leads", f"{scratch}/dl", f"{scratch}/progress")
    # An earlier attempt wrote both dates and stopped before logging them finished.
    backfill(spark, i, *roots, run_dates=["2026-04-13", "2026-04-14"])
    spark.read.parquet(roots[2]).where("state = 'started'").write.mode("overwrite").parquet(f"{scratch}/progress2")
    roots = (roots[0], roots[1], f"{scratch}/progress2")
    # The inputs changed since: 2026-04-14 now has no rows at all.
    again = backfill(spark, inputs(spark, ga4=ga4), *roots, run_dates=["2026-04-13", "2026-04-14"])
    assert again.finished == ["2026-04-13", "2026-04-14"]
    table = read_leads_table(spark, roots[0])
    assert [str(r[0]) for r in table.select("processing_date").distinct().collect()] == ["2026-04-13"]
    assert table.count() == 1
