"""Streaming jobs over small landed files written by the test; each job runs
twice (before and after a second delivery) to resume from its checkpoint."""

import json

from leadlake.operators.attribution import first_touch
from leadlake.plans.daily import build_analytics
from leadlake.streaming import jobs as sj
from tests.helpers import adobe_rows, crm_rows, ga4_rows, inputs


def _line(uid, date, campaign):
    return json.dumps({"property_id": "1", "property_name": "A", "custom_dimension_user_id": uid, "date": date, "campaign_name": campaign, "sessions": 1})


def _deliveries(spark):
    first = ga4_rows(spark, [_line("u1", "2026-04-12", "late"), _line("u2", "2026-04-12", "x")], dt="2026-04-12")
    second = ga4_rows(spark, [_line("u1", "2026-04-01", "earliest"), _line("u1", "2026-04-12", "late"), _line("", "2026-04-13", "a")], dt="2026-04-13")
    adobe = adobe_rows(spark, [("s", "S", "Apr 13, 2026", "u2", "Email", "b", 2)])
    return first, second, adobe


def _run_twice(spark, scratch, start):
    first, second, adobe = _deliveries(spark)
    sources = sj.StreamSources(ga4=f"{scratch}/ga4", adobe=f"{scratch}/adobe", max_files_per_trigger=1)
    first.write.mode("append").parquet(sources.ga4)
    adobe.limit(0).write.mode("append").parquet(sources.adobe)
    for delivery in (None, second):
        if delivery is not None:
            delivery.write.mode("append").parquet(sources.ga4)
            adobe.write.mode("append").parquet(sources.adobe)
        query = start(sources)
        query.awaitTermination()
        assert query.exception() is None
    return first.unionByName(second), adobe


def test_streaming_first_touch_resumes(spark, scratch):
    i0 = inputs(spark)
    ga4, adobe = _run_twice(
        spark, scratch, lambda s: sj.start_first_touch(spark, s, i0.tracked_accounts, f"{scratch}/out", f"{scratch}/ckpt")
    )
    got = sorted(map(tuple, sj.read_first_touch(spark, f"{scratch}/out").collect()))
    want = sorted(map(tuple, first_touch(build_analytics(inputs(spark, ga4=ga4, adobe=adobe))).collect()))
    assert got == want
    assert ("u1", "2026-04-01", "earliest", 3) in got


def test_streaming_ingest_keeps_each_row_once(spark, scratch):
    i0 = inputs(spark)
    ga4, adobe = _run_twice(
        spark, scratch, lambda s: sj.start_analytics_ingest(spark, s, i0.tracked_accounts, f"{scratch}/table", f"{scratch}/ckpt")
    )
    got = sorted(map(tuple, sj.read_ingested(spark, f"{scratch}/table").collect()))
    want = sorted(map(tuple, build_analytics(inputs(spark, ga4=ga4, adobe=adobe)).collect()))
    assert got == want and len(got) == 6


def test_streaming_crm_rejects(spark, scratch):
    lines = [(1, "u1", "c1", "lead", "", "1", "", ""), (2, "u2", "c1", "lead", "", "1", "", ""), (3, "", "c3", "lead", "", "x", "", ""),
             (4, "u4", "c1", "lead", "", "1", "", ""), (5, "u5", "c5", "lead", "", "x", "", "")]
    crm = crm_rows(spark, lines, snapshot="2026-04-06").unionByName(crm_rows(spark, lines[:2], snapshot="2026-04-13"))
    root = f"{scratch}/crm"
    for part in (crm.where("snapshot_date = '2026-04-06'"), crm.where("snapshot_date = '2026-04-13'")):
        part.write.mode("append").parquet(root)
        q = sj.start_crm_rejects(spark, root, f"{scratch}/out", f"{scratch}/ckpt")
        q.awaitTermination()
        assert q.exception() is None
    got = sorted(map(tuple, sj.read_crm_rejects(spark, f"{scratch}/out").collect()))
    assert got == [("2026-04-06", "duplicate_crm_id", 2), ("2026-04-06", "invalid_lead_score", 1), ("2026-04-06", "missing_analytics_user_id", 1),
                   ("2026-04-13", "duplicate_crm_id", 1)]
