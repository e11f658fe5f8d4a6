"""Late exports of a built history: the refreshed table must equal a full run."""

import json
from collections import Counter
from dataclasses import replace

import pytest

from leadlake.plans import refresh
from leadlake.plans.run import backfill
from leadlake.sinks.leads_table import read_leads_table
from tests.helpers import adobe_rows, crm_rows, ga4_rows, inputs


def _line(user, campaign):
    return json.dumps({"property_id": "1", "property_name": "A", "custom_dimension_user_id": user, "date": "2026-04-12", "campaign_name": campaign, "sessions": 1})


def _bag(spark, root):
    return Counter(map(tuple, read_leads_table(spark, root).collect()))


@pytest.fixture()
def delivered(spark):
    crm = crm_rows(spark, [(1, "u1", "c1", "converted", "", "1", "", ""), (2, "u2", "c2", "lead", "", "1", "", "")], snapshot="2026-04-06")
    early = ga4_rows(spark, [_line("u1", "b"), _line("", "x")], dt="2026-04-12").unionByName(ga4_rows(spark, [_line("u1", "b")], dt="2026-04-14"))
    late = ga4_rows(spark, [_line("u1", "a"), _line("u2", None), _line("u2", None)], dt="2026-04-12")
    late = late.unionByName(ga4_rows(spark, [_line("u2", "c")], dt="2026-04-13")).unionByName(ga4_rows(spark, ["{}"], dt="2026-04-15", account="other"))
    adobe = adobe_rows(spark, [("s", "S", "Apr 13, 2026", "u9", "Email", "b", 2)], dt="2026-04-13")
    before = inputs(spark, ga4=early, crm=crm)
    return before, replace(before, ga4_lines=late, adobe_sessions=adobe), replace(before, ga4_lines=early.unionByName(late), adobe_sessions=adobe)


EXPECTED = [("2026-04-12", 3, 2, 1, 2, 1), ("2026-04-13", 2, 2, 0, 1, 1)]


def test_only_late_dates_change_and_equal_a_full_run(spark, scratch, delivered):
    before, late, everything = delivered
    backfill(spark, before, f"{scratch}/leads", f"{scratch}/dead", f"{scratch}/progress")
    backfill(spark, everything, f"{scratch}/full", f"{scratch}/full-dead", f"{scratch}/full-progress")
    for attempt in ("first", "again"):
        report = refresh.refresh_after_late_exports(spark, everything, late, f"{scratch}/leads", f"{scratch}/dead", f"{scratch}/{attempt}")
        rows = sorted((str(r.run_date), *r[1:]) for r in report.collect())
        assert _bag(spark, f"{scratch}/leads") == _bag(spark, f"{scratch}/full")
        if attempt == "first":
            assert rows == EXPECTED
    assert [r[3:] for r in rows] == [(2, 2, 0), (1, 1, 0)]
    nothing = replace(late, ga4_lines=late.ga4_lines.limit(0), adobe_sessions=late.adobe_sessions.limit(0))
    assert refresh.refresh_after_late_exports(spark, everything, nothing, f"{scratch}/leads", f"{scratch}/dead", f"{scratch}/none").count() == 0


def test_a_stopped_refresh_is_completed_with_the_same_report(spark, scratch, delivered, monkeypatch):
    before, late, everything = delivered
    backfill(spark, before, f"{scratch}/leads", f"{scratch}/dead", f"{scratch}/progress")
    backfill(spark, everything, f"{scratch}/full", f"{scratch}/full-dead", f"{scratch}/full-progress")

    def stops(*args):
        raise RuntimeError("stopped")

    roots = (f"{scratch}/leads", f"{scratch}/dead", f"{scratch}/refresh")
    # The leads are written, their dead letters are not.
    with monkeypatch.context() as patch:
        patch.setattr("leadlake.plans.run.write_dead_letter_dates", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_after_late_exports(spark, everything, late, *roots)
    report = refresh.refresh_after_late_exports(spark, everything, late, *roots)
    assert sorted((str(r.run_date), *r[1:]) for r in report.collect()) == EXPECTED
    assert _bag(spark, f"{scratch}/leads") == _bag(spark, f"{scratch}/full")
