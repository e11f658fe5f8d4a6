import datetime as dt
import json

from leadlake.plans import exports
from leadlake.plans.daily import build_analytics
from tests.helpers import adobe_rows, crm_rows, ga4_rows, inputs


def _ga4(spark, touches, day="2026-04-13", account="acme"):
    """touches: (user, date, campaign)."""
    lines = [json.dumps({"property_id": "1", "property_name": "A", "custom_dimension_user_id": u, "date": d, "campaign_name": c, "sessions": 1}) for u, d, c in touches]
    return ga4_rows(spark, lines, dt=day, account=account)


def _snapshots(spark):
    days = ["2026-04-06", "2026-04-13", "2026-04-20", "2026-04-27"]
    weeks = [[("u", "back", "new", "1"), ("v", "rejected", "new", "1"), ("w", "stays", "new", "1")], [("v", "rejected", "won", "x"), ("w", "stays", "won", "1")],
             [("v", "rejected", "won", "x"), ("w", "stays", "new", "1"), ("n", "late", "new", "1")], [("u", "back", "won", "1"), ("v", "rejected", "won", "1"), ("n", "late", "won", "1"), ("e", "", "won", "1")]]
    out = None
    for day, leads in zip(days, weeks):
        rows = crm_rows(spark, [(n, u, c, s, "", score, "", "") for n, (u, c, s, score) in enumerate(leads)], day)
        out = rows if out is None else out.unionByName(rows)
    return out


def test_missing_and_small_exports_show(spark):
    day = dt.date(2025, 1, 1)
    accounts = [("acme", "Acme", ["1"], "suite", True, day), ("web", "Web", ["2"], None, True, day), ("off", "Off", ["3"], "x", False, day)]
    ga4 = _ga4(spark, [("u", "", "")] * 4, "2026-04-12").unionByName(_ga4(spark, [("u", "", "")])).unionByName(_ga4(spark, [("u", "", "")], account="off"))
    found = exports.export_completeness(inputs(spark, ga4=ga4, adobe=adobe_rows(spark, [("s", "S", "", "u", "", "", 1)]), accounts=accounts))
    assert sorted(((str(r.run_date), r.account_id, r.source_system, r.rows, r.usual_rows, r.ratio) for r in found.collect()), key=str) == [
        ("2026-04-12", "acme", "adobe", 0, None, None), ("2026-04-12", "acme", "ga4", 4, None, None), ("2026-04-12", "web", "ga4", 0, None, None),
        ("2026-04-13", "acme", "adobe", 1, 0.0, None), ("2026-04-13", "acme", "ga4", 1, 4.0, 0.25), ("2026-04-13", "web", "ga4", 0, 0.0, None)]


def test_audiences_overlap(spark):
    touches = [("u", "", "a"), ("u", "", "b"), ("u", "", "b"), ("v", "", "a"), ("v", "", "b"), ("w", "", "c"), ("w", "", "a"), ("", "", "c"), ("x", "", None), ("x", "", "b")]
    found = exports.campaign_audience_overlap(build_analytics(inputs(spark, ga4=_ga4(spark, touches))))
    assert sorted(map(tuple, found.collect())) == [("a", "b", 3, 3, 2, 0.5), ("a", "c", 3, 1, 1, 1 / 3)]
