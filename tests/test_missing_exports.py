import datetime
import random

from leadlake.plans.exports import expected_exports
from leadlake.streaming import jobs as sj
from leadlake.streaming.missing_exports import missing_exports, read_missing_exports, start_missing_exports
from tests.helpers import adobe_rows, ga4_rows, inputs

ACCOUNTS = [
    ("acme", "Acme", ["1"], "a.prod", True, None),
    ("beta", "Beta", ["2"], None, True, None),
    ("none", "None", [], None, True, None),
    ("gone", "Gone", ["3"], "g.prod", False, None),
]


def plain_gaps(dates, arrived, expected):
    found = set()
    for key in expected:
        gap = []
        for day in [*sorted(dates), None]:
            if day is not None and (day, *key) not in arrived:
                gap.append(day)
            elif gap:
                found.add((*key, gap[0], len(gap), day))
                gap = []
    return found


def _found(rows):
    text = lambda d: None if d is None else d.isoformat()
    return {(r.account_id, r.source_system, text(r.missing_from), r.missing_dates, text(r.back_on)) for r in rows.collect()}


def test_gaps_equal_walking_the_dates(spark):
    rng = random.Random(6)
    dates = [(datetime.date(2026, 4, 1) + datetime.timedelta(days=n)).isoformat() for n in range(0, 60, 2)]
    expected = {("acme", "ga4"), ("acme", "adobe"), ("beta", "ga4")}
    arrived = {(d, *key) for d in dates for key in [*expected, ("gone", "ga4")] if rng.random() < 0.6} - {(d, "beta", "ga4") for d in dates}
    rows = [(d, source, account) for d, account, source in arrived] * 2 + [(d, "ga4", None) for d in dates]
    arrivals = spark.createDataFrame(rows, "dt string, source_system string, account_id string")
    found = _found(missing_exports(arrivals, expected_exports(inputs(spark, accounts=ACCOUNTS).tracked_accounts)))
    assert found == plain_gaps(dates, arrived, expected) and ("beta", "ga4", dates[0], 30, None) in found
    assert missing_exports(arrivals.limit(0), expected_exports(inputs(spark).tracked_accounts)).count() == 0


def test_alarms_open_close_and_are_withdrawn_across_restarts(spark, scratch):
    accounts = inputs(spark, accounts=ACCOUNTS).tracked_accounts
    sources = sj.StreamSources(ga4=f"{scratch}/ga4", adobe=f"{scratch}/adobe", max_files_per_trigger=1)
    visit = [("s", "S", "Apr 1, 2026", "u", "Email", "b", 2)]
    deliveries = [
        # Malformed lines count as arrived; other reports only as a date.
        ([("2026-04-01", "acme", "sessions"), ("2026-04-01", "beta", "sessions"), ("2026-04-02", "beta", "engagement")], ["2026-04-01"],
         {("acme", "ga4", "2026-04-02", 1, None), ("beta", "ga4", "2026-04-02", 1, None), ("acme", "adobe", "2026-04-02", 1, None)}),
        ([("2026-04-03", "acme", "sessions")], ["2026-04-02", "2026-04-03"],
         {("acme", "ga4", "2026-04-02", 1, "2026-04-03"), ("beta", "ga4", "2026-04-02", 2, None)}),
    ]
    for ga4, adobe, expected in deliveries:
        for day, account, report in ga4:
            ga4_rows(spark, ["not json"], dt=day, account=account, report=report).coalesce(1).write.mode("append").parquet(sources.ga4)
        for day in adobe:
            adobe_rows(spark, visit, dt=day).coalesce(1).write.mode("append").parquet(sources.adobe)
        query = start_missing_exports(spark, sources, accounts, f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
        assert _found(read_missing_exports(spark, f"{scratch}/out")) == expected
