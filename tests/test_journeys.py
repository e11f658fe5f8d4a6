import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from leadlake.plans.journeys import campaign_journeys


def went_through(touches, journey):
    ended = ""
    for name in journey:
        later = [d for d, c in touches if c == name and d > ended]
        if not later:
            return False
        ended = min(later)
    return True


def test_journeys_equal_trying_every_order(spark):
    rng = random.Random(3)
    leads, rows, met = [], [], {}
    for i in range(70):
        won = rng.random() < 0.6
        visits = [(f"2026-04-{rng.randrange(10, 16)}", rng.choices("abcd", [6, 4, 2, 1])[0]) for _ in range(rng.randrange(0, 9))]
        leads.append((f"u{i}", won))
        rows += [(f"u{i}", d, c) for d, c in visits]
        if visits:
            met[f"u{i}"] = (won, visits)
    rows += rows[:40] + [("u1", "", "a"), ("u1", None, "a"), ("u2", "2026-04-10", ""), ("u2", "2026-04-10", None), ("stranger", "2026-04-10", "a")]
    leads = spark.createDataFrame(leads + [("nobody", None)], "analytics_user_id string, won boolean")
    analytics = spark.createDataFrame(rows, "analytics_user_id string, date string, campaign_name string")

    needed = max(5, -(-sum(won for won, _ in met.values()) * 20 // 100))
    expected = {}
    for length in range(2, 7):
        for journey in product("abcd", repeat=length):
            through = [won for won, visits in met.values() if went_through(visits, journey)]
            if sum(through) >= needed:
                expected[journey] = (sum(through), len(through))
    found = {tuple(r.journey): r for r in campaign_journeys(leads, analytics, F.col("won"), min_percent=20, min_leads=5).collect()}
    assert max(map(len, expected)) > 2
    assert {j: (r.converted, r.leads) for j, r in found.items()} == expected
    assert all(r.conversion_rate == pytest.approx(r.converted / r.leads) for r in found.values())
    assert campaign_journeys(leads, analytics.limit(0), F.col("won")).count() == 0
