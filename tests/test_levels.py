import datetime as dt
import math
import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from leadlake import jobs
from leadlake.plans.levels import stretch_starts, traffic_levels


def cheapest_cut(values):
    """Try every cut."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    found = []
    for size in range(n):
        for changes in combinations(range(1, n), size):
            cost = 3 * math.log(n) * noise * size
            for a, b in zip((0, *changes), (*changes, n)):
                mean = sum(values[a:b]) / (b - a)
                cost += sum((v - mean) ** 2 for v in values[a:b])
            found.append((round(cost, 6), size, changes))
    return [0, *min(found)[2]]


def test_cuts_are_the_cheapest():
    rng = random.Random(6)
    series = [[5], [3, 3, 3, 3], [0, 0, 9, 9], [1, 2], [0, 1, 0, 1, 0, 1], [0] * 6 + [50] * 4]
    series += [[rng.choice((0, 1, 40)) + 100 * (i > at) for i in range(10)] for at in range(0, 10)]
    series += [[rng.randrange(3) for _ in range(9)] for _ in range(20)]
    for values in series:
        assert stretch_starts(np.array(values, float)) == cheapest_cut(values)


def test_levels_and_changes(spark):
    day = dt.date(2026, 4, 1)
    rows = [("a", "ga4", day + dt.timedelta(i), 100 + i % 2 if i < 12 else i % 2) for i in range(20)]
    rows += [("a", "adobe", day, 7)]
    daily = spark.createDataFrame(rows, "account_id string, source_system string, run_date date, sessions long").repartition(3)
    found = sorted(map(tuple, traffic_levels(daily).collect()), key=lambda r: r[1:3])
    cut = day + dt.timedelta(12)
    assert found == [
        ("a", "adobe", day, day, 7.0, None),
        ("a", "ga4", day, cut - dt.timedelta(1), 100.5, None),
        ("a", "ga4", cut, day + dt.timedelta(19), 0.5, -100.0),
    ]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stretches_cover_every_date_and_session(spark, data_dir, tables):
    found = jobs.traffic_change_points(spark, f"{data_dir}/{tables}").collect()
    con = duckdb.connect()
    ga4, adobe, accounts = (f"read_parquet('{data_dir}/{tables}/{t}.parquet')" for t in ("ga4_lines", "adobe_sessions", "tracked_accounts"))
    listed = f"report = 'sessions' AND account_id IN (SELECT account_id FROM {accounts} WHERE listed AND"
    sums = dict(con.execute(f"""
        SELECT 'ga4', coalesce(sum(CAST(json_extract(CAST(line AS JSON), '$.sessions') AS BIGINT)), 0) FROM {ga4} WHERE {listed} len(ga4_property_ids) > 0)
        UNION ALL SELECT 'adobe', coalesce(sum(visits), 0) FROM {adobe} WHERE {listed} adobe_report_suite_id IS NOT NULL)""").fetchall())
    dates = [d for (d,) in con.execute(f"SELECT DISTINCT CAST(dt AS DATE) FROM (SELECT dt FROM {ga4} UNION SELECT dt FROM {adobe})").fetchall()]
    for source, total in sums.items():
        rows = [r for r in found if r.source_system == source]
        covered = [sum(r.from_date <= d <= r.to_date for d in dates) for r in rows]
        assert sum(n * r.level for n, r in zip(covered, rows)) == pytest.approx(float(total))
        assert sum(covered) == len(dates) * len({r.account_id for r in rows})
