"""Dates on which an account's daily traffic moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.plans.exports import export_completeness
from leadlake.sources.accounts import only_listed
from leadlake.sources.adobe import scan_adobe_rows
from leadlake.sources.ga4 import parse_ga4_lines, sessions_lines
from leadlake.sources.tables import Inputs

PENALTY = 3.0


def stretch_starts(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Cut a series into stretches of steady level and return where they begin.

    The cheapest cut has the smallest sum of squared distances from the mean
    of each stretch plus ``penalty`` × ln(n) × the noise for every stretch after
    the first; the noise is half the mean squared step between successive
    values.  Of equal cuts the one with fewest stretches counts, then the
    one with the earliest changes.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    price = penalty * np.log(n) * noise
    # Sums around the mean stay small, which keeps their differences exact enough.
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    close = 1e-9 * max(1.0, float(squares[-1]))
    cost, best = np.zeros(n + 1), [[]] + [[0]] * n
    cost[0] = -price
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = cost[:end] + price + np.maximum(spread, 0)
        cost[end] = total.min()
        equal = np.flatnonzero(total <= cost[end] + close)
        best[end] = min((best[i] + [int(i)] for i in equal), key=lambda cut: (len(cut), cut))
    return best[n]


def daily_sessions(inputs: Inputs) -> DataFrame:
    """``(account_id, source_system, run_date, sessions)`` for every expected
    export of every date; a missing export has 0."""
    ga4 = parse_ga4_lines(only_listed(sessions_lines(inputs.ga4_lines), inputs.tracked_accounts))
    adobe = only_listed(scan_adobe_rows(inputs.adobe_sessions), inputs.tracked_accounts)
    rows = ga4.select("account_id", "dt", F.lit("ga4").alias("source_system"), "sessions").unionByName(
        adobe.select("account_id", "dt", F.lit("adobe").alias("source_system"), F.col("visits").alias("sessions"))
    )
    sums = rows.groupBy("account_id", "source_system", F.to_date("dt").alias("run_date")).agg(F.sum("sessions").alias("sessions"))
    expected = export_completeness(inputs).select("account_id", "source_system", "run_date")
    return expected.join(sums, ["account_id", "source_system", "run_date"], "left").fillna(0, ["sessions"])


def traffic_levels(daily: DataFrame) -> DataFrame:
    """One row per stretch of ``daily_sessions`` on one level: its first and last
    date, its mean and the change from the stretch before.

    A series has one value per date, so a group is bounded by the calendar.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("run_date")
        values = series["sessions"].to_numpy(float)
        starts = stretch_starts(values)
        ends = [*starts[1:], len(values)]
        levels = pd.Series([values[a:b].mean() for a, b in zip(starts, ends)])
        dates = series["run_date"].to_numpy()
        return pd.DataFrame(
            {
                "account_id": series["account_id"].iloc[0],
                "source_system": series["source_system"].iloc[0],
                "from_date": dates[starts],
                "to_date": dates[[e - 1 for e in ends]],
                "level": levels,
                "change": levels.diff(),
            }
        )

    schema = "account_id string, source_system string, from_date date, to_date date, level double, change double"
    found = daily.groupBy("account_id", "source_system").applyInPandas(cut, schema)
    return found.withColumn("change", F.nanvl("change", F.lit(None).cast("double")))
