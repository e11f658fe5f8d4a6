"""Credit for campaigns by what conversion would lose without them.

The journeys of all leads make a Markov chain: from start over the campaigns met
to 'converted' or 'lost'.  Removing a campaign sends every move into it to
'lost'.  What that costs is the chance of ever meeting the campaign times the
chance of converting from there, and both follow from the expected visits to each
campaign, so the chain is solved once and not once per campaign.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.operators.attribution import eligible_touch

#: The chain is solved as one matrix of campaigns by campaigns on the driver.
#: Its size depends on the number of campaign names, not of leads or visits.
MAX_CAMPAIGNS = 10_000


def campaign_moves(leads: DataFrame, analytics: DataFrame, converted: Column) -> DataFrame:
    """``(origin, target, converted, moves)`` over the journeys of all leads that met
    a campaign; ``origin`` is NULL at the start, ``target`` at the end, where
    ``converted`` tells how the journey ended."""
    touches = analytics.where(eligible_touch()).select("analytics_user_id", "date", "campaign_name").distinct()
    journeys = leads.select("crm_id", "analytics_user_id", converted.alias("converted")).join(touches, "analytics_user_id")
    in_order = Window.partitionBy("crm_id", "analytics_user_id").orderBy("date", "campaign_name")
    steps = journeys.select(
        F.col("campaign_name").alias("here"),
        F.lag("campaign_name").over(in_order).alias("before"),
        F.lead("campaign_name").over(in_order).alias("after"),
        "converted",
    )
    into = steps.select(F.col("before").alias("origin"), F.col("here").alias("target"), F.lit(None).cast("boolean").alias("converted"))
    last = steps.where("after IS NULL").select(F.col("here").alias("origin"), F.col("after").alias("target"), "converted")
    return into.unionByName(last).groupBy("origin", "target", "converted").agg(F.count(F.lit(1)).alias("moves"))


def removal_effects(names: list[str], moves: list[tuple[str | None, str | None, bool | None, int]]) -> list[float] | None:
    """The share of conversions lost without each campaign, or None if there
    are none to lose."""
    place, n = {name: i + 1 for i, name in enumerate(names)}, len(names) + 1
    between, won, total = np.zeros((n, n)), np.zeros(n), np.zeros(n)
    for origin, target, converted, count in moves:
        at = place[origin] if origin is not None else 0
        total[at] += count
        if target is not None:
            between[at, place[target]] += count
        elif converted:
            won[at] += count
    visits = np.linalg.inv(np.eye(n) - between / total[:, None])
    converts = visits @ (won / total)
    if not won.any():
        return None
    met = visits[0] / np.diag(visits)
    return np.clip(met * converts / converts[0], 0, 1)[1:].tolist()


def campaign_removal_effect(leads: DataFrame, analytics: DataFrame, converted: Column) -> DataFrame:
    """``(campaign_name, journeys, removal_effect, credit)`` for every campaign
    that a lead met; credits sum to 1.  ``converted`` is a condition on
    ``leads``.  Without any conversion, effects and credits are NULL."""
    spark = leads.sparkSession
    touches = analytics.where(eligible_touch()).select("analytics_user_id", "campaign_name").distinct()
    met = leads.select("crm_id", "analytics_user_id").join(touches, "analytics_user_id")
    journeys = met.groupBy("campaign_name").agg(F.count(F.lit(1)).alias("journeys")).limit(MAX_CAMPAIGNS + 1).collect()
    if len(journeys) > MAX_CAMPAIGNS:
        raise ValueError(f"more than {MAX_CAMPAIGNS} campaigns; group them first")
    effects = None
    if journeys:
        moves = [tuple(r) for r in campaign_moves(leads, analytics, converted).collect()]
        effects = removal_effects([r["campaign_name"] for r in journeys], moves)
    effects = effects or [None] * len(journeys)
    whole = sum(e or 0.0 for e in effects)
    rows = [(r["campaign_name"], r["journeys"], e, None if e is None else e / whole) for r, e in zip(journeys, effects)]
    return spark.createDataFrame(rows, "campaign_name string, journeys long, removal_effect double, credit double")
