"""Orders of campaigns that many converted leads went through.

Journeys grow one campaign at a time.  A lead that went through a journey is
kept with the earliest date on which it can have ended, so one more campaign fits
exactly if the lead met it on a later date.  A journey can only be frequent if it
is without its last campaign, so each pass extends the frequent ones alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.attribution import eligible_touch
from leadlake.session import checkpoint_root

MIN_PERCENT = 10
MIN_LEADS = 10


def _frequent(paths: DataFrame, needed: int) -> DataFrame:
    counts = paths.groupBy("journey").agg(F.count_if("converted").alias("converted"), F.count(F.lit(1)).alias("leads"))
    return counts.where(F.col("converted") >= needed).checkpoint()


def campaign_journeys(leads: DataFrame, analytics: DataFrame, converted: Column, min_percent: int = MIN_PERCENT, min_leads: int = MIN_LEADS) -> DataFrame:
    """``(journey, converted, leads, conversion_rate)`` for every list of two or
    more campaigns that at least ``min_percent`` of the converted leads, and at
    least ``min_leads`` of them, met in this order, each on a later date.

    ``leads`` has one row per user and ``converted`` is a condition on it.  Leads
    without a dated campaign do not count.  Dates compare as text.  There is no
    limit on length: passes end when no journey is frequent.
    """
    checkpoint_root(leads.sparkSession)
    touches = analytics.where(eligible_touch()).select("analytics_user_id", "date", "campaign_name").distinct()
    met = leads.select("analytics_user_id", F.coalesce(converted, F.lit(False)).alias("converted")).join(touches, "analytics_user_id").checkpoint()
    won = met.where("converted").select("analytics_user_id").distinct().count()
    needed = max(min_leads, -(-won * min_percent // 100), 1)

    one = F.array("campaign_name")
    paths = met.groupBy("analytics_user_id", "converted", one.alias("journey")).agg(F.min("date").alias("ended"))
    frequent = _frequent(paths, needed)
    steps = met.join(frequent.select(F.col("journey")[0].alias("campaign_name")), "campaign_name", "left_semi").drop("converted")
    found = [frequent.limit(0)]
    while not frequent.isEmpty():
        known = paths.join(frequent.select("journey"), "journey", "left_semi")
        paths = (
            known.join(steps, "analytics_user_id")
            .where(F.col("date") > F.col("ended"))
            .groupBy("analytics_user_id", "converted", F.concat("journey", one).alias("journey"))
            .agg(F.min("date").alias("ended"))
            .checkpoint()
        )
        frequent = _frequent(paths, needed)
        found.append(frequent)
    return reduce(DataFrame.unionByName, found).withColumn("conversion_rate", F.col("converted") / F.col("leads"))
