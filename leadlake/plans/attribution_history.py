"""Attribution over the whole analytics history rather than one run date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.attribution import eligible_touch


def first_touch_history(analytics: DataFrame) -> DataFrame:
    """Per identified user over all dates: first eligible touch date, its
    campaign (smallest name on a date tie), row count and first export date."""
    agg = (
        analytics.where(F.col("analytics_user_id") != "")
        .groupBy("analytics_user_id")
        .agg(
            F.min(F.when(eligible_touch(), F.struct("date", "campaign_name"))).alias("_first"),
            F.count(F.lit(1)).alias("touches"),
            F.min("processing_date").alias("first_dt"),
        )
    )
    return agg.select(
        "analytics_user_id",
        F.col("_first.date").alias("first_touch_date"),
        F.col("_first.campaign_name").alias("campaign_name"),
        "touches",
        "first_dt",
    )


def enrich_leads_history(leads: DataFrame, analytics: DataFrame, run_date: str) -> DataFrame:
    """Leads with the first touch over every export up to ``run_date``
    (later exports ignored even when their visit dates are earlier)."""
    history = analytics.where(F.col("processing_date") <= F.to_date(F.lit(run_date)))
    touches = first_touch_history(history)
    joined = leads.select("crm_id", "analytics_user_id").join(
        touches.select("analytics_user_id", "first_touch_date", "campaign_name", F.lit(True).alias("_seen")),
        "analytics_user_id",
        "left",
    )
    return joined.select(
        "crm_id",
        "analytics_user_id",
        "first_touch_date",
        "campaign_name",
        F.coalesce("_seen", F.lit(False)).alias("matched"),
    )
