"""First-touch attribution and the lead-to-analytics join.

A touch is eligible when its ``date`` and ``campaign_name`` are both
non-NULL and non-empty.  Dates compare as text (so '20260410' sorts after any
ISO date) and a tie on the date goes to the smallest campaign name by code
point, which ``min`` over a ``(date, campaign)`` struct gives directly.  The
aggregate is computed partially before the shuffle, so the monitoring bot
that carries a tenth of all rows costs one partial row per task.  Anonymous
rows ('' user) are removed before the shuffle: no lead can have that id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def eligible_touch() -> Column:
    date, campaign = F.col("date"), F.col("campaign_name")
    return date.isNotNull() & (date != "") & campaign.isNotNull() & (campaign != "")


def first_touch(analytics: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per identified user (and per ``by`` columns, e.g. ``processing_date``):
    ``first_touch_date``, its ``campaign_name`` and the user's row count
    ``touches``.  Users without an eligible touch are listed with NULLs."""
    keys = [*(by or []), "analytics_user_id"]
    touches = (
        analytics.where(F.col("analytics_user_id") != "")
        .groupBy(*keys)
        .agg(
            F.min(F.when(eligible_touch(), F.struct("date", "campaign_name"))).alias("_first"),
            F.count(F.lit(1)).alias("touches"),
        )
    )
    return touches.select(
        *keys,
        F.col("_first.date").alias("first_touch_date"),
        F.col("_first.campaign_name").alias("campaign_name"),
        "touches",
    )


def enrich_leads(leads: DataFrame, touches: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Left join of leads to first touches on the exact user id (and ``by``).

    Adds ``campaign_name`` and ``first_touch_date`` (NULL when the user has no
    analytics row or no eligible touch) and ``matched``: whether any analytics
    row carries the id.  Analytics-only users produce no row.
    """
    keys = [*(by or []), "analytics_user_id"]
    lead_cols = [c for c in leads.columns if c not in ("campaign_name", "first_touch_date", "matched")]
    return leads.select(*lead_cols).join(
        touches.select(*keys, "first_touch_date", "campaign_name", F.lit(True).alias("_seen")), keys, "left"
    ).select(
        *lead_cols,
        "first_touch_date",
        "campaign_name",
        F.coalesce(F.col("_seen"), F.lit(False)).alias("matched"),
    )
