"""Paid-media cost: merging restated pulls and cost per first-touch lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.text import campaign_key
from leadlake.schemas import CAMPAIGN_SPEND_SCHEMA
from leadlake.sinks import versioned

SPEND_KEY = ["day", "ad_account_id", "campaign_name"]
SPEND_COLUMNS = [f.name for f in CAMPAIGN_SPEND_SCHEMA.fields]


def latest_pulls(pulls: DataFrame) -> DataFrame:
    """One row per (day, ad account, campaign): the latest pull; on equal
    pull times the largest cost, then impressions, then clicks."""
    others = [c for c in SPEND_COLUMNS if c not in SPEND_KEY]
    picked = pulls.groupBy(*SPEND_KEY).agg(
        F.max_by(F.struct(*others), F.struct("pulled_at", "cost_micros", "impressions", "clicks")).alias("_row")
    )
    return picked.select(*SPEND_KEY, *[F.col("_row")[c].alias(c) for c in others]).select(*SPEND_COLUMNS)


def upsert_spend(table: DataFrame | None, pulls: DataFrame) -> DataFrame:
    """Upsert new pulls into the spend table: a later pull replaces the row
    of its key, new keys are inserted."""
    rows = pulls if table is None else table.select(*SPEND_COLUMNS).unionByName(pulls.select(*SPEND_COLUMNS))
    return latest_pulls(rows)


def campaign_cost_per_lead(spend: DataFrame, lead_campaigns: DataFrame) -> DataFrame:
    """Cost, clicks and leads per (campaign key, currency) with cost per lead.

    ``spend``: merged spend rows; ``lead_campaigns``: one row per lead with
    its first-touch ``campaign_name``.  Campaign keys ignore surrounding
    white space and case.
    """
    costs = spend.groupBy(campaign_key("campaign_name").alias("campaign_key"), "currency").agg(
        (F.sum("cost_micros") / F.lit(1_000_000)).cast("double").alias("cost"),
        F.sum("clicks").cast("bigint").alias("clicks"),
    )
    leads = (
        lead_campaigns.where(F.col("campaign_name").isNotNull())
        .groupBy(campaign_key("campaign_name").alias("campaign_key"))
        .agg(F.count(F.lit(1)).alias("leads"))
    )
    joined = costs.join(leads, "campaign_key", "left").withColumn("leads", F.coalesce("leads", F.lit(0)).cast("bigint"))
    return joined.select(
        "campaign_key",
        "currency",
        "cost",
        "clicks",
        "leads",
        F.when(F.col("leads") > 0, F.col("cost") / F.col("leads")).alias("cost_per_lead"),
    )


SPEND_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CAMPAIGN_SPEND_SCHEMA.fields)


def update_spend_table(spark: SparkSession, pulls: DataFrame, root: str) -> DataFrame:
    """Upsert ``pulls`` into the spend table at ``root``: a later pull replaces
    the row of its (day, ad account, campaign).  Merging a pull again changes
    nothing, so pulls may arrive late, in any order and repeatedly."""
    version, table = versioned.current_version(spark, root, SPEND_SCHEMA)
    return versioned.commit(spark, upsert_spend(table, pulls), root, version + 1, [f"merge {version + 1}"])
