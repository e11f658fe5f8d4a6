"""Bringing the leads table up to date after late or corrected exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.plans.daily import span_dates
from leadlake.plans.run import backfill, started_dates
from leadlake.schemas import UNIFIED_SCHEMA
from leadlake.sinks.leads_table import read_leads_table
from leadlake.sources.accounts import only_listed
from leadlake.sources.adobe import scan_adobe_rows
from leadlake.sources.ga4 import sessions_lines
from leadlake.sources.tables import Inputs, read_if_present

_MATCHES = "processing_date date, analytics_user_id string, matched boolean, campaign_name string"


def lead_matches(records: DataFrame) -> DataFrame:
    """Per run date and lead of the leads table: whether one of the date's
    analytics rows carries its id, and its campaign."""
    lead = F.col("source_system") == "crm"
    return (
        records.where(F.col("analytics_user_id") != "")
        .groupBy("processing_date", "analytics_user_id")
        .agg(F.count_if(lead).alias("_leads"), (F.count_if(~lead) > 0).alias("matched"), F.max(F.when(lead, F.col("campaign_name"))).alias("campaign_name"))
        .where("_leads > 0")
        .drop("_leads")
    )


def refresh_after_late_exports(
    spark: SparkSession, inputs: Inputs, late: Inputs, leads_root: str, dead_letter_root: str, state_root: str, rule_set: str = "default"
) -> DataFrame:
    """Run again every date with late rows and report what that changed.

    ``inputs`` holds all rows, ``late`` those that arrived since the leads table
    was written.  Dates without late rows stay untouched.  ``state_root`` is one
    refresh's own folder: the leads' matches are kept there before any date is
    replaced, beside the log of finished dates, so a refresh that stopped half-way
    is completed by calling it again, and reports the same.

    Returns ``(run_date, new_rows, leads, matched_before, matched_after,
    campaign_changed)`` for every date with late 'sessions' rows of a listed
    account.  A date that the table lacked had no match and no campaign.
    """
    dates = sorted(r["run_date"] for r in span_dates(late).collect())
    progress, kept = f"{state_root}/progress", f"{state_root}/before"
    touched = F.col("processing_date").isin([F.lit(d).cast("date") for d in dates]) if dates else F.lit(False)
    if not started_dates(spark, progress):
        stored = read_if_present(spark, leads_root, UNIFIED_SCHEMA)
        stored = spark.createDataFrame([], UNIFIED_SCHEMA) if stored is None else stored
        lead_matches(stored.where(touched)).write.mode("overwrite").parquet(kept)
    backfill(spark, inputs, leads_root, dead_letter_root, progress, rule_set, dates)

    new_rows = (
        sessions_lines(late.ga4_lines).select("account_id", "dt")
        .unionByName(scan_adobe_rows(late.adobe_sessions).select("account_id", "dt"))
        .transform(only_listed, late.tracked_accounts)
        .groupBy(F.to_date("dt").alias("processing_date"))
        .agg(F.count(F.lit(1)).alias("new_rows"))
    )
    if not dates:
        changes = spark.createDataFrame([], _MATCHES)
    else:
        changes = lead_matches(read_leads_table(spark, leads_root).where(touched))
    before = spark.read.schema(_MATCHES).parquet(kept).select(
        "processing_date", "analytics_user_id", F.col("matched").alias("was_matched"), F.col("campaign_name").alias("old_campaign")
    )
    counts = (
        changes.join(before, ["processing_date", "analytics_user_id"], "left")
        .groupBy("processing_date")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count_if("was_matched").alias("matched_before"),
            F.count_if("matched").alias("matched_after"),
            F.count_if(~F.col("campaign_name").eqNullSafe(F.col("old_campaign"))).alias("campaign_changed"),
        )
    )
    numbers = ["leads", "matched_before", "matched_after", "campaign_changed"]
    return new_rows.join(counts, "processing_date", "left").select(
        F.col("processing_date").alias("run_date"), "new_rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers]
    )
