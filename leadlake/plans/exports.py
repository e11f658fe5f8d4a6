"""Reports on analytics exports: completeness and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.plans.daily import span_dates
from leadlake.sources.adobe import scan_adobe_rows
from leadlake.sources.ga4 import sessions_lines
from leadlake.sources.tables import Inputs

USUAL_DATES = 7


def expected_exports(tracked_accounts: DataFrame) -> DataFrame:
    """``(account_id, source_system)`` of every export that a listed account
    should deliver each day."""
    listed = tracked_accounts.where("listed")
    return listed.where("size(ga4_property_ids) > 0").select("account_id", F.lit("ga4").alias("source_system")).unionByName(
        listed.where("adobe_report_suite_id IS NOT NULL").select("account_id", F.lit("adobe").alias("source_system"))
    )


def export_completeness(inputs: Inputs) -> DataFrame:
    """Per date and expected export of a listed account: its rows, and how
    that compares with the mean of the seven dates before."""
    expected = expected_exports(inputs.tracked_accounts)
    rows = (
        sessions_lines(inputs.ga4_lines).select("account_id", "dt", F.lit("ga4").alias("source_system"))
        .unionByName(scan_adobe_rows(inputs.adobe_sessions).select("account_id", "dt", F.lit("adobe").alias("source_system")))
        .groupBy("account_id", "dt", "source_system")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # Every account has a row per calendar date: bounded by both, not by the data.
    dates = sorted(r["run_date"] for r in span_dates(inputs).collect())
    grid = expected.withColumn("dt", F.explode(F.lit(dates).cast("array<string>")))
    before = Window.partitionBy("account_id", "source_system").orderBy("dt").rowsBetween(-USUAL_DATES, -1)
    return (
        grid.join(rows, ["account_id", "dt", "source_system"], "left")
        .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
        .withColumn("usual_rows", F.avg("rows").over(before))
        .select(F.to_date("dt").alias("run_date"), "account_id", "source_system", "rows", "usual_rows", F.try_divide("rows", "usual_rows").alias("ratio"))
    )


def campaign_audience_overlap(analytics: DataFrame) -> DataFrame:
    """Pairs of campaigns that reached the same users, with the sizes of both
    audiences, the shared users and their share of all users of the two.

    Users are grouped by the set of campaigns that reached them first, so the
    many users with equal sets count as one row when pairs are formed.
    """
    reached = analytics.where((F.col("analytics_user_id") != "") & (F.col("campaign_name") != "")).select("analytics_user_id", "campaign_name")
    audience = reached.distinct()
    sizes = audience.groupBy("campaign_name").agg(F.count(F.lit(1)).alias("users"))
    sets = audience.groupBy("analytics_user_id").agg(F.array_sort(F.collect_set("campaign_name")).alias("campaigns")).groupBy("campaigns").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        sets.where("size(campaigns) > 1")
        .select("n", "campaigns", F.posexplode("campaigns").alias("at", "campaign_a"))
        .select("n", "campaign_a", F.explode(F.slice("campaigns", F.col("at") + 2, F.size("campaigns"))).alias("campaign_b"))
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("n").alias("shared"))
    )
    a = sizes.select(F.col("campaign_name").alias("campaign_a"), F.col("users").alias("users_a"))
    b = sizes.select(F.col("campaign_name").alias("campaign_b"), F.col("users").alias("users_b"))
    both = F.col("users_a") + F.col("users_b") - F.col("shared")
    return pairs.join(a, "campaign_a").join(b, "campaign_b").select(
        "campaign_a", "campaign_b", "users_a", "users_b", "shared", (F.col("shared") / both).alias("overlap")
    )
