"""Analytics traffic reports over unified analytics rows.

All are grouped aggregations that Spark computes partially before their
shuffle, so a hot account or the monitoring bot costs one partial row per
task, never a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.dates import iso_date
from leadlake.operators.normalize import normalize_adobe, normalize_ga4
from leadlake.schemas import ADOBE_FIELDS
from leadlake.sources.adobe import scan_adobe_rows
from leadlake.sources.ga4 import parse_ga4_lines, sessions_lines
from leadlake.sources.tables import Inputs


def _sessions_sum() -> Column:
    return F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint")


def _identified(col: str = "analytics_user_id") -> Column:
    return F.when(F.col(col) != "", F.col(col))


def export_rows(inputs: Inputs) -> DataFrame:
    """Normalized 'sessions' rows of both sources, listed accounts or not,
    with the directory account ``src_account_id`` and export date ``src_dt``."""
    ga4 = normalize_ga4(parse_ga4_lines(sessions_lines(inputs.ga4_lines)), keep=("account_id", "dt"))
    adobe = normalize_adobe(scan_adobe_rows(inputs.adobe_sessions), keep=("account_id", "dt"))
    return ga4.unionByName(adobe)


def sessions_by_channel_daily(analytics: DataFrame) -> DataFrame:
    """Rows, sessions, NULL-session rows and distinct identified users per
    (processing_date, source_system, source_medium)."""
    return analytics.groupBy("processing_date", "source_system", "source_medium").agg(
        F.count(F.lit(1)).alias("rows"),
        _sessions_sum().alias("sessions"),
        F.count_if(F.col("sessions").isNull()).alias("null_sessions"),
        F.count_distinct(_identified()).alias("users"),
    )


def account_traffic_quality(rows: DataFrame) -> DataFrame:
    """Per (source_system, directory account, export date): rows, anonymous
    rows, unusable dates, NULL sessions and late rows (``export_rows`` input)."""
    visit = iso_date(F.col("date"))
    return rows.groupBy(
        "source_system", F.col("src_account_id").alias("account_id"), F.col("src_dt").alias("dt")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("analytics_user_id") == "").alias("anonymous"),
        F.count_if(visit.isNull()).alias("bad_date"),
        F.count_if(F.col("sessions").isNull()).alias("null_sessions"),
        F.count_if(visit < F.to_date("src_dt")).alias("late"),
    )


def late_arriving_sessions(analytics: DataFrame) -> DataFrame:
    """Rows and sessions per (source_system, lag in days between export date
    and visit date); rows without a real ISO visit date are left out."""
    visit = iso_date(F.col("date"))
    return (
        analytics.where(visit.isNotNull())
        .groupBy("source_system", F.date_diff("processing_date", visit).cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"), _sessions_sum().alias("sessions"))
    )


def duplicate_export_lines(inputs: Inputs) -> DataFrame:
    """Rows, distinct payloads and repeats per (source, account, export date),
    listed or not: the traces of re-delivered export files."""
    ga4 = (
        sessions_lines(inputs.ga4_lines)
        .groupBy("account_id", "dt")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("line").alias("distinct_payloads"))
        .withColumn("source_system", F.lit("ga4"))
    )
    # count_distinct ignores rows with a NULL field; a struct of the payload
    # is never NULL itself and compares NULL equal to NULL.
    adobe = (
        scan_adobe_rows(inputs.adobe_sessions)
        .groupBy("account_id", "dt")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*ADOBE_FIELDS)).alias("distinct_payloads"),
        )
        .withColumn("source_system", F.lit("adobe"))
    )
    return ga4.unionByName(adobe).select(
        "source_system",
        "account_id",
        "dt",
        "rows",
        "distinct_payloads",
        (F.col("rows") - F.col("distinct_payloads")).alias("repeated"),
    )


def cross_source_users(analytics: DataFrame) -> DataFrame:
    """Identified users seen by both vendors, with row counts per source and
    their first export date."""
    per_user = analytics.where(F.col("analytics_user_id") != "").groupBy("analytics_user_id").agg(
        F.count_if(F.col("source_system") == "ga4").alias("ga4_rows"),
        F.count_if(F.col("source_system") == "adobe").alias("adobe_rows"),
        F.min("processing_date").alias("first_dt"),
    )
    return per_user.where((F.col("ga4_rows") > 0) & (F.col("adobe_rows") > 0))


def top_campaigns_by_account(analytics: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` campaigns per account by sessions (NULL counted as 0),
    ties broken by campaign name.  The limit is applied per task before the
    window's shuffle (Spark's window group limit)."""
    per_campaign = (
        analytics.where(
            F.col("account_id").isNotNull() & F.col("campaign_name").isNotNull() & (F.col("campaign_name") != "")
        )
        .groupBy("account_id", "campaign_name")
        .agg(F.sum(F.coalesce("sessions", F.lit(0))).cast("bigint").alias("sessions"))
    )
    ranked = per_campaign.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("account_id").orderBy(F.desc("sessions"), F.asc("campaign_name"))),
    )
    return ranked.where(F.col("rank") <= top).select("account_id", F.col("rank").cast("int"), "campaign_name", "sessions")


def sessions_rollup(analytics: DataFrame) -> DataFrame:
    """Rows and sessions by (source, account, channel) with subtotals per
    (source, account) and source and a grand total; ``level`` is the number
    of grouped columns."""
    rolled = analytics.rollup("source_system", "account_id", "source_medium").agg(
        F.count(F.lit(1)).alias("rows"),
        _sessions_sum().alias("sessions"),
        (3 - F.grouping("source_system") - F.grouping("account_id") - F.grouping("source_medium")).alias("level"),
    )
    return rolled.select(F.col("level").cast("int"), "source_system", "account_id", "source_medium", "rows", "sessions")


def dedupe_analytics_by_user(analytics: DataFrame) -> DataFrame:
    """One analytics row per identified user and visit date (per export
    date): the row with the most sessions, then the smallest campaign and
    channel.  Anonymous rows are kept as they are, since '' is no user."""
    identified = analytics.where(F.col("analytics_user_id") != "")
    keys = ["processing_date", "analytics_user_id", "date"]
    others = [c for c in analytics.columns if c not in keys]
    order = F.struct(
        F.coalesce(-F.col("sessions"), F.lit(0)).alias("s"),
        F.coalesce("campaign_name", F.lit("")).alias("c"),
        F.coalesce("source_medium", F.lit("")).alias("m"),
        F.coalesce("account_id", F.lit("")).alias("a"),
        "source_system",
    )
    picked = identified.groupBy(*keys).agg(F.min_by(F.struct(*others), order).alias("_row"))
    kept = picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*analytics.columns)
    return kept.unionByName(analytics.where(F.col("analytics_user_id") == ""))
