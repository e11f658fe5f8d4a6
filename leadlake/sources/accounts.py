"""The account list and the export partitions a run selects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.sources.adobe import scan_adobe_rows
from leadlake.sources.ga4 import sessions_lines


def listed_accounts(tracked_accounts: DataFrame) -> DataFrame:
    """Ids of accounts the daily job processes."""
    return tracked_accounts.where(F.col("listed")).select("account_id")


def only_listed(rows: DataFrame, tracked_accounts: DataFrame) -> DataFrame:
    """Keep rows whose directory account is listed (a semi join against the
    small account list; Catalyst broadcasts it when its size allows)."""
    return rows.join(listed_accounts(tracked_accounts), "account_id", "left_semi")


def account_partitions(
    ga4_lines: DataFrame, adobe_sessions: DataFrame, tracked_accounts: DataFrame, run_date: str
) -> DataFrame:
    """One row per 'sessions' export file of ``run_date`` and a listed account,
    from both sources, with its line or row count."""
    ga4 = only_listed(sessions_lines(ga4_lines, [run_date]), tracked_accounts)
    adobe = only_listed(scan_adobe_rows(adobe_sessions, [run_date]), tracked_accounts)
    files = ga4.select(F.lit("ga4").alias("source_system"), "account_id", "file_name").unionByName(
        adobe.select(F.lit("adobe").alias("source_system"), "account_id", "file_name")
    )
    return files.groupBy("source_system", "account_id", "file_name").agg(F.count(F.lit(1)).alias("rows"))
