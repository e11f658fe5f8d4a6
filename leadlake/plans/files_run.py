"""The daily job straight from one folder of raw exports and configuration.

Layout::

    config/accounts.json                      {"account_ids": [...]}
    config/lead_classification_rules.json     the four rule fields
    raw/ga4/sessions/account_id=A/date=D/*    JSON lines
    raw/adobe/sessions/account_id=A/date=D/*  Parquet
    crm/files/data.csv                        the current CRM delivery
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.plans.run import RunResult, run_daily
from leadlake.schemas import ADOBE_SESSIONS_SCHEMA, CAMPAIGN_SPEND_SCHEMA, GA4_LINES_SCHEMA, TRACKED_ACCOUNTS_SCHEMA
from leadlake.sources.adobe import adobe_paths, read_adobe_files
from leadlake.sources.crm import read_crm_csv
from leadlake.sources.ga4 import ga4_paths, read_ga4_files
from leadlake.sources.rules import read_rules_json
from leadlake.sources.tables import Inputs


def _exports(read: Callable[[SparkSession, list[str]], DataFrame], spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """The export files, or no rows when no account has any for the date."""
    try:
        return read(spark, paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_root(spark: SparkSession, root: str, run_date: str) -> Inputs:
    """The inputs of one run, read from the files under ``root``."""
    root = root.rstrip("/")
    listed = spark.read.schema("account_ids array<string>").option("multiLine", True).json(f"{root}/config/accounts.json")
    accounts = listed.first()["account_ids"] or []
    tracked = spark.createDataFrame([(a,) for a in accounts], "account_id string").withColumn("listed", F.lit(True))
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in TRACKED_ACCOUNTS_SCHEMA if f.name not in ("account_id", "listed")]
    return Inputs(
        ga4_lines=_exports(read_ga4_files, spark, ga4_paths(f"{root}/raw", accounts, run_date), GA4_LINES_SCHEMA),
        adobe_sessions=_exports(read_adobe_files, spark, adobe_paths(f"{root}/raw", accounts, run_date), ADOBE_SESSIONS_SCHEMA),
        crm_snapshots=read_crm_csv(spark, f"{root}/crm/files/data.csv", run_date),
        lead_rules=read_rules_json(spark, f"{root}/config/lead_classification_rules.json"),
        tracked_accounts=tracked.select("account_id", "listed", *others),
        campaign_spend=spark.createDataFrame([], CAMPAIGN_SPEND_SCHEMA),
    )


def run_from_files(spark: SparkSession, root: str, run_date: str, leads_root: str, dead_letter_root: str) -> RunResult:
    """Run the daily job for ``run_date`` on the files under ``root`` (see
    ``run_daily`` for what it writes and reports)."""
    return run_daily(spark, read_root(spark, root, run_date), run_date, leads_root, dead_letter_root)
