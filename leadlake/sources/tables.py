"""The landed input tables of one environment, each read with its schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leadlake.schemas import (
    ADOBE_SESSIONS_SCHEMA,
    CAMPAIGN_SPEND_SCHEMA,
    CRM_SNAPSHOTS_SCHEMA,
    GA4_LINES_SCHEMA,
    RULES_SCHEMA,
    TRACKED_ACCOUNTS_SCHEMA,
)

TABLE_SCHEMAS = {
    "ga4_lines": GA4_LINES_SCHEMA,
    "adobe_sessions": ADOBE_SESSIONS_SCHEMA,
    "crm_snapshots": CRM_SNAPSHOTS_SCHEMA,
    "lead_rules": RULES_SCHEMA,
    "tracked_accounts": TRACKED_ACCOUNTS_SCHEMA,
    "campaign_spend": CAMPAIGN_SPEND_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is there yet; any
    other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class Inputs:
    """Lazy handles on the six input tables.

    ga4_lines: one row per line of a GA4 NDJSON export file.
    adobe_sessions: one row per row of an Adobe Parquet export file.
    crm_snapshots: one row per data line of a weekly CRM CSV snapshot.
    lead_rules: named classification rule sets.
    tracked_accounts: the account list; ``listed`` accounts are processed.
    campaign_spend: paid-media cost pulls.
    """

    ga4_lines: DataFrame
    adobe_sessions: DataFrame
    crm_snapshots: DataFrame
    lead_rules: DataFrame
    tracked_accounts: DataFrame
    campaign_spend: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(**{name: read_table(spark, folder, name) for name in TABLE_SCHEMAS})
