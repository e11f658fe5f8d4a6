"""Adobe sessions exports: Parquet rows read into the typed raw Adobe schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.schemas import ADOBE_FIELDS, ADOBE_PAYLOAD_SCHEMA

SESSIONS_REPORT = "sessions"
LOCATION = ["account_id", "dt", "file_name", "row_no"]


def scan_adobe_rows(adobe_sessions: DataFrame, dates: list[str] | None = None) -> DataFrame:
    """Rows of 'sessions' export files, payload exactly as stored."""
    rows = adobe_sessions.where(F.col("report") == SESSIONS_REPORT)
    if dates is not None:
        rows = rows.where(F.col("dt").isin(dates))
    return rows.select(*LOCATION, *ADOBE_FIELDS)


def read_adobe_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read Adobe Parquet export files into the landed-rows shape.

    ``paths`` are leaf globs such as
    ``{root}/adobe/sessions/account_id={id}/date={d}/*.parquet``.  A payload
    column missing from every file takes NULL from the declared schema.
    """
    rows = spark.read.schema(ADOBE_PAYLOAD_SCHEMA).parquet(*paths)
    path = F.col("_metadata.file_path")
    return rows.select(
        F.regexp_extract(path, r"account_id=([^/]+)/", 1).alias("account_id"),
        F.regexp_extract(path, r"/adobe/([^/]+)/account_id=", 1).alias("report"),
        F.regexp_extract(path, r"/date=([^/]+)/", 1).alias("dt"),
        F.regexp_extract(path, r"([^/]+)$", 1).alias("file_name"),
        F.col("_metadata.row_index").alias("row_no"),
        *ADOBE_FIELDS,
    )


def adobe_paths(root: str, account_ids: list[str], date: str, report: str = SESSIONS_REPORT) -> list[str]:
    """One date's export files for the given accounts, as one glob: accounts
    without files are skipped."""
    return [f"{root.rstrip('/')}/adobe/{report}/account_id={{{','.join(account_ids)}}}/date={date}/*"]
