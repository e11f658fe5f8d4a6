"""Streaming jobs over landed export files.

Sources are folders of Parquet files in the landed-table layouts
(``ga4_lines``, ``adobe_sessions``, ``crm_snapshots``); files may arrive at
any time.  ``available_now`` runs process what has landed and stop, which is
how a scheduled incremental job runs; without it the queries keep running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.functions.dates import iso_date
from leadlake.operators.attribution import eligible_touch
from leadlake.operators.normalize import normalize_adobe, normalize_ga4
from leadlake.operators.quality import validate_crm
from leadlake.schemas import (
    ADOBE_SESSIONS_SCHEMA,
    CRM_SNAPSHOTS_SCHEMA,
    DUPLICATE_CRM_ID,
    GA4_LINES_SCHEMA,
    UNIFIED_NAMES,
    UNIFIED_SCHEMA,
)
from leadlake.sources.accounts import listed_accounts
from leadlake.sources.adobe import scan_adobe_rows
from leadlake.sources.ga4 import parse_ga4_lines, sessions_lines
from leadlake.sources.tables import read_if_present
from leadlake.streaming.sinks import batch_writer, current_rows, summed_rows


@dataclass(frozen=True)
class StreamSources:
    """Landing folders of the three export kinds."""

    ga4: str
    adobe: str
    crm: str | None = None
    max_files_per_trigger: int = 8


def landed_stream(spark: SparkSession, schema, path: str, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def analytics_stream(spark: SparkSession, sources: StreamSources, tracked_accounts: DataFrame) -> DataFrame:
    """Unified analytics rows of listed accounts' 'sessions' files as a
    stream; a malformed GA4 line fails the query."""
    accounts = listed_accounts(tracked_accounts)
    ga4 = sessions_lines(landed_stream(spark, GA4_LINES_SCHEMA, sources.ga4, sources.max_files_per_trigger))
    ga4 = parse_ga4_lines(ga4.join(accounts, "account_id", "left_semi"))
    adobe = scan_adobe_rows(landed_stream(spark, ADOBE_SESSIONS_SCHEMA, sources.adobe, sources.max_files_per_trigger))
    adobe = adobe.join(accounts, "account_id", "left_semi")
    return normalize_ga4(ga4).unionByName(normalize_adobe(adobe))


def run_trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_analytics_ingest(
    spark: SparkSession,
    sources: StreamSources,
    tracked_accounts: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Normalize each landed analytics row once into a Parquet table
    partitioned by ``processing_date``.  The file sink commits each batch in
    its log, so readers and restarts see every row exactly once."""
    rows = analytics_stream(spark, sources, tracked_accounts)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("processing_date")
        .outputMode("append")
    )
    return run_trigger(writer, available_now).start(table_root)


def read_ingested(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.schema(UNIFIED_SCHEMA).parquet(table_root).select(*UNIFIED_NAMES)


FIRST_TOUCH_SCHEMA = "analytics_user_id string, first_touch_date string, campaign_name string, touches bigint"


def first_touch_updates(analytics: DataFrame) -> DataFrame:
    """Streaming first touch per identified user: the aggregate keeps one
    state row per user, so a late touch with an earlier date replaces the
    answer whatever the arrival order."""
    agg = (
        analytics.where(F.col("analytics_user_id") != "")
        .groupBy("analytics_user_id")
        .agg(
            F.min(F.when(eligible_touch(), F.struct("date", "campaign_name"))).alias("_first"),
            F.count(F.lit(1)).alias("touches"),
        )
    )
    return agg.select(
        "analytics_user_id",
        F.col("_first.date").alias("first_touch_date"),
        F.col("_first.campaign_name").alias("campaign_name"),
        "touches",
    )


def start_first_touch(
    spark: SparkSession,
    sources: StreamSources,
    tracked_accounts: DataFrame,
    updates_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    updates = first_touch_updates(analytics_stream(spark, sources, tracked_accounts))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(updates_root))
    )
    return run_trigger(writer, available_now).start()


def read_first_touch(spark: SparkSession, updates_root: str) -> DataFrame:
    return current_rows(spark, updates_root, ["analytics_user_id"], FIRST_TOUCH_SCHEMA)


CRM_KEY_SCHEMA = "snapshot_date string, reason string, crm_id string, records bigint"


def crm_line_counts(crm: DataFrame) -> DataFrame:
    """Counts per (snapshot, reject reason) and, for valid lines, per
    (snapshot, crm_id), which decide duplicates."""
    keyed = validate_crm(crm).select(
        "snapshot_date",
        F.coalesce("reason", F.lit("")).alias("reason"),
        F.when(F.col("reason").isNull(), F.coalesce("crm_id", F.lit(""))).otherwise(F.lit("")).alias("crm_id"),
    )
    return keyed.groupBy("snapshot_date", "reason", "crm_id").agg(F.count(F.lit(1)).alias("records"))


def start_crm_rejects(
    spark: SparkSession, crm_source: str, updates_root: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int = 4,
) -> StreamingQuery:
    """Count each batch's lines and add its counts to those stored.  The
    counts of every snapshot are kept, so lines may arrive late and in any
    order, and a restart goes on where it stopped."""
    crm = landed_stream(spark, CRM_SNAPSHOTS_SCHEMA, crm_source, max_files_per_trigger)
    writer = crm.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_writer(updates_root, crm_line_counts))
    return run_trigger(writer, available_now).start()


def read_crm_rejects(spark: SparkSession, updates_root: str) -> DataFrame:
    """Dead letters per (snapshot, reason): rejects by reason, and for each
    crm_id every valid line beyond the first as a duplicate."""
    counts = summed_rows(spark, updates_root, ["snapshot_date", "reason", "crm_id"], CRM_KEY_SCHEMA)
    per_reason = counts.select(
        "snapshot_date",
        F.when(F.col("reason") == "", F.lit(DUPLICATE_CRM_ID)).otherwise(F.col("reason")).alias("reason"),
        F.when(F.col("reason") == "", F.col("records") - 1).otherwise(F.col("records")).alias("records"),
    )
    return (
        per_reason.groupBy("snapshot_date", "reason")
        .agg(F.sum("records").cast("bigint").alias("records"))
        .where(F.col("records") > 0)
    )


CAMPAIGN_DAY_SCHEMA = "visit_date date, campaign_name string, rows bigint, sessions bigint"
_EXPORT_SCHEMA = "source_system string, export_date date"
MAX_LATE_DAYS = 3


def campaign_sessions_daily(analytics: DataFrame, max_late_days: int = MAX_LATE_DAYS) -> DataFrame:
    """Daily sessions per campaign by the day of the visit.

    Rows whose visit date is not a real ISO date, has no campaign, or is more
    than ``max_late_days`` before its export date are dropped.
    """
    visit = iso_date(F.col("date"))
    kept = analytics.where(
        visit.isNotNull()
        & F.col("campaign_name").isNotNull()
        & (F.col("campaign_name") != "")
        & (F.date_diff("processing_date", visit) <= max_late_days)
    )
    return kept.groupBy(visit.alias("visit_date"), "campaign_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce("sessions", F.lit(0))).cast("bigint").alias("sessions")
    )


def start_campaign_sessions_daily(
    spark: SparkSession,
    sources: StreamSources,
    tracked_accounts: DataFrame,
    updates_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Sum each batch by visit day and campaign and add it to the sums stored.

    There is no watermark: one source may run ahead of the other, and a single
    visit dated in the future must not close the days before it.  Each batch
    also notes which export dates it has seen of each source, which tells when
    a day is final.
    """
    totals = batch_writer(f"{updates_root}/totals", campaign_sessions_daily)
    exports = batch_writer(
        f"{updates_root}/exports", lambda rows: rows.groupBy("source_system").agg(F.max("processing_date").alias("export_date"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        totals(batch, batch_id)
        exports(batch, batch_id)
        batch.unpersist()

    writer = analytics_stream(spark, sources, tracked_accounts).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_trigger(writer, available_now).start()


def read_campaign_sessions_daily(
    spark: SparkSession, updates_root: str, final_only: bool = False, max_late_days: int = MAX_LATE_DAYS
) -> DataFrame:
    """Current totals per (visit_date, campaign).  With ``final_only``, only
    days that no kept row can change any more: both sources have delivered an
    export more than ``max_late_days`` after them."""
    rows = summed_rows(spark, f"{updates_root}/totals", ["visit_date", "campaign_name"], CAMPAIGN_DAY_SCHEMA)
    if not final_only:
        return rows
    exports = read_if_present(spark, f"{updates_root}/exports", _EXPORT_SCHEMA)
    newest = exports.groupBy("source_system").agg(F.max("export_date").alias("d")).collect() if exports is not None else []
    passed = min((r["d"] for r in newest), default=None) if len(newest) == 2 else None
    return rows.where(F.col("visit_date") < F.date_sub(F.lit(passed).cast("date"), max_late_days))
