"""Alarms for analytics exports that stay away while others keep arriving.

Each batch adds the exports it has seen, one small row per date and account, to
those stored, and compares them with the exports that listed accounts should
deliver.  Alarms that are new or changed are stored with the batch, so they stay
open across restarts, and a replayed batch only rewrites its own rows.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.plans.exports import expected_exports
from leadlake.schemas import ADOBE_SESSIONS_SCHEMA, GA4_LINES_SCHEMA
from leadlake.sources.ga4 import SESSIONS_REPORT
from leadlake.sources.tables import read_if_present
from leadlake.streaming.jobs import StreamSources, landed_stream, run_trigger
from leadlake.streaming.sinks import batch_writer, current_rows

log = logging.getLogger("leadlake")

ARRIVALS_SCHEMA = "dt string, source_system string, account_id string"
ALARM_KEYS = ["account_id", "source_system", "missing_from"]
ALARMS_SCHEMA = "account_id string, source_system string, missing_from date, missing_dates bigint, back_on date"


def missing_exports(arrivals: DataFrame, expected: DataFrame) -> DataFrame:
    """One row per run of successive dates on which an expected export is
    missing: ``account_id, source_system, missing_from, missing_dates, back_on``.

    ``arrivals`` has ``dt``, ``source_system`` and ``account_id``; rows without an
    account only add their date to the list of dates.  ``back_on`` is NULL while
    the export is still missing.
    """
    # One row per expected export and date: bounded by accounts and calendar.
    dates = sorted(r["dt"] for r in arrivals.select("dt").distinct().collect())
    grid = expected.withColumn("dt", F.explode(F.lit(dates).cast("array<string>")))
    arrived = arrivals.where("account_id IS NOT NULL").distinct().withColumn("arrived", F.col("dt"))
    onwards = Window.partitionBy("account_id", "source_system").orderBy("dt").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Missing dates belong together if the same date ends them.
    return (
        grid.join(arrived, ["dt", "source_system", "account_id"], "left")
        .withColumn("back_on", F.first("arrived", ignorenulls=True).over(onwards))
        .where("arrived IS NULL")
        .groupBy("account_id", "source_system", "back_on")
        .agg(F.to_date(F.min("dt")).alias("missing_from"), F.count(F.lit(1)).alias("missing_dates"))
        .select(*ALARM_KEYS, "missing_dates", F.to_date("back_on").alias("back_on"))
    )


def start_missing_exports(
    spark: SparkSession, sources: StreamSources, tracked_accounts: DataFrame, updates_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Watch both landing folders.  An export is alarmed, also in the log, as
    soon as any later date or the other source's date has arrived without it.
    If it arrives after all, its alarm is withdrawn."""
    expected = expected_exports(tracked_accounts)
    account = F.when(F.col("report") == SESSIONS_REPORT, F.col("account_id")).alias("account_id")
    exports = [
        landed_stream(spark, schema, path, sources.max_files_per_trigger).select("dt", F.lit(name).alias("source_system"), account)
        for name, schema, path in (("ga4", GA4_LINES_SCHEMA, sources.ga4), ("adobe", ADOBE_SESSIONS_SCHEMA, sources.adobe))
    ]
    arrivals = batch_writer(f"{updates_root}/arrivals", DataFrame.distinct)

    def write(batch: DataFrame, batch_id: int) -> None:
        arrivals(batch, batch_id)
        seen = spark.read.schema(f"{ARRIVALS_SCHEMA}, batch_id bigint").parquet(f"{updates_root}/arrivals")
        now = missing_exports(seen.drop("batch_id"), expected).persist()
        before = read_missing_exports(spark, updates_root, batch_id)
        withdrawn = before.join(now, ALARM_KEYS, "left_anti").withColumn("missing_dates", F.lit(0).cast("bigint"))
        changed = now.subtract(before).unionByName(withdrawn)
        changed.write.mode("overwrite").parquet(f"{updates_root}/alarms/batch_id={batch_id}")
        for alarm in now.where("back_on IS NULL").join(before, ALARM_KEYS, "left_anti").toLocalIterator():
            log.warning("no %s export of %s since %s", alarm["source_system"], alarm["account_id"], alarm["missing_from"])
        now.unpersist()

    writer = reduce(DataFrame.unionByName, exports).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_trigger(writer, available_now).start()


def read_missing_exports(spark: SparkSession, updates_root: str, before_batch: int | None = None) -> DataFrame:
    """The alarms as they stand, or as they stood before a batch."""
    alarms = current_rows(spark, f"{updates_root}/alarms", ALARM_KEYS, ALARMS_SCHEMA, before_batch)
    return alarms.where("missing_dates > 0")
