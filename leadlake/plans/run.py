"""Running the daily job: writes, counters and the match-rate alert."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from leadlake.plans.daily import COUNTER_NAMES, MATCH_RATE_THRESHOLD, build_analytics, plan_daily, span_dates
from leadlake.schemas import COLD, CONVERTED, NURTURING, QUALIFIED
from leadlake.sinks.dead_letter import write_dead_letter_dates, write_dead_letters
from leadlake.sinks.leads_table import write_leads_partition, write_leads_partitions
from leadlake.sources.tables import Inputs, read_if_present

log = logging.getLogger("leadlake")


@dataclass
class RunResult:
    run_date: str
    counters: dict[str, int]
    matched: int
    total: int
    match_rate: float | None
    alert: bool


@dataclass
class BackfillResult:
    leads_root: str
    dead_letter_root: str
    finished: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)


def run_daily(
    spark: SparkSession,
    inputs: Inputs,
    run_date: str,
    leads_root: str,
    dead_letter_root: str,
    rule_set: str = "default",
    threshold: float = MATCH_RATE_THRESHOLD,
) -> RunResult:
    """Run the job for ``run_date``: replace that date's partition of the
    leads table and its dead-letter folder, then report the ten counters and
    warn when the match rate is below ``threshold``.  Rerunning a date
    replaces exactly that date."""
    plan = plan_daily(inputs, [run_date], rule_set)
    # The day's parsed analytics feed both the output rows and first touch;
    # keeping them avoids parsing every export line twice.
    analytics = plan.analytics.persist(StorageLevel.MEMORY_AND_DISK)
    leads = plan.leads.persist()
    validated = plan.validated.persist()
    try:
        write_leads_partition(plan.records(), leads_root, run_date)
        write_dead_letters(plan.dead_letters(), dead_letter_root, run_date)

        # All counters come from the frames kept above (one-row aggregates).
        sources = analytics.agg(
            F.count_if(F.col("source_system") == "ga4").alias("ga4/records_processed"),
            F.count_if(F.col("source_system") == "adobe").alias("adobe/records_processed"),
        )

        crm = validated.agg(
            F.count_if(F.col("reason").isNull()).alias("crm/records_processed"),
            F.count_if(F.col("reason").isNotNull()).alias("crm/records_discarded"),
        )
        tier = F.col("lead_classification")
        lead_counts = leads.agg(
            F.count_if("matched").alias("join/crm_matched"),
            F.count_if(~F.col("matched")).alias("join/crm_no_match"),
            F.count_if(tier == CONVERTED).alias("classify/converted"),
            F.count_if(tier == QUALIFIED).alias("classify/qualified"),
            F.count_if(tier == NURTURING).alias("classify/nurturing"),
            F.count_if(tier == COLD).alias("classify/cold"),
        )
        values = {k: v for one_row in (sources, crm, lead_counts) for k, v in one_row.first().asDict().items()}
    finally:
        leads.unpersist()
        validated.unpersist()
        analytics.unpersist()

    counters = {name: int(values.get(name) or 0) for name in COUNTER_NAMES}
    matched, unmatched = counters["join/crm_matched"], counters["join/crm_no_match"]
    total = matched + unmatched
    rate = matched / total if total else None
    alert = total > 0 and rate < threshold
    for name, value in counters.items():
        log.info("%s %s=%d", run_date, name, value)
    if alert:
        log.warning("%s: match rate %.4f (%d of %d leads) is below %.2f", run_date, rate, matched, total, threshold)
    return RunResult(run_date, counters, matched, total, rate, alert)


PROGRESS_SCHEMA = "run_date string, state string, at string"


def _progress(spark: SparkSession, progress_root: str) -> tuple[set[str], set[str]]:
    """Dates whose batch started and dates whose batch finished."""
    log_rows = read_if_present(spark, progress_root, PROGRESS_SCHEMA)
    rows = log_rows.collect() if log_rows is not None else []
    started = {r["run_date"] for r in rows if r["state"] == "started"}
    finished = {r["run_date"] for r in rows if r["state"] == "finished"}
    return started, finished


def started_dates(spark: SparkSession, progress_root: str) -> set[str]:
    """Dates whose partitions a logged backfill may have replaced already."""
    return _progress(spark, progress_root)[0]


def _log(spark: SparkSession, progress_root: str, dates: list[str], state: str) -> None:
    stamp = datetime.now(timezone.utc).isoformat()
    spark.createDataFrame([(d, state, stamp) for d in dates], PROGRESS_SCHEMA).write.mode("append").parquet(progress_root)


def backfill(
    spark: SparkSession,
    inputs: Inputs,
    leads_root: str,
    dead_letter_root: str,
    progress_root: str,
    rule_set: str = "default",
    run_dates: list[str] | None = None,
    dates_per_job: int = 28,
) -> BackfillResult:
    """Run the daily job for every export date (or ``run_dates``), several
    dates per Spark job.

    Each job replaces the partitions and dead-letter folders of its dates
    only.  Its dates are logged in ``progress_root`` as started before the
    writes and as finished after both commit.  A restarted backfill skips
    finished dates and first empties the folders of dates that started but
    never finished, so no date is lost or doubled and a date never mixes
    rows of two attempts, even when it now has no rows at all.
    """
    if run_dates is None:
        run_dates = sorted(r[0] for r in span_dates(inputs).collect())
    started, done = _progress(spark, progress_root)
    pending = [d for d in run_dates if d not in done]
    result = BackfillResult(leads_root, dead_letter_root, skipped=[d for d in run_dates if d in done])
    for start in range(0, len(pending), dates_per_job):
        batch = pending[start : start + dates_per_job]
        # Both the output rows and first touch need the parsed exports.  They are
        # kept on disk, so memory does not grow with the dates of a job.
        analytics = build_analytics(inputs, batch).persist(StorageLevel.DISK_ONLY)
        try:
            plan = plan_daily(inputs, batch, rule_set, analytics=analytics)
            for d in sorted(started.intersection(batch)):
                write_leads_partition(plan.records().limit(0), leads_root, d)
                write_dead_letters(plan.dead_letters().limit(0), dead_letter_root, d)
            _log(spark, progress_root, batch, "started")
            write_leads_partitions(plan.records(), leads_root)
            write_dead_letter_dates(plan.dead_letters(), dead_letter_root)
        finally:
            analytics.unpersist()
        _log(spark, progress_root, batch, "finished")
        result.finished.extend(batch)
    return result
