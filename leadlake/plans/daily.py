"""The daily enrichment job, planned for any set of run dates at once.

For a run date D the job reads D's 'sessions' exports of listed accounts,
takes the newest CRM snapshot S on or before D, cleans its leads, attributes
each lead to its first touch among D's analytics rows, classifies it and
emits one unified record per analytics row plus one per lead.  Planning many
dates together (a backfill, a per-date report) shares one scan and one
shuffle per step instead of one job per date: every key simply gains
``processing_date``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.operators.attribution import enrich_leads, first_touch
from leadlake.operators.classify import classify
from leadlake.operators.normalize import conform_leads, normalize_adobe, normalize_ga4
from leadlake.operators.quality import (
    crm_dead_letters,
    dedup_crm,
    normalize_crm,
    one_lead_per_user,
    validate_crm,
)
from leadlake.functions.records import utc_timestamp_text
from leadlake.schemas import CONVERTED, COLD, NURTURING, QUALIFIED, UNIFIED_NAMES
from leadlake.sources.accounts import listed_accounts, only_listed
from leadlake.sources.adobe import scan_adobe_rows
from leadlake.sources.crm import snapshot_on_or_before
from leadlake.sources.ga4 import parse_ga4_lines, sessions_lines
from leadlake.sources.rules import RuleSet, load_rule_set
from leadlake.sources.tables import Inputs

MATCH_RATE_THRESHOLD = 0.70

# The ten counters of a run, in report order.
COUNTER_NAMES = [
    "ga4/records_processed",
    "adobe/records_processed",
    "crm/records_processed",
    "crm/records_discarded",
    "join/crm_matched",
    "join/crm_no_match",
    "classify/converted",
    "classify/qualified",
    "classify/nurturing",
    "classify/cold",
]


def build_analytics(inputs: Inputs, dates: list[str] | None = None) -> DataFrame:
    """Unified records of the 'sessions' exports of listed accounts for the
    given export dates (all dates when ``None``); every row kept, repeats
    included, ``processing_date`` = export date.  Fails on a malformed GA4
    line."""
    ga4 = parse_ga4_lines(only_listed(sessions_lines(inputs.ga4_lines, dates), inputs.tracked_accounts))
    adobe = only_listed(scan_adobe_rows(inputs.adobe_sessions, dates), inputs.tracked_accounts)
    return normalize_ga4(ga4).unionByName(normalize_adobe(adobe))


def span_dates(inputs: Inputs) -> DataFrame:
    """Every distinct export date (``run_date`` text) of either source."""
    return (
        inputs.ga4_lines.select(F.col("dt").alias("run_date"))
        .unionByName(inputs.adobe_sessions.select(F.col("dt").alias("run_date")))
        .distinct()
    )


def snapshots_for_dates(run_dates: DataFrame, crm_snapshots: DataFrame) -> DataFrame:
    """``(run_date, snapshot_date)``: the newest snapshot on or before each
    run date (NULL before the first one).

    The window runs over the distinct calendar days of run dates and
    snapshots only, a set bounded by the calendar rather than by the data,
    so its single sorted partition stays a few hundred rows per year.
    """
    days = run_dates.select(F.col("run_date").alias("day"), F.lit(None).cast("string").alias("snap"), F.lit(1).alias("kind"))
    snaps = crm_snapshots.select(F.col("snapshot_date").alias("day")).distinct().select(
        "day", F.col("day").alias("snap"), F.lit(0).alias("kind")
    )
    timeline = Window.orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.distinct()
        .unionByName(snaps)
        .select("day", "kind", F.last("snap", ignorenulls=True).over(timeline).alias("snapshot_date"))
        .where(F.col("kind") == 1)
        .select(F.col("day").alias("run_date"), "snapshot_date")
    )


def dead_letters_between(crm_snapshots: DataFrame, first: str, last: str) -> DataFrame:
    """The dead letters of every calendar date from ``first`` to ``last``, with
    ``date`` = run date: those of the newest snapshot on or before it.  A date
    counts whether or not any analytics were exported on it."""
    spark = crm_snapshots.sparkSession
    dates = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("day"))
    runs = snapshots_for_dates(dates.select(F.date_format("day", "yyyy-MM-dd").alias("run_date")), crm_snapshots)
    # One row per calendar date, whatever the size of the data.
    runs = F.broadcast(runs.where("snapshot_date IS NOT NULL"))
    found = crm_dead_letters(crm_snapshots).join(runs, "snapshot_date")
    return found.select("reason", "source_system", "raw_record", "error_timestamp", F.col("run_date").alias("date"))


@dataclass
class DailyPlan:
    """Lazy frames of one daily run over a set of run dates.

    analytics: unified analytics records, ``processing_date`` set.
    date_snapshots: ``processing_date`` (date) and its ``snapshot_date``.
    validated: CRM lines of the snapshots in use, with ``reason``.
    leads: one row per (processing_date, lead): the enriched lead fields,
        ``matched`` and ``lead_classification``.
    """

    analytics: DataFrame
    date_snapshots: DataFrame
    validated: DataFrame
    leads: DataFrame
    rules: RuleSet
    error_timestamp: Column
    single_date: str | None = None

    def _by_date(self, df: DataFrame) -> DataFrame:
        """Attach each snapshot-keyed row to the run dates that use it (a
        literal column when the plan has one date)."""
        if self.single_date is not None:
            return df.withColumn("processing_date", F.to_date(F.lit(self.single_date)))
        return df.join(self.date_snapshots, "snapshot_date")

    def records(self) -> DataFrame:
        """The run's unified records, stamped with their run date."""
        leads = conform_leads(self.leads, processing_date=F.col("processing_date"))
        return self.analytics.select(*UNIFIED_NAMES).unionByName(leads)

    def dead_letters(self) -> DataFrame:
        """Dead letters of each run date's snapshot, with ``date`` = run date."""
        dl = crm_dead_letters(self.validated.drop("reason"), self.error_timestamp)
        return self._by_date(dl).select(
            "reason",
            "source_system",
            "raw_record",
            "error_timestamp",
            F.date_format("processing_date", "yyyy-MM-dd").alias("date"),
        )

    def counters(self) -> DataFrame:
        """``(processing_date, metric, value)``: the ten counters per run date,
        zeros included."""
        tiers = F.col("lead_classification")
        analytics_aggs = [
            F.count_if(F.col("source_system") == "ga4").alias("ga4/records_processed"),
            F.count_if(F.col("source_system") == "adobe").alias("adobe/records_processed"),
        ]
        crm_aggs = [
            F.count_if(F.col("reason").isNull()).alias("crm/records_processed"),
            F.count_if(F.col("reason").isNotNull()).alias("crm/records_discarded"),
        ]
        lead_aggs = [
            F.count_if("matched").alias("join/crm_matched"),
            F.count_if(~F.col("matched")).alias("join/crm_no_match"),
            F.count_if(tiers == CONVERTED).alias("classify/converted"),
            F.count_if(tiers == QUALIFIED).alias("classify/qualified"),
            F.count_if(tiers == NURTURING).alias("classify/nurturing"),
            F.count_if(tiers == COLD).alias("classify/cold"),
        ]
        if self.single_date is not None:
            # One date: three global aggregates (one row each, zeros on empty
            # input), unpivoted and stacked; no join is needed.
            parts = [
                frame.agg(*aggs).unpivot([], names, "metric", "value")
                for frame, aggs, names in [
                    (self.analytics, analytics_aggs, COUNTER_NAMES[0:2]),
                    (self.validated, crm_aggs, COUNTER_NAMES[2:4]),
                    (self.leads, lead_aggs, COUNTER_NAMES[4:10]),
                ]
            ]
            stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
            return stacked.select(
                F.to_date(F.lit(self.single_date)).alias("processing_date"), "metric", F.col("value").cast("bigint")
            )
        analytics = self.analytics.groupBy("processing_date").agg(*analytics_aggs)
        crm = self.validated.groupBy("snapshot_date").agg(*crm_aggs)
        leads = self.leads.groupBy("processing_date").agg(*lead_aggs)
        wide = (
            self.date_snapshots.join(analytics, "processing_date", "left")
            .join(crm, "snapshot_date", "left")
            .join(leads, "processing_date", "left")
        )
        wide = wide.select("processing_date", *[F.coalesce(F.col(f"`{m}`"), F.lit(0)).cast("bigint").alias(m) for m in COUNTER_NAMES])
        return wide.unpivot("processing_date", COUNTER_NAMES, "metric", "value")

    def match_rates(self, threshold: float = MATCH_RATE_THRESHOLD) -> DataFrame:
        """``(processing_date, matched, total, match_rate, alert)`` per run date."""
        counts = [F.count_if("matched").alias("matched"), F.count(F.lit(1)).alias("total")]
        if self.single_date is not None:
            rates = self.leads.agg(*counts).select(
                F.to_date(F.lit(self.single_date)).alias("processing_date"),
                F.col("matched").cast("bigint"),
                F.col("total").cast("bigint"),
            )
            return match_rate_columns(rates, threshold)
        per_date = self.leads.groupBy("processing_date").agg(*counts)
        rates = self.date_snapshots.select("processing_date").join(per_date, "processing_date", "left").select(
            "processing_date",
            F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
            F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        )
        return match_rate_columns(rates, threshold)


def match_rate_columns(counts: DataFrame, threshold: float = MATCH_RATE_THRESHOLD) -> DataFrame:
    """Add ``match_rate`` (NULL when total is 0) and ``alert`` (rate strictly
    below the threshold with at least one lead) to ``matched``/``total``."""
    rate = F.try_divide(F.col("matched").cast("double"), F.col("total").cast("double"))
    return counts.withColumn("match_rate", F.when(F.col("total") > 0, rate)).withColumn(
        "alert", F.coalesce((F.col("total") > 0) & (F.col("match_rate") < F.lit(threshold)), F.lit(False))
    )


def plan_daily(
    inputs: Inputs,
    run_dates: list[str] | None = None,
    rule_set: str | RuleSet = "default",
    error_timestamp: Column | None = None,
    analytics: DataFrame | None = None,
) -> DailyPlan:
    """Plan the daily job for ``run_dates`` (every export date when ``None``).
    ``analytics`` are their ``build_analytics`` rows, if they are stored already.

    The rule set is checked first, so an incomplete one fails the run before
    any data is read.
    """
    rules = rule_set if isinstance(rule_set, RuleSet) else load_rule_set(inputs.lead_rules, rule_set)
    spark = inputs.ga4_lines.sparkSession
    analytics = build_analytics(inputs, run_dates) if analytics is None else analytics

    if run_dates is not None and len(run_dates) == 1:
        # One date: resolve its snapshot up front so the CRM scan is pruned to it.
        snapshot = snapshot_on_or_before(inputs.crm_snapshots, run_dates[0])
        date_snapshots = spark.range(1).select(
            F.to_date(F.lit(run_dates[0])).alias("processing_date"),
            F.lit(snapshot).cast("string").alias("snapshot_date"),
        )
        crm = inputs.crm_snapshots.where(F.col("snapshot_date") == F.lit(snapshot).cast("string"))
    else:
        if run_dates is None:
            dates = span_dates(inputs)
        else:
            dates = spark.createDataFrame([(d,) for d in run_dates], "run_date string")
        mapping = snapshots_for_dates(dates, inputs.crm_snapshots)
        date_snapshots = mapping.select(F.to_date("run_date").alias("processing_date"), "snapshot_date")
        crm = inputs.crm_snapshots.join(date_snapshots.select("snapshot_date").distinct(), "snapshot_date", "left_semi")

    validated = validate_crm(crm)
    leads = one_lead_per_user(dedup_crm(normalize_crm(validated)))
    plan = DailyPlan(
        analytics=analytics,
        date_snapshots=date_snapshots,
        validated=validated,
        leads=leads,
        rules=rules,
        error_timestamp=error_timestamp if error_timestamp is not None else utc_timestamp_text(),
        single_date=run_dates[0] if run_dates is not None and len(run_dates) == 1 else None,
    )
    touches = first_touch(analytics, by=["processing_date"])
    plan.leads = classify(enrich_leads(plan._by_date(leads), touches, by=["processing_date"]), rules)
    return plan


def unlisted_user_ids(inputs: Inputs) -> DataFrame:
    """``(processing_date, analytics_user_id)`` in the exports of accounts that
    the job does not process.  Lines that are not JSON have no id."""
    listed = listed_accounts(inputs.tracked_accounts)
    ga4 = sessions_lines(inputs.ga4_lines).select("account_id", "dt", F.get_json_object("line", "$.custom_dimension_user_id").alias("analytics_user_id"))
    adobe = scan_adobe_rows(inputs.adobe_sessions).select("account_id", "dt", F.col("custom_user_id").alias("analytics_user_id"))
    rows = ga4.unionByName(adobe).join(listed, "account_id", "left_anti")
    return rows.where("analytics_user_id <> ''").select(F.to_date("dt").alias("processing_date"), "analytics_user_id")
