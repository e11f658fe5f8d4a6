"""Ready-to-run jobs over a folder of landed input tables.

Each function takes a Spark session and the folder holding the input tables
(``ga4_lines``, ``adobe_sessions``, ``crm_snapshots``, ``lead_rules``,
``tracked_accounts``, ``campaign_spend`` as Parquet) and returns a DataFrame.
Jobs that write tables write them under a fresh folder inside the cluster's
shared checkpoint folder and return what they wrote, read back.

Single-day jobs run for ``DEFAULT_RUN_DATE`` unless given another date.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.records import clean_lead_json
from leadlake.operators import quality
from leadlake.operators.attribution import enrich_leads, first_touch
from leadlake.operators.classify import classify
from leadlake.operators.normalize import conform_leads, normalize_adobe, normalize_ga4
from leadlake.plans import audience, dashboard, exports, traffic
from leadlake.plans import history as hist
from leadlake.plans import lead_journeys as journeys
from leadlake.plans.approximate import approx_distinct_users_by_campaign, approx_sessions_percentiles, heavy_campaigns
from leadlake.plans.attribution_history import enrich_leads_history, first_touch_history
from leadlake.plans.campaign_credit import campaign_removal_effect as credit_by_removal
from leadlake.plans.conversion import fit_and_score
from leadlake.plans.daily import build_analytics, dead_letters_between, plan_daily, unlisted_user_ids
from leadlake.plans.id_repair import lead_id_typos
from leadlake.plans.identity import identity_clusters
from leadlake.plans.journeys import campaign_journeys as frequent_journeys
from leadlake.plans.levels import daily_sessions, traffic_levels
from leadlake.plans.reprocess import readmit_recovered, reprocess_dead_letters
from leadlake.plans.spend import campaign_cost_per_lead, update_spend_table, upsert_spend
from leadlake.plans.run import backfill, run_daily
from leadlake.schemas import CONVERTED, DEAD_LETTER_REASONS, TIERS, UNIFIED_NAMES
from leadlake.session import checkpoint_root, work_folder
from leadlake.sinks.dead_letter import dead_letter_report as sink_dead_letter_report
from leadlake.sinks.dead_letter import read_dead_letters, replace_dead_letters, write_dead_letter_dates, write_dead_letters
from leadlake.sinks.leads_table import leads_report as sink_leads_report
from leadlake.sinks.leads_table import read_leads_table, write_leads_partition
from leadlake.sources.accounts import account_partitions
from leadlake.sources.adobe import scan_adobe_rows
from leadlake.sources.crm import latest_snapshot, scan_crm, snapshot_on_or_before
from leadlake.sources.ga4 import parse_ga4_lines, sessions_lines
from leadlake.sources.rules import load_rule_set, select_rule_set
from leadlake.sources.tables import Inputs

DEFAULT_RUN_DATE = "2026-04-13"
SECOND_RUN_DATE = "2026-04-14"
DEFAULT_RULE_SET = "default"
# First and last run date of jobs that cover many dates without reading exports.
DEFAULT_SPAN = ("2026-03-02", "2026-04-26")


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs.from_folder(spark, folder)


# --- sources -----------------------------------------------------------------


def scan_ga4(spark: SparkSession, folder: str) -> DataFrame:
    """Every GA4 'sessions' line parsed into the typed raw schema, with the
    payload keys that were absent; fails on a malformed line."""
    return parse_ga4_lines(sessions_lines(_inputs(spark, folder).ga4_lines))


def scan_adobe(spark: SparkSession, folder: str) -> DataFrame:
    """Every Adobe 'sessions' row in the typed raw schema, unchanged."""
    return scan_adobe_rows(_inputs(spark, folder).adobe_sessions)


def scan_crm_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest CRM snapshot's lines as seven string fields in file order."""
    crm = _inputs(spark, folder).crm_snapshots
    return scan_crm(crm, latest_snapshot(crm)).drop("snapshot_date")


def scan_account_partitions(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The run date's 'sessions' export files of listed accounts, per source."""
    i = _inputs(spark, folder)
    return account_partitions(i.ga4_lines, i.adobe_sessions, i.tracked_accounts, run_date)


def scan_rules(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """The named rule set, checked to be exactly one complete row."""
    rules = _inputs(spark, folder).lead_rules
    load_rule_set(rules, rule_set)
    return select_rule_set(rules, rule_set)


# --- normalization -----------------------------------------------------------


def normalize_ga4_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every GA4 'sessions' line as a unified record."""
    return normalize_ga4(scan_ga4(spark, folder))


def normalize_adobe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every Adobe 'sessions' row as a unified record."""
    return normalize_adobe(scan_adobe(spark, folder))


def analytics_for_day(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One export date's analytics rows of listed accounts as unified records."""
    return build_analytics(_inputs(spark, folder), [run_date])


def analytics_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Analytics rows of listed accounts over every export date."""
    return build_analytics(_inputs(spark, folder))


# --- CRM quality -------------------------------------------------------------


def crm_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every CRM line with its first failing check (NULL when valid)."""
    crm = _inputs(spark, folder).crm_snapshots
    return quality.validate_crm(crm).select("snapshot_date", "line_no", "reason")


def crm_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid CRM lines as clean lead records."""
    return quality.normalize_crm(quality.validate_crm(_inputs(spark, folder).crm_snapshots))


def crm_reject_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rejects of every snapshot wrapped as dead letters."""
    validated = quality.validate_crm(_inputs(spark, folder).crm_snapshots)
    return quality.reject_envelope(validated).select("reason", "source_system", "raw_record", "error_timestamp")


def crm_first_per_crm_id(spark: SparkSession, folder: str) -> DataFrame:
    """The first valid line per snapshot and crm_id."""
    return quality.dedup_crm(crm_clean_rows(spark, folder))


def crm_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines that lose to an earlier line with the same crm_id, with
    their duplicate dead-letter payload."""
    dups = quality.crm_duplicates(crm_clean_rows(spark, folder))
    return dups.select(
        "snapshot_date",
        "line_no",
        "crm_id",
        F.lit(DEAD_LETTER_REASONS[2]).alias("reason"),
        clean_lead_json().alias("raw_record"),
    )


def crm_dead_letters_all(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters (rejects and duplicates) of every snapshot."""
    dl = quality.crm_dead_letters(_inputs(spark, folder).crm_snapshots)
    return dl.select("snapshot_date", "reason", "source_system", "raw_record", "error_timestamp")


def crm_one_lead_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """One lead per stripped user id and snapshot."""
    return quality.one_lead_per_user(crm_first_per_crm_id(spark, folder))


def crm_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every CRM line with flags for each way it leaves the lead set."""
    return quality.audit_flags(_inputs(spark, folder).crm_snapshots)


def prepare_crm_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, deduplicated leads of the newest snapshot; its rejects and
    duplicates go to the dead letters of the snapshot's date."""
    crm = _inputs(spark, folder).crm_snapshots
    newest = latest_snapshot(crm)
    leads, dead_letters = quality.prepare_crm(scan_crm(crm, newest))
    write_dead_letters(dead_letters, f"{work_folder(spark, 'dead-letter')}/dead_letter", str(newest))
    return leads.select(*quality.CLEAN_LEAD_FIELDS)


def classified_leads(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Every snapshot's leads (one per user) classified under a rule set."""
    i = _inputs(spark, folder)
    rules = load_rule_set(i.lead_rules, rule_set)
    leads = quality.one_lead_per_user(quality.prepare_leads(i.crm_snapshots))
    return classify(leads, rules).select("snapshot_date", "crm_id", "status", "lead_score", "lead_classification")


# --- attribution -------------------------------------------------------------


def _day_leads(i: Inputs, run_date: str) -> DataFrame:
    """Leads of the newest snapshot on or before ``run_date``; none when
    every snapshot is later."""
    snapshot = snapshot_on_or_before(i.crm_snapshots, run_date)
    rows = i.crm_snapshots.where(F.col("snapshot_date") == F.lit(snapshot).cast("string"))
    return quality.one_lead_per_user(quality.prepare_leads(rows))


def first_touch_for_day(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """First-touch campaign per identified user among one day's rows."""
    return first_touch(build_analytics(_inputs(spark, folder), [run_date]))


def enriched_leads_for_day(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's leads with their first-touch campaign."""
    i = _inputs(spark, folder)
    enriched = enrich_leads(_day_leads(i, run_date), first_touch(build_analytics(i, [run_date])))
    return enriched.select("crm_id", "analytics_user_id", "status", "date", "lead_score", "product_interest", "campaign_name")


def lead_match_for_day(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Whether any of the day's analytics rows carries each lead's id."""
    i = _inputs(spark, folder)
    enriched = enrich_leads(_day_leads(i, run_date), first_touch(build_analytics(i, [run_date])))
    return enriched.select("crm_id", "analytics_user_id", "matched")


def conformed_leads_for_day(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's enriched leads in the unified schema, not yet stamped."""
    i = _inputs(spark, folder)
    enriched = enrich_leads(_day_leads(i, run_date), first_touch(build_analytics(i, [run_date])))
    return conform_leads(enriched)


def unstamped_records_for_day(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's analytics rows and classified leads before date stamping."""
    plan = plan_daily(_inputs(spark, folder), [run_date], DEFAULT_RULE_SET)
    return plan.records().withColumn("processing_date", F.lit(None).cast("date")).select(*UNIFIED_NAMES)


def stamped_records_for_day(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's unified records stamped with the run date."""
    return plan_daily(_inputs(spark, folder), [run_date], DEFAULT_RULE_SET).records()


# --- the daily job and its outputs -------------------------------------------


def daily_lead_enrichment(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Run the daily job for one date (writes included) and return the rows
    of that date's leads-table partition."""
    out = work_folder(spark, "daily")
    run_daily(spark, _inputs(spark, folder), run_date, f"{out}/leads", f"{out}/dead_letter", DEFAULT_RULE_SET)
    return read_leads_table(spark, f"{out}/leads").where(F.col("processing_date") == F.to_date(F.lit(run_date)))


def run_counters(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The ten data-quality counters of one daily run."""
    plan = plan_daily(_inputs(spark, folder), [run_date], DEFAULT_RULE_SET)
    return plan.counters().select("metric", "value")


def match_rate_alert(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One run's match rate and whether it raises the alert."""
    plan = plan_daily(_inputs(spark, folder), [run_date], DEFAULT_RULE_SET)
    return plan.match_rates().select("matched", "total", "match_rate", "alert")


def match_rate_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The match rate and alert for every export date of the span."""
    plan = plan_daily(_inputs(spark, folder), None, DEFAULT_RULE_SET)
    return plan.match_rates().select(
        F.col("processing_date").alias("run_date"), "matched", "total", "match_rate", "alert"
    )


def leads_table_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Write two days, rewrite the first under the 'strict' rules and read
    the whole leads table back: each date once, the rewrite winning."""
    i = _inputs(spark, folder)
    root = f"{work_folder(spark, 'leads')}/leads"
    for run_date, rule_set in [(DEFAULT_RUN_DATE, "default"), (SECOND_RUN_DATE, "default"), (DEFAULT_RUN_DATE, "strict")]:
        write_leads_partition(plan_daily(i, [run_date], rule_set).records(), root, run_date)
    return read_leads_table(spark, root)


def dead_letter_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Write two run dates' dead letters, rewrite the first and read the
    dead-letter root back."""
    i = _inputs(spark, folder)
    root = f"{work_folder(spark, 'dead-letter')}/dead_letter"
    for run_date in [DEFAULT_RUN_DATE, "2026-04-20", DEFAULT_RUN_DATE]:
        write_dead_letters(plan_daily(i, [run_date]).dead_letters(), root, run_date)
    return read_dead_letters(spark, root)


def daily_dead_letters(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Write one run's dead letters under its date and return them."""
    root = f"{work_folder(spark, 'dead-letter')}/dead_letter"
    write_dead_letters(plan_daily(_inputs(spark, folder), [run_date]).dead_letters(), root, run_date)
    return read_dead_letters(spark, root).drop("date")


def _write_all_dead_letters(spark: SparkSession, folder: str) -> str:
    """Write the dead letters of every date of the default span in one job and
    return the root.  Only the CRM lines are read."""
    root = f"{work_folder(spark, 'dead-letter')}/dead_letter"
    write_dead_letter_dates(dead_letters_between(_inputs(spark, folder).crm_snapshots, *DEFAULT_SPAN), root)
    return root


def _all_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters written for every date of the span, read back from their folders."""
    return read_dead_letters(spark, _write_all_dead_letters(spark, folder))


def scan_dead_letter(spark: SparkSession, folder: str) -> DataFrame:
    """All dead-letter folders of the span as one table."""
    return _all_dead_letters(spark, folder)


def dead_letter_report(spark: SparkSession, folder: str) -> DataFrame:
    """All dead letters of the span, newest first."""
    return sink_dead_letter_report(spark, _write_all_dead_letters(spark, folder))


def leads_report(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Run one date, then report its rows by classification, then score descending."""
    out = work_folder(spark, "daily")
    run_daily(spark, _inputs(spark, folder), run_date, f"{out}/leads", f"{out}/dead_letter", DEFAULT_RULE_SET)
    return sink_leads_report(spark, f"{out}/leads", run_date)


def backfill_lead_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job for every export date and read the table back."""
    out = work_folder(spark, "backfill")
    result = backfill(
        spark, _inputs(spark, folder), f"{out}/leads", f"{out}/dead_letter", f"{out}/_progress", DEFAULT_RULE_SET
    )
    return read_leads_table(spark, result.leads_root)




# --- CRM history -------------------------------------------------------------


def crm_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load every snapshot into the partitioned history table, then load the
    newest one again (replacing only its partition) and read the table."""
    i = _inputs(spark, folder)
    root = f"{work_folder(spark, 'crm-history')}/crm_history"
    hist.write_crm_history(hist.crm_history(i.crm_snapshots), root)
    newest = latest_snapshot(i.crm_snapshots)
    if newest is not None:
        hist.reload_snapshot(hist.crm_history(scan_crm(i.crm_snapshots, newest)), root, newest)
    return hist.read_crm_history(spark, root)


def _history(i: Inputs) -> DataFrame:
    return hist.crm_history(i.crm_snapshots)


def lead_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of unchanged (user, status, score) per lead across snapshots."""
    return hist.lead_scd2_history(_history(_inputs(spark, folder)))


def new_leads_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Leads present, new and gone per snapshot."""
    return hist.new_leads_per_snapshot(_history(_inputs(spark, folder)))


def lead_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes between consecutive snapshots."""
    return hist.lead_status_transitions(_history(_inputs(spark, folder)))


def leads_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge snapshots into the current-state table in two passes (all but
    the newest, then the newest) and merge again to show it changes nothing."""
    i = _inputs(spark, folder)
    root = f"{work_folder(spark, 'lead-state')}/leads_current"
    history = _history(i)
    newest = latest_snapshot(i.crm_snapshots)
    hist.update_current_state(spark, history.where(F.col("snapshot_date") < newest), root)
    hist.update_current_state(spark, history, root)
    return hist.update_current_state(spark, history, root)


def classification_by_snapshot(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Lead counts per snapshot and tier, zeros included."""
    return hist.tier_counts_by_snapshot(classified_leads(spark, folder, rule_set), TIERS)


def lead_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Score distribution per snapshot and tier."""
    return hist.lead_score_percentiles(classified_leads(spark, folder, DEFAULT_RULE_SET))


def rule_set_comparison(spark: SparkSession, folder: str, rule_a: str = "default", rule_b: str = "strict") -> DataFrame:
    """How two rule sets tier the newest snapshot's leads."""
    i = _inputs(spark, folder)
    a, b = load_rule_set(i.lead_rules, rule_a), load_rule_set(i.lead_rules, rule_b)
    rows = scan_crm(i.crm_snapshots, latest_snapshot(i.crm_snapshots))
    return hist.rule_set_comparison(quality.one_lead_per_user(quality.prepare_leads(rows)), a, b)


def dead_letter_reasons_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter counts per snapshot and reason, zeros included.

    Duplicates per snapshot are valid rows minus distinct crm_ids among them,
    so no row-level join is needed."""
    validated = quality.validate_crm(_inputs(spark, folder).crm_snapshots)
    valid = F.col("reason").isNull()
    crm_id = F.coalesce("crm_id", F.lit(""))
    wide = validated.groupBy("snapshot_date").agg(
        F.count_if(F.col("reason") == DEAD_LETTER_REASONS[0]).alias(DEAD_LETTER_REASONS[0]),
        F.count_if(F.col("reason") == DEAD_LETTER_REASONS[1]).alias(DEAD_LETTER_REASONS[1]),
        (F.count_if(valid) - F.count_distinct(F.when(valid, crm_id))).alias(DEAD_LETTER_REASONS[2]),
    )
    return wide.unpivot("snapshot_date", DEAD_LETTER_REASONS, "reason", "records")


def identity_clusters_all(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of user ids linked through shared leads over all snapshots."""
    return identity_clusters(crm_clean_rows(spark, folder))


def lead_conversion_model(
    spark: SparkSession,
    folder: str,
    train_snapshot: str = "2026-03-09",
    label_snapshot: str = "2026-04-06",
    score_snapshot: str = "2026-03-30",
) -> DataFrame:
    """Fit the four-week conversion model and score the open leads of a
    later snapshot."""
    i = _inputs(spark, folder)
    rules = load_rule_set(i.lead_rules, DEFAULT_RULE_SET)
    leads = quality.one_lead_per_user(quality.prepare_leads(i.crm_snapshots))
    history = _history(i)
    return fit_and_score(
        leads.where(F.col("snapshot_date") == train_snapshot),
        train_snapshot,
        history.where(F.col("snapshot_date") == label_snapshot),
        leads.where(F.col("snapshot_date") == score_snapshot),
        score_snapshot,
        build_analytics(_exports_until(i, max(train_snapshot, score_snapshot))),
        rules,
    )


def reprocess_stored_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Write every snapshot's dead letters, read them back and revalidate
    the rejects with whole-number scores accepted."""
    i = _inputs(spark, folder)
    root = f"{work_folder(spark, 'dead-letter')}/dead_letter"
    dl = quality.crm_dead_letters(i.crm_snapshots).withColumnRenamed("snapshot_date", "date")
    write_dead_letter_dates(dl, root)
    return reprocess_dead_letters(read_dead_letters(spark, root))


def leads_with_recovered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot's leads after its dead letters were reprocessed: lines
    whose score is a whole decimal are readmitted and deduplicated again, and
    the stored dead letters replaced by those that remain."""
    crm = _inputs(spark, folder).crm_snapshots
    root = f"{work_folder(spark, 'dead-letter')}/dead_letter"
    write_dead_letter_dates(quality.crm_dead_letters(crm).withColumnRenamed("snapshot_date", "date"), root)
    again = readmit_recovered(crm, read_dead_letters(spark, root).checkpoint())
    replace_dead_letters(again.dead_letters, root)
    return again.leads.select("snapshot_date", *quality.CLEAN_LEAD_FIELDS, "recovered")


# --- analytics reports -------------------------------------------------------


def sessions_by_channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows, sessions and users by source and channel."""
    return traffic.sessions_by_channel_daily(analytics_all_dates(spark, folder))


def account_traffic_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts per source, account folder and export date."""
    return traffic.account_traffic_quality(traffic.export_rows(_inputs(spark, folder)))


def late_arriving_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and sessions by days between visit and export."""
    return traffic.late_arriving_sessions(analytics_all_dates(spark, folder))


def duplicate_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated export rows per source, account and export date."""
    return traffic.duplicate_export_lines(_inputs(spark, folder))


def cross_source_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users seen by both analytics vendors."""
    return traffic.cross_source_users(analytics_all_dates(spark, folder))


def top_campaigns_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Top five campaigns per account by sessions."""
    return traffic.top_campaigns_by_account(analytics_all_dates(spark, folder))


def sessions_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions rolled up by source, account and channel."""
    return traffic.sessions_rollup(analytics_all_dates(spark, folder))


def dedupe_analytics_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """One analytics row per identified user, visit date and export date."""
    return traffic.dedupe_analytics_by_user(analytics_all_dates(spark, folder))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per campaign."""
    return approx_distinct_users_by_campaign(analytics_all_dates(spark, folder))


def approx_session_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate session percentiles per source and account."""
    return approx_sessions_percentiles(analytics_all_dates(spark, folder))


def top_campaigns_by_share(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns carrying at least one percent of campaign-tagged rows."""
    return heavy_campaigns(analytics_all_dates(spark, folder))


# --- attribution over history and cost ---------------------------------------


def first_touch_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """First-touch campaign per user over every export date."""
    return first_touch_history(analytics_all_dates(spark, folder))


def _exports_until(i: Inputs, last: str) -> Inputs:
    """The inputs without later exports, which the scans then skip."""
    tables = {t: getattr(i, t).where(F.col("dt") <= last) for t in ("ga4_lines", "adobe_sessions")}
    return replace(i, **tables)


def enriched_leads_history(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The run date's leads attributed over all analytics up to that date."""
    i = _inputs(spark, folder)
    return enrich_leads_history(_day_leads(i, run_date), build_analytics(_exports_until(i, run_date)), run_date)


def campaign_lead_funnel(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Leads per first-touch campaign and tier for one run date."""
    leads = plan_daily(_inputs(spark, folder), [run_date], DEFAULT_RULE_SET).leads
    t = F.col("lead_classification")
    return leads.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("leads"),
        *[F.count_if(t == name).alias(name.lower()) for name in TIERS],
    )


def campaign_funnel_by_date(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Leads per run date, first-touch campaign and tier over every export
    date of the span, planned as one job."""
    leads = plan_daily(_inputs(spark, folder), None, rule_set).leads
    t = F.col("lead_classification")
    return leads.groupBy("processing_date", "campaign_name").agg(
        F.count(F.lit(1)).alias("leads"),
        *[F.count_if(t == name).alias(name.lower()) for name in TIERS],
    )


def campaign_spend_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert paid-media pulls into the spend table in two deliveries (pulls
    of March, then the rest) so each key keeps its latest figures."""
    pulls = _inputs(spark, folder).campaign_spend
    root = f"{work_folder(spark, 'spend')}/campaign_spend"
    update_spend_table(spark, pulls.where(F.col("pulled_at") < F.lit("2026-04-01").cast("timestamp")), root)
    return update_spend_table(spark, pulls, root)


def campaign_cost_per_lead_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, clicks and first-touch leads per campaign key and currency."""
    i = _inputs(spark, folder)
    rows = scan_crm(i.crm_snapshots, latest_snapshot(i.crm_snapshots))
    leads = quality.one_lead_per_user(quality.prepare_leads(rows))
    touches = first_touch_history(build_analytics(i)).select("analytics_user_id", "campaign_name")
    lead_campaigns = leads.select("analytics_user_id").join(touches, "analytics_user_id", "left")
    return campaign_cost_per_lead(upsert_spend(None, i.campaign_spend), lead_campaigns)


# --- lead journeys and export checks -----------------------------------------


def _latest_leads(i: Inputs) -> DataFrame:
    rows = scan_crm(i.crm_snapshots, latest_snapshot(i.crm_snapshots))
    return quality.one_lead_per_user(quality.prepare_leads(rows))


def multi_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot's leads shared across all their campaign touches."""
    i = _inputs(spark, folder)
    return journeys.multi_touch_attribution(_latest_leads(i), build_analytics(i))


def lead_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Leads that left the weekly CRM snapshots and returned."""
    i = _inputs(spark, folder)
    return journeys.lead_reactivation(_history(i), i.crm_snapshots)


def lead_cohort_conversion(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """How much of each weekly cohort of new leads has converted over time."""
    i = _inputs(spark, folder)
    return journeys.lead_cohort_conversion(_history(i), load_rule_set(i.lead_rules, rule_set).converted_statuses)


def match_gap_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched leads of every run date by the reason why nothing matched."""
    i = _inputs(spark, folder)
    checkpoint_root(spark)
    # Several steps look at these rows; storing the few columns parses them once.
    touches = build_analytics(i).select("processing_date", "analytics_user_id", "date", "campaign_name").checkpoint()
    plan = plan_daily(i, None, analytics=touches)
    return journeys.match_gap_causes(plan.leads, plan.analytics, unlisted_user_ids(i))


def export_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unusually small analytics exports per date."""
    return exports.export_completeness(_inputs(spark, folder))


def campaign_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared identified users for every pair of campaigns."""
    return exports.campaign_audience_overlap(analytics_all_dates(spark, folder))


def touches_before_status_change(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns that leads met in the two weeks before their status changed."""
    i = _inputs(spark, folder)
    return journeys.touches_before_status_change(_history(i), build_analytics(i))


def time_to_conversion(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """The share of leads that have converted by each week of age."""
    i = _inputs(spark, folder)
    return journeys.time_to_conversion(_history(i), load_rule_set(i.lead_rules, rule_set).converted_statuses)


def unmatched_lead_id_typos(spark: SparkSession, folder: str) -> DataFrame:
    """The newest unmatched leads whose id is one typing error from a known one."""
    i = _inputs(spark, folder)
    return lead_id_typos(_latest_leads(i), build_analytics(i))


def audience_reach_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Store each date's audience sketches, then answer the 7 and 28 days up to
    every date from them."""
    root = f"{work_folder(spark, 'audience')}/summaries"
    audience.store_audience_summaries(analytics_all_dates(spark, folder), root)
    summaries = audience.read_audience_summaries(spark, root)
    return audience.audience_reach(summaries, audience.trailing_spans(summaries))


def campaign_removal_effect(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Each campaign's credit by the conversions that would be lost without it."""
    i = _inputs(spark, folder)
    leads = classify(_latest_leads(i), load_rule_set(i.lead_rules, rule_set))
    return credit_by_removal(leads, build_analytics(i), F.col("lead_classification") == CONVERTED)


def traffic_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of steady daily traffic per account and source."""
    return traffic_levels(daily_sessions(_inputs(spark, folder)))


def campaign_journeys(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Orders of campaigns that many converted leads went through."""
    i = _inputs(spark, folder)
    leads = classify(_latest_leads(i), load_rule_set(i.lead_rules, rule_set))
    return frequent_journeys(leads, build_analytics(i), F.col("lead_classification") == CONVERTED)


def dashboard_table(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Write analytics, ad cost and CRM lines as one table with each record's
    data errors, and read it."""
    i, root = _inputs(spark, folder), f"{work_folder(spark, 'dashboard')}/records"
    dashboard.write_dashboard_table(spark, i, load_rule_set(i.lead_rules, rule_set), root)
    return dashboard.read_dashboard_table(spark, root)
