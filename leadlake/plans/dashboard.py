"""One table of analytics, ad cost and CRM lines for dashboards.

No record is dropped: each names its own data errors instead.  The table is
stored by ``part``.  The analytics part is written first and read back for the
few columns that the other parts need, so export lines are parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.dates import iso_date
from leadlake.functions.text import campaign_key
from leadlake.operators.classify import tier
from leadlake.operators.quality import clean_lead_columns, validate_crm
from leadlake.plans.attribution_history import first_touch_history
from leadlake.plans.daily import build_analytics
from leadlake.plans.spend import latest_pulls
from leadlake.schemas import DUPLICATE_CRM_ID
from leadlake.sources.crm import latest_snapshot, scan_crm
from leadlake.sources.rules import RuleSet
from leadlake.sources.tables import Inputs

DASHBOARD_SCHEMA = (
    "source_system string, date string, analytics_user_id string, crm_id string, status string, lead_score bigint, "
    "product_interest string, lead_classification string, campaign_key string, account_id string, source_medium string, "
    "sessions bigint, impressions bigint, clicks bigint, cost double, currency string, errors array<string>"
)
#: Kept in the stored table for attribution, where names compare exactly.
_STORED = f"{DASHBOARD_SCHEMA}, campaign_name string, processing_date date"
_TYPES = dict(field.split(" ") for field in _STORED.split(", "))

INVALID_DATE = "invalid_date"
UNKNOWN_CAMPAIGN = "unknown_campaign"
UNKNOWN_STATUS = "unknown_status"
NOT_IN_ANALYTICS = "not_in_analytics"


def _errors(*found: tuple[Column, Column | str]) -> Column:
    """The names whose conditions hold, in order."""
    named = [F.when(holds, name if isinstance(name, Column) else F.lit(name)) for holds, name in found]
    return F.array_compact(F.array(*named))


def _write(rows: DataFrame, root: str, part: str) -> None:
    shaped = [(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in _TYPES.items()]
    rows.select(*shaped).write.mode("overwrite").parquet(f"{root}/part={part}")


def analytics_records(analytics: DataFrame) -> DataFrame:
    dated = iso_date(F.col("date")).isNotNull()
    return analytics.select(
        "source_system", "date", "analytics_user_id", "account_id", "source_medium", "sessions", "campaign_name", "processing_date",
        campaign_key("campaign_name").alias("campaign_key"), _errors((~F.coalesce(dated, F.lit(False)), INVALID_DATE)).alias("errors"),
    )


def spend_records(pulls: DataFrame, campaign_keys: DataFrame) -> DataFrame:
    """The latest figures of every day, ad account and campaign;
    ``campaign_keys`` are the distinct ones of the analytics rows."""
    known = campaign_keys.select("campaign_key", F.lit(True).alias("known"))
    spend = latest_pulls(pulls).withColumn("campaign_key", campaign_key("campaign_name")).join(known, "campaign_key", "left")
    return spend.select(
        F.col("platform").alias("source_system"), F.date_format("day", "yyyy-MM-dd").alias("date"), "account_id", "impressions", "clicks",
        (F.col("cost_micros") / 1_000_000).alias("cost"), "currency", "campaign_name", "campaign_key",
        _errors((F.col("known").isNull(), UNKNOWN_CAMPAIGN)).alias("errors"),
    )


def crm_records(crm: DataFrame, touches: DataFrame, rules: RuleSet) -> DataFrame:
    """Every line of one CRM snapshot, cleaned.  Rejected lines have no score,
    class or campaign.  ``touches`` has one row per user of the analytics rows."""
    fields = [F.coalesce(c, F.lit("")).alias("analytics_user_id") if i == 0 else c for i, c in enumerate(clean_lead_columns())]
    lines = validate_crm(crm).select("line_no", "reason", *fields)
    valid = F.col("reason").isNull()
    firsts = lines.where(valid).groupBy("crm_id").agg(F.min("line_no").alias("first_line"))
    users = touches.select("analytics_user_id", "campaign_name", F.lit(True).alias("seen"))
    statuses = [*rules.converted_statuses, *rules.qualified_statuses, *rules.nurturing_statuses]
    rows = lines.join(firsts, "crm_id", "left").join(users, "analytics_user_id", "left")
    return rows.select(
        F.lit("crm").alias("source_system"), "date", "analytics_user_id", "crm_id", "status", "product_interest",
        F.when(valid, F.col("lead_score")).alias("lead_score"),
        F.when(valid, tier(rules)).alias("lead_classification"),
        F.when(valid, F.col("campaign_name")).alias("campaign_name"),
        F.when(valid, campaign_key("campaign_name")).alias("campaign_key"),
        _errors(
            (~valid, F.col("reason")),
            (valid & (F.col("line_no") > F.col("first_line")), DUPLICATE_CRM_ID),
            (~F.col("status").isin(statuses), UNKNOWN_STATUS),
            (valid & F.col("seen").isNull(), NOT_IN_ANALYTICS),
        ).alias("errors"),
    )


def write_dashboard_table(spark: SparkSession, inputs: Inputs, rules: RuleSet, root: str) -> None:
    """Write the table from all exports of listed accounts, the merged ad cost
    and the newest CRM snapshot, replacing what ``root`` held."""
    _write(analytics_records(build_analytics(inputs)), root, "analytics")
    analytics = spark.read.schema(_STORED).parquet(f"{root}/part=analytics")
    _write(spend_records(inputs.campaign_spend, analytics.where("campaign_key IS NOT NULL").select("campaign_key").distinct()), root, "spend")
    crm = scan_crm(inputs.crm_snapshots, latest_snapshot(inputs.crm_snapshots))
    _write(crm_records(crm, first_touch_history(analytics), rules), root, "crm")


def read_dashboard_table(spark: SparkSession, root: str) -> DataFrame:
    """All records, without the columns that only attribution needs."""
    stored = spark.read.schema(f"{_STORED}, part string").parquet(root)
    return stored.drop("campaign_name", "processing_date", "part")
