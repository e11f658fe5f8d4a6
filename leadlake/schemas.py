"""Schemas of the inputs, the unified record and the dead-letter record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 17 columns every output row carries, in output order, with the typed
# default a source fills in when it has no value of its own.  ``None`` means
# the default is NULL.
UNIFIED_COLUMNS: list[tuple[str, str, object]] = [
    ("analytics_user_id", "string", ""),
    ("date", "string", ""),
    ("crm_id", "string", ""),
    ("status", "string", ""),
    ("lead_score", "bigint", 0),
    ("product_interest", "string", None),
    ("campaign_name", "string", None),
    ("account_id", "string", ""),
    ("account_name", "string", ""),
    ("source_medium", "string", ""),
    ("sessions", "bigint", 0),
    ("conversions", "bigint", 0),
    ("total_revenue", "double", 0.0),
    ("source_system", "string", ""),
    ("lead_classification", "string", ""),
    ("processing_date", "date", None),
    ("pipeline_run_id", "string", ""),
]
UNIFIED_NAMES = [name for name, _, _ in UNIFIED_COLUMNS]
UNIFIED_SCHEMA = StructType(
    [
        StructField(
            name,
            {"string": StringType(), "bigint": LongType(), "double": DoubleType(), "date": DateType()}[kind],
            True,
        )
        for name, kind, _ in UNIFIED_COLUMNS
    ]
)


def unified_default(name: str) -> Column:
    """The typed default literal of a unified column."""
    for col_name, kind, default in UNIFIED_COLUMNS:
        if col_name == name:
            return F.lit(default).cast(kind)
    raise KeyError(name)


def unified_type(name: str) -> str:
    for col_name, kind, _ in UNIFIED_COLUMNS:
        if col_name == name:
            return kind
    raise KeyError(name)


# GA4 export lines as landed: one row per line of an NDJSON export file.
GA4_LINES_SCHEMA = StructType(
    [
        StructField("account_id", StringType()),
        StructField("report", StringType()),
        StructField("dt", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# The seven payload fields a GA4 sessions line is parsed into, in field order.
GA4_PAYLOAD_SCHEMA = StructType(
    [
        StructField("property_id", StringType()),
        StructField("property_name", StringType()),
        StructField("date", StringType()),
        StructField("custom_dimension_user_id", StringType()),
        StructField("source_medium", StringType()),
        StructField("campaign_name", StringType()),
        StructField("sessions", LongType()),
    ]
)
GA4_FIELDS = [f.name for f in GA4_PAYLOAD_SCHEMA.fields]

# Adobe export rows as landed: location columns plus the seven payload columns.
ADOBE_PAYLOAD_SCHEMA = StructType(
    [
        StructField("report_suite_id", StringType()),
        StructField("account_name", StringType()),
        StructField("date", StringType()),
        StructField("custom_user_id", StringType()),
        StructField("marketing_channel", StringType()),
        StructField("campaign", StringType()),
        StructField("visits", LongType()),
    ]
)
ADOBE_FIELDS = [f.name for f in ADOBE_PAYLOAD_SCHEMA.fields]
ADOBE_SESSIONS_SCHEMA = StructType(
    [
        StructField("account_id", StringType()),
        StructField("report", StringType()),
        StructField("dt", StringType()),
        StructField("file_name", StringType()),
        StructField("row_no", LongType()),
    ]
    + ADOBE_PAYLOAD_SCHEMA.fields
)

# The seven CSV fields of a CRM snapshot line, in file column order.
CRM_FIELDS = [
    "analytics_user_id",
    "crm_id",
    "status",
    "date",
    "lead_score",
    "last_interaction_days",
    "product_interest",
]
CRM_CSV_SCHEMA = StructType([StructField(name, StringType()) for name in CRM_FIELDS])
CRM_SNAPSHOTS_SCHEMA = StructType(
    [StructField("snapshot_date", StringType()), StructField("line_no", LongType())] + CRM_CSV_SCHEMA.fields
)

# A clean lead after validation and normalization.
CLEAN_LEAD_FIELDS = ["analytics_user_id", "crm_id", "status", "date", "lead_score", "product_interest"]

RULES_SCHEMA = StructType(
    [
        StructField("rule_set", StringType()),
        StructField("converted_statuses", ArrayType(StringType())),
        StructField("qualified_statuses", ArrayType(StringType())),
        StructField("qualified_lead_score_threshold", LongType()),
        StructField("nurturing_statuses", ArrayType(StringType())),
        StructField("updated_at", TimestampType()),
    ]
)

TRACKED_ACCOUNTS_SCHEMA = StructType(
    [
        StructField("account_id", StringType()),
        StructField("display_name", StringType()),
        StructField("ga4_property_ids", ArrayType(StringType())),
        StructField("adobe_report_suite_id", StringType()),
        StructField("listed", BooleanType()),
        StructField("onboarded_on", DateType()),
    ]
)

CAMPAIGN_SPEND_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("platform", StringType()),
        StructField("ad_account_id", LongType()),
        StructField("account_id", StringType()),
        StructField("campaign_name", StringType()),
        StructField("impressions", LongType()),
        StructField("clicks", LongType()),
        StructField("cost_micros", LongType()),
        StructField("currency", StringType()),
        StructField("pulled_at", TimestampType()),
    ]
)

DEAD_LETTER_FIELDS = ["reason", "source_system", "raw_record", "error_timestamp"]
DEAD_LETTER_SCHEMA = StructType([StructField(name, StringType()) for name in DEAD_LETTER_FIELDS])

# Dead-letter reasons.
MISSING_USER_ID = "missing_analytics_user_id"
INVALID_SCORE = "invalid_lead_score"
DUPLICATE_CRM_ID = "duplicate_crm_id"
DEAD_LETTER_REASONS = [MISSING_USER_ID, INVALID_SCORE, DUPLICATE_CRM_ID]

# Lead tiers, in the order the rules are tried.
CONVERTED, QUALIFIED, NURTURING, COLD = "CONVERTED", "QUALIFIED", "NURTURING", "COLD"
TIERS = [CONVERTED, QUALIFIED, NURTURING, COLD]
