"""CRM data quality: validation, normalization, deduplication and the
dead-letter envelopes of the rows that leave the lead set.

Every operator keeps ``snapshot_date`` and ``line_no``; a snapshot's lines are
ordered by ``line_no`` and "first" means the smallest one.  All operators
work on any number of snapshots at once, keyed by ``snapshot_date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.records import clean_lead_json, raw_crm_json, utc_timestamp_text
from leadlake.functions.scores import is_valid_score, parse_score
from leadlake.functions.text import blank_to_empty, strip_ws
from leadlake.operators.keyed import first_per_key, flag_first
from leadlake.schemas import (
    CLEAN_LEAD_FIELDS,
    CRM_FIELDS,
    DEAD_LETTER_FIELDS,
    DUPLICATE_CRM_ID,
    INVALID_SCORE,
    MISSING_USER_ID,
)

SNAPSHOT_KEYS = ["snapshot_date", "line_no"]


def reject_reason() -> Column:
    """The first failing check of a raw CRM line, or NULL when it is valid."""
    uid = F.col("analytics_user_id")
    return F.when(uid.isNull() | (strip_ws(uid) == ""), F.lit(MISSING_USER_ID)).when(
        ~is_valid_score(F.col("lead_score")), F.lit(INVALID_SCORE)
    )


def validate_crm(crm: DataFrame) -> DataFrame:
    """Raw CRM lines plus ``reason`` (NULL when valid)."""
    return crm.withColumn("reason", reject_reason())


def clean_lead_columns() -> list[Column]:
    """The six clean lead fields of a valid raw CRM line: stripped user id,
    crm_id, status and date unchanged ('' for NULL), typed score and empty
    interest as NULL."""
    return [
        strip_ws("analytics_user_id").alias("analytics_user_id"),
        blank_to_empty("crm_id").alias("crm_id"),
        blank_to_empty("status").alias("status"),
        blank_to_empty("date").alias("date"),
        parse_score(F.col("lead_score")).alias("lead_score"),
        F.nullif(F.col("product_interest"), F.lit("")).alias("product_interest"),
    ]


def normalize_crm(validated: DataFrame) -> DataFrame:
    """Valid lines as clean leads (see ``clean_lead_columns``)."""
    return validated.where(F.col("reason").isNull()).select("snapshot_date", "line_no", *clean_lead_columns())


def dedup_crm(clean: DataFrame) -> DataFrame:
    """The first clean row per (snapshot_date, crm_id)."""
    return first_per_key(clean, ["snapshot_date", "crm_id"], "line_no")


def crm_duplicates(clean: DataFrame) -> DataFrame:
    """Clean rows that lose to an earlier clean row of the same crm_id."""
    flagged = flag_first(clean, ["snapshot_date", "crm_id"], "line_no", "_kept")
    return flagged.where(~F.col("_kept")).drop("_kept")


def one_lead_per_user(deduped: DataFrame) -> DataFrame:
    """The first deduplicated row per (snapshot_date, stripped user id)."""
    return first_per_key(deduped, ["snapshot_date", "analytics_user_id"], "line_no")


def reject_envelope(validated: DataFrame, error_timestamp: Column | None = None) -> DataFrame:
    """Validation rejects as dead letters: reason, 'crm', the raw line as
    JSON and the run's UTC time."""
    ts = error_timestamp if error_timestamp is not None else utc_timestamp_text()
    return validated.where(F.col("reason").isNotNull()).select(
        "snapshot_date",
        "line_no",
        "reason",
        F.lit("crm").alias("source_system"),
        raw_crm_json().alias("raw_record"),
        ts.alias("error_timestamp"),
    )


def duplicate_envelope(duplicates: DataFrame, error_timestamp: Column | None = None) -> DataFrame:
    """Duplicate rows as dead letters carrying the six normalized fields."""
    ts = error_timestamp if error_timestamp is not None else utc_timestamp_text()
    return duplicates.select(
        "snapshot_date",
        "line_no",
        F.lit(DUPLICATE_CRM_ID).alias("reason"),
        F.lit("crm").alias("source_system"),
        clean_lead_json().alias("raw_record"),
        ts.alias("error_timestamp"),
    )


def crm_dead_letters(crm: DataFrame, error_timestamp: Column | None = None) -> DataFrame:
    """Validation rejects and duplicates of every snapshot in ``crm``, with
    ``snapshot_date`` and ``line_no`` kept for tracing."""
    validated = validate_crm(crm)
    ts = error_timestamp if error_timestamp is not None else utc_timestamp_text()
    return reject_envelope(validated, ts).unionByName(
        duplicate_envelope(crm_duplicates(normalize_crm(validated)), ts)
    )


def prepare_leads(crm: DataFrame) -> DataFrame:
    """Clean, deduplicated leads (one row per snapshot_date and crm_id)."""
    return dedup_crm(normalize_crm(validate_crm(crm)))


def prepare_crm(crm: DataFrame, error_timestamp: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate, normalize and deduplicate CRM lines of any snapshots.

    Returns the clean leads (first valid row per snapshot and crm_id) and
    the dead letters (validation rejects and later rows of a crm_id).
    Persist ``crm`` first when both results are consumed.
    """
    return prepare_leads(crm), crm_dead_letters(crm, error_timestamp)


def audit_flags(crm: DataFrame) -> DataFrame:
    """Every CRM line with the reason it leaves the lead set, if any.

    Rejects, duplicates and deduplicated rows are disjoint, so each line's
    flags come from the step that decided them and the three sets are
    unioned; no line-level join is needed."""
    validated = validate_crm(crm)
    no, yes = F.lit(False), F.lit(True)
    rejects = validated.where(F.col("reason").isNotNull()).select(
        *SNAPSHOT_KEYS, blank_to_empty("crm_id").alias("crm_id"), "reason",
        no.alias("is_duplicate"), no.alias("is_extra_lead"), no.alias("is_lead"),
    )
    clean = flag_first(normalize_crm(validated), ["snapshot_date", "crm_id"], "line_no", "_kept")
    duplicates = clean.where(~F.col("_kept")).select(
        *SNAPSHOT_KEYS, "crm_id", F.lit(None).cast("string").alias("reason"),
        yes.alias("is_duplicate"), no.alias("is_extra_lead"), no.alias("is_lead"),
    )
    kept = flag_first(clean.where("_kept"), ["snapshot_date", "analytics_user_id"], "line_no", "_lead").select(
        *SNAPSHOT_KEYS, "crm_id", F.lit(None).cast("string").alias("reason"),
        no.alias("is_duplicate"), (~F.col("_lead")).alias("is_extra_lead"), F.col("_lead").alias("is_lead"),
    )
    return rejects.unionByName(duplicates).unionByName(kept)


__all__ = [
    "CLEAN_LEAD_FIELDS",
    "CRM_FIELDS",
    "DEAD_LETTER_FIELDS",
    "validate_crm",
    "normalize_crm",
    "dedup_crm",
    "crm_duplicates",
    "one_lead_per_user",
    "reject_envelope",
    "duplicate_envelope",
    "crm_dead_letters",
    "prepare_leads",
    "prepare_crm",
    "audit_flags",
]
