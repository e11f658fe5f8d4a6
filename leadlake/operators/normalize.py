"""Mapping of each source row to the 17-column unified record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.dates import adobe_date_to_iso
from leadlake.schemas import UNIFIED_NAMES, unified_default, unified_type


def conform(df: DataFrame, keep: tuple[str, ...] = (), **values: Column) -> DataFrame:
    """Select the unified columns in order: a given expression, else a column
    of that name already in ``df``, else the column's typed default.  Columns
    named in ``keep`` follow, prefixed with ``src_``."""
    present = set(df.columns)
    cols = []
    for name in UNIFIED_NAMES:
        if name in values:
            expr = values[name]
        elif name in present:
            expr = F.col(name)
        else:
            expr = unified_default(name)
        cols.append(expr.cast(unified_type(name)).alias(name))
    return df.select(*cols, *[F.col(c).alias(f"src_{c}") for c in keep])


def _absent(field: str) -> Column:
    return F.array_contains("absent_keys", field)


def normalize_ga4(scanned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """GA4 scan rows to unified records, one for one.  Defaults apply only to
    absent keys; explicit nulls stay NULL.  ``processing_date`` is the
    export date ``dt``."""
    return conform(
        scanned,
        keep,
        analytics_user_id=F.coalesce("custom_dimension_user_id", F.lit("")),
        date=F.when(_absent("date"), F.lit("")).otherwise(F.col("date")),
        campaign_name=F.col("campaign_name"),
        account_id=F.col("property_id"),
        account_name=F.col("property_name"),
        source_medium=F.when(_absent("source_medium"), F.lit("")).otherwise(F.col("source_medium")),
        sessions=F.when(_absent("sessions"), F.lit(0)).otherwise(F.col("sessions")),
        source_system=F.lit("ga4"),
        processing_date=F.to_date("dt"),
    )


def normalize_adobe(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Adobe rows to unified records, one for one; the text visit date
    becomes ISO 'yyyy-MM-dd' or ''."""
    return conform(
        rows,
        keep,
        analytics_user_id=F.coalesce("custom_user_id", F.lit("")),
        date=adobe_date_to_iso(F.col("date")),
        campaign_name=F.col("campaign"),
        account_id=F.col("report_suite_id"),
        account_name=F.col("account_name"),
        source_medium=F.col("marketing_channel"),
        sessions=F.col("visits"),
        source_system=F.lit("adobe"),
        processing_date=F.to_date("dt"),
    )


def conform_leads(leads: DataFrame, processing_date: Column | None = None) -> DataFrame:
    """Enriched (and optionally classified) leads as unified 'crm' records.
    Columns the CRM lacks take their typed defaults."""
    values = dict(
        source_system=F.lit("crm"),
        account_id=unified_default("account_id"),
        account_name=unified_default("account_name"),
        source_medium=unified_default("source_medium"),
        sessions=unified_default("sessions"),
        processing_date=processing_date if processing_date is not None else unified_default("processing_date"),
    )
    if "lead_classification" not in leads.columns:
        values["lead_classification"] = unified_default("lead_classification")
    return conform(leads, **values)
