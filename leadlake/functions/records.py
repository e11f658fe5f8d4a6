"""Dead-letter payload and timestamp expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.schemas import CLEAN_LEAD_FIELDS, CRM_FIELDS

_KEEP_NULLS = {"ignoreNullFields": "false"}


def raw_crm_json() -> Column:
    """The seven CSV fields of a CRM line as a JSON object, NULL kept as null."""
    return F.to_json(F.struct(*[F.col(c) for c in CRM_FIELDS]), _KEEP_NULLS)


def clean_lead_json() -> Column:
    """The six normalized lead fields as a JSON object, score as a number."""
    return F.to_json(F.struct(*[F.col(c) for c in CLEAN_LEAD_FIELDS]), _KEEP_NULLS)


def utc_timestamp_text(ts: Column | None = None) -> Column:
    """An instant as ISO-8601 UTC text with offset, whatever the session time
    zone.  Defaults to the query's current time, one value per query."""
    instant = F.current_timestamp() if ts is None else ts
    utc = F.to_utc_timestamp(instant, F.current_timezone())
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
