"""Date expressions for export payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first, matched in any case.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# 'Apr 7, 2026', 'apr  07,  2026': month, spaces, 1-2 digit day, comma, spaces, year.
_ADOBE_DATE = r"\A([A-Za-z]{3}) +([0-9]{1,2}), +([0-9]{4})\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def adobe_date_to_iso(raw: Column) -> Column:
    """Adobe visit date ('Apr 10, 2026') as 'yyyy-MM-dd'; '' when it is NULL,
    padded, a full month name or not a real calendar date."""
    month = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(F.regexp_extract(raw, _ADOBE_DATE, 1))
    )
    text = F.concat_ws(
        "-",
        F.regexp_extract(raw, _ADOBE_DATE, 3),
        month.cast("string"),
        F.regexp_extract(raw, _ADOBE_DATE, 2),
    )
    parsed = F.when(raw.rlike(_ADOBE_DATE) & (month > 0), F.try_to_date(text, "yyyy-M-d"))
    return F.coalesce(F.date_format(parsed, "yyyy-MM-dd"), F.lit(""))


def iso_date(raw: Column) -> Column:
    """The date a 'yyyy-MM-dd' text names, or NULL when the text is not a
    real date written exactly that way."""
    return F.when(raw.rlike(_ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
