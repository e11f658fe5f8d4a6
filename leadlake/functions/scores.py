"""Lead-score parsing.

A score is valid when it is NULL or '' (both mean 0), or when, after removing
surrounding white space, it is an optional sign followed by decimal digits of
any script, with single underscores allowed between digits, and fits in a
signed 64-bit integer.  ``' 70 '``, ``'+5'``, ``'1_000'`` and ``'070'`` are
valid; ``'70.0'``, ``'7e1'``, ``' '`` and ``'abc'`` are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions.text import ascii_digits, strip_ws

# Sign, digits, and digit groups joined by single underscores.
_SCORE_PATTERN = r"^[+-]?[0-9]+(_[0-9]+)*$"


def _score_text(raw: Column) -> Column:
    return ascii_digits(strip_ws(raw))


def _score_value(raw: Column) -> Column:
    text = _score_text(raw)
    return F.when(text.rlike(_SCORE_PATTERN), F.regexp_replace(text, "_", "").try_cast("bigint"))


def is_valid_score(raw: Column) -> Column:
    """True when the raw score text is a valid score (see module doc)."""
    return raw.isNull() | (raw == "") | _score_value(raw).isNotNull()


def parse_score(raw: Column) -> Column:
    """The integer value of a valid score; NULL and '' give 0."""
    return F.when(raw.isNull() | (raw == ""), F.lit(0).cast("bigint")).otherwise(_score_value(raw))
