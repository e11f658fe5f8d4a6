"""Text cleanup expressions.

Spark's ``trim`` removes only ASCII spaces.  CRM ids arrive padded with tabs,
no-break spaces and ideographic spaces, so stripping uses the full set of
characters Unicode treats as white space, generated here from Python's own
character database rather than typed out.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point whose str.isspace() is true (29 characters).
UNICODE_WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Every decimal digit of any script (Unicode category Nd) and its ASCII value.
_DECIMAL_DIGITS = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
UNICODE_DIGITS = "".join(_DECIMAL_DIGITS)
UNICODE_DIGIT_VALUES = "".join(str(unicodedata.digit(ch)) for ch in _DECIMAL_DIGITS)


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding Unicode white space; inner text and case are kept."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def ascii_digits(col: Column | str) -> Column:
    """Rewrite decimal digits of any script as ASCII digits of the same value."""
    return F.translate(F.col(col) if isinstance(col, str) else col, UNICODE_DIGITS, UNICODE_DIGIT_VALUES)


def blank_to_empty(col: Column | str) -> Column:
    """NULL becomes ''."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def campaign_key(col: Column | str) -> Column:
    """Campaign join key: surrounding white space removed, lower-cased."""
    return F.lower(strip_ws(col))
