from pyspark.sql import functions as F

from leadlake.functions.dates import adobe_date_to_iso, iso_date
from leadlake.functions.scores import is_valid_score, parse_score
from leadlake.functions.text import UNICODE_WHITESPACE, strip_ws


def test_whitespace_set_is_python_isspace():
    assert len(UNICODE_WHITESPACE) == 29
    assert "　" in UNICODE_WHITESPACE and " " in UNICODE_WHITESPACE and "\t" in UNICODE_WHITESPACE


def test_strip_unicode_whitespace(spark):
    df = spark.createDataFrame([("　 u1\t",), (" U 2 ",), ("   ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["u1", "U 2", "", None]


SCORES = [
    ("70", True, 70), (" 70 ", True, 70), ("+5", True, 5), ("-5", True, -5), ("1_000", True, 1000),
    ("070", True, 70), ("", True, 0), (None, True, 0), ("٣٤", True, 34), ("７０", True, 70),
    ("70.0", False, None), ("7e1", False, None), (" ", False, None), ("abc", False, None), ("n/a", False, None),
    ("1__0", False, None), ("_1", False, None), ("1_", False, None), ("+", False, None),
    ("9223372036854775807", True, 9223372036854775807), ("9223372036854775808", False, None),
]


def test_score_rules(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SCORES], "s string")
    got = df.select(is_valid_score(F.col("s")).alias("ok"), parse_score(F.col("s")).alias("v")).collect()
    for (text, ok, value), row in zip(SCORES, got):
        assert row["ok"] is ok, text
        if ok:
            assert row["v"] == value, text


ADOBE_DATES = [
    ("Apr 10, 2026", "2026-04-10"), ("Apr 7, 2026", "2026-04-07"), ("apr 07, 2026", "2026-04-07"),
    ("APR  7,  2026", "2026-04-07"), ("April 21, 2026", ""), (" Apr 07, 2026", ""), ("Apr 07, 2026 ", ""),
    ("Apr 31, 2026", ""), ("Feb 29, 2026", ""), ("Feb 29, 2024", "2024-02-29"), ("n/a", ""), (None, ""),
    ("Xyz 01, 2026", ""), ("Apr 07 2026", ""),
]


def test_adobe_dates(spark):
    df = spark.createDataFrame([(d,) for d, _ in ADOBE_DATES], "d string")
    got = [r[0] for r in df.select(adobe_date_to_iso(F.col("d"))).collect()]
    assert got == [want for _, want in ADOBE_DATES]


def test_iso_date_is_strict(spark):
    df = spark.createDataFrame([("2026-04-10",), ("20260410",), ("2026-4-10",), ("2026-02-30",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(iso_date(F.col("d")).cast("string")).collect()]
    assert got == ["2026-04-10", None, None, None, None, None]
