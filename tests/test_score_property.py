"""Score parsing against Python's own integer parsing on random text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadlake.functions.scores import is_valid_score, parse_score
from leadlake.functions.text import strip_ws

# Characters that make scores interesting: ASCII, Arabic-Indic and fullwidth
# digits, signs, underscores, dots, an exponent letter and several spaces.
ALPHABET = "0123456789٠١٢٣٤٥٦٧٨٩０１２３４５６７８９+-_.e \t 　a"


def python_score(text):
    if text is None or text == "":
        return True, 0
    try:
        value = int(text)
    except ValueError:
        return False, None
    if not -(2**63) <= value < 2**63:
        return False, None
    return True, value


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=8), min_size=50, max_size=300))
def test_scores_follow_python_int(spark, texts):
    texts = texts + ["9" * 19, "-9223372036854775808", "9223372036854775808", " ", "_1", "1__2"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", is_valid_score(F.col("s")).alias("ok"), parse_score(F.col("s")).alias("v")).collect()
    for row in rows:
        ok, value = python_score(row["s"])
        assert row["ok"] is ok, repr(row["s"])
        if ok:
            assert row["v"] == value, repr(row["s"])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet="ab \t\n  　​\x1c\x85", max_size=6), min_size=20, max_size=100))
def test_strip_follows_python_strip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for row in df.select("s", strip_ws("s").alias("t")).collect():
        assert row["t"] == row["s"].strip(), repr(row["s"])
