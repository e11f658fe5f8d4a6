from datetime import datetime, timedelta

from pyspark.sql import functions as F

from leadlake.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, payload string"
START = datetime(2026, 3, 1, 12)


def captures(spark, rows):
    """rows: (id, url, hours after the start, kind, headers, payload)."""
    return spark.createDataFrame([(i, u, None if h is None else START + timedelta(hours=h), k, m, p) for i, u, h, k, m, p in rows], SCHEMA)


def test_revisits_get_the_latest_earlier_response(spark):
    page = "http://www.Example.com:80/a/"
    rows = [
        (1, page, 0, "response", {"ETag": "v1", "Server": "s", "Date": "d1"}, "one"),
        (2, page, 30, "response", {"ETag": "v2", "Content-Length": "3"}, "two"),
        (3, "https://example.com/a#top", 1, "revisit", {"etag": "v1", "date": "d3", "content-length": "0"}, None),
        (4, page, 29, "revisit", {"etag": "v1"}, None),
        (5, page, 31, "revisit", {"etag": "v1"}, None),
        (6, page, 100, "revisit", {"ETag": "v2"}, None),
        (7, page, 0, "revisit", {"ETag": "v1"}, None),
        (8, "http://example.com/A", 50, "revisit", {"ETag": "v1"}, None),
        (9, None, 50, "revisit", None, None),
        (10, page, None, "revisit", {}, None),
        (11, page, 30, "response", {"ETag": "v2"}, "tie"),
        (12, page, 200, "revisit", None, None),
    ]
    found = {r.record_id: r for r in resolve_revisits(captures(spark, rows).withColumn("page", F.lit("x"))).collect()}
    got = {i: (r.outcome, r.response_id, r.payload) for i, r in found.items()}
    assert got == {
        3: ("resolved", 1, "one"), 4: ("resolved", 1, "one"), 5: ("changed", 11, None), 6: ("resolved", 11, "tie"), 7: ("missing", None, None),
        8: ("missing", None, None), 9: ("missing", None, None), 10: ("missing", None, None), 12: ("changed", 11, None),
    }
    assert found[3].headers == {"etag": "v1", "server": "s", "date": "d3"}


def test_weaker_validators_and_empty_table(spark):
    rows = [
        (1, "http://e.com", 0, "response", {"Last-Modified": "m", "ETag": "v"}, "p"),
        (2, "http://e.com/", 1, "revisit", {"Last-Modified": "m"}, None),
        (3, "http://e.com/", 1, "revisit", {"Last-Modified": "m", "ETag": "w"}, None),
    ]
    table = captures(spark, rows)
    assert {r.record_id: r.outcome for r in resolve_revisits(table).collect()} == {2: "resolved", 3: "changed"}
    assert resolve_revisits(table.where("false")).count() == 0


def test_canonical_urls(spark):
    urls = ["HTTP://WWW2.A.com:443/B//", "a.com", "https://a.com?x=1#y", "", None]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in table.select(canonical_url("url")).collect()] == ["a.com/B", "a.com", "a.com?x=1", "", None]
