"""Full contents for web captures that a crawler found unmodified.

A crawler that asks for a page again may get "304 Not Modified" and then
stores a revisit record without the page.  Its content is that of the latest
earlier full response for the same canonical URL, if the validators of both
records agree.  Headers of the revisit replace those of the response where
HTTP permits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response may update in the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Validators in order of strength; the first that both records have decides.
VALIDATORS = ("etag", "payload-digest", "last-modified")


def canonical_url(url: str) -> Column:
    """The URL without scheme, ``www.``, default port, fragment and trailing
    slash, and with a lower-case host."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(F.col(url)), "#.*$", ""), "(?i)^https?://(www[0-9]*\\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(bare, "^[^/?]*", ""), "/+$", ""))


def _lower_keys(headers: str) -> Column:
    """Header names in lower case; the last of repeated names wins."""
    entries = F.map_entries(F.coalesce(F.col(headers), F.create_map().cast("map<string,string>")))
    lowered = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.aggregate(
        lowered,
        F.create_map().cast("map<string,string>"),
        lambda done, e: F.map_concat(F.map_filter(done, lambda k, _: k != e["key"]), F.create_map(e["key"], e["value"])),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit of ``captures``: ``(record_id, url, captured_at,
    response_id, outcome, headers, payload)``.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``, ``kind``
    (``response`` or ``revisit``), ``headers`` (a map) and ``payload``.
    ``outcome`` is ``resolved``; ``changed`` if the validators differ or the
    records share none; or ``missing`` if no response is earlier, or the URL or
    time is null.  Only resolved rows have a payload.  Of responses at the same
    time the largest ``record_id`` counts; one at the revisit's own time is not
    earlier.  Other columns are ignored.

    A URL's captures are ordered day by day, and each day starts from the last
    response of the days before, so a page captured all the time is not
    ordered by one task.  Payloads are joined afterwards and never sorted.
    """
    known = captures.where("url IS NOT NULL AND captured_at IS NOT NULL").select(
        "record_id", canonical_url("url").alias("page"), "kind", F.to_date("captured_at").alias("day"), F.unix_micros("captured_at").alias("at")
    )
    response = F.when(F.col("kind") == "response", F.struct("at", "record_id"))
    days = known.groupBy("page", "day").agg(F.max(response).alias("last"))
    earlier_days = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("page", "day", F.max("last").over(earlier_days).alias("before"))
    same_day = Window.partitionBy("page", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    latest = (
        known.withColumn("today", F.max(response).over(same_day))
        .where("kind = 'revisit'")
        .join(days, ["page", "day"])
        .select("record_id", F.coalesce("today", "before")["record_id"].alias("response_id"))
    )
    revisits = captures.where("kind = 'revisit'").select("record_id", "url", "captured_at", _lower_keys("headers").alias("new"))
    stored = captures.where("kind = 'response'").select(F.col("record_id").alias("response_id"), _lower_keys("headers").alias("old"), "payload")
    both = revisits.join(latest, "record_id", "left").join(stored, "response_id", "left")
    agree = F.coalesce(*(F.col("new")[v] == F.col("old")[v] for v in VALIDATORS), F.lit(False))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    updated = F.map_filter("new", lambda name, _: name.isin(*PERMITTED_HEADERS))
    kept = F.map_filter("old", lambda name, _: ~F.map_contains_key(updated, name))
    resolved = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "response_id",
        "outcome",
        F.when(resolved, F.map_concat(kept, updated)).otherwise(F.col("new")).alias("headers"),
        F.when(resolved, F.col("payload")).alias("payload"),
    )
