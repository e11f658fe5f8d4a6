"""Leads whose user id is one typing error away from a known analytics id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_one_left_out(text: Column) -> Column:
    """Hashes of a text and of all texts that lack one of its characters."""
    size = F.char_length(text)
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
        lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size))),
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def one_typing_error(a: Column, b: Column) -> Column:
    """Whether exactly one character was added, left out or replaced, or two
    neighbours were swapped."""
    size = F.char_length(a)

    def swapped(i: Column) -> Column:
        """``a`` with the characters at ``i`` and after it in turn."""
        return F.concat(
            F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, size)
        )

    swap = (size == F.char_length(b)) & (size > 1) & (a != b)
    return (F.levenshtein(a, b) == 1) | swap & F.exists(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), lambda i: swapped(i) == b)


def lead_id_typos(leads: DataFrame, analytics: DataFrame) -> DataFrame:
    """One row per unmatched lead and known id that are one typing error apart.

    Texts one error apart become equal when at most one character of each is left
    out.  So each id is joined by these shorter forms, which finds all
    pairs without comparing every lead with every id; the pairs are then checked.
    """
    known = analytics.where("analytics_user_id <> ''").groupBy(F.col("analytics_user_id").alias("known_id")).agg(F.count(F.lit(1)).alias("known_rows"))
    unmatched = leads.select("crm_id", "analytics_user_id").join(known, F.col("analytics_user_id") == F.col("known_id"), "left_anti")
    ids = unmatched.select("analytics_user_id").distinct()
    near = (
        ids.select("analytics_user_id", F.explode(with_one_left_out(F.col("analytics_user_id"))).alias("form"))
        .join(known.select("known_id", "known_rows", F.explode(with_one_left_out(F.col("known_id"))).alias("form")), "form")
        .where(one_typing_error(F.col("analytics_user_id"), F.col("known_id")))
        .groupBy("analytics_user_id", "known_id")
        .agg(F.first("known_rows").alias("known_rows"))
    )
    counts = near.groupBy("analytics_user_id").agg(F.count(F.lit(1)).alias("candidates"))
    found = unmatched.join(near, "analytics_user_id").join(counts, "analytics_user_id")
    return found.select("crm_id", "known_id", "analytics_user_id", "known_rows", "candidates")
