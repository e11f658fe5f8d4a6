"""Forgetting people: remove all their rows from the stored tables.

Both the leads table and the dead letters are partitioned by run date, and
only dates that hold a listed person are rewritten.  Replacing a date deletes
it first, so the rows that stay are stored apart before that, together with
the dates they belong to.  A run that finds such dates left over by a stopped
one puts them in place before it does anything else; no row is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.text import strip_ws
from leadlake.sinks.dead_letter import read_dead_letters, write_dead_letter_dates, write_dead_letters
from leadlake.sinks.leads_table import read_leads_table, write_leads_partition, write_leads_partitions
from leadlake.sources.tables import read_if_present


@dataclass(frozen=True)
class StoredTable:
    """A table partitioned by ``date``; ``user`` is the SQL expression of the
    person a row belongs to."""

    date: str
    user: str
    read: Callable[[SparkSession, str], DataFrame]
    write_dates: Callable[[DataFrame, str], None]
    write_date: Callable[[DataFrame, str, str], None]


LEADS = StoredTable(
    "processing_date", "analytics_user_id", read_leads_table, write_leads_partitions, write_leads_partition
)
DEAD_LETTERS = StoredTable(
    "date",
    "get_json_object(raw_record, '$.analytics_user_id')",
    read_dead_letters,
    write_dead_letter_dates,
    write_dead_letters,
)


def user_key(user: Column) -> Column:
    """Ids of one person are equal up to case and surrounding white space."""
    return F.lower(strip_ws(user))


def erase_users(
    spark: SparkSession, users: DataFrame, leads_root: str, dead_letter_root: str, work_root: str
) -> dict[str, list[str]]:
    """Remove everyone in ``users`` (column ``analytics_user_id``) from the
    leads table and the dead letters, and return the rewritten dates of each.

    NULL and blank ids name nobody, so anonymous rows stay.  ``work_root`` is a
    folder kept for erasures of these two tables; a rerun after a stop must get
    the same one.
    """
    listed = users.select(user_key(F.col("analytics_user_id")).alias("listed_user")).where("listed_user <> ''").distinct()
    return {
        "leads": erase_from(spark, LEADS, listed, leads_root, f"{work_root}/leads"),
        "dead_letters": erase_from(spark, DEAD_LETTERS, listed, dead_letter_root, f"{work_root}/dead_letters"),
    }


def erase_from(spark: SparkSession, table: StoredTable, listed: DataFrame, root: str, work: str) -> list[str]:
    """Remove the users in ``listed`` from one table; returns the dates that held any."""
    put_in_place(spark, table, root, work)
    rows = table.read(spark, root)
    is_listed = user_key(F.expr(table.user)) == F.col("listed_user")
    found = rows.join(listed, is_listed, "left_semi").select(F.col(table.date).cast("string")).distinct()
    dates = sorted(r[0] for r in found.collect())
    if dates:
        store_apart(rows.where(F.col(table.date).isin(dates)).join(listed, is_listed, "left_anti"), dates, work)
        put_in_place(spark, table, root, work)
    return dates


def store_apart(kept: DataFrame, dates: list[str], work: str) -> None:
    """Store the rows that stay on ``dates``, then the dates themselves: once
    those are written, the stored rows are complete."""
    kept.write.mode("overwrite").parquet(f"{work}/kept")
    _write_pending(kept.sparkSession, dates, work)


def put_in_place(spark: SparkSession, table: StoredTable, root: str, work: str) -> None:
    """Replace the pending dates, if any, by the rows stored apart for them.
    Those copies are emptied afterwards, as they hold people too."""
    pending = read_if_present(spark, f"{work}/pending", "date string")
    dates = {r["date"] for r in pending.collect()} if pending is not None else set()
    if not dates:
        return
    kept = spark.read.parquet(f"{work}/kept")
    left = {r[0] for r in kept.select(F.col(table.date).cast("string")).distinct().collect()}
    table.write_dates(kept, root)
    for date in sorted(dates - left):
        table.write_date(kept.limit(0), root, date)
    _write_pending(spark, [], work)
    spark.createDataFrame([], kept.schema).write.mode("overwrite").parquet(f"{work}/kept")


def _write_pending(spark: SparkSession, dates: list[str], work: str) -> None:
    rows = spark.createDataFrame([(d,) for d in dates], "date string")
    rows.coalesce(1).write.mode("overwrite").parquet(f"{work}/pending")
