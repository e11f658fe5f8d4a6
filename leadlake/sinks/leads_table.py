"""The leads table: Parquet partitioned by ``processing_date``.

A run replaces exactly its own date, also when it has no rows, and leaves every
other date untouched.  If it fails while writing, the date keeps its old rows.
Multi-date writes use dynamic partition overwrite, so
only the dates present in the output are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.schemas import UNIFIED_NAMES, UNIFIED_SCHEMA
from leadlake.sinks.partitions import replace_partition


def write_leads_partition(records: DataFrame, root: str, run_date: str) -> None:
    """Replace partition ``run_date`` of the table at ``root`` with
    ``records`` (creating the table if needed)."""
    rows = records.where(F.col("processing_date") == F.to_date(F.lit(run_date))).drop("processing_date")
    replace_partition(rows, root, "processing_date", run_date, "parquet")


def write_leads_partitions(records: DataFrame, root: str) -> None:
    """Replace the partitions of every date present in ``records``.  Rows are
    gathered by date first, large dates over several tasks, so that a date gets
    files sized to its data and not one from every task."""
    (
        records.select(*UNIFIED_NAMES)
        .hint("rebalance", "processing_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("processing_date")
        .parquet(root)
    )


def read_leads_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole table in unified column order; ``processing_date`` comes
    from the partition folder."""
    return spark.read.schema(UNIFIED_SCHEMA).parquet(root).select(*UNIFIED_NAMES)


def leads_report(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """One day's rows of the table at ``root`` for analysts: by classification
    ascending (analytics rows, with '', first), then lead score descending.
    The date filter prunes the table to that one partition folder.  Rows that
    tie are ordered by a hash, so that the sort spreads them over its tasks."""
    return (
        read_leads_table(spark, root)
        .where(F.col("processing_date") == F.to_date(F.lit(run_date)))
        .orderBy(F.col("lead_classification").asc(), F.col("lead_score").desc(), F.xxhash64(*UNIFIED_NAMES))
    )
