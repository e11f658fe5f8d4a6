"""Dead-letter files: newline-delimited JSON under ``date={run_date}``.

Each object has the keys reason, source_system, raw_record and
error_timestamp; NULL values are written as JSON null, not omitted.  A rerun
replaces its date folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadlake.schemas import DEAD_LETTER_FIELDS, DEAD_LETTER_SCHEMA
from leadlake.sinks.partitions import replace_partition

STORED_SCHEMA = StructType(DEAD_LETTER_SCHEMA.fields + [StructField("date", StringType())])


def write_dead_letters(dead_letters: DataFrame, root: str, run_date: str) -> None:
    """Replace the folder of ``run_date`` with these dead letters."""
    replace_partition(dead_letters.select(*DEAD_LETTER_FIELDS), root, "date", run_date, "json", ignoreNullFields="false")


def write_dead_letter_dates(dead_letters: DataFrame, root: str) -> None:
    """Replace the folders of every ``date`` present in ``dead_letters``, with
    each date's rows gathered into few files."""
    (
        dead_letters.select(*DEAD_LETTER_FIELDS, "date")
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("date")
        .json(root)
    )


def replace_dead_letters(dead_letters: DataFrame, root: str) -> None:
    """Replace everything stored under ``root``; dates that have no dead
    letters any more get an empty folder.  ``dead_letters`` must not read from
    ``root`` lazily: checkpoint what was read first."""
    spark = dead_letters.sparkSession
    stored = {r["date"] for r in read_dead_letters(spark, root).select("date").distinct().collect()}
    kept = dead_letters.checkpoint()
    left = {r["date"] for r in kept.select("date").distinct().collect()}
    write_dead_letter_dates(kept, root)
    for date in sorted(stored - left):
        write_dead_letters(kept.limit(0), root, date)


def read_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """All dead-letter files under ``root`` as one table; ``date`` is the
    run date of the folder, as 'yyyy-MM-dd' text."""
    return spark.read.schema(STORED_SCHEMA).json(root).select(*DEAD_LETTER_FIELDS, F.col("date").cast("string"))


def dead_letter_report(spark: SparkSession, root: str) -> DataFrame:
    """All dead letters under ``root``, newest first.  One run has one time, so
    its rows are ordered by a hash, which spreads them over the sort's tasks."""
    return read_dead_letters(spark, root).drop("date").orderBy(F.col("error_timestamp").desc(), F.xxhash64("raw_record"))
