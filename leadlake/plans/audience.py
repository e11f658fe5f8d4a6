"""How many people campaigns reached in any span of dates.

Distinct users cannot be added up over days, but sketches of them can be merged.
Each export date stores one sketch per campaign; a span of dates merges the
stored ones and never rereads the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2^14 registers: a standard error of 0.8%, at most 16 KB per date and campaign.
PRECISION = 14
SUMMARY_SCHEMA = "campaign_name string, users binary, processing_date date"


def store_audience_summaries(analytics: DataFrame, root: str) -> None:
    """Store a sketch of the identified users per date and campaign.  Dates
    that are stored already are replaced, others stay as they are."""
    users = analytics.where("analytics_user_id <> '' AND campaign_name <> ''")
    sketches = users.groupBy("processing_date", "campaign_name").agg(F.hll_sketch_agg("analytics_user_id", PRECISION).alias("users"))
    (
        sketches.hint("rebalance", "processing_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("processing_date")
        .parquet(root)
    )


def read_audience_summaries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(root)


def trailing_spans(summaries: DataFrame, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """``(from_date, to_date)``: the days of each length that end on each stored date."""
    days = F.explode(F.array(*map(F.lit, lengths))).alias("days")
    ends = summaries.select(F.col("processing_date").alias("to_date")).distinct().select("to_date", days)
    return ends.select(F.date_sub("to_date", F.col("days") - 1).alias("from_date"), "to_date")


def audience_reach(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """The estimated number of users per span and campaign, and per span for all
    campaigns together (``campaign_name`` NULL), where a user counts once."""
    # A span has one row per day, so dates meet by equality.
    of_day = spans.distinct().select("from_date", "to_date", F.explode(F.sequence("from_date", "to_date")).alias("processing_date"))
    merged = of_day.join(summaries, "processing_date").groupBy("from_date", "to_date", "campaign_name").agg(F.hll_union_agg("users").alias("users"))
    whole = merged.groupBy("from_date", "to_date").agg(F.hll_union_agg("users").alias("users")).withColumn("campaign_name", F.lit(None).cast("string"))
    return merged.unionByName(whole).select(
        "from_date", "to_date", "campaign_name", F.hll_sketch_estimate("users").cast("double").alias("reach")
    )
