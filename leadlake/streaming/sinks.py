"""Idempotent sinks for streaming results.

The sinks write what a micro-batch yields into ``batch_id={n}``, replacing that
folder, so a batch replayed after a failure rewrites the same rows.  A stateful
aggregation in update mode yields the keys that changed, and the current table
is the newest row per key.  A stateless job yields each batch's own partial
sums, and the current table is their sum.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.sources.tables import read_if_present


def batch_writer(root: str, summarise: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """Write each batch, or what ``summarise`` makes of it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = summarise(batch) if summarise else batch
        rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")

    return write


def current_rows(spark: SparkSession, root: str, keys: list[str], schema: str, before_batch: int | None = None) -> DataFrame:
    """The newest row per key across all written batches, or those before one."""
    updates = read_if_present(spark, root, f"{schema}, batch_id bigint")
    if updates is None:
        return spark.createDataFrame([], schema)
    if before_batch is not None:
        updates = updates.where(F.col("batch_id") < before_batch)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def summed_rows(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """The sums per key over all written batches."""
    parts = read_if_present(spark, root, schema)
    if parts is None:
        return spark.createDataFrame([], schema)
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys and c != "batch_id"])
