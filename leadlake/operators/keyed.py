"""First-row-per-key selection that stays safe under key skew.

"First" means the smallest value of an order column.  Survivors come from a
``min_by`` aggregation, which Spark computes partially before the shuffle, so
a key holding a third of all rows never lands whole in one task.  The rows
that lose are found by joining back to the per-key minimum; that join has one
row per key on its small side, so AQE can broadcast it or split a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order``, all columns kept."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in others]).select(*df.columns)


def flag_first(df: DataFrame, keys: list[str], order: str, flag: str) -> DataFrame:
    """All rows of ``df`` plus a boolean ``flag``: true for the row with the
    smallest ``order`` of its key.  Keys must not be NULL."""
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first_order"))
    return (
        df.join(firsts, keys, "inner")
        .withColumn(flag, F.col(order) == F.col("_first_order"))
        .drop("_first_order")
    )
