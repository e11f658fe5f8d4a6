"""Replacing one partition of a stored table without a gap.

Spark's dynamic overwrite swaps a partition only after all its new files are
written, so a run that dies half-way leaves the old rows in place.  It touches no
partition for which it gets no rows, though, so a result without rows clears its
partition directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_partition(rows: DataFrame, root: str, column: str, value: str, source: str, **options: str) -> None:
    """Make ``rows``, which lack ``column``, the partition ``column=value`` of
    the table at ``root``, creating the table if needed."""
    root = root.rstrip("/")
    if rows.isEmpty():
        rows.write.mode("overwrite").format(source).options(**options).save(f"{root}/{column}={value}")
        return
    stamped = rows.withColumn(column, F.lit(value))
    options["partitionOverwriteMode"] = "dynamic"
    stamped.write.mode("overwrite").format(source).options(**options).partitionBy(column).save(root)
