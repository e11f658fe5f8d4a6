"""A versioned Parquet table for merge-style updates without a table format.

Each merge writes the whole new state as ``v{n}`` and then appends the
markers it consumed (snapshot dates, pull times) to ``_log``.  Readers and
the next merge use the newest logged version, so a merge that stops before
logging is simply redone from the previous version and nothing is applied
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.sources.tables import read_if_present

LOG_SCHEMA = "marker string, version int"


def merged_markers(spark: SparkSession, root: str) -> dict[str, int]:
    """Markers already merged, with the version that merged them."""
    log = read_if_present(spark, f"{root}/_log", LOG_SCHEMA)
    return {r["marker"]: r["version"] for r in log.collect()} if log is not None else {}


def current_version(spark: SparkSession, root: str, schema: str) -> tuple[int, DataFrame | None]:
    versions = merged_markers(spark, root).values()
    version = max(versions, default=0)
    if not version:
        return 0, None
    return version, spark.read.schema(schema).parquet(f"{root}/v{version}")


def commit(spark: SparkSession, state: DataFrame, root: str, version: int, markers: list[str]) -> DataFrame:
    """Write ``state`` as ``version``, log ``markers`` and return the written table."""
    state.write.mode("overwrite").parquet(f"{root}/v{version}")
    spark.createDataFrame([(m, version) for m in markers], LOG_SCHEMA).write.mode("append").parquet(f"{root}/_log")
    return spark.read.parquet(f"{root}/v{version}").select(*state.columns)
