"""CRM snapshots: seven positional string fields per line, in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.schemas import CRM_FIELDS

CRM_CSV_DDL = ", ".join(f"{c} string" for c in CRM_FIELDS)


def latest_snapshot(crm_snapshots: DataFrame) -> str | None:
    """The newest snapshot_date (a single aggregated value)."""
    return crm_snapshots.agg(F.max("snapshot_date")).first()[0]


def snapshot_on_or_before(crm_snapshots: DataFrame, run_date: str) -> str | None:
    """The snapshot a run of ``run_date`` uses: the newest one not after it."""
    return crm_snapshots.where(F.col("snapshot_date") <= run_date).agg(F.max("snapshot_date")).first()[0]


def scan_crm(crm_snapshots: DataFrame, snapshot: str | None = None) -> DataFrame:
    """``line_no`` and the seven fields of one snapshot (all when ``None``),
    unchanged: an empty field is '', a field missing from a short line NULL."""
    rows = crm_snapshots if snapshot is None else crm_snapshots.where(F.col("snapshot_date") == snapshot)
    return rows.select("snapshot_date", "line_no", *CRM_FIELDS)


def read_crm_csv(spark: SparkSession, path: str, snapshot_date: str) -> DataFrame:
    """Read one CRM CSV delivery (a file or folder of files with a header),
    binding the seven fields by position.

    An empty field is '', a field missing from a short line is NULL, extra
    fields are dropped and blank lines are skipped.  Lines are read as text
    so the two kinds of NULL can be told apart: a field is present when the
    line has that many comma-separated fields outside quotes.  ``line_no``
    follows file order (split offset, then position within the split), and
    each file's first line, its header, is removed with an anti join against
    one row per file.
    """
    text = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("line_no"),
    )
    headers = text.groupBy("_file").agg(F.min("line_no").alias("line_no"))
    body = text.join(headers, ["_file", "line_no"], "left_anti").where(F.length(F.btrim("line")) > 0)
    parsed = body.select(
        "line_no",
        F.from_csv("line", CRM_CSV_DDL, {"escape": '"', "nullValue": "\u0000", "emptyValue": ""}).alias("_r"),
        F.size(F.split(F.regexp_replace("line", r'"([^"]|"")*"', ""), ",")).alias("_n"),
    )
    return parsed.select(
        F.lit(snapshot_date).alias("snapshot_date"),
        "line_no",
        *[
            F.when(F.col("_r")[c].isNull() & (F.lit(k) < F.col("_n")), F.lit("")).otherwise(F.col("_r")[c]).alias(c)
            for k, c in enumerate(CRM_FIELDS)
        ],
    )
