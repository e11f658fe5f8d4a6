"""Reprocessing stored CRM dead letters after a fix.

Validation rejects keep the seven raw CSV fields in ``raw_record``.  After
the cause is fixed (a repair applied to those fields), the rejects are
validated again; recovered rows become clean leads and can be fed back into
a snapshot's leads, and the rest keep their (possibly new) reason.
Duplicate dead letters are not revalidated: they were valid rows that lost to
an earlier row of their crm_id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.records import raw_crm_json
from leadlake.functions.scores import is_valid_score
from leadlake.functions.text import strip_ws
from leadlake.operators.quality import (
    clean_lead_columns,
    crm_duplicates,
    dedup_crm,
    duplicate_envelope,
    normalize_crm,
    reject_reason,
    validate_crm,
)
from leadlake.schemas import CLEAN_LEAD_FIELDS, CRM_CSV_SCHEMA, CRM_FIELDS, DUPLICATE_CRM_ID

Repair = Callable[[DataFrame], DataFrame]


def whole_decimal_scores(rows: DataFrame) -> DataFrame:
    """A repair: a valid score may end in '.' and zeros, which are dropped
    ('70.0' becomes '70'); other text ('70.5', '7e1', '.0') is left as it is."""
    whole = F.regexp_replace(strip_ws("lead_score"), r"\.0+\z", "")
    repaired = (whole != "") & is_valid_score(whole)
    return rows.withColumn("lead_score", F.when(repaired, whole).otherwise(F.col("lead_score")))


def reprocess_dead_letters(dead_letters: DataFrame, repair: Repair = whole_decimal_scores) -> DataFrame:
    """Revalidate stored validation rejects after ``repair``.

    Output: every validation reject with its ``run_date`` folder, original
    ``reason`` and ``raw_record``, ``recovered`` and, for rows still failing,
    ``new_reason``; recovered rows carry the clean lead fields.  Each row is
    handled on its own, in one projection.
    """
    rejects = dead_letters.where(F.col("reason") != DUPLICATE_CRM_ID)
    raw = rejects.select(
        F.col("date").alias("run_date"),
        F.col("reason").alias("old_reason"),
        "raw_record",
        F.from_json("raw_record", CRM_CSV_SCHEMA).alias("_raw"),
    ).select("run_date", "old_reason", "raw_record", *[F.col("_raw")[c].alias(c) for c in CRM_FIELDS])
    checked = repair(raw).withColumn("new_reason", reject_reason())
    recovered = F.col("new_reason").isNull()
    return checked.select(
        "run_date",
        F.col("old_reason").alias("reason"),
        "raw_record",
        recovered.alias("recovered"),
        "new_reason",
        *[F.when(recovered, c) for c in clean_lead_columns()],
    ).toDF("run_date", "reason", "raw_record", "recovered", "new_reason", *CLEAN_LEAD_FIELDS)


def recovered_lines(crm: DataFrame, failing: DataFrame, repair: Repair = whole_decimal_scores) -> DataFrame:
    """The once rejected lines of ``crm`` that are not dead letters any more, as
    clean leads with their ``line_no``.

    ``failing`` has ``(snapshot_date, raw_record)`` of the stored rejects that
    still fail.  A stored dead letter holds its line's text but not its place,
    so lines are matched by text.  Lines that an earlier run readmitted are no
    longer stored and count as recovered again, so a rerun changes nothing.
    """
    rejected = crm.where(reject_reason().isNotNull()).withColumn("raw_record", raw_crm_json())
    lines = rejected.join(failing, ["snapshot_date", "raw_record"], "left_anti").drop("raw_record")
    return normalize_crm(validate_crm(repair(lines)))


@dataclass(frozen=True)
class Readmission:
    """What reprocessing makes of the snapshots: leads, and what stays dead."""

    leads: DataFrame
    dead_letters: DataFrame


def readmit_recovered(crm: DataFrame, dead_letters: DataFrame, repair: Repair = whole_decimal_scores) -> Readmission:
    """Feed recovered dead letters back into every snapshot's leads.

    ``dead_letters`` are stored ones, with ``date`` = snapshot date.  The
    earliest line of a crm_id is its lead, whether it was valid at once or
    recovered (``recovered``); later ones are duplicates.  The dead letters
    that remain are the rejects that still fail and all duplicates.
    """
    checked = reprocess_dead_letters(dead_letters, repair)
    valid = normalize_crm(validate_crm(crm)).withColumn("recovered", F.lit(False))
    failing = checked.where("NOT recovered").select(F.col("run_date").alias("snapshot_date"), "raw_record").distinct()
    rows = valid.unionByName(recovered_lines(crm, failing, repair).withColumn("recovered", F.lit(True)))
    stored = dead_letters.where(F.col("reason") != DUPLICATE_CRM_ID).withColumnRenamed("date", "snapshot_date")
    rejects = stored.join(failing, ["snapshot_date", "raw_record"], "left_semi").withColumnRenamed("snapshot_date", "date")
    duplicates = duplicate_envelope(crm_duplicates(rows)).withColumnRenamed("snapshot_date", "date")
    return Readmission(dedup_crm(rows), rejects.unionByName(duplicates.select(*rejects.columns)))
