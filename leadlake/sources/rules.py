"""Classification rule sets.

A rule set is configuration: one row with three status lists and a score
threshold.  It is checked eagerly, before any lead is classified: exactly one
row must carry the name and none of its four rule fields may be NULL.  The
checked values then enter the classification expression as literals, so the
classifier needs no join at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.schemas import RULES_SCHEMA

RULE_FIELDS = ["converted_statuses", "qualified_statuses", "qualified_lead_score_threshold", "nurturing_statuses"]


class RuleSetError(ValueError):
    """The named rule set is missing, repeated or incomplete."""


@dataclass(frozen=True)
class RuleSet:
    name: str
    converted_statuses: tuple[str, ...]
    qualified_statuses: tuple[str, ...]
    qualified_lead_score_threshold: int
    nurturing_statuses: tuple[str, ...]


def select_rule_set(lead_rules: DataFrame, name: str = "default") -> DataFrame:
    """The rows of ``lead_rules`` named ``name`` (exact, case-sensitive)."""
    return lead_rules.where(F.col("rule_set") == name).select("rule_set", *RULE_FIELDS)


def load_rule_set(lead_rules: DataFrame, name: str = "default") -> RuleSet:
    """Check that exactly one complete row is named ``name`` and return it."""
    rows = select_rule_set(lead_rules, name).limit(2).collect()
    if len(rows) != 1:
        raise RuleSetError(f"rule set {name!r} has {len(rows)} rows{'+' if len(rows) == 2 else ''}; exactly one needed")
    row = rows[0]
    missing = [f for f in RULE_FIELDS if row[f] is None]
    if missing:
        raise RuleSetError(f"rule set {name!r} is incomplete: {', '.join(missing)} NULL")
    return RuleSet(
        name=name,
        converted_statuses=tuple(row["converted_statuses"]),
        qualified_statuses=tuple(row["qualified_statuses"]),
        qualified_lead_score_threshold=int(row["qualified_lead_score_threshold"]),
        nurturing_statuses=tuple(row["nurturing_statuses"]),
    )


def read_rules_json(spark: SparkSession, path: str, name: str = "default") -> DataFrame:
    """Read a multi-line rules JSON document as a one-row rule set named ``name``."""
    doc = spark.read.schema(StructType(RULES_SCHEMA.fields[1:5])).option("multiLine", True).json(path)
    return doc.select(F.lit(name).alias("rule_set"), *RULE_FIELDS)
