"""Lead classification from a checked rule set.

Rules are tried in order and the first match wins: a converted status at any
score; a qualified status at or above the threshold; a nurturing status;
otherwise COLD.  A qualified status below the threshold is therefore COLD.
Status comparison is exact (case and spaces matter).  The rule values are
literals, so Catalyst turns each list test into a hash-set lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.schemas import COLD, CONVERTED, NURTURING, QUALIFIED
from leadlake.sources.rules import RuleSet


def _in_list(status: Column, values: tuple[str, ...]) -> Column:
    return status.isin(list(values)) if values else F.lit(False)


def tier(rules: RuleSet, status: Column | None = None, score: Column | None = None) -> Column:
    """The tier of a lead under ``rules``."""
    status = F.col("status") if status is None else status
    score = F.col("lead_score") if score is None else score
    return (
        F.when(_in_list(status, rules.converted_statuses), F.lit(CONVERTED))
        .when(
            _in_list(status, rules.qualified_statuses) & (score >= F.lit(rules.qualified_lead_score_threshold)),
            F.lit(QUALIFIED),
        )
        .when(_in_list(status, rules.nurturing_statuses), F.lit(NURTURING))
        .otherwise(F.lit(COLD))
    )


def classify(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Set ``lead_classification`` on 'crm' records; other records keep
    theirs ('' by default).  Frames without ``source_system`` are all leads."""
    if "source_system" in records.columns:
        current = (
            F.col("lead_classification") if "lead_classification" in records.columns else F.lit("")
        )
        value = F.when(F.col("source_system") == "crm", tier(rules)).otherwise(current)
    else:
        value = tier(rules)
    return records.withColumn("lead_classification", value)
