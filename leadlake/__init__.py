"""leadlake: a Spark-native marketing-lead enrichment engine.

Normalizes web-analytics exports and weekly CRM snapshots into one unified
record, routes invalid and duplicate CRM rows to a dead-letter table,
attributes each lead to its first-touch campaign, classifies leads with a
configurable rule set and writes date-partitioned, rerunnable outputs.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
