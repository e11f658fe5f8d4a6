"""GA4 sessions exports: NDJSON lines parsed into the typed raw GA4 schema.

Absent keys and explicit nulls mean different things downstream (an absent
``date`` becomes '', an explicit null stays NULL), so the scan records which
payload keys were missing.  Keys are only listed for lines that have a NULL
field, so well-formed lines are parsed once.

Malformed lines fail the job instead of being dropped: anything but one JSON
object, values of the wrong type, and lines without ``property_id`` or
``property_name``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leadlake.schemas import GA4_FIELDS, GA4_PAYLOAD_SCHEMA

SESSIONS_REPORT = "sessions"
REQUIRED_KEYS = ["property_id", "property_name"]
TEXT_FIELDS = [f for f in GA4_FIELDS if f != "sessions"]


def _absent_keys(parsed: Column, line: Column) -> Column:
    # Text joins skip NULLs, which leaves the names of the NULL fields.
    null_fields = F.concat_ws(",", *[F.when(parsed[f].isNull(), F.lit(f)) for f in GA4_FIELDS])
    return F.when(null_fields == "", F.array().cast("array<string>")).otherwise(
        F.array_except(F.split(null_fields, ","), F.json_object_keys(line))
    )


def _parsed(line: Column) -> Column:
    """The line's payload in an array of one, or an error that names the line.

    The line is parsed as the only element of a JSON array: text after the
    object, or a second object, then breaks the parse or its size."""
    present = F.size(F.array_intersect(F.json_object_keys(line), F.array(*[F.lit(k) for k in REQUIRED_KEYS])))
    whole = F.from_json(
        F.concat(F.lit("["), line, F.lit("]")),
        ArrayType(GA4_PAYLOAD_SCHEMA),
        {"mode": "FAILFAST", "allowSingleQuotes": "false"},
    )
    # Spark reads a number in a string field as its text; such lines are rare,
    # so only they get the exact look at their value types.
    suspect = line.rlike(rf'"(?:{"|".join(TEXT_FIELDS)})"\s*:\s*[^"n\s]')
    value = F.parse_json(line)
    kinds = F.array(*[F.schema_of_variant(F.variant_get(value, f"$.{f}", "variant")) for f in TEXT_FIELDS])
    typed = F.forall(kinds, lambda kind: kind.isNull() | kind.isin("STRING", "VOID"))
    place = F.concat_ws(" line ", F.coalesce("file_name", F.lit("?")), F.coalesce(F.col("line_no").cast("string"), F.lit("?")))
    fail = F.raise_error(F.concat(F.lit("malformed GA4 line (not one JSON object with property_id, property_name and text fields) in "), place))
    good = (F.coalesce(present, F.lit(-1)) == len(REQUIRED_KEYS)) & (~suspect | typed)
    # Naming the parsed array in a lambda has each line parsed once, although
    # both its size and its element are used.
    one = F.transform(F.array(whole), lambda found: F.when(F.size(found) == 1, found[0]).otherwise(fail.cast(GA4_PAYLOAD_SCHEMA)))
    return F.when(good, one).otherwise(fail.cast(ArrayType(GA4_PAYLOAD_SCHEMA)))


def parse_ga4_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines (``line`` plus location columns) into
    ``account_id, dt, file_name, line_no``, the seven payload fields and
    ``absent_keys``; fails the job on any malformed line."""
    # A generator decides the row count, so Catalyst keeps the parse and its
    # checks even for a bare count, and does not move them below the joins
    # that leave out accounts whose lines may be malformed.
    return lines.select("account_id", "dt", "file_name", "line_no", F.explode(_parsed(F.col("line"))).alias("_p"), "line").select(
        "account_id",
        "dt",
        "file_name",
        "line_no",
        *[F.col("_p")[f].alias(f) for f in GA4_FIELDS],
        _absent_keys(F.col("_p"), F.col("line")).alias("absent_keys"),
    )


def sessions_lines(ga4_lines: DataFrame, dates: list[str] | None = None) -> DataFrame:
    """The lines of 'sessions' export files, optionally of some dates only."""
    lines = ga4_lines.where(F.col("report") == SESSIONS_REPORT)
    if dates is not None:
        lines = lines.where(F.col("dt").isin(dates))
    return lines


def read_ga4_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read GA4 NDJSON export files into the landed-lines shape.

    ``paths`` are globs of files such as
    ``{root}/ga4/sessions/account_id={id}/date={d}/*``; the account and date
    come from the path, never from the payload.  Lines keep file order
    through ``line_no``; a blank line fails the parse like any malformed line.
    """
    text = spark.read.text(paths).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path")
    )
    return text.select(
        F.regexp_extract("_path", r"account_id=([^/]+)/", 1).alias("account_id"),
        F.regexp_extract("_path", r"/ga4/([^/]+)/account_id=", 1).alias("report"),
        F.regexp_extract("_path", r"/date=([^/]+)/", 1).alias("dt"),
        F.regexp_extract("_path", r"([^/]+)$", 1).alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        "line",
    )


def ga4_paths(root: str, account_ids: list[str], date: str, report: str = SESSIONS_REPORT) -> list[str]:
    """One date's export files for the given accounts, as one glob: accounts
    without files are skipped."""
    return [f"{root.rstrip('/')}/ga4/{report}/account_id={{{','.join(account_ids)}}}/date={date}/*"]
