"""Exact duplicates by progressive refinement.

Texts are grouped by length, then by the hash of their beginning, then by the
hash of the whole text.  Each step looks only at rows whose group had more than
one member in the step before, so full contents are read and moved for
likely duplicates alone.  All groups are formed by partial aggregation and
joined back, so a text that a third of all rows repeat is never held by one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.batches import row_key
from leadlake.session import checkpoint_root

START_CHARS = 256
#: Keys of repeated rows that are broadcast; more are joined by shuffle.
BROADCAST_ROWS = 500_000


def normalised(text: str) -> Column:
    """The text with every run of ASCII white space as one space; null counts
    as the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def duplicate_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(row, doc_id, keep_id, group_size, text_sha256)`` for every row whose
    normalised text occurs more than once.

    ``row`` is the row's ``row_key``.  The smallest id of a group stays; a null
    id is larger than all others.  Rows that repeat both id and text count as
    members, share one ``row`` and appear once.
    """
    checkpoint_root(docs.sparkSession)
    body = normalised(text)
    sized = docs.select(
        row_key(doc_id, text).alias("row"),
        F.octet_length(body).alias("size"),
        F.xxhash64(F.left(body, F.lit(START_CHARS))).alias("start"),
    ).checkpoint()
    lengths = sized.groupBy("size").count().where("count > 1")
    same_size = sized.join(lengths, "size", "left_semi")
    starts = same_size.groupBy("size", "start").count().where("count > 1")
    likely = same_size.join(starts, ["size", "start"], "left_semi").select("row")
    texts = docs.select(row_key(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    hashed = (
        texts.join(likely.distinct(), "row", "left_semi")
        .select("row", "doc_id", F.sha2(normalised("text").cast("binary"), 256).alias("text_sha256"))
        .checkpoint()
    )
    groups = hashed.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    members = hashed.groupBy("row", "text_sha256").agg(F.first("doc_id").alias("doc_id"))
    return members.join(groups.where("group_size > 1"), "text_sha256").select("row", "doc_id", "keep_id", "group_size", "text_sha256")


def drop_repeated_rows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of all that repeat both id and text, null or not.

    Only rows that do repeat are grouped, and partly before they are moved.
    """
    checkpoint_root(docs.sparkSession)
    key = row_key(doc_id, text)
    again = docs.groupBy(key.alias("_again")).count().where("count > 1").select("_again").checkpoint()
    many = again.count()
    if not many:
        return docs
    again = F.broadcast(again) if many <= BROADCAST_ROWS else again
    single = docs.join(again, key == again["_again"], "left_anti")
    return single.unionByName(docs.join(again, key == again["_again"], "left_semi").dropDuplicates([doc_id, text]))


def drop_duplicate_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for every normalised text: one of the smallest id,
    or one without an id if no row of the text has any."""
    found = duplicate_texts(docs, doc_id, text)
    # Rows of the same id, or of none, may differ in white space alone.
    smallest = found.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("text_sha256").agg(F.min("row").alias("_stays"))
    gone = found.join(smallest, F.col("row") == F.col("_stays"), "left_anti").select(F.col("row").alias("_gone"))
    return drop_repeated_rows(docs, doc_id, text).join(gone, row_key(doc_id, text) == gone["_gone"], "left_anti")


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, how many
    share the text, and the text's hash."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = duplicate_texts(docs).select("row", "keep_id", "group_size")
    every = docs.select(
        row_key("doc_id", "text").alias("row"), "doc_id", F.sha2(normalised("text").cast("binary"), 256).alias("text_sha256")
    )
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return every.join(found, "row", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
