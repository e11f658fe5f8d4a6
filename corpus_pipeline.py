"""Documents to token ids: five stages over a whole corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before kept and ``sf_dir`` the folder of the input tables, and returns a
DataFrame.  ``run`` writes each stage's result as Parquet and reads it again,
so a lost executor or a restart never repeats finished stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.byte_bpe import encode_documents
from leadlake.llm.decontamination import drop_contaminated
from leadlake.llm.exact_dedup import drop_duplicate_texts, drop_repeated_rows
from leadlake.llm.language import UNDETERMINED, fit_languages, identify_languages, language_floors
from leadlake.llm.simhash import near_duplicates
from leadlake.session import work_folder

#: Documents whose likeliest language is less probable than this are rejected.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows; texts without letters,
    texts between languages and texts unlike any labelled language go."""
    model = fit_languages(docs)
    floors = {UNDETERMINED: 0.0} | language_floors(docs, model)
    floor = F.element_at(F.create_map(*(F.lit(x) for pair in floors.items() for x in pair)), F.col("_language.lang"))
    found = identify_languages(docs, model, out="_language")
    known = (F.col("_language.score") >= MIN_LANGUAGE_SCORE) & (F.col("_language.fit") >= floor)
    return found.where(known).drop("_language")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text, up to white space."""
    return drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group.

    Documents without an id come last, and the text tells rows with the same
    id apart.  Of rows that repeat both id and text, one counts.
    """
    docs = drop_repeated_rows(docs)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    found = near_duplicates(docs.select(row.alias("row"), "text"), doc_id="row")
    gone = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("row"))
    return docs.join(gone, row == gone["row"], "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, ready for training."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages for the ``documents`` table of ``sf_dir``."""
    folder, docs = work_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
