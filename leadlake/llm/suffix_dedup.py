"""Removal of byte strings that occur more than once in a corpus.

The texts are parsed prefix-free: a rolling hash triggers the ends of phrases,
which depend on nothing but the bytes around them, so copies of a passage are
cut into equal phrases wherever they stand.  The order of all suffixes of the
corpus follows from the distinct phrases (the dictionary) and from what comes
after each phrase (the parse).  Two suffixes matter here only if they agree in
their first ``min_bytes`` bytes, so the order is resolved to that depth and
represented by its classes of equal prefixes: a phrase repeated with equal
continuations settles all suffixes that start in it at once, and only suffixes
in phrases whose continuations differ are told apart byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadlake.llm.repeats import BYTE_VALUES, covered, repeated_windows

#: Phrases whose continuations differ are cut anew, into about half as many bytes.
FINE_SPREAD = 16


def byte_values(text: bytes) -> np.ndarray:
    """The 64-bit value of every byte."""
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_bytes)`` for every row.

    A byte goes if a string of ``min_bytes`` bytes around it also starts
    anywhere else in the corpus, overlaps included; strings never cross
    documents.  ``kept_bytes`` holds the rest of the UTF-8 text, which may cut
    a character in two.  A null text counts as empty.  Rows that repeat an id
    are separate documents.
    """
    found = repeated_windows(docs, doc_id, text, byte_values, min_bytes, spreads=((min_bytes + 1) * 3 // 5, FINE_SPREAD), seed=12)
    kind = found.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, removed, spans, kept = [], [], [], []
            for body, copied in zip(batch["text"], batch["copied"]):
                raw = np.frombuffer(body.as_py() or b"", np.uint8)
                gone = covered(len(raw), min_bytes, copied)
                size.append(len(raw))
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                kept.append(raw[~gone].tobytes())
            yield pa.record_batch(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (size, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
            )

    return found.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def kept_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated byte strings, as
    the byte counts and the SHA-256 of the kept bytes."""
    out = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept_bytes, 256) AS kept_sha256")
