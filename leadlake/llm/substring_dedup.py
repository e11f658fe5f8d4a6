"""Removal of passages that other documents, or the same one, contain too.

Every window of ``min_words`` words that the corpus holds more than once is a
duplicate span; ``repeats`` finds them by grouping hashed, content-defined
blocks, and single windows at the edges of copied stretches, so spans are exact
to the word.  Documents are not factored in the manner of Lempel-Ziv: that
needs one index of the whole corpus that every document is looked up in step by
step, while groups are formed by shuffles alone and cover the same passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadlake.llm.repeats import BYTE_VALUES, PIECE, RangeHash, covered, mix, repeated_windows

_WORD_BASE = 0xD6E8FEB86659FD93


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    turns = np.flatnonzero(np.diff(inside))
    return turns[::2], turns[1::2]


def word_values(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word."""
    start, end = word_bounds(text)
    raw = np.frombuffer(text, np.uint8)
    out, done = np.zeros(len(start), np.uint64), 0
    while done < len(start):
        to = max(done + 1, int(np.searchsorted(end, start[done] + PIECE)))
        at = start[done]
        values = BYTE_VALUES[raw[at : end[to - 1]]]
        out[done:to] = mix(RangeHash(values, _WORD_BASE)(start[done:to] - at, end[done:to] - at))
        done = to
    return out


def remove_repeated_passages(docs: DataFrame, min_words: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` for every row of ``docs``.

    A word goes if ``min_words`` consecutive words around it also start
    anywhere else in the corpus; kept words are joined by one space.  A null
    or blank text has no words and gives an empty ``kept_text``.  Rows that
    repeat an id are separate documents, so their common text goes from both.
    """
    found = repeated_windows(docs, doc_id, text, word_values, min_words, spreads=((min_words + 1) // 2,), seed=2)
    kind = found.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, removed, kept = [], [], []
            for body, copied in zip(batch["text"], batch["copied"]):
                body = body.as_py() or b""
                parts = body.split()
                gone = covered(len(parts), min_words, copied)
                words.append(len(parts))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(p for p, g in zip(parts, gone.tolist()) if not g) if removed[-1] else b" ".join(parts))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    out = found.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_text binary")
    return out.withColumn("kept_text", out["kept_text"].cast("string"))


def kept_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages, as the
    word counts and the SHA-256 of the kept text."""
    out = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.selectExpr("doc_id", "n_words", "n_removed", "sha2(cast(kept_text as binary), 256) AS kept_sha256")
