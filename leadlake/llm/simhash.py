"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's 64-bit fingerprint has a bit set if more than half of its word
shingles have it set in their hash.  Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, directly or through others.

All links are found exactly.  Fingerprints within the bound agree completely
in one of ``max_bits + 1`` equal slices, so every slice deals them out to
shards by its leading bits, as many as keep shards of even fingerprints small.
Inside a shard a vantage-point tree takes over: points are split at the median
distance to one of them, points less than ``max_bits`` beyond the boundary
belong to both sides, and the triangle inequality rules out links between the
rest.  The upper levels of an overfull shard (thousands of variants of one
text) are split as Spark jobs, the lower levels inside one task.

Each shard returns a star per group of linked points instead of all pairs, and
the stars are joined to connected components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.batches import bound_batches
from leadlake.plans.identity import connected_components
from leadlake.session import checkpoint_root

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_LEAF = 1024
#: Fingerprints that one task may hold for one shard.
SHARD_POINTS = 32_768


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles (repeats count), with only A-Z
    lower-cased.  A text shorter than a shingle is one shingle; a text without
    words has fingerprint 0."""
    words = _WORD.findall(text.translate(_LOWER))
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    ends = ends[-last:]
    bits, done = np.zeros(64, np.int64), 0
    while done < last:
        to = min(last, done + 65_536)
        hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[done:to].tolist(), ends[done:to].tolist())]
        bits += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        done = to
    return int.from_bytes(np.packbits(bits * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole text as a signed long;
    null counts as a text without words."""
    bound_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t or b"", shingle_words) for t in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn(out, of_texts(F.col(text).cast("binary")))


def _tree_leaves(points: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Overlapping sets of points: any two points within ``max_bits`` of each
    other are in one of them together."""
    waiting = [points]
    while waiting:
        points = waiting.pop()
        if len(points) > _LEAF:
            distance = np.bitwise_count(points ^ points[0]).astype(np.int64)
            middle = int(np.median(distance))
            near, far = points[distance <= middle + max_bits], points[distance > middle]
            if len(near) < len(points) and len(far):
                waiting += [near, far]
                continue
        yield points


def _stars(points: np.ndarray, max_bits: int) -> np.ndarray:
    """``(point, centre)`` rows that link what is within ``max_bits``."""
    rows = [np.zeros((0, 2), np.uint64)]
    while len(points):
        reached, points = points[:1], points[1:]
        centre = reached[0]
        while len(reached) and len(points):
            near = np.bitwise_count(points ^ reached[0]) <= max_bits
            if near.any():
                found, points = points[near], points[~near]
                rows.append(np.column_stack((found, np.full(len(found), centre))))
                reached = np.concatenate((reached, found))
            reached = reached[1:]
    return np.concatenate(rows)


def _split_overfull(shards: DataFrame, max_bits: int, shard_points: int) -> DataFrame:
    """Split shards of more than ``shard_points`` points at the median distance
    to one of their points, overlapping by ``max_bits``, until none is left
    that can be split."""
    done, level = shards, 0
    while True:
        sizes = done.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.min_by("point", F.hash("point", F.lit(level))).alias("pivot"))
        large = sizes.where(F.col("n") > shard_points).select("shard", "pivot")
        distance = F.bit_count(F.col("point").bitwiseXOR(F.col("pivot")))
        inside = done.join(large, "shard").withColumn("distance", distance)
        middle = inside.groupBy("shard").agg(F.percentile_approx("distance", 0.5).alias("middle"), F.max("distance").alias("most"))
        split = large.join(middle.where(F.col("most") > F.col("middle") + max_bits), "shard").checkpoint()
        if split.isEmpty():
            return done
        sides = F.filter(
            F.array(
                F.when(F.col("distance") <= F.col("middle") + max_bits, F.lit(1)),
                F.when(F.col("distance") > F.col("middle"), F.lit(2)),
            ),
            lambda side: side.isNotNull(),
        )
        parts = (
            done.join(split, "shard")
            .withColumn("distance", distance)
            .select(F.explode(sides).alias("side"), "shard", "point")
            .select(F.xxhash64("shard", "side", F.lit(level)).alias("shard"), "point")
        )
        done = done.join(split.select("shard"), "shard", "left_anti").unionByName(parts).checkpoint()
        level += 1


def linked_fingerprints(points: DataFrame, max_bits: int = 3, shard_points: int = SHARD_POINTS) -> DataFrame:
    """``(src, dst)`` links between the distinct longs of the column ``point``,
    enough to connect everything within ``max_bits`` bits of each other."""
    checkpoint_root(points.sparkSession)
    slices = max_bits + 1
    width = 64 // slices
    leading = min(width, max(0, (2 * points.count() // shard_points).bit_length()))
    keys = [F.shiftrightunsigned(F.col("point"), 64 - width * i - leading).bitwiseAND(F.lit((1 << leading) - 1)) for i in range(slices)]
    shards = points.select("point", F.posexplode(F.array(*keys))).select(
        (F.col("pos").cast("long") * (1 << 32) + F.col("col")).alias("shard"), "point"
    )
    shards = _split_overfull(shards, max_bits, shard_points)

    def link(shard: pa.Table) -> pa.Table:
        found = shard["point"].to_numpy().view(np.uint64)
        rows = np.concatenate([_stars(leaf, max_bits) for leaf in _tree_leaves(found, max_bits)]).view(np.int64)
        return pa.table({"src": rows[:, 0], "dst": rows[:, 1]})

    return shards.groupBy("shard").applyInArrow(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that a row reaches over links; a
    document without near duplicates has its own.  Null ids count as larger
    than all others.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words).drop("text").checkpoint()
    points = marked.groupBy(F.col("fingerprint").alias("point")).agg(F.min("doc_id").alias("first")).checkpoint()
    nodes = connected_components(linked_fingerprints(points.select("point"), max_bits)).withColumnRenamed("node", "point").checkpoint()
    reached = points.join(nodes, "point", "left").withColumn("root", F.coalesce("root", "point"))
    smallest = reached.groupBy("root").agg(F.min("first").alias("component_id"))
    component = reached.join(smallest, "root").select(F.col("point").alias("fingerprint"), "component_id")
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and the smallest id among
    its near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
