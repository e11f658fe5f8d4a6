"""Windows of a sequence that occur more than once in a corpus.

A window is ``length`` consecutive units (bytes or words) of one document.
Comparing every window of a corpus would shuffle a row per unit.  Instead a
rolling hash picks one *anchor* inside every window from the window's content
alone, so equal windows have equal anchors, and the consecutive windows that
share an anchor form one *block*:

1. Every block is indexed by the hash of its core, the units that all windows
   with that anchor have in common.  A core seen once rules out its windows.
2. Cores that always have the same surroundings stand for whole copied
   blocks: all their windows are repeated.
3. Of the other blocks, those that are equal as a whole are repeated too, and
   one of them stands for all in the next step.
4. Only blocks at the edge of a copied stretch remain.  They are cut into
   smaller blocks, and in the end into single windows, in the same way.

Every decision rests on two independent 64-bit hashes.  All grouping is
partial aggregation followed by a join, so a passage that a third of all
documents share never meets in one task.  What an aggregation finds is stored
before the join: Spark splits the hot keys of a join only if both of its sides
come straight from a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.batches import bound_batches, row_key
from leadlake.session import work_folder

PIECE = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: A fixed 64-bit value for every byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=16)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    def up(b: int) -> np.ndarray:
        steps = np.full(size, b, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return up(base), up(pow(base, -1, 1 << 64))


class RangeHash:
    """Polynomial hashes, modulo 2^64, of any range of a sequence."""

    def __init__(self, values: np.ndarray, base: int):
        size = max(1 << 16, 1 << int(len(values) + 1).bit_length())
        power, self.inverse = _powers(base, size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], dtype=np.uint64, out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def rolling(self, width: int) -> np.ndarray:
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.inverse[:n]


def blocks(values: np.ndarray, length: int, spread: int, seed: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The blocks of a sequence: first and last window start of each, the
    hash of its core and the hash of everything its windows cover.  With
    ``wanted``, a mark for every window, only blocks that hold marked ones.

    The anchor of a window is the smallest hash of ``seed`` units among its
    first ``spread`` positions; ``spread + seed - 1 <= length``.
    """
    windows = len(values) - length + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    first, second = (RangeHash(values, b) for b in _BASES)
    low = (first.rolling(seed) & _HIGH) | np.arange(len(values) - seed + 1, dtype=np.uint64)
    span = 1
    while span * 2 <= spread:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if rest := spread - span:
        low = np.minimum(low[:-rest], low[rest:])
    anchor = (low[:windows] & _LOW).astype(np.int64)
    start = np.concatenate(([0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1))
    last = np.append(start[1:], windows) - 1
    if wanted is not None:
        marked = np.concatenate(([0], np.cumsum(wanted)))
        keep = marked[last + 1] > marked[start]
        start, last = start[keep], last[keep]
    anchor = anchor[start]
    core = mix(first(anchor, anchor + length - spread + 1))
    shape = ((anchor - start) * 65_536 + (last - start)).astype(np.uint64)
    return start, last, core, mix(second(start, last + length) + mix(shape + np.uint64(1)))


def _pieces(values: np.ndarray, length: int, piece: int) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping pieces of a long sequence; every window lies in one."""
    for at in range(0, max(1, len(values) - length + 1), piece):
        yield at, values[at : at + piece + length - 1]


def _inside(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of the positions below ``size`` lie in one of the ranges."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, np.clip(first, 0, size), 1)
    np.add.at(edge, np.clip(last + 1, 0, size), -1)
    return np.cumsum(edge[:-1]) > 0


def _ranges(parts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The ``first`` and ``last`` of a list of ranges, which may be null."""
    if not parts.is_valid or not len(parts):
        return (np.zeros(0, np.int64),) * 2
    return tuple(parts.values.field(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in ("first", "last"))


def repeated_windows(
    docs: DataFrame,
    doc_id: str,
    text: str,
    units: Callable[[bytes], np.ndarray],
    length: int,
    spreads: tuple[int, ...],
    seed: int,
    piece: int = PIECE,
) -> DataFrame:
    """Every row of ``docs`` as ``(doc_id, text, copied)``, where ``copied``
    lists ranges ``[first, last]`` of window starts: all windows that occur
    elsewhere too, or null if there are none.

    ``units`` turns the UTF-8 bytes of a text into one 64-bit value per unit.
    ``spreads`` are the ever smaller spreads of the blocks that are compared
    before single windows.  A null text has no windows.  Rows that repeat an
    id are separate documents.  Long texts are worked on ``piece`` units at a
    time.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = work_folder(spark, "repeats")
    texts = docs.select(
        row_key(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")
    )

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def parsed(rows: DataFrame, spread: int) -> DataFrame:
        """The blocks of every text, or of its ranges in the column ``open``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["row", "first", "last", "core", "around"]
            for batch in batches:
                held, count = [], 0
                some = "open" in batch.schema.names
                for i, (row, body) in enumerate(zip(batch["row"].to_numpy(), batch["text"])):
                    ranges = _ranges(batch["open"][i]) if some else None
                    for at, part in _pieces(units(body.as_py() or b""), length, piece):
                        wanted = None
                        if ranges and not (wanted := _inside(max(0, len(part) - length + 1), ranges[0] - at, ranges[1] - at)).any():
                            continue
                        start, last, core, around = blocks(part, length, spread, seed, wanted)
                        first, last = (start + at).astype(np.int32), (last + at).astype(np.int32)
                        held.append((np.full(len(start), row), first, last, core.view(np.int64), around.view(np.int64)))
                        count += len(start)
                    if count >= PIECE // 4:
                        yield pa.record_batch([np.concatenate(c) for c in zip(*held)], names)
                        held, count = [], 0
                if held:
                    yield pa.record_batch([np.concatenate(c) for c in zip(*held)], names)

        return rows.mapInArrow(run, "row long, first int, last int, core long, around long")

    copied, rows = [], texts.select("row", "text")
    for level, spread in enumerate(spreads):
        found = parsed(rows, spread)
        seen = found.groupBy("core").agg(F.count(F.lit(1)).alias("n"), (F.min("around") != F.max("around")).alias("varied"))
        seen = stored(seen.where("n > 1").drop("n"), f"seen-{level}")
        varied = [F.when(F.col("varied"), F.col(c)).alias(c) for c in ("core", "around")]
        again = stored(found.join(seen, "core").select("row", "first", "last", *varied), f"again-{level}")
        copied.append(again.where("core IS NULL").select("row", "first", "last"))

        edges, place = again.where("core IS NOT NULL"), F.struct("row", "first")
        equal = edges.groupBy("core", "around").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("chosen"))
        equal = stored(equal.where("n > 1").drop("n"), f"equal-{level}")
        edges = edges.join(equal, ["core", "around"], "left").select(
            "row",
            "first",
            "last",
            F.col("chosen").isNotNull().alias("equal"),
            (F.col("chosen").isNull() | (F.col("chosen") == place)).alias("open"),
        )
        edges = stored(edges, f"edges-{level}")
        copied.append(edges.where("equal").select("row", "first", "last"))
        still = edges.where("open").groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("open"))
        # The same columns as in the last join, so that texts are shuffled once.
        rows = texts.join(still, "row").select("row", "doc_id", "text", "open")

    windows = parsed(rows, 1)
    twice = stored(windows.groupBy("core", "around").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "twice")
    copied.append(windows.join(twice, ["core", "around"]).select("row", "first", "last"))
    marks = reduce(DataFrame.unionByName, copied).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("copied"))
    return texts.join(marks, "row", "left").select("doc_id", "text", "copied")


def covered(units: int, length: int, copied: pa.Scalar) -> np.ndarray:
    """Which units of a document lie in a repeated window."""
    first, last = _ranges(copied)
    return _inside(units, first, last + length - 1)
