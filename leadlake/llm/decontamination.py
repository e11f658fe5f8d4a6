"""Benchmark passages inside training documents, despite changed words.

Spaced seeds find them: a mask names the word positions of a short window that
must agree and ignores the others, so a substituted word does not break the
match.  The seeds of all benchmark items are joined with those of all
documents.  Around each hit, item and document are aligned and compared word by
word: ``MIN_WORDS`` aligned words of which four fifths agree are an overlap.
Shorter items have masks of their own and must agree as a whole.  The masks hit
every such overlap, wherever its substitutions lie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.batches import row_key

#: The window positions that each mask compares; both span eight words.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
SPAN = 8
MIN_WORDS = 13
SIMILARITY = 0.8
#: Masks for items under ``MIN_WORDS`` words; they span five words.
SHORT_MASKS = ((0, 1, 2, 3), (0, 2, 3, 4))
SHORT_SPAN = 5
#: Items under so many words must agree in every word.
EXACT_BELOW = 8
#: Benchmark seeds that are broadcast at once; more are joined in blocks.
BLOCK_SEEDS = 250_000


def word_hashes(text: str) -> Column:
    """Hashes of a text's words: runs of letters and digits, lower-cased."""
    parts = F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(words: str, masks: tuple[tuple[int, ...], ...] = MASKS, span: int = SPAN) -> Column:
    """The seeds of all masks at every window, mask by mask, or null for a
    text shorter than a window."""
    windows = F.sequence(F.lit(0), F.size(words) - span)

    def of_mask(number: int) -> Column:
        def seed(i: Column) -> Column:
            return F.xxhash64(F.lit(number), *(F.get(F.col(words), i + o) for o in masks[number]))

        return F.transform(windows, seed)

    return F.when(F.size(words) >= span, F.concat(*map(of_mask, range(len(masks)))))


def _window(position: str, words: str, span: int) -> Column:
    return F.pmod(F.col(position), F.size(words) - (span - 1))


def _seed_overlaps(texts: DataFrame, items: DataFrame, masks: tuple[tuple[int, ...], ...], span: int, block_seeds: int) -> list[DataFrame]:
    """``(doc_id, item_id, begin, width, agreeing)`` around every common seed,
    in one frame for each block of benchmark seeds; none without seeds."""
    at = _window("item_at", "item_words", span)
    # No aligned words that hold the seed reach beyond these, so a seed carries
    # few words however long its item is.
    near = F.greatest(F.lit(0), F.col("item_at") - (MIN_WORDS - span))
    found = (
        items.select("item_id", "item_words", F.posexplode(seeds("item_words", masks, span)).alias("item_at", "seed"))
        .withColumn("item_at", at)
        .select(
            "item_id", "seed", "item_at", near.alias("near_at"), F.least(F.lit(MIN_WORDS), F.size("item_words")).alias("width"),
            F.slice("item_words", near + 1, F.col("item_at") + MIN_WORDS - near).alias("near"),
        )
    )
    blocks = -(-found.count() // block_seeds)
    probes = texts.select("doc_id", "words", F.posexplode(seeds("words", masks, span)).alias("at", "seed"))

    def hits(block: int) -> DataFrame:
        some = found.where(F.pmod(F.hash("item_id", F.lit("block")), F.lit(blocks)) == block)
        return probes.join(F.broadcast(some), "seed")

    begin = _window("at", "words", span) - F.col("item_at")
    first = F.greatest(F.col("near_at"), -F.col("begin"))
    last = F.least(F.col("near_at") + F.size("near"), F.size("words") - F.col("begin"))
    pairs = F.zip_with(
        F.slice("near", F.col("first") - F.col("near_at") + 1, F.col("last") - F.col("first")),
        F.slice("words", F.col("begin") + F.col("first") + 1, F.col("last") - F.col("first")),
        lambda a, b: (a == b).cast("int"),
    )
    starts = F.sequence(F.lit(0), F.size("same") - F.col("width"))
    agreeing = F.array_max(
        F.transform(starts, lambda i: F.aggregate(F.slice("same", i + 1, F.col("width")), F.lit(0), lambda a, b: a + b))
    )
    needed = F.when(F.col("width") < EXACT_BELOW, F.col("width")).otherwise(F.lit(SIMILARITY) * F.col("width"))

    def overlaps(joined: DataFrame) -> DataFrame:
        return (
            joined.withColumn("begin", begin)
            .select("doc_id", "item_id", "begin", "width", "near", "near_at", "words", first.alias("first"), last.alias("last"))
            .select("doc_id", "item_id", "begin", "width", pairs.alias("same"))
            .where(F.size("same") >= F.col("width"))
            .select("doc_id", "item_id", "begin", "width", agreeing.alias("agreeing"))
            .where(F.col("agreeing") >= needed)
        )

    return [overlaps(hits(block)) for block in range(blocks)]


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", block_seeds: int = BLOCK_SEEDS) -> DataFrame:
    """``(doc_id, item_id, agreeing, aligned, position)`` for every document
    and benchmark item that overlap: the agreeing words among the aligned ones,
    and the document's word where the item would begin (negative if before the
    text).

    An item of 8 to 12 words counts if four fifths of it agree, one of 5 to 7
    words if all do.  Fewer words occur in ordinary text, so such an item counts
    only if it is the whole document.  Null texts and texts without words have no
    overlap.  The benchmark is broadcast in blocks of bounded size.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), word_hashes(text).alias("item_words"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), word_hashes(text).alias("words"))
    n = F.size("item_words")
    tiny = items.where((n > 0) & (n < SHORT_SPAN))
    found = [
        *_seed_overlaps(texts, items.where(n >= MIN_WORDS), MASKS, SPAN, block_seeds),
        # Documents have seeds of the short masks only if there are short items.
        *_seed_overlaps(texts, items.where((n >= SHORT_SPAN) & (n < MIN_WORDS)), SHORT_MASKS, SHORT_SPAN, block_seeds),
    ]
    if not found or not tiny.isEmpty():
        whole = texts.where(F.size("words") < SHORT_SPAN).join(tiny, F.col("words") == F.col("item_words"))
        found.append(whole.select("doc_id", "item_id", F.lit(0).alias("begin"), n.alias("width"), n.alias("agreeing")))
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("agreeing", "width", (-F.col("begin")).alias("before"))).alias("best"))
        .select("doc_id", "item_id", "best.agreeing", F.col("best.width").alias("aligned"), (-F.col("best.before")).alias("position"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold benchmark passages.  Rows
    without an id, or with the same one, are judged each by its own text."""
    rows = docs.select(row_key(doc_id, text).alias("row"), text)
    gone = contaminated(rows, benchmark, "row", text=text).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, row_key(doc_id, text) == gone["_gone"], "left_anti")


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
