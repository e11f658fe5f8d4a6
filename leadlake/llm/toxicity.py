"""Toxicity by comparing two language models, one per class.

Both are Kneser-Ney models of the characters in a word: the chance of a
character after the ``ORDER - 1`` before it, counted in toxic and in ordinary
texts.  What a class has rarely or never seen is smoothed by shorter contexts,
whose counts both classes share, so rare expressions speak for neither side.

Few words make a text toxic, however long it is.  So each word gets the
difference of its two log-likelihoods over the square root of its length, the
largest one is the text's evidence, and a logistic curve turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.llm.batches import bound_batches
from leadlake.llm.words import text_groups
from leadlake.session import checkpoint_root

ORDER = 4
DISCOUNT = 0.75
#: Slots of the table that workers get, 16 MB whatever the corpus holds.
#: Contexts that fall into one slot share their mean.
SLOTS = 1 << 22
#: Texts, of those that the models do not learn from, that fit the curve.
CALIBRATION_TEXTS = 50_000
#: Labels that are broadcast to the texts; more are joined by shuffle.
BROADCAST_LABELS = 5_000_000
_GAP = np.uint64(32)
_OTHER = 0xFFFF
_GROUP = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every 16-bit code point its lower-case letter, or a space."""
    lower = (chr(p).lower() if chr(p).isalpha() else " " for p in range(0x10000))
    return np.array([ord(c) if len(c) == 1 else p for p, c in enumerate(lower)], np.uint16)


def word_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grams of all words in a row, where each word begins among them, and
    how many words each text has.

    A gram is a character, letter or end of word, with up to three before it
    back to the start of the word, 16 bits each.  Characters beyond 16 bits count
    as letters by their low bits.
    """
    raw = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    code = np.where(raw < 0x10000, _letters()[raw & 0xFFFF], raw.astype(np.uint16))
    letter = code != _GAP
    begins = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    first = np.cumsum([1, *(len(t) + 1 for t in texts)])
    words = np.diff(np.searchsorted(begins, first))
    code = code[np.concatenate(([True], letter[1:] | letter[:-1]))].astype(np.uint64)
    one = code[:-1]
    two, three = np.concatenate(([_GAP], one[:-1])), np.concatenate(([_GAP, _GAP], one[:-2]))[: len(one)]
    inside = one != _GAP
    gram = code[1:] | one << np.uint64(16)
    gram |= np.where(inside, two << np.uint64(32), np.uint64(0))
    gram |= np.where(inside & (two != _GAP), three << np.uint64(48), np.uint64(0))
    return gram, np.flatnonzero(~inside), words


def _slot(gram: np.ndarray) -> np.ndarray:
    return ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratios of the two models per slot (not a number where no text had a
    gram), and the curve from evidence to score."""

    ratios: np.ndarray
    bias: float = 0.0
    slope: float = 0.0

    def evidence(self, texts: list[str]) -> np.ndarray:
        """The evidence of every text; 0 without letters."""
        gram, begins, words = word_grams(texts)
        out = np.zeros(len(texts))
        if not len(begins):
            return out
        ratio = self.ratios[_slot(gram)]
        new = np.flatnonzero(np.isnan(ratio))
        ratio[new] = np.nan_to_num(self.ratios[_slot(gram[new] | np.uint64(_OTHER))])
        size = np.diff(begins, append=len(gram))
        of_word = np.add.reduceat(ratio, begins, dtype=np.float64) / np.sqrt(size)
        some = words > 0
        out[some] = np.maximum.reduceat(of_word, (np.cumsum(words) - words)[some])
        return out


def gram_counts(labelled: DataFrame, text: str, label: str) -> DataFrame:
    """``(gram, toxic, ordinary)``: how often each class has every gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["label"].to_numpy(zero_copy_only=False) == 1
            for this, column in ((toxic, "toxic"), (~toxic, "ordinary")):
                for texts in text_groups(batch["text"].filter(pa.array(this)), _GROUP):
                    gram, n = np.unique(word_grams(texts)[0], return_counts=True)
                    both = {"gram": gram.view(np.int64), "toxic": np.zeros_like(n), "ordinary": np.zeros_like(n)}
                    yield pa.RecordBatch.from_pydict(both | {column: n})

    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label"))
    return rows.mapInArrow(count, "gram long, toxic long, ordinary long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _last(characters: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 16 * characters) - 1))


def _smoothed(n: str, lower: Column) -> Column:
    """The Kneser-Ney estimate of a gram among those of the same context, or
    ``lower`` in a context without counts."""
    same = Window.partitionBy("context")
    total, kinds = F.sum(n).over(same), F.count_if(F.col(n) > 0).over(same)
    return F.when(total > 0, (F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * lower) / total).otherwise(lower)


def class_ratios(counts: DataFrame) -> DataFrame:
    """``(gram, ratio)``: the log ratio of every gram's chances in toxic and
    ordinary texts, and that of any new character after a known context, whose
    last 16 bits are all set."""
    context = F.shiftrightunsigned("gram", 16).alias("context")
    level, shorter = counts.select("gram", (F.col("toxic") + F.col("ordinary")).alias("n")), []
    for characters in range(ORDER - 1, 0, -1):
        # A shorter gram counts the different characters before it; at the
        # start of a word there are none, and its own count stands.
        same = F.col("gram") == _last(characters)
        level = level.groupBy(_last(characters).alias("gram")).agg(F.sum(F.when(same, F.col("n")).otherwise(F.lit(1))).alias("n"))
        shorter.append((characters, level))
    lower = None
    for characters, level in reversed(shorter):
        rows = level.select("gram", "n", context)
        if lower is None:
            below = 1 / F.count(F.lit(1)).over(Window.partitionBy("context"))
        else:
            rows, below = rows.join(lower, _last(characters - 1) == F.col("shorter")), F.col("chance")
        lower = rows.select(F.col("gram").alias("shorter"), _smoothed("n", below).alias("chance"))
    known = counts.select("gram", "toxic", "ordinary", context).join(lower, _last(ORDER - 1) == F.col("shorter"))
    seen = known.select("gram", (F.log(_smoothed("toxic", F.col("chance"))) - F.log(_smoothed("ordinary", F.col("chance")))).alias("ratio"))

    def left_over(n: str) -> Column:
        return F.when(F.sum(n) > 0, DISCOUNT * F.count_if(F.col(n) > 0) / F.sum(n)).otherwise(F.lit(1.0))

    new = counts.groupBy(context).agg((F.log(left_over("toxic")) - F.log(left_over("ordinary"))).alias("ratio"))
    return seen.unionByName(new.select(F.shiftleft("context", 16).bitwiseOR(F.lit(_OTHER).cast("long")).alias("gram"), "ratio"))


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value by Newton's method, held back a little
    so that separable or one-sided labels give finite values."""
    x, weights = np.stack((np.ones(len(evidence)), evidence), 1), np.zeros(2)
    for _ in range(40):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - chance) - [0.01, 0.1] * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag([0.01, 0.1])
        weights = weights + np.clip(np.linalg.solve(bend, slope), -4, 4)
    return float(weights[0]), float(weights[1])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", calibration_texts: int = CALIBRATION_TEXTS) -> ToxicityModel:
    """Learn both models from every text labelled 1 (toxic) or 0, but for a
    fifth, of which about ``calibration_texts`` different ones fit the curve.

    Rows without a text or label teach nothing.  Without any label, every text
    scores 0.5.
    """
    bound_batches(labelled.sparkSession)
    checkpoint_root(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where("text IS NOT NULL AND label IN (0, 1)")
    aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0

    @F.pandas_udf("long")
    def slot(grams: pd.Series) -> pd.Series:
        return pd.Series(_slot(grams.to_numpy().view(np.uint64)))

    counts = gram_counts(rows.where(~aside), "text", "label").checkpoint()
    slots = class_ratios(counts).groupBy(slot("gram").alias("slot")).agg(F.avg("ratio").alias("ratio"))
    found, ratios = slots.toPandas(), np.full(SLOTS, np.nan, np.float32)
    ratios[found["slot"].to_numpy(np.int64)] = found["ratio"]
    model = ToxicityModel(ratios)
    judged = with_evidence(rows.where(aside), model, "text").select(F.xxhash64("text").alias("copy"), "label", "evidence").distinct()
    sample = judged.orderBy("copy", "label").limit(calibration_texts).toPandas()
    return ToxicityModel(ratios, *_curve(sample["evidence"].to_numpy(float), sample["label"].to_numpy(float)))


def with_evidence(docs: DataFrame, model: ToxicityModel, text: str, out: str = "evidence") -> DataFrame:
    """``docs`` with the evidence of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        groups = text_groups(pa.array(texts, pa.string()), _GROUP)
        return pd.Series(np.concatenate([np.zeros(0), *map(shared.value.evidence, groups)]))

    return docs.withColumn(out, evidence(F.col(text)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every whole text, higher for
    likelier toxic ones.  Texts that are null, empty or without letters get
    the score of no evidence.  A column that already has the name ``out`` is
    replaced."""
    bound_batches(docs.sparkSession)
    found = with_evidence(docs, model, text, out)
    return found.withColumn(out, 1 / (1 + F.exp(-(F.lit(model.bias) + F.lit(model.slope) * F.col(out)))))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of the id, whose labels the
    model never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity of every document, by a model of the labelled documents
    that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out() & F.col("toxic").isin(0, 1))
    few = labels.limit(BROADCAST_LABELS + 1).count() <= BROADCAST_LABELS
    model = fit_toxicity(docs.join(F.broadcast(labels) if few else labels, "doc_id"))
    scored = score_toxicity(docs, model, out="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
