"""Language identification by naive Bayes over hashed character n-grams.

The model is multinomial: one log probability per language and bucket of
hashed 1- to 3-grams.  Its matrix has a fixed number of buckets, so it can be
broadcast whatever the size of the corpus.  Texts are scored in batches: the
n-grams of many texts are hashed at once, and each text sums the matrix rows
of the buckets that it has.

The posterior only compares languages: over hundreds of n-grams it goes to 1
for one of them, whatever the text is.  Whether a text is in that language at
all shows in its fit, the mean log probability of its n-grams, against a floor
that is learned from the labelled texts of the language.  Both the model and the
floors come from every labelled text; only sums of bounded size leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.batches import bound_batches
from leadlake.llm.words import text_groups

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: A language's floor lies this far below the fit that nine tenths of its
#: labelled texts reach: n-grams are then e^4, or 55, times less likely.
FLOOR_MARGIN = 4.0
_GAP = np.uint32(32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space."""
    points = np.full(0x110000, _GAP, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            points[point] = ord(lower) if len(lower) == 1 else point
    return points


def ngram_buckets(texts: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The hashed 1- to 3-grams of letters of all texts in a row, and how many
    each text has.  Runs of other characters count as one gap."""
    raw = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.array([len(t) + 1 for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), size)
    code = _letters()[np.minimum(raw, 0x10FFFF)]
    keep = code != _GAP
    keep[1:] |= code[:-1] != _GAP
    keep[np.cumsum(size) - 1] = True
    code, owner = code[keep], owner[keep]
    grams, owners = [], []
    key = code.copy()
    for n in range(3):
        if n:
            key = key[:-1] * np.uint32(0x01000193) ^ code[n:]
        whole = (owner[: len(key)] == owner[n:]) if n else np.ones(len(key), bool)
        whole = whole & ((code[: len(key)] != _GAP) | (n > 0) & (code[n:] != _GAP))
        spread = (key[whole] + np.uint32(n)) * np.uint32(0x9E3779B1)
        grams.append((spread >> np.uint32(7)) % np.uint32(buckets))
        owners.append(owner[: len(key)][whole])
    bucket, owner = np.concatenate(grams), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return bucket[order], np.bincount(owner, minlength=len(texts))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log priors, log probabilities per bucket, and the
    (smoothed) numbers of n-grams that these come from."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray  # buckets x languages
    totals: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of every text, its posterior probability,
        and the text's fit: the mean log probability of its n-grams in that
        language.  A text without letters, or a model without languages, gives
        ``und``, 0 and minus infinity."""
        if not self.languages or not texts:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.full(len(texts), -np.inf)
        bucket, count = ngram_buckets(texts, len(self.weights))
        sums = np.zeros((len(texts), len(self.languages)))
        some = count > 0
        if some.any():
            sums[some] = np.add.reduceat(self.weights[bucket], (np.cumsum(count) - count)[some], axis=0, dtype=np.float64)
        best = (sums + self.priors).argmax(axis=1)
        fit = sums[np.arange(len(texts)), best] / np.maximum(count, 1)
        sums += self.priors
        sums -= sums.max(axis=1, keepdims=True)
        score = 1 / np.exp(sums).sum(axis=1)
        names = [self.languages[b] if s else UNDETERMINED for b, s in zip(best, some)]
        return names, np.where(some, score, 0.0), np.where(some, fit, -np.inf)

    def fits_without(self, texts: list[str], language: str) -> np.ndarray:
        """The fits in ``language`` of texts that the model learned from, each
        as if it had not been among them; NaN for a text without letters."""
        bucket, count = ngram_buckets(texts, len(self.weights))
        owner = np.repeat(np.arange(len(texts)), count)
        pair, own = np.unique(owner * len(self.weights) + bucket, return_counts=True)
        owner, bucket = np.divmod(pair, len(self.weights))
        at = self.languages.index(language)
        total, weights = self.totals[at], self.weights[:, at].astype(np.float64)
        # Rounding aside, every bucket keeps what smoothing gave it.
        others = np.maximum(np.exp(weights[bucket]) * total - own, np.exp(weights.min()) * total)
        sums = np.bincount(owner, own * np.log(others), len(texts))
        return np.where(count > 0, sums / np.maximum(count, 1) - np.log(total - count), np.nan)


def _labelled(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """The rows ``(text, lang)`` that have both."""
    return docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every whole text that has a language.

    Rows without a text or language teach nothing.  Tasks count the n-grams of
    their texts by bucket, so what is shuffled and collected does not grow with
    the texts.
    """
    bound_batches(labelled.sparkSession)
    rows = _labelled(labelled, text, lang)
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros(0), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch["lang"].to_pylist(), object)
            for name in set(names):
                for texts in text_groups(batch["text"].filter(pa.array(names == name)), 1 << 18):
                    n = np.bincount(ngram_buckets(texts)[0], minlength=BUCKETS)
                    found[name] = found.get(name, 0) + n
        for name, n in found.items():
            used = np.flatnonzero(n)
            yield pa.record_batch([[name] * len(used), used, n[used]], ["lang", "bucket", "n"])

    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = tuple(sorted(sizes))
    table = np.full((BUCKETS, len(languages)), smoothing)
    table[found["bucket"], [languages.index(x) for x in found["lang"]]] += found["n"]
    rows_of = np.array([sizes[x] for x in languages], float)
    totals = table.sum(axis=0)
    return LanguageModel(languages, np.log(rows_of / rows_of.sum()), np.log(table / totals).astype(np.float32), totals)


def language_floors(labelled: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> dict[str, float]:
    """The lowest fit that a text of each language may have.

    ``labelled`` are the rows that the model was fitted with, and all of them
    count.  Each text is judged by what the others taught, and equal texts count
    once, so neither few texts nor a common text raise the floor.
    """
    if not model.languages:
        return {}
    bound_batches(labelled.sparkSession)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def fit(texts: pd.Series, langs: pd.Series) -> pd.Series:
        fits = np.full(len(texts), np.nan)
        for name in langs.unique():
            rows = np.flatnonzero(langs == name)
            groups = text_groups(pa.array(texts.iloc[rows], pa.string()), 1 << 18)
            fits[rows] = np.concatenate([shared.value.fits_without(some, name) for some in groups])
        return pd.Series(fits)

    # Spark repeats a deterministic function for every use of its result, here
    # in the filter too, and each task would then hold a second Python worker.
    fits = _labelled(labelled, text, lang).select("lang", fit.asNondeterministic()("text", "lang").alias("fit")).where(~F.isnan("fit")).distinct()
    # Fits are rounded and counted first: a language then has a bounded number
    # of them, however many texts it has.
    counted = fits.groupBy("lang", F.round("fit", 4).alias("fit")).agg(F.count(F.lit(1)).alias("n"))
    usual = counted.groupBy("lang").agg(F.percentile("fit", F.lit(0.1), F.col("n")).alias("fit")).collect()
    return dict.fromkeys(model.languages, -np.inf) | {r["lang"]: r["fit"] - FLOOR_MARGIN for r in usual}


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with a struct column ``out`` of ``lang``, ``score`` (the
    posterior, 0 to 1) and ``fit`` (the mean log probability per n-gram) for
    every whole text; null texts are ``und`` with 0 and minus infinity."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, fit double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores, fits = [], [np.zeros(0)], [np.zeros(0)]
        for some in text_groups(pa.array(texts, pa.string()), 1 << 18):
            found, score, fit = shared.value.predict(some)
            names += found
            scores.append(score)
            fits.append(fit)
        return pd.DataFrame({"lang": pd.Series(names, dtype=object), "score": np.concatenate(scores), "fit": np.concatenate(fits)})

    return docs.withColumn(out, predict(F.col(text)))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id, which the model
    never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model of the labelled documents
    that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
