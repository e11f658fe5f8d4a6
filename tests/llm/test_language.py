import random
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from leadlake.llm.language import (
    BUCKETS,
    FLOOR_MARGIN,
    UNDETERMINED,
    LanguageModel,
    fit_languages,
    held_out,
    identify_languages,
    language_floors,
    ngram_buckets,
    predicted_languages,
)
from tests.llm.helpers import SCHEMA


def test_held_out_documents_are_recognised(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = predicted_languages(spark, f"{data_dir}/sf0.01")
    assert found.count() == docs.count()
    scored = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, total, low, high = scored.agg(F.count_if(F.expr("lang = lang_pred")), F.count("*"), F.min("score"), F.max("score")).first()
    assert total > 150 and right / total > 0.97
    assert 0 <= low and high <= 1


def test_small_made_up_languages(spark):
    rng = random.Random(2)
    words = {"aa": ["katoki", "toka", "kita"], "bb": ["älüme", "müle", "lämü"]}
    rows = [(i, " ".join(rng.choices(words[x], k=30)), x, None, 1) for i in range(40) for x in words]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_languages(docs)
    odd = [(0, None), (1, ""), (2, "123 !?\n"), (3, "toka kita"), (4, "Müle, LÄMÜ"), (5, "x"), (6, "toka " * 200_000), (6, "müle")]
    got = identify_languages(spark.createDataFrame(odd, "doc_id long, text string").withColumn("lang", F.lit("bb")), model).collect()
    assert [r.language.lang for r in got][:5] == [UNDETERMINED] * 3 + ["aa", "bb"]
    assert [r.language.lang for r in got][6:] == ["aa", "bb"]
    assert got[5].language.lang in words and 0 < got[5].language.score <= 1


def test_every_labelled_text_counts(spark):
    rng = random.Random(4)
    # Made-up words; one text is empty and one stands there twice.
    texts = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 12))) for _ in range(9000)]
    texts += ["", texts[0]]
    docs = spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string").repartition(3)
    model = fit_languages(docs)
    counts = np.bincount(ngram_buckets(texts)[0], minlength=BUCKETS)
    assert model.totals.tolist() == [counts.sum() + 0.5 * BUCKETS]
    fits = []
    for text in set(texts) - {""}:
        own = np.bincount(ngram_buckets([text])[0], minlength=BUCKETS)
        others = counts + 0.5 - own
        fits.append(own @ np.log(others / others.sum()) / own.sum())
    floors = language_floors(docs, model)
    assert list(floors) == ["aa"] and abs(floors["aa"] - (np.percentile(fits, 10) - FLOOR_MARGIN)) < 2e-3


@dataclass(frozen=True)
class LoggedModel(LanguageModel):
    """Writes down every text whose fit it is asked for."""

    log: str

    def fits_without(self, texts: list[str], language: str) -> np.ndarray:
        with open(self.log, "a") as log:
            log.write("".join(f"{t}\n" for t in texts))
        return super().fits_without(texts, language)


def test_floors_judge_every_text_once(spark, tmp_path):
    texts = [f"{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]
    docs = spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string").repartition(3)
    model = fit_languages(docs)
    logged = LoggedModel(**vars(model), log=str(tmp_path / "log"))
    assert language_floors(docs, logged) == language_floors(docs, model)
    assert sorted((tmp_path / "log").read_text().split()) == texts


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "text", None, None, 4), (2, None, "en", None, 0)], SCHEMA)
    model = fit_languages(docs)
    assert [r.language.lang for r in identify_languages(docs, model).collect()] == [UNDETERMINED] * 2
    assert identify_languages(docs.where("doc_id < 0"), model).count() == 0


def test_ngrams_do_not_cross_texts():
    alone = [ngram_buckets([t])[0].tolist() for t in ("ab c", "", "déf")]
    both, count = ngram_buckets(["ab c", "", "déf"])
    assert count.tolist() == [len(a) for a in alone]
    assert sorted(both.tolist()) == sorted(x for a in alone for x in a)


def test_held_out_is_a_quarter(spark):
    ids = spark.range(4000).withColumnRenamed("id", "doc_id")
    assert 850 < ids.where(held_out()).count() < 1150
