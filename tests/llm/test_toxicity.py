import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadlake.llm.toxicity import class_ratios, fit_toxicity, gram_counts, score_toxicity, toxic_documents


def grams(text):
    """Every character of every word after up to three others."""
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        marked = f" {word} "
        yield from (marked[max(0, i - 3) : i + 1] for i in range(1, len(marked)))


def kneser_ney(counts, lower):
    """The estimate of gram ``g`` from counts of grams of the same order."""

    def chance(g):
        same = [n for other, n in counts.items() if other[:-1] == g[:-1] and n]
        if not same:
            return lower(g)
        return (max(counts.get(g, 0) - 0.75, 0) + 0.75 * len(same) * lower(g)) / sum(same)

    return chance


def shared(counts):
    """Shorter contexts, down to none; each counts different longer grams."""
    levels = []
    for size in (3, 2, 1):
        shorter = Counter()
        for g, n in counts.items():
            shorter[g[-size:]] += n if len(g) <= size else 1
        levels.append(counts := shorter)
    chance = None
    for level in reversed(levels):
        size = max(map(len, level))
        below = (lambda g, n=len(level): 1 / n) if chance is None else (lambda g, c=chance, s=size - 1: c(g[-s:]))
        chance = kneser_ney(level, below)
    return chance


def packed(gram):
    value = 0
    for char in gram:
        value = value << 16 | ord(char)
    return value - (1 << 64) if value >> 63 else value


def test_ratios_equal_a_plain_model(spark):
    texts = [("you idiot, idiots", 1), ("you io ido", 1), ("idea of you; did", 0), ("of you", 0), ("", 0), ("12 !", 1)]
    rows = spark.createDataFrame(texts, "text string, toxic int")
    found = {r.gram: r.ratio for r in class_ratios(gram_counts(rows, "text", "toxic")).collect()}
    classes = [Counter(g for t, y in texts if y == label for g in grams(t)) for label in (0, 1)]
    lower = shared(classes[0] + classes[1])
    ordinary, toxic = (kneser_ney(c, lambda g: lower(g[-3:])) for c in classes)
    both = set(classes[0]) | set(classes[1])
    for g in both:
        assert found[packed(g)] == pytest.approx(math.log(toxic(g) / ordinary(g)))
    assert len(found) == len(both) + len({g[:-1] for g in both})
    for context in {g[:-1] for g in both}:
        left = []
        for c in classes:
            same = [n for g, n in c.items() if g[:-1] == context]
            left.append(0.75 * len(same) / sum(same) if same else 1)
        assert found[packed(context + "\uffff")] == pytest.approx(math.log(left[1] / left[0]))


def test_odd_texts_and_labels(spark):
    rng = random.Random(3)
    # Made-up insults among made-up ordinary words.
    plain, rude = ["stone", "river", "window", "garden", "letter"], ["zugblat", "zugdorf"]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=rng.randrange(5, 60))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(rude)
        rows.append((i, " ".join(words), int(i % 4 == 0), "x"))
    odd = [(1, None, 1, "x"), (2, "river", None, "x"), (3, "", 0, "x"), (3, "garden", 2, "x")]
    labelled = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int, evidence string")
    model = fit_toxicity(labelled)
    new = ["river stone", "stone " * 100_000 + "ZugBlat!", None, "", "42 ?!", "zugblats", "garden"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(new)], "doc_id long, text string, toxicity double")
    score = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert len(score) == len(new) and all(0 <= s <= 1 for s in score.values())
    assert min(score[1], score[5]) > 0.7 > 0.3 > max(score[i] for i in (0, 2, 3, 4, 6))
    assert score_toxicity(docs.limit(0), model).count() == 0
    nothing = fit_toxicity(labelled.limit(0))
    assert {r.toxicity for r in score_toxicity(docs, nothing).collect()} == {0.5}


def test_held_out_documents(spark, data_dir):
    found = toxic_documents(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    assert found.count() == spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").count()
    judged = found.where("held_out").join(labels, "doc_id")
    caught, wrong = (judged.where(f"toxic = {y}").agg(F.avg("predicted")).first()[0] for y in (1, 0))
    assert caught >= 0.5 and wrong < 0.01
