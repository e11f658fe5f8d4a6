import random
from itertools import combinations

from pyspark.sql import functions as F

from leadlake.llm.decontamination import MIN_WORDS, contaminated, drop_contaminated
from tests.llm.helpers import documents, prose


def plain_overlaps(texts, items):
    """All pairs with 13 aligned words of which four fifths agree, or whole
    shorter items: all words of those under 8, and alone those under 5."""
    found = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            a, b = (text or "").split(), (item or "").split()
            for shift in range(-len(b), len(a)):
                same = [a[shift + k] == w for k, w in enumerate(b) if 0 <= shift + k < len(a)]
                width = min(MIN_WORDS, len(b))
                if 0 < width < 5:
                    if a == b:
                        found.add((d, i))
                elif width and any(sum(same[k : k + width]) >= (0.8 if width >= 8 else 1) * width for k in range(len(same) - width + 1)):
                    found.add((d, i))
    return found


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (40, 13, 25, 9)] + [None, "", "only three words"]
    texts = [None, "", "word"] + [prose(rng, 60) for _ in range(5)]
    for n in range(60):
        item = items[n % 3].split()
        part = item[rng.randrange(0, max(1, len(item) - 20)) :]
        for _ in range(rng.randrange(0, 7)):
            part[rng.randrange(len(part))] = "changed"
        texts.append(" ".join([prose(rng, rng.randrange(0, 30)), *part, prose(rng, rng.randrange(0, 30))]).strip())
    texts += [items[3], items[3] + " end", " ".join(items[0].split()[:12])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    expected = plain_overlaps(texts, items)
    assert 20 < len(expected) < 64
    for size in (250_000, 40):
        assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark, block_seeds=size).collect()} == expected
    kept = {r.doc_id for r in drop_contaminated(docs.withColumn("words", F.lit(1)), benchmark).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in expected}


def test_short_items_are_found_wherever_their_words_were_changed(spark):
    rng = random.Random(12)
    items = [" ".join(f"w{n}x{i}" for i in range(n)) for n in range(1, 14)]
    texts = []
    for item in items:
        words = item.split()
        for changes in range(4):
            for places in combinations(range(len(words)), changes):
                changed = ["new" if i in places else w for i, w in enumerate(words)]
                texts += [" ".join(changed)] if changes else [item, f"{prose(rng, 3)} {item} {prose(rng, 2)}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = plain_overlaps(texts, items)
    assert {i for _, i in expected} == set(range(13))
    assert {(r.doc_id, r.item_id) for r in contaminated(documents(spark, texts), benchmark).collect()} == expected


def test_case_and_punctuation_do_not_matter_and_tables_may_be_empty(spark):
    item = "The quick brown fox jumps over the lazy dog while seven zebras watch quietly"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents(spark, ["So: " + item.upper().replace(" ", ",\n") + "!", "Nothing here"])
    row = contaminated(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.agreeing, r.aligned, r.position) for r in row] == [(0, 1, 13, 13, 1)]
    assert contaminated(docs.where("false"), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.where("false")).count() == 2


def test_clean_rows_stay_beside_contaminated_ones_of_the_same_or_no_id(spark):
    rng = random.Random(4)
    item, clean, other = prose(rng, 20), prose(rng, 40), prose(rng, 40)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(None, f"see {item} there"), (None, clean), (None, None), (5, f"again {item}"), (5, other)]
    kept = drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, clean), (None, None), (5, other)} and len(kept) == 3
