import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from leadlake.llm import simhash
from leadlake.llm.simhash import fingerprint, linked_fingerprints, near_duplicates
from leadlake.plans.identity import connected_components
from tests.llm.helpers import documents, prose


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(points):
    root = list(range(len(points)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(points):
        for j in range(i):
            if (a ^ points[j]).bit_count() <= 3:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(points))]


def test_components_equal_brute_force(spark):
    rng = random.Random(4)
    base = [prose(rng, 300) for _ in range(12)]
    texts = [None, "", " ", "One", "one", "one two", "a b c", "A b\tC"]
    for text in base:
        words = text.split()
        texts += [text, text]
        for _ in range(4):
            words[rng.randrange(300)] = "edit"
            texts.append(" ".join(words))
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    points = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint & (2**64 - 1) for i in range(len(texts))] == points
    assert [got[i].component_id for i in range(len(texts))] == plain_components(points)


def test_overfull_shards_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_LEAF", 16)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 4).astype(np.uint64)
    chain = []
    for centre in centres:
        for _ in range(150):
            centre = centre ^ np.uint64(1 << int(rng.integers(0, 63)))
            if rng.random() < 0.3:
                centre ^= np.uint64(1 << int(rng.integers(0, 63))) | np.uint64(1 << int(rng.integers(0, 63)))
            chain.append(int(centre))
    points = list(dict.fromkeys(chain + rng.integers(0, 2**63, 300).tolist()))
    table = spark.createDataFrame([(p,) for p in points], "point long")
    found = {r.node: r.root for r in connected_components(linked_fingerprints(table, shard_points=60)).collect()}
    roots = plain_components(points)
    groups = {}
    for p, r in zip(points, roots):
        groups.setdefault(r, set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_long_text_and_empty_table(spark):
    text = prose(random.Random(1), 70_000)
    assert fingerprint(text.encode()) == plain_fingerprint(text)
    docs = documents(spark, ["x"]).withColumn("fingerprint", F.lit("other"))
    assert near_duplicates(docs.where("doc_id < 0")).count() == 0
    assert near_duplicates(docs).first().component_id == 0
