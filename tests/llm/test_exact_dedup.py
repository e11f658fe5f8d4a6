import hashlib
import random
import re

from pyspark.sql import functions as F

from leadlake.llm.exact_dedup import drop_duplicate_texts, duplicate_groups, duplicate_texts
from tests.llm.helpers import documents, prose


def test_groups_equal_brute_force(spark, scratch):
    rng = random.Random(6)
    long, same_start = prose(rng, 9000), prose(rng, 80)
    texts = [None, "", " ", "  \n", "a b", "a\t\nb", " a b", "a b", long, long, long[:-1] + "x", same_start + " one", same_start + " two"]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in duplicate_groups(spark, scratch).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    assert len(got) == len(texts)
    for i, text in enumerate(plain):
        keep = plain.index(text)
        expected = (keep, plain.count(text), keep == i, hashlib.sha256(text.encode()).hexdigest())
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == expected
    kept = drop_duplicate_texts(documents(spark, texts).withColumn("keep_id", F.lit("other"))).collect()
    assert sorted(r.doc_id for r in kept) == sorted({plain.index(t) for t in plain})
    assert kept[0].keep_id == "other"


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "x y"), (2, "x  y"), (2, "x  y"), (3, "z"), (None, "q"), (None, "q"), (None, "m  n"), (None, "m n")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.group_size) for r in duplicate_texts(docs).collect()} == {(None, 2, 3), (2, 2, 3), (None, None, 2)}
    kept = sorted((r.doc_id or 0, " ".join(r.text.split())) for r in drop_duplicate_texts(docs).collect())
    assert kept == [(0, "m n"), (0, "q"), (2, "x y"), (3, "z")]
    assert drop_duplicate_texts(docs.where("false")).count() == 0
