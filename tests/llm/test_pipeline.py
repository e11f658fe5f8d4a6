import random

import corpus_pipeline
from tests.llm.helpers import documents, prose


def test_stages_keep_one_clean_copy_of_each_text(spark, scratch):
    # Two made-up languages, told apart by their letters.
    rng = random.Random(12)

    def text(words, letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(words))

    clean = [text(300, "abcde") for _ in range(20)] + [text(300, "vwxyz") for _ in range(20)]
    item = text(30, "abcde")
    near = clean[0].split()
    near[150] = "other"
    texts = [*clean, clean[3].replace(" ", "\n"), " ".join(near), text(50, "abcde") + " " + item, "1234 !!", None]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 40 < 20, 'aa', 'vv') AS lang", "source", "n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} - {41} == set(range(40))
    assert all(r.text == texts[r.doc_id] and len(r.token_ids) > 100 for r in rows)


def test_stages_take_nulls_repeated_rows_and_no_rows(spark, scratch):
    spark.createDataFrame([(7, prose(random.Random(1), 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, ["plain words here", "plain words here", None], "en")
    docs = docs.unionByName(docs)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), scratch).count() == 0
        docs = stage(spark, docs, scratch)
        assert {r.doc_id for r in docs.collect()} <= {0, 1}
    assert [r.doc_id for r in docs.collect()] == [0]


def test_near_copies_without_an_id_or_with_the_same_id_leave_one(spark, scratch):
    rng = random.Random(3)
    text, alone = prose(rng, 900), prose(rng, 300)
    # The last word's change leaves nearly all shingles, so fingerprints stay close.
    rows = [(None, text + " one"), (None, text + " two"), (4, text + " three"), (4, text + " four"), (None, alone)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()]
    assert len(kept) == 2 and (None, alone) in kept
    assert [i for i, t in kept if t != alone] == [4]


def test_unknown_scripts_and_random_letters_go_and_labelled_texts_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    # Made-up texts: random words in three unknown scripts and in Latin letters.
    rng = random.Random(5)
    scripts = ["αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщыьэюя", "가나다라마바사아자차카타파하", "abcdefghijklmnopqrstuvwxyz"]
    odd = [" ".join("".join(rng.choices(s, k=rng.randint(2, 9))) for _ in range(60)) for s in scripts for _ in range(50)]
    made_up = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    both = docs.unionByName(made_up, allowMissingColumns=True)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, both, "").select("doc_id").collect()}
    with_letters = {r.doc_id for r in docs.where(r"text RLIKE '\\p{L}'").select("doc_id").collect()}
    assert len([i for i in kept if i < 0]) == 0
    assert kept == with_letters
