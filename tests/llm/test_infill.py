import hashlib

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from leadlake.llm.infill import CharacterIndex, fill_in_middle, infill_digests, rearranged, restored


def by_slicing(doc_id, text):
    text = text or ""
    h = [int(hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@given(st.text(alphabet=st.characters(codec="utf-8"), max_size=60))
def test_character_ends(text):
    data = text.encode()
    ends = [0, *np.cumsum([len(c.encode()) for c in text])]
    index = CharacterIndex(np.frombuffer(data, np.uint8))
    assert index.byte_after(np.arange(len(text) + 1)).tolist() == ends
    assert index.characters(np.array(ends)).tolist() == list(range(len(text) + 1))


def test_slices_of_a_column():
    texts = pa.array(["skipped é", "añb", "", "€𝄞"]).slice(1)
    found = rearranged(texts, pa.array(["psm", "plain", "spm"]), np.array([1, 5, 1]), np.array([2, 9, 2])).to_pylist()
    assert [r["output"] for r in found] == ["<P>a<S>b<M>ñ", "", "<S><P>€<M>𝄞"]


def test_texts_are_rearranged_and_restored(spark):
    texts = ["", None, "a", "é", "<P", "<<S", ">", "has <M> inside", "日本語のテキスト", "a\0b", "long ñ " * 100_000]
    rows = [(i, texts[i % len(texts)]) for i in range(120)] + [(3, "é"), (None, "no id"), (None, "without id")]
    docs = spark.createDataFrame([(*r, "taken") for r in rows], "doc_id long, text string, infill string").repartition(3)
    found = fill_in_middle(docs).select("doc_id", "text", "infill", restored().alias("restored")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row.infill) == by_slicing(row.doc_id, row.text)
        assert row.restored == (row.text or "")
    assert {r.infill.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_digests_of_a_corpus(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    found = infill_digests(spark, f"{data_dir}/sf0.001").collect()
    assert {r.doc_id for r in found} == set(texts) and len(found) == len(texts)
    for row in found:
        n, form, prefix, middle, output = by_slicing(row.doc_id, texts[row.doc_id])
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
