import random
from collections import Counter

import numpy as np

from leadlake.llm import repeats
from leadlake.llm.substring_dedup import remove_repeated_passages, word_values
from leadlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.helpers import documents, prose


def brute_force(sequences, length):
    """Per sequence, which units lie in a window that occurs elsewhere."""
    counts = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if counts[tuple(s[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        out.append(gone)
    return out


def odd_texts():
    """Made-up texts with shared passages, edits, runs and odd white space."""
    rng = random.Random(5)
    passage, other = prose(rng, 80), prose(rng, 300)
    edited = other.split()
    edited[100], edited[137] = "changed", "too"
    texts = [None, "", "  \n\t ", "short", other, other, " ".join(edited), "é" * 450, "x " * 120, "a" * 700]
    texts += [prose(rng, 60) + " " + passage + "\n\n" + prose(rng, 40) for _ in range(6)]
    texts += [passage + " " + passage, prose(rng, 34), prose(rng, 500), "Tail  " + " ".join(passage.split()[:36])]
    return texts


def test_repeated_words_go_exactly(spark):
    texts = odd_texts()
    words = [(t or "").split() for t in texts]
    got = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    for i, gone in enumerate(brute_force(words, 35)):
        kept = " ".join(w for w, g in zip(words[i], gone) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(gone), sum(gone), kept)


def test_repeated_bytes_go_exactly(spark):
    texts = odd_texts()
    raw = [(t or "").encode() for t in texts]
    got = {r.doc_id: r for r in remove_repeated_bytes(documents(spark, texts)).collect()}
    for i, gone in enumerate(brute_force(raw, 200)):
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw[i], gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept_bytes)) == (len(gone), sum(gone), spans, kept)


def test_long_texts_are_worked_on_in_pieces(spark):
    texts = odd_texts()
    found = repeats.repeated_windows(documents(spark, texts), "doc_id", "text", word_values, 35, (18, 4), 2, piece=50)
    rows = {r.doc_id: r for r in found.collect()}
    for i, gone in enumerate(brute_force([(t or "").split() for t in texts], 35)):
        starts = {s for a, b in rows[i].copied or [] for s in range(a, b + 1)}
        assert {k for s in starts for k in range(s, s + 35)} == {k for k, g in enumerate(gone) if g}


def test_equal_windows_share_their_block_core():
    rng = np.random.default_rng(1)
    for letters in (2, 50):
        values = repeats.mix(rng.integers(0, letters, 400).astype(np.uint64))
        moved = np.concatenate((repeats.mix(rng.integers(100, 200, 57).astype(np.uint64)), values))
        cores = [dict() for _ in range(2)]
        for out, seq in zip(cores, (values, moved)):
            start, last, core, _ = repeats.blocks(seq, 35, 18, 2)
            for s, e, c in zip(start, last, core):
                out.update(dict.fromkeys(range(s, e + 1), c))
        assert all(cores[0][i] == cores[1][i + 57] for i in range(400 - 34))


def test_words_split_at_ascii_white_space_only(spark):
    assert len(word_values("a b\x0bc\x1cd  e".encode())) == 3
    docs = documents(spark, ["a b\x0bc\x1cd  e"])
    assert remove_repeated_passages(docs).first().kept_text == "a b c\x1cd e"


def test_empty_table_repeated_rows_and_other_columns(spark):
    empty = documents(spark, ["x"]).where("doc_id < 0")
    assert remove_repeated_passages(empty).count() == 0
    assert remove_repeated_bytes(empty).count() == 0
    text = prose(random.Random(1), 90)
    docs = spark.createDataFrame([(None, text, "x", 1), (None, text, "x", 1), (3, None, "y", 2)], "doc_id long, text string, copied string, row long")
    got = remove_repeated_passages(docs).collect()
    assert sorted((r.n_words, r.n_removed) for r in got) == [(0, 0), (90, 90), (90, 90)]
