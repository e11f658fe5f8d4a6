import hashlib
import random
import re

from pyspark.sql import functions as F

from leadlake.llm.personal_data import personal_data_spans, personal_spans, sanitise
from tests.llm.helpers import documents, prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    """The rules stated with Python's own expressions."""
    out = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            value = match[0]
            digits = re.sub("[^0-9]", "", value)
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                out.append(f"{kind}:{match.start()}:{match.end()}")
    return out


def test_details_equal_the_plain_rules(spark, scratch):
    # All details here are made up for the test.
    rng = random.Random(9)
    parts = ["a.b+c@x-y.example.com", "@", "a@b", "x@y.z.", "1.2.3.4", "1.2.3.4.5.6.7.8", "0001.300.2.3", "10.0.00255.1", "4111 1111-1111 1111",
             "4111111111111112", "+1 (555) 010-9999", "+49", "++4912345678", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "é", "😀", " ", "\n", "-", ".", "12", "word", ","]
    texts = [None, "", "9" * 30_000, "a" * 200_000 + "@", "a." * 50_000 + "@b" + ".c" * 20_000] + ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(400)]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = personal_data_spans(spark, scratch).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id] or "")
        assert [s for s in row.spans.split(",") if s and not s.startswith("term")] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in spans) for k in PLAIN]


def test_a_name_that_gives_an_address_away_is_found(spark):
    # The names and addresses are made up for the test.
    rng = random.Random(10)
    texts = [f"{prose(rng, 20)} ask Quillfeather at q.feather@example.com today {prose(rng, 20)}" for _ in range(4)]
    texts += [prose(rng, 10) + " QUILLFEATHER called", "no name here"] + [f"ask someone at this place today {i}" for i in range(60)]
    texts += [f"copy: write to Bartleby b@example.com"] * 5
    found = personal_spans(documents(spark, texts).withColumn("terms", F.lit(1)))
    rows = {r.doc_id: r for r in sanitise(found).collect()}
    assert [{s.value.lower() for s in rows[i].terms} for i in (0, 4, 5, 6, 70)] == [{"quillfeather"}, {"quillfeather"}, set(), set(), set()]
    assert " ask <term> at <email> today " in rows[0].sanitised
    assert rows[4].sanitised.endswith(" <term> called") and rows[5].sanitised == "no name here"


def test_a_name_far_from_the_address_is_found(spark):
    # The name and the address are made up for the test.
    rng = random.Random(11)
    texts = [f"Quillfeather {prose(rng, 60)} q.f@example.com {prose(rng, 20)}" for _ in range(4)] + [prose(rng, 20) for _ in range(60)]
    rows = {r.doc_id: r for r in personal_spans(documents(spark, texts)).collect()}
    assert [{s.value for s in rows[i].terms} for i in (0, 3, 4)] == [{"Quillfeather"}, {"Quillfeather"}, set()]


def test_empty_table(spark):
    assert personal_spans(documents(spark, ["x"]).where("false")).count() == 0
