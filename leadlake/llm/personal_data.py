"""Personal data: contact details, and terms that give them away.

Four kinds of details are found by pattern: e-mail addresses, IP addresses,
card numbers and phone numbers.  Each distinct one is an entity to protect.
Masking it does not help if a rare name in its text still identifies it, so the
corpus itself tells which terms do: the pointwise mutual information of a term
and an entity, divided by the information content of the entity, is the share
of the entity's identity that the term discloses.  Terms in an entity's texts that
disclose more than ``DISCLOSURE`` of it are protected wherever they occur;
``sanitise`` replaces them, and the details, by their kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.batches import row_key
from leadlake.session import checkpoint_root

_MAIL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Possessive loops and starts only where a run begins keep matching linear and
# free of deep recursion on very long texts; they match the same strings.
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain to be searched for a kind at all.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
KINDS = tuple(_PATTERNS)

MIN_TEXTS = 3
DISCLOSURE = 0.9
#: Candidate terms that are broadcast; more are joined by shuffle.
BROADCAST_TERMS = 500_000
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _positions(text: Column, pattern: Column, kind: Column) -> Column:
    """All matches with their places in code points, end exclusive: the places
    follow from the lengths of the matches and of the text between them."""
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    found = F.zip_with(gaps, values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.length(match["value"])
        span = F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(found, begin, add, lambda state: state["spans"])


def contact_spans(text: str) -> Column:
    """The valid contact details of a text, by kind and then by place."""
    body = F.coalesce(F.col(text), F.lit(""))

    def of_kind(kind: str) -> Column:
        found = F.filter(_positions(body, F.lit(_PATTERNS[kind]), F.lit(kind)), lambda s: _valid(kind, s["value"]))
        return F.when(body.rlike(_HINTS[kind]), found).otherwise(F.array().cast(_SPANS))

    return F.concat(*map(of_kind, KINDS))


def _terms(text: Column) -> Column:
    """Distinct words of at least three letters, lower-cased."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) >= 3))


def disclosing_terms(marked: DataFrame, min_texts: int = MIN_TEXTS, disclosure: float = DISCLOSURE) -> DataFrame:
    """``(term, disclosed)``: terms that give an entity away, and the largest
    share of an entity's identity that each discloses.

    ``marked`` has the columns ``text`` and ``details`` (``contact_spans``).
    Equal texts count once.  A term needs ``min_texts`` different texts that
    hold the entity too, however far from it.
    """
    texts = marked.where("text IS NOT NULL").select("text", "details", F.xxhash64("text").alias("copy"))
    total = texts.select("copy").distinct().count()
    holders = texts.select("copy", F.explode("details.value").alias("value")).select("copy", F.xxhash64(F.lower("value")).alias("entity")).distinct()
    # An entity in fewer texts than a term needs cannot have one.
    entities = holders.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).where(F.col("n_entity") >= min_texts).checkpoint()
    holders = holders.join(entities, "entity").checkpoint()
    # Of all details only e-mail addresses have letters; their own are no terms.
    outside = F.regexp_replace("text", _PATTERNS["email"], " ")
    # Texts without any detail of their own stay where they are.
    beside = texts.where(F.size("details") > 0).join(holders.select("copy").distinct(), "copy", "left_semi").select("copy", F.explode(_terms(outside)).alias("term")).distinct()
    # A term is in at least as many texts as it is in with any entity, which
    # bounds what it can disclose and rules out common words before the count.
    most = F.col("n_entity") * F.pow(F.lit(float(total)) / F.col("n_entity"), F.lit(1 - disclosure))
    limit = entities.agg(F.max(most)).first()[0] or 0.0
    beside_any = beside.groupBy("term").agg(F.count(F.lit(1)).alias("n_beside")).where(F.col("n_beside") <= limit * (1 + 1e-9)).checkpoint()
    beside_any = F.broadcast(beside_any) if beside_any.count() <= BROADCAST_TERMS else beside_any
    information = F.log(F.lit(float(total)) / F.col("n_entity"))

    def share(n_term: str) -> Column:
        shared = F.log(F.col("n_both") * F.lit(float(total)) / F.col(n_term) / F.col("n_entity"))
        return F.when(information > 0, shared / information)

    pairs = (
        beside.join(beside_any, "term")
        .join(holders, "copy")
        .where(F.col("n_beside") <= most * (1 + 1e-9))
        .groupBy("term", "entity", "n_beside", "n_entity")
        .agg(F.count(F.lit(1)).alias("n_both"))
        .where(F.col("n_both") >= min_texts)
        .where(share("n_beside") >= disclosure)
        .checkpoint()
    )
    terms = pairs.select("term").distinct()
    terms = F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms
    held = texts.select("copy", F.explode(_terms(F.col("text"))).alias("term")).join(terms, "term").distinct()
    counts = held.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    scored = pairs.join(counts, "term").select("term", share("n_term").alias("disclosed"))
    return scored.where(F.col("disclosed") >= disclosure).groupBy("term").agg(F.max("disclosed").alias("disclosed"))


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text, details, terms)`` for every row: contact details and
    disclosing terms as arrays of ``(kind, start, end, value)``.

    A null text has no spans.  Rows that repeat an id are separate documents.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(row_key(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = texts.withColumn("details", contact_spans("text"))
    terms = disclosing_terms(marked).select("term").checkpoint()
    few = F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms
    whole = F.concat(F.lit(r"(?iu)(?<!\p{L})"), F.col("term"), F.lit(r"(?!\p{L})"))
    found = (
        texts.select("row", "text", F.explode(_terms(F.col("text"))).alias("term"))
        .join(few, "term")
        .dropDuplicates(["row", "term"])
        .select("row", F.explode(_positions(F.col("text"), whole, F.lit("term"))).alias("span"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list("span")).alias("terms"))
    )
    none = F.array().cast(_SPANS)
    return marked.join(found, "row", "left").select("doc_id", "text", "details", F.coalesce("terms", none).alias("terms"))


def sanitise(found: DataFrame, out: str = "sanitised") -> DataFrame:
    """Add the text with every span of ``personal_spans`` generalised to its
    kind in angle brackets; spans that overlap become one."""
    spans = F.array_sort(
        F.transform(F.concat("details", "terms"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        added = F.concat(state["text"], before, F.lit("<"), span["kind"], F.lit(">"))
        apart = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, added).otherwise(state["text"]).alias("text"))

    rest = F.aggregate(spans, begin, cut, lambda s: F.concat(s["text"], F.substring("text", s["at"] + 1, F.length("text"))))
    return found.withColumn(out, rest)


def _listed(spans: str) -> Column:
    return F.transform(F.col(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's contact details and disclosing terms: counts by kind,
    a hash of the details' places, and all places."""
    found = personal_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("details", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(F.concat_ws(",", _listed("details")).cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", F.concat(_listed("details"), _listed("terms"))).alias("spans"),
    )
