"""How corpus filters interact: what each removes, in every order.

Applying filters one after another walks through the lattice of their subsets:
a state is the set of filters already applied, an edge applies one more.  What
an edge removes depends on its state alone, not on the order inside it, so the
edges of the lattice answer for all orders at once.  Path counts forward from
the empty set and backward from the full one give the number of orders that
use an edge; weighted by them, the removals of a filter's edges add up to its
Shapley value times the number of orders.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """``(state, filter, orders)`` for every edge: ``orders`` of all filters
    apply ``filter`` right after exactly those of ``state`` (a bit set)."""
    states = range(1 << filters)
    reach, leave = [0] * len(states), [0] * len(states)
    reach[0] = leave[-1] = 1
    steps = [(state, f) for state in states for f in range(filters) if not state >> f & 1]
    for state, f in steps:
        reach[state | 1 << f] += reach[state]
    for state, f in reversed(steps):
        leave[state] += leave[state | 1 << f]
    return [(state, f, reach[state] * leave[state | 1 << f]) for state, f in steps]


def failed_filters(filters: dict[str, Column]) -> Column:
    """A bit set of the conditions that hold, the first as the lowest bit."""
    bits = (F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(filters.values()))
    return reduce(Column.bitwiseOR, bits)


def filter_interactions(counts: DataFrame, names: str, part: str = "part", failed: str = "failed", n: str = "n", lost: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``part``, order of all filters and step.

    ``names`` has one letter per filter.  ``counts`` has any number of rows
    per part and set of failed filters, with the number of documents ``n`` and
    of those with each trait of ``lost``.  Columns: ``kept`` and ``removed`` by
    the step; ``redundant``, what its filter would remove but an earlier one
    has; ``unique_fails``, what fails no other filter; for each trait what the
    step removes; and ``shapley``, the filter's removals over all orders.
    """
    spark = counts.sparkSession
    of_step = [
        ("".join(order), i + 1, sum(1 << names.index(f) for f in order[:i]), names.index(f))
        for order in permutations(names)
        for i, f in enumerate(order)
    ]
    steps = spark.createDataFrame(of_step, "filter_order string, step int, state int, filter int")
    edges = F.array(*(F.struct(*(F.lit(x).alias(k) for x, k in zip(edge, ("state", "filter", "orders")))) for edge in lattice_edges(len(names))))
    fails = F.getbit("failed", F.col("filter")) == 1
    alive = F.col("failed").bitwiseAND(F.col("state")) == 0

    def total(rows: Column, what: str = "n") -> Column:
        return F.sum(F.when(rows, F.col(what)).otherwise(F.lit(0))).cast("long")

    by_set = counts.groupBy(F.col(part).alias("part"), F.col(failed).alias("failed")).agg(F.sum(n).alias("n"), *(F.sum(x).alias(x) for x in lost))
    by_edge = (
        by_set.select("*", F.inline(edges))
        .groupBy("part", "state", "filter", "orders")
        .agg(
            total(alive & ~fails).alias("kept"),
            total(alive & fails).alias("removed"),
            total(~alive & fails).alias("redundant"),
            total(F.col("failed") == F.call_function("shiftleft", F.lit(1), F.col("filter"))).alias("unique_fails"),
            *(total(alive & fails, x).alias(x) for x in lost),
        )
        .withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "filter")))
    )
    columns = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    return by_edge.join(F.broadcast(steps), ["state", "filter"]).select("part", "filter_order", "step", *columns)


def split_repeated_texts(rows: DataFrame, repeated: int, traits: list[str]) -> DataFrame:
    """Count documents by ``traits``, ``part`` and ``failed``, where ``failed`` gains
    the bit ``repeated`` for a text that a smaller ``doc_id`` has too.

    ``rows`` has these columns, ``doc_id`` and ``copy``, which is equal for equal
    texts.  Rows that share the smallest id all pass.  A null id is larger than
    all others.  Copies are counted before they meet, so a text that a
    third of all rows repeat is never held by one task.
    """
    kind = ["copy", "part", "failed", *traits]
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    by_id = rows.groupBy("doc_id", "spread", *kind).agg(F.count(F.lit(1)).alias("n"))
    by_kind = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n", "spread")).alias("first"))
    first = F.min("first.place").over(Window.partitionBy("copy"))
    passing = F.when(F.col("first.place").eqNullSafe(first), F.col("first.n")).otherwise(F.lit(0))
    split = F.array(
        F.struct(F.col("failed"), F.col("passing").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(repeated)).alias("failed"), (F.col("n") - F.col("passing")).alias("n")),
    )
    return by_kind.withColumn("passing", passing).select("part", *traits, F.inline(split))


def quality_filters(text: str) -> dict[str, Column]:
    """Conditions under which a text fails: too short, too repetitive, too many
    capitals, markup characters."""
    body = F.col(text)
    words = F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(body) - F.length(F.translate(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(body),
        "D": body.rlike(r"[#$%&*|]"),
    }


def quality_filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_interactions`` of the ``quality_filters`` and of E, a text that
    a smaller id has too, per language (null as the empty string).

    ``good_lost`` and ``toxic_lost`` count removed documents that ``labels``
    marks with quality 1 and toxic 1, once for a document with several labels.
    A null text counts as empty.  Empty tables give no rows.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    # Rows without an id match no label; the spread keeps them out of one task.
    rows = texts.select(
        "doc_id",
        "part",
        failed_filters(quality_filters("text")).alias("failed"),
        F.unhex(F.sha2("text", 256)).alias("copy"),
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.lit(0)).alias("spread"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad")
    )
    marked = rows.join(marks.withColumn("spread", F.lit(0).cast("long")), ["doc_id", "spread"], "left").fillna(0, ["good", "bad"])
    counts = split_repeated_texts(marked, 1 << 4, ["good", "bad"])
    lost = counts.select("part", "failed", "n", (F.col("n") * F.col("good")).alias("good_lost"), (F.col("n") * F.col("bad")).alias("toxic_lost"))
    return filter_interactions(lost, "ABCDE", lost=("good_lost", "toxic_lost"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents, with their labels."""
    return quality_filter_audit(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
