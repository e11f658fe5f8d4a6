"""Fill-in-the-middle training texts: prefix, suffix and middle in new order.

Cuts fall between characters, but texts are stored as UTF-8.  The byte at which
a character ends is found without decoding: eight bytes at a time are viewed
as one 64-bit word, arithmetic marks the bytes that end a character, and
the marks of every word are counted.  A search in the running counts gives the
word of a cut, and a multiplication and a subtraction its byte within the word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.batches import bound_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_U = np.uint64


class CharacterIndex:
    """Where the characters of UTF-8 data end."""

    def __init__(self, data: np.ndarray):
        padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        # 1 in each byte that continues a character: its top bits are 10.
        continues = words >> _U(7) & ~(words >> _U(6)) & _ONES
        follows = continues >> _U(8) | np.append(continues[1:], _U(0)) << _U(56)
        self.ends = ~follows & _ONES
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)))

    def characters(self, at: np.ndarray) -> np.ndarray:
        """How many characters end before the given bytes."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.ends[word] & ((_U(1) << byte * _U(8)) - _U(1)))

    def byte_after(self, characters: np.ndarray) -> np.ndarray:
        """The byte after the given number of characters."""
        word = np.maximum(np.searchsorted(self.before, characters) - 1, 0)
        rest = (characters - self.before[word]).astype(np.uint64)
        # Byte i of the product counts the ends in bytes 0 to i.
        reached = (self.ends[word] * _ONES | _HIGH) - rest * _ONES & _HIGH
        return np.where(characters > 0, word * 8 + 9 - np.bitwise_count(reached), 0)


def rearranged(texts: pa.Array, forms: pa.Array, first: np.ndarray, second: np.ndarray) -> pa.StructArray:
    """Cut every text after ``first`` and ``second`` characters, each modulo
    the number of characters plus one, and arrange the parts by its form."""
    column = texts.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = memoryview(column.buffers()[2] or b"")[int(offsets[0]) : int(offsets[-1])]
    at = offsets - offsets[0]
    index = CharacterIndex(np.frombuffer(data, np.uint8))
    seen = index.characters(at)
    size = np.diff(seen)
    one, two = first % (size + 1), second % (size + 1)
    head, tail = np.minimum(one, two), np.maximum(one, two)
    spots = zip(at[:-1].tolist(), index.byte_after(seen[:-1] + head).tolist(), index.byte_after(seen[:-1] + tail).tolist(), at[1:].tolist())
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    out = []
    for form, (a, b, c, d) in zip(forms.to_pylist(), spots):
        if form == "plain":
            out.append(bytes(data[a:d]))
        elif form == "psm":
            out.append(b"".join((p, data[a:b], s, data[c:d], m, data[b:c])))
        else:
            out.append(b"".join((s, data[c:d], p, data[a:b], m, data[b:c])))
    whole = np.array(forms.to_pylist()) == "plain"
    return pa.StructArray.from_arrays(
        [pa.array(size), forms, pa.array(head, mask=whole), pa.array(tail - head, mask=whole), pa.array(out, pa.binary()).cast(pa.string())],
        ["characters", "form", "prefix", "middle", "output"],
    )


def _draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the id alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, i * 8 + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90, suffix_first: int = 20, out: str = "infill") -> DataFrame:
    """``docs`` with a struct column ``out``: the whole text's number of
    ``characters``, the ``form`` and ``output``, and the characters of the
    ``prefix`` and ``middle`` (null for form ``plain``).

    ``percent`` of the texts are cut at two random places; of these,
    ``suffix_first`` percent have form ``spm`` and begin with the suffix, the
    others ``psm``.  The rest stays ``plain``, as does a text that is
    null, empty or holds a marker.  Rows without an id share one draw.  A
    column that already has the name ``out`` is replaced.
    """
    bound_batches(docs.sparkSession)

    @F.arrow_udf("characters long, form string, prefix long, middle long, output string")
    def cut(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return rearranged(texts, forms, first.to_numpy(), second.to_numpy())

    body = F.coalesce(F.col(text), F.lit(""))
    first, second, kept, order = _draws(doc_id, seed)
    marked = F.contains(body, F.lit(PREFIX)) | F.contains(body, F.lit(SUFFIX)) | F.contains(body, F.lit(MIDDLE))
    plain = (body == "") | marked | (kept % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    return docs.withColumn(out, cut(body, form, first, second))


def restored(infill: str = "infill") -> Column:
    """The text that ``fill_in_middle`` cut, from its form and output alone."""
    form, output = F.col(f"{infill}.form"), F.col(f"{infill}.output")

    def between(begin: str, end: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(begin), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
    )


def infill_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged and put together again: its characters, form
    and cuts, and the SHA-256 of the output and of the restored text."""
    found = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.col("infill.characters").alias("n"),
        "infill.form",
        F.col("infill.prefix").alias("prefix_chars"),
        F.col("infill.middle").alias("middle_chars"),
        F.sha2(F.col("infill.output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored().cast("binary"), 256).alias("restored_sha256"),
    )
