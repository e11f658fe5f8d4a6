"""Byte-level BPE encoding and decoding with a file of merge ranks.

Texts are split into words by the tokenizer's pattern, and the distinct words
of a batch are encoded together.  Words of similar length form the rows of a
padded numpy matrix, one token id per cell.  In every round each row merges
its leftmost pair of minimum rank, found through a hashed table of all pairs
that have a rank, and the row is compacted; rows without such a pair are done.
Compacting a row costs its length, so a very long word, such as a text without
spaces, keeps its pairs in a heap instead and merges them in the same order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.batches import bound_batches
from leadlake.llm.words import WordEncoder, column_groups, within

#: How byte-level vocabularies of this family split a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int32(2**31 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 1 << 19
#: Words of more bytes are merged by heap.
LONG_WORD = 1 << 10


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, space, rank), by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


class ByteBPE:
    """An encoder and decoder for one vocabulary.

    The vocabulary arrives as the token list, so workers need no file.
    """

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.split = tokens, regex.compile(pattern)
        self.rank = rank = {t: i for i, t in enumerate(tokens)}
        self.of_byte = np.array([rank[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (rank[t[:k]] << 32 | rank[t[k:]], i)
            for i, t in enumerate(tokens)
            for k in range(1, len(t))
            if t[:k] in rank and t[k:] in rank
        ]
        self._hash(np.array([p for p, _ in pairs], np.uint64), np.array([i for _, i in pairs], np.int32))
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.at = np.cumsum(self.size) - self.size
        self.encode = WordEncoder(self.encode_pieces)

    def _hash(self, keys: np.ndarray, values: np.ndarray) -> None:
        """An open-addressing table of at most a quarter full."""
        bits = int(len(keys) * 4).bit_length()
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.ranks = np.full(1 << bits, 2**64 - 1, np.uint64), np.full(1 << bits, _NONE)
        slot, left, self.probes = ((keys * _SPREAD) >> self.shift).astype(np.int64), np.arange(len(keys)), 0
        while len(left):
            free = self.keys[slot[left]] == 2**64 - 1
            self.keys[slot[left[free]]] = keys[left[free]]
            placed = self.keys[slot[left]] == keys[left]
            self.ranks[slot[left[placed]]] = values[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) & self.mask
            self.probes += 1

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every pair, or ``_NONE``."""
        key = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = ((key * _SPREAD) >> self.shift).astype(np.int64)
        out = np.where(self.keys[slot] == key, self.ranks[slot], _NONE)
        open_ = np.flatnonzero((self.keys[slot] != key) & (self.keys[slot] != 2**64 - 1))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slot.flat[open_] + step) & self.mask
            hit = self.keys[at] == key.flat[open_]
            out.flat[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit & (self.keys[at] != 2**64 - 1)]
        return out

    def _merge(self, rows: np.ndarray, size: np.ndarray) -> None:
        """Merge every row of the padded matrix in place; ``size`` shrinks."""
        live = np.flatnonzero(size > 1)
        work = rows[live]
        ranks = self._rank(work[:, :-1], work[:, 1:])
        ranks[np.arange(work.shape[1] - 1) >= size[live, None] - 1] = _NONE
        while len(live):
            at = ranks.argmin(axis=1)
            row = np.arange(len(live))
            best = ranks[row, at]
            if (done := best == _NONE).any():
                rows[live[done]] = work[done]
                live, work, ranks, at, best = live[~done], work[~done], ranks[~done], at[~done], best[~done]
                row = np.arange(len(live))
                if not len(live):
                    break
            width = int(size[live].max())
            work, ranks = work[:, :width], ranks[:, : width - 1]
            if width < rows.shape[1]:
                rows = rows[:, :width]
            column = np.arange(width)
            take = np.minimum(column + (column > at[:, None]), width - 1)
            work = np.take_along_axis(work, take, 1)
            work[row, at] = best
            size[live] -= 1
            ranks = np.take_along_axis(ranks, np.minimum(take[:, :-1], width - 2), 1)
            ranks[row, np.minimum(size[live] - 1, width - 2)] = _NONE
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < size[live] - 1)
            ranks[before, at[before] - 1] = self._rank(work[before, at[before] - 1], best[before])
            ranks[after, at[after]] = self._rank(best[after], work[after, at[after] + 1])

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long word; the leftmost pair of minimum rank comes first."""
        tokens, rank, end = self.tokens, self.rank, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))

        def pair(left: int) -> tuple[int, int, int, int] | None:
            right = after[left]
            if left >= 0 and right < end and (found := rank.get(tokens[ids[left]] + tokens[ids[right]])) is not None:
                return found, left, ids[left], ids[right]

        heap = [p for p in map(pair, range(end)) if p]
        heapify(heap)
        while heap:
            merged, left, one, two = heappop(heap)
            right = after[left]
            # A pair is out of date once either of its tokens has been merged.
            if ids[left] != one or right >= end or ids[right] != two:
                continue
            ids[left], ids[right], after[left] = merged, -1, after[right]
            if after[right] < end:
                before[after[right]] = left
            for changed in (before[left], left):
                if changed >= 0 and (new := pair(changed)):
                    heappush(heap, new)
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        length = np.array([len(w) for w in words], np.int64)
        start = np.cumsum(length) - length
        raw = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        order = np.argsort(length, kind="stable")
        count, out, done = length.copy(), raw.copy(), 0
        for word in order[np.searchsorted(length[order], LONG_WORD, "right") :]:
            ids = self._merge_long(raw[start[word] : start[word] + length[word]].tolist())
            out[start[word] : start[word] + len(ids)] = ids
            count[word] = len(ids)
        order = order[: np.searchsorted(length[order], LONG_WORD, "right")]
        while done < len(order):
            shortest = max(1, int(length[order[done]]))
            longest = int(np.searchsorted(length[order], shortest + shortest // 4, "right"))
            some = order[done : min(longest, done + max(1, _CELLS // shortest))]
            width = max(2, int(length[some].max()))
            cells = np.minimum(start[some, None] + np.arange(width), max(0, len(raw) - 1))
            rows, size = raw[cells], length[some]
            self._merge(rows, size)
            inside = np.arange(width) < size[:, None]
            out[cells[inside]] = rows[inside]
            count[some] = size
            done += len(some)
        keep = np.repeat(start, count) + within(count)
        return out[keep], count

    def encode_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``encode_words`` for words that the pattern may split further."""
        pieces = list(map(self.split.findall, words))
        distinct = list({p for some in pieces for p in some})
        ids, count = self.encode_words([p.encode() for p in distinct])
        begin, place = np.cumsum(count) - count, dict(zip(distinct, range(len(distinct))))
        piece = np.array([place[p] for some in pieces for p in some], np.int64)
        ends = np.concatenate(([0], np.cumsum(count[piece])))[np.cumsum([0, *map(len, pieces)])]
        return ids[np.repeat(begin[piece], count[piece]) + within(count[piece])], np.diff(ends)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        count = self.size[ids]
        return self.text[np.repeat(self.at[ids], count) + within(count)]


@lru_cache(maxsize=2)
def _coder(tokens: tuple[bytes, ...], pattern: str) -> ByteBPE:
    return ByteBPE(list(tokens), pattern)


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text, as an array column.

    No special tokens are used: their strings are ordinary text.  A null text
    has no ids.  A column that already has the name ``ids`` is replaced.
    """
    bound_batches(docs.sparkSession)
    tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file)))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder, out = _coder(tokens.value, pattern), []
        for some in column_groups(texts):
            found, ends = coder.encode(some)
            out.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32())))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    # Spark repeats a deterministic function for every use of its result.
    return docs.withColumn(ids, encode.asNondeterministic()(F.col(text)))


def decode_documents(docs: DataFrame, rank_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids of every row stand for."""
    tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file)))

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        coder = _coder(tokens.value, SPLIT_PATTERN)
        return pa.array([coder.decode(row.values.to_numpy()).tobytes() if row.is_valid else None for row in rows], pa.binary())

    return docs.withColumn(text, decode(F.col(ids)))


def token_digests(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: how many tokens it has, and
    the SHA-256 of the ids (little-endian, 32 bits each) and of the decoded
    bytes.  The rank file defaults to the one in ``TOKENIZER_DIR``."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest() for row in rows], pa.string())

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    both = decode_documents(encode_documents(docs, rank_file).drop("text"), rank_file)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
