"""Token ids of a corpus as length-delimited binary records.

A record file holds one record per document::

    uint64  payload size in bytes
    uint32  masked CRC-32 of those 8 bytes
    bytes   the token ids, little-endian, 2 bytes each if the vocabulary
            allows it and 4 otherwise
    uint32  masked CRC-32 of the payload

Beside it lies an index file of three little-endian int64 per record: the
document's id, the record's offset in the file and the number of tokens in the
file before it.  A shuffled read seeks by the index; a sequential read needs
only the record file.  The CRC is rotated and offset (masked), as is usual for
checksums stored next to the data that they cover.

Every task writes files of its own name, and the manifest lists only those of
tasks that succeeded, so retried or duplicate tasks leave no trace in a read.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import lru_cache
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.batches import bound_batches, map_rows
from leadlake.llm.words import WordEncoder, column_groups
from leadlake.session import work_folder

#: Stands for a missing document id in an index file.
NO_ID = -(2**63)
#: Record files that a task of a shuffled read keeps open.
OPEN_FILES = 64
_HEAD = struct.Struct("<QI")
_FOOT = struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    """The CRC-32 of ``data``, rotated right by 15 bits plus a constant."""
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def write_record(out, payload: bytes) -> int:
    """Append one record; returns its size."""
    size = struct.pack("<Q", len(payload))
    out.write(size + _FOOT.pack(masked_crc(size)) + payload + _FOOT.pack(masked_crc(payload)))
    return _HEAD.size + len(payload) + _FOOT.size


def read_records(data) -> Iterator[bytes]:
    """The payloads of a record file in order; fails on damaged records."""
    while head := data.read(_HEAD.size):
        if len(head) < _HEAD.size or masked_crc(head[:8]) != _HEAD.unpack(head)[1]:
            raise ValueError("damaged record length")
        body = data.read(_HEAD.unpack(head)[0] + _FOOT.size)
        if len(body) < _HEAD.unpack(head)[0] + _FOOT.size or masked_crc(body[:-4]) != _FOOT.unpack(body[-4:])[0]:
            raise ValueError("damaged record")
        yield body[:-4]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> tuple[WordEncoder, int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(count.sum())), count

    return WordEncoder(encode), tokenizer.get_vocab_size()


def _files(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else f"file://{uri}")


def write_token_records(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the records in
    ascending order of ``doc_id`` (an integer) to a shared ``folder``.

    Returns the manifest, one row per file in that order: ``(part, path,
    records, tokens, id_bytes)``.  Special tokens in a text are ordinary
    text.  A null text has only the end id; null ids come first and rows that
    repeat an id keep a record each.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, vocabulary = _encoder(tokenizer.value)
        kind = np.dtype("<u2" if max(vocabulary, end_id) < 1 << 16 else "<u4")
        part = TaskContext.get().partitionId()
        store, root = _files(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        at = tokens = 0
        index = []
        with store.open_output_stream(f"{root}/{name}.records") as out:
            for batch in batches:
                ids_of_docs = iter(batch["doc_id"].to_pylist())
                for texts in column_groups(batch["text"]):
                    ids, ends = encode(texts)
                    payload, ends = ids.astype(kind).tobytes(), (ends * kind.itemsize).tolist()
                    for begin, end, this in zip(ends, ends[1:], ids_of_docs):
                        index.append((NO_ID if this is None else this, at, tokens))
                        at += write_record(out, payload[begin:end] + kind.type(end_id).tobytes())
                        tokens += (end - begin) // kind.itemsize + 1
        if index:
            with store.open_output_stream(f"{root}/{name}.index") as out:
                out.write(np.array(index, "<i8").tobytes())
            row = {"part": part, "path": f"{folder}/{name}", "records": len(index), "tokens": tokens, "id_bytes": kind.itemsize}
            yield pa.RecordBatch.from_pylist([row])

    return ordered.mapInArrow(write, "part long, path string, records long, tokens long, id_bytes long")


def read_token_records(manifest: DataFrame) -> DataFrame:
    """Every record of the manifest's files as ``(doc_id, start, token_ids)``:
    ``start`` counts the ids of all records before it, over all files.

    The manifest has one row per file, so it passes through the driver.
    """
    spark = manifest.sparkSession
    files = sorted(manifest.collect(), key=lambda r: r.part)
    before = accumulate((r.tokens for r in files), initial=0)
    rows = [(r.path, r.id_bytes, start) for r, start in zip(files, before)]
    listed = spark.createDataFrame(rows, "path string, id_bytes long, start long").repartition(max(1, len(rows)))

    def read(files: Iterator[dict]) -> Iterator[tuple]:
        for file in files:
            store, path = _files(file["path"])
            with store.open_input_stream(f"{path}.index") as data:
                index = np.frombuffer(data.read(), "<i8").reshape(-1, 3)
            with io.BufferedReader(store.open_input_stream(f"{path}.records"), 1 << 20) as data:
                for (doc, _, tokens), payload in zip(index.tolist(), read_records(data), strict=True):
                    ids = np.frombuffer(payload, f"<u{file['id_bytes']}").astype("<u4")
                    yield None if doc == NO_ID else doc, file["start"] + tokens, ids.tobytes()

    return map_rows(listed, read, "doc_id long, start long, token_ids binary", size=512)


def record_index(manifest: DataFrame) -> DataFrame:
    """``(doc_id, path, at, id_bytes)`` of every record, from the index files
    alone: ``at`` is the byte in the file ``path`` at which it begins."""

    def read(files: Iterator[dict]) -> Iterator[tuple]:
        for file in files:
            store, path = _files(file["path"])
            with store.open_input_stream(f"{path}.index") as data:
                for doc, at, _ in np.frombuffer(data.read(), "<i8").reshape(-1, 3).tolist():
                    yield None if doc == NO_ID else doc, file["path"], at, file["id_bytes"]

    files = manifest.select("path", "id_bytes").repartition("path")
    return map_rows(files, read, "doc_id long, path string, at long, id_bytes long")


def read_records_at(wanted: DataFrame) -> DataFrame:
    """``(doc_id, token_ids)`` of the records that rows of ``record_index``
    name, in the order of these rows: shuffle or sample the index and only those
    records are read."""

    def read(rows: Iterator[dict]) -> Iterator[tuple]:
        with ExitStack() as opened:
            files: dict[str, pa.NativeFile] = {}
            for row in rows:
                if (name := row["path"]) not in files:
                    if len(files) == OPEN_FILES:
                        files.pop(next(iter(files))).close()
                    store, path = _files(name)
                    files[name] = opened.enter_context(store.open_input_file(f"{path}.records"))
                files[name].seek(row["at"])
                ids = np.frombuffer(next(read_records(files[name])), f"<u{row['id_bytes']}").astype("<u4")
                yield row["doc_id"], ids.tobytes()

    return map_rows(wanted.select("doc_id", "path", "at", "id_bytes"), read, "doc_id long, token_ids binary", size=512)


def record_digests(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents written as token records and read back: where each
    starts in the stream of ids, its number of ids and their CRC-32.  The
    tokenizer defaults to the one in ``TOKENIZER_DIR``."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    manifest = write_token_records(docs, work_folder(spark, "token-records"), tokenizer)
    return read_token_records(manifest).select(
        "doc_id", "start", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
