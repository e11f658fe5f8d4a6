"""How document rows reach the Python side of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 16 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by size as well as by rows, unless the session
    already sets a limit: ten thousand very long texts do not fit a worker."""
    if int(spark.conf.get(_SETTING, str(2**31 - 1))) >= 2**31 - 1:
        spark.conf.set(_SETTING, str(BATCH_BYTES))


def row_key(doc_id: str, text: str) -> Column:
    """A key for a document row that also tells apart rows that repeat an id
    with another text, and that is never null."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def map_rows(df: DataFrame, rows: Callable[[Iterable[dict]], Iterator[tuple]], schema: str, size: int = 4096) -> DataFrame:
    """``mapInArrow`` for code that reads row by row: ``rows`` gets the
    partition's rows as dicts and yields tuples in the order of ``schema``."""
    bound_batches(df.sparkSession)
    fields = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(fields)
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*held))
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        def dicts() -> Iterator[dict]:
            for batch in batches:
                names = batch.schema.names
                for i in range(batch.num_rows):
                    yield {n: batch.column(j)[i].as_py() for j, n in enumerate(names)}

        for row in rows(dicts()):
            held.append(row)
            if len(held) >= size:
                yield flush()
                held.clear()
        if held:
            yield flush()

    return df.mapInArrow(run, fields)
