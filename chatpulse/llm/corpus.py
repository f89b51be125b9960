"""What the corpus operators share: reading texts, shared intermediate tables, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatpulse.session import work_dir


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns the operators need, as doc_id and text; a null text becomes empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def written(df: DataFrame, job: str, **options) -> DataFrame:
    """Write `df` below the shared folder and return it read back. What follows starts from the
    files, so a lost executor costs only its own tasks."""
    path = work_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], text_bytes: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each has about `text_bytes` of data: what a task derives from a
    text takes many times its memory. A longer row comes alone."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * text_bytes / max(batch.nbytes, text_bytes)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType,
              text_bytes: int = 12 << 20) -> DataFrame:
    """Apply a function from one Arrow batch to another to every row of `df`, in small batches."""
    return df.mapInArrow(lambda batches: map(function, small_batches(batches, text_bytes)), schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and the offsets of its rows in them."""
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def take_ragged(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the slices values[offsets[r]:offsets[r + 1]] for r in `rows`; also the offsets of the result."""
    lengths = np.diff(offsets)[rows]
    out = np.zeros(len(rows) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    kind = np.int32 if max(out[-1], len(values)) < 2**31 else np.int64
    index = np.repeat((offsets[:-1][rows] - out[:-1]).astype(kind), lengths)
    index += np.arange(out[-1], dtype=kind)
    return values[index], out
