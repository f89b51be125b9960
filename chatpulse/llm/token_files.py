"""Token-id files: a corpus as Parquet list columns that can be read in parts.

Documents are written in ascending order of doc_id. The id lists are dictionary-encoded, the
numeric columns delta-encoded; row groups and pages are kept small and carry indexes, so a
reader fetches one document's ids, or only the lengths, without reading the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatpulse.llm.corpus import map_arrow, small_batches, texts
from chatpulse.llm.tokens import encode_words, load_encoder, tokenizer_text

FORMAT = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true",
          "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#shard_start": "false"}
SCHEMA = "doc_id long, shard long, shard_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode each document's whole text, close it with `end_id` and write the ids to `path`.

    Each output file (shard) holds a range of doc_ids in ascending order; shards are numbered in
    that order. `shard_start` counts the ids before a document in its shard. A null text counts
    as empty and yields only the end id; rows that repeat a doc_id are written one after the
    other, null doc_ids come first. An empty table gives a table without rows."""
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(tokenizer_text(tokenizer_file))

    def encode(batches):
        from pyspark import TaskContext

        shard, start = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches):
            ids, offsets = encode_words(load_encoder(model.value), batch.column("text"), end_id)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.full(batch.num_rows, shard)),
                pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))],
                names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])
            start += int(offsets[-1])

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(encode, SCHEMA).write.options(**FORMAT)
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents' ids with `start`, the number of ids of all documents before each one.

    A selection of columns or a filter on doc_id reads only those parts of the files."""
    files = spark.read.schema(SCHEMA).parquet(path)
    # One row for each shard, and at most spark.sql.shuffle.partitions shards: small at any corpus size.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_offset")))
    return files.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_offset") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace each row's `ids` by ids_crc32, the CRC-32 of the ids as little-endian 32-bit numbers."""
    def checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("ids")
        data, at = memoryview(lists.values.to_numpy().astype("<u4", copy=False)), lists.offsets.to_pylist()
        found = [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())],
                                          names=[*batch.schema.names[:-1], "ids_crc32"])
    return map_arrow(tokens.select("doc_id", "start", "n_tokens", "ids"), checksums,
                     "doc_id long, start long, n_tokens long, ids_crc32 long")
