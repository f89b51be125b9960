"""Readers for the stored tables: one Parquet dataset per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chatpulse.session import share_package
from chatpulse.sinks.paths import is_folder

# Schemas of the tables the jobs read. Reading with an explicit schema skips inference and
# lets the Parquet scan prune columns and push filters.
SCHEMAS: dict[str, T.StructType] = {
    "chat_events": T.StructType([
        T.StructField("event_type", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("arguments", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "event_deliveries": T.StructType([
        T.StructField("delivery_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("arguments", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("relay_status", T.IntegerType()),
    ]),
    "topic_records": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]),
    "sentiment_docs": T.StructType([
        T.StructField("doc_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sentiment_score", T.FloatType()),
    ]),
    "moderation_labels": T.StructType([
        T.StructField("doc_id", T.StringType()),
        T.StructField("moderator", T.StringType()),
        T.StructField("toxic", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]),
    "lexicon": T.StructType([
        T.StructField("token", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("weight", T.IntegerType()),
    ]),
    "channels": T.StructType([
        T.StructField("channel", T.StringType()),
        T.StructField("tracked", T.BooleanType()),
        T.StructField("lang", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its known schema."""
    share_package(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table `name` as a file stream: files that appear in the table's folder arrive as new
    data. A table stored as one file is streamed from the folder that holds it. One of the limits
    may bound a micro-batch; a larger file comes alone."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
