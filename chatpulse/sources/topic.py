"""The chat message topic as a stream or a batch.

On a cluster the topic is a Kafka topic read with Spark's Kafka source (the
spark-sql-kafka package on the classpath). The same records exported as Parquet files with the
Kafka source's columns (topic, partition, offset, timestamp, timestampType, key, value) are
read as a file stream, which is how the jobs run without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.sources.tables import SCHEMAS, read_stream_table, read_table

#: What one micro-batch of a scoring stream reads at most, so that a backlog doesn't come at once.
BATCH_BYTES, BATCH_OFFSETS = 64 << 30, 200_000_000

TOPIC_COLUMNS = tuple(f.name for f in SCHEMAS["topic_records"].fields)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                       options: dict | None = None) -> DataFrame:
    """Stream `topic` from Kafka, from the earliest offset on first start by default.

    Records that expired before they were read stop the stream with an error, unless `options`
    sets failOnDataLoss to false."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*TOPIC_COLUMNS)


def file_topic_stream(spark: SparkSession, folder: str, name: str = "topic_records",
                      max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream topic records exported as Parquet files named `<name>.parquet` in `folder`."""
    return read_stream_table(spark, folder, name, max_files_per_trigger, max_bytes_per_trigger).select(*TOPIC_COLUMNS)


def topic_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic records from Parquet files matching `path` (a folder or a glob)."""
    reader = spark.readStream.schema(SCHEMAS["topic_records"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*TOPIC_COLUMNS)


def file_topic_batch(spark: SparkSession, folder: str, name: str = "topic_records") -> DataFrame:
    return read_table(spark, folder, name).select(*TOPIC_COLUMNS)
