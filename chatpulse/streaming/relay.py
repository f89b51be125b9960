"""The relay as a stream: JSON-lines chat records landing in a folder are published to the
topic as keyless JSON messages.

New files in the landing folder arrive as new micro-batches. With a broker the records go to
Kafka through Spark's Kafka sink; without one they are appended as (key, value) Parquet files
by the file sink, whose log makes the output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatpulse.operators.capture import encode_records
from chatpulse.operators.payload import RECORD_SCHEMA


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing_dir)


def start_relay_stream(spark: SparkSession, landing_dir: str, checkpoint: str, topic_dir: str | None = None,
                       bootstrap_servers: str | None = None, topic: str = "chat-messages",
                       available_now: bool = True) -> StreamingQuery:
    encoded = encode_records(landing_stream(spark, landing_dir))
    writer = encoded.writeStream.option("checkpointLocation", checkpoint)
    if bootstrap_servers:
        writer = (writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", topic))
    else:
        writer = writer.format("parquet").option("path", topic_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
