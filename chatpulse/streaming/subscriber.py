"""Reading the scored topic so that every message counts once, however often it was published.

Messages carry the position of the topic record they were made from. Each micro-batch stores what it
received in its own folder, which a retry overwrites, so a restart adds no copies either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.operators.capture import header_position
from chatpulse.sinks.batches import write_batch
from chatpulse.sinks.paths import exists

MESSAGE_SCHEMA = "key binary, value binary, headers array<struct<key: string, value: binary>>"
RECORD_SCHEMA = "username string, message string, timestamp string, channel string, sentiment_score float"
RECEIVED_SCHEMA = "partition int, offset bigint, value binary, copies bigint"


def message_files_stream(spark: SparkSession, path: str) -> DataFrame:
    """Messages published as files, as a stream. From Kafka, set includeHeaders on the reader."""
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(path)


def _once(rows: DataFrame) -> DataFrame:
    return rows.groupBy("partition", "offset").agg(F.max("value").alias("value"), F.sum("copies").alias("copies"))


def start_subscriber(messages: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Store the received messages below `<out>/received`. Those without a position are left out: they
    don't come from the scoring service."""
    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(header_position().alias("at"), "value").where("at IS NOT NULL")
        write_batch(_once(rows.select("at.*", "value", F.lit(1).alias("copies"))), f"{out}/received", batch_id)

    writer = messages.writeStream.foreachBatch(each).option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def received_records(spark: SparkSession, out: str) -> DataFrame:
    """One row per topic position: partition, offset, the record's fields with its score, and copies,
    the number of messages that came for it."""
    rows = spark.read.schema(RECEIVED_SCHEMA).parquet(f"{out}/received") if exists(spark, f"{out}/received") else spark.createDataFrame([], RECEIVED_SCHEMA)
    return _once(rows).select("partition", "offset", F.from_json(F.col("value").cast("string"), RECORD_SCHEMA).alias("r"), "copies").select(
        "partition", "offset", "r.*", "copies")
