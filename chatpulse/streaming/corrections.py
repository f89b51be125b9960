"""The 10-minute series as a stream that corrects itself.

Each micro-batch stores what it adds to each bucket. A bucket is announced by the batch that closes
it, and again by every later batch that adds to it, with counts over all that is stored for it. No
state is kept in memory, so a record may be late by any time. A retried batch overwrites its own
files, and nothing depends on how the stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.timefmt import bucket_start
from chatpulse.sinks.batches import write_batch
from chatpulse.sinks.paths import exists

MINUTES = 10
PART_SCHEMA = "bucket_start timestamp, message string, n bigint, newest timestamp, day date, batch_id int"
SERIES_SCHEMA = "bucket_start timestamp, unique_messages bigint, scored bigint, batch_id int"


def _announce(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """bucket_start, unique_messages, scored of the closed buckets that this batch closed or changed."""
    parts = spark.read.schema(PART_SCHEMA).parquet(f"{out}/parts").where(F.col("batch_id") <= batch_id)
    newest = parts.agg(F.max("newest").alias("now"), F.max(F.when(F.col("batch_id") < batch_id, F.col("newest"))).alias("before")).first()
    if newest.now is None:
        return parts.select("bucket_start", F.lit(0).alias("unique_messages"), F.lit(0).alias("scored")).limit(0)
    until = lambda time: F.lit(time) - F.expr(f"INTERVAL {2 * MINUTES} MINUTES")  # the last start of a closed bucket
    due = F.col("batch_id") == batch_id
    if newest.before is not None:
        due = due | (F.col("bucket_start") > until(newest.before))
    else:
        due = F.lit(True)
    buckets = parts.where(due & (F.col("bucket_start") <= until(newest.now))).select("day", "bucket_start").distinct()
    # A text that came in several batches has a row of each.
    texts = parts.join(buckets, ["day", "bucket_start"], "left_semi").groupBy("bucket_start", "message").agg(F.sum("n").alias("n"))
    return texts.groupBy("bucket_start").agg(F.count("message").alias("unique_messages"),
                                             F.coalesce(F.sum(F.when(F.col("message").isNotNull(), F.col("n"))), F.lit(0)).alias("scored"))


def start_corrected_series(topic_stream: DataFrame, records: Callable[[DataFrame], DataFrame], out: str, available_now: bool = True) -> StreamingQuery:
    """Announce buckets below `<out>/announced`. `records` turns topic records into rows with event_time
    and message. Started again on the same `out`, the stream goes on where it stopped."""
    def each(batch: DataFrame, batch_id: int) -> None:
        timed = records(batch).where("event_time IS NOT NULL").withColumn("bucket_start", bucket_start("event_time", MINUTES))
        parts = timed.groupBy("bucket_start", "message").agg(F.count("*").alias("n"), F.max("event_time").alias("newest"))
        write_batch(parts.withColumn("day", F.to_date("bucket_start")), f"{out}/parts", batch_id, partition_cols=["day"])
        write_batch(_announce(batch.sparkSession, out, batch_id), f"{out}/announced", batch_id)

    writer = topic_stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_series(spark: SparkSession, out: str) -> DataFrame:
    """bucket_start, unique_messages, scored: the last announcement of every bucket."""
    if not exists(spark, f"{out}/announced"):
        return spark.createDataFrame([], SERIES_SCHEMA).drop("batch_id")
    rows = spark.read.schema(SERIES_SCHEMA).parquet(f"{out}/announced")
    last = rows.groupBy("bucket_start").agg(F.max_by(F.struct("unique_messages", "scored"), "batch_id").alias("last"))
    return last.select("bucket_start", "last.*")
