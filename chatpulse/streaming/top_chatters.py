"""Top chatters maintained by a stateful streaming aggregation.

The running count per username lives in Spark's state store, partitioned by username across
the cluster. In update mode every micro-batch emits only the usernames whose count changed;
they are written to the batch's own folder. The current count of a user is the one written by
the latest batch that touched it, and the top list is taken from those at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.operators.topk import top_k
from chatpulse.sinks.batches import write_batch
from chatpulse.streaming.state import state_width


def start_chatter_counts(records_stream: DataFrame, updates_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    counts = (records_stream.filter(F.col("username").isNotNull())
              .groupBy("username").agg(F.count(F.lit(1)).alias("n")))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: write_batch(df, updates_root, bid))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_width(records_stream.sparkSession):
        return writer.start()


def current_counts(spark: SparkSession, updates_root: str) -> DataFrame:
    """username, n: the latest count written for every username."""
    updates = spark.read.parquet(updates_root)
    return updates.groupBy("username").agg(F.max_by("n", "batch_id").cast("bigint").alias("n"))


def top_chatters_from_updates(spark: SparkSession, updates_root: str, k: int = 100) -> DataFrame:
    return top_k(current_counts(spark, updates_root), "username", "n", k).select("rank", "username", "n")
