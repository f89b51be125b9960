"""Toxic incidents in chat channels, reported while they last.

An incident is a run of toxic records of one channel, each at most ten minutes after the one before.
Each micro-batch stores its toxic records and reports every incident that they belong to, with figures
over all that is stored of it. Incidents only grow: a late record may lengthen one or join two, and the
new report then covers the older ones in time. So the present incidents are the reports that no newer
one covers, and it doesn't matter how the stream is cut into batches. A retried batch overwrites its own
files. No state is kept in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.bands import TOXIC, band
from chatpulse.functions.records import channel_key
from chatpulse.functions.timefmt import bucket_start
from chatpulse.sinks.batches import write_batch
from chatpulse.sinks.paths import exists

MINUTES = 10
GAP = f"INTERVAL {MINUTES} MINUTES"
PART_SCHEMA = "channel string, event_time timestamp, username string, sentiment_score float, day date, batch_id int"
REPORT_SCHEMA = "channel string, started_at timestamp, ended_at timestamp, toxic_n bigint, users bigint, worst_score float, batch_id int"
EARLIER = (Window.unboundedPreceding, -1)


def toxic_records(scored: DataFrame) -> DataFrame:
    """channel (lower case), event_time, username, sentiment_score and day of the toxic records that
    have a time and a channel."""
    return scored.where((band("sentiment_score") == TOXIC) & F.col("event_time").isNotNull() & F.col("channel").isNotNull()).select(
        channel_key("channel").alias("channel"), "event_time", "username", "sentiment_score", F.to_date("event_time").alias("day"))


def _joined(spans: DataFrame) -> DataFrame:
    """channel, started_at, ended_at of the incidents that `spans` (the same columns and `new`) form
    together and that hold a new span."""
    order = Window.partitionBy("channel").orderBy("started_at", "ended_at")
    so_far = F.max("ended_at").over(order.rowsBetween(*EARLIER))
    begins = so_far.isNull() | (F.col("started_at") > so_far + F.expr(GAP))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("nr", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("channel", "nr").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                                 F.max("new").alias("new")).where("new").select("channel", "started_at", "ended_at")


def _report(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """The incidents that the batch began or changed; None if it has no toxic record."""
    parts = spark.read.schema(PART_SCHEMA).parquet(f"{out}/parts").where(F.col("batch_id") <= batch_id)
    new = parts.where(F.col("batch_id") == batch_id)
    # Records of one 10-minute bucket are always in one incident, so a channel has few spans to sort.
    spans = new.groupBy("channel", bucket_start("event_time", MINUTES).alias("bucket")).agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at")).drop("bucket").withColumn("new", F.lit(True))
    reach = spans.agg(F.min("started_at").alias("since"), F.max("ended_at").alias("until")).first()
    if reach.since is None:
        return None
    if exists(spark, f"{out}/reports"):
        near = spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/reports").where(
            (F.col("batch_id") < batch_id) & (F.col("ended_at") >= F.lit(reach.since) - F.expr(GAP)) & (F.col("started_at") <= F.lit(reach.until) + F.expr(GAP)))
        spans = spans.unionByName(near.select("channel", "started_at", "ended_at", F.lit(False).alias("new")))
    # A channel has at most 144 incidents a day, so each record is held against few of them.
    by_day = _joined(spans).withColumn("day", F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at"))))
    inside = parts.join(by_day, ["channel", "day"]).where("event_time BETWEEN started_at AND ended_at")
    users = inside.groupBy("channel", "started_at", "ended_at", "username").agg(F.count("*").alias("n"), F.min("sentiment_score").alias("worst"))
    return users.groupBy("channel", "started_at", "ended_at").agg(
        F.sum("n").alias("toxic_n"), F.count("username").alias("users"), F.min("worst").alias("worst_score"))


def start_incident_reports(topic_stream: DataFrame, records: Callable[[DataFrame], DataFrame], out: str, available_now: bool = True) -> StreamingQuery:
    """Report incidents below `<out>/reports`. `records` turns topic records into scored chat records.
    Started again on the same `out`, the stream goes on where it stopped."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(toxic_records(records(batch)), f"{out}/parts", batch_id, partition_cols=["day"])
        report = _report(batch.sparkSession, out, batch_id)
        if report is not None:
            write_batch(report, f"{out}/reports", batch_id)

    writer = topic_stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def present_incidents(spark: SparkSession, out: str) -> DataFrame:
    """channel, started_at, ended_at, toxic_n, users, worst_score: every incident as last reported."""
    if not exists(spark, f"{out}/reports"):
        return spark.createDataFrame([], REPORT_SCHEMA).drop("batch_id")
    reports = spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/reports")
    # Two reports either lie apart or one covers the other, which then comes first in this order.
    order = Window.partitionBy("channel").orderBy("started_at", F.desc("ended_at"), F.desc("batch_id"))
    covered = F.max("ended_at").over(order.rowsBetween(*EARLIER)) >= F.col("ended_at")
    return reports.withColumn("covered", covered).where("covered IS NULL OR NOT covered").drop("covered", "batch_id")
