"""Dashboard totals kept current as scored records stream in, late records included.

Every micro-batch writes its partial counts (records per band, per username and per word) to
its own batch folder, overwriting it on a retry. The dashboard sums the partials and takes the
top lists at read time, so the result equals the batch computation over the same records
however the stream was split into batches, stopped or restarted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.bands import band
from chatpulse.functions.text import words
from chatpulse.operators.topk import top_k
from chatpulse.sinks import snapshots
from chatpulse.sinks.snapshots import folded_upto
from chatpulse.sinks.paths import exists
from chatpulse.sinks.batches import write_batch

BAND, CHATTER, KEYWORD = "band", "chatter", "keyword"
PARTIAL_SCHEMA = "chart string, item string, n bigint"


def partial_counts(records: DataFrame, score_col: str = "sentiment_score") -> DataFrame:
    """chart, item, n for one set of records: bands, usernames and words."""
    # Null bands are kept here and dropped when the partials are read: filtering on the band
    # would be pushed below the scoring projection and score every row again.
    bands = (records.select(band(score_col).alias("item"))
             .groupBy("item").agg(F.count(F.lit(1)).alias("n")).withColumn("chart", F.lit(BAND)))
    users = (records.filter(F.col("username").isNotNull()).groupBy(F.col("username").alias("item"))
             .agg(F.count(F.lit(1)).alias("n")).withColumn("chart", F.lit(CHATTER)))
    kws = (records.select(F.explode(words("message")).alias("item")).groupBy("item")
           .agg(F.count(F.lit(1)).alias("n")).withColumn("chart", F.lit(KEYWORD)))
    return bands.unionByName(users).unionByName(kws).select("chart", "item", "n")


def start_dashboard_stream(topic_stream: DataFrame, score: Callable[[DataFrame], DataFrame], partials_root: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write partial counts of every micro-batch. `score` turns topic records into accepted scored
    records; they are kept while the three charts are counted, so each is scored once."""

    def each(batch: DataFrame, batch_id: int) -> None:
        records = score(batch).select("username", "message", "sentiment_score").persist()
        try:
            write_batch(partial_counts(records), partials_root, batch_id)
        finally:
            records.unpersist()

    writer = topic_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dashboard_from_partials(partials: DataFrame, chatters: int = 100, keywords: int = 10) -> DataFrame:
    """chart, item, n, rank: band totals (rank null), the top chatters and the top words."""
    totals = (partials.filter(F.col("item").isNotNull())
              .groupBy("chart", "item").agg(F.sum("n").cast("bigint").alias("n")))
    bands = totals.filter(F.col("chart") == BAND).withColumn("rank", F.lit(None).cast("int"))
    top_users = top_k(totals.filter(F.col("chart") == CHATTER), "item", "n", chatters)
    top_words = top_k(totals.filter(F.col("chart") == KEYWORD), "item", "n", keywords)
    cols = ["chart", "item", "n", "rank"]
    return bands.select(*cols).unionByName(top_users.select(*cols)).unionByName(top_words.select(*cols))


def _batches(spark: SparkSession, partials_root: str) -> DataFrame:
    """Per-batch partials with their batch_id; the root holds only batch_id=N folders."""
    if not exists(spark, partials_root):
        return spark.createDataFrame([], PARTIAL_SCHEMA + ", batch_id int")
    return spark.read.parquet(partials_root).select("chart", "item", "n", "batch_id")


def read_partials(spark: SparkSession, partials_root: str, compacted_root: str | None = None) -> DataFrame:
    """All partial counts: the latest compacted snapshot (if any) plus the batches after it.
    The batch_id filter prunes the folders already folded into the snapshot."""
    batches = _batches(spark, partials_root)
    snap = snapshots.read_current(spark, compacted_root) if compacted_root else None
    if snap is None:
        return batches.select("chart", "item", "n")
    upto = folded_upto(snap)
    newer = batches.filter(F.col("batch_id") > upto).select("chart", "item", "n")
    return snap.select("chart", "item", "n").unionByName(newer)


def compact_partials(spark: SparkSession, partials_root: str, compacted_root: str) -> DataFrame:
    """Fold every batch written so far into a new snapshot of summed counts, so reads of a
    long-running stream touch one snapshot and the few batches written since. Batch folders
    stay in place; the snapshot records the last batch it includes (`upto`), and batches
    written while it runs have larger ids, so they are read later and never twice."""
    batches = _batches(spark, partials_root)
    upto = batches.agg(F.max("batch_id")).first()[0]
    snap = snapshots.read_current(spark, compacted_root)
    if upto is None:
        return read_partials(spark, partials_root, compacted_root)
    since = folded_upto(snap) if snap is not None else -1
    if since is not None and since >= upto:
        return read_partials(spark, partials_root, compacted_root)
    folded = batches.filter((F.col("batch_id") > since) & (F.col("batch_id") <= upto)).select("chart", "item", "n")
    if snap is not None:
        folded = snap.select("chart", "item", "n").unionByName(folded)
    summed = (folded.groupBy("chart", "item").agg(F.sum("n").cast("bigint").alias("n"))
              .withColumn("upto", F.lit(upto)))
    snapshots.replace(spark, compacted_root, summed)
    return read_partials(spark, partials_root, compacted_root)
