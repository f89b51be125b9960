"""Distinct counts over long periods from small stored summaries of each 10-minute bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators.stored import stored_messages, with_time
from chatpulse.session import ensure_utc, work_dir
from chatpulse.sinks import keyed_store
from chatpulse.sources.tables import read_table

#: 2^13 registers: a standard error of about 1.2%, and at most 8 KB for a busy bucket.
SKETCH_BITS = 13


def add_to_summaries(spark: SparkSession, root: str, messages: DataFrame) -> None:
    """Count the texts of `messages` (bucket_start, message) into the summaries stored below `root`,
    one HyperLogLog sketch for each bucket. Only the buckets that the messages lie in are read or
    written; adding a message again changes no estimate."""
    text = F.when(F.col("message").isNotNull(), F.xxhash64("message"))  # sketches ignore empty strings
    new = messages.groupBy("bucket_start").agg(F.hll_sketch_agg(text, F.lit(SKETCH_BITS)).alias("sketch")).persist()
    try:
        old = keyed_store.read_store(spark, root, new)
        both = new if old is None else new.unionByName(old).groupBy("bucket_start").agg(F.hll_union_agg("sketch").alias("sketch"))
        keyed_store.upsert(spark, root, both, ["bucket_start"], buckets=16)
    finally:
        new.unpersist()


def unique_messages_by_period(summaries: DataFrame) -> DataFrame:
    """period ('hour' or 'day'), period_start and unique_messages, from the stored summaries alone."""
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.date_trunc(p, "bucket_start").alias("period_start")) for p in ("hour", "day"))))
    return summaries.select(periods.alias("p"), "sketch").groupBy("p.period", "p.period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("unique_messages"))


def unique_messages_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct message texts per UTC hour and day. With a fixed `out_dir` the summaries grow
    with each run, and messages added before may be gone from the table by then."""
    ensure_utc(spark)
    root = f"{out_dir or work_dir(spark, 'unique_messages')}/summaries"
    messages = with_time(stored_messages(read_table(spark, data_dir, "sentiment_docs"), "message", "timestamp")).where("event_time IS NOT NULL")
    add_to_summaries(spark, root, messages.select("bucket_start", "message"))
    return unique_messages_by_period(keyed_store.read_store(spark, root))
