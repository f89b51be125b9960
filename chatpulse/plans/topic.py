"""Topic jobs: parsing payloads, data-quality reports, the console tee and batch backfills of
the document store."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators.payload import NO_FIELDS, RECORD_FIELDS, parse_payload, unwrapped, with_event_time
from chatpulse.operators.running import running_max_before
from chatpulse.plans.scoring import load_lexicon
from chatpulse.session import ensure_utc, work_dir
from chatpulse.sinks import keyed_store
from chatpulse.sinks.batches import write_batch
from chatpulse.sinks.console import print_lines
from chatpulse.sources.topic import file_topic_batch, file_topic_stream
from chatpulse.streaming.scoring import (KEY_COLUMNS, STORE_COLUMNS, accepted, rejected,
                                         score_records)


def parse_chat_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record parsed into the four record fields, with a reject reason or null."""
    parsed = parse_payload(file_topic_batch(spark, data_dir))
    return parsed.select(*KEY_COLUMNS, *RECORD_FIELDS, "reject_reason")


def payload_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records accepted and rejected per reason."""
    parsed = parse_payload(file_topic_batch(spark, data_dir).select("value"))
    return (parsed.groupBy(F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n")))


# Lag classes, half-open, in seconds: (name, lower bound, upper bound).
LAG_CLASSES = (
    ("negative", None, 0),
    ("under_1m", 0, 60),
    ("1m_10m", 60, 600),
    ("10m_1h", 600, 3600),
    ("1h_6h", 3600, 21600),
    ("6h_plus", 21600, None),
)


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long records took from receipt to the topic, per lag class, to size the watermark."""
    ensure_utc(spark)
    parsed = with_event_time(parse_payload(file_topic_batch(spark, data_dir).select("timestamp", "value")
                                           .withColumnRenamed("timestamp", "broker_time")))
    timed = parsed.filter(F.col("reject_reason").isNull() & F.col("event_time").isNotNull())
    lag = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    cls = None
    for name, lo, hi in LAG_CLASSES:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("lag") >= lo)
        if hi is not None:
            cond = cond & (F.col("lag") < hi)
        cls = F.when(cond, F.lit(name)) if cls is None else cls.when(cond, F.lit(name))
    return (timed.withColumn("lag", lag).groupBy(cls.alias("lag_class"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("lag").alias("max_lag_seconds")))


def debug_tee(spark: SparkSession, data_dir: str, out_dir: str | None = None, console: bool = True) -> DataFrame:
    """Pass parsed topic records through unchanged while copying every one to readable output.

    The topic is read as a stream. Each micro-batch's accepted records are written to the
    pass-through folder (Parquet) and, by the executors, to a readable JSON-lines copy under
    `<out>/readable`; with `console`, they also print that copy to their own logs. Returns the pass-through records.
    """
    out = out_dir or work_dir(spark, "debug_tee")
    cols = [*KEY_COLUMNS, *RECORD_FIELDS]

    def each(batch: DataFrame, batch_id: int) -> None:
        records = batch.filter(F.col("reject_reason").isNull()).select(*cols)
        write_batch(records, f"{out}/records", batch_id)
        passed = spark.read.parquet(f"{out}/records/batch_id={batch_id}")
        write_batch(passed, f"{out}/readable", batch_id, fmt="json", options={"ignoreNullFields": "false"})
        if console:
            print_lines(spark.read.text(f"{out}/readable/batch_id={batch_id}"))

    query = (parse_payload(file_topic_stream(spark, data_dir)).writeStream.foreachBatch(each)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/records").select(*cols)


def backfill(spark: SparkSession, topic: DataFrame, store_root: str, quarantine_root: str, lexicon) -> DataFrame:
    """Score a batch of topic records and merge them into the store on (partition, offset);
    rejected records are merged into the quarantine the same way. Idempotent; only the buckets of
    the stores that hold one of the records are rewritten.

    Both upserts read the scored records more than once, so they are persisted for the run: the topic is scanned and parsed once. A lost
    executor's blocks are recomputed from the topic.
    """
    scored = score_records(topic, lexicon).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        keyed_store.upsert(spark, quarantine_root, rejected(scored), KEY_COLUMNS)
        merged = keyed_store.upsert(spark, store_root, accepted(scored).select(*STORE_COLUMNS), KEY_COLUMNS)
    finally:
        scored.unpersist()
    return merged


def backfill_store_from_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the document store from the topic as a batch, twice in a row; the second run
    replaces every key with the same row, so the store is unchanged by reruns."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "backfill")
    lexicon = load_lexicon(spark, data_dir)
    for _ in range(2):
        result = backfill(spark, file_topic_batch(spark, data_dir), f"{out}/store", f"{out}/quarantine", lexicon)
    return result


def replay_wrapped(spark: SparkSession, store_root: str, quarantine_root: str, lexicon) -> DataFrame:
    """Move the quarantined records that only a `json_payload` field around them made unreadable to the
    store, scored like all others, and return them. What can't be read without it either stays."""
    waiting = keyed_store.read_store(spark, quarantine_root).where(F.col("reason") == NO_FIELDS)
    # Kept before they are scored: the scorer refers to the payload many times over.
    inner = unwrapped(waiting).persist(StorageLevel.MEMORY_AND_DISK)
    scored = score_records(inner, lexicon)
    recovered = accepted(scored).select(*STORE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # In this order, a run that stops half way leaves every record in one of them at least.
        keyed_store.upsert(spark, store_root, recovered, KEY_COLUMNS)
        keyed_store.remove(spark, quarantine_root, recovered)
        return keyed_store.read_store(spark, store_root, recovered.select(*KEY_COLUMNS))
    finally:
        recovered.unpersist()
        inner.unpersist()


def recover_wrapped_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the store from the topic, then recover the records that the relay had wrapped in another
    object. Returns the recovered ones; a second run on the same `out_dir` adds nothing."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "recover_wrapped")
    lexicon = load_lexicon(spark, data_dir)
    backfill(spark, file_topic_batch(spark, data_dir), f"{out}/store", f"{out}/quarantine", lexicon)
    return replay_wrapped(spark, f"{out}/store", f"{out}/quarantine", lexicon)


WATERMARK_SECONDS = 600


def late_records_by_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel (lower-cased) and UTC day of event time: accepted records with an event
    time, how many arrived late and the largest lateness in seconds.

    A record is late when its event time is more than 10 minutes below the newest event time
    among records with an earlier broker timestamp: the records a 10-minute watermark drops.
    The newest earlier event time is a running maximum over one row per broker timestamp, taken
    within hours and over the hours, so no task orders the whole topic or a burst of records.
    The topic is parsed once; what is needed of each record is written and read again.
    """
    ensure_utc(spark)
    topic = file_topic_batch(spark, data_dir).select("timestamp", "value").withColumnRenamed(
        "timestamp", "broker_time")
    parsed = (with_event_time(parse_payload(topic))
              .filter(F.col("reject_reason").isNull() & F.col("event_time").isNotNull())
              .select(F.unix_micros("broker_time").alias("broker_us"), "event_time", "channel"))
    path = work_dir(spark, "late_records")
    parsed.write.parquet(path)
    recs = spark.read.schema(parsed.schema).parquet(path)
    arrivals = recs.groupBy("broker_us").agg(F.max("event_time").alias("newest"))
    before = running_max_before(arrivals, "broker_us", "newest", "before", F.floor(F.col("broker_us") / 3_600_000_000))
    lateness = (F.unix_micros("before") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    flagged = (recs.join(before.select("broker_us", "before"), "broker_us")
               .withColumn("lateness", lateness)
               .withColumn("late", F.coalesce(F.col("lateness") > WATERMARK_SECONDS, F.lit(False))))
    return (flagged.groupBy(F.lower("channel").alias("channel"), F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("late"), 1)).alias("late"),
                 F.max(F.when(F.col("late"), F.col("lateness"))).alias("max_late_seconds")))
