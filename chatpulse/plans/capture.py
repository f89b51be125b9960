"""Capture jobs: raw chat client events to chat records, the relay's encoding, and the
end-to-end toxicity answer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions.bands import band
from chatpulse.operators.capture import (EVENT_COLUMNS, EVENT_HEADER, accepted_records, candidates, classify,
                                         encode_records, once_per_event, rejected_events)
from chatpulse.plans.scoring import load_lexicon
from chatpulse.operators.polarity import with_polarity
from chatpulse.session import ensure_utc, work_dir
from chatpulse.sinks import snapshots
from chatpulse.sinks.batches import batch_folder, write_batch
from chatpulse.sinks.keyed_store import read_manifest, read_store, upsert
from chatpulse.sources.landing import read_landing, write_landing
from chatpulse.sources.tables import read_table

log = logging.getLogger(__name__)


class CaptureMismatch(RuntimeError):
    """Accepted plus rejected events did not add up to the candidates."""


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return classify(candidates(read_table(spark, data_dir, "chat_events"),
                               read_table(spark, data_dir, "channels")))


def run_capture(classified: DataFrame, landing_dir: str, quarantine_dir: str) -> dict:
    """Write accepted records as JSON lines and rejected events with their reason, and check
    that accepted plus rejected equals the candidates.

    Counts are taken with observations while the two outputs are written, so the check costs
    no extra pass over the events.
    """
    seen_a, kept = Observation("candidates_a"), Observation("accepted")
    seen_r, dropped = Observation("candidates_r"), Observation("rejected")
    n = F.count(F.lit(1)).alias("n")
    write_landing(accepted_records(classified.observe(seen_a, n)).observe(kept, n), landing_dir)
    rejected_events(classified.observe(seen_r, n)).observe(dropped, n).write.mode("overwrite").parquet(
        quarantine_dir)
    counts = {"candidates": seen_a.get["n"], "accepted": kept.get["n"], "rejected": dropped.get["n"]}
    if counts["accepted"] + counts["rejected"] != counts["candidates"] or seen_r.get["n"] != counts["candidates"]:
        raise CaptureMismatch(str(counts))
    log.info("capture: %s", counts)
    return counts


def capture_chat_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Captured chat records (username, message, timestamp, channel) of the tracked channels,
    read back from the JSON-lines landing folder; rejected events go to the quarantine."""
    out = out_dir or work_dir(spark, "capture")
    run_capture(_classified(spark, data_dir), f"{out}/landing", f"{out}/quarantine")
    return read_landing(spark, f"{out}/landing")


CAPTURE_SQL = """
WITH c AS (SELECT e.*, ch.channel AS registry_channel
           FROM chat_events e JOIN channels ch ON lower(e.target) = lower(ch.channel)
           WHERE e.event_type = 'pubmsg' AND ch.tracked)"""

CAPTURE_CHAT_EVENTS_SQL = CAPTURE_SQL + """
SELECT CASE WHEN strpos(source, '!') > 0 THEN source[1:strpos(source, '!') - 1] ELSE source END
         AS username,
       arguments[1] AS message,
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(received_at) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(epoch_us(received_at) % 1000000 AS VARCHAR), 6, '0') END
         AS timestamp,
       registry_channel AS channel
FROM c WHERE source IS NOT NULL AND arguments IS NOT NULL AND len(arguments) > 0"""


def reject_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public events to tracked channels that cannot become a chat record, with the reason."""
    return rejected_events(_classified(spark, data_dir))


REJECT_BAD_EVENTS_SQL = CAPTURE_SQL + """
SELECT event_type, source, target, arguments, received_at,
       CASE WHEN source IS NULL THEN 'no_source' ELSE 'no_body' END AS reject_reason
FROM c WHERE source IS NULL OR arguments IS NULL OR len(arguments) = 0"""


def publish_records(spark: SparkSession, landing_dir: str, topic_dir: str | None = None,
                    bootstrap_servers: str | None = None, topic: str = "chat-messages") -> DataFrame | None:
    """Publish the landing folder's records as keyless JSON messages.

    With a broker, the records go to Kafka; without one they are written as files of
    (key, value) under `topic_dir` and returned read back.
    """
    encoded = encode_records(read_landing(spark, landing_dir))
    if bootstrap_servers:
        (encoded.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return None
    encoded.write.mode("overwrite").parquet(topic_dir)
    return spark.read.parquet(topic_dir)


def publish_chat_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Capture the events, then encode every accepted record as the relay publishes it."""
    out = out_dir or work_dir(spark, "publish")
    run_capture(_classified(spark, data_dir), f"{out}/landing", f"{out}/quarantine")
    return publish_records(spark, f"{out}/landing", f"{out}/topic")


def publish_lost(spark: SparkSession, out: str, events: DataFrame, bootstrap_servers: str | None = None,
                 topic: str = "chat-messages") -> int:
    """Publish the events that the relay never took and that no earlier run on `out` published, as
    keyless JSON messages; returns how many.

    `<out>/published` keeps the ids of published events. A run writes its messages below `<out>/topic`
    first, in a folder numbered by the version of these ids, so a run repeated after a failure replaces
    its own files. With brokers the same messages go to Kafka; a failure after that sends them again,
    and readers know them by their event-id header."""
    ledger = f"{out}/published"
    lost, done = events.where("taken = 0"), read_store(spark, ledger)
    if done is not None:
        lost = lost.join(done, "event_id", "left_anti")
    if lost.isEmpty():
        return 0
    version = (read_manifest(spark, ledger) or {"version": 0})["version"]
    header = F.struct(F.lit(EVENT_HEADER).alias("key"), F.encode(F.col("event_id").cast("string"), "UTF-8").alias("value"))
    write_batch(encode_records(lost, keep=("event_id",)).withColumn("headers", F.array(header)), f"{out}/topic", version)
    messages = spark.read.parquet(batch_folder(f"{out}/topic", version))
    if bootstrap_servers:
        (messages.select("key", "value", "headers").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
    upsert(spark, ledger, messages.select("event_id"), ["event_id"], buckets=16)
    return messages.count()


def capture_each_event_once(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            bootstrap_servers: str | None = None) -> DataFrame:
    """One chat record per chat event, however often reconnects delivered it, with the number of its
    deliveries that the relay took. Messages that it never took are published, and deliveries
    that can't become a record go to `<out>/quarantine` with the reason."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "capture_each_event_once")
    classified = classify(candidates(read_table(spark, data_dir, "event_deliveries"), read_table(spark, data_dir, "channels")))
    snapshots.replace(spark, f"{out}/quarantine", classified.where("reject_reason IS NOT NULL").select(
        "delivery_id", "event_id", *EVENT_COLUMNS, "relay_status", "reject_reason"))
    events = snapshots.replace(spark, f"{out}/events", once_per_event(classified))
    log.info("published %d lost messages", publish_lost(spark, out, events, bootstrap_servers))
    return events


CAPTURE_EACH_EVENT_ONCE_SQL = """
WITH c AS (SELECT e.*, ch.channel AS registry_channel,
                  row_number() OVER (PARTITION BY event_id ORDER BY received_at, delivery_id) AS nr,
                  count(*) FILTER (WHERE relay_status < 400) OVER (PARTITION BY event_id) AS taken
           FROM event_deliveries e JOIN channels ch ON lower(e.target) = lower(ch.channel)
           WHERE e.event_type = 'pubmsg' AND ch.tracked
             AND e.source IS NOT NULL AND e.arguments IS NOT NULL AND len(e.arguments) > 0)
SELECT event_id, split_part(source, '!', 1) AS username, arguments[1] AS message,
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(received_at) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(epoch_us(received_at) % 1000000 AS VARCHAR), 6, '0') END
         AS timestamp,
       registry_channel AS channel, taken
FROM c WHERE nr = 1"""


def chat_toxicity_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic is the chat: capture the events, score every record's message with the
    lexicon and report records, share and mean polarity per band."""
    records = accepted_records(_classified(spark, data_dir))
    scored = with_polarity(records, "message", load_lexicon(spark, data_dir), "s")
    per = scored.groupBy(band("s").alias("band")).agg(F.count(F.lit(1)).alias("n"),
                                                      F.avg("s").alias("mean_score"))
    everything = Window.partitionBy()
    return (per.withColumn("share", F.col("n") / F.sum("n").over(everything))
            .filter(F.col("band").isNotNull()).select("band", "n", "share", "mean_score"))
