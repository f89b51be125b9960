"""Streaming jobs over the topic and the client events.

Each job reads its source as a stream, runs with a checkpoint in a fresh folder below the
shared checkpoint folder and, for these functions, processes everything available and stops
(trigger availableNow), then returns its output read back as a batch DataFrame. The same
`start_*` functions run continuously with another trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators.lexicon import Lexicon
from chatpulse.operators.payload import parse_payload, with_event_time
from chatpulse.plans.dashboard import DASHBOARD_CHARTS
from chatpulse.plans.scoring import load_lexicon
from chatpulse.session import ensure_utc, work_dir
from chatpulse.sources.landing import read_landing
from chatpulse.sources.tables import read_stream_table, read_table
from chatpulse.sources.topic import BATCH_BYTES, file_topic_stream
from chatpulse.streaming.capture import start_capture_stream
from chatpulse.streaming.corrections import latest_series, start_corrected_series
from chatpulse.streaming.dashboard import dashboard_from_partials, read_partials, start_dashboard_stream
from chatpulse.streaming.incidents import present_incidents, start_incident_reports
from chatpulse.streaming.scoring import (STORE_SCHEMA, accepted, read_quarantine, read_store, score_records,
                                         start_scoring_stream, with_record_id)
from chatpulse.streaming.service import publish_batch, start_chat_service
from chatpulse.streaming.top_chatters import start_chatter_counts, top_chatters_from_updates
from chatpulse.streaming.windows import (band_counts_series, closed_band_counts, start_append,
                                         unique_messages_series)


def run_scoring(topic_stream: DataFrame, lexicon, out: str) -> None:
    """Score every record available in the topic stream into `<out>/store` and
    `<out>/quarantine`, with its checkpoint in `<out>/checkpoint`; a second run on the same
    `out` continues where the checkpoint stopped."""
    query = start_scoring_stream(topic_stream, lexicon, f"{out}/store", f"{out}/quarantine",
                                 f"{out}/checkpoint")
    query.awaitTermination()


def _backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic in bounded micro-batches, for streams whose results don't depend on how it is split.
    Streams with a watermark read it whole: a batch in another order would make records late."""
    return file_topic_stream(spark, data_dir, max_bytes_per_trigger=BATCH_BYTES)


def score_topic_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The document store after the whole topic was read as a stream and scored."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "score_topic_stream")
    run_scoring(_backlog(spark, data_dir), load_lexicon(spark, data_dir), out)
    return read_store(spark, f"{out}/store")


def stream_reject_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every topic record the scoring stream could not parse, with the reason and raw bytes."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "stream_reject_quarantine")
    run_scoring(_backlog(spark, data_dir), load_lexicon(spark, data_dir), out)
    return read_quarantine(spark, f"{out}/quarantine")


def _accepted_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(parse_payload(file_topic_stream(spark, data_dir))).filter(F.col("reject_reason").isNull())


def _scored_stream(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Accepted scored records as a stream. A lexicon that can't be inlined needs joins, so the
    records are scored into a store first and streamed from there."""
    lexicon = load_lexicon(spark, data_dir)
    if isinstance(lexicon, Lexicon):
        return score_records(file_topic_stream(spark, data_dir), lexicon).filter(F.col("reject_reason").isNull())
    run_scoring(_backlog(spark, data_dir), lexicon, f"{out}/scored")
    return spark.readStream.schema(STORE_SCHEMA).parquet(f"{out}/scored/store")


def stream_windows_10m(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct texts per closed 10-minute bucket, kept current behind a 10-minute watermark."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "stream_windows_10m")
    series = unique_messages_series(_accepted_stream(spark, data_dir))
    start_append(series, f"{out}/series", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(series.schema).parquet(f"{out}/series").select("bucket_start", "unique_messages")


def stream_corrected_10m(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct texts and records with a text per closed 10-minute bucket, announced when it closes and
    again whenever a late record changes it; the last announcement of each."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "stream_corrected_10m")
    records = lambda topic: with_event_time(parse_payload(topic)).where(F.col("reject_reason").isNull())
    start_corrected_series(_backlog(spark, data_dir), records, out).awaitTermination()
    return latest_series(spark, out)


def stream_toxic_incidents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs of toxic messages in each channel: when each began and ended, how many messages and users it
    had and its worst score. Moderators see an incident while it lasts; late records correct it."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "stream_toxic_incidents")
    lexicon = load_lexicon(spark, data_dir)
    start_incident_reports(_backlog(spark, data_dir), lambda topic: accepted(score_records(topic, lexicon)), out).awaitTermination()
    return present_incidents(spark, out)


def stream_band_counts_10m(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming sentiment heatmap: records per closed 10-minute bucket and band."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "stream_band_counts_10m")
    series = band_counts_series(_scored_stream(spark, data_dir, out))
    start_append(series, f"{out}/series", f"{out}/checkpoint").awaitTermination()
    return closed_band_counts(spark.read.schema(series.schema).parquet(f"{out}/series"))


def stream_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Band totals, top 100 chatters and top 10 words over the scored topic stream."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "stream_dashboard")
    lexicon = load_lexicon(spark, data_dir)
    start_dashboard_stream(_backlog(spark, data_dir), lambda topic: accepted(score_records(topic, lexicon)),
                           f"{out}/partials", f"{out}/checkpoint").awaitTermination()
    return dashboard_from_partials(read_partials(spark, f"{out}/partials"))


def stream_top_chatters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hundred most active usernames over the topic stream, from a stateful count."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "stream_top_chatters")
    start_chatter_counts(_accepted_stream(spark, data_dir), f"{out}/updates",
                         f"{out}/checkpoint").awaitTermination()
    return top_chatters_from_updates(spark, f"{out}/updates")


def stream_capture_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chat capture run as a stream over the client events; returns the landed records."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "stream_capture_events")
    start_capture_stream(read_stream_table(spark, data_dir, "chat_events"),
                         read_table(spark, data_dir, "channels"), f"{out}/landing",
                         f"{out}/quarantine", f"{out}/checkpoint").awaitTermination()
    return read_landing(spark, f"{out}/landing")


PUBLISHED_SCHEMA = "username string, message string, timestamp string, channel string, sentiment_score float"


def publish_scored_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           bootstrap_servers: str | None = None, topic: str = "scored-messages") -> DataFrame:
    """Publish every accepted record with its score as keyless JSON, for other consumers.

    With brokers the messages go to a Kafka topic as well. Each micro-batch's messages are also
    files below `<out>/topic`, which a retried batch overwrites; they are returned parsed."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "publish_scored_records")
    lexicon = load_lexicon(spark, data_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        publish_batch(score_records(batch, lexicon), batch_id, f"{out}/topic", bootstrap_servers, topic)

    (_backlog(spark, data_dir).writeStream.foreachBatch(each).option("checkpointLocation", f"{out}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    messages = spark.read.schema("key binary, value binary").parquet(f"{out}/topic")
    return messages.select(F.from_json(F.col("value").cast("string"), PUBLISHED_SCHEMA).alias("r")).select("r.*")


#: The dashboard's charts in one table: their names there, and which columns hold what.
CHART_COLUMNS = {
    "sentiment_heatmap": ("heatmap", {"bucket_start": "bucket_start", "item": "band", "n": "n"}),
    "score_counts": ("scores", {"score": "sentiment_score", "n": "n"}),
    "cumulative_user_messages": ("user_messages", {"item": "username", "bucket_start": "bucket_start", "n": "n", "total": "cumulative_n"}),
    "top_keywords": ("keywords", {"item": "keyword", "n": "n"}),
    "top_chatters": ("chatters", {"item": "username", "n": "n"}),
    "cumulative_scored_10m": ("every_10m", {"bucket_start": "bucket_start", "n": "unique_messages", "total": "cumulative_scored"}),
}
CHARTS_SCHEMA = {"bucket_start": "timestamp", "item": "string", "score": "double", "n": "bigint", "total": "bigint"}


def topic_to_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the topic stream into the store and build the six dashboard charts from that store.

    A record's topic position is its document id. Each chart is a table below `<out>/charts`; the
    result holds all of them, with null in the columns that a chart lacks."""
    out = out_dir or work_dir(spark, "topic_to_dashboard")
    store = with_record_id(score_topic_stream(spark, data_dir, f"{out}/scoring")).withColumnRenamed("record_id", "doc_id").drop("event_time")
    rows = []
    for name, (chart, columns) in CHART_COLUMNS.items():
        table = DASHBOARD_CHARTS[name](store).select(F.lit(chart).alias("chart"), *(
            (F.col(columns[c]) if c in columns else F.lit(None)).cast(kind).alias(c) for c, kind in CHARTS_SCHEMA.items()))
        table.write.mode("overwrite").parquet(f"{out}/charts/{name}")
        rows.append(spark.read.schema(table.schema).parquet(f"{out}/charts/{name}"))
    return reduce(DataFrame.unionByName, rows)


def run_chat_service(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the scoring service over the stored topic and return its ledger: per topic partition, how
    many records came, were stored and were quarantined, and the last offset."""
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "run_chat_service")
    start_chat_service(_backlog(spark, data_dir), load_lexicon(spark, data_dir), out, available_now=True).awaitTermination()
    count = lambda rows, name: rows.groupBy("partition").agg(F.count(F.lit(1)).alias(name))
    came = read_table(spark, data_dir, "topic_records").groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.max("offset").alias("last_offset"))
    return (came.join(count(read_store(spark, f"{out}/store"), "stored"), "partition", "left")
            .join(count(read_quarantine(spark, f"{out}/quarantine"), "quarantined"), "partition", "left")
            .select("partition", "records", F.coalesce("stored", F.lit(0)).alias("stored"),
                    F.coalesce("quarantined", F.lit(0)).alias("quarantined"), "last_offset"))
