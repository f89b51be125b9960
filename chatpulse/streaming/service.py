"""The scoring service: one stream from the topic to the store, the scored topic and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatpulse.operators.capture import encode_records, with_position_header
from chatpulse.operators.lexicon import Lexicon
from chatpulse.sinks.batches import batch_folder, write_batch
from chatpulse.streaming.scoring import accepted, score_records, store_batch


def publish_batch(scored: DataFrame, batch_id: int, root: str, brokers: str | None = None,
                  topic: str = "scored-messages") -> None:
    """Write a micro-batch's accepted records as keyless JSON messages below `root`, where a retried
    batch overwrites its own, and send them to a Kafka topic where brokers are given. Kafka gets the
    messages of a retried batch again; a header with each one's topic position lets readers drop these
    (see streaming.subscriber)."""
    messages = with_position_header(encode_records(accepted(scored), "sentiment_score", keep=("partition", "offset"))).drop("partition", "offset")
    write_batch(messages, root, batch_id)
    if brokers:
        (scored.sparkSession.read.schema(messages.schema).parquet(batch_folder(root, batch_id)).write.format("kafka")
         .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


def start_chat_service(topic_stream: DataFrame, lexicon: Lexicon | DataFrame, out: str, index=None, brokers: str | None = None,
                       scored_topic: str = "scored-messages", available_now: bool = False) -> StreamingQuery:
    """Score the topic until stopped. Below `out` lie store, topic, quarantine and checkpoint; started
    again on the same `out`, the service goes on where it stopped. With `index` (see
    scoring.index_writer) accepted records go to a document index instead of the store."""
    def each(batch: DataFrame, batch_id: int) -> None:
        scored = score_records(batch, lexicon).persist()
        try:
            publish_batch(scored, batch_id, f"{out}/topic", brokers, scored_topic)
            store_batch(scored, batch_id, f"{out}/store", f"{out}/quarantine", index)
        finally:
            scored.unpersist()

    writer = topic_stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
