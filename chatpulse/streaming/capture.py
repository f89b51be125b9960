"""The chat capture as a stream: client events in, JSON-lines records and quarantined events out.

The channel registry is a static table joined to every micro-batch. Each batch writes its
accepted records to `<landing>/batch_id=<id>` and its rejected events to
`<quarantine>/batch_id=<id>`, overwriting them on a retry, so a restart from the checkpoint
never duplicates records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatpulse.operators.capture import accepted_records, candidates, classify, rejected_events
from chatpulse.sinks.batches import write_batch


def capture_batch(batch: DataFrame, batch_id: int, landing_root: str, quarantine_root: str) -> None:
    batch.persist()
    try:
        write_batch(accepted_records(batch), landing_root, batch_id, fmt="json",
                    options={"ignoreNullFields": "false"})
        write_batch(rejected_events(batch), quarantine_root, batch_id)
    finally:
        batch.unpersist()


def start_capture_stream(events_stream: DataFrame, channels: DataFrame, landing_root: str,
                         quarantine_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    classified = classify(candidates(events_stream, channels))
    writer = (classified.writeStream
              .foreachBatch(lambda df, bid: capture_batch(df, bid, landing_root, quarantine_root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
