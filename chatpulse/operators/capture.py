"""Chat capture: raw client events to flat chat records for the tracked channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.records import channel_key, message_body, sender_nick
from chatpulse.functions.timefmt import receipt_time_text

PUBLIC_MESSAGE = "pubmsg"
NO_SOURCE = "no_source"
NO_BODY = "no_body"

# A channel registry is a fixed, hand-kept list; beyond this many rows it is joined by a
# shuffle instead of being sent to every task.
REGISTRY_BROADCAST_LIMIT = 100_000

EVENT_COLUMNS = ("event_type", "source", "target", "arguments", "received_at")
RECORD_COLUMNS = ("username", "message", "timestamp", "channel")


def tracked_channels(channels: DataFrame) -> DataFrame:
    """channel_key (lower case) and the registry spelling of every tracked channel."""
    tracked = channels.filter(F.col("tracked")).select(
        channel_key("channel").alias("channel_key"), F.col("channel").alias("registry_channel"))
    return tracked.dropDuplicates(["channel_key"])


def _small_side(df: DataFrame, limit: int) -> DataFrame:
    if df.isStreaming:
        return df
    return F.broadcast(df) if df.count() <= limit else df


def candidates(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Public messages (event type exactly pubmsg) addressed to a tracked channel, compared
    ignoring letter case; adds the registry spelling as registry_channel."""
    registry = _small_side(tracked_channels(channels), REGISTRY_BROADCAST_LIMIT)
    public = events.filter(F.col("event_type") == PUBLIC_MESSAGE).withColumn(
        "channel_key", channel_key("target"))
    return public.join(registry, "channel_key").drop("channel_key")


def classify(cands: DataFrame) -> DataFrame:
    """Add reject_reason: no_source when source is null, otherwise no_body when arguments is
    null or empty; null for an event that becomes a record."""
    return cands.withColumn(
        "reject_reason",
        F.when(F.col("source").isNull(), F.lit(NO_SOURCE))
        .when(F.col("arguments").isNull() | (F.size("arguments") == 0), F.lit(NO_BODY)))


def to_records(accepted: DataFrame, *keep: str) -> DataFrame:
    """username (source up to its first "!"), message (first argument as stored), timestamp
    (receipt time text in UTC) and channel (registry spelling); columns in `keep` stay before them."""
    return accepted.select(
        *keep,
        sender_nick("source").alias("username"),
        message_body("arguments").alias("message"),
        receipt_time_text("received_at").alias("timestamp"),
        F.col("registry_channel").alias("channel"))


def rejected_events(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNotNull()).select(*EVENT_COLUMNS, "reject_reason")


def accepted_records(classified: DataFrame) -> DataFrame:
    return to_records(classified.filter(F.col("reject_reason").isNull()))


def once_per_event(classified: DataFrame) -> DataFrame:
    """event_id, the record columns and taken: one record for each chat event that was delivered well
    at least once, made from its first such delivery.

    `classified` has delivery_id, event_id and relay_status (the HTTP status of the relay's answer, null
    when none came). taken counts the deliveries whose record the relay took; 0 is a lost message."""
    good = classified.where(F.col("reject_reason").isNull())
    first = F.min(F.struct("received_at", "delivery_id", "source", "arguments", "registry_channel")).alias("first")
    events = good.groupBy("event_id").agg(first, F.count(F.when(F.col("relay_status") < 400, 1)).alias("taken"))
    rows = events.select("event_id", "taken", "first.*")
    return to_records(rows, "event_id", "taken").select("event_id", *RECORD_COLUMNS, "taken")


def encode_records(records: DataFrame, *more: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """key (null) and value: UTF-8 JSON with the four record keys (and columns in `more`), nulls
    written as null, as the relay publishes chat records. Columns in `keep` stay beside them."""
    body = F.to_json(F.struct(*[F.col(c) for c in (*RECORD_COLUMNS, *more)]), {"ignoreNullFields": "false"})
    return records.select(F.lit(None).cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"), *keep)


EVENT_HEADER = "event-id"
POSITION_HEADER = "topic-position"


def with_position_header(messages: DataFrame, partition: str = "partition", offset: str = "offset") -> DataFrame:
    """Add the Kafka message header that names the topic record a message was made from, as
    "<partition>-<offset>": readers know by it what was published twice."""
    position = F.encode(F.concat_ws("-", F.col(partition).cast("string"), F.col(offset).cast("string")), "UTF-8")
    return messages.withColumn("headers", F.array(F.struct(F.lit(POSITION_HEADER).alias("key"), position.alias("value"))))


def header_position(headers: str = "headers") -> F.Column:
    """The struct (partition, offset) that with_position_header wrote; null without such a header."""
    own = F.get(F.filter(headers, lambda h: h.getField("key") == POSITION_HEADER), F.lit(0)).getField("value").cast("string")
    parts = F.split(own, "-")
    return F.when(own.isNotNull(), F.struct(F.get(parts, F.lit(0)).cast("int").alias("partition"), F.get(parts, F.lit(1)).cast("long").alias("offset")))
