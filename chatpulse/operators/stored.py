"""The stored scored messages, as the dashboard reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.bands import band
from chatpulse.functions.records import channel_key as lower_channel
from chatpulse.functions.timefmt import bucket_start, event_time


def stored_messages(docs: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct doc_id, keeping `cols`.

    Rows sharing a doc_id are identical copies, so distinct rows over (doc_id, cols) are one
    row per document. That is a hash aggregate on the row itself: copies inside an input
    partition are dropped before the shuffle, and no column needs a sort-based `first()`.
    Selecting the needed columns first keeps the shuffle narrow.
    """
    return docs.select("doc_id", *cols).distinct()


def with_time(df: DataFrame, minutes: int = 10) -> DataFrame:
    """Add event_time (from the timestamp text) and bucket_start."""
    return (df.withColumn("event_time", event_time("timestamp"))
            .withColumn("bucket_start", bucket_start("event_time", minutes)))


def with_band(df: DataFrame, score_col: str = "sentiment_score") -> DataFrame:
    """Add `score` (the stored float as a double) and `band`."""
    return df.withColumn("score", F.col(score_col).cast("double")).withColumn("band", band("score"))


def channel_key(col: str = "channel") -> F.Column:
    """Channels compare ignoring letter case and are reported lower-cased."""
    return lower_channel(col)
