"""Event-time series kept current while the topic streams in.

Buckets are 10-minute tumbling windows aligned to the epoch. A 10-minute watermark on the
event time closes a bucket once the newest event time seen is 10 minutes past its end; only
closed buckets are appended, once each, to a Parquet file sink whose own log makes the output
exactly-once. Records arriving after their bucket closed are dropped by these series (the
document store still keeps them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.bands import band
from chatpulse.streaming.state import state_width

WINDOW = "10 minutes"
WATERMARK = "10 minutes"


def unique_messages_series(records: DataFrame, window: str = WINDOW, delay: str = WATERMARK) -> DataFrame:
    """bucket_start, unique_messages (distinct non-null texts) per closed bucket.

    Distinct counting is not available on a stream, so the texts are first grouped per bucket
    (state: one row per bucket and text) and then counted per bucket by a second aggregation
    that receives each closed bucket once.
    """
    timed = records.filter(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    per_text = timed.groupBy(F.window("event_time", window).alias("window"), "message").agg(
        F.count(F.lit(1)).alias("copies"))
    per_bucket = per_text.groupBy("window").agg(F.count("message").alias("unique_messages"))
    return per_bucket.select(F.col("window.start").alias("bucket_start"), "unique_messages")


def band_counts_series(records: DataFrame, score_col: str = "sentiment_score", window: str = WINDOW,
                       delay: str = WATERMARK) -> DataFrame:
    """bucket_start, band, n per closed bucket (records with an event time).

    Records without a band are counted under a null band rather than filtered here: a filter
    on the band would be pushed below the scoring projection and score every row again.
    Readers drop the null band (see `closed_band_counts`).
    """
    banded = (records.filter(F.col("event_time").isNotNull())
              .withColumn("band", band(score_col))
              .withWatermark("event_time", delay))
    per = banded.groupBy(F.window("event_time", window).alias("window"), "band").agg(
        F.count(F.lit(1)).alias("n"))
    return per.select(F.col("window.start").alias("bucket_start"), "band", "n")


def closed_band_counts(series: DataFrame) -> DataFrame:
    """The written band series without the null band."""
    return series.filter(F.col("band").isNotNull()).select("bucket_start", "band", "n")


def start_append(series: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed buckets to Parquet files in `out_dir`."""
    writer = (series.writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_width(series.sparkSession):
        return writer.start()
