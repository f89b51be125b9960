"""Published messages carry their topic position, and readers count each position once."""

from pyspark.sql import functions as F

from chatpulse.operators.capture import header_position
from chatpulse.plans import streams as st
from chatpulse.streaming.subscriber import message_files_stream, received_records, start_subscriber
from tests.oracle import rows_of_spark


def test_messages_published_twice_are_read_once(spark, small_dir, tmp_path):
    store = st.score_topic_stream(spark, small_dir, str(tmp_path / "s")).drop("event_time")
    out = str(tmp_path / "reader")
    for copies, run in enumerate(("a", "b"), 1):
        st.publish_scored_records(spark, small_dir, str(tmp_path / "published" / run))
        for _ in range(2):  # a restart without new messages changes nothing
            start_subscriber(message_files_stream(spark, str(tmp_path / "published" / "*" / "topic" / "*" / "*.parquet")), out).awaitTermination()
        assert rows_of_spark(received_records(spark, out)) == rows_of_spark(store.withColumn("copies", F.lit(copies)))


def test_position_header(spark, small_dir, tmp_path):
    st.publish_scored_records(spark, small_dir, str(tmp_path / "p"))
    messages = spark.read.parquet(str(tmp_path / "p" / "topic"))
    first = messages.orderBy("headers").first()
    assert first.key is None and [h.key for h in first.headers] == ["topic-position"] and b"-" in bytes(first.headers[0].value)
    other = spark.createDataFrame([([("x", b"1-2")],), (None,)], "headers array<struct<key: string, value: binary>>")
    assert other.where(header_position().isNotNull()).count() == 0 and messages.where(header_position().isNull()).count() == 0
