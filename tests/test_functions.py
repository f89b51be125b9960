import datetime as dt

from pyspark.sql import functions as F

from chatpulse.functions.records import message_body, sender_nick
from chatpulse.functions.timefmt import bucket_start, event_time, receipt_time_text


def test_sender_nick_and_body(spark):
    # Made-up sender prefixes and argument lists.
    rows = [("ana!~ana@host", ["hi", "x"]), ("server.example", ["a"]), ("a!b!c", [""]), (None, []),
            ("bob!u@h", None)]
    df = spark.createDataFrame(rows, "source string, arguments array<string>")
    got = [tuple(r) for r in df.select(sender_nick("source"), message_body("arguments")).collect()]
    assert got == [("ana", "hi"), ("server.example", "a"), ("a", ""), (None, None), ("bob", None)]


def test_receipt_time_text_and_back(spark):
    times = [dt.datetime(2026, 3, 2, 14, 3, 11), dt.datetime(2026, 3, 2, 14, 3, 11, 123),
             dt.datetime(2026, 3, 2, 14, 3, 11, 500000)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    texts = [r[0] for r in df.select(receipt_time_text("ts")).collect()]
    assert texts == ["2026-03-02T14:03:11", "2026-03-02T14:03:11.000123", "2026-03-02T14:03:11.500000"]
    back = [r[0] for r in df.select(event_time(receipt_time_text("ts"))).collect()]
    assert back == times


def test_event_time_accepts_only_the_receipt_forms(spark):
    texts = ["2026-03-02T14:03:11", "2026-03-02T14:03:11.1", "2026-03-02T14:03:11.123456Z",
             "2026-03-02T14:03:11+00:00", "2026-03-02 14:03:11", "2026-03-02T14:03:11.1234567",
             "2026-02-30T00:00:00", "2026-03-02T14:03:11+01:00", "yesterday", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(event_time("t")).collect()]
    base = dt.datetime(2026, 3, 2, 14, 3, 11)
    assert got == [base, base.replace(microsecond=100000), base.replace(microsecond=123456), base,
                   None, None, None, None, None, None]


def test_buckets_are_half_open_and_epoch_aligned(spark):
    times = [dt.datetime(2026, 3, 2, 14, 0), dt.datetime(2026, 3, 2, 14, 9, 59, 999999),
             dt.datetime(2026, 3, 2, 14, 10)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [r[0] for r in df.select(bucket_start(F.col("ts"))).collect()]
    assert got == [dt.datetime(2026, 3, 2, 14, 0), dt.datetime(2026, 3, 2, 14, 0), dt.datetime(2026, 3, 2, 14, 10)]
