import os

import pytest
from pyspark.sql import functions as F

from chatpulse.functions.bands import band
from chatpulse.functions.text import words
from chatpulse.plans import capture as cp
from chatpulse.plans import streams as st
from chatpulse.operators.lexicon import INLINE_LIMIT
from chatpulse.plans import get_job
from chatpulse.plans import topic as tp
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def batch_store(spark, mid_dir, tmp_path_factory):
    return tp.backfill_store_from_topic(spark, mid_dir, str(tmp_path_factory.mktemp("bf")))


def test_stream_store_equals_batch(spark, mid_dir, batch_store, tmp_path):
    got = st.score_topic_stream(spark, mid_dir, str(tmp_path / "s"))
    assert rows_of_spark(got) == rows_of_spark(batch_store)


def test_quarantine_equals_parse_rejects(spark, mid_dir, tmp_path):
    got = st.stream_reject_quarantine(spark, mid_dir, str(tmp_path / "q"))
    want = tp.parse_chat_json(spark, mid_dir).filter(F.col("reject_reason").isNotNull())
    assert rows_of_spark(got.select("partition", "offset", "reason")) == rows_of_spark(
        want.select("partition", "offset", "reject_reason"))


def _closed(df, newest, col="bucket_start"):
    return df.filter(F.col(col) + F.expr("INTERVAL 10 MINUTES") <= F.lit(newest) - F.expr("INTERVAL 10 MINUTES"))


def test_windows_stream_matches_closed_buckets(spark, mid_dir, batch_store, tmp_path):
    got = {r[0]: r[1] for r in st.stream_windows_10m(spark, mid_dir, str(tmp_path / "w")).collect()}
    timed = batch_store.filter(F.col("event_time").isNotNull())
    newest = timed.agg(F.max("event_time")).first()[0]
    from chatpulse.functions.timefmt import bucket_start
    want = {r[0]: r[1] for r in _closed(
        timed.groupBy(bucket_start("event_time").alias("bucket_start"))
        .agg(F.count_distinct("message").alias("u")), newest).collect()}
    # One batch holds the whole table, so no record is late and all closed buckets appear.
    assert got == want


def test_band_counts_stream_matches_closed_buckets(spark, mid_dir, batch_store, tmp_path):
    got = rows_of_spark(st.stream_band_counts_10m(spark, mid_dir, str(tmp_path / "b")))
    timed = batch_store.filter(F.col("event_time").isNotNull()).withColumn("band", band("sentiment_score"))
    newest = timed.agg(F.max("event_time")).first()[0]
    from chatpulse.functions.timefmt import bucket_start
    want = rows_of_spark(_closed(
        timed.filter(F.col("band").isNotNull()).groupBy(bucket_start("event_time").alias("bucket_start"), "band")
        .agg(F.count(F.lit(1)).alias("n")), newest))
    assert got == want


def test_dashboard_stream_equals_batch(spark, mid_dir, batch_store, tmp_path):
    from chatpulse.operators.topk import top_k
    got = rows_of_spark(st.stream_dashboard(spark, mid_dir, str(tmp_path / "d")))
    bands = (batch_store.select(band("sentiment_score").alias("item")).filter(F.col("item").isNotNull())
             .groupBy("item").count().select(F.lit("band").alias("chart"), "item", F.col("count").alias("n"),
                                             F.lit(None).cast("int").alias("rank")))
    users = top_k(batch_store.filter(F.col("username").isNotNull()).groupBy(F.col("username").alias("item"))
                  .agg(F.count(F.lit(1)).alias("n")), "item", "n", 100).select(
        F.lit("chatter").alias("chart"), "item", "n", "rank")
    kws = top_k(batch_store.select(F.explode(words("message")).alias("item")).groupBy("item")
                .agg(F.count(F.lit(1)).alias("n")), "item", "n", 10).select(
        F.lit("keyword").alias("chart"), "item", "n", "rank")
    assert got == rows_of_spark(bands.unionByName(users).unionByName(kws))


def test_top_chatters_stream_equals_batch(spark, mid_dir, batch_store, tmp_path):
    from chatpulse.operators.topk import top_k
    got = rows_of_spark(st.stream_top_chatters(spark, mid_dir, str(tmp_path / "t")))
    per = batch_store.filter(F.col("username").isNotNull()).groupBy("username").agg(F.count(F.lit(1)).alias("n"))
    assert got == rows_of_spark(top_k(per, "username", "n", 100).select("rank", "username", "n"))


def test_capture_stream_equals_batch(spark, mid_dir, tmp_path):
    got = st.stream_capture_events(spark, mid_dir, str(tmp_path / "c"))
    assert rows_of_spark(got) == rows_of_spark(cp.capture_chat_events(spark, mid_dir, str(tmp_path / "cb")))


def test_debug_tee_copies_every_record_without_the_driver(spark, mid_dir, tmp_path, capfd):
    got = tp.debug_tee(spark, mid_dir, str(tmp_path / "tee"))
    assert not [line for line in capfd.readouterr().out.splitlines() if line.startswith("{")]
    readable = spark.read.schema(got.schema).json(str(tmp_path / "tee" / "readable"))
    assert rows_of_spark(readable.select(*got.columns)) == rows_of_spark(got)
    assert got.count() == tp.parse_chat_json(spark, mid_dir).filter(F.col("reject_reason").isNull()).count()


def test_relay_stream_publishes_landed_records(spark, mid_dir, tmp_path):
    import json
    from chatpulse.streaming.relay import start_relay_stream
    out = str(tmp_path / "relay")
    landed = cp.capture_chat_events(spark, mid_dir, f"{out}/capture")
    start_relay_stream(spark, f"{out}/capture/landing", f"{out}/checkpoint", f"{out}/topic").awaitTermination()
    values = [json.loads(bytes(r["value"]).decode("utf-8")) for r in spark.read.parquet(f"{out}/topic").collect()]
    got = sorted(((v["username"], v["message"], v["timestamp"], v["channel"]) for v in values), key=repr)
    assert got == rows_of_spark(landed)


def test_store_equals_batch_on_odd_rows(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    stream = st.score_topic_stream(spark, odd, str(tmp_path / "s"))
    batch = tp.backfill_store_from_topic(spark, odd, str(tmp_path / "b"))
    assert rows_of_spark(stream) == rows_of_spark(batch)


def _topic_rows(spark, rows):
    """Topic records built for the test (made-up chat records): (offset, time text, message)."""
    import datetime as dt
    import json as js
    data = [("chat-messages", 0, off, dt.datetime(2026, 3, 2, 13, 0), 0, None,
             js.dumps({"username": "u", "message": msg, "timestamp": ts, "channel": "#lobby"}).encode())
            for off, ts, msg in rows]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, timestamp timestamp, "
                                       "timestampType int, key binary, value binary")


def test_streams_equal_batch_on_odd_rows(spark, data_root, tmp_path):
    from chatpulse.operators.topk import top_k
    odd = os.path.join(data_root, "odd")
    store = tp.backfill_store_from_topic(spark, odd, str(tmp_path / "b"))
    per = store.filter(F.col("username").isNotNull()).groupBy("username").agg(F.count(F.lit(1)).alias("n"))
    assert rows_of_spark(st.stream_top_chatters(spark, odd, str(tmp_path / "t"))) == rows_of_spark(
        top_k(per, "username", "n", 100).select("rank", "username", "n"))
    assert rows_of_spark(st.stream_capture_events(spark, odd, str(tmp_path / "c"))) == rows_of_spark(
        cp.capture_chat_events(spark, odd, str(tmp_path / "cb")))


@pytest.fixture(scope="module")
def split_dir(small_dir, spark, tmp_path_factory):
    """The small tables with the sources stored as folders of part files, and the lexicon padded
    beyond the inline limit with words made up for the test, which no message holds."""
    out = tmp_path_factory.mktemp("split")
    for name in ("sentiment_docs", "channels"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    for name in ("topic_records", "chat_events"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    padding = spark.range(INLINE_LIMIT + 1).selectExpr("concat('zzunused', id) AS token", "'term' AS kind", "50 AS weight")
    spark.read.parquet(f"{small_dir}/lexicon.parquet").union(padding).write.parquet(f"{out}/lexicon.parquet")
    return str(out)


@pytest.mark.parametrize("job", [
    "score_topic_stream", "stream_reject_quarantine", "stream_dashboard", "stream_band_counts_10m", "stream_windows_10m",
    "stream_top_chatters", "stream_capture_events", "debug_tee", "chat_toxicity_entry", "score_with_udf", "backfill_store_from_topic"])
def test_table_folders_and_large_lexicons_change_nothing(spark, small_dir, split_dir, job):
    want, got = (rows_of_spark(get_job(job)(spark, folder)) for folder in (small_dir, split_dir))
    assert want and got == want


def test_charts_of_the_topic_equal_those_of_a_stored_table(spark, small_dir, tmp_path):
    store = st.score_topic_stream(spark, small_dir, str(tmp_path / "s"))
    docs = store.selectExpr("concat(partition, '-', offset) AS doc_id", "username", "message", "timestamp", "channel", "sentiment_score")
    docs.write.parquet(str(tmp_path / "sentiment_docs.parquet"))
    got = st.topic_to_dashboard(spark, small_dir, str(tmp_path / "d"))
    assert {r[0] for r in got.select("chart").distinct().collect()} == {c for c, _ in st.CHART_COLUMNS.values()}
    for name, (chart, columns) in st.CHART_COLUMNS.items():
        want = get_job(name)(spark, str(tmp_path)).select(*columns.values())
        assert rows_of_spark(got.where(F.col("chart") == chart).select(*columns)) == rows_of_spark(want), chart


def test_published_records_are_those_of_the_store(spark, small_dir, tmp_path):
    store = st.score_topic_stream(spark, small_dir, str(tmp_path / "s"))
    got = st.publish_scored_records(spark, small_dir, str(tmp_path / "p"))
    assert rows_of_spark(got) == rows_of_spark(store.select(*got.columns))


def test_scorer_accuracy_counts_pairs(spark, small_dir):
    from chatpulse.operators.moderation import verdicts
    from chatpulse.plans.moderation import scorer_accuracy
    rows = (spark.read.parquet(f"{small_dir}/sentiment_docs.parquet").where("message IS NOT NULL AND sentiment_score IS NOT NULL")
            .select("doc_id", "sentiment_score").distinct().join(verdicts(spark.read.parquet(f"{small_dir}/moderation_labels.parquet")), "doc_id").collect())
    toxic, clean = ([r.sentiment_score for r in rows if r.verdict == v] for v in (1, 0))
    won = sum((t < c) + (t == c) / 2 for t in toxic for c in clean) / (len(toxic) * len(clean))
    got = {r.scorer: r for r in scorer_accuracy(spark, small_dir).collect()}
    assert set(got) == {"stored", "lexicon"} and 0 <= got["lexicon"].separation <= 1
    assert (got["stored"].toxic_n, got["stored"].clean_n) == (len(toxic), len(clean)) == (got["lexicon"].toxic_n, got["lexicon"].clean_n)
    assert abs(got["stored"].separation - won) < 1e-12
