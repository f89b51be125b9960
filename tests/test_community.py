"""Community jobs against SQL, the summaries against exact counts, and the self-correcting series
against a batch over the same records. Messages are made up for these tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chatpulse.functions.timefmt import bucket_start
from chatpulse.plans import community, rollups
from chatpulse.plans import streams as st
from chatpulse.plans.dashboard import STORED_MESSAGES_SQL
from chatpulse.plans.topic import backfill_store_from_topic
from chatpulse.sinks.keyed_store import read_manifest, read_store
from chatpulse.sources.topic import file_topic_batch, topic_files_stream
from chatpulse.streaming.corrections import latest_series, start_corrected_series
from tests.oracle import assert_same, duck, rows_of_spark

EXACT = [(community.channel_newcomer_reception, community.CHANNEL_NEWCOMER_RECEPTION_SQL),
         (community.toxicity_concentration, community.TOXICITY_CONCENTRATION_SQL)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql(spark, data_root, name, query, sql):
    folder = os.path.join(data_root, name)
    assert_same(query(spark, folder), duck(folder), sql)


def test_newcomers_at_the_edges_of_blocks(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 12, 9, 59)
    said = [("a", 0, 0.0), ("a", 1, -1.0), ("b", 1, -1.0), ("b", 600, -1.0), ("c", 601, 0.0), ("a", 601, 0.0), ("a", 1201, -1.0), ("a", 1202, None), ("b", 5000, -1.0)]
    rows = [(f"d{n}", user, "m", (start + dt.timedelta(seconds=s)).isoformat(), "#X" if n % 2 else "#x", score) for n, (user, s, score) in enumerate(said)]
    schema = "doc_id string, username string, message string, timestamp string, channel string, sentiment_score float"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "sentiment_docs.parquet"))
    # Replies: b at 1 and 600 (after a), c at 601 and a at 601 (after b), a at 1201 (after c).
    assert [tuple(r) for r in community.channel_newcomer_reception(spark, str(tmp_path)).collect()] == [("#x", 3, 5, 3 / 5, 5 / 8)]


def test_rollup_is_close_however_messages_are_added(spark, mid_dir, tmp_path):
    docs = spark.read.parquet(f"{mid_dir}/sentiment_docs.parquet")
    parts = docs.randomSplit([0.5, 0.3, 0.2], seed=5)
    for n, part in enumerate([*parts, parts[0]]):
        part.write.parquet(str(tmp_path / f"t{n}" / "sentiment_docs.parquet"))
        got = rollups.unique_messages_rollup(spark, str(tmp_path / f"t{n}"), str(tmp_path / "out"))
    con, exact = duck(mid_dir), {}
    for period in ("hour", "day"):
        for start, n in con.execute(STORED_MESSAGES_SQL + f"SELECT date_trunc('{period}', event_time), count(DISTINCT message) FROM m WHERE event_time IS NOT NULL GROUP BY 1").fetchall():
            exact[period, start.replace(tzinfo=None)] = n
    found = {(r.period, r.period_start): r.unique_messages for r in got.collect()}
    assert found.keys() == exact.keys()
    for period in ("hour", "day"):
        off = [abs(found[k] - exact[k]) for k in exact if k[0] == period and abs(found[k] - exact[k]) > max(1, 0.05 * exact[k])]
        assert len(off) <= 0.05 * len(exact)


def test_new_messages_update_only_their_own_summaries(spark, tmp_path):
    root, day = str(tmp_path), dt.datetime(2026, 3, 2)
    rows = [(day + dt.timedelta(minutes=10 * n), text) for n in range(100) for text in ("", "a", None)]
    rollups.add_to_summaries(spark, root, spark.createDataFrame(rows, "bucket_start timestamp, message string"))
    before = read_manifest(spark, root)["folders"]
    rollups.add_to_summaries(spark, root, spark.createDataFrame([(day, "b"), (day, "a")], "bucket_start timestamp, message string"))
    assert sum(before[b] != f for b, f in read_manifest(spark, root)["folders"].items()) == 1
    counts = read_store(spark, root).select("bucket_start", F.hll_sketch_estimate("sketch").alias("n")).collect()
    assert sorted(r.n for r in counts) == [2] * 99 + [3] and [r.bucket_start for r in counts if r.n == 3] == [day]


def closed_buckets(store):
    """The batch result over the stored records."""
    timed = store.where("event_time IS NOT NULL")
    newest = timed.agg(F.max("event_time")).first()[0]
    per = timed.groupBy(bucket_start("event_time").alias("bucket_start")).agg(F.count_distinct("message").alias("unique_messages"), F.count("message").alias("scored"))
    return per.where(F.col("bucket_start") <= F.lit(newest - dt.timedelta(minutes=20)))


def test_corrected_series_equals_a_batch(spark, mid_dir, tmp_path):
    store = backfill_store_from_topic(spark, mid_dir, str(tmp_path / "b"))
    want = rows_of_spark(closed_buckets(store))
    assert rows_of_spark(st.stream_corrected_10m(spark, mid_dir, str(tmp_path / "s"))) == want
    out, staged = str(tmp_path / "split"), str(tmp_path / "topic")
    records = lambda topic: st.with_event_time(st.parse_payload(topic)).where("reject_reason IS NULL")
    for n, part in enumerate(file_topic_batch(spark, mid_dir).randomSplit([1.0, 1.0, 1.0], seed=9)):  # all in disorder
        part.write.parquet(f"{staged}/{n}")
        start_corrected_series(topic_files_stream(spark, f"{staged}/*/*.parquet"), records, out).awaitTermination()
    assert rows_of_spark(latest_series(spark, out)) == want
    again = spark.read.parquet(f"{out}/announced").groupBy("bucket_start").count().where("count > 1")
    assert again.count() > 0  # corrections were announced
