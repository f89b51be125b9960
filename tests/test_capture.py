import json
import os

import pytest
from pyspark.sql import functions as F

from chatpulse.plans import capture as cp
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_capture_matches_sql(spark, folder, tmp_path):
    got = cp.capture_chat_events(spark, folder, str(tmp_path / "capture"))
    assert_same(got, duck(folder), cp.CAPTURE_CHAT_EVENTS_SQL)


def test_rejects_match_sql(spark, folder):
    assert_same(cp.reject_bad_events(spark, folder), duck(folder), cp.REJECT_BAD_EVENTS_SQL)


def test_capture_writes_quarantine_and_adds_up(spark, mid_dir, tmp_path):
    out = str(tmp_path / "c")
    records = cp.capture_chat_events(spark, mid_dir, out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    con = duck(mid_dir)
    cands = con.execute(cp.CAPTURE_SQL + " SELECT count(*) FROM c").fetchone()[0]
    assert records.count() + quarantine.count() == cands


def test_capture_rules_on_built_events(spark, tmp_path):
    # Made-up client events covering each capture rule.
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    t1 = dt.datetime(2024, 1, 1, 0, 0, 0, 123)
    events = spark.createDataFrame([
        ("pubmsg", "ana!u@host", "#Main", ["good game"], t0),
        ("pubmsg", "server", "#main", ["hi", "extra"], t1),
        ("pubmsg", "a!b!c", "#MAIN", [""], t0),
        ("privmsg", "ana!u@host", "bot", ["psst"], t0),
        ("pubmsg", "ana!u@host", "#other", ["hi"], t0),
        ("pubmsg", "ana!u@host", "#main", [], t0),
        ("pubmsg", None, "#main", ["hi"], t0),
        ("pubmsg", "ana!u@host", "#main", None, t0),
        ("quit", "ana!u@host", None, ["bye"], t0),
    ], "event_type string, source string, target string, arguments array<string>, received_at timestamp")
    channels = spark.createDataFrame([("#main", True), ("#other", False)], "channel string, tracked boolean")
    from chatpulse.operators.capture import accepted_records, candidates, classify, rejected_events
    classified = classify(candidates(events, channels))
    got = sorted(tuple(r) for r in accepted_records(classified).collect())
    assert got == sorted([("ana", "good game", "2024-01-01T00:00:00", "#main"),
                          ("server", "hi", "2024-01-01T00:00:00.000123", "#main"),
                          ("a", "", "2024-01-01T00:00:00", "#main")])
    reasons = sorted(r["reject_reason"] for r in rejected_events(classified).collect())
    assert reasons == ["no_body", "no_body", "no_source"]


def test_publish_round_trip(spark, mid_dir, tmp_path):
    out = str(tmp_path / "p")
    published = cp.publish_chat_records(spark, mid_dir, out)
    landed = rows_of_spark(spark.read.schema("username string, message string, timestamp string, channel string")
                           .json(f"{out}/landing"))
    assert published.filter(F.col("key").isNotNull()).count() == 0
    decoded = []
    for r in published.collect():
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert set(obj) == {"username", "message", "timestamp", "channel"}
        decoded.append((obj["username"], obj["message"], obj["timestamp"], obj["channel"]))
    assert sorted(decoded, key=repr) == landed


def test_entry_bands_sum_to_records(spark, mid_dir):
    out = cp.chat_toxicity_entry(spark, mid_dir)
    total = out.agg(F.sum("n")).first()[0]
    assert total == cp.capture_chat_events(spark, mid_dir).count()
    assert out.agg(F.sum("share")).first()[0] == pytest.approx(1.0)


def test_each_event_once_matches_sql(spark, folder, tmp_path):
    assert_same(cp.capture_each_event_once(spark, folder, str(tmp_path)), duck(folder), cp.CAPTURE_EACH_EVENT_ONCE_SQL)


def test_lost_messages_are_published_once(spark, mid_dir, tmp_path, monkeypatch):
    out = str(tmp_path)
    write = cp.upsert

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before the ids were noted")
    monkeypatch.setattr(cp, "upsert", stopped)
    with pytest.raises(RuntimeError):
        cp.capture_each_event_once(spark, mid_dir, out)
    monkeypatch.setattr(cp, "upsert", write)
    for _ in range(2):
        events = cp.capture_each_event_once(spark, mid_dir, out)
        lost = sorted(r.event_id for r in events.where("taken = 0").collect())
        sent = spark.read.parquet(f"{out}/topic")
        assert lost and sorted(r.event_id for r in sent.collect()) == lost
    assert sent.where("key IS NOT NULL").isEmpty()
    one = sent.first()
    want = events.where(F.col("event_id") == one.event_id).first()
    assert json.loads(bytes(one.value)) == {c: want[c] for c in ("username", "message", "timestamp", "channel")}
    assert {r.reject_reason for r in spark.read.parquet(f"{out}/quarantine/v=1").collect()} == {"no_source", "no_body"}
