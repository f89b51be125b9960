import json
import math
import os

import pytest
from pyspark.sql import functions as F

import datetime as dt
import re

from chatpulse.operators.payload import RECORD_FIELDS
from chatpulse.plans import topic as tp
from chatpulse.plans.scoring import load_lexicon
from chatpulse.sources.topic import file_topic_batch

FIELDS = ("username", "message", "timestamp", "channel")


def brute_parse(value):
    """Brute-force classification written directly from the record rules."""
    if value is None or len(value) == 0:
        return "empty", None
    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json_object", None
    if not isinstance(obj, dict):
        return "not_json_object", None
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        out[f] = None if v is None else v if isinstance(v, str) else json.dumps(
            v, separators=(",", ":"), ensure_ascii=False)
    if all(v is None for v in out.values()):
        return "no_fields", None
    return None, out


def brute_event_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|\+00:00)?", text)
    if not m:
        return None
    core = m.group(1)
    try:
        base, _, frac = core.partition(".")
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
        return t + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _topic(spark, folder):
    return spark.read.parquet(os.path.join(folder, "topic_records.parquet")).collect()


def test_parse_matches_brute_force(spark, folder):
    got = {(r["partition"], r["offset"]): r for r in tp.parse_chat_json(spark, folder).collect()}
    rows = _topic(spark, folder)
    assert len(got) == len(rows)
    for r in rows:
        reason, fields = brute_parse(r["value"])
        g = got[(r["partition"], r["offset"])]
        assert g["reject_reason"] == reason, (r["value"], g)
        for f in FIELDS:
            assert g[f] == (fields[f] if fields else None), (f, r["value"])


def test_reject_report_sums_to_topic(spark, folder):
    out = {r["outcome"]: r["n"] for r in tp.payload_reject_report(spark, folder).collect()}
    want = {}
    for r in _topic(spark, folder):
        reason, _ = brute_parse(r["value"])
        want[reason or "accepted"] = want.get(reason or "accepted", 0) + 1
    assert out == want


def test_late_report_matches_brute_force(spark, folder):
    want = {}
    for r in _topic(spark, folder):
        reason, fields = brute_parse(r["value"])
        if reason:
            continue
        et = brute_event_time(fields["timestamp"])
        if et is None:
            continue
        broker = r["timestamp"].replace(tzinfo=None) if r["timestamp"].tzinfo is None else r["timestamp"]
        lag = (broker - et).total_seconds()
        cls = ("negative" if lag < 0 else "under_1m" if lag < 60 else "1m_10m" if lag < 600 else
               "10m_1h" if lag < 3600 else "1h_6h" if lag < 21600 else "6h_plus")
        n, mx = want.get(cls, (0, -math.inf))
        want[cls] = (n + 1, max(mx, lag))
    got = {r["lag_class"]: (r["n"], r["max_lag_seconds"]) for r in tp.late_message_report(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1], abs=1e-6)


def test_backfill_is_idempotent_and_keyed(spark, mid_dir, tmp_path):
    out = tp.backfill_store_from_topic(spark, mid_dir, str(tmp_path / "b"))
    assert out.count() == out.select("partition", "offset").distinct().count()
    accepted = tp.parse_chat_json(spark, mid_dir).filter(F.col("reject_reason").isNull()).count()
    assert out.count() == accepted


# Made-up payloads covering each parse rule, including bytes that are not valid UTF-8.
BUILT_PAYLOADS = [
    b'{"username":"a","message":"hi","timestamp":"2026-03-02T14:03:11.123456","channel":"#lobby","@version":"1"}',
    b'{"username":"a"}', b'{"username":"a","message":null}', b'{"username":7,"message":{"x": 1, "y": [1, 2.5]}}',
    b'{"json_payload":{"username":"a","message":"hi"}}', b'{"Username":"a","Message":"hi"}',
    b'{"username":"a","message":"hi"', b"not json", b'[{"username":"a"}]', b"", None, b"123", b'"str"',
    b"null", b"  ", b' \n{"username":"a"}\t', b'{"username":"a"} trailing', b'{"message":"caf\xc3\xa9 \xff ok"}',
    b'{"message":"\\u00e9\\ud83d\\ude00"}', b'{"username":true,"message":[1,"a"]}', b"{}",
    b'{"message":"", "channel":null}', b'{"timestamp":"2026-03-02T14:03:11Z"}',
]


def test_parse_rules_on_built_payloads(spark):
    from chatpulse.operators.payload import parse_payload
    df = spark.createDataFrame([(i, v) for i, v in enumerate(BUILT_PAYLOADS)], "i int, value binary")
    got = {r["i"]: r for r in parse_payload(df).collect()}
    for i, v in enumerate(BUILT_PAYLOADS):
        reason, fields = brute_parse(v)
        assert got[i]["reject_reason"] == reason, v
        for f in FIELDS:
            assert got[i][f] == (fields[f] if fields else None), (v, f)


def test_only_one_whole_object_is_accepted(spark):
    """Texts made up for the test, with the results they must have."""
    from chatpulse.operators.payload import parse_payload
    rejected = ['{"username":"a"} {"username":"b"}', '{"username":"a"}}', "{'username':'a'}", '{"username":NaN}',
                '{"username":"a"},{"username":"b"}', '{"username":"a"}]', '{"username":"a"']
    kept = {'{"username":12345678901234567890.123}': "12345678901234567890.123", '{"username":1.5}': "1.5", '{"username":"1.50"}': "1.50"}
    df = spark.createDataFrame([(t, t.encode()) for t in [*rejected, *kept]], "text string, value binary")
    got = {r["text"]: (r["reject_reason"], r["username"]) for r in parse_payload(df).collect()}
    assert got == {t: ("not_json_object", None) for t in rejected} | {t: (None, v) for t, v in kept.items()}


def test_time_with_a_line_end_is_no_time(spark):
    from chatpulse.functions.timefmt import event_time
    df = spark.createDataFrame([("2026-03-02T12:00:00\n",), ("2026-03-02T12:00:00",)], "t string")
    assert [r[0] is None for r in df.select(event_time("t")).collect()] == [True, False]


def test_late_records_match_brute_force(spark, folder):
    want = {}
    recs = []
    for r in _topic(spark, folder):
        reason, fields = brute_parse(r["value"])
        if reason:
            continue
        et = brute_event_time(fields["timestamp"])
        if et is None:
            continue
        recs.append((r["timestamp"].replace(tzinfo=None), et, fields["channel"]))
    recs.sort(key=lambda x: x[0])
    newest, i = None, 0
    flags = []
    while i < len(recs):
        j = i
        while j < len(recs) and recs[j][0] == recs[i][0]:
            j += 1
        for b, et, ch in recs[i:j]:
            late = newest is not None and (newest - et).total_seconds() > 600
            flags.append((ch, et, late, (newest - et).total_seconds() if late else None))
        for b, et, ch in recs[i:j]:
            newest = et if newest is None or et > newest else newest
        i = j
    for ch, et, late, lat in flags:
        key = (ch.lower() if ch is not None else None, et.date())
        n, k, mx = want.get(key, (0, 0, None))
        want[key] = (n + 1, k + late, mx if not late else max(mx or 0, lat))
    got = {(r["channel"], r["day"]): (r["records"], r["late"], r["max_late_seconds"])
           for r in tp.late_records_by_channel_daily(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][:2] == want[key][:2], key
        if want[key][2] is not None:
            assert got[key][2] == pytest.approx(want[key][2], abs=1e-6)


WRAPPED = [  # made-up payloads: what is recovered from each, or None
    ('{"json_payload": {"username": "u", "message": "gg", "timestamp": "2026-03-02T12:00:00", "channel": "#a"}, "host": 1}', "gg"),
    ('{"json_payload": {"message": 1.234567890123456789, "other": {}}}', "1.234567890123456789"),
    ('{"json_payload": {"message": null, "Username": "x"}}', None),
    ('{"json_payload": {"json_payload": {"message": "deep"}}}', None),
    ('{"json_payload": "{\\"message\\": \\"text\\"}"}', None),
    ('{"json_payload": [{"message": "list"}]}', None),
    ('{"json_payload": 7}', None),
    ('{"JSON_PAYLOAD": {"message": "case"}}', None),
    ('{"json_payload": {"message": "cut"}', None),
    ('[{"json_payload": {"message": "array"}}]', None),
    ('{"json_payload": {"message": "inner"}, "message": "outer"}', "outer"),
]


def test_wrapped_records_are_recovered_once(spark, small_dir, tmp_path):
    from chatpulse.sinks.keyed_store import read_store
    topic = spark.createDataFrame([(0, n, text.encode()) for n, (text, _) in enumerate(WRAPPED)], "partition int, offset bigint, value binary")
    store, quarantine, lexicon = str(tmp_path / "store"), str(tmp_path / "quarantine"), load_lexicon(spark, small_dir)
    for _ in range(2):
        tp.backfill(spark, topic, store, quarantine, lexicon)
        assert {r.offset: r.message for r in tp.replay_wrapped(spark, store, quarantine, lexicon).collect()} == {0: "gg", 1: "1.234567890123456789"}
        assert {r.offset: r.message for r in read_store(spark, store).collect()} == {n: want for n, (_, want) in enumerate(WRAPPED) if want}
        assert {r.offset for r in read_store(spark, quarantine).collect()} == {n for n, (_, want) in enumerate(WRAPPED) if not want}
    assert tp.replay_wrapped(spark, store, quarantine, lexicon).count() == 0


def test_recovered_records_are_those_with_an_inner_object(spark, mid_dir):
    rejected = tp.parse_chat_json(spark, mid_dir).where("reject_reason = 'no_fields'")
    texts = rejected.join(file_topic_batch(spark, mid_dir), ["partition", "offset"]).select("partition", "offset", "value").collect()
    inner = {(r.partition, r.offset): json.loads(bytes(r.value).decode("utf-8", "replace")).get("json_payload") for r in texts}
    want = {k: v.get("message") for k, v in inner.items() if isinstance(v, dict) and any(v.get(f) is not None for f in RECORD_FIELDS)}
    got = {(r.partition, r.offset): r.message for r in tp.recover_wrapped_records(spark, mid_dir).collect()}
    assert want and got == want
