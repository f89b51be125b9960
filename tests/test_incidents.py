"""Toxic incidents from a stream equal those of a plain sweep over all records, however it is cut."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from chatpulse.streaming.incidents import present_incidents, start_incident_reports

START = dt.datetime(2026, 3, 1, 23, 30)


def swept(rows):
    """rows of (channel, event_time, username, score): the incidents, record by record."""
    found, last = [], None
    for channel, time, user, score in sorted((r for r in rows if r[0] is not None and r[1] is not None and r[3] is not None and r[3] < -0.5),
                                             key=lambda r: (r[0].lower(), r[1])):
        if last is None or last[0] != channel.lower() or time - last[2] > dt.timedelta(minutes=10):
            last = [channel.lower(), time, time, 0, set(), score]
            found.append(last)
        last[2], last[3], last[5] = time, last[3] + 1, min(last[5], score)
        last[4].update({user} - {None})
    return sorted((c, a, b, n, len(u), s) for c, a, b, n, u, s in found)


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2], [2, 3, 1, 0]])
def test_late_records_lengthen_and_join_incidents(spark, tmp_path, order):
    # Made-up records as (channel, minutes after START, user, score); the first batch's incidents are joined by a later one.
    batches = [[("#a", 0, "ann", -0.9), ("#A", 20, "bob", -0.6), ("#a", 20, "bob", -0.6), ("#b", 5, None, -0.8), ("#a", 300, "cat", -0.7)],
               [("#a", 10, "ann", -1.0), ("#a", 45, "eve", -0.7), (None, 1, "ann", -0.9), ("#a", None, "ann", -0.9)],
               [("#a", 35, "dan", -0.5), ("#b", 15.001, "ann", -0.9)],
               [("#a", 30, "dan", -0.8), ("#a", 37, None, -0.6), ("#b", 7, "ann", None)]]
    rows = [[(c, None if m is None else START + dt.timedelta(minutes=m), u, s) for c, m, u, s in b] for b in batches]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = "channel string, event_time timestamp, username string, sentiment_score double"
    scored = lambda df: df.withColumn("sentiment_score", F.col("sentiment_score").cast("float"))
    seen = []
    for n in order:
        spark.createDataFrame(rows[n], schema).coalesce(1).write.mode("append").parquet(source)
        seen += rows[n]
        start_incident_reports(spark.readStream.schema(schema).parquet(source), scored, out).awaitTermination()
        near = lambda found: [(*r[:5], round(r[5], 5)) for r in found]
        assert near(sorted(map(tuple, present_incidents(spark, out).collect()))) == near(swept(seen))
