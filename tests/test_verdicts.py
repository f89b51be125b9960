"""Verdicts written into the document store, and toxicity expected from them."""

import os
import random

import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from chatpulse.operators.calibration import fit_falling, with_probability
from chatpulse.operators.moderation import verdicts
from chatpulse.plans import moderation as m
from chatpulse.sinks.judged_store import apply_labels, read_judged, store_documents
from chatpulse.sinks.keyed_store import read_manifest
from tests.oracle import assert_same, duck

LABELS = "doc_id string, toxic int, labelled_at timestamp"


def test_store_with_verdicts_matches_sql(spark, small_dir, tmp_path):
    assert_same(m.store_moderator_verdicts(spark, small_dir, str(tmp_path)), duck(small_dir), m.STORE_MODERATOR_VERDICTS_SQL)


def test_batches_of_labels_in_any_order(spark, tmp_path):
    # Made-up verdicts: a tie in time, a skipped label after a verdict, and one for a document that comes later.
    rows = [("a", 0, 1), ("a", 1, 3), ("a", 0, 3), ("a", None, 9), ("b", 1, 2), ("b", 0, 5), ("c", None, 1), ("late", 1, 4)]
    labels = spark.createDataFrame(rows, "doc_id string, toxic int, t int").select("doc_id", "toxic", F.timestamp_seconds("t").alias("labelled_at")).collect()
    docs = lambda *ids: spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id string, message string")
    for seed in range(3):
        root = str(tmp_path / str(seed))
        assert read_judged(spark, root) is None
        store_documents(spark, root, docs("a", "b", "c"))
        before = read_manifest(spark, f"{root}/documents")
        random.Random(seed).shuffle(labels)
        for at in range(0, len(labels), seed + 2):
            batch = spark.createDataFrame(labels[at:at + seed + 2], LABELS)
            apply_labels(spark, root, batch)
            assert apply_labels(spark, root, batch) == 0
        assert read_manifest(spark, f"{root}/documents") == before
        found = lambda: {r.doc_id: (r.message, r.verdict, r.judged_at and r.judged_at.second) for r in read_judged(spark, root).collect()}
        assert found() == {"a": ("text a", 1, 3), "b": ("text b", 0, 5), "c": ("text c", None, None)}
        store_documents(spark, root, docs("late"))
        assert found()["late"] == ("text late", 1, 4)


def least_squares(points):
    """The falling function at each score, by its formula over all ranges of scores."""
    scores = sorted({s for s, _ in points})
    mean = lambda a, b: (lambda v: sum(v) / len(v))([y for s, y in points if a <= s <= b])
    return {s: min(max(mean(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}


def test_falling_function_matches_formula(spark):
    draw = random.Random(5)
    points = [(s / 8, int(draw.random() < 0.5 - s / 20)) for s in (draw.randint(-8, 8) for _ in range(60))]
    want = least_squares(points)
    model = fit_falling(spark.createDataFrame(points, "s double, y int"), "s", "y")
    got = with_probability(spark.createDataFrame([(s,) for s in [*want, -9.0, 9.0]], "s double"), model, "s", "p").collect()
    ends = {-9.0: want[min(want)], 9.0: want[max(want)]}
    assert {r.s: r.p for r in got} == pytest.approx({**want, **ends})
    assert fit_falling(spark.createDataFrame([], "s double, y int"), "s", "y") is None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_expected_toxicity(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    got = {r.channel: r for r in m.expected_toxicity(spark, folder, str(tmp_path / "model")).collect()}
    con = duck(folder)
    want = con.execute("WITH" + m.BANDED_SQL + """ SELECT lower(channel), count(*), avg(CASE WHEN band = 'toxic' THEN 1 ELSE 0 END)
        FROM b WHERE score IS NOT NULL GROUP BY GROUPING SETS ((lower(channel)), ()) HAVING lower(channel) IS NOT NULL OR grouping(lower(channel)) = 1""").fetchall()
    assert {c: (r.scored, pytest.approx(r.toxic_share)) for c, r in got.items()} == {c: (n, s) for c, n, s in want}
    assert all(0 <= r.expected_share <= 1 for r in got.values())
    # The saved function repeats the verdicts' mean over the messages it learned from.
    judged = verdicts(spark.read.parquet(f"{folder}/moderation_labels.parquet"))
    rows = spark.read.parquet(f"{folder}/sentiment_docs.parquet").select("doc_id", F.col("sentiment_score").cast("double").alias("s")).distinct().where("s IS NOT NULL").join(judged, "doc_id")
    means = with_probability(rows, IsotonicRegressionModel.load(str(tmp_path / "model")), "s", "p").agg(F.avg("p"), F.avg("verdict")).first()
    assert means[0] == pytest.approx(means[1])
