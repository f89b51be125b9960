"""Vector searches against brute force, on vectors made up for these tests."""

import numpy as np
import pytest
from chatpulse.llm.nearest_neighbours import nearest_neighbours
from chatpulse.llm.vectors import usable

ODD = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (None, [1.0] * 8)]


@pytest.fixture(scope="module")
def points():
    found = np.random.default_rng(4).standard_normal((300, 8)).round(2)
    found[100:180] = found[7]  # many copies: ties go to the smaller id
    return found


def table(spark, points):
    return usable(spark.createDataFrame([*enumerate(points.tolist()), *ODD], "vec_id long, embedding array<double>"))


def best(scores, own, k):
    order = sorted((-s, i) for i, s in enumerate(scores) if i != own)[:k]
    return [(n + 1, i) for n, (_, i) in enumerate(order)]


def test_nearest_neighbours(spark, points):
    rows = table(spark, points)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for r in nearest_neighbours(rows, rows.where("vec_id % 10 = 0"), k=5, leaf_rows=16).collect():
        assert r.vec_id != r.query_id and abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12
        hits += (r.rank, r.vec_id) in best((unit @ unit[r.query_id]).round(12), r.query_id, 5)
    assert hits >= 0.9 * 5 * 30


def test_neighbours_of_one_direction_are_ranked_by_id(spark):
    lengths = np.random.default_rng(2).permutation(40) + 1  # powers of two: every cosine is exactly 1
    rows = usable(spark.createDataFrame([(i, [2.0**n, 0.0, 2.0**n, 0.0]) for i, n in enumerate(lengths.tolist())], "vec_id long, embedding array<double>"))
    got = nearest_neighbours(rows.repartition(5), rows.where("vec_id % 20 = 0"), k=5).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == {(q, n + 1, i) for q in (0, 20) for n, i in enumerate([i for i in range(7) if i != q][:5])}
