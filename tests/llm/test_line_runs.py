"""Sorted runs of line hashes that grow batch by batch, against counts of all lines at once."""

import random

from chatpulse.llm import line_dedup


def test_batches_added_one_by_one_count_like_all_at_once(spark, capfd):
    rng = random.Random(6)
    rows = [(rng.choice([1, 2, rng.randrange(200)]), 0, doc) for doc in range(120) for _ in range(6)]  # two lines are very common
    found = {}
    for line, _, doc in rows:
        found.setdefault(line, set()).add(doc)
    want = {(line, len(docs), max(docs)) for line, docs in found.items() if len(docs) >= 3}
    runs = line_dedup.LineRuns(buckets=3)
    for nr in (2, 0, 4, 1, 3):  # neither from old to new nor from new to old
        batch = [r for r in rows if r[2] % 5 == nr]
        runs.add(spark.createDataFrame(batch, "hash_a long, hash_b long, doc_id long"))
        assert sum(run.count() for run in runs._runs()) == len({r[0] for run in runs._runs() for r in run.collect()})
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {(r.hash_a, r.n_docs, r.keeper) for r in runs.shared(3).collect()} == want
    capfd.readouterr()
    runs.levels[0][0].join(runs.levels[2][0].hint("merge"), line_dedup.KEY, "left_anti").explain()
    plan = capfd.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
