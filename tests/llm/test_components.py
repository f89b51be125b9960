"""Connected components: right on any graph, and in few rounds on long chains."""

import random

from chatpulse.llm import components


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(5, 5), (1, 2), (2, 1)]
    root = list(range(300))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: find(x) for a, b in links if a != b for x in (a, b)}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    order, write, writes = list(range(1000)), components.written, []
    random.Random(1).shuffle(order)

    def counted(*args, **options):
        writes.append(1)
        return write(*args, **options)
    monkeypatch.setattr(components, "written", counted)
    got = components.connected_components(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long"))
    assert got.select("component").distinct().collect() == [(0,)] and got.count() == 1000
    assert (len(writes) - 2) / 2 <= 12  # two tables are written in each round
