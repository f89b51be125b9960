"""Ranked word search against brute force, on texts made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from chatpulse.llm.lexical_search import ranked_search

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")
ODD = {900: None, 901: "", 902: " ,.;", 903: "word1 " * 700, 904: "É é 漢字 x_y\tz\x00q", 905: "x" * 30_000}


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(texts, queries, k):
    docs = [(i, Counter(terms(t))) for i, t in texts]
    filled, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holding = Counter(w for _, c in docs for w in c)
    want = set()
    for item, text in queries:
        scores = []
        for i, c in docs:
            length = 25 + 75 * sum(c.values()) * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in terms(text) if w in c)
            scores += [(-score, i)] if score > 0 and i is not None else []
        want |= {(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])}
    return want


@pytest.mark.parametrize("block", [1024, 7])
def test_ranked_search(spark, documents, block):
    rng = random.Random(2)
    say = lambda n: " ".join(rng.choice(["Word", "wörd", "the-", "x."]) + str(int(rng.paretovariate(0.5)) % 500) for _ in range(n))
    texts = [(i, say(rng.randrange(1, 120))) for i in range(300)]
    texts += [(400 + i, texts[7][1]) for i in range(40)]  # copies: ties go to the smaller doc_id
    texts += [(None, say(30)), (8, say(30)), *ODD.items()]
    queries = [(i, say(12)) for i in range(15)] + [(20, texts[7][1]), (21, None), (22, "nowhere"), (23, "漢字 É word1 word1 z"), (24, "!")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    got = ranked_search(documents(texts).repartition(3), items.union(items.limit(2)), k=6, block_queries=block).collect()
    assert {tuple(r) for r in got} == ranked(texts, queries, 6) and len(got) == len({(r.item_id, r.rank) for r in got})


def test_ranked_search_without_rows(spark, documents):
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert ranked_search(documents({}), items).count() == 0
    assert ranked_search(documents({1: "a word"}), items.where("false")).count() == 0
