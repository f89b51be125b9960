"""Packing by patterns: every id once, no gaps, little padding. Texts are made up for these tests."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatpulse.llm.cutting_stock import best_pattern, pack_by_patterns, pattern_program
from chatpulse.llm.tokens import tokenizer_path


def check(documents, texts, size=256):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in texts}
    rows = pack_by_patterns(documents(texts).repartition(3), path, size=size).collect()
    sequences, found = {}, {}
    for r in rows:
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length].tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found.setdefault(r.doc_id, []).extend(range(r.start, r.start + r.length))
    copies = {i: sum(1 for j, _ in texts if j == i) for i, _ in texts}
    assert {i: sorted(places) for i, places in found.items()} == {i: sorted(list(range(len(own))) * copies[i]) for i, own in ids.items()}
    padding = 0
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= size
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else size - ends[-1]
    return padding / max(sum(map(len, ids.values())), 1), sum(r.length < r.doc_tokens <= size for r in rows)


def test_pack_by_patterns(documents):
    rng = random.Random(8)
    texts = [(i, " ".join(rng.choice(["word", "two,", "3", "über"]) for _ in range(int(rng.lognormvariate(4, 1))))) for i in range(500)]
    texts += [(900, None), (901, ""), (902, "x" * 5000), (7, texts[7][1]), (None, "no id")]
    padding, cut = check(documents, texts)
    assert padding < 0.04 and cut < 60


def test_documents_that_fill_no_sequence_are_cut(documents):
    assert check(documents, [(i, "word " * 160) for i in range(100)])[0] < 0.01  # whole, each would waste a third


@pytest.mark.parametrize("texts", [[], [(1, None)], [(1, "one"), (2, "one")]])
def test_few_documents_need_no_padding(documents, texts):
    assert check(documents, texts)[0] == 0


def test_patterns_reach_the_least_cost():
    sizes, counts = np.array([3, 4, 5]), np.array([20, 20, 20])
    assert best_pattern(sizes, np.array([3.0, 4.2, 5.0]), 12).tolist() == [0, 3, 0]
    used = pattern_program(sizes, counts, 12, 0.1)
    assert abs(sum(n for n, _ in used) - 20) < 0.1 and all(p @ sizes == 12 for n, p in used if n > 0.01)
