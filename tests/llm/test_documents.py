"""The document operators against brute force, on small texts made up for these tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatpulse.llm import line_dedup, near_duplicates, packing, personal_data, quality, substring_dedup, token_files, token_lexicon
from chatpulse.llm.tokens import tokenizer_path

ODD = {1: None, 2: "", 3: " \n\t", 4: "one", 5: "x" * 30_000, 6: "é ß　漢字 <|endoftext|> it's 1234\r\n\n  two  ", 7: "one"}


def words(rng, n):
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "It's", "über", "x,", "42"]) + str(rng.randrange(60)) for _ in range(n))


def corpus(seed=5):
    rng = random.Random(seed)
    passage, line = words(rng, 30), words(rng, 12)
    texts = {i: "\n".join(words(rng, rng.randrange(1, 40)) for _ in range(3)) for i in range(10, 40)}
    for i in range(12, 40, 3):
        texts[i] += f"\n {line.upper() if i % 2 else line} \n{passage}"
    texts |= {40: texts[20], 41: texts[20] + " more", 42: texts[21].upper()}
    return texts | ODD


def test_repeated_passages(spark, documents):
    texts = corpus()
    seen, want = {}, {}
    for i in sorted(texts):
        w = (texts[i] or "").encode().split()
        gone = set()
        for p in range(len(w) - 12):
            if seen.setdefault(tuple(w[p:p + 13]), i) < i:
                gone.update(range(p, p + 13))
        want[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    got = {r.doc_id: tuple(r)[1:] for r in substring_dedup.dedup_passages(documents(texts)).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_repeated_passages_without_id_stay_where_they_are(spark, documents):
    docs = documents([(None, f"some  words {i}") for i in range(40)]).repartition(4)
    found = substring_dedup.dedup_passages(docs).select("*", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.kept for r in found) == sorted(f"some words {i}" for i in range(40)) and len({r.task for r in found}) > 1


def test_documents_spread_over_slots_whatever_their_ids(spark):
    # Ids as monotonically_increasing_id gives them, with 50 rows in a partition; small, large and negative ones.
    ids = [part * 2**33 + row for part in range(400) for row in range(50)] + [-1, -2**63, 2**63 - 1, 2**31 - 1]
    found = substring_dedup.dealt(spark.createDataFrame([(i,) for i in ids], "doc_id long"), 100).collect()
    assert [r.slot for r in found] == substring_dedup._slot_of(np.array(ids), 100).tolist()
    assert np.bincount([r.slot for r in found], minlength=100).max() < 3 * len(ids) / 100


def test_repeated_lines(spark, documents):
    texts = corpus()
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\x0c\r"))
    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    found = {}
    for i, own in lines.items():
        for x in own:
            found.setdefault(key(x), set()).add(i)
    gone = lambda i, x: len(key(x)) >= 40 and len(found[key(x)]) >= 5 and max(found[key(x)]) != i
    got = {r.row.doc_id: r.kept for r in line_dedup.dedup_lines(documents(texts)).collect()}
    assert got == {i: [x for x in own if not gone(i, x)] for i, own in lines.items()}
    assert sum(map(len, got.values())) < sum(map(len, lines.values()))


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(spark, documents, width):
    rng = random.Random(3)
    texts = corpus()
    base = words(rng, 120).split()
    for i in range(100, 140):  # a chain of small changes: its ends are far apart
        base[rng.randrange(120)] = f"new{i}"
        texts[i] = " ".join(base)
    sets = {}
    for i, t in texts.items():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(documents(texts), width).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_near_duplicates_compare_large_buckets_in_parts(spark, documents, monkeypatch):
    rng, across = random.Random(4), near_duplicates._across
    template = words(rng, 100)
    texts = {i: f"{template} {words(rng, 30)}" for i in range(150)}
    texts |= {200 + i: texts[i] + " more" for i in range(0, 150, 10)}

    def bounded(*args):
        def run(key, rows):
            assert len(rows) <= 75, "a task holds most of a bucket"
            return across(*args)(key, rows)
        return run
    monkeypatch.setattr(near_duplicates, "_across", bounded)
    found = near_duplicates.near_duplicate_groups(documents(texts), part_shingles=2000).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - 200 if i >= 200 else i for i in texts}


def test_personal_data(spark, documents):
    texts = {1: "mail a.b@mail.example.com, or +1 (389) 555-5010 and 10.0.0.999 1.2.3.4.5", 2: "card 4111 1111 1111 1111; 4111 1111 1111 1112",
             3: "password=e3b3ed3cc8548923d6 é 漢 x@y.zz_b@c.dd", 4: None, 5: "", 6: "nothing here, version 2.0", 7: "1" * 20_000 + "@" * 3}
    got = {r.row.doc_id: (r.spans, r.text) for r in personal_data.find_personal_data(documents(texts)).select(
        "row", "spans", personal_data.redact(F.col("row.text"), F.col("spans")).alias("text")).collect()}
    certain = {i: [(personal_data.KINDS[s.kind], texts[i][s.start:s.end]) for s in spans if s.certain] for i, (spans, _) in got.items()}
    assert certain == {
        1: [("email", "a.b@mail.example.com"), ("phone", "+1 (389) 555-5010"), ("ip", "1.2.3.4")], 2: [("card", "4111 1111 1111 1111")],
        3: [("email", "x@y.zz"), ("email", "_b@c.dd")], 4: [], 5: [], 6: [], 7: []}
    assert got[1][1] == "mail [EMAIL], or [PHONE] and 10.0.0.999 [IP].5" and got[6][1] == texts[6] and got[4][1] is None


def test_long_credentials_are_covered_whole(spark, documents):
    value = "eyJ0" + "aB3_." * 500  # made up for this test
    text = documents({1: f'token={value} and password: "{value}" end'}).select(personal_data.proposed_spans(F.col("text")).alias("spans"), "text")
    found = text.select(personal_data.redact(F.col("text"), F.filter("spans", lambda s: s.getField("kind") == personal_data.KINDS.index("secret")))).first()[0]
    assert found == "[SECRET] and [SECRET] end"


def test_packing(spark, documents):
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    texts = corpus()
    rows = packing.pack_documents(documents(texts), path, size=64, shard_pieces=16).collect()
    total, filled = 0, {}
    for i, t in texts.items():
        n = len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) + 1
        own = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        assert own == [(k, a, min(64, n - a)) for k, a in enumerate(range(0, n, 64))]
        total += n
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in filled.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64
    assert len(filled) <= 1.05 * total / 64 + 1


def test_sequence_numbers_differ(spark):
    sides = [(0, 1, 2**12 - 1), (0, 1, 2**34 - 1), (0, 1, 2**17 - 1)]
    rows = [(a, b, c) for a in sides[0] for b in sides[1] for c in sides[2]]
    found = spark.createDataFrame(rows, "level int, shard long, bin long").select(packing.sequence_number("level", "shard", "bin")).collect()
    assert len(set(found)) == len(rows) and min(found)[0] == 0


def test_packing_ends_with_room_that_nothing_fills(spark, documents, monkeypatch):
    packed, levels = packing._packed, []

    def counted(*args):
        levels.append(args)
        assert len(levels) < 12
        return packed(*args)
    monkeypatch.setattr(packing, "_packed", counted)
    path = tokenizer_path("word_bpe_49k.json")
    for lengths, least in (([40] * 90, 90), ([30, 31, 33, 34, 36] * 30, 90)):
        levels.clear()
        texts = {i: " ".join(["the"] * (n - 1)) for i, n in enumerate(lengths)}
        rows = packing.pack_documents(documents(texts), path, size=64, shard_pieces=16).collect()
        assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
        assert least <= len({r.sequence_id for r in rows}) <= 1.1 * least


def test_token_round_trip(spark, documents):
    from tokenizers import Tokenizer
    path = tokenizer_path("byte_bpe_50k.json")
    texts, model = corpus(), Tokenizer.from_file(path)
    for r in token_lexicon.encode_and_decode(documents(texts), path, lexicon_size=50).collect():
        ids = model.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == model.decode(ids, skip_special_tokens=False)


def test_lexicon_takes_short_pieces_only(spark, documents):
    texts = {i: t for i, t in enumerate(["漢字" * 20_000, "漢字" * 20_000, "a bc a", "x" * 64, "x" * 65])}
    assert sorted(token_lexicon.frequent_pieces(documents(texts), 100)) == [" a", " bc", "a", "x" * 64]


def test_lexicon_finds_its_pieces_only():
    import pyarrow as pa
    entries = {w.encode(): [n, n + 1][:1 + n % 2] for n, w in enumerate(["a", "ab", "abc", "b", "bc", "tops", "stops", "top"])}
    lexicon = token_lexicon.Lexicon(token_lexicon.compile_lexicon(entries))
    asked = [*(k.decode() for k in entries), "", "abcd", "to", "c", "stopsx"]
    numbers = lexicon.find(pa.array(asked, pa.large_string()))
    assert [lexicon.ids[lexicon.offsets[n]:lexicon.offsets[n + 1]].tolist() if n >= 0 else None for n in numbers] == [entries.get(a.encode()) for a in asked]


def test_token_files(spark, documents, tmp_path):
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    texts, model, start = corpus(), Tokenizer.from_file(path), 0
    token_files.write_token_files(documents(texts), str(tmp_path / "ids"), path)
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        ids = model.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        start += len(ids)


def test_quality(spark, documents):
    rng = random.Random(1)
    texts = {i: words(rng, 80) if i % 2 else " ".join(w + "###" for w in words(rng, 80).split()) for i in range(400)}
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = quality.fit_quality(documents(texts), labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(documents(texts | {1000: None, 1001: ""}), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(300, 400)]) > 0.95
    assert 0 <= scores[1000] == scores[1001] <= 1
    untaught = quality.fit_quality(documents(texts), labels.limit(0))
    assert {r.score for r in quality.score_quality(documents(texts), untaught).collect()} == {0.5}


def test_empty_tables(spark, documents):
    none = documents({})
    word_file, byte_file = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
    for found in (substring_dedup.dedup_passages(none), line_dedup.dedup_lines(none), near_duplicates.near_duplicate_groups(none),
                  personal_data.find_personal_data(none), packing.pack_documents(none, word_file), token_lexicon.encode_and_decode(none, byte_file)):
        assert found.count() == 0


def test_rows_without_id_and_repeated_rows(spark, documents):
    text = words(random.Random(2), 60)
    docs = documents([(None, text), (5, text), (5, text), (6, text)])
    near = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()), key=str)
    assert near == [(5, 5, True), (5, 5, True), (6, 5, False), (None, None, True)]
    removed = sorted(((r.doc_id, r.n_removed) for r in substring_dedup.dedup_passages(docs).collect()), key=str)
    assert removed == [(5, 0), (5, 0), (6, 60), (None, 0)]
    assert all(len(r.kept) == 1 for r in line_dedup.dedup_lines(docs).collect())
