"""The bucketed store: upserts replace and add by key, and leave other buckets' files alone."""

import os

import pytest
from pyspark.sql import functions as F

from chatpulse.sinks import keyed_store
from chatpulse.sinks.keyed_store import read_manifest, read_store, upsert


def files(root):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(f"{root}/data") for name in names}


def rows(spark, ids, text):
    return spark.createDataFrame([(i, f"{text}{i}") for i in ids], "id long, text string")


def content(df):
    return {r.id: r.text for r in df.collect()}


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    root = str(tmp_path / "store")
    assert read_store(spark, root) is None
    upsert(spark, root, rows(spark, range(1000), "a"), ["id"], buckets=16)
    before, manifest = files(root), read_manifest(spark, root)
    one = [r.id for r in spark.range(1000).where(keyed_store._bucket(["id"], 16) == 5).collect()][:10]  # 1% of the keys
    got = upsert(spark, root, rows(spark, one, "b"), ["id"])
    assert content(got) == {i: f"b{i}" if i in one else f"a{i}" for i in range(1000)} == content(read_store(spark, root))
    after = read_manifest(spark, root)
    assert [b for b in after["folders"] if after["folders"][b] != manifest["folders"].get(b)] == ["5"]
    assert {f: t for f, t in files(root).items() if f in before} == before
    new = [f for f in files(root) if f not in before and f.endswith(".parquet")]
    assert new and all("__bucket=5/" in f for f in new)


def test_upsert_adds_keys_and_repeats_change_nothing(spark, tmp_path):
    root = str(tmp_path / "store")
    upsert(spark, root, rows(spark, [], "a"), ["id"], buckets=4)
    assert content(read_store(spark, root)) == {}
    for _ in range(2):
        upsert(spark, root, rows(spark, [1, 2], "a"), ["id"])
        upsert(spark, root, rows(spark, [2, 3], "b"), ["id"])
        upsert(spark, root, rows(spark, [], "c"), ["id"])
    assert content(read_store(spark, root)) == {1: "a1", 2: "b2", 3: "b3"}
    assert content(read_store(spark, root, rows(spark, [3, 9], ""))) == {3: "b3"}
    with pytest.raises(ValueError):
        upsert(spark, root, rows(spark, [1], "a"), ["text"])


def test_of_two_upserts_at_once_the_second_fails(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    upsert(spark, root, rows(spark, range(9), "a"), ["id"], buckets=4)
    write = keyed_store._write_manifest

    def overtaken(*args):
        monkeypatch.setattr(keyed_store, "_write_manifest", write)
        upsert(spark, root, rows(spark, [1], "first"), ["id"])
        write(*args)
    monkeypatch.setattr(keyed_store, "_write_manifest", overtaken)
    with pytest.raises(keyed_store.StoreChanged):
        upsert(spark, root, rows(spark, [1], "second"), ["id"])
    assert content(read_store(spark, root).where(F.col("id") == 1)) == {1: "first1"}
