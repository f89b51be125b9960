"""The tree of shared beginnings of conversations, as used to train or serve each beginning once.

A node stands for one sequence of first turns. Its key is an exclusive or of 128-bit hashes of
(place, role, text) over those turns, so a running aggregate gives the keys of a whole conversation.
Totals over subtrees come from parallel tree contraction (see tree_totals).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatpulse.llm.corpus import written
from chatpulse.llm.tree_totals import subtree_totals

JOB = "prefix_trie"
KEY = ["a", "b"]
#: Parents with more than this share of all nodes as their children are joined by broadcast: there
#: can't be more than its inverse of them.
LARGE_SHARE = 0.001


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, part, place (from 1 in each conversation), role and text, ordered by turn (null first),
    then role and text; a null role or text is empty. Rows without a conv_id are left out.

    Rows are dealt by ranges of (conv_id, turn), numbered within their range (`part`) and shifted by
    what the conversation has in earlier ones, so a conversation may hold any share of all turns."""
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(
        F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    dealt = written(rows.repartitionByRange("conv_id", "turn").withColumn("part", F.spark_partition_id()), JOB)
    own = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text"))
    earlier = Window.partitionBy("conv_id").orderBy("part")
    parts = dealt.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select("conv_id", "part", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    return dealt.withColumn("own", own).join(parts, ["conv_id", "part"]).select("conv_id", "part", (F.col("own") + F.col("before")).alias("place"), "role", "text")


def _paths(turns: DataFrame) -> DataFrame:
    """conv_id, depth, the node's key a, b and its parent's up_a, up_b, and chars for every turn of
    every conversation; ends marks a conversation's last one."""
    sides = [F.xxhash64(F.lit(side), "place", "role", "text").alias(f"own_{key}") for side, key in enumerate(KEY)]
    rows = written(numbered_turns(turns).select("conv_id", "part", "place", F.char_length("text").cast("long").alias("chars"), *sides), JOB)
    within = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.max("place").alias("last"), *(F.bit_xor(f"own_{k}").alias(k) for k in KEY))
    parts = parts.select("conv_id", "part", F.max("last").over(Window.partitionBy("conv_id")).alias("last"), *(
        F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"before_{k}") for k in KEY))
    keyed = rows.select("*", *(F.bit_xor(f"own_{k}").over(within).alias(f"run_{k}") for k in KEY)).join(parts, ["conv_id", "part"])
    keys = [F.col(f"run_{k}").bitwiseXOR(F.col(f"before_{k}")) for k in KEY]
    return keyed.select("conv_id", F.col("place").alias("depth"), *(key.alias(k) for key, k in zip(keys, KEY)), *(
        key.bitwiseXOR(F.col(f"own_{k}")).alias(f"up_{k}") for key, k in zip(keys, KEY)), "chars", (F.col("place") == F.col("last")).alias("ends"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Nodes with n_children and parent_conv_id."""
    children = nodes.where("depth > 0").groupBy(*(F.col(f"up_{k}").alias(k) for k in KEY)).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), JOB)
    parents = nodes.where("n_children > 0").select(*(F.col(k).alias(f"up_{k}") for k in KEY), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.col("n_children") > LARGE_SHARE * nodes.count()
    few, up = F.broadcast(parents.where(large).drop("n_children")), ["up_a", "up_b"]
    below = nodes.where("depth > 0")
    return (nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
            .unionByName(below.join(few, up)).unionByName(below.join(few, up, "left_anti").join(parents.where(~large).drop("n_children"), up)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree and the node where each conversation ends.

    `turns` has conv_id, turn (their order), role and text; `conversations` has the conv_id of all
    conversations, if some have no turn. Conversations are alike as far as their turns' roles and texts
    are. Nodes: a and b (the key), conv_id (the smallest conversation that begins so), depth (number of
    turns), parent_conv_id (null at the root), n_convs, n_children, n_leaves (nodes without children in
    the subtree) and saved_chars: what sharing saves, summed over the subtree, n_convs - 1 times the
    characters of each node's last text. Ends: conv_id, a, b.

    A null role or text is empty; turns of equal number are ordered by role and text; a repeated row is
    one more turn. Rows without a conv_id are left out, other columns may have any names, and without
    any conversation both results are empty."""
    paths = written(_paths(turns), JOB)
    known = paths.where("depth = 1").select("conv_id")
    members = known if conversations is None else conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).union(known).distinct()
    members = written(members, JOB)
    none = [F.lit(0).cast("long").alias(c) for c in ("a", "b", "up_a", "up_b", "chars")]
    root = members.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select("conv_id", F.lit(0).alias("depth"), *none, "n_convs")
    nodes = paths.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), *(F.min(c).alias(c) for c in ("depth", "up_a", "up_b", "chars")), F.count("*").alias("n_convs"))
    nodes = written(_with_parents(written(nodes.unionByName(root), JOB)), JOB)
    up = F.when(F.col("depth") > 0, F.struct(F.col("up_a").alias("a"), F.col("up_b").alias("b")))
    tree = nodes.select(F.struct(*KEY).alias("node"), up.alias("parent"), F.col("depth").cast("long").alias("depth"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    totals = subtree_totals(tree, ["n_leaves", "saved_chars"]).select("node.*", "n_leaves", "saved_chars")
    ends = paths.where("ends").select("conv_id", *KEY).unionByName(members.join(known, "conv_id", "left_anti").select("conv_id", *none[:2]))
    return nodes.join(totals, KEY).select(*KEY, "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """a, b and the digest of each group's texts, which come in order; no group is held in memory."""
    key, digest = None, None
    for batch in batches:
        found = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) != key:
                if key is not None:
                    found.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digest_rows(found)
    if key is not None:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], names=[*KEY, "ends_sha256"])


def id_digests(ends: DataFrame) -> DataFrame:
    """a, b and ends_sha256: the SHA-256 of all conv_ids of (conv_id, a, b) that share a key, as text,
    ascending, joined by commas. Ids are joined in bounded groups first; the digest, which must read
    them in order, then takes those one by one."""
    groups = ends.groupBy(*KEY, F.floor(F.col("conv_id") / 4096).alias("range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    joined = groups.select(*KEY, "range", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))
    return joined.repartition(*KEY).sortWithinPartitions(*KEY, "range").mapInArrow(_digests, "a long, b long, ends_sha256 string")
