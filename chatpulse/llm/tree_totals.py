"""Totals over every subtree of a forest given as a table, by parallel tree contraction.

Rounds alternate between raking (all leaves leave and hand their values to their parents) and
compressing (of each chain of only children about half the nodes are spliced out). The number of
rounds so grows with the logarithm of the tree's depth. Leaves are done when they leave; spliced
nodes get their totals afterwards, last round first, from the child they had.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.corpus import written

JOB = "tree_totals"


def _added(rows: DataFrame, gains: DataFrame, values: list[str]) -> DataFrame:
    """`rows` with the sums of `gains` (parent, values) added to the parents' values."""
    sums = gains.groupBy(F.col("parent").alias("node")).agg(*(F.sum(v).alias(f"more_{v}") for v in values))
    return rows.join(sums, "node", "left").select("node", "parent", "depth", *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values))


def _spliced(rows: DataFrame) -> DataFrame:
    """node and child of nodes to splice out: only children's parents, no two of them neighbours."""
    only = rows.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"), F.min("node").alias("child")).where("n = 1")
    # Along a chain of consecutive depths every second node has the lowest rank around it.
    depth = F.col("depth")
    rank = F.struct(F.bit_count(depth.bitwiseAND(-depth) - 1), F.xxhash64("node"), "node")
    chain = rows.where("parent IS NOT NULL").join(only, "node").select("node", "child", rank.alias("rank"))
    above = chain.select(F.col("child").alias("node"), F.col("rank").alias("above"))
    below = chain.select(F.col("node").alias("child"), F.col("rank").alias("below"))

    def lower(other: str) -> Column:
        return F.col(other).isNull() | (F.col("rank") < F.col(other))
    return chain.join(above, "node", "left").join(below, "child", "left").where(lower("above") & lower("below")).select("node", "child")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """node and, for each column in `values`, its sum over the node and all nodes below it.

    `tree` has node (unique, of any type that can be joined), parent (null at roots; otherwise a
    node), depth (a whole number from 1, which speeds up long chains) and the columns `values` (whole
    numbers, not null). No join meets a parent once for each of its children, so a node may have any
    number of them. An empty table gives an empty result."""
    left, done, cut = written(tree.select("node", "parent", "depth", *values), JOB), [], []
    while True:
        children = left.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"))
        marked = written(left.join(children, "node", "left"), JOB)
        leaves = marked.where("n IS NULL")
        done.append(leaves.select("node", *values))
        inner = marked.where("n IS NOT NULL")
        if inner.isEmpty():
            break
        raked = written(_added(inner.drop("n"), leaves, values), JOB)
        spliced = written(_spliced(raked).join(raked, "node"), JOB)
        cut.append(spliced)
        new = spliced.select(F.col("child").alias("node"), F.col("parent").alias("grandparent"))
        kept = (raked.join(spliced.select("node"), "node", "left_anti").join(new, "node", "left")
                .withColumn("parent", F.coalesce("grandparent", "parent")))
        left = written(_added(kept, spliced, values), JOB)
    for nr in reversed(range(len(cut))):
        below = reduce(DataFrame.unionByName, done[nr + 1:]).select(F.col("node").alias("child"), *(F.col(v).alias(f"more_{v}") for v in values))
        found = cut[nr].join(below, "child").select("node", *((F.col(v) + F.col(f"more_{v}")).alias(v) for v in values))
        done[nr + 1] = done[nr + 1].unionByName(written(found, JOB))
    return reduce(DataFrame.unionByName, done)
