"""Lexicon polarity of chat text, in -1 to 1.

Rules. The text is lower-cased and split into scoring tokens (see functions.text). Every
lexicon term entry matching a token is a hit worth weight / 100. A modifier directly before
the term scales the hit by its weight / 100. A negator directly before the term, or directly
before that modifier, multiplies the hit by -0.5. A "!" directly after the term multiplies it
by 1.25. Each hit is clamped to [-1, 1]. The polarity is the mean of the hits, 0.0 without
hits and null for null text.

All arithmetic is on integers: a hit is weight * (modifier or 100) * (-1 if negated else 2) *
(5 if "!" else 4), clamped to +-80000, and the polarity is sum / (80000 * hits), one division.
The result is therefore the same however the data is partitioned.

`with_polarity` evaluates the rules row by row with built-in array functions against the
lexicon inlined as a literal of hash-bucketed maps: no shuffle, no join back to the rows, and it works unchanged
on a streaming DataFrame. `score_by_join` computes the same numbers with an explode, a join
to the lexicon table and an aggregation; it serves lexicons too large to inline.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.text import scoring_tokens
from chatpulse.operators.lexicon import MODIFIER, NEGATOR, TERM, Lexicon

SCALE = 80_000  # 100 (weight) * 100 (modifier) * 2 (negation) * 4 ("!")


ENTRY_TYPE = "struct<tw:array<int>,mw:int,neg:boolean>"


def _lexicon_lookup(spark, lex: Lexicon):
    """A function token -> struct<tw: term weights, mw: modifier weight, neg: is negator>.

    A map lookup scans its keys one by one, so the lexicon is split into hash buckets of
    about one entry each: the CRC-32 of the token's UTF-8 bytes picks the bucket, and only
    that small map is scanned. Spark's crc32 and Python's zlib.crc32 agree, so the driver
    places the keys without a Spark job. The buckets are written as one JSON string and
    parsed by from_json, which the optimizer folds into a constant once per query.
    """
    keys = sorted(set(lex.terms) | set(lex.modifiers) | set(lex.negators))
    n_buckets = 16
    while n_buckets < 2 * len(keys):
        n_buckets *= 2
    buckets = [{} for _ in range(n_buckets)]
    for k in keys:
        buckets[zlib.crc32(k.encode("utf-8")) % n_buckets][k] = {
            "tw": list(lex.terms[k]) if k in lex.terms else None,
            "mw": lex.modifiers.get(k), "neg": k in lex.negators}
    table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{ENTRY_TYPE}>>")
    return lambda t: F.try_element_at(
        F.get(table, F.pmod(F.crc32(t.cast("binary")), F.lit(n_buckets)).cast("int")), t)


def _clamp(x: Column) -> Column:
    return F.greatest(F.least(x, F.lit(SCALE)), F.lit(-SCALE))


def polarity(text: Column, lookup) -> Column:
    """Polarity of `text` as one expression: a left-to-right fold over its scoring tokens.

    The fold carries the hit sum and count, the lexicon entries of the two previous tokens
    (for modifiers and negators) and the current term's hits still waiting to learn whether
    a "!" follows. Every intermediate is a lambda variable, so the optimizer can move or copy
    the expression (for example into a pushed-down filter) without copying work inside it.
    A null text gives null.
    """
    zero = F.lit(0).cast("bigint")
    no_hits = F.array().cast("array<bigint>")
    no_entry = F.lit(None).cast(ENTRY_TYPE)
    start = F.struct(zero.alias("s"), F.lit(0).alias("c"), no_entry.alias("p1"), no_entry.alias("p2"),
                     no_hits.alias("pend"))

    def settle(pending: Column, bang_factor: Column) -> Column:
        return F.aggregate(pending, zero, lambda a, h: a + _clamp(h * bang_factor))

    def step(acc: Column, tok: Column) -> Column:
        entry = lookup(tok)
        bang = F.when(tok == "!", F.lit(5)).otherwise(F.lit(4)).cast("bigint")
        prev, before = acc.getField("p1"), acc.getField("p2")
        mod = prev.getField("mw")
        negated = F.coalesce(prev.getField("neg"), F.lit(False)) | (
            mod.isNotNull() & F.coalesce(before.getField("neg"), F.lit(False)))
        factor = F.coalesce(mod, F.lit(100)).cast("bigint") * F.when(negated, F.lit(-1)).otherwise(F.lit(2))
        pend = F.coalesce(F.transform(entry.getField("tw"), lambda w: w.cast("bigint") * factor), no_hits)
        return F.struct(
            (acc.getField("s") + settle(acc.getField("pend"), bang)).alias("s"),
            (acc.getField("c") + F.size(acc.getField("pend"))).alias("c"),
            entry.alias("p1"), prev.alias("p2"), pend.alias("pend"))

    def finish(acc: Column) -> Column:
        total = acc.getField("s") + settle(acc.getField("pend"), F.lit(4).cast("bigint"))
        hits = acc.getField("c") + F.size(acc.getField("pend"))
        return F.when(hits == 0, F.lit(0.0)).otherwise(total.cast("double") / (F.lit(float(SCALE)) * hits))

    return F.aggregate(scoring_tokens(text), start, step, finish)


def with_polarity(df: DataFrame, text_col: str, lexicon: Lexicon | DataFrame, out_col: str = "polarity") -> DataFrame:
    """Add `out_col` (double) with the polarity of `text_col`; one output row per input row.

    A lexicon too large to inline comes as its table. Each distinct text is then scored once by
    joins, which batch DataFrames allow but streams don't: stream such rows through foreachBatch."""
    if isinstance(lexicon, DataFrame):
        scores = score_by_join(df.select(F.col(text_col).alias("__text")).where("__text is not null").distinct(),
                               ["__text"], "__text", lexicon, out_col)
        return df.join(scores, df[text_col] == scores["__text"], "left").drop("__text")
    return df.withColumn(out_col, polarity(F.col(text_col), _lexicon_lookup(df.sparkSession, lexicon)))


def score_by_join(df: DataFrame, key_cols: list[str], text_col: str, lexicon: DataFrame,
                  out_col: str = "polarity") -> DataFrame:
    """The same polarity computed with an explode and joins to the lexicon table.

    Returns `key_cols` plus `out_col`, one row per distinct key. Rows must be unique on
    `key_cols`. The lexicon joins are hash joins Spark may broadcast when its statistics show
    the lexicon is small; each token row carries its two predecessors and successor, so no
    window is needed.
    """
    lex = lexicon.select(F.lower("token").alias("tok"), "kind", "weight")
    terms = lex.filter(F.col("kind") == TERM).select(F.col("tok"), F.col("weight").alias("tw"))
    mods = (lex.filter(F.col("kind") == MODIFIER).groupBy("tok")
            .agg(F.max("weight").alias("mw")))
    negs = lex.filter(F.col("kind") == NEGATOR).select("tok").distinct().withColumn("neg", F.lit(True))

    toks = df.select(*key_cols, scoring_tokens(F.col(text_col)).alias("t"))
    rows = toks.select(*key_cols, F.posexplode("t").alias("pos", "tok"), "t").select(
        *key_cols, "tok",
        F.get("t", F.col("pos") - 1).alias("p1"),
        F.get("t", F.col("pos") - 2).alias("p2"),
        (F.get("t", F.col("pos") + 1) == "!").alias("bang"))
    hit_rows = (rows.join(terms, "tok")
                .join(mods.withColumnRenamed("tok", "p1"), "p1", "left")
                .join(negs.withColumnRenamed("tok", "p1").withColumnRenamed("neg", "neg1"), "p1", "left")
                .join(negs.withColumnRenamed("tok", "p2").withColumnRenamed("neg", "neg2"), "p2", "left"))
    negated = F.col("neg1").isNotNull() | (F.col("mw").isNotNull() & F.col("neg2").isNotNull())
    hit = (F.col("tw").cast("bigint") * F.coalesce("mw", F.lit(100)).cast("bigint")
           * F.when(negated, -1).otherwise(2) * F.when(F.coalesce("bang", F.lit(False)), 5).otherwise(4))
    clamped = F.greatest(F.least(hit, F.lit(SCALE)), F.lit(-SCALE))
    sums = hit_rows.groupBy(*key_cols).agg(F.sum(clamped).alias("s"), F.count(F.lit(1)).alias("k"))
    base = df.select(*key_cols, F.col(text_col).isNull().alias("__null"))
    return (base.join(sums, key_cols, "left")
            .select(*key_cols,
                    F.when(F.col("__null"), F.lit(None).cast("double"))
                    .when(F.coalesce("k", F.lit(0)) == 0, F.lit(0.0))
                    .otherwise(F.col("s").cast("double") / (F.lit(float(SCALE)) * F.col("k")))
                    .alias(out_col)))
