"""Moderators' toxicity verdicts and a word-based toxicity classifier learned from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.text import words


def latest_verdicts(labels: DataFrame) -> DataFrame:
    """doc_id, verdict, judged_at: per document, the label with the latest labelled_at among those
    with a toxic value; on a tie toxic (1) wins.

    Time and verdict are packed into one integer, microseconds * 2 + verdict, whose maximum
    is the latest label with 1 ahead of 0 at equal times. A max over a bigint runs as a hash
    aggregate with a partial step; a max over a struct would sort.
    """
    packed = F.unix_micros("labelled_at") * 2 + F.when(F.col("toxic") == 1, 1).otherwise(0)
    return (labels.filter(F.col("toxic").isNotNull() & F.col("labelled_at").isNotNull())
            .groupBy("doc_id")
            .agg(F.max(packed).alias("__latest"))
            .select("doc_id", F.pmod(F.col("__latest"), F.lit(2)).cast("int").alias("verdict"),
                    F.timestamp_micros(F.shiftright("__latest", 1)).alias("judged_at")))


def verdicts(labels: DataFrame) -> DataFrame:
    """doc_id, verdict: the latest verdict on each document."""
    return latest_verdicts(labels).select("doc_id", "verdict")


def conflicting_labels(labels: DataFrame) -> DataFrame:
    """Documents with both a toxic and a non-toxic label: n_labels (distinct moderator, verdict,
    time), n_toxic among them and the number of distinct moderators."""
    distinct = (labels.filter(F.col("toxic").isNotNull())
                .select("doc_id", "moderator", "toxic", "labelled_at").distinct())
    per = distinct.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count(F.when(F.col("toxic") == 1, 1)).alias("n_toxic"),
        F.count_distinct("moderator").alias("moderators"))
    return per.filter((F.col("n_toxic") > 0) & (F.col("n_toxic") < F.col("n_labels")))


# Largest vocabulary sent whole to every task when scoring (about 30 bytes a word); larger
# tables are joined by a shuffle, where adaptive execution splits the partitions of very
# common words.
BROADCAST_VOCABULARY = 300_000


def fit_naive_bayes(training: DataFrame) -> tuple[DataFrame, dict]:
    """Multinomial naive Bayes on word counts with add-one smoothing.

    `training` has message and label (0 or 1). Returns the word table (word, delta) where
    delta = log P(word | 1) - log P(word | 0), with P(word | c) = (count in c + 1) /
    (words in c + V) and V the number of distinct training words, and a dict with the class
    priors (share of training messages per label) and the table's size.
    """
    occ = training.select("label", F.explode(words("message")).alias("word"))
    per_word = occ.groupBy("word").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("c1"),
        F.count(F.when(F.col("label") == 0, 1)).alias("c0"))
    stats = per_word.agg(F.count(F.lit(1)).alias("v"), F.sum("c1").alias("t1"),
                         F.sum("c0").alias("t0")).first()
    docs = training.groupBy().agg(F.count(F.when(F.col("label") == 1, 1)).alias("d1"),
                                  F.count(F.lit(1)).alias("d")).first()
    v, t1, t0 = stats["v"], stats["t1"] or 0, stats["t0"] or 0
    table = per_word.select(
        "word", "c0", "c1",
        (F.log((F.col("c1") + 1) / F.lit(float(t1 + v))) - F.log((F.col("c0") + 1) / F.lit(float(t0 + v))))
        .alias("delta"))
    model = {"vocabulary": v, "toxic_words": t1, "clean_words": t0,
             "prior_toxic": docs["d1"] / docs["d"] if docs["d"] else 0.0}
    return table, model


def apply_naive_bayes(messages: DataFrame, key_col: str, table: DataFrame, model: dict) -> DataFrame:
    """key_col, p_toxic, predicted for every message (message not null).

    p_toxic = sigmoid(log prior odds + sum of word deltas); words outside the vocabulary are
    ignored, so a message without known words gets the prior.
    """
    import math
    p1 = model["prior_toxic"]
    prior = (math.log(p1) - math.log(1 - p1)) if 0 < p1 < 1 else (math.inf if p1 >= 1 else -math.inf)
    vocab = table.select("word", "delta")
    if model["vocabulary"] <= BROADCAST_VOCABULARY:
        vocab = F.broadcast(vocab)
    # explode_outer keeps one row for a message without words, and the left join keeps words
    # outside the vocabulary with a null delta, so one aggregation per message gives every
    # message its evidence with no join back to the messages.
    occ = messages.select(key_col, F.explode_outer(words("message")).alias("word"))
    sums = occ.join(vocab, "word", "left").groupBy(key_col).agg(F.sum("delta").alias("evidence"))
    logit = F.lit(prior) + F.coalesce(F.col("evidence"), F.lit(0.0))
    return (sums.select(key_col, (1 / (1 + F.exp(-logit))).alias("p_toxic"))
            .withColumn("predicted", F.when(F.col("p_toxic") > 0.5, 1).otherwise(0).cast("int")))
