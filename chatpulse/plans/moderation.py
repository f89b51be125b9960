"""Moderation jobs: label conflicts, how the toxic band matches verdicts, a learned toxicity
classifier and removal of replayed documents."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions.bands import TOXIC
from chatpulse.operators.calibration import fit_falling, with_probability
from chatpulse.operators.moderation import apply_naive_bayes, conflicting_labels, fit_naive_bayes, verdicts
from chatpulse.operators.stored import channel_key, stored_messages, with_band
from chatpulse.plans.scoring import score_text
from chatpulse.session import ensure_utc, work_dir
from chatpulse.sinks import snapshots
from chatpulse.sinks.judged_store import apply_labels, read_judged, store_documents
from chatpulse.sources.tables import read_table

VERDICTS_SQL = """
v AS (SELECT doc_id, max(struct_pack(l := labelled_at, t := toxic)).t AS verdict
      FROM moderation_labels WHERE toxic IS NOT NULL GROUP BY doc_id)"""

BANDED_SQL = """
s AS (SELECT DISTINCT doc_id, username, message, timestamp, channel, sentiment_score FROM sentiment_docs),
b AS (SELECT *, CAST(sentiment_score AS DOUBLE) AS score,
        CASE WHEN CAST(sentiment_score AS DOUBLE) < -0.5 THEN 'toxic'
             WHEN CAST(sentiment_score AS DOUBLE) < 0 THEN 'not nice'
             WHEN CAST(sentiment_score AS DOUBLE) = 0 THEN 'neutral'
             WHEN CAST(sentiment_score AS DOUBLE) <= 0.5 THEN 'somewhat nice'
             WHEN CAST(sentiment_score AS DOUBLE) > 0.5 THEN 'nice' END AS band
      FROM s)"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with both toxic and non-toxic verdicts, for a second review."""
    return conflicting_labels(read_table(spark, data_dir, "moderation_labels")).select(
        "doc_id", "n_labels", "n_toxic", "moderators")


LABEL_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT doc_id, moderator, toxic, labelled_at FROM moderation_labels
           WHERE toxic IS NOT NULL)
SELECT doc_id, count(*) AS n_labels, count(*) FILTER (WHERE toxic = 1) AS n_toxic,
       count(DISTINCT moderator) AS moderators
FROM d GROUP BY doc_id
HAVING count(*) FILTER (WHERE toxic = 1) > 0 AND count(*) FILTER (WHERE toxic = 0) > 0"""


def _judged_rows(spark: SparkSession, data_dir: str, judged: DataFrame) -> DataFrame:
    """The stored rows of judged documents, a small part of the store, before copies are dropped."""
    return read_table(spark, data_dir, "sentiment_docs").join(judged.select("doc_id"), "doc_id", "left_semi")


def toxic_band_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion table of the toxic band against moderators' latest verdicts."""
    judged = verdicts(read_table(spark, data_dir, "moderation_labels"))
    docs = with_band(stored_messages(_judged_rows(spark, data_dir, judged), "sentiment_score"))
    paired = docs.filter(F.col("score").isNotNull()).join(judged, "doc_id")
    return (paired.groupBy((F.col("band") == TOXIC).alias("predicted_toxic"),
                           F.col("verdict").alias("labelled_toxic"))
            .agg(F.count(F.lit(1)).alias("n")))


TOXIC_BAND_VS_LABELS_SQL = "WITH" + BANDED_SQL + "," + VERDICTS_SQL + """
SELECT band = 'toxic' AS predicted_toxic, verdict AS labelled_toxic, count(*) AS n
FROM b JOIN v USING (doc_id) WHERE score IS NOT NULL GROUP BY ALL"""


def label_coverage_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: messages, how many moderators judged, and how many of those were toxic."""
    docs = with_band(stored_messages(read_table(spark, data_dir, "sentiment_docs"), "sentiment_score"))
    joined = docs.filter(F.col("band").isNotNull()).join(
        verdicts(read_table(spark, data_dir, "moderation_labels")), "doc_id", "left")
    per = joined.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.count("verdict").alias("labelled"),
        F.count(F.when(F.col("verdict") == 1, 1)).alias("labelled_toxic"))
    return per.withColumn("toxic_rate", F.when(F.col("labelled") > 0,
                                               F.col("labelled_toxic") / F.col("labelled")))


LABEL_COVERAGE_BY_BAND_SQL = "WITH" + BANDED_SQL + "," + VERDICTS_SQL + """
SELECT band, count(*) AS n, count(verdict) AS labelled,
       count(*) FILTER (WHERE verdict = 1) AS labelled_toxic,
       CASE WHEN count(verdict) > 0 THEN count(*) FILTER (WHERE verdict = 1) / count(verdict) END
         AS toxic_rate
FROM b LEFT JOIN v USING (doc_id) WHERE band IS NOT NULL GROUP BY band"""


def toxic_naive_bayes(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn a multinomial naive Bayes toxicity model from verdicts and apply it to every
    stored message: doc_id, p_toxic, predicted. The fitted word table and priors are saved
    under `model_dir` (a new folder below the shared checkpoint folder by default)."""
    docs = stored_messages(read_table(spark, data_dir, "sentiment_docs"), "message").filter(
        F.col("message").isNotNull())
    training = docs.join(verdicts(read_table(spark, data_dir, "moderation_labels")), "doc_id").select(
        "message", F.col("verdict").alias("label"))
    table, model = fit_naive_bayes(training)
    out = model_dir or work_dir(spark, "toxic_naive_bayes")
    table.write.mode("overwrite").parquet(f"{out}/words")
    spark.createDataFrame([(json.dumps(model),)], "model string").coalesce(1).write.mode(
        "overwrite").text(f"{out}/priors")
    saved = spark.read.parquet(f"{out}/words")
    return apply_naive_bayes(docs, "doc_id", saved, model)


def dedupe_replayed_documents(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Remove documents stored twice by a topic replay.

    Documents with a timestamp that agree on username, message, timestamp and channel (nulls
    agree) are one message; the one with the smallest doc_id stays, with `copies` = group
    size. A document without timestamp stays alone. The result is written as the new store.
    """
    docs = stored_messages(read_table(spark, data_dir, "sentiment_docs"), "username", "message",
                           "timestamp", "channel", "sentiment_score")
    group = [F.col(c) for c in ("username", "message", "timestamp", "channel")]
    lone = F.when(F.col("timestamp").isNull(), F.col("doc_id")).alias("lone")
    kept = docs.groupBy(*group, lone).agg(
        F.min(F.struct("doc_id", "sentiment_score")).alias("first"), F.count(F.lit(1)).alias("copies"))
    result = kept.select(F.col("first.doc_id").alias("doc_id"), "username", "message", "timestamp",
                         "channel", F.col("first.sentiment_score").alias("sentiment_score"), "copies")
    root = store_root or work_dir(spark, "deduplicated_store")
    return snapshots.replace(spark, root, result)


DEDUPE_REPLAYED_DOCUMENTS_SQL = """
WITH s AS (SELECT DISTINCT doc_id, username, message, timestamp, channel, sentiment_score
           FROM sentiment_docs)
SELECT min(doc_id) AS doc_id, username, message, timestamp, channel,
       min(struct_pack(d := doc_id, s := sentiment_score)).s AS sentiment_score, count(*) AS copies
FROM s GROUP BY username, message, timestamp, channel,
                CASE WHEN timestamp IS NULL THEN doc_id END"""


def moderator_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per moderator: verdicts given, share toxic, and how often the next verdict on the same
    document (by time, from anyone) disagreed, to balance and calibrate the review queue.

    Labels with a toxic value count once per (document, moderator, verdict, time). The next
    verdict is found with a window per document, which holds only that document's few labels.
    """
    labels = (read_table(spark, data_dir, "moderation_labels").filter(F.col("toxic").isNotNull())
              .select("doc_id", "moderator", "toxic", "labelled_at").distinct())
    nxt = Window.partitionBy("doc_id").orderBy("labelled_at", "moderator", "toxic")
    with_next = labels.withColumn("next_toxic", F.lead("toxic").over(nxt))
    return with_next.groupBy("moderator").agg(
        F.count(F.lit(1)).alias("labels"),
        (F.count(F.when(F.col("toxic") == 1, 1)) / F.count(F.lit(1))).alias("toxic_share"),
        F.count("next_toxic").alias("followed"),
        F.count(F.when(F.col("next_toxic") != F.col("toxic"), 1)).alias("reversed"))


MODERATOR_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT doc_id, moderator, toxic, labelled_at FROM moderation_labels
           WHERE toxic IS NOT NULL),
n AS (SELECT *, lead(toxic) OVER (PARTITION BY doc_id ORDER BY labelled_at, moderator, toxic)
                AS next_toxic FROM d)
SELECT moderator, count(*) AS labels, count(*) FILTER (WHERE toxic = 1) / count(*) AS toxic_share,
       count(next_toxic) AS followed, count(*) FILTER (WHERE next_toxic <> toxic) AS reversed
FROM n GROUP BY moderator"""


def scorer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the stored and the lexicon scores separate messages that moderators found toxic.

    separation is the share of pairs of a toxic and a clean document in which the toxic one scores
    lower, ties counting half. It follows from the documents per score; no pair is formed."""
    judged = verdicts(read_table(spark, data_dir, "moderation_labels"))
    docs = (stored_messages(_judged_rows(spark, data_dir, judged), "message", "sentiment_score")
            .where("message IS NOT NULL AND sentiment_score IS NOT NULL").join(judged, "doc_id"))
    scored = score_text(spark, data_dir, docs, ["doc_id"], "message")
    per = (scored.select("verdict", F.explode(F.create_map(F.lit("stored"), F.col("sentiment_score"), F.lit("lexicon"), F.col("polarity").cast("float")))
                         .alias("scorer", "score"))
           .groupBy("scorer", "score").agg(F.sum("verdict").alias("toxic"), F.sum(1 - F.col("verdict")).alias("clean")))
    higher = F.sum("clean").over(Window.partitionBy("scorer").orderBy(F.desc("score"))) - F.col("clean") / 2
    found = per.withColumn("won", F.col("toxic") * higher).groupBy("scorer").agg(
        F.sum("toxic").alias("toxic_n"), F.sum("clean").alias("clean_n"), F.sum("won").alias("won"))
    both = spark.createDataFrame([("stored",), ("lexicon",)], "scorer string").join(found, "scorer", "left")
    pairs = F.col("toxic_n") * F.col("clean_n")
    return both.select("scorer", F.coalesce("toxic_n", F.lit(0)).alias("toxic_n"), F.coalesce("clean_n", F.lit(0)).alias("clean_n"),
                       F.when(pairs > 0, F.col("won") / pairs).alias("separation"))


def store_moderator_verdicts(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the stored messages into a document store, then moderators' labels day by day, as they
    come in; returns the store with the verdict on each document and when it was given."""
    ensure_utc(spark)
    root = store_root or work_dir(spark, "judged_store")
    docs = read_table(spark, data_dir, "sentiment_docs")
    store_documents(spark, root, stored_messages(docs, *docs.columns[1:]))
    labels = read_table(spark, data_dir, "moderation_labels").withColumn("day", F.to_date("labelled_at"))
    for row in labels.where("toxic IS NOT NULL AND day IS NOT NULL").select("day").distinct().orderBy("day").collect():
        apply_labels(spark, root, labels.where(F.col("day") == row.day))
    return read_judged(spark, root)


STORE_MODERATOR_VERDICTS_SQL = """
WITH s AS (SELECT DISTINCT doc_id, username, message, timestamp, channel, sentiment_score FROM sentiment_docs),
v AS (SELECT doc_id, max(struct_pack(l := labelled_at, t := toxic)) AS last
      FROM moderation_labels WHERE toxic IS NOT NULL GROUP BY doc_id)
SELECT s.*, v.last.t AS verdict, v.last.l AS judged_at FROM s LEFT JOIN v USING (doc_id)"""


def expected_toxicity(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """How toxic each channel and the whole chat (channel null) are by the toxic band, and by the
    chance, learned from moderators' verdicts, that a message with such a score is found toxic.

    The fitted function is saved below `model_dir` (a new folder below the shared one by default)."""
    judged = verdicts(read_table(spark, data_dir, "moderation_labels"))
    labelled = (stored_messages(_judged_rows(spark, data_dir, judged), "sentiment_score").where("sentiment_score IS NOT NULL")
                .join(judged, "doc_id").select(F.col("sentiment_score").cast("double").alias("score"), "verdict"))
    model = fit_falling(labelled, "score", "verdict")
    if model is not None:
        model.save(model_dir or work_dir(spark, "expected_toxicity"))
    docs = with_band(stored_messages(read_table(spark, data_dir, "sentiment_docs"), "channel", "sentiment_score")).where("score IS NOT NULL")
    # Many messages share a score: the function is applied once for each score of a channel.
    per = docs.groupBy(channel_key().alias("channel"), "score", "band").agg(F.count("*").alias("n"))
    totals = with_probability(per, model, "score", "p").rollup("channel").agg(
        F.grouping("channel").alias("all"), F.sum("n").alias("scored"),
        (F.coalesce(F.sum(F.when(F.col("band") == TOXIC, F.col("n"))), F.lit(0)) / F.sum("n")).alias("toxic_share"),
        (F.sum(F.col("p") * F.col("n")) / F.sum("n")).alias("expected_share"))
    return totals.where("all = 1 OR channel IS NOT NULL").drop("all")
