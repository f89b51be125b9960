"""Community-health charts over the stored scored messages (table sentiment_docs).

Every function takes a session and the folder holding the tables and returns the chart
table as a DataFrame. A "stored message" is one distinct doc_id: documents exported twice are
identical rows and count once; replays with a new doc_id count separately. The *_SQL
constants state the same results in DuckDB SQL over the tables registered as views; tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions.bands import TOXIC
from chatpulse.functions.text import STOPWORDS, words
from chatpulse.functions.timefmt import floor_time, utc_day
from chatpulse.operators.running import running_total
from chatpulse.operators.stored import channel_key, stored_messages, with_band, with_time
from chatpulse.operators.topk import top_k, top_k_per_group
from chatpulse.session import ensure_utc, work_dir
from chatpulse.sources.tables import read_table

# ---------------------------------------------------------------------------------------
# Shared SQL: stored messages with event_time, bucket_start, score and band.

STORED_MESSAGES_SQL = r"""
WITH s AS (SELECT DISTINCT doc_id, username, message, timestamp, channel, sentiment_score
           FROM sentiment_docs),
t AS (SELECT *,
        CASE WHEN regexp_full_match(timestamp,
                  '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?')
             THEN try_cast(replace(regexp_replace(timestamp, '(Z|\+00:00)$', ''), 'T', ' ')
                           AS TIMESTAMP) END AS event_time,
        CAST(sentiment_score AS DOUBLE) AS score
      FROM s),
m AS (SELECT *,
        make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 600000000) AS bucket_start,
        CASE WHEN score < -0.5 THEN 'toxic' WHEN score < 0 THEN 'not nice'
             WHEN score = 0 THEN 'neutral' WHEN score <= 0.5 THEN 'somewhat nice'
             WHEN score > 0.5 THEN 'nice' END AS band,
        lower(channel) AS lchannel
      FROM t)
"""

WORDS_SQL = r"""
, w AS (SELECT doc_id, band, unnest(regexp_extract_all(lower(message),
                 '[\p{L}\p{N}]+(?:''\p{L}+)?')) AS keyword
        FROM m WHERE message IS NOT NULL)
"""


def _docs(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    ensure_utc(spark)
    return stored_messages(read_table(spark, data_dir, "sentiment_docs"), *cols)


def _keyword_counts(df: DataFrame, stopwords=()) -> DataFrame:
    kw = df.select(F.explode(words("message")).alias("keyword"))
    if stopwords:
        kw = kw.filter(~F.col("keyword").isin(*stopwords))
    return kw.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))



# ---------------------------------------------------------------------------------------
# Bands


def sentiment_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of each stored message's score: toxic, not nice, neutral, somewhat nice or nice."""
    return with_band(_docs(spark, data_dir, "sentiment_score")).select("doc_id", "band")


SENTIMENT_BAND_SQL = STORED_MESSAGES_SQL + "SELECT doc_id, band FROM m"


def band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic the chat is overall: messages, share and mean score per band."""
    m = with_band(_docs(spark, data_dir, "sentiment_score")).filter(F.col("band").isNotNull())
    per = m.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))
    return per.select("band", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"),
                      "mean_score")


BAND_SHARE_SQL = STORED_MESSAGES_SQL + """
SELECT band, count(*) AS n, count(*) / sum(count(*)) OVER () AS share, avg(score) AS mean_score
FROM m WHERE band IS NOT NULL GROUP BY band"""


def band_share_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, share and mean score per channel (case-insensitive) and band."""
    m = (with_band(_docs(spark, data_dir, "channel", "sentiment_score"))
         .filter(F.col("band").isNotNull() & F.col("channel").isNotNull())
         .withColumn("channel", channel_key()))
    per = m.groupBy("channel", "band").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))
    return per.select("channel", "band", "n",
                      (F.col("n") / F.sum("n").over(Window.partitionBy("channel"))).alias("share"),
                      "mean_score")


BAND_SHARE_BY_CHANNEL_SQL = STORED_MESSAGES_SQL + """
SELECT lchannel AS channel, band, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY lchannel) AS share, avg(score) AS mean_score
FROM m WHERE band IS NOT NULL AND channel IS NOT NULL GROUP BY lchannel, band"""


# ---------------------------------------------------------------------------------------
# Heatmaps


def sentiment_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages per 10-minute bucket and band."""
    return heatmap_of(_docs(spark, data_dir, "timestamp", "sentiment_score"))


def heatmap_of(docs: DataFrame) -> DataFrame:
    """The heatmap over stored messages that are already one row per doc_id."""
    m = with_band(with_time(docs))
    return (m.filter(F.col("event_time").isNotNull() & F.col("band").isNotNull())
            .groupBy("bucket_start", "band").agg(F.count(F.lit(1)).alias("n")))


SENTIMENT_HEATMAP_SQL = STORED_MESSAGES_SQL + """
SELECT bucket_start, band, count(*) AS n FROM m
WHERE event_time IS NOT NULL AND band IS NOT NULL GROUP BY ALL"""


def sentiment_heatmap_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages per channel (case-insensitive, lower-cased) and band."""
    m = with_band(_docs(spark, data_dir, "channel", "sentiment_score"))
    return (m.filter(F.col("channel").isNotNull() & F.col("band").isNotNull())
            .groupBy(channel_key().alias("channel"), "band").agg(F.count(F.lit(1)).alias("n")))


SENTIMENT_HEATMAP_BY_CHANNEL_SQL = STORED_MESSAGES_SQL + """
SELECT lchannel AS channel, band, count(*) AS n FROM m
WHERE channel IS NOT NULL AND band IS NOT NULL GROUP BY ALL"""


def sentiment_heatmap_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored messages per username (exact) and band."""
    m = with_band(_docs(spark, data_dir, "username", "sentiment_score"))
    return (m.filter(F.col("username").isNotNull() & F.col("band").isNotNull())
            .groupBy("username", "band").agg(F.count(F.lit(1)).alias("n")))


SENTIMENT_HEATMAP_BY_USER_SQL = STORED_MESSAGES_SQL + """
SELECT username, band, count(*) AS n FROM m
WHERE username IS NOT NULL AND band IS NOT NULL GROUP BY ALL"""


# ---------------------------------------------------------------------------------------
# Score counts


def score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per exact stored score (read as a double)."""
    return score_counts_of(_docs(spark, data_dir, "sentiment_score"))


def score_counts_of(docs: DataFrame) -> DataFrame:
    m = docs.filter(F.col("sentiment_score").isNotNull())
    return (m.groupBy(F.col("sentiment_score").cast("double").alias("sentiment_score"))
            .agg(F.count(F.lit(1)).alias("n")))


SCORE_COUNTS_SQL = STORED_MESSAGES_SQL + """
SELECT score AS sentiment_score, count(*) AS n FROM m WHERE score IS NOT NULL GROUP BY ALL"""


def score_counts_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of stored scores in bins of width 0.1: bin = floor(10 * score)."""
    m = _docs(spark, data_dir, "sentiment_score").filter(F.col("sentiment_score").isNotNull())
    return (m.groupBy(F.floor(F.col("sentiment_score").cast("double") * 10).cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")))


SCORE_COUNTS_BINNED_SQL = STORED_MESSAGES_SQL + """
SELECT CAST(floor(10 * score) AS INTEGER) AS bin, count(*) AS n FROM m
WHERE score IS NOT NULL GROUP BY ALL"""


# ---------------------------------------------------------------------------------------
# Series over 10-minute buckets


def unique_messages_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct message texts (exact) per 10-minute bucket; 0 when all texts are null."""
    m = with_time(_docs(spark, data_dir, "timestamp", "message")).filter(F.col("event_time").isNotNull())
    return m.groupBy("bucket_start").agg(F.count_distinct("message").alias("unique_messages"))


UNIQUE_MESSAGES_10M_SQL = STORED_MESSAGES_SQL + """
SELECT bucket_start, count(DISTINCT message) AS unique_messages FROM m
WHERE event_time IS NOT NULL GROUP BY ALL"""


def approx_unique_messages_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct texts per 10-minute bucket, with a HyperLogLog++ sketch of about 1%
    relative error per bucket, so memory stays fixed however long the history is."""
    m = with_time(_docs(spark, data_dir, "timestamp", "message")).filter(F.col("event_time").isNotNull())
    return m.groupBy("bucket_start").agg(
        F.approx_count_distinct("message", rsd=0.01).cast("bigint").alias("unique_messages"))


def cumulative_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 10-minute bucket: messages and the user's running total."""
    return cumulative_user_messages_of(_docs(spark, data_dir, "username", "timestamp"))


def cumulative_user_messages_of(docs: DataFrame) -> DataFrame:
    m = (with_time(docs)
         .filter(F.col("username").isNotNull() & F.col("event_time").isNotNull()))
    per = m.groupBy("username", "bucket_start").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("username").orderBy("bucket_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("cumulative_n", F.sum("n").over(w).cast("bigint"))


CUMULATIVE_USER_MESSAGES_SQL = STORED_MESSAGES_SQL + """
SELECT username, bucket_start, n,
       CAST(sum(n) OVER (PARTITION BY username ORDER BY bucket_start) AS BIGINT) AS cumulative_n
FROM (SELECT username, bucket_start, count(*) AS n FROM m
      WHERE username IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)"""


def cumulative_messages_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per 10-minute bucket and the running total of all messages."""
    m = with_time(_docs(spark, data_dir, "timestamp")).filter(F.col("event_time").isNotNull())
    per = m.groupBy("bucket_start").agg(F.count(F.lit(1)).alias("n"))
    return running_total(per, "bucket_start", "n", "cumulative_n", utc_day("bucket_start"))


CUMULATIVE_MESSAGES_OVERALL_SQL = STORED_MESSAGES_SQL + """
SELECT bucket_start, n, CAST(sum(n) OVER (ORDER BY bucket_start) AS BIGINT) AS cumulative_n
FROM (SELECT bucket_start, count(*) AS n FROM m WHERE event_time IS NOT NULL GROUP BY ALL)"""


def cumulative_scored_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-minute bucket: distinct texts, scored messages and the running scored count."""
    return cumulative_scored_10m_of(_docs(spark, data_dir, "timestamp", "message", "sentiment_score"))


def cumulative_scored_10m_of(docs: DataFrame) -> DataFrame:
    m = (with_time(docs)
         .filter(F.col("event_time").isNotNull()))
    per = m.groupBy("bucket_start").agg(F.count_distinct("message").alias("unique_messages"),
                                        F.count("sentiment_score").alias("scored"))
    return running_total(per, "bucket_start", "scored", "cumulative_scored", utc_day("bucket_start"))


CUMULATIVE_SCORED_10M_SQL = STORED_MESSAGES_SQL + """
SELECT bucket_start, unique_messages, scored,
       CAST(sum(scored) OVER (ORDER BY bucket_start) AS BIGINT) AS cumulative_scored
FROM (SELECT bucket_start, count(DISTINCT message) AS unique_messages, count(score) AS scored
      FROM m WHERE event_time IS NOT NULL GROUP BY ALL)"""


def channel_activity_10m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per channel (case-insensitive) and 10-minute bucket."""
    m = (with_time(_docs(spark, data_dir, "channel", "timestamp"))
         .filter(F.col("channel").isNotNull() & F.col("event_time").isNotNull()))
    return m.groupBy(channel_key().alias("channel"), "bucket_start").agg(F.count(F.lit(1)).alias("n"))


CHANNEL_ACTIVITY_10M_SQL = STORED_MESSAGES_SQL + """
SELECT lchannel AS channel, bucket_start, count(*) AS n FROM m
WHERE channel IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""


def toxic_peak_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten 10-minute buckets with the most toxic messages, ties to the earlier bucket."""
    m = (with_band(with_time(_docs(spark, data_dir, "timestamp", "sentiment_score")))
         .filter(F.col("event_time").isNotNull()))
    per = (m.groupBy("bucket_start")
           .agg(F.count(F.when(F.col("band") == TOXIC, 1)).alias("toxic_n"), F.count(F.lit(1)).alias("n"))
           .filter(F.col("toxic_n") > 0))
    return top_k(per, "bucket_start", "toxic_n", 10).select("rank", "bucket_start", "toxic_n", "n")


TOXIC_PEAK_BUCKETS_SQL = STORED_MESSAGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY toxic_n DESC, bucket_start) AS INTEGER) AS rank,
       bucket_start, toxic_n, n
FROM (SELECT bucket_start, count(*) FILTER (WHERE band = 'toxic') AS toxic_n, count(*) AS n
      FROM m WHERE event_time IS NOT NULL GROUP BY ALL)
WHERE toxic_n > 0 ORDER BY rank LIMIT 10"""


# ---------------------------------------------------------------------------------------
# Days and hours


def daily_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: messages, scored messages, mean score, toxic count and toxic share."""
    m = (with_band(with_time(_docs(spark, data_dir, "timestamp", "sentiment_score")))
         .filter(F.col("event_time").isNotNull()))
    per = m.groupBy(utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("score").alias("scored"),
        F.avg("score").alias("mean_score"),
        F.count(F.when(F.col("band") == TOXIC, 1)).alias("toxic_n"))
    return per.withColumn("toxic_share", F.when(F.col("scored") > 0, F.col("toxic_n") / F.col("scored")))


DAILY_SENTIMENT_SUMMARY_SQL = STORED_MESSAGES_SQL + """
SELECT CAST(event_time AS DATE) AS day, count(*) AS n, count(score) AS scored,
       avg(score) AS mean_score, count(*) FILTER (WHERE band = 'toxic') AS toxic_n,
       CASE WHEN count(score) > 0
            THEN count(*) FILTER (WHERE band = 'toxic') / count(score) END AS toxic_share
FROM m WHERE event_time IS NOT NULL GROUP BY ALL"""


def toxicity_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxic share by UTC hour of day over the whole history."""
    m = (with_band(with_time(_docs(spark, data_dir, "timestamp", "sentiment_score")))
         .filter(F.col("event_time").isNotNull() & F.col("score").isNotNull()))
    per = m.groupBy(F.hour("event_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("scored"), F.count(F.when(F.col("band") == TOXIC, 1)).alias("toxic_n"))
    return per.withColumn("toxic_share", F.col("toxic_n") / F.col("scored"))


TOXICITY_BY_HOUR_OF_DAY_SQL = STORED_MESSAGES_SQL + """
SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS scored,
       count(*) FILTER (WHERE band = 'toxic') AS toxic_n,
       count(*) FILTER (WHERE band = 'toxic') / count(*) AS toxic_share
FROM m WHERE event_time IS NOT NULL AND score IS NOT NULL GROUP BY ALL"""


def channel_toxicity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxic share per channel (case-insensitive) and UTC day."""
    m = (with_band(with_time(_docs(spark, data_dir, "channel", "timestamp", "sentiment_score")))
         .filter(F.col("channel").isNotNull() & F.col("event_time").isNotNull()
                 & F.col("score").isNotNull()))
    per = m.groupBy(channel_key().alias("channel"), utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"), F.count(F.when(F.col("band") == TOXIC, 1)).alias("toxic_n"))
    return per.withColumn("toxic_share", F.col("toxic_n") / F.col("scored"))


CHANNEL_TOXICITY_DAILY_SQL = STORED_MESSAGES_SQL + """
SELECT lchannel AS channel, CAST(event_time AS DATE) AS day, count(*) AS scored,
       count(*) FILTER (WHERE band = 'toxic') AS toxic_n,
       count(*) FILTER (WHERE band = 'toxic') / count(*) AS toxic_share
FROM m WHERE channel IS NOT NULL AND event_time IS NOT NULL AND score IS NOT NULL GROUP BY ALL"""


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users (exact) per UTC hour."""
    m = with_time(_docs(spark, data_dir, "username", "timestamp")).filter(F.col("event_time").isNotNull())
    return m.groupBy(floor_time("event_time", 60).alias("hour_start")).agg(
        F.count_distinct("username").alias("active_users"))


HOURLY_ACTIVE_USERS_SQL = STORED_MESSAGES_SQL + """
SELECT date_trunc('hour', event_time) AS hour_start, count(DISTINCT username) AS active_users
FROM m WHERE event_time IS NOT NULL GROUP BY ALL"""


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day (HyperLogLog++, about 1% relative error)."""
    m = with_time(_docs(spark, data_dir, "username", "timestamp")).filter(F.col("event_time").isNotNull())
    return m.groupBy(utc_day("event_time").alias("day")).agg(
        F.approx_count_distinct("username", rsd=0.01).cast("bigint").alias("active_users"))


def new_chatters_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users chatting for the first time per UTC day, and the running total of users seen."""
    m = (with_time(_docs(spark, data_dir, "username", "timestamp"))
         .filter(F.col("username").isNotNull() & F.col("event_time").isNotNull()))
    first = m.groupBy("username").agg(F.min("event_time").alias("first_seen"))
    per = first.groupBy(utc_day("first_seen").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))
    return running_total(per, "day", "new_users", "cumulative_users", F.year("day"))


NEW_CHATTERS_DAILY_SQL = STORED_MESSAGES_SQL + """
SELECT day, new_users, CAST(sum(new_users) OVER (ORDER BY day) AS BIGINT) AS cumulative_users
FROM (SELECT CAST(first_seen AS DATE) AS day, count(*) AS new_users
      FROM (SELECT username, min(event_time) AS first_seen FROM m
            WHERE username IS NOT NULL AND event_time IS NOT NULL GROUP BY username)
      GROUP BY ALL)"""


# ---------------------------------------------------------------------------------------
# Users


def top_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most active usernames, ties by username."""
    return top_chatters_of(_docs(spark, data_dir, "username"))


def top_chatters_of(docs: DataFrame) -> DataFrame:
    m = docs.filter(F.col("username").isNotNull())
    per = m.groupBy("username").agg(F.count(F.lit(1)).alias("n"))
    return top_k(per, "username", "n", 100).select("rank", "username", "n")


TOP_CHATTERS_SQL = STORED_MESSAGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, username) AS INTEGER) AS rank, username, n
FROM (SELECT username, count(*) AS n FROM m WHERE username IS NOT NULL GROUP BY ALL)
ORDER BY rank LIMIT 100"""


def top_chatters_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active usernames in each channel (case-insensitive)."""
    m = (_docs(spark, data_dir, "username", "channel")
         .filter(F.col("username").isNotNull() & F.col("channel").isNotNull()))
    per = m.groupBy(channel_key().alias("channel"), "username").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(per, "channel", "username", "n", 10).select("channel", "rank", "username", "n")


TOP_CHATTERS_BY_CHANNEL_SQL = STORED_MESSAGES_SQL + """
SELECT * FROM (
  SELECT channel,
         CAST(row_number() OVER (PARTITION BY channel ORDER BY n DESC, username) AS INTEGER) AS rank,
         username, n
  FROM (SELECT lchannel AS channel, username, count(*) AS n FROM m
        WHERE username IS NOT NULL AND channel IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""


def toxic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred users with the most toxic messages, with their toxic share."""
    m = with_band(_docs(spark, data_dir, "username", "sentiment_score")).filter(
        F.col("username").isNotNull() & F.col("band").isNotNull())
    per = m.groupBy("username").agg(
        F.count(F.when(F.col("band") == TOXIC, 1)).alias("toxic_n"), F.count(F.lit(1)).alias("n"))
    per = per.filter(F.col("toxic_n") > 0).withColumn("toxic_share", F.col("toxic_n") / F.col("n"))
    return top_k(per, "username", "toxic_n", 100).select("rank", "username", "toxic_n", "n", "toxic_share")


TOXIC_USERS_SQL = STORED_MESSAGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY toxic_n DESC, username) AS INTEGER) AS rank,
       username, toxic_n, n, toxic_n / n AS toxic_share
FROM (SELECT username, count(*) FILTER (WHERE band = 'toxic') AS toxic_n, count(*) AS n
      FROM m WHERE username IS NOT NULL AND band IS NOT NULL GROUP BY ALL)
WHERE toxic_n > 0 ORDER BY rank LIMIT 100"""


def user_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: message count, scored count, mean score, toxic count, first and last seen."""
    m = with_band(with_time(_docs(spark, data_dir, "username", "timestamp", "sentiment_score"))).filter(
        F.col("username").isNotNull())
    return m.groupBy("username").agg(
        F.count(F.lit(1)).alias("n"), F.count("score").alias("scored"), F.avg("score").alias("mean_score"),
        F.count(F.when(F.col("band") == TOXIC, 1)).alias("toxic_n"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


USER_SENTIMENT_PROFILE_SQL = STORED_MESSAGES_SQL + """
SELECT username, count(*) AS n, count(score) AS scored, avg(score) AS mean_score,
       count(*) FILTER (WHERE band = 'toxic') AS toxic_n,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM m WHERE username IS NOT NULL GROUP BY username"""


# ---------------------------------------------------------------------------------------
# Words and texts


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used lower-cased words; every occurrence counts."""
    return top_keywords_of(_docs(spark, data_dir, "message"))


def top_keywords_of(docs: DataFrame) -> DataFrame:
    per = _keyword_counts(docs)
    return top_k(per, "keyword", "n", 10).select("rank", "keyword", "n")


TOP_KEYWORDS_SQL = STORED_MESSAGES_SQL + WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, keyword) AS INTEGER) AS rank, keyword, n
FROM (SELECT keyword, count(*) AS n FROM w GROUP BY keyword) ORDER BY rank LIMIT 10"""


def top_keywords_no_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used words after dropping common function words."""
    per = _keyword_counts(_docs(spark, data_dir, "message"), STOPWORDS)
    return top_k(per, "keyword", "n", 10).select("rank", "keyword", "n")


TOP_KEYWORDS_NO_STOPWORDS_SQL = STORED_MESSAGES_SQL + WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, keyword) AS INTEGER) AS rank, keyword, n
FROM (SELECT keyword, count(*) AS n FROM w
      WHERE keyword NOT IN (""" + ", ".join(f"'{s}'" for s in STOPWORDS) + """)
      GROUP BY keyword) ORDER BY rank LIMIT 10"""


def top_toxic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most used words in toxic-band messages."""
    m = with_band(_docs(spark, data_dir, "message", "sentiment_score")).filter(F.col("band") == TOXIC)
    return top_k(_keyword_counts(m), "keyword", "n", 20).select("rank", "keyword", "n")


TOP_TOXIC_KEYWORDS_SQL = STORED_MESSAGES_SQL + WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, keyword) AS INTEGER) AS rank, keyword, n
FROM (SELECT keyword, count(*) AS n FROM w WHERE band = 'toxic' GROUP BY keyword)
ORDER BY rank LIMIT 20"""


TRACKED_WORDS, SKETCH_FANIN = 10_000, 100


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used words, estimated with a frequent-items sketch of bounded size.

    Each task keeps at most TRACKED_WORDS words whatever the vocabulary. The tasks' sketches are
    merged in stages, so no task gets more than some hundred of them; counts are estimates whose
    error shrinks with the tracked size.
    """
    kw = _docs(spark, data_dir, "message").select(F.explode(words("message")).alias("keyword"), F.spark_partition_id().alias("task"))
    sketches = kw.groupBy("task").agg(F.expr(f"approx_top_k_accumulate(keyword, {TRACKED_WORDS})").alias("sketch"))
    for group in (SKETCH_FANIN**2, SKETCH_FANIN, 1):
        sketches = sketches.groupBy((F.col("task") % group).alias("task")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED_WORDS})").alias("sketch"))
    items = sketches.select(F.inline(F.expr("approx_top_k_estimate(sketch, 10)"))).toDF("keyword", "n")
    return top_k(items.withColumn("n", F.col("n").cast("bigint")), "keyword", "n", 10).select(
        "rank", "keyword", "n")


def top_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most repeated whole texts (exact; the empty text counts)."""
    m = _docs(spark, data_dir, "message").filter(F.col("message").isNotNull())
    per = m.groupBy("message").agg(F.count(F.lit(1)).alias("n"))
    return top_k(per, "message", "n", 10).select("rank", "message", "n")


TOP_MESSAGES_SQL = STORED_MESSAGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, message) AS INTEGER) AS rank, message, n
FROM (SELECT message, count(*) AS n FROM m WHERE message IS NOT NULL GROUP BY message)
ORDER BY rank LIMIT 10"""


# ---------------------------------------------------------------------------------------
# Quantiles

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_score_quantiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score deciles and quartiles per channel (case-insensitive).

    percentile_approx keeps a bounded summary per channel and returns scores that occur in
    the channel; accuracy 10,000 keeps the rank error near 0.0001 of the channel's size.
    """
    m = (_docs(spark, data_dir, "channel", "sentiment_score")
         .filter(F.col("channel").isNotNull() & F.col("sentiment_score").isNotNull()))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per = m.groupBy(channel_key().alias("channel")).agg(
        F.percentile_approx(F.col("sentiment_score").cast("double"), qs, 10000).alias("scores"))
    return per.select("channel", F.inline(F.arrays_zip(qs.alias("q"), F.col("scores").alias("score"))))


# ---------------------------------------------------------------------------------------
# All six charts in one run

# The six community-health charts, as functions of stored messages that are already one row
# per doc_id.
DASHBOARD_CHARTS = {
    "sentiment_heatmap": heatmap_of,
    "score_counts": score_counts_of,
    "cumulative_user_messages": cumulative_user_messages_of,
    "top_keywords": top_keywords_of,
    "top_chatters": top_chatters_of,
    "cumulative_scored_10m": cumulative_scored_10m_of,
}


def refresh_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the six community-health chart tables from the document store in one run.

    The store is deduplicated once and written as a table (which also cuts the lineage); every
    chart reads that table without deduplicating again and is written under
    `<out>/charts/<chart>`. Returns one row per chart: chart, rows, path.
    """
    ensure_utc(spark)
    out = out_dir or work_dir(spark, "dashboard")
    clean = f"{out}/store/sentiment_docs.parquet"
    (stored_messages(read_table(spark, data_dir, "sentiment_docs"), "username", "message", "timestamp",
                     "channel", "sentiment_score")
     .write.mode("overwrite").parquet(clean))
    summary = []
    for name, chart in DASHBOARD_CHARTS.items():
        path = f"{out}/charts/{name}"
        chart(spark.read.parquet(clean)).write.mode("overwrite").parquet(path)
        summary.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(summary, "chart string, rows bigint, path string")


def weekly_toxicity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel (case-insensitive) and ISO week (weeks start on Monday, UTC): scored
    messages, toxic share, and the change in toxic share from the channel's previous week with
    messages, to flag channels that are getting worse. The window per channel runs over its
    weekly rows only, a few dozen a year."""
    m = (with_band(with_time(_docs(spark, data_dir, "channel", "timestamp", "sentiment_score")))
         .filter(F.col("channel").isNotNull() & F.col("event_time").isNotNull() & F.col("score").isNotNull()))
    per = m.groupBy(channel_key().alias("channel"),
                    F.to_date(F.date_trunc("week", "event_time")).alias("week")).agg(
        F.count(F.lit(1)).alias("scored"), F.count(F.when(F.col("band") == TOXIC, 1)).alias("toxic_n"))
    per = per.withColumn("toxic_share", F.col("toxic_n") / F.col("scored"))
    prev = F.lag("toxic_share").over(Window.partitionBy("channel").orderBy("week"))
    return per.withColumn("change", F.col("toxic_share") - prev)


WEEKLY_TOXICITY_TREND_SQL = STORED_MESSAGES_SQL + """
, w AS (SELECT lchannel AS channel, CAST(date_trunc('week', event_time) AS DATE) AS week,
               count(*) AS scored, count(*) FILTER (WHERE band = 'toxic') AS toxic_n
        FROM m WHERE channel IS NOT NULL AND event_time IS NOT NULL AND score IS NOT NULL GROUP BY ALL)
SELECT channel, week, scored, toxic_n, toxic_n / scored AS toxic_share,
       toxic_n / scored - lag(toxic_n / scored) OVER (PARTITION BY channel ORDER BY week) AS change
FROM w"""


def first_message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do newcomers start toxic, and do they stay? Per band of users' first scored message:
    users, users who wrote again, their later messages, the later messages' mean score and
    toxic share.

    A user's first message is the earliest by event time (ties: smallest doc_id). Per-user
    totals over all messages are hash aggregates; the first message is found by joining on
    (username, first time), so a very active user's messages spread over many keys, and its
    contribution is subtracted from the totals instead of joining every message again.
    """
    m = (with_band(with_time(_docs(spark, data_dir, "username", "timestamp", "sentiment_score")))
         .filter(F.col("username").isNotNull() & F.col("event_time").isNotNull() & F.col("score").isNotNull())
         .withColumn("toxic", F.when(F.col("band") == TOXIC, 1).otherwise(0)))
    totals = m.groupBy("username").agg(
        F.min("event_time").alias("event_time"), F.count(F.lit(1)).alias("n"),
        F.sum("score").alias("score_sum"), F.sum("toxic").alias("toxic_sum"))
    at_first = m.join(totals.select("username", "event_time"), ["username", "event_time"])
    first = at_first.groupBy("username").agg(
        F.min(F.struct("doc_id", "band", "score", "toxic")).alias("f"))
    per_user = totals.join(first, "username").select(
        F.col("f.band").alias("first_band"), (F.col("n") - 1).alias("later_n"),
        (F.col("score_sum") - F.col("f.score")).alias("later_sum"),
        (F.col("toxic_sum") - F.col("f.toxic")).alias("later_toxic"))
    per = per_user.groupBy("first_band").agg(
        F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("later_n") > 0, 1)).alias("returning_users"),
        F.sum("later_n").alias("later_messages"), F.sum("later_sum").alias("later_sum"),
        F.sum("later_toxic").alias("later_toxic"))
    return per.select(
        "first_band", "users", "returning_users", "later_messages",
        F.when(F.col("later_messages") > 0, F.col("later_sum") / F.col("later_messages")).alias("later_mean_score"),
        F.when(F.col("later_messages") > 0, F.col("later_toxic") / F.col("later_messages")).alias("later_toxic_share"))


FIRST_MESSAGE_SENTIMENT_SQL = STORED_MESSAGES_SQL + """
, r AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY event_time, doc_id) AS k,
               first_value(band) OVER (PARTITION BY username ORDER BY event_time, doc_id) AS first_band
        FROM m WHERE username IS NOT NULL AND event_time IS NOT NULL AND score IS NOT NULL),
u AS (SELECT username, any_value(first_band) AS first_band, count(*) FILTER (WHERE k > 1) AS later_n,
             sum(score) FILTER (WHERE k > 1) AS later_sum,
             count(*) FILTER (WHERE k > 1 AND band = 'toxic') AS later_toxic
      FROM r GROUP BY username)
SELECT first_band, count(*) AS users, count(*) FILTER (WHERE later_n > 0) AS returning_users,
       sum(later_n) AS later_messages,
       CASE WHEN sum(later_n) > 0 THEN sum(later_sum) / sum(later_n) END AS later_mean_score,
       CASE WHEN sum(later_n) > 0 THEN sum(later_toxic) / sum(later_n) END AS later_toxic_share
FROM u GROUP BY first_band"""


def toxicity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and band, in which band the next user's message falls if it comes within ten
    minutes, and with what share: does toxicity spread?

    Messages are ordered within hours, so a busy channel spreads over many tasks; the first ten
    minutes of an hour also follow the hour before."""
    hour, reach = 3_600_000_000, 600_000_000
    m = (with_band(with_time(_docs(spark, data_dir, "channel", "username", "timestamp", "sentiment_score")))
         .where("channel IS NOT NULL AND username IS NOT NULL AND event_time IS NOT NULL AND band IS NOT NULL")
         .select(channel_key().alias("channel"), "username", "band", "doc_id", F.unix_micros("event_time").alias("at")))
    own = F.floor(F.col("at") / hour)
    placed = (m.withColumn("own", own).withColumn("hour", F.explode(F.when(F.pmod("at", F.lit(hour)) <= reach, F.array("own", F.col("own") - 1))
                                                                    .otherwise(F.array("own")))))
    order = Window.partitionBy("channel", "hour").orderBy("at", "doc_id")
    pairs = (placed.withColumn("next", F.lead(F.struct("username", "band", "at")).over(order))
             .where((F.col("hour") == F.col("own")) & (F.col("next.username") != F.col("username")) & (F.col("next.at") - F.col("at") <= reach)))
    per = pairs.groupBy("channel", "band", F.col("next.band").alias("next_band")).agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("channel", "band")))


TOXICITY_SPREAD_SQL = STORED_MESSAGES_SQL + """
, o AS (SELECT lchannel AS channel, username, band, event_time, lead(username) OVER w AS next_user,
               lead(band) OVER w AS next_band, lead(event_time) OVER w AS next_time
        FROM m WHERE channel IS NOT NULL AND username IS NOT NULL AND event_time IS NOT NULL AND band IS NOT NULL
        WINDOW w AS (PARTITION BY lchannel ORDER BY event_time, doc_id)),
p AS (SELECT channel, band, next_band, count(*) AS n FROM o
      WHERE next_user <> username AND next_time - event_time <= INTERVAL 10 MINUTE GROUP BY ALL)
SELECT channel, band, next_band, n, n / sum(n) OVER (PARTITION BY channel, band) AS share FROM p"""
