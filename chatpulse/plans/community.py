"""Jobs on how people in the community treat each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions.bands import TOXIC
from chatpulse.operators.stored import channel_key, stored_messages, with_band, with_time
from chatpulse.plans.dashboard import STORED_MESSAGES_SQL
from chatpulse.session import ensure_utc
from chatpulse.sources.tables import read_table

REPLY_MICROS = 600_000_000


def _messages(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    ensure_utc(spark)
    return with_band(stored_messages(read_table(spark, data_dir, "sentiment_docs"), *cols, "sentiment_score"))


def channel_newcomer_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: newcomers (its distinct users), replies (scored messages within ten minutes after
    another user's first message there), the toxic share of the replies and that of all messages.

    Channels are cut into blocks of ten minutes. A newcomer also counts in the next block, so each
    block knows all that its messages can follow, and a busy channel spreads over many tasks."""
    m = (with_time(_messages(spark, data_dir, "channel", "username", "timestamp"))
         .where("channel IS NOT NULL AND username IS NOT NULL AND event_time IS NOT NULL")
         .select(channel_key().alias("channel"), "username", "band", F.unix_micros("event_time").alias("at")))
    block = F.floor(F.col("at") / REPLY_MICROS)
    first = m.groupBy("channel", "username").agg(F.min("at").alias("at"), F.lit(None).cast("string").alias("band"))
    arrivals = first.withColumn("newcomer", F.lit(1)).withColumn("block", F.explode(F.array(block, block + 1)))
    scored = m.where("band IS NOT NULL").withColumn("newcomer", F.lit(0)).withColumn("block", block)

    def before(*within: str) -> F.Column:
        return F.coalesce(F.sum("newcomer").over(Window.partitionBy(*within).orderBy("at").rangeBetween(-REPLY_MICROS, -1)), F.lit(0))
    rows = arrivals.unionByName(scored).withColumn("others", before("channel", "block") - before("channel", "block", "username"))
    message, toxic = F.col("newcomer") == 0, F.col("band") == TOXIC
    reply = message & (F.col("others") > 0)
    count = lambda condition: F.count(F.when(condition, 1))
    return rows.groupBy("channel").agg(
        count((F.col("newcomer") == 1) & (F.col("block") == block)).alias("newcomers"), count(reply).alias("replies"),
        F.try_divide(count(reply & toxic), count(reply)).alias("toxic_share"), F.try_divide(count(message & toxic), count(message)).alias("usual_share"))


CHANNEL_NEWCOMER_RECEPTION_SQL = STORED_MESSAGES_SQL + """
, c AS (SELECT doc_id, lchannel AS channel, username, event_time, band FROM m
        WHERE channel IS NOT NULL AND username IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT channel, username, min(event_time) AS arrived FROM c GROUP BY ALL),
r AS (SELECT *, band IS NOT NULL AND EXISTS (
          SELECT 1 FROM f WHERE f.channel = c.channel AND f.username <> c.username
                            AND c.event_time > f.arrived AND c.event_time <= f.arrived + INTERVAL 10 MINUTE) AS reply FROM c)
SELECT channel, count(DISTINCT username) AS newcomers, count(*) FILTER (reply) AS replies,
       count(*) FILTER (reply AND band = 'toxic') / nullif(count(*) FILTER (reply), 0) AS toxic_share,
       count(*) FILTER (band = 'toxic') / nullif(count(band), 0) AS usual_share
FROM r GROUP BY channel"""


def _users_for_share(totals: DataFrame, name: str) -> DataFrame:
    """percent (10 to 100) and the smallest number of users who sent that share of all messages, from
    n (messages of a user). Users with equal n are one row, so the ordered table stays small: its
    length grows with the square root of the number of messages at most."""
    levels = totals.where("n > 0").groupBy("n").agg(F.count("*").alias("users"))
    falling = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    above = lambda value: F.coalesce(F.sum(value).over(falling), F.lit(0))
    levels = levels.select("n", "users", above("users").alias("users_above"), above(F.col("users") * F.col("n")).alias("sent_above"),
                           F.sum(F.col("users") * F.col("n")).over(Window.partitionBy()).alias("sent"))
    need = levels.withColumn("percent", F.explode(F.sequence(F.lit(10), F.lit(100), F.lit(10)))).withColumn("need", F.expr("(percent * sent + 99) DIV 100"))
    return need.where("need > sent_above AND need <= sent_above + users * n").select(
        "percent", (F.col("users_above") + F.expr("(need - sent_above + n - 1) DIV n")).alias(name))


def toxicity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tenth of the toxic messages: how few users wrote so many (users, and as a share of all),
    and how few wrote that part of all messages (usual_users)."""
    m = _messages(spark, data_dir, "username").where("username IS NOT NULL AND band IS NOT NULL")
    per = m.groupBy("username").agg(F.count("*").alias("n"), F.count(F.when(F.col("band") == TOXIC, 1)).alias("toxic_n"))
    everyone = per.agg(F.count("*").alias("everyone"))
    toxic = _users_for_share(per.select(F.col("toxic_n").alias("n")), "users")
    return (toxic.join(_users_for_share(per.select("n"), "usual_users"), "percent").join(F.broadcast(everyone))
            .select("percent", "users", (F.col("users") / F.col("everyone")).alias("user_share"), "usual_users"))


TOXICITY_CONCENTRATION_SQL = STORED_MESSAGES_SQL + """
, u AS (SELECT username, count(*) AS n, count(*) FILTER (band = 'toxic') AS toxic_n FROM m
        WHERE username IS NOT NULL AND band IS NOT NULL GROUP BY username),
r AS (SELECT sum(n) OVER a AS sent, row_number() OVER a AS users, sum(toxic_n) OVER t AS toxic_sent, row_number() OVER t AS toxic_users FROM u
      WINDOW a AS (ORDER BY n DESC, username ROWS UNBOUNDED PRECEDING), t AS (ORDER BY toxic_n DESC, username ROWS UNBOUNDED PRECEDING)),
p AS (SELECT CAST(unnest(range(10, 101, 10)) AS INTEGER) AS percent),
q AS (SELECT percent, (SELECT min(toxic_users) FROM r WHERE 100 * toxic_sent >= percent * (SELECT sum(toxic_n) FROM u)) AS users,
             (SELECT min(users) FROM r WHERE 100 * sent >= percent * (SELECT sum(n) FROM u)) AS usual_users FROM p)
SELECT percent, users, users / (SELECT count(*) FROM u) AS user_share, usual_users
FROM q WHERE (SELECT sum(toxic_n) FROM u) > 0"""
