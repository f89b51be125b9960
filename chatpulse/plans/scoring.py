"""Scoring jobs: polarity of stored messages and documents, rescoring the store, lexicon upkeep
and comparisons with other scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.bands import band
from chatpulse.functions.text import scoring_tokens, words
from chatpulse.operators.lexicon import (INLINE_LIMIT, UDF_LIMIT, Lexicon, LexiconTooLarge, lexicon_problems,
                                         report_problems)
from chatpulse.operators.moderation import verdicts
from chatpulse.operators.polarity import SCALE, score_by_join, with_polarity
from chatpulse.operators.stored import channel_key, stored_messages
from chatpulse.operators.topk import top_k
from chatpulse.operators.udf_scoring import python_polarity, with_udf_score
from chatpulse.session import ensure_utc, work_dir
from chatpulse.sinks import keyed_store
from chatpulse.sources.tables import read_table

def polarity_sql(source_sql: str, key: str = "doc_id", text: str = "message") -> str:
    """DuckDB SQL giving (key, polarity) for the rows of `source_sql` by the lexicon rules."""
    return rf"""
WITH src AS ({source_sql}),
lex AS (SELECT lower(token) AS tok, kind, weight FROM lexicon),
terms AS (SELECT tok, weight FROM lex WHERE kind = 'term'),
mods AS (SELECT tok, max(weight) AS weight FROM lex WHERE kind = 'modifier' GROUP BY tok),
negs AS (SELECT DISTINCT tok FROM lex WHERE kind = 'negator'),
tk AS (SELECT {key} AS k, regexp_extract_all(lower({text}),
                 '[:;]-?[()]|[\p{{L}}\p{{N}}]+(?:''\p{{L}}+)?|!') AS toks
       FROM src WHERE {text} IS NOT NULL),
pos AS (SELECT k, toks, generate_subscripts(toks, 1) AS i FROM tk),
tp AS (SELECT k, toks[i] AS tok,
              CASE WHEN i > 1 THEN toks[i - 1] END AS p1,
              CASE WHEN i > 2 THEN toks[i - 2] END AS p2,
              CASE WHEN i < len(toks) THEN toks[i + 1] END AS nx
       FROM pos),
hits AS (
  SELECT tp.k,
         least(greatest(CAST(t.weight AS BIGINT) * coalesce(m.weight, 100)
               * CASE WHEN n1.tok IS NOT NULL OR (m.weight IS NOT NULL AND n2.tok IS NOT NULL)
                      THEN -1 ELSE 2 END
               * CASE WHEN tp.nx = '!' THEN 5 ELSE 4 END, -{SCALE}), {SCALE}) AS h
  FROM tp JOIN terms t ON t.tok = tp.tok
  LEFT JOIN mods m ON m.tok = tp.p1
  LEFT JOIN negs n1 ON n1.tok = tp.p1
  LEFT JOIN negs n2 ON n2.tok = tp.p2),
agg AS (SELECT k, CAST(sum(h) AS DOUBLE) AS s, count(*) AS c FROM hits GROUP BY k)
SELECT src.{key} AS {key},
       CASE WHEN src.{text} IS NULL THEN NULL
            WHEN agg.c IS NULL THEN 0.0
            ELSE agg.s / ({SCALE}.0::DOUBLE * agg.c) END AS polarity
FROM src LEFT JOIN agg ON agg.k = src.{key}"""


def load_lexicon(spark: SparkSession, data_dir: str, strict: bool = False,
                 inline_limit: int = INLINE_LIMIT) -> Lexicon | DataFrame:
    """Read and check the lexicon table (warns about broken rules, or raises when `strict`). One of
    more than `inline_limit` rows stays a table; with_polarity takes either."""
    table = read_table(spark, data_dir, "lexicon")
    try:
        return Lexicon.from_table(table, strict=strict, limit=inline_limit)
    except LexiconTooLarge:
        report_problems([tuple(r) for r in lexicon_problems(table).limit(1000).collect()], strict)
        return table


def score_text(spark: SparkSession, data_dir: str, df: DataFrame, key_cols: list[str], text_col: str,
               out_col: str = "polarity", inline_limit: int = INLINE_LIMIT) -> DataFrame:
    """Add the polarity of `text_col`; a lexicon over `inline_limit` rows is joined instead."""
    lexicon = load_lexicon(spark, data_dir, inline_limit=inline_limit)
    if isinstance(lexicon, Lexicon):
        return with_polarity(df, text_col, lexicon, out_col)
    return df.join(score_by_join(df, key_cols, text_col, lexicon, out_col), key_cols)


def sentiment_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity of every stored message (one per doc_id), in -1 to 1."""
    docs = stored_messages(read_table(spark, data_dir, "sentiment_docs"), "message")
    return score_text(spark, data_dir, docs, ["doc_id"], "message").select("doc_id", "polarity")


SENTIMENT_POLARITY_SQL = polarity_sql("SELECT DISTINCT doc_id, message FROM sentiment_docs")


def score_shared_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity and band of long documents, to check the chat scorer on long text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_text(spark, data_dir, docs, ["doc_id"], "text")
    return scored.select("doc_id", "polarity", band("polarity").alias("band"))


SCORE_SHARED_DOCUMENTS_SQL = (
    "WITH p AS (" + polarity_sql("SELECT doc_id, text FROM documents", "doc_id", "text") + """)
SELECT doc_id, polarity,
       CASE WHEN polarity < -0.5 THEN 'toxic' WHEN polarity < 0 THEN 'not nice'
            WHEN polarity = 0 THEN 'neutral' WHEN polarity <= 0.5 THEN 'somewhat nice'
            WHEN polarity > 0.5 THEN 'nice' END AS band
FROM p""")


STORE_COLUMNS = ["doc_id", "username", "message", "timestamp", "channel"]


def rescore_stored_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Re-score every stored message with the current lexicon, keeping the previous score.

    The store is updated by doc_id (the rows of the rescored documents are
    replaced); rerunning it over the same input gives the same store.
    """
    docs = stored_messages(read_table(spark, data_dir, "sentiment_docs"), *STORE_COLUMNS[1:],
                           "sentiment_score")
    rescored = score_text(spark, data_dir, docs.withColumnRenamed("sentiment_score", "previous_score"),
                          ["doc_id"], "message", "sentiment_score")
    rescored = rescored.select(*STORE_COLUMNS, "previous_score", "sentiment_score")
    root = store_root or work_dir(spark, "rescored_store")
    return keyed_store.upsert(spark, root, rescored, ["doc_id"])


RESCORE_STORED_HISTORY_SQL = (
    "WITH p AS (" + SENTIMENT_POLARITY_SQL + """),
s AS (SELECT DISTINCT doc_id, username, message, timestamp, channel, sentiment_score FROM sentiment_docs)
SELECT s.doc_id, s.username, s.message, s.timestamp, s.channel,
       s.sentiment_score AS previous_score, p.polarity AS sentiment_score
FROM s JOIN p USING (doc_id)""")


def lexicon_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule each lexicon row breaks: bad kind, upper case, duplicate token, weight range."""
    return lexicon_problems(read_table(spark, data_dir, "lexicon"))


LEXICON_VALIDATION_SQL = """
WITH l AS (SELECT *, count(*) OVER (PARTITION BY lower(token)) AS shared FROM lexicon)
SELECT token, kind, weight, 'bad_kind' AS problem FROM l
  WHERE kind IS NULL OR kind NOT IN ('term', 'modifier', 'negator')
UNION ALL SELECT token, kind, weight, 'not_lower_case' FROM l WHERE token <> lower(token)
UNION ALL SELECT token, kind, weight, 'duplicate_token' FROM l WHERE shared > 1
UNION ALL SELECT token, kind, weight, 'weight_out_of_range' FROM l
  WHERE (kind = 'term' AND (weight < -100 OR weight > 100)) OR (kind = 'modifier' AND weight < 0)
     OR (kind = 'negator' AND weight <> 0)"""


def unknown_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most frequent words the lexicon does not know, to guide lexicon upkeep."""
    docs = stored_messages(read_table(spark, data_dir, "sentiment_docs"), "message")
    occ = docs.select(F.explode(words("message")).alias("word"))
    known = read_table(spark, data_dir, "lexicon").select(F.lower("token").alias("word")).distinct()
    # The lexicon is a fixed-size word list; adaptive execution broadcasts it once it has
    # measured it, and joins by a shuffle otherwise.
    # Counting first leaves one row per word for the join, however common the word is.
    per = occ.groupBy("word").agg(F.count(F.lit(1)).alias("n")).join(known, "word", "left_anti")
    return top_k(per, "word", "n", 50).select("rank", "word", "n")


UNKNOWN_TOKEN_COUNTS_SQL = r"""
WITH s AS (SELECT DISTINCT doc_id, message FROM sentiment_docs),
w AS (SELECT unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}]+(?:''\p{L}+)?')) AS word
      FROM s WHERE message IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM w
      WHERE word NOT IN (SELECT lower(token) FROM lexicon) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY rank LIMIT 50"""


def score_with_udf(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Score stored messages with a caller-supplied Python `str -> float` function.

    Null messages get a null score without calling the scorer. Without a scorer, the lexicon
    rules written in plain Python are used, which must agree with the JVM scorer.
    """
    docs = stored_messages(read_table(spark, data_dir, "sentiment_docs"), "message")
    # The Python workers hold the whole lexicon, which memory allows far beyond the inline limit.
    fn = scorer or python_polarity(load_lexicon(spark, data_dir, inline_limit=UDF_LIMIT))
    return with_udf_score(docs, "message", fn, "score").select("doc_id", "score")


def _third_party_scorer():
    """The original per-message polarity library."""
    from textblob import TextBlob

    return lambda text: TextBlob(text).sentiment.polarity


def original_scorer_parity(spark: SparkSession, data_dir: str, source: str = "stored") -> DataFrame:
    """Compare lexicon scores with the original scorer on the same messages.

    With `source` "stored", the original values are the scores kept with each document; with
    "library", the original library scores the texts again through a pandas UDF and must be
    installed. One row per (original band, lexicon band): messages, mean original and lexicon
    scores, the mean absolute difference and the source, so that agreement (the diagonal) and
    drift can be read off.
    """
    docs = stored_messages(read_table(spark, data_dir, "sentiment_docs"), "message", "sentiment_score")
    docs = docs.filter(F.col("message").isNotNull())
    if source == "library":
        docs = with_udf_score(docs, "message", _third_party_scorer(), "original")
    else:
        docs = docs.withColumn("original", F.col("sentiment_score").cast("double"))
    scored = score_text(spark, data_dir, docs.filter(F.col("original").isNotNull()), ["doc_id"], "message")
    return (scored.groupBy(band("original").alias("original_band"), band("polarity").alias("lexicon_band"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("original").alias("mean_original"),
                 F.avg("polarity").alias("mean_lexicon"),
                 F.avg(F.abs(F.col("original") - F.col("polarity"))).alias("mean_abs_diff"))
            .withColumn("source", F.lit(source)))


def fit_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each lexicon term's weight to moderators' verdicts.

    For labelled stored messages (latest verdict per document), count every term's
    occurrences in toxic and in clean messages. The fitted weight is the smoothed log-odds
    of a clean over a toxic occurrence mapped into -100..100 (100 * tanh(log-odds / 2)), so
    a term that mostly appears in toxic messages gets a strongly negative weight. Terms never
    seen in labelled messages keep their weight. Returns token, kind, weight, fitted_weight,
    toxic_hits and clean_hits, one row per term entry.
    """
    ensure_utc(spark)
    docs = stored_messages(read_table(spark, data_dir, "sentiment_docs"), "message")
    labelled = docs.join(verdicts(read_table(spark, data_dir, "moderation_labels")), "doc_id")
    lex = read_table(spark, data_dir, "lexicon").filter(F.col("kind") == "term")
    terms = lex.select("token", "kind", "weight", F.lower("token").alias("word"))
    occ = labelled.select("verdict", F.explode(scoring_tokens(F.col("message"))).alias("word"))
    hits = (occ.join(terms.select("word").distinct(), "word")
            .groupBy("word").agg(F.count(F.when(F.col("verdict") == 1, 1)).alias("toxic_hits"),
                                 F.count(F.when(F.col("verdict") == 0, 1)).alias("clean_hits")))
    # One row per term: written once, for its totals and for the join below.
    path = work_dir(spark, "fit_term_weights")
    hits.write.parquet(path)
    hits = spark.read.schema(hits.schema).parquet(path)
    totals = hits.agg(F.sum("toxic_hits").alias("t1"), F.sum("clean_hits").alias("t0"),
                      F.count(F.lit(1)).alias("v")).first()
    t1, t0, v = totals["t1"] or 0, totals["t0"] or 0, max(totals["v"], 1)
    log_odds = (F.log((F.col("clean_hits") + 1) / F.lit(float(t0 + v)))
                - F.log((F.col("toxic_hits") + 1) / F.lit(float(t1 + v))))
    fitted = F.round(100 * ((F.exp(log_odds) - 1) / (F.exp(log_odds) + 1))).cast("int")
    return (terms.join(hits, "word", "left")
            .select("token", "kind", "weight",
                    F.when(F.col("toxic_hits").isNull(), F.col("weight")).otherwise(fitted).alias("fitted_weight"),
                    F.coalesce("toxic_hits", F.lit(0)).cast("bigint").alias("toxic_hits"),
                    F.coalesce("clean_hits", F.lit(0)).cast("bigint").alias("clean_hits")))



def channel_lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel (case-insensitive): word occurrences in stored messages, how many the
    lexicon knows, and that share, to show where lexicon scores are weakest."""
    docs = stored_messages(read_table(spark, data_dir, "sentiment_docs"), "channel", "message").filter(
        F.col("channel").isNotNull())
    occ = docs.select(channel_key().alias("channel"), F.explode(words("message")).alias("word"))
    known = (read_table(spark, data_dir, "lexicon").select(F.lower("token").alias("word")).distinct()
             .withColumn("known", F.lit(True)))
    counted = occ.groupBy("channel", "word").agg(F.count(F.lit(1)).alias("n"))
    per = counted.join(known, "word", "left").groupBy("channel").agg(
        F.sum("n").alias("words"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known_words"))
    return per.withColumn("coverage", F.col("known_words") / F.col("words"))


CHANNEL_LEXICON_COVERAGE_SQL = r"""
WITH s AS (SELECT DISTINCT doc_id, channel, message FROM sentiment_docs WHERE channel IS NOT NULL),
w AS (SELECT lower(channel) AS channel,
             unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}]+(?:''\p{L}+)?')) AS word
      FROM s WHERE message IS NOT NULL),
k AS (SELECT DISTINCT lower(token) AS word FROM lexicon)
SELECT channel, count(*) AS words, count(k.word) AS known_words, count(k.word) / count(*) AS coverage
FROM w LEFT JOIN k USING (word) GROUP BY channel"""
