import os

import pytest
from pyspark.sql import functions as F

from chatpulse.plans import moderation as mo
from chatpulse.plans import scoring as sc
from tests.oracle import assert_same, duck, rows_of_spark

EXACT = [
    (sc.sentiment_polarity, sc.SENTIMENT_POLARITY_SQL),
    (sc.score_shared_documents, sc.SCORE_SHARED_DOCUMENTS_SQL),
    (sc.rescore_stored_history, sc.RESCORE_STORED_HISTORY_SQL),
    (sc.lexicon_validation, sc.LEXICON_VALIDATION_SQL),
    (sc.unknown_token_counts, sc.UNKNOWN_TOKEN_COUNTS_SQL),
    (mo.label_conflicts, mo.LABEL_CONFLICTS_SQL),
    (mo.toxic_band_vs_labels, mo.TOXIC_BAND_VS_LABELS_SQL),
    (mo.label_coverage_by_band, mo.LABEL_COVERAGE_BY_BAND_SQL),
    (mo.dedupe_replayed_documents, mo.DEDUPE_REPLAYED_DOCUMENTS_SQL),
    (mo.moderator_activity, mo.MODERATOR_ACTIVITY_SQL),
    (sc.channel_lexicon_coverage, sc.CHANNEL_LEXICON_COVERAGE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, folder), duck(folder), sql)


def test_udf_scorer_agrees_with_jvm_scorer(spark, mid_dir):
    a = rows_of_spark(sc.score_with_udf(spark, mid_dir))
    b = rows_of_spark(sc.sentiment_polarity(spark, mid_dir))
    assert a == b


def test_udf_scorer_is_null_safe(spark):
    from chatpulse.operators.udf_scoring import with_udf_score
    df = spark.createDataFrame([(1, "abc"), (2, None)], "id int, t string")
    got = dict(with_udf_score(df, "t", lambda s: float(len(s))).select("id", "score").collect())
    assert got == {1: 3.0, 2: None}


def test_rescore_is_idempotent(spark, small_dir, tmp_path):
    root = str(tmp_path / "store")
    first = sc.rescore_stored_history(spark, small_dir, root)
    second = sc.rescore_stored_history(spark, small_dir, root)
    assert rows_of_spark(first) == rows_of_spark(second)


def test_dedupe_copies_sum_to_documents(spark, mid_dir):
    out = mo.dedupe_replayed_documents(spark, mid_dir)
    docs = spark.read.parquet(os.path.join(mid_dir, "sentiment_docs.parquet"))
    assert out.agg(F.sum("copies")).first()[0] == docs.select("doc_id").distinct().count()


def test_naive_bayes_against_brute_force(spark, small_dir):
    import math
    from collections import Counter
    from chatpulse.operators.udf_scoring import regex
    got = {r["doc_id"]: (r["p_toxic"], r["predicted"]) for r in mo.toxic_naive_bayes(spark, small_dir).collect()}
    con = duck(small_dir)
    docs = dict(con.execute("SELECT DISTINCT doc_id, message FROM sentiment_docs WHERE message IS NOT NULL").fetchall())
    verdict = dict(con.execute("""SELECT doc_id, max(struct_pack(l := labelled_at, t := toxic)).t
        FROM moderation_labels WHERE toxic IS NOT NULL GROUP BY doc_id""").fetchall())
    word_re = regex.compile(r"[\p{L}\p{N}]+(?:'\p{L}+)?")
    train = [(word_re.findall(docs[d].lower()), v) for d, v in verdict.items() if d in docs]
    counts = {0: Counter(), 1: Counter()}
    for ws, v in train:
        counts[v].update(ws)
    vocab = set(counts[0]) | set(counts[1])
    tot = {c: sum(counts[c].values()) for c in (0, 1)}
    prior = {c: sum(1 for _, v in train if v == c) / len(train) for c in (0, 1)}
    assert set(got) == set(docs)
    for d, text in docs.items():
        lp = {c: math.log(prior[c]) + sum(math.log((counts[c][w] + 1) / (tot[c] + len(vocab)))
                                          for w in word_re.findall(text.lower()) if w in vocab)
              for c in (0, 1)}
        p = 1 / (1 + math.exp(lp[0] - lp[1]))
        assert got[d][0] == pytest.approx(p, rel=1e-9, abs=1e-12)
        assert got[d][1] == (1 if p > 0.5 else 0)


def test_fitted_weights_separate_toxic_from_clean(spark, tmp_path):
    """Messages made up for the test; emoticons count like words."""
    docs = [(f"d{i}", "lame map" if i % 2 else "fun map :)") for i in range(40)]
    spark.createDataFrame([(i, "u", m, None, "#a", 0.0) for i, m in docs],
                          "doc_id string, username string, message string, timestamp string, channel string, sentiment_score float"
                          ).write.parquet(str(tmp_path / "sentiment_docs.parquet"))
    spark.createDataFrame([(i, "m", int("lame" in m)) for i, m in docs], "doc_id string, moderator string, toxic int").selectExpr(
        "*", "string(null) AS reason", "timestamp '2026-03-02 00:00:00' AS labelled_at").write.parquet(str(tmp_path / "moderation_labels.parquet"))
    spark.createDataFrame([("lame", "term", 10), ("fun", "term", -10), (":)", "term", 0), ("map", "term", 5), ("unseen", "term", 33)],
                          "token string, kind string, weight int").write.parquet(str(tmp_path / "lexicon.parquet"))
    got = {r.token: (r.fitted_weight, r.toxic_hits, r.clean_hits) for r in sc.fit_term_weights(spark, str(tmp_path)).collect()}
    assert got["lame"][0] < -80 and got["fun"][0] > 80 and got[":)"] == (got["fun"][0], 0, 20)
    assert abs(got["map"][0]) < 20 and got["unseen"] == (33, 0, 0)


def test_original_scorer_parity_counts_all_scored(spark, mid_dir):
    out = sc.original_scorer_parity(spark, mid_dir)
    con = duck(mid_dir)
    want = con.execute("""SELECT count(*) FROM (SELECT DISTINCT doc_id, message, sentiment_score
        FROM sentiment_docs) WHERE message IS NOT NULL AND sentiment_score IS NOT NULL""").fetchone()[0]
    assert out.agg(F.sum("n")).first()[0] == want


def test_oversized_lexicon_falls_back_to_the_join(spark, folder):
    from chatpulse.operators.stored import stored_messages
    docs = stored_messages(spark.read.parquet(os.path.join(folder, "sentiment_docs.parquet")), "message")
    inline = sc.score_text(spark, folder, docs, ["doc_id"], "message")
    joined = sc.score_text(spark, folder, docs, ["doc_id"], "message", inline_limit=10)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan
    assert rows_of_spark(inline.select("doc_id", "polarity")) == rows_of_spark(joined.select("doc_id", "polarity"))
