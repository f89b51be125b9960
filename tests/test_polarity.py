import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatpulse.functions.bands import band
from chatpulse.operators.lexicon import Lexicon, lexicon_problems
from chatpulse.operators.polarity import score_by_join, with_polarity

# A small hand-written lexicon for these tests.
LEXICON_ROWS = [
    ("great", "term", 80), ("love", "term", 60), ("good", "term", 50), (":)", "term", 50),
    ("nice", "term", 40), ("fun", "term", 30), ("boring", "term", -30), ("bad", "term", -50),
    (":(", "term", -50), ("trash", "term", -70), ("stupid", "term", -80), ("awful", "term", -100),
    ("very", "modifier", 130), ("really", "modifier", 120), ("slightly", "modifier", 50),
    ("not", "negator", 0), ("never", "negator", 0), ("isn't", "negator", 0),
    ("GG", "term", 20), ("gg", "term", 60), ("godlike", "term", 140),
]

# Phrases with their polarity worked out by hand from the rules.
PHRASES = [
    ("hello everyone", 0.0),
    ("good game", 0.5),
    ("nice play", 0.4),
    ("great map", 0.8),
    ("very good run", 0.65),
    ("that was GREAT!", 1.0),
    ("not bad", 0.25),
    ("not very good", -0.325),
    ("bad lag", -0.5),
    ("stupid trash map", -0.75),
    ("really awful!", -1.0),
    ("good song bad map", 0.0),
    ("thanks :)", 0.5),
    ("missed again :(", -0.5),
    ("this isn't fun", -0.15),
    ("slightly boring but i love it", 0.225),
    ("perché così", 0.0),
    ("", 0.0),
    ("   ", 0.0),
    ("gg", 0.4),            # two entries for one lower-cased token: two hits, 0.2 and 0.6
    ("godlike", 1.0),       # weight above 100 is clamped per hit
    ("never godlike", -0.7),
    ("good!!", 0.625),
    ("!good", 0.5),
]


@pytest.fixture(scope="module")
def lex_df(spark):
    return spark.createDataFrame(LEXICON_ROWS, "token string, kind string, weight int")


@pytest.fixture(scope="module")
def lex(lex_df):
    return Lexicon.from_table(lex_df)


def test_phrase_scores(spark, lex):
    rows = [(i, p) for i, (p, _) in enumerate(PHRASES)] + [(len(PHRASES), None)]
    df = spark.createDataFrame(rows, "id int, message string")
    got = {r["id"]: r["polarity"] for r in with_polarity(df, "message", lex).collect()}
    for i, (phrase, expected) in enumerate(PHRASES):
        assert got[i] == pytest.approx(expected, abs=1e-12), phrase
    assert got[len(PHRASES)] is None


def test_join_path_agrees(spark, lex, lex_df):
    rows = [(i, p) for i, (p, _) in enumerate(PHRASES)] + [(len(PHRASES), None)]
    df = spark.createDataFrame(rows, "id int, message string")
    a = {r["id"]: r["polarity"] for r in with_polarity(df, "message", lex).collect()}
    b = {r["id"]: r["polarity"] for r in score_by_join(df, ["id"], "message", lex_df).collect()}
    assert a == b


def test_bands_on_edges(spark):
    df = spark.createDataFrame([(-1.0,), (-0.5,), (-0.25,), (0.0,), (0.5,), (0.75,), (1.0,), (None,)],
                               "s double")
    got = [r[0] for r in df.select(band("s")).collect()]
    assert got == ["toxic", "not nice", "not nice", "neutral", "somewhat nice", "nice", "nice", None]


def test_stored_float_is_banded_as_its_double(spark):
    # 0.49999999 rounds to exactly 0.5 as a float: somewhat nice, not nice.
    df = spark.createDataFrame([(0.49999999,), (0.50000006,)], "s double").select(
        F.col("s").cast("float").alias("s"))
    assert [r[0] for r in df.select(band("s")).collect()] == ["somewhat nice", "nice"]


def test_lexicon_problems(spark):
    rows = [("ok", "term", 10), ("OK", "term", 20), ("meh", "adjective", 0), ("huge", "term", 150),
            ("very", "modifier", -5), ("not", "negator", 3), ("fine", "term", 20)]
    df = spark.createDataFrame(rows, "token string, kind string, weight int")
    got = sorted((r["token"], r["problem"]) for r in lexicon_problems(df).collect())
    assert got == sorted([
        ("ok", "duplicate_token"), ("OK", "duplicate_token"), ("OK", "not_lower_case"),
        ("meh", "bad_kind"), ("huge", "weight_out_of_range"), ("very", "weight_out_of_range"),
        ("not", "weight_out_of_range")])


_alphabet = st.sampled_from(["good", "bad", "very", "not", "!", "GREAT", "fun", ":)", "x", " ", "gg"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(_alphabet, max_size=12).map(" ".join), min_size=1, max_size=20))
def test_properties(spark, lex, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, message string")
    scored = with_polarity(df, "message", lex).collect()
    assert len(scored) == len(texts)
    for r in scored:
        assert -1.0 <= r["polarity"] <= 1.0
    upper = {r["id"]: r["polarity"] for r in with_polarity(
        df.withColumn("message", F.upper("message")), "message", lex).collect()}
    assert upper == {r["id"]: r["polarity"] for r in scored}
    again = {r["id"]: r["polarity"] for r in with_polarity(df.repartition(3), "message", lex).collect()}
    assert again == upper


def test_strict_bands_leave_edges_unlabelled(spark):
    df = spark.createDataFrame([(-1.0,), (-0.5,), (-0.25,), (0.0,), (0.5,), (0.75,), (1.0,)], "s double")
    got = [r[0] for r in df.select(band("s", strict=True)).collect()]
    assert got == [None, None, "not nice", "neutral", None, "nice", None]


def test_pivot_bands_fills_empty_cells(spark):
    from chatpulse.functions.bands import BANDS, pivot_bands
    grid = spark.createDataFrame([("a", "toxic", 2), ("a", "nice", 1), ("b", "neutral", 5)],
                                 "k string, band string, n bigint")
    wide = {r["k"]: r for r in pivot_bands(grid, "k").collect()}
    assert list(wide["a"].asDict().keys()) == ["k", *BANDS]
    assert (wide["a"]["toxic"], wide["a"]["nice"], wide["a"]["neutral"]) == (2, 1, 0)
    assert wide["b"]["neutral"] == 5


def test_default_scorer_plan_stays_in_the_jvm(spark, lex):
    df = spark.createDataFrame([(1, "good game")], "id int, message string")
    plan = with_polarity(df, "message", lex)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "Exchange" not in plan


def test_oversized_lexicon_is_not_inlined(lex_df):
    from chatpulse.operators.lexicon import LexiconTooLarge
    with pytest.raises(LexiconTooLarge):
        Lexicon.from_table(lex_df, limit=5)


def test_filtering_on_the_score_stays_linear(spark, lex):
    # A filter on the band is pushed below the scoring projection; the plan must not nest
    # copies of the tokenizer inside each other.
    df = spark.createDataFrame([(1, "good game")], "id int, message string")
    q = with_polarity(df, "message", lex).filter(band("polarity").isNotNull())
    plan = q._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") <= 8


def test_driver_side_checks_match_the_dataframe_checks(spark, data_root):
    import os
    from chatpulse.operators.lexicon import problems_in_rows
    for folder in ("sf0.01", "odd"):
        df = spark.read.parquet(os.path.join(data_root, folder, "lexicon.parquet"))
        want = sorted(tuple(r) for r in lexicon_problems(df).collect())
        assert sorted(problems_in_rows([tuple(r) for r in df.select("token", "kind", "weight").collect()])) == want
    rows = [("ok", "term", 10), ("OK", "term", 20), ("meh", "adjective", 0), ("huge", "term", 150),
            ("very", "modifier", -5), ("not", "negator", 3), ("fine", "term", 20)]
    df = spark.createDataFrame(rows, "token string, kind string, weight int")
    assert sorted(problems_in_rows(rows)) == sorted(tuple(r) for r in lexicon_problems(df).collect())
