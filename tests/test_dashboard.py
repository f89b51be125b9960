import pytest
from pyspark.sql import functions as F

from chatpulse.plans import dashboard as d
from tests.oracle import assert_same, duck, rows_of_sql

EXACT = [
    (d.toxicity_spread, d.TOXICITY_SPREAD_SQL),
    (d.sentiment_band, d.SENTIMENT_BAND_SQL),
    (d.band_share, d.BAND_SHARE_SQL),
    (d.band_share_by_channel, d.BAND_SHARE_BY_CHANNEL_SQL),
    (d.sentiment_heatmap, d.SENTIMENT_HEATMAP_SQL),
    (d.sentiment_heatmap_by_channel, d.SENTIMENT_HEATMAP_BY_CHANNEL_SQL),
    (d.sentiment_heatmap_by_user, d.SENTIMENT_HEATMAP_BY_USER_SQL),
    (d.score_counts, d.SCORE_COUNTS_SQL),
    (d.score_counts_binned, d.SCORE_COUNTS_BINNED_SQL),
    (d.unique_messages_10m, d.UNIQUE_MESSAGES_10M_SQL),
    (d.cumulative_user_messages, d.CUMULATIVE_USER_MESSAGES_SQL),
    (d.cumulative_messages_overall, d.CUMULATIVE_MESSAGES_OVERALL_SQL),
    (d.cumulative_scored_10m, d.CUMULATIVE_SCORED_10M_SQL),
    (d.channel_activity_10m, d.CHANNEL_ACTIVITY_10M_SQL),
    (d.toxic_peak_buckets, d.TOXIC_PEAK_BUCKETS_SQL),
    (d.daily_sentiment_summary, d.DAILY_SENTIMENT_SUMMARY_SQL),
    (d.toxicity_by_hour_of_day, d.TOXICITY_BY_HOUR_OF_DAY_SQL),
    (d.channel_toxicity_daily, d.CHANNEL_TOXICITY_DAILY_SQL),
    (d.hourly_active_users, d.HOURLY_ACTIVE_USERS_SQL),
    (d.new_chatters_daily, d.NEW_CHATTERS_DAILY_SQL),
    (d.top_chatters, d.TOP_CHATTERS_SQL),
    (d.top_chatters_by_channel, d.TOP_CHATTERS_BY_CHANNEL_SQL),
    (d.toxic_users, d.TOXIC_USERS_SQL),
    (d.user_sentiment_profile, d.USER_SENTIMENT_PROFILE_SQL),
    (d.top_keywords, d.TOP_KEYWORDS_SQL),
    (d.top_keywords_no_stopwords, d.TOP_KEYWORDS_NO_STOPWORDS_SQL),
    (d.top_toxic_keywords, d.TOP_TOXIC_KEYWORDS_SQL),
    (d.top_messages, d.TOP_MESSAGES_SQL),
    (d.weekly_toxicity_trend, d.WEEKLY_TOXICITY_TREND_SQL),
    (d.first_message_sentiment, d.FIRST_MESSAGE_SENTIMENT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, folder), duck(folder), sql)


def test_band_shares_sum_to_one(spark, mid_dir):
    total = d.band_share(spark, mid_dir).agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1.0)


def test_approx_unique_messages_within_bounds(spark, mid_dir):
    exact = {r[0]: r[1] for r in d.unique_messages_10m(spark, mid_dir).collect()}
    est = {r[0]: r[1] for r in d.approx_unique_messages_10m(spark, mid_dir).collect()}
    assert exact.keys() == est.keys()
    close = 0
    for k, v in exact.items():
        e = est[k]
        if v == 0:
            assert e == 0
        if v <= 20:
            assert abs(e - v) <= 2
        assert abs(e - v) <= 0.15 * max(v, 1) or v <= 20
        close += abs(e - v) <= 0.05 * v
    assert close >= 0.95 * len(exact)


def test_approx_distinct_users_within_bounds(spark, mid_dir):
    con = duck(mid_dir)
    exact = dict(rows_of_sql(con, d.STORED_MESSAGES_SQL + """
        SELECT CAST(event_time AS DATE), count(DISTINCT username) FROM m
        WHERE event_time IS NOT NULL GROUP BY ALL"""))
    est = {r[0]: r[1] for r in d.approx_distinct_users_daily(spark, mid_dir).collect()}
    assert exact.keys() == est.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.15 * v


def test_approx_top_keywords_within_bounds(spark, mid_dir):
    con = duck(mid_dir)
    counts = dict(rows_of_sql(con, d.STORED_MESSAGES_SQL + d.WORDS_SQL +
                              "SELECT keyword, count(*) FROM w GROUP BY keyword"))
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    got = d.approx_top_keywords(spark, mid_dir).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r["n"] - counts[r["keyword"]]) <= 0.001 * total
        assert counts[r["keyword"]] >= tenth - 0.002 * total
    reported = {r["keyword"] for r in got}
    for w, c in counts.items():
        if c > tenth + 0.002 * total:
            assert w in reported


def test_approx_quantiles_within_bounds(spark, mid_dir):
    con = duck(mid_dir)
    scores = {}
    for ch, s in rows_of_sql(con, d.STORED_MESSAGES_SQL +
                             "SELECT lchannel, score FROM m WHERE channel IS NOT NULL AND score IS NOT NULL"):
        scores.setdefault(ch, []).append(s)
    got = d.approx_score_quantiles_by_channel(spark, mid_dir).collect()
    assert len(got) == 5 * len(scores)
    for r in got:
        xs = sorted(scores[r["channel"]])
        n = len(xs)
        positions = [i + 1 for i, x in enumerate(xs) if x == pytest.approx(r["score"], abs=1e-9)]
        assert positions
        assert min(abs(p - r["q"] * n) for p in positions) <= max(0.01 * n, 1)


def test_refresh_writes_the_six_charts_as_the_single_queries(spark, mid_dir, tmp_path):
    from tests.oracle import rows_of_spark
    out = str(tmp_path / "dash")
    summary = {r["chart"]: r for r in d.refresh_dashboard(spark, mid_dir, out).collect()}
    assert set(summary) == set(d.DASHBOARD_CHARTS)
    for name in summary:
        written = spark.read.parquet(summary[name]["path"])
        single = getattr(d, name)(spark, mid_dir)
        assert rows_of_spark(written.select(*single.columns)) == rows_of_spark(single)
