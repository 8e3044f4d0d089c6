"""Dashboard reports against their DuckDB statements, at two scales."""

import pytest

from chatterlens.plans import reports as P
from tests.compare import assert_same

CASES = [
    (P.load_analysis_table, P.LOAD_ANALYSIS_TABLE_SQL),
    (P.total_comments, P.TOTAL_COMMENTS_SQL),
    (P.unique_authors, P.UNIQUE_AUTHORS_SQL),
    (P.mean_toxicity, P.MEAN_TOXICITY_SQL),
    (P.headline_figures, P.HEADLINE_FIGURES_SQL),
    (P.headline_figures_by_source, P.HEADLINE_FIGURES_BY_SOURCE_SQL),
    (P.distinct_sources, P.DISTINCT_SOURCES_SQL),
    (P.recent_comments, P.RECENT_COMMENTS_SQL),
    (P.hourly_volume, P.HOURLY_VOLUME_SQL),
    (P.post_toxicity, P.POST_TOXICITY_SQL),
    (P.post_volume, P.POST_VOLUME_SQL),
    (P.author_volume, P.AUTHOR_VOLUME_SQL),
    (P.frequent_authors, P.FREQUENT_AUTHORS_SQL),
    (P.author_toxicity, P.AUTHOR_TOXICITY_SQL),
    (P.keep_frequent_authors, P.KEEP_FREQUENT_AUTHORS_SQL),
    (P.top_toxic_posts, P.TOP_TOXIC_POSTS_SQL),
    (P.rank_posts, P.RANK_POSTS_SQL),
    (P.top_toxic_authors, P.TOP_TOXIC_AUTHORS_SQL),
    (P.top_active_authors, P.TOP_ACTIVE_AUTHORS_SQL),
    (P.top_active_posts, P.TOP_ACTIVE_POSTS_SQL),
    (P.top_post_share, P.TOP_POST_SHARE_SQL),
    (P.latest_comments, P.LATEST_COMMENTS_SQL),
    (P.author_toxicity_by_source, P.AUTHOR_TOXICITY_BY_SOURCE_SQL),
    (P.hourly_toxicity, P.HOURLY_TOXICITY_SQL),
    (P.post_toxicity_trend, P.POST_TOXICITY_TREND_SQL),
    (P.rising_posts, P.RISING_POSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_upsert_twice_changes_nothing(spark, sf_mid, scratch):
    first = P.upsert_scored_comments(spark, sf_mid, target=scratch)
    second = P.upsert_scored_comments(spark, sf_mid, target=scratch)
    assert_same(second, sf_mid, P.UPSERT_SCORED_COMMENTS_SQL)
    assert first.count() == second.count()
    assert P.latest_store_version(spark, scratch) == 1


def test_rising_posts_compares_last_hour_with_the_hours_before(spark):
    import datetime as dt

    from chatterlens.operators import reports as R

    utc = dt.timezone.utc

    def at(d, h, m=0):
        return dt.datetime(2026, 3, d, h, m, tzinfo=utc)

    rows = [
        # "steady": 47 comments over the baseline (one per hour), 1 in the last hour: 1 > 1 fails.
        *[("steady", at(30, 0) + dt.timedelta(hours=i)) for i in range(47)],
        ("steady", at(31, 23, 0)),
        # "rising": 2 in the last hour against 46 over the 47 hours before.
        ("rising", at(31, 23, 0)), ("rising", at(31, 23, 59)),
        *[("rising", at(30, 0, 30) + dt.timedelta(hours=i)) for i in range(46)],
        # "new": first seen in the last hour.
        ("new", at(31, 23, 30)),
        # Exactly at as_of, after it, before the window or without a time: not counted.
        ("late", dt.datetime(2026, 4, 1, 0, 0, tzinfo=utc)),
        ("late", dt.datetime(2026, 4, 1, 5, 0, tzinfo=utc)),
        ("old", at(29, 23, 59)), ("old", None),
        # Without a title there is no group.
        (None, at(31, 23, 10)),
    ]
    df = spark.createDataFrame(rows, "post_title string, timestamp timestamp")
    got = {(r.post_title, r.last_hour_comments, round(r.mean_hourly_before, 9))
           for r in R.rising_posts(df, "2026-04-01 00:00:00").collect()}
    assert got == {("rising", 2, round(46 / 47, 9)), ("new", 1, 0.0)}


def test_post_toxicity_trend_groups_title_and_hour(spark):
    import datetime as dt

    from chatterlens.operators import reports as R

    utc = dt.timezone.utc
    rows = [
        ("A", dt.datetime(2026, 3, 31, 10, 5, tzinfo=utc), 0.5),
        ("A", dt.datetime(2026, 3, 31, 10, 55, tzinfo=utc), None),
        ("A", dt.datetime(2026, 3, 31, 11, 0, tzinfo=utc), 0.9),
        ("B", dt.datetime(2026, 3, 31, 10, 30, tzinfo=utc), 0.2),
        # Outside the window, without a time or without a title: left out.
        ("A", dt.datetime(2026, 3, 29, 23, 59, tzinfo=utc), 1.0),
        ("A", None, 1.0),
        (None, dt.datetime(2026, 3, 31, 10, 0, tzinfo=utc), 1.0),
    ]
    df = spark.createDataFrame(rows, "post_title string, timestamp timestamp, toxicity_score double")
    got = {(r.post_title, r.hour, r.volume, round(r.mean_score, 9))
           for r in R.post_toxicity_trend(df, "2026-04-01 00:00:00").collect()}
    assert got == {("A", dt.datetime(2026, 3, 31, 10), 2, 0.25), ("A", dt.datetime(2026, 3, 31, 11), 1, 0.9),
                   ("B", dt.datetime(2026, 3, 31, 10), 1, 0.2)}


def test_rising_posts_refuses_a_window_without_baseline(spark):
    from chatterlens.operators import reports as R

    df = spark.createDataFrame([], "post_title string, timestamp timestamp")
    with pytest.raises(ValueError):
        R.rising_posts(df, "2026-04-01 00:00:00", hours=1)
