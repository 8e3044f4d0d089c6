"""Hand-checked cases: a ten-comment store and the reports it must give.

The comments, authors and titles below are made up for the test. They plant
the edge cases the reports must get right: a null score counting as 0,
title fallback to the post id, an empty title, null keys, the 'unknown'
author, a null time, a future-dated comment, ties, punctuation, digits and a
no-break space inside text.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatterlens.operators import reports as R
from chatterlens.operators.analysis import analysis_table
from chatterlens.schemas import SCORED_LOG_SCHEMA

ROWS = [
    ("c01", "reddit", "2024-01-01 11:59:59", "ana", "p1", "Alpha", 0.75, "Spark spark SPARK, is the engine"),
    ("c02", "reddit", "2024-01-01 12:00:00", "ana", "p1", "Alpha", 0.25, "engine 2024\t3.14 lol ok"),
    ("c03", "reddit", "2024-01-01 12:59:59", "ana", "p1", "Alpha", None, "[deleted]"),
    ("c04", "youtube", "2024-01-01 12:30:00", "bo", "v1", "Alpha", 1.0, "Débat débat c'est engine"),
    ("c05", "youtube", "2024-01-02 08:00:00", "bo", "v2", None, 0.75, "it&#39;s fine<br>really"),
    ("c06", "reddit", "2024-01-02 08:10:00", "unknown", "p2", "Beta", 0.5, "hello"),
    ("c07", "youtube", "2024-01-02 08:20:00", "unknown", "v2", None, 0.5, "hello"),
    ("c08", "reddit", None, "unknown", "p2", "Beta", 0.125, " "),
    ("c09", "reddit", "2024-01-04 00:00:00", None, None, None, 0.125, "future"),
    ("c10", "reddit", "2024-01-03 11:00:00", "cy", "p3", "", 0.0, "empty title"),
]
AS_OF = "2024-01-03 12:00:00"


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def comments(spark):
    written = dt.datetime(2024, 1, 5)
    log = []
    for cid, source, ts, author, post_id, title, score, text in ROWS:
        meta = {"source_specific_id": source}
        if post_id is not None:
            meta["post_id"] = post_id
        if title is not None:
            meta["post_title"] = title
        log.append((cid, source, text, _ts(ts), author, meta, score, 1, written))
    # A stale earlier version of c01 that the later write replaces.
    log.append(("c01", "reddit", "old text", _ts("2024-01-01 11:59:59"), "ana",
                {"post_id": "p1", "post_title": "Alpha"}, 0.0, 0, dt.datetime(2024, 1, 4)))
    df = spark.createDataFrame(log, SCORED_LOG_SCHEMA)
    return analysis_table(df).cache()


def rows(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_headline_figures(comments):
    assert rows(R.headline_figures(comments)) == [(10, 4, 0.4)]


def test_top_toxic_posts(comments):
    got = rows(R.top_toxic_posts(comments).orderBy("rank"))
    assert got == [("v2", 0.625, 1), ("Alpha", 0.5, 2), ("Beta", 0.3125, 3), ("", 0.0, 4)]


def test_top_toxic_authors(comments):
    got = rows(R.top_toxic_authors(comments).orderBy("rank"))
    assert got == [("unknown", 0.375, 1), ("ana", 0.333333, 2)]


def test_top_active_authors(comments):
    got = rows(R.top_active_authors(comments).orderBy("rank").drop("rank"))
    assert got == [("ana", 3), ("unknown", 3), ("bo", 2), ("cy", 1)]


def test_top_post_share(comments):
    got = sorted(rows(R.top_post_share(comments)), key=lambda r: (-r[1], r[0]))
    assert got == [("Alpha", 4, 0.444444), ("Beta", 2, 0.222222), ("v2", 2, 0.222222), ("", 1, 0.111111)]
    assert abs(sum(r.share for r in R.top_post_share(comments).collect()) - 1.0) < 1e-9


def test_hourly_volume(comments):
    got = sorted((r.hour.strftime("%m-%d %H"), r.source, r.volume)
                 for r in R.hourly_volume(comments, AS_OF, 48).collect())
    assert got == [("01-01 12", "reddit", 2), ("01-01 12", "youtube", 1), ("01-02 08", "reddit", 1),
                   ("01-02 08", "youtube", 2), ("01-03 11", "reddit", 1), ("01-04 00", "reddit", 1)]


def test_recent_comments_start_at_the_cutoff(comments):
    got = sorted(r.id for r in R.recent_comments(comments, AS_OF, 48).collect())
    assert got == ["c02", "c03", "c04", "c05", "c06", "c07", "c09", "c10"]


def test_keep_frequent_authors(comments):
    got = sorted(r.id for r in R.keep_frequent_authors(comments, 3).collect())
    assert got == ["c01", "c02", "c03", "c06", "c07", "c08"]


def test_rank_posts(comments):
    got = sorted((r["rank"], r.post_title) for r in R.rank_posts(comments).collect())
    assert got == [(1, "v2"), (2, "Alpha"), (3, "Beta"), (4, "")]


def test_figures_by_source(comments):
    assert sorted(rows(R.headline_figures_by_source(comments))) == [("reddit", 7, 3, 0.25), ("youtube", 3, 2, 0.75)]
    assert rows(R.author_toxicity_by_source(comments, 3)) == [("reddit", "ana", 3, 0.333333)]


def test_hourly_toxicity(comments):
    got = sorted((r.hour.strftime("%m-%d %H"), r.source, r.volume, r.mean_score)
                 for r in R.hourly_toxicity(comments, AS_OF, 48).collect())
    assert got == [("01-01 12", "reddit", 2, 0.125), ("01-01 12", "youtube", 1, 1.0),
                   ("01-02 08", "reddit", 1, 0.5), ("01-02 08", "youtube", 2, 0.625),
                   ("01-03 11", "reddit", 1, 0.0), ("01-04 00", "reddit", 1, 0.125)]


def test_latest_comments(comments):
    got = R.latest_comments(comments).orderBy("rank").collect()
    assert [r.id for r in got] == ["c09", "c10", "c07", "c06", "c05", "c03", "c04", "c02", "c01", "c08"]
    by_id = {r.id: r.score_pct for r in got}
    assert by_id["c03"] == "0.00%" and by_id["c04"] == "100.00%" and by_id["c09"] == "12.50%"


def test_score_percent_rounds_half_to_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.03125,), (0.125,), (1.0,), (0.0,)], "s double")
    got = [r.p for r in df.select(R.score_percent(F.col("s")).alias("p")).collect()]
    assert got == ["3.12%", "12.50%", "100.00%", "0.00%"]


def test_empty_selection_gives_typed_zero_row(comments):
    empty = comments.where(F.lit(False))
    assert rows(R.headline_figures(empty)) == [(0, 0, None)]


def test_hours_and_cutoffs_are_utc_in_any_session_zone(spark, comments):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = sorted((r.hour.timestamp(), r.source, r.volume)
                     for r in R.hourly_volume(comments, AS_OF, 48).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = sorted((r.hour.timestamp(), r.source, r.volume)
                  for r in R.hourly_volume(comments, AS_OF, 48).collect())
    assert got == want and len(got) == 6


def test_display_helpers(spark, comments):
    from chatterlens.operators.analysis import default_scores

    no_score = comments.drop("toxicity_score")
    assert {r.toxicity_score for r in default_scores(no_score).collect()} == {0.0}
    assert None not in {r.toxicity_score for r in default_scores(comments).collect()}
    assert R.preview_columns(no_score.drop("author")).columns == ["source", "timestamp", "text_content",
                                                                   "post_title"]
    big = spark.createDataFrame([(1234567,)], "total_comments long")
    assert R.with_thousands(big, "total_comments").first().total_comments_display == "1,234,567"
