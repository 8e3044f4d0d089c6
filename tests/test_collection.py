"""Collection jobs against DuckDB, and the wire round trip."""

import json

import pytest
from pyspark.sql import functions as F

from chatterlens import session
from chatterlens.plans import collection as P
from chatterlens.sources.tables import read_table
from tests.compare import assert_same, duck, norm

CASES = [
    (P.read_youtube_threads, P.READ_YOUTUBE_THREADS_SQL),
    (P.read_youtube_videos, P.READ_YOUTUBE_VIDEOS_SQL),
    (P.reject_failed_fetches, P.REJECT_FAILED_FETCHES_SQL),
    (P.drop_seen, P.DROP_SEEN_SQL),
    (P.collect_reddit_comments, P.COLLECT_REDDIT_COMMENTS_SQL),
    (P.collect_youtube_comments, P.YOUTUBE_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_collection_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_published_messages_parse_back_to_the_records(spark, sf_mid):
    messages = P.publish_comment_messages(spark, sf_mid).collect()
    _, reddit = duck(sf_mid, P.COLLECT_REDDIT_COMMENTS_SQL)
    _, youtube = duck(sf_mid, P.YOUTUBE_RECORDS_SQL)
    want = sorted(repr(norm(r)) for r in reddit + youtube)
    got = []
    for m in messages:
        rec = json.loads(bytes(m.value).decode("utf-8"))
        assert m.topic == f"raw_{rec['source']}_comments"
        assert isinstance(rec["timestamp"], int)
        assert set(rec) == {"id", "source", "text_content", "timestamp", "author", "metadata"}
        row = (rec["id"], rec["source"], rec["text_content"], rec["timestamp"], rec["author"],
               rec["metadata"])
        got.append(repr(norm(row)))
    assert sorted(got) == want


def test_second_collection_run_emits_and_quarantines_nothing_new(spark, sf_small, scratch):
    def run():
        records = P.collect_youtube_comments(spark, sf_small, state=scratch).count()
        return records, [spark.read.parquet(f"{scratch}/quarantine/{t}").count() for t in ("fetches", "times")]

    first, rejected = run()
    again, rejected_after = run()
    assert first > 0 and again == 0
    assert rejected == rejected_after


def test_retry_after_a_failed_publish_delivers_every_record(spark, sf_small, scratch, monkeypatch):
    def broken(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(P, "write_messages", broken)
        with pytest.raises(OSError):
            P.collect_youtube_comments(spark, sf_small, state=scratch)
    assert_same(P.collect_youtube_comments(spark, sf_small, state=scratch), sf_small, P.YOUTUBE_RECORDS_SQL)


def test_a_kept_outbox_returns_only_the_rows_of_each_run(spark, sf_small, scratch):
    for _ in range(2):
        records = P.collect_reddit_comments(spark, sf_small, outbox=scratch)
        assert_same(records, sf_small, P.COLLECT_REDDIT_COMMENTS_SQL)


def test_titles_of_reddit_posts_are_not_broadcast(spark, sf_small, capsys):
    P.reddit_records(spark, sf_small).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_more_comments_make_more_tasks_not_larger_ones(spark, sf_small, scratch, monkeypatch):
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled"]
    before = [spark.conf.get(name) for name in names]
    comments = read_table(spark, sf_small, "reddit_comments").count()
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", comments // 20)
    spark.conf.set(names[1], "false")
    try:
        records = P.collect_reddit_comments(spark, sf_small, outbox=scratch)
    finally:
        spark.conf.set(names[1], before[1])
    assert_same(records, sf_small, P.COLLECT_REDDIT_COMMENTS_SQL)
    files = spark.read.parquet(scratch).groupBy(F.input_file_name()).count().collect()
    assert len(files) > 10 and max(r["count"] for r in files) < comments / 4
    assert [spark.conf.get(name) for name in names] == before
