"""Ingestion edge rows and stream restarts on small hand-made inputs.

All ids, names, texts and API responses below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from chatterlens.schemas import (
                                 YOUTUBE_THREAD_SCHEMA)
from chatterlens.sources import store as S

HOUR = 3600


def _item(cid, published, author="@someone", text="hi"):
    return {"snippet": {"topLevelComment": {"id": cid, "snippet": {
        "textDisplay": text, "publishedAt": published, "authorDisplayName": author}}}}


def _iso(hour):
    return (dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)).strftime("%Y-%m-%dT%H:%M:%SZ")


def _fetches(spark, rows, folder):
    spark.createDataFrame(rows, YOUTUBE_THREAD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_store_replay_keeps_one_latest_row(spark, scratch):
    def batch(text, hour, partition):
        # An edit keeps the comment's own time; only the broker's time moves on.
        return spark.createDataFrame(
            [("k", "reddit", text, dt.datetime(2024, 1, 1), "ana", {"post_id": "p"}, 0.5,
              dt.datetime(2024, 1, 1, hour), partition, 7)],
            "id string, source string, text_content string, timestamp timestamp, author string, "
            "metadata map<string,string>, toxicity_score float, message_time timestamp, "
            "partition int, offset long")
    S.write_batch(batch("first", 1, 3), scratch, "run", 0)
    S.write_batch(batch("second", 2, 0), scratch, "run", 1)
    S.write_batch(batch("second", 2, 0), scratch, "run", 1)
    rows = S.read_current(spark, scratch).collect()
    assert [(r.id, r.text_content) for r in rows] == [("k", "second")]

    folded = f"{scratch}-folded"
    S.fold_store(spark, scratch, folded)
    S.write_batch(batch("late copy of the first", 1, 3), folded, "run", 2)
    assert [r.text_content for r in S.read_current(spark, folded).collect()] == ["second"]
    S.write_batch(batch("third", 3, 0), folded, "run", 3)
    assert [r.text_content for r in S.read_current(spark, folded).collect()] == ["third"]


def test_service_retries_a_failed_write(spark, sf_small, scratch):
    from chatterlens.sources.tables import read_table_stream
    from chatterlens.streaming import scoring_stream as SS

    calls = []

    def flaky(scored, store, run, batch_id):
        calls.append(batch_id)
        if len(calls) == 1:
            raise OSError("made-up transient failure")
        S.write_batch(scored, store, run, batch_id)

    messages = read_table_stream(spark, sf_small, "comment_messages")
    SS.start_scoring_stream(messages, f"{scratch}/store", f"{scratch}/status", f"{scratch}/ck",
                            trigger={"availableNow": True}, write=flaky).awaitTermination()
    assert len(calls) == 2
    assert S.read_current(spark, f"{scratch}/store").count() > 0


def test_a_failed_batch_is_reported_until_its_replay(spark, sf_small, scratch):
    from chatterlens.sources.tables import read_table_stream
    from chatterlens.streaming import scoring_stream as SS

    def broken(scored, store, run, batch_id):
        raise OSError("made-up failure")

    def run(write):
        messages = read_table_stream(spark, sf_small, "comment_messages")
        SS.start_scoring_stream(messages, f"{scratch}/store", f"{scratch}/status", f"{scratch}/ck",
                                trigger={"availableNow": True}, write=write).awaitTermination()

    def statuses():
        outcomes = SS.batch_outcomes(spark.read.parquet(f"{scratch}/status"))
        return {r.status for r in outcomes.select("status").collect()}

    with pytest.raises(StreamingQueryException):
        run(broken)
    assert statuses() == {"failed"}
    run(S.write_batch)
    assert "written" in statuses() and "failed" not in statuses()


def test_a_comment_rewritten_many_times_counts_once(spark, scratch):
    from chatterlens.schemas import SCORED_LOG_SCHEMA
    from chatterlens.streaming import running as RT

    # One made-up comment re-scored 40 times over four files, plus a replayed
    # copy; the first version is over ten years older than the others.
    base = dt.datetime(2024, 1, 1)
    rows = [("k", "reddit", "t", base, "ana", {"post_title": f"T{i % 3}"}, i / 40.0, i,
             base + dt.timedelta(minutes=i, days=0 if i else -4000)) for i in range(40)]
    rows.append(rows[-1])
    src = f"{scratch}/log"
    for part in range(4):
        chunk = rows[part * 10:(part + 1) * 10] + (rows[40:] if part == 3 else [])
        spark.createDataFrame(chunk, SCORED_LOG_SCHEMA).coalesce(1).write.mode("overwrite") \
            .parquet(f"{src}/piece={part}")
    stream = (spark.readStream.schema(SCORED_LOG_SCHEMA).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(src))
    RT.start_running_totals(stream, f"{scratch}/work", f"{scratch}/ck",
                            {"availableNow": True}).awaitTermination()
    post = RT.read_totals(spark, f"{scratch}/work", "post_totals").collect()
    assert [(r.post_title, r.n) for r in post] == [("T0", 1)]
    assert abs(post[0].score_sum - 39 / 40.0) < 1e-6


def test_running_totals_of_an_empty_log_are_empty(spark, scratch):
    from chatterlens.schemas import SCORED_LOG_SCHEMA
    from chatterlens.streaming import live as L
    from chatterlens.streaming import running as RT

    spark.createDataFrame([], SCORED_LOG_SCHEMA).write.parquet(f"{scratch}/log")
    stream = spark.readStream.schema(SCORED_LOG_SCHEMA).parquet(f"{scratch}/log")
    RT.start_running_totals(stream, f"{scratch}/work", f"{scratch}/ck",
                            {"availableNow": True}).awaitTermination()
    for table in RT.TOTALS:
        assert RT.read_totals(spark, f"{scratch}/work", table).count() == 0
    figures = L.headline_figures(RT.read_totals(spark, f"{scratch}/work", "author_totals")).first()
    assert (figures.total_comments, figures.unique_authors, figures.mean_score) == (0, 0, None)
