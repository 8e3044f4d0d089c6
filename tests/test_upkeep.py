"""Repairs of the scored store, and reports added beside them, on made-up comments."""

import datetime as dt
import random

from pyspark.sql import functions as F
from chatterlens.operators.communities import community_overlap
from chatterlens.operators.upkeep import changed_comments
from chatterlens.plans import reports, scoring, upkeep
from chatterlens.schemas import REDDIT_COMMENT_SCHEMA
from chatterlens.sources import store as S
from chatterlens.sources.tables import read_table
from tests.compare import assert_same, rows_of_spark

BASE = dt.datetime(2024, 1, 1)


def test_new_reports_match_their_sql(spark, sf_mid, odd_dir):
    for tables in (sf_mid, odd_dir):
        assert_same(scoring.evaluate_toxicity_scorer(spark, tables), tables, scoring.EVALUATE_TOXICITY_SCORER_SQL)
        assert_same(reports.community_overlap(spark, tables), tables, reports.COMMUNITY_OVERLAP_SQL)


def test_rescoring_twice_changes_nothing(spark, sf_mid, scratch):
    first = upkeep.rescore_stored_comments(spark, sf_mid, target=scratch)
    assert_same(first, sf_mid, upkeep.RESCORE_STORED_COMMENTS_SQL)
    second = upkeep.rescore_stored_comments(spark, scratch)
    assert second.where("abs(old_mean - new_mean) > 1e-6").isEmpty()
    fields = ["_id", "source", "text_content", "timestamp", "author", "metadata"]
    before = reports.current_versions(read_table(spark, sf_mid, "scored_comments")).select(*fields)
    assert rows_of_spark(read_table(spark, scratch, "scored_comments").select(*fields)) == rows_of_spark(before)


def test_lost_comments_are_recovered_once(spark, sf_small, scratch):
    messages = read_table(spark, sf_small, "comment_messages")
    kept = messages.where("offset % 3 > 0")
    S.write_batch(scoring.scored_records(kept), scratch, "service", 0)
    recovered = upkeep.recover_comments(messages, scratch)
    assert {r.reason for r in recovered.select("reason").distinct().collect()} <= {"missing", "outdated"}
    assert not recovered.isEmpty()
    whole = scoring.scored_records(messages).select(*S.STORED_COLUMNS)
    assert rows_of_spark(S.read_current(spark, scratch)) == rows_of_spark(whole)
    assert upkeep.recover_comments(messages, scratch).isEmpty()


def delivery(key, body, hour):
    return (key, body, 1704067200.0, "ana", "AskX", "t3_a", BASE + dt.timedelta(hours=hour))


def test_edited_and_removed_comments_leave_the_store(spark, scratch):
    rows = [delivery("same", "x", 1), delivery("same", "x", 2), delivery("back", "x", 1), delivery("back", "y", 2),
            delivery("back", "x", 3), delivery("edited", "old", 1), delivery("edited", "new", 2),
            delivery("edited", "odd", 3), delivery("edited", "new", 4), delivery("edited", "new", 5),
            delivery("case", "Idiot", 1), delivery("case", "idiot", 1), delivery("gone", "secret", 1),
            delivery("gone", "[deleted]", 2)]
    deliveries = spark.createDataFrame(rows + rows[:3], REDDIT_COMMENT_SCHEMA).repartition(3)
    found = {r.id: (r.change, r.old_text, r.new_text, (r.changed_at - BASE).seconds // 3600)
             for r in changed_comments(deliveries).collect()}
    assert found == {"edited": ("edited", "old", "new", 4), "case": ("edited", "Idiot", "idiot", 1),
                     "gone": ("removed", "secret", "[deleted]", 2)}

    stored = deliveries.where(F.hour("received_at") == 1).where("body <> 'idiot'").dropDuplicates(["id"]).select(
        "id", F.lit("reddit").alias("source"), F.col("body").alias("text_content"), F.col("received_at").alias("timestamp"),
        "author", F.create_map(F.lit("post_id"), "link_id").alias("metadata"), F.lit(0.0).cast("float").alias("toxicity_score"),
        # Published long after it was received.
        F.lit(BASE + dt.timedelta(days=9)).alias("message_time"), F.lit(2).alias("partition"), F.lit(5).cast("long").alias("offset"))
    S.write_batch(stored, scratch, "service", 0)
    upkeep.refresh_comments(deliveries, scratch)
    texts = {r.id: (r.text_content, r.toxicity_score) for r in S.read_current(spark, scratch).collect()}
    assert texts == {"same": ("x", 0.0), "back": ("x", 0.0), "edited": ("new", 0.0), "case": ("idiot", 0.5)}
    S.fold_store(spark, scratch, f"{scratch}-folded")
    assert S.read_log(spark, f"{scratch}-folded").where("text_content = 'secret'").isEmpty()
    assert S.read_current(spark, f"{scratch}-folded").count() == 4


def test_an_author_active_everywhere_adds_one_to_each_pair(spark):
    rows = [("bot", f"c{i}") for i in range(30)] * 2 + [("ana", "c1"), ("ana", "c2"), ("bob", "c1"), (None, "c1"), ("eve", None)]
    pairs = {(r.community_a, r.community_b): tuple(r)[2:] for r in
             community_overlap(spark.createDataFrame(rows, "author string, community string")).collect()}
    assert len(pairs) == 30 * 29 // 2
    assert pairs["c1", "c2"] == (2, 3, 2, 2 / 3) and pairs["c0", "c1"] == (1, 1, 3, 1 / 3)
