"""Running totals and toxic bursts over many small batches of made-up comments."""

import datetime as dt
import os
import random

from chatterlens.schemas import SCORED_LOG_SCHEMA
from chatterlens.streaming import live as L
from chatterlens.streaming import running as RT

BASE = dt.datetime(2024, 1, 1)
TABLES = RT.TOTALS | {"toxic_times": RT.toxic_times()}


def version(key, hour, score, written, author="ana", title="T", source="reddit"):
    return (key, source, "text", BASE + dt.timedelta(hours=hour) if hour is not None else None, author,
            {"post_title": title}, score, written, BASE + dt.timedelta(minutes=written))


def merge(spark, work, batches, first=0, tables=("toxic_times",)):
    writer = RT.TotalsWriter(work, {t: TABLES[t] for t in tables}, buckets=2)
    for n, rows in enumerate(batches, first):
        writer(spark.createDataFrame(rows, SCORED_LOG_SCHEMA), n)


def files(folder):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


def totals(spark, work, name):
    return {tuple(r)[:-2]: (r.n, round(r.score_sum, 5)) for r in RT.read_totals(spark, work, name, TABLES[name]).collect()}


def test_many_batches_and_a_replay_give_the_totals_of_the_newest_versions(spark, scratch):
    random.seed(4)
    log = [version(f"k{random.randrange(12)}", random.choice([None, 1, 2]), random.choice([None, 0.25, 0.75]), w,
                   random.choice(["ana", "bob", None]), random.choice(["A", "B", ""])) for w in range(60)]
    random.shuffle(log)  # late versions too
    batches = [log[i:i + 12] for i in range(0, 60, 12)]
    tables = ["post_totals", "author_totals"]
    merge(spark, scratch, batches[:2], 0, tables)
    stored = files(scratch)
    merge(spark, scratch, batches[2:], 2, tables)
    merge(spark, scratch, batches[-1:], 4, tables)  # the last batch once more
    assert files(scratch) <= stored + 4

    newest = {}
    for row in sorted(log, key=lambda r: r[-1]):
        newest[row[0]] = row
    want = {}
    for row in newest.values():
        n, s = want.get(("reddit", row[5]["post_title"]), (0, 0.0))
        want["reddit", row[5]["post_title"]] = (n + 1, s + (row[6] or 0.0))
    assert totals(spark, scratch, "post_totals") == want
    authors = totals(spark, scratch, "author_totals")
    assert {a for _, a in authors} == {r[4] for r in newest.values()}
    assert sum(n for n, _ in authors.values()) == len(newest)


def bursts(spark, work):
    times = RT.read_totals(spark, work, "toxic_times", TABLES["toxic_times"])
    return sorted((r.author, (r.burst_start - BASE).total_seconds() / 3600, (r.burst_end - BASE).total_seconds() / 3600,
                   r.comments, round(r.mean_score, 5)) for r in L.toxic_bursts(times).collect())


def test_bursts_join_split_and_vanish_as_comments_arrive(spark, scratch):
    merge(spark, scratch, [[
        version("a", 0, 0.5, 0), version("b", 6, 1.0, 0), version("c", 12.001, 0.75, 0), version("d", 13, 0.75, 0),
        version("e", 3, 0.25, 0), version("u1", 1, 1.0, 0, "unknown"), version("u2", 1, 1.0, 0, "unknown"),
        version("u3", 1, 1.0, 0, "unknown"), version("n", None, 1.0, 0), version("o", 2, 1.0, 0, source="youtube")]])
    assert bursts(spark, scratch) == []  # two pairs, just over six hours apart
    merge(spark, scratch, [[version("late", 9, 1.0, 1)]], first=1)
    assert bursts(spark, scratch) == [("ana", 0, 13, 5, 0.8)]
    merge(spark, scratch, [[version("b", 6, 0.0, 2)]], first=2)  # no longer toxic
    assert bursts(spark, scratch) == [("ana", 9, 13, 3, 0.83333)]
    merge(spark, scratch, [[version("b", 6, 1.0, 1), version("late", 9, 1.0, 3, "bob")]], first=3)
    assert bursts(spark, scratch) == []
