"""Joins with one very frequent key: same rows, spread over tasks."""

import pytest
from pyspark.sql import functions as F

from chatterlens.operators.hot_keys import spread_join


@pytest.fixture()
def sides(spark):
    # A third of the rows share one key; one key is null and one has no partner.
    key = (F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None)
           .otherwise(F.concat(F.lit("k"), F.col("id") % 40)))
    large = spark.range(3000).select(F.col("id").cast("string").alias("id"), key.alias("key"))
    small = large.where("key <> 'k7'").groupBy("key").agg(F.count("id").alias("n"))
    return large, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_gives_the_rows_of_a_plain_join(sides, how):
    large, small = sides
    got = spread_join(large, small, "key", "id", how)
    plain = large.join(small, "key", how)
    assert got.columns == plain.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect()))


def test_a_hot_key_is_spread_over_tasks(spark, sides):
    large, small = sides
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = spread_join(large, small, "key", "id").where("key = 'hot'")
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 1000


def test_repeated_rows_are_not_broadcast(sides, capsys):
    large, small = sides
    spread_join(large, small, "key", "id", "left").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
