"""The tables that near-copy searches join grow with the documents, so none is broadcast."""

from pyspark.sql import functions as F

from chatterlens.llm import components, simhash


def broadcasts(df, capsys):
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan
    return plan.count("BroadcastExchange")


def documents(spark):
    return spark.createDataFrame([(i, f"some words of text {i // 2}") for i in range(8)], "doc_id long, text string")


def test_links_and_groups_are_not_broadcast(spark, capsys):
    prints = spark.range(50).select(F.col("id").alias("fingerprint"))
    assert broadcasts(simhash.links(prints), capsys) == 0
    edges = spark.range(50).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert broadcasts(components._hang(edges, F.lit(True)), capsys) == 0
    assert broadcasts(simhash.near_duplicates(documents(spark)), capsys) == 0


def test_dropped_copies_are_not_broadcast(spark, capsys):
    docs = documents(spark)
    assert broadcasts(simhash.keep_one_per_group(docs), capsys) == 0
    assert broadcasts(simhash.keep_one_per_group(docs.union(docs)), capsys) == 0
