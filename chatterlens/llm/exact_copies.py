"""Groups documents with identical texts, however many copies a text has.

Copies are combined in three steps. Each task first combines its own rows, so it
sends on one row per text. Those rows are merged in salted groups, a salt being
shared by some of the tasks, and the winners of all salts are combined last. No
task therefore meets more than a few rows of one text. Every step groups by the
whole text beside its digest, so that it merges only rows that are equal in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.session import new_work_dir

SALTS = 32


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy of its text that stays.

    Columns: the id, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. Nothing is changed before texts are compared; a
    null text equals an empty one. A text without copies is a group of one. Rows
    that repeat an id and its text count as copies and are kept or dropped
    together. Rows without an id stay only if no copy has one. An empty table
    gives no rows, and further columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("digest"))
    merged = (rows.withColumn("salt", F.spark_partition_id() % SALTS)
              .groupBy("digest", "text", "salt").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n")))
    winners = (merged.repartition("digest")
               .groupBy("digest", "text").agg(F.max("id").alias("id"), F.sum("n").alias("n")))
    # From here on a digest stands for its text, so it must belong to one text alone.
    alone = F.when(F.count(F.lit(1)) == 1, F.max("n")).otherwise(F.raise_error(F.lit("two texts share a digest")))
    groups = winners.groupBy("digest").agg(F.max("id").alias("keep_id"), alone.alias("group_size"))
    folder = new_work_dir(spark, "exact-copies")
    groups.where("group_size > 1").write.parquet(folder)
    # Both sides are shuffled for the join, so adaptive execution can split a text with very many copies.
    found = rows.select("id", "digest").join(spark.read.parquet(folder), "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""
