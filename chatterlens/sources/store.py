"""The scored store on plain Parquet: an append-only write log read as
last-write-wins.

Each written batch lands in its own folder ``<store>/run=<run>/batch_id=<n>``
and a rewrite of the same batch replaces that folder only, so replaying a
batch after a failure is idempotent. Readers resolve the current version of
each (source, id) with ``current_scored``: the record from the latest message
by (broker time, partition, offset). Nothing is rewritten in place, so a write
never races a reader over older batches. A comment taken down by its platform
is marked by a later row without text; readers no longer see the comment, and
folding the store leaves its text behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatterlens.operators.versions import latest_per_key
from chatterlens.sources.tables import path_exists

STORE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text_content", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("author", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("toxicity_score", T.FloatType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("run", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

STORED_COLUMNS = ["id", "source", "text_content", "timestamp", "author", "metadata", "toxicity_score"]


def store_rows(scored: DataFrame) -> DataFrame:
    """Scored records (with time, partition and offset of their message) in store shape."""
    return scored.select(*STORED_COLUMNS,
                         F.col("message_time").alias("msg_time"),
                         F.col("partition").alias("msg_partition"),
                         F.col("offset").alias("msg_offset"),
                         F.current_timestamp().alias("written_at"))


def write_batch(scored: DataFrame, store: str, run: str, batch_id: int) -> None:
    """Writes one batch, replacing any earlier write of the same batch."""
    store_rows(scored).write.mode("overwrite").parquet(f"{store}/run={run}/batch_id={batch_id}")


def read_log(spark: SparkSession, store: str) -> DataFrame:
    """The write log; a store nothing was written to yet reads as empty."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).option("basePath", store).parquet(store)


MESSAGE_ORDER = ["msg_time", "msg_partition", "msg_offset"]


def current_scored(log: DataFrame) -> DataFrame:
    """One row per (source, id) from the latest message; store columns only.
    Comments marked as removed are left out."""
    latest = latest_per_key(log, ["source", "id"], MESSAGE_ORDER, STORED_COLUMNS)
    return latest.select(*STORED_COLUMNS).where(F.col("text_content").isNotNull())


def read_current(spark: SparkSession, store: str) -> DataFrame:
    return current_scored(read_log(spark, store))


def fold_store(spark: SparkSession, store: str, target: str) -> None:
    """Copies a store that has grown to many batches into a new one.

    The new store at ``target`` holds one row per (source, id) in a few large
    files, reads the same, and keeps each row's message order, so the service
    can go on writing to it. Fold while the service is stopped; the old store
    is left as it is.
    """
    columns = [*STORED_COLUMNS, *MESSAGE_ORDER, "written_at"]
    latest = latest_per_key(read_log(spark, store), ["source", "id"], MESSAGE_ORDER, columns)
    latest.select(*columns).write.mode("errorifexists").parquet(f"{target}/run=folded/batch_id=0")
