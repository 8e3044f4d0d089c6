"""Wire messages: records serialized as JSON on one topic per platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.decode import WIRE_FIELDS


def topic_for(source):
    """'raw_<source>_comments', the topic a platform publishes to."""
    return F.concat(F.lit("raw_"), source, F.lit("_comments"))


def to_messages(records: DataFrame) -> DataFrame:
    """One unkeyed message per record: (topic, value = UTF-8 JSON).

    Null fields are written as JSON null, never dropped; the timestamp is a
    JSON integer and metadata a JSON object.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in WIRE_FIELDS]), {"ignoreNullFields": "false"})
    return records.select(topic_for(F.col("source")).alias("topic"),
                          F.encode(value, "UTF-8").alias("value"))


def write_messages(messages: DataFrame, target: str, fmt: str = "parquet",
                   options: dict | None = None) -> None:
    """Publishes messages: to Kafka (``fmt='kafka'``, target = bootstrap
    servers) or, offline, appended to one folder per topic under ``target``."""
    if fmt == "kafka":
        (messages.write.format("kafka").option("kafka.bootstrap.servers", target)
         .options(**(options or {})).save())
        return
    messages.write.mode("append").partitionBy("topic").format(fmt).options(**(options or {})).save(target)
