"""Distinct authors kept current on a stream with a mergeable HLL sketch.

Each micro-batch writes one sketch of its own authors, a few kilobytes, to
``<work>/authors_sketch/batch_id=<n>``; a replayed batch replaces its sketch.
Readers union the sketches, which equals one sketch of all authors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.sources.tables import path_exists

LG_CONFIG_K = 14


class SketchWriter:
    def __init__(self, work: str, lg_config_k: int = LG_CONFIG_K):
        self.folder = f"{work}/authors_sketch"
        self.lg_config_k = lg_config_k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sketch = batch.agg(F.hll_sketch_agg(F.col("author"), F.lit(self.lg_config_k)).alias("sketch"))
        sketch.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")


def start_author_sketch(scored_log: DataFrame, work: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    return (scored_log.select("author").writeStream
            .foreachBatch(SketchWriter(work))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())


def read_author_estimate(spark: SparkSession, work: str) -> DataFrame:
    """Estimated distinct non-null authors over all batches."""
    folder = f"{work}/authors_sketch"
    if not path_exists(spark, folder):
        return spark.createDataFrame([(0,)], "unique_authors long")
    sketches = spark.read.parquet(folder)
    return sketches.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("long")
                        .alias("unique_authors"))
