"""How well scores tell toxic comments from others, at every threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.session import new_work_dir


def threshold_steps(scored: DataFrame) -> DataFrame:
    """Precision and recall at each distinct score, per source and over all rows (source null).

    ``scored`` has ``source``, ``toxic`` (1 or 0) and ``toxicity_score``. Steps count
    thresholds from the highest score down. Equal scores are summed first, and
    the sums are sorted over all tasks: each task adds up its own part, and a small table with one row
    per task and group holds what the tasks before it found.
    """
    spark = scored.sparkSession
    counts = scored.groupBy("source", F.col("toxicity_score").alias("threshold")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    groups = F.explode(F.array(F.struct(F.lit(False).alias("everything"), F.col("source").alias("name")),
                               F.struct(F.lit(True).alias("everything"), F.lit(None).cast("string").alias("name"))))
    steps = (counts.select(groups.alias("group"), "threshold", "rows", "toxic").where("group.everything OR group.name IS NOT NULL")
             .groupBy("group", "threshold").agg(F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic")))
    folder = new_work_dir(spark, "threshold-steps")
    (steps.orderBy("group", F.desc("threshold")).withColumn("part", F.spark_partition_id())
     .withColumn("one", F.lit(1)).write.parquet(folder))
    steps = spark.read.parquet(folder)

    values = ["one", "rows", "toxic"]
    parts = steps.groupBy("group", "part").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("group", "part", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values],
                         F.sum("toxic").over(Window.partitionBy("group")).alias("all_toxic"))
    # Within one part a group is in order already, so a task adds up no more than it sorted.
    own = Window.partitionBy("group", "part").orderBy(F.desc("threshold"))
    sums = [F.sum(v).over(own).alias(f"{v}_here") for v in values]
    found = steps.select("group", "part", "threshold", *sums).join(parts, ["group", "part"])
    step, flagged, toxic = (F.col(f"{v}_before") + F.col(f"{v}_here") for v in values)
    return found.select(
        F.col("group.name").alias("source"), step.cast("int").alias("step"), "threshold", flagged.alias("flagged"),
        toxic.alias("toxic_flagged"), (toxic / flagged).alias("precision"),
        F.when(F.col("all_toxic") > 0, toxic / F.col("all_toxic")).alias("recall"))
