"""A Parquet table of one row per key that a stream's batches keep current.

Rows are split into buckets by a hash of their key. A batch rewrites only the
buckets that hold its keys, so with many buckets a small batch touches a small
part of the table. Each bucket has two places: a batch writes to the one that is
not in use, and a small index, written last, puts it into use. Stored data
therefore stays at two copies of the table however many batches there were. A
batch that is run again after a failure starts from the state before it and
gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.sources.tables import path_exists

BUCKETS = 8

# Where the current rows of each bucket are, and which batch wrote them.
INDEX_SCHEMA = "batch long, bucket int, place int, written long, turn int"


class KeyedTable:
    """The table at ``folder``. Its batches must be numbered upwards, as those
    of one stream are, and ``buckets`` must stay the same."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str], schema: str, buckets: int = BUCKETS):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.schema = schema
        self.buckets = buckets

    def _index(self, before: int | None = None) -> tuple[int, dict[int, tuple[int, int]]]:
        """The index of the last batch (``before`` a given one), and which of the two indexes it is."""
        if not path_exists(self.spark, f"{self.folder}/index"):
            return 1, {}
        # Two indexes of one row per bucket.
        rows = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index").collect()
        rows = [r for r in rows if before is None or r.batch < before]
        last = max((r.batch for r in rows), default=None)
        current = [r for r in rows if r.batch == last]
        return (current[0].turn if current else 1), {r.bucket: (r.place, r.written) for r in current}

    def _rows(self, index: dict[int, tuple[int, int]], buckets: Sequence[int]) -> DataFrame:
        """The rows that ``index`` names for ``buckets``."""
        used = [b for b in buckets if b in index]
        if not used:
            return self.spark.createDataFrame([], self.schema)
        table = self.spark.read.schema(f"{self.schema}, written long, place int, bucket int").parquet(f"{self.folder}/rows")
        in_use = F.col("bucket").isin(used) & (F.col("place") == _lookup({b: index[b][0] for b in used}))
        # A bucket that became empty leaves older rows in its place.
        fresh = F.col("written") == _lookup({b: index[b][1] for b in used})
        return table.where(in_use & fresh).drop("written", "place", "bucket")

    def read(self) -> DataFrame:
        """All current rows; none before the first batch."""
        _, index = self._index()
        return self._rows(index, list(index))

    def update(self, changes: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replaces the rows of all buckets that ``changes`` touches.

        ``merge`` gets the current rows of those buckets and the changes, both
        holding the key, and returns the new rows of these buckets.
        """
        turn, index = self._index(before=batch_id)
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in changes.select(bucket).distinct().collect()]
        if not touched:
            return
        places = {b: 1 - index[b][0] if b in index else 0 for b in touched}
        rows = merge(self._rows(index, touched), changes).withColumn("bucket", bucket)
        (rows.withColumn("written", F.lit(batch_id).cast("long")).withColumn("place", _lookup(places))
         .repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("place", "bucket").parquet(f"{self.folder}/rows"))
        index = index | {b: (place, batch_id) for b, place in places.items()}
        entries = [(batch_id, b, place, written) for b, (place, written) in index.items()]
        (self.spark.createDataFrame(entries, "batch long, bucket int, place int, written long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.folder}/index/turn={1 - turn}"))


def _lookup(values: dict[int, int]):
    """The value that ``values`` holds for a row's bucket."""
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.element_at(F.create_map(*pairs), F.col("bucket"))
