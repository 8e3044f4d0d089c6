"""Streaming jobs: the replayed stream equals the batch result."""

import pytest
from chatterlens.plans import reports as R
from tests.compare import assert_same


def test_approx_unique_authors_is_exact_when_small(spark, sf_mid):
    assert_same(R.approx_unique_authors(spark, sf_mid), sf_mid, R.UNIQUE_AUTHORS_SQL)


def _split_by(df, column, pieces, folder):
    """Writes ``df`` as ``pieces`` files in ``column`` order, one per range."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    ordered = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(column)))
    for i in range(1, pieces + 1):
        ordered.where(F.col("_piece") == i).drop("_piece").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/piece={i:02d}")


def test_author_sketch_unions_across_batches(spark, sf_mid, scratch):
    from chatterlens.sources.tables import read_table, read_table_stream
    from chatterlens.streaming import sketches as SK

    tables = f"{scratch}/tables"
    _split_by(read_table(spark, sf_mid, "scored_comments"), "written_at", 4,
              f"{tables}/scored_comments.parquet")
    log = read_table_stream(spark, tables, "scored_comments", max_files_per_trigger=1)
    SK.start_author_sketch(log, f"{scratch}/work", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    assert_same(SK.read_author_estimate(spark, f"{scratch}/work"), sf_mid, R.UNIQUE_AUTHORS_SQL)
