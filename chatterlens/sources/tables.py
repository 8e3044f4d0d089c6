"""Landed tables, read with their declared schemas.

A table named ``name`` lives at ``<tables_dir>/<name>.parquet`` (a file or a
folder of part files). Batch reads pass the declared schema so Parquet column
pruning and filter pushdown apply and a drifting file cannot change types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chatterlens.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_landed(spark: SparkSession, path: str, name: str, fmt: str = "json") -> DataFrame:
    """Landed payload files of table ``name`` in any format (JSON lines by
    default, as API collectors write them), read with the declared schema.

    Timestamps in JSON are ISO-8601 strings; a record that does not fit the
    schema keeps its good fields and nulls the rest.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).format(fmt).load(path)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed table.

    A table stored as one file is watched through its folder with a file-name
    filter; a table stored as a folder of part files is watched directly, so
    new part files landing there become new micro-batches.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
