"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that cut lineage or keep streaming state need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the
jobs read it from the session and never invent a machine-local one there.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# Comments in one shuffle partition at most, on average.
ROWS_PER_PARTITION = 250_000


def build_session(master: str = "local[*]", app_name: str = "chatterlens",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, state and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh folder of its own (as in tests); a cluster session
    without it is an error, because a machine-local folder would be lost with
    its executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder (for example on HDFS or object storage)")
    path = tempfile.mkdtemp(prefix="chatterlens-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def run_id() -> str:
    """A fresh identifier for one run of a job."""
    return uuid.uuid4().hex[:12]


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/rdd-checkpoints")


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside shuffle ``rows`` comments into partitions of bounded size.

    With a fixed number of partitions, a task that sorts one needs more memory
    the more comments there are. The session's own number is the least; an
    explicit ``repartition`` would keep Spark from splitting skewed partitions.
    """
    usual = spark.conf.get(PARTITIONS_CONF)
    needed = -(-rows // ROWS_PER_PARTITION)
    if needed <= int(usual):
        yield
        return
    spark.conf.set(PARTITIONS_CONF, str(needed))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS_CONF, usual)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers of the session.

    Pandas UDFs defined here refer to package functions by name, so workers
    must import the package. When it is not installed on the executors, a zip
    of it is added with ``addPyFile`` (once per application).
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="chatterlens-pkg-"), "chatterlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
