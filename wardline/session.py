"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "wardline") -> SparkSession:
    """A session with the settings the jobs expect (UTC clock, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


BATCH_BYTES = 4 << 20  # of rows sent to a Python task at once
TASK_BYTES = 8 << 20  # of stored rows read by one task after a shuffle


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings that results and memory depend on.

    All timestamps are UTC instants; with a UTC clock, hour floors are exact.
    Rows go to Python in small batches: a window takes several kilobytes, and
    every task holds a batch on both sides.  Hourly rows are mostly gaps and
    repeats, which take many times their stored size once a task reads them.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TASK_BYTES))


_LOCAL_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only a
    local session without that setting gets its own fresh folder (one per
    application).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = _LOCAL_DIRS.get(sc.applicationId)
        if configured is None:
            configured = tempfile.mkdtemp(prefix="wardline-")
            _LOCAL_DIRS[sc.applicationId] = configured
            sc.setCheckpointDir(configured)
    return configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of one job."""
    path = os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers (as ``--py-files`` would), once per application.

    Needed by the Arrow-batched scoring functions, which run package code on
    executors.
    """
    import wardline

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(wardline.__file__)))
    # Code, not data: Spark copies the archive from the driver to every executor.
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="wardline-code-"), "wardline"), "zip", root_dir=root, base_dir="wardline")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


ROWS_AT_ONCE = 500  # windows that a Python task turns into arrays at a time


def parts_of(batches: Iterator, rows: int = ROWS_AT_ONCE) -> Iterator:
    """The rows of Arrow batches or data frames in parts of at most ``rows``, so that a task's arrays don't grow with its input."""
    for batch in batches:
        cut = batch.slice if hasattr(batch, "num_rows") else lambda start, size, frame=batch: frame.iloc[start : start + size]
        for start in range(0, len(batch), rows):
            yield cut(start, rows)


def materialize(df, name: str):
    """Write a (small, reused) intermediate table under the work folder and read it back.

    Cuts the lineage so the table is computed once however many branches of
    a plan read it, and survives the loss of the executors that built it.
    """
    spark = df.sparkSession
    path = os.path.join(run_dir(spark, name), "data")
    df.write.mode("overwrite").parquet(path)
    for paths in _RECORDS:
        paths.append(path)
    return spark.read.parquet(path)


_RECORDS: list[list[str]] = []


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """The paths of all tables that ``materialize`` writes inside this block."""
    _RECORDS.append([])
    try:
        yield _RECORDS[-1]
    finally:
        _RECORDS.pop()


def drop_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete recorded tables that nothing reads any more, and empty the list."""
    while paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
