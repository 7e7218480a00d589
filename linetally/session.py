"""Session-level helpers: where jobs keep their state and how finely work is chunked."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, job state and written results.

    It is the folder the session names in ``spark.checkpoint.dir``. On a cluster this must be a
    shared file system (HDFS, S3, ...), never a machine-local folder, so the setting is read and
    never invented there. A session on one machine (``local[...]``) without the setting gets a fresh
    temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linetally-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs "
            "that keep state or write results"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder on any Hadoop file system. Only for folders that the caller made itself in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def default_chunks(spark: SparkSession) -> int:
    """Number of order-key ranges used by skew-safe running aggregates.

    It follows ``spark.sql.shuffle.partitions``, which a cluster sizes to its data; each range
    becomes one task of the range exchange, so a range should hold a few hundred MB at most.
    """
    try:
        value = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        value = spark.sparkContext.defaultParallelism
    return max(1, value)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within it, the session setting ``name`` is ``value``; queries that start keep it."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within it, each finished action gives up its shuffle files at once.

    For steps whose result is a written table: nothing reads their shuffles again, and left alone
    they would fill the executors' disks until the driver happens to collect garbage.
    """
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


def write_compact(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet to ``path`` in a form that takes little space, in place of what is there.

    Numbers that mostly ascend, such as ids, times and running counts, are kept as steps from one to the next.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
    with setting(df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        writer.parquet(path)
