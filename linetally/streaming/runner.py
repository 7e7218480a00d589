"""Run streaming queries over bounded replays or live sources, with exactly-once batch outputs.

Results are written per micro-batch into folders named after the batch id and overwritten on a
retry of the same batch, so a query restarted from its checkpoint never duplicates rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linetally.operators import order_ranges
from linetally.session import setting, write_compact


def dedupe_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop repeated deliveries of a record from a stream that stays a stream, as SQL views need.

    No row is ever too late to count, so the state grows with the number of keys; start such a query
    within :func:`state_on_disk`. Jobs that handle micro-batches themselves use :func:`new_rows`,
    which keeps no such state.
    """
    return stream.dropDuplicates(list(keys))


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that start within it keep their state in RocksDB on local disks instead of the executors' heap.

    The state is saved with the checkpoint, so a lost executor's part is restored from there.
    """
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    return setting(spark, "spark.sql.streaming.stateStore.providerClass", provider)


def new_rows(batch: DataFrame, batch_id: int, keys: Sequence[str], order: Sequence[str], chunks: int, folder: str) -> DataFrame:
    """The micro-batch's rows that no earlier batch had, each once, written to this batch's folder.

    Copies of a record are equal in every column, its time (the first of ``order``) included, so only
    earlier rows of the batch's own time span are looked at. The rows carry ``chunk``, the range of
    ``order`` they lie in, for skew-safe running totals. A retried batch replaces its folder.
    """
    time = order[0]
    rows = batch
    if batch_id > 0:
        span = batch.agg(F.min(F.unix_micros(time)), F.max(F.unix_micros(time))).first()
        if span[0] is not None:
            low, high = (F.timestamp_micros(F.lit(x)) for x in span)
            earlier = batch.sparkSession.read.parquet(folder).filter((F.col("batch") < batch_id) & F.col(time).between(low, high))
            rows = rows.join(earlier.select(*keys), list(keys), "left_anti").select(*batch.columns)
    return order_ranges(rows, order, chunks, f"{folder}/batch={batch_id}", distinct=True)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch-{batch_id:012d}"


def write_batch_outputs(
    rows_folder: str,
    columns: Sequence[str],
    derived: Sequence[Callable[[DataFrame, int], None]] = (),
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: write the batch's rows once, then derive other outputs from them.

    The rows go to this batch's folder under ``rows_folder`` (replaced on a retry). The derived
    writers (text lines, message records, ...) read those written rows back, so the batch's plan,
    including any stateful step, runs once and every output holds exactly the same rows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(rows_folder, batch_id)
        write_compact(batch.select(*columns), folder)
        if derived:
            written = batch.sparkSession.read.parquet(folder)
            for w in derived:
                w(written, batch_id)

    return run


def run_until_done(
    writer: DataStreamWriter,
    timeout: float | None = None,
    available_now: bool = True,
    stop_when: Callable[[], bool] | None = None,
    poll_seconds: float = 0.5,
) -> StreamingQuery:
    """Start ``writer`` and wait for it.

    With ``available_now`` the query processes everything present at start and ends by itself;
    otherwise it runs until ``stop_when()`` turns true (checked every ``poll_seconds``). There is no
    time limit unless ``timeout`` (seconds) sets one; the query is then stopped. Failures of the query are raised here.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    deadline = None if timeout is None else time.monotonic() + timeout
    try:
        while query.isActive:
            if stop_when is not None and stop_when():
                query.stop()
                break
            if deadline is not None and time.monotonic() > deadline:
                query.stop()
                raise TimeoutError(f"streaming query {query.id} did not finish in {timeout} s")
            query.awaitTermination(poll_seconds)
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query


def marker_exists(spark: SparkSession, path: str) -> bool:
    """Whether a durable marker folder (written by a batch) exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")))
