"""Running streaming queries to completion and writing batch-keyed outputs.

Jobs read their input as file streams and keep offsets and state in a
checkpoint folder, so a stopped job started again on the same folders
resumes where it stopped. ``drain`` runs a query until all input available
at start has been processed (``availableNow``); production deployments use
a processing-time trigger instead.

Outputs written from ``foreachBatch`` go to ``<table>/batch=<id>/attempt=<a>``
with a new attempt folder per write. A record in ``<table>-complete`` follows
each finished write; readers take one recorded attempt per batch, so an
unfinished write is never read, a replayed batch is read once and nothing is
ever deleted.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.utils import AnalysisException

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """State in RocksDB: needed by transformWithState, and spills beyond memory.

    Rows are not counted, as that reads the old value before each write; a
    query's progress then reports no total number of state rows.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def drain(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Start ``writer`` with an ``availableNow`` trigger and wait for it to finish, however long, or ``timeout_s``."""
    query = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"streaming query {query.name or query.id} still running after {timeout_s}s")
        error = query.exception()
        if error is not None:
            raise error
    finally:
        query.stop()


def wait_caught_up(query, timeout_s: float | None = None, poll_s: float = 0.5) -> None:
    """Wait until ``query`` has committed every offset its sources offered.

    Unlike ``processAllAvailable`` this also returns for queries that keep
    running empty batches (state cleanup, timers): it compares each source's
    end offset with its latest offset in the progress reports (an empty
    batch reports no latest offset).
    """
    deadline = math.inf if timeout_s is None else time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        error = query.exception()
        if error is not None:
            raise error
        progress = query.lastProgress
        if progress and not query.status["isDataAvailable"]:
            sources = progress.get("sources") or []
            if sources and all(s.get("latestOffset") in (None, "null", "None", s.get("endOffset")) for s in sources):
                return
        time.sleep(poll_s)
    raise TimeoutError(f"streaming query {query.id} did not catch up within {timeout_s}s")


@contextmanager
def kept(batch: DataFrame) -> Iterator[DataFrame]:
    """Keep a micro-batch's rows while one ``foreachBatch`` call reads them
    several times, so the stateful operators above it run once per batch.

    Blocks lost with an executor are recomputed from the batch's lineage,
    which replays the same state version.
    """
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield batch
    finally:
        batch.unpersist()


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new attempt folder of its batch, then record the attempt as complete."""
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table}/batch={batch_id}/attempt={attempt}")
    record = df.sparkSession.range(1).select(F.lit(attempt).alias("attempt"))
    record.write.mode("append").parquet(f"{table}-complete/batch={batch_id}")


def _complete(spark: SparkSession, table: str, batch_id: int | None = None) -> DataFrame | None:
    """``batch`` and ``attempt`` of the complete writes to ``table``, or to one batch; None if there are none."""
    records = f"{table}-complete"
    path = records if batch_id is None else f"{records}/batch={batch_id}"
    try:
        return spark.read.schema("attempt string, batch bigint").option("basePath", records).parquet(path)
    except AnalysisException:
        return None


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All complete batches of ``table`` as one DataFrame (without batch columns)."""
    complete = _complete(spark, table)
    if complete is None:
        if schema is None:
            raise FileNotFoundError(f"no complete batch in {table}")
        return spark.createDataFrame([], schema)
    chosen = complete.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(table).join(chosen, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def read_latest_batch(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest complete batch of ``table`` (older than ``before``), or None.

    The batch just before ``before`` is looked up by its number, so that a
    micro-batch does not list all earlier ones.
    """
    complete = _complete(spark, table, before - 1) if before else None
    if complete is None:
        complete = _complete(spark, table)
        if complete is None:
            return None
        if before is not None:
            complete = complete.where(F.col("batch") < before)
    newest = complete.orderBy(F.desc("batch"), "attempt").first()
    return newest and spark.read.parquet(f"{table}/batch={newest.batch}/attempt={newest.attempt}")
