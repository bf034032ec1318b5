"""Idempotent micro-batch sinks for ``foreachBatch``.

Structured Streaming commits a batch id only after the sink returns, and replays an
uncommitted batch with the same id after a failure. Every sink here writes to a location named
by the batch id and overwrites it, so a replay replaces its own earlier attempt.

* :class:`UpsertSink` keeps a keyed current-state table for ``update`` output mode: each batch
  writes its changed rows to ``batch_id=<n>``; readers take, per key, the row of the greatest
  batch id (merge on read). :func:`compact` folds the log into a single version.
* :class:`SnapshotSink` keeps the whole result for ``complete`` output mode: each batch writes
  the full result to ``batch_id=<n>`` and readers take the greatest committed batch.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlake.session import path_exists


def _batch_dir(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch_id={batch_id:010d}")


class UpsertSink:
    """Current-state table keyed by ``keys``, written as a log of per-batch changes."""

    def __init__(self, root: str, keys: Sequence[str]):
        self.root = root
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(self.root, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return read_upserted(spark, self.root, self.keys)


def read_upserted(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the newest version in an upsert log (partition column ``batch_id`` dropped)."""
    log = spark.read.parquet(root)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")


def compact(spark: SparkSession, root: str, keys: Sequence[str], target: str) -> None:
    """Write the current state of an upsert log as one table (for long-running streams)."""
    read_upserted(spark, root, keys).write.mode("overwrite").parquet(target)


class SnapshotSink:
    """Full result per batch for complete mode; the greatest batch is the current result."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(self.root, batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.root):
            raise FileNotFoundError(self.root)
        log = spark.read.parquet(self.root)
        newest = log.agg(F.max("batch_id").alias("batch_id"))
        return log.join(newest, on="batch_id").drop("batch_id")


def run_to_end(writer, checkpoint: str):
    """Start a stream that processes everything available now, wait for it, and return it."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def run_bounded(writer_factory, checkpoint: str, seconds: float | None, interval_seconds: float):
    """Consume with a fixed processing-time trigger for ``seconds``, stop, then flush what is
    left with an ``availableNow`` run on the same checkpoint. ``seconds=None`` only flushes.

    ``writer_factory`` returns a fresh ``DataStreamWriter`` each time it is called.
    """
    if seconds:
        q = writer_factory().option("checkpointLocation", checkpoint).trigger(
            processingTime=f"{interval_seconds} seconds"
        ).start()
        q.awaitTermination(seconds)
        q.stop()
    return run_to_end(writer_factory(), checkpoint)
