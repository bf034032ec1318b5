"""Landing of message feeds as stamped CSV micro-batches, with a reject table.

Each micro-batch is decoded once (cached for its two writes), its accepted rows land as
``<prefix>_<UTC stamp>_b<batch id>`` and its rejects go to ``rejects/batch_id=<n>``. Progress
is committed by Spark only after both writes return. A replayed batch whose CSV folder already
carries ``_SUCCESS`` is not landed again, so no batch is landed twice or lost across restarts.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierlake.session import new_work_dir, path_exists, prepare
from courierlake.sources import feeds, snapshots, tables
from courierlake.streaming.sinks import run_bounded

STATUS_LANDED_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("courier_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts", T.StringType()),
])
GPS_LANDED_SCHEMA = T.StructType([
    T.StructField("courier_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("ts", T.StringType()),
])

FEEDS = {
    feeds.FEED_STATUS: ("status", STATUS_LANDED_SCHEMA, 30),
    feeds.FEED_GPS: ("gps", GPS_LANDED_SCHEMA, 10),
}


MAX_FILES_PER_TRIGGER = 100


@dataclass
class Landing:
    """Where a feed lands: the CSV batches, the reject table and the stream checkpoint."""

    root: str
    prefix: str

    @property
    def rejects(self) -> str:
        return posixpath.join(self.root, "rejects")

    @property
    def checkpoint(self) -> str:
        return posixpath.join(self.root, "_checkpoint")


def _landed_batch_exists(spark: SparkSession, landing: Landing, batch_id: int) -> bool:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(posixpath.join(landing.root, f"{landing.prefix}_*_b{batch_id:08d}/_SUCCESS"))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def batch_writer(landing: Landing, feed: str):
    """``foreachBatch`` function landing one decoded micro-batch of ``feed``."""
    names = [f.name for f in FEEDS[feed][1].fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = feeds.decode_feed(batch, feed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected = decoded.filter(F.col("reason").isNotNull()).select(
                "message_id", "publish_time", "delivery_attempt", "data", "reason"
            )
            rejected.write.mode("overwrite").parquet(posixpath.join(landing.rejects, f"batch_id={batch_id:010d}"))
            if not _landed_batch_exists(spark, landing, batch_id):
                accepted = decoded.filter(F.col("reason").isNull()).select(*names)
                snapshots.write_snapshot(accepted, landing.root, landing.prefix, suffix=f"_b{batch_id:08d}")
        finally:
            decoded.unpersist()

    return write


def land_feed(stream: DataFrame, feed: str, landing: Landing, run_seconds: float | None = None,
              interval_seconds: float | None = None):
    """Consume a bus stream and land it; see :func:`courierlake.streaming.sinks.run_bounded`.

    The default trigger interval is 30 s for status and 10 s for GPS.
    """
    interval = interval_seconds or FEEDS[feed][2]
    return run_bounded(
        lambda: stream.writeStream.foreachBatch(batch_writer(landing, feed)), landing.checkpoint, run_seconds, interval
    )


def landed_batches(spark: SparkSession, landing: Landing) -> list[str]:
    """Complete landed batch folders of a landing, newest first."""
    return snapshots.list_snapshot_paths(spark, landing.root, landing.prefix)


def read_landed(spark: SparkSession, landing: Landing, feed: str) -> DataFrame:
    """All landed batches of a feed read back by column name."""
    schema = FEEDS[feed][1]
    paths = landed_batches(spark, landing)
    if not paths:
        return spark.createDataFrame([], schema)
    return snapshots.read_snapshot(spark, paths, schema)


def read_rejects(spark: SparkSession, landing: Landing) -> DataFrame:
    if not path_exists(spark, landing.rejects):
        return spark.createDataFrame([], "message_id string, publish_time timestamp, delivery_attempt int, data binary, reason string")
    return spark.read.parquet(landing.rejects).drop("batch_id")


def feed_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A landed bus table below ``root`` read as a stream (schema taken from its footer).

    A backlog is worked off in batches of ``max_files_per_trigger`` files, so no batch outgrows the cluster.
    """
    path = tables.table_path(root, table)
    schema = spark.read.parquet(path).schema
    return feeds.read_feed_stream(spark, feeds.stream_glob(path), schema, max_files_per_trigger)


def _ingest(spark: SparkSession, root: str, feed: str, table: str, landing_root: str | None, run_seconds: float | None):
    prepare(spark)
    landing = Landing(landing_root or new_work_dir(spark, f"landing-{feed}"), FEEDS[feed][0])
    stream = feed_stream(spark, root, table)
    land_feed(stream, feed, landing, run_seconds)
    # A restart from the checkpoint finds nothing new and lands nothing.
    land_feed(feed_stream(spark, root, table), feed, landing)
    return landing


def ingest_status_stream(spark: SparkSession, root: str, landing_root: str | None = None,
                         run_seconds: float | None = None) -> DataFrame:
    """Land the status feed as CSV micro-batches (rejects beside them) and return every landed
    accepted row read back."""
    landing = _ingest(spark, root, feeds.FEED_STATUS, tables.STATUS_FEED, landing_root, run_seconds)
    return read_landed(spark, landing, feeds.FEED_STATUS)


def ingest_gps_stream(spark: SparkSession, root: str, landing_root: str | None = None,
                      run_seconds: float | None = None) -> DataFrame:
    """Land the GPS feed as CSV micro-batches (rejects beside them) and return every landed
    accepted row read back."""
    landing = _ingest(spark, root, feeds.FEED_GPS, tables.GPS_FEED, landing_root, run_seconds)
    return read_landed(spark, landing, feeds.FEED_GPS)


def landed_batch_report(spark: SparkSession, landing: Landing) -> DataFrame:
    """One row per landed micro-batch id: the batch folder(s), rows landed and how many times
    the batch id was landed (``landings``, 1 when no batch was landed twice).

    All batches are read in one scan; the folder of each row comes from the file metadata.
    """
    paths = landed_batches(spark, landing)
    if not paths:
        return spark.createDataFrame([], "batch_id bigint, batch_folder string, rows bigint, landings bigint")
    raw = spark.read.options(**snapshots.CSV_READ_OPTIONS).csv(paths).select(F.col("_metadata.file_path").alias("_file"))
    folder = F.regexp_extract("_file", r"([^/]+)/[^/]+$", 1)
    per_folder = raw.groupBy(folder.alias("batch_folder")).agg(F.count(F.lit(1)).alias("rows"))
    # A landed folder with no data rows still counts as a landing of its batch id.
    listed = spark.createDataFrame([(p.rstrip("/").rsplit("/", 1)[-1],) for p in paths], "batch_folder string")
    per_batch = listed.join(per_folder, on="batch_folder", how="left").fillna(0, subset=["rows"]).withColumn(
        "batch_id", F.regexp_extract("batch_folder", r"_b(\d+)$", 1).cast("bigint")
    )
    landings = per_batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landings"))
    return per_batch.join(landings, on="batch_id").select("batch_id", "batch_folder", "rows", "landings")
