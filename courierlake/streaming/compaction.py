"""Merging of the many small landed event batches into few files per feed and day.

Compacted events live in folders of their own below the landing. A manifest says which folder holds which batches;
adding to it is the last step of a run. So a run that fails leaves a folder that nobody reads, and the batches stay
as they are. Readers take the folders in the manifest plus the batches that it does not name yet. Merged batches are
retired by the manifest alone: deleting their files is left to whoever owns the landing folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.time import parse_event_ts
from courierlake.session import new_work_dir, path_exists, prepare
from courierlake.sources import feeds, snapshots, tables
from courierlake.streaming import ingest

MANIFEST_SCHEMA = "folder string, batch string"


def _manifest_path(landing: ingest.Landing) -> str:
    return posixpath.join(landing.root, "compacted", "manifest")


def read_manifest(spark: SparkSession, landing: ingest.Landing) -> DataFrame:
    """Which compacted folder holds which landed batch."""
    path = _manifest_path(landing)
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def _batch_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def compact_feed(spark: SparkSession, landing: ingest.Landing, feed: str) -> int:
    """Merge all batches that are complete now and not merged yet; returns how many."""
    merged = {row["batch"] for row in read_manifest(spark, landing).select("batch").collect()}
    paths = [p for p in ingest.landed_batches(spark, landing) if _batch_name(p) not in merged]
    if not paths:
        return 0
    folder = f"part-{uuid.uuid4().hex[:12]}"
    events = snapshots.read_snapshot(spark, paths, ingest.FEEDS[feed][1])
    # Rebalancing puts a day into few files, and a busy day into several of the usual size.
    events.withColumn("day", F.to_date(parse_event_ts("ts"))).hint("rebalance", "day").write.partitionBy("day").parquet(
        posixpath.join(landing.root, "compacted", folder)
    )
    entries = spark.createDataFrame([(folder, _batch_name(p)) for p in paths], MANIFEST_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(_manifest_path(landing))
    return len(paths)


def read_compacted(spark: SparkSession, landing: ingest.Landing, feed: str) -> DataFrame:
    """The merged events of a feed with their ``day`` (null when the event has no readable time)."""
    schema = ingest.FEEDS[feed][1]
    folders = [row["folder"] for row in read_manifest(spark, landing).select("folder").distinct().collect()]
    events = spark.createDataFrame([], schema).withColumn("day", F.lit(None).cast("date"))
    for folder in folders:
        part = spark.read.schema(events.schema).parquet(posixpath.join(landing.root, "compacted", folder))
        events = events.unionByName(part)
    return events


def compact_landed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Land both feeds, merge their batches, and report events and couriers per feed and day."""
    prepare(spark)
    reports = []
    for feed, table in ((feeds.FEED_STATUS, tables.STATUS_FEED), (feeds.FEED_GPS, tables.GPS_FEED)):
        landing = ingest.Landing(new_work_dir(spark, f"landing-{feed}"), feed)
        ingest.land_feed(ingest.feed_stream(spark, root, table), feed, landing)
        compact_feed(spark, landing, feed)
        reports.append(
            read_compacted(spark, landing, feed)
            .groupBy("day")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.nullif(F.col("courier_id"), F.lit(""))).alias("couriers"),
            )
            .select(F.lit(feed).alias("feed"), "day", "rows", "couriers")
        )
    return reports[0].unionByName(reports[1])
