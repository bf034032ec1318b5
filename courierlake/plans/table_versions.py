"""Past states of the curated tables: one version for every landed orders snapshot."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.time import parse_snapshot_stamp
from courierlake.plans.curation import CURATED_TABLES, write_curated
from courierlake.plans.landed import Landed
from courierlake.session import new_work_dir
from courierlake.sources.snapshots import snapshot_catalog
from courierlake.sources.tables import row_count, stored
from courierlake.sources.versions import VersionedTables, VersionError

# The column that identifies a row's subject in each curated table.
SUBJECTS = dict(zip(CURATED_TABLES, ("order_id", "item_id", "order_id", "courier_id")))


def stamped_snapshots(raw: DataFrame) -> list:
    """The landed snapshots with a valid stamp, oldest first: name and stamp. Of equal stamps the greatest name counts."""
    files = snapshot_catalog(raw).filter("valid").groupBy("stamp").agg(F.max("snapshot_file").alias("snapshot_file"))
    return files.orderBy("stamp").select("snapshot_file", F.col("stamp").cast("string").alias("stamp")).collect()


def backfill_versions(spark: SparkSession, root: str, warehouse: VersionedTables) -> None:
    """Publish the curated tables as they were at every orders snapshot, oldest first.

    A version holds what had arrived by the snapshot's stamp: that snapshot, the newest inventory export until then (an
    empty inventory without one) and the messages published until then. Snapshots that have a version
    already are skipped, so a stopped backfill goes on where it ended. A snapshot that lands late, with a stamp before that
    of a published version, would change the numbering and raises :class:`VersionError`.
    """
    landed = Landed(spark, root)
    orders, stock = landed.order_extracts(), landed.stock_docs()
    exports = stamped_snapshots(stock)
    snapshots = stamped_snapshots(orders)
    done = [warehouse.version(number).label for number in warehouse.numbers()]
    if done != [s["snapshot_file"] for s in snapshots[: len(done)]]:
        raise VersionError("the published versions don't match the landed snapshots; backfill into a new folder")
    if len(done) == len(snapshots):
        return
    decoded = new_work_dir(spark, "decoded-feeds")
    status = stored(landed.accepted_status(keep_bus_columns=True), posixpath.join(decoded, "status"))
    pings = stored(landed.accepted_gps(keep_bus_columns=True), posixpath.join(decoded, "gps"))
    for snapshot in snapshots[len(done) :]:
        name, stamp = snapshot["snapshot_file"], snapshot["stamp"]
        newest = [e["snapshot_file"] for e in exports if e["stamp"] <= stamp][-1:]
        arrived = F.col("publish_time") <= F.lit(stamp).cast("timestamp")
        written = write_curated(
            spark,
            warehouse.new_run(),
            orders.filter(F.col("snapshot_file") == name),
            stock.filter(F.col("snapshot_file").isin(newest)) if newest else stock.limit(0),
            status.filter(arrived),
            pings.filter(arrived),
        )
        warehouse.publish({table: path for table, (path, _) in written.items()}, name)


def version_summary(warehouse: VersionedTables) -> DataFrame:
    """Rows and distinct subjects of every table in every version, read from the stored tables."""
    parts = []
    for number in warehouse.numbers():
        label = warehouse.version(number).label
        for name, subject in SUBJECTS.items():
            table = warehouse.read(name, number, counted=True)
            counts = table.agg(row_count(table).alias("rows"), F.count_distinct(subject).alias("ids"))
            parts.append(counts.select(F.lit(number).alias("version"), F.lit(label).alias("label"), F.lit(name).alias("table_name"), "rows", "ids"))
    if not parts:
        return warehouse.spark.createDataFrame([], "version int, label string, table_name string, rows bigint, ids bigint")
    return reduce(DataFrame.unionByName, parts)


def backfill_table_versions(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish one version of the curated tables for every orders snapshot and summarise what is stored."""
    warehouse = VersionedTables(spark, warehouse_root or new_work_dir(spark, "versions"))
    backfill_versions(spark, root, warehouse)
    return version_summary(warehouse).select(
        "version", parse_snapshot_stamp("label").alias("stamp"), "table_name", "rows", "ids"
    )
