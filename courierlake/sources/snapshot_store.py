"""Landed snapshots stored one folder each, with a small catalogue of what there is.

The catalogue holds one row per snapshot: its name, stamp, number of rows and folder. Choosing the newest
snapshot reads the catalogue alone, and reading a snapshot opens only its own files.

    <root>/runs/<run>/rows/snapshot_file=<name>/    the rows of one snapshot
    <root>/runs/<run>/catalogue                     all snapshots known after that run

Every run publishes its catalogue as the next version (:mod:`courierlake.sources.versions`), so a run that stops
midway adds nothing. Rows without a snapshot name, or with an empty one, form one snapshot with a null name.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.time import parse_snapshot_stamp
from courierlake.sources.snapshots import NoSnapshotError, Snapshot, recency_order
from courierlake.sources.versions import VersionedTables

NAME = "snapshot_file"
CATALOGUE = "catalogue"
CATALOGUE_SCHEMA = f"{NAME} string, stamp timestamp, rows bigint, folder string"


class SnapshotStore:
    """The snapshots of one dataset below ``root``. One run at a time may add to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._versions = VersionedTables(spark, root)

    def catalogue(self) -> DataFrame:
        """One row per stored snapshot: ``snapshot_file, stamp, rows, folder``."""
        if not self._versions.numbers():
            return self.spark.createDataFrame([], CATALOGUE_SCHEMA)
        return self._versions.read(CATALOGUE)

    def add(self, landed: DataFrame) -> None:
        """Store the snapshots among the ``landed`` rows that the store doesn't have yet.

        All of them are written in one pass. Large snapshots are split over many tasks, small ones share a task.
        """
        known = self.catalogue()
        name = F.nullif(F.col(NAME), F.lit(""))
        new = landed.withColumn(NAME, name).alias("new").join(
            known.select(NAME).alias("old"), F.col(f"new.{NAME}").eqNullSafe(F.col(f"old.{NAME}")), "left_anti"
        )
        run = self._versions.new_run()
        folder = posixpath.join(run, "rows")
        new.hint("rebalance", NAME).write.partitionBy(NAME).parquet(folder)
        stored = self.spark.read.schema(landed.schema).parquet(folder)
        # Only folder names and file footers are read for these counts.
        added = stored.groupBy(NAME).agg(F.count(F.lit(1)).alias("rows")).select(
            NAME, parse_snapshot_stamp(NAME).alias("stamp"), "rows", F.lit(posixpath.relpath(folder, self.root)).alias("folder")
        )
        path = posixpath.join(run, CATALOGUE)
        known.unionByName(added).coalesce(1).write.parquet(path)
        self._versions.publish({CATALOGUE: path})

    def latest(self) -> Snapshot:
        """The newest snapshot; raises :class:`NoSnapshotError` when the store is empty."""
        newest = self.catalogue().orderBy(*recency_order()).first()
        if newest is None:
            raise NoSnapshotError(f"no snapshot in {self.root}")
        return Snapshot(newest[NAME], newest["stamp"], newest["rows"])

    def read(self, snapshot: str | None) -> DataFrame:
        """The rows of one stored snapshot."""
        entry = self.catalogue().filter(F.col(NAME).eqNullSafe(F.lit(snapshot))).first()
        if entry is None:
            raise NoSnapshotError(f"no snapshot {snapshot} in {self.root}")
        # The folder names hold texts, also where a name looks like a number or a date.
        folder = posixpath.join(self.root, entry["folder"])
        fields = self.spark.read.option("recursiveFileLookup", "true").parquet(folder).schema
        return self.spark.read.schema(fields.add(NAME, "string")).parquet(folder).filter(
            F.col(NAME).eqNullSafe(F.lit(snapshot))
        )
