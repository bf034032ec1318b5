"""Typed access to the landed raw data of one root folder, shared by all jobs.

Every accessor is lazy. Jobs that need curated inputs compose the curation functions on top, so
Catalyst sees one plan from the raw scan to the report and prunes what the report does not use.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.time import parse_event_ts
from courierlake.functions.values import valid_coordinates
from courierlake.plans import curation
from courierlake.session import prepare
from courierlake.sources import feeds, snapshots, tables
from courierlake.sources.snapshot_store import SnapshotStore


def snapshot_stores(spark: SparkSession, store_root: str) -> dict[str, SnapshotStore]:
    """The stores of orders and inventory snapshots below a folder."""
    return {name: SnapshotStore(spark, posixpath.join(store_root, name)) for name in ("orders", "inventory")}


class Landed:
    """The four raw datasets below ``root`` and the curated views derived from them.

    With ``store_root``, orders and inventory come from snapshot stores there (:func:`snapshot_stores`), so the
    newest snapshot is found without reading the others.
    """

    def __init__(self, spark: SparkSession, root: str, store_root: str | None = None):
        self.spark = prepare(spark)
        self.root = root
        self._stores = snapshot_stores(spark, store_root) if store_root else {}
        # The newest snapshot is chosen once per instance (one small job each).
        self._orders_snapshot: snapshots.Snapshot | None = None
        self._inventory_snapshot: snapshots.Snapshot | None = None

    # raw tables
    def order_extracts(self) -> DataFrame:
        return tables.read_raw(self.spark, self.root, tables.ORDER_EXTRACTS)

    def stock_docs(self) -> DataFrame:
        return tables.read_raw(self.spark, self.root, tables.STOCK_DOCS)

    def status_bus(self) -> DataFrame:
        return tables.read_raw(self.spark, self.root, tables.STATUS_FEED)

    def gps_bus(self) -> DataFrame:
        return tables.read_raw(self.spark, self.root, tables.GPS_FEED)

    def custody_scans(self) -> DataFrame:
        return tables.read_raw(self.spark, self.root, tables.CUSTODY_SCANS)

    # newest snapshots
    def latest_orders(self) -> tuple[snapshots.Snapshot, DataFrame]:
        if store := self._stores.get("orders"):
            return (newest := store.latest()), store.read(newest.snapshot_file)
        raw = self.order_extracts()
        if self._orders_snapshot is None:
            self._orders_snapshot = snapshots.choose_latest_snapshot(raw)
        return self._orders_snapshot, snapshots.rows_of_snapshot(raw, self._orders_snapshot)

    def latest_inventory(self) -> tuple[snapshots.Snapshot, DataFrame]:
        if store := self._stores.get("inventory"):
            return (newest := store.latest()), store.read(newest.snapshot_file)
        raw = self.stock_docs()
        if self._inventory_snapshot is None:
            self._inventory_snapshot = snapshots.choose_latest_snapshot(raw)
        return self._inventory_snapshot, snapshots.rows_of_snapshot(raw, self._inventory_snapshot)

    # decoded feeds
    def accepted_status(self, keep_bus_columns: bool = False) -> DataFrame:
        return feeds.accepted_events(self.status_bus(), feeds.FEED_STATUS, keep_bus_columns)

    def accepted_gps(self, keep_bus_columns: bool = False) -> DataFrame:
        return feeds.accepted_events(self.gps_bus(), feeds.FEED_GPS, keep_bus_columns)

    # curated views
    def curated_orders(self) -> DataFrame:
        return curation.curate_orders(self.latest_orders()[1])

    def curated_inventory(self) -> DataFrame:
        return curation.curate_inventory(self.latest_inventory()[1])

    def curated_status(self) -> DataFrame:
        return curation.curate_status_events(self.accepted_status(), self.curated_orders())

    def curated_gps(self) -> DataFrame:
        return curation.curate_gps_events(self.accepted_gps(), self.curated_status())

    # deduplicated messages
    def status_messages(self) -> DataFrame:
        """Accepted status messages, one per message_id (first delivery), with bus columns.

        Redeliveries repeat the payload, so they are dropped before the payloads are decoded.
        """
        return feeds.accepted_events(feeds.first_delivery(self.status_bus()), feeds.FEED_STATUS, True)

    def gps_messages(self) -> DataFrame:
        """Accepted GPS messages, one per message_id (its first readable delivery), with bus columns.

        A later delivery may be readable where the first was not, so payloads are decoded first.
        """
        return feeds.first_delivery(feeds.accepted_events(self.gps_bus(), feeds.FEED_GPS, True))

    def valid_pings(self) -> DataFrame:
        """Deduplicated pings with valid coordinates, a courier and a readable time:
        ``message_id, publish_time, courier_id, lat, lon, event_time``."""
        return valid_pings(self.gps_messages())


def valid_pings(messages: DataFrame) -> DataFrame:
    """Filter decoded GPS messages to usable positions and parse their event time."""
    parsed = messages.withColumn("event_time", parse_event_ts("ts"))
    return parsed.filter(
        valid_coordinates("lat", "lon") & F.col("courier_id").isNotNull() & F.col("event_time").isNotNull()
    ).select("message_id", "publish_time", "courier_id", "lat", "lon", "event_time")
