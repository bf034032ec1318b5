"""Messages about orders that were created, changed or removed between two orders snapshots."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.time import format_iso_utc
from courierlake.plans.curation import curate_orders
from courierlake.plans.landed import Landed
from courierlake.plans.table_versions import stamped_snapshots
from courierlake.session import new_work_dir
from courierlake.sources.outbox import Outbox
from courierlake.sources.tables import stored

# Say where and when a row was extracted, not what the order is.
EXTRACTION_COLUMNS = ("updated_at", "snapshot_file")
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def change_messages(before: DataFrame, after: DataFrame, stamp: str) -> DataFrame:
    """One JSON ``payload`` for every order that differs between two curated tables; nulls are equal.

    It holds ``order_id``, ``change`` (created, changed or removed), ``ts`` (the stamp) and ``order``: the new
    row, or null if the order is gone.
    """
    old = before.select("order_id", F.struct(*before.columns).alias("old"))
    new = after.select("order_id", F.struct(*after.columns).alias("order"))
    change = (
        F.when(F.col("old").isNull(), "created").when(F.col("order").isNull(), "removed").otherwise("changed")
    )
    message = F.struct(
        "order_id", change.alias("change"), format_iso_utc(F.lit(stamp).cast("timestamp")).alias("ts"), "order"
    )
    differing = old.join(new, "order_id", "full").filter(~F.col("old").eqNullSafe(F.col("order")))
    return differing.select(F.to_json(message, JSON_OPTIONS).alias("payload"))


def send_order_changes(spark: SparkSession, root: str, outbox: Outbox) -> None:
    """Send the changes shown by every stamped orders snapshot after the last one sent, a batch for each.

    All orders of the first snapshot are created. A snapshot that lands after a newer one was sent is left out: its
    changes went out with the newer one.
    """
    landed = Landed(spark, root)
    raw, work = landed.order_extracts(), new_work_dir(spark, "order-changes")
    snapshots, sent = stamped_snapshots(raw), set(outbox.sent())
    next_one = max((i + 1 for i, s in enumerate(snapshots) if s["snapshot_file"] in sent), default=0)

    def state(i: int) -> DataFrame:
        rows = raw.filter(F.col("snapshot_file") == snapshots[i]["snapshot_file"])
        return stored(curate_orders(rows).drop(*EXTRACTION_COLUMNS), posixpath.join(work, f"state-{i}"))

    before = state(next_one - 1) if 0 < next_one < len(snapshots) else None
    for i in range(next_one, len(snapshots)):
        after = state(i)
        before = after.limit(0) if before is None else before
        outbox.send(snapshots[i]["snapshot_file"], change_messages(before, after, snapshots[i]["stamp"]))
        before = after


def publish_order_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Send all order changes that were not sent yet, and return every message in the outbox, decoded."""
    outbox = Outbox(spark, target or new_work_dir(spark, "order-messages"))
    send_order_changes(spark, root, outbox)
    fields = "order_id bigint, change string, ts timestamp, order struct<status: string>"
    return (
        outbox.messages()
        .withColumn("m", F.from_json("payload", fields))
        .select("m.order_id", "m.ts", "m.change", F.col("m.order.status").alias("status"), "payload")
    )
