"""Alerts for orders that were picked up but not delivered or cancelled in time.

Every order has its own state and a timer that goes off when its time limit has passed, so an alert reaches the
sink when it falls due and not when the next message of that order arrives. An event that comes in late can
still withdraw an alert, raise one for an earlier pickup, or add the time at which the order was resolved at last.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from courierlake.functions.status import canonical_event_status
from courierlake.functions.time import parse_event_ts
from courierlake.session import new_work_dir
from courierlake.sources import feeds, tables
from courierlake.streaming.aggregates import prepare_streaming
from courierlake.streaming.ingest import feed_stream
from courierlake.streaming.sinks import UpsertSink, run_to_end

IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
GROUP_BITS = 6
CHANGES = "order_id long, pickup_us long, due_us long, resolved_us long, active boolean"


class DueOrders(StatefulProcessor):
    """Reports an order when its alert is raised, changed or withdrawn.

    Kept per order: the earliest pickup, the times at which it was resolved, and whether its alert is active. A pickup
    can only move to an earlier time, so of the resolutions after the due time only the first can ever matter.
    Orders with neighbouring numbers share one entry of the state, 64 at most, because each access costs much more
    than the few numbers that it moves.
    """

    def __init__(self, limit_minutes: int):
        self.limit_us = limit_minutes * 60_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.orders = handle.getValueState(
            "orders", "ids array<long>, pickups array<long>, resolved array<array<long>>, active array<boolean>"
        )

    def _load(self) -> dict[int, tuple]:
        ids, *columns = self.orders.get() or ([], [], [], [])
        return dict(zip(ids, zip(*columns)))

    def _store(self, orders: dict[int, tuple]) -> None:
        self.orders.update((list(orders), *map(list, zip(*orders.values()))))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        orders, now = self._load(), timerValues.getCurrentProcessingTimeInMs() * 1000
        news: dict[int, tuple[list[int], set[int]]] = {}
        for row in rows:
            pickups, times = news.setdefault(row.order_id, ([], set()))
            if row.picked_up:
                pickups.append(row.event_us)
            else:
                times.add(row.event_us)
        changes, timers = [], set()
        for order_id, (pickups, times) in news.items():
            before, known, active = orders.get(order_id, (None, [], False))
            pickup = min(pickups if before is None else [*pickups, before], default=None)
            times = sorted(times.union(known))
            if pickup is None:
                orders[order_id] = None, times, False
                continue
            due = pickup + self.limit_us
            times = [t for t in times if t <= due] + [t for t in times if t > due][:1]
            if due > now and pickup != before:
                timers.add(-(-due // 1000))
            changes += self._judge(orders, order_id, pickup, times, active, due <= now)
        for timer in timers:
            self.handle.registerTimer(timer)
        self._store(orders)
        yield from changes

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        orders, expired = self._load(), expiredTimerInfo.getExpiryTimeInMs() * 1000
        changes = []
        for order_id, (pickup, times, active) in list(orders.items()):
            if pickup is not None and not active and pickup + self.limit_us <= expired:
                changes += self._judge(orders, order_id, pickup, times, active, True)
        if changes:
            self._store(orders)
        yield from changes

    def _judge(self, orders: dict, order_id: int, pickup: int, times: list[int], was_active: bool, passed: bool) -> list[Row]:
        due = pickup + self.limit_us
        active = passed and not any(pickup <= t <= due for t in times)
        orders[order_id] = pickup, times, active
        if not (active or was_active):
            return []
        resolved = next((t for t in times if t > due), None)
        return [Row(order_id=order_id, pickup_us=pickup, due_us=due, resolved_us=resolved, active=active)]


def alert_changes(messages: DataFrame, limit_minutes: int = 90) -> DataFrame:
    """The stream of alerts raised, changed and withdrawn, from a stream of status messages.

    Redelivered messages repeat times that are known already, so message ids need not be remembered.
    """
    events = feeds.accepted_events(messages, feeds.FEED_STATUS).select(
        "order_id", canonical_event_status("status").alias("status"), F.unix_micros(parse_event_ts("ts")).alias("event_us")
    )
    steps = events.filter(
        F.col("order_id").isNotNull()
        & F.col("event_us").isNotNull()
        & F.col("status").isin("picked_up", "delivered", "cancelled")
    ).select("order_id", (F.col("status") == "picked_up").alias("picked_up"), "event_us")
    return steps.withColumn("orders", F.shiftright("order_id", GROUP_BITS)).groupBy("orders").transformWithState(
        DueOrders(limit_minutes), CHANGES, outputMode="Update", timeMode="ProcessingTime"
    )


def current_alerts(changes: DataFrame) -> DataFrame:
    """Active alerts among the newest changes: ``order_id, pickup_ts, due_ts, resolved_ts`` (null while open)."""
    return changes.filter("active").select(
        "order_id", *(F.timestamp_micros(f"{name}_us").alias(f"{name}_ts") for name in ("pickup", "due", "resolved"))
    )


def run_available(changes: DataFrame, sink: UpsertSink, checkpoint: str) -> StreamingQuery:
    """Process what has arrived, then stop; returns the ended query.

    A stream that runs all the time also checks its timers while no message arrives. This one would never end then,
    so it leaves later timers to the next run.
    """
    spark = changes.sparkSession
    idle = spark.conf.get(IDLE_BATCHES)
    spark.conf.set(IDLE_BATCHES, "false")
    try:
        return run_to_end(changes.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    finally:
        spark.conf.set(IDLE_BATCHES, idle)


def order_status_sla_alerts_stream(spark: SparkSession, root: str, limit_minutes: int = 90) -> DataFrame:
    """Orders picked up but not delivered or cancelled within ``limit_minutes`` of event time."""
    prepare_streaming(spark)
    changes = alert_changes(feed_stream(spark, root, tables.STATUS_FEED), limit_minutes)
    base = new_work_dir(spark, "order_alerts")
    sink = UpsertSink(posixpath.join(base, "table"), ["order_id"])
    for _ in range(2):  # a restart from the checkpoint repeats no alert
        run_available(changes, sink, posixpath.join(base, "_checkpoint"))
    return current_alerts(sink.read(spark))
