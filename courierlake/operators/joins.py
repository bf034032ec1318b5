"""Joins of the curation flow and time-aware joins between events and pings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.sources.tables import COPIES


def keep_known_orders(events: DataFrame, orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Events whose order is a curated order. Null, unknown and dropped orders go.

    The curated key is unique, so this is a semi join: no fan-out and only the key column of
    the orders side is shuffled. AQE turns it into a broadcast when the key set is small.
    """
    return events.join(orders.select(key), on=key, how="left_semi")


def drop_known_orders(events: DataFrame, orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Events whose order is not a curated order (null keys included)."""
    return events.join(orders.select(key), on=key, how="left_anti")


def attach_courier_status(pings: DataFrame, statuses: DataFrame, key: str = "courier_id") -> DataFrame:
    """Each ping once per status event of its courier, carrying that event's status, or once
    with a null status when the courier has none (or the ping's courier is null). The result is counted: see
    :func:`courierlake.sources.tables.all_copies`.

    The result is many-to-many by design. Instead of shuffling every status event, the status
    side is first reduced to one row per (courier, status) with its count, and the ping is joined to
    those few rows. Input and result of the join are bounded by couriers and pings x statuses, and a busy courier's pings are never gathered on one task by the join;
    AQE still splits a skewed partition when the reduced side cannot be broadcast.
    """
    counts = statuses.groupBy(key, "status").agg(F.count(F.lit(1)).alias(COPIES))
    return pings.join(counts, on=key, how="left").withColumn(COPIES, F.coalesce(COPIES, F.lit(1)))
