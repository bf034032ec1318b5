"""Day-to-day questions that combine orders, stock, delivery events and courier tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlake.functions.text import warehouse_key
from courierlake.functions.time import parse_snapshot_stamp, seconds_between
from courierlake.functions.values import fill_stock, haversine_km
from courierlake.plans.gps_reports import sessionize
from courierlake.plans.landed import Landed
from courierlake.plans.status_reports import delivery_durations, latest_status

AGREEING = {"delivered": ("delivered",), "cancelled": ("cancelled",), "pending": ("picked_up", "in_transit", None)}


def reconcile_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Curated orders whose status and delivery events disagree, so that lost updates are noticed.

    Only events up to the stamp of the newest orders snapshot count, since the snapshot cannot know later
    ones. ``finding`` is ``unclear`` when either status is unknown, else ``differs``.
    """
    landed = Landed(spark, root)
    stamp = parse_snapshot_stamp(F.lit(landed.latest_orders()[0].snapshot_file))
    events = landed.curated_status().filter(F.col("ts").isNotNull() & F.coalesce(F.col("ts") <= stamp, stamp.isNull()))
    latest = latest_status(events).select("order_id", F.col("status").alias("event_status"), F.col("ts").alias("event_ts"))
    orders = landed.curated_orders().select("order_id", F.col("status").alias("order_status"), "total_order_value")
    agree = F.lit(False)
    for order_status, event_statuses in AGREEING.items():
        for event_status in event_statuses:
            agree = agree | (
                (F.col("order_status") == order_status) & F.col("event_status").eqNullSafe(F.lit(event_status))
            )
    unclear = (F.col("order_status") == "unknown") | F.col("event_status").eqNullSafe(F.lit("unknown"))
    return orders.join(latest, "order_id", "left").filter(~agree).select(
        "order_id", "order_status", "event_status", "event_ts", "total_order_value",
        F.when(unclear, "unclear").otherwise("differs").alias("finding"),
    )


def reorder_suggestions(spark: SparkSession, root: str, lookback_days: int = 28, cover_days: int = 7) -> DataFrame:
    """Units of each item that every warehouse should reorder to cover the next ``cover_days``.

    Demand is what was ordered in the ``lookback_days`` before the newest orders snapshot; the suggestion is the
    demand of the days to cover, rounded up, minus the stock.
    """
    landed = Landed(spark, root)
    keys = ["item_id", "warehouse"]
    stamp = parse_snapshot_stamp(F.lit(landed.latest_orders()[0].snapshot_file))
    recent = (F.col("order_ts") >= stamp - F.make_interval(days=F.lit(lookback_days))) & (F.col("order_ts") < stamp)
    demand = (
        landed.curated_orders()
        .filter((F.col("status") != "cancelled") & (F.col("quantity") > 0) & recent)
        .groupBy("item_id", warehouse_key("warehouse").alias("warehouse"))
        .agg(F.sum("quantity").alias("units"))
        .dropna(subset=keys)
    )
    newest = F.struct(F.col("last_update").isNotNull(), "last_update", "stock_level")
    stock = (
        landed.curated_inventory()
        .groupBy("item_id", warehouse_key("warehouse").alias("warehouse"))
        .agg(F.max_by("stock_level", newest).alias("stock"))
        .dropna(subset=keys)
    )
    units = F.coalesce("units", F.lit(0)).cast("long")
    wanted = F.ceil(units * cover_days / F.lit(lookback_days)) - F.coalesce("stock", F.lit(0))
    return demand.join(stock, keys, "full").select(
        *keys, units.alias("units"), "stock", wanted.cast("long").alias("suggested_units")
    ).filter("suggested_units > 0")


def inventory_stockout_duration(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive exports in which an item had no stock left at a warehouse.

    A run ends with the first export that shows other stock or lacks the item; runs that reach the newest
    export have no end, and their days count up to that export.
    """
    docs = Landed(spark, root).stock_docs().withColumn("stamp", parse_snapshot_stamp("snapshot_file")).filter("stamp IS NOT NULL")
    # One row per export: numbering them in one place is cheap.
    exports = docs.select("stamp").distinct().select(
        "stamp",
        F.row_number().over(Window.orderBy("stamp")).alias("export"),
        F.lead("stamp").over(Window.orderBy("stamp")).alias("next_stamp"),
        F.max("stamp").over(Window.partitionBy()).alias("newest"),
    )
    stock = fill_stock("stock_level")
    out = (
        docs.filter("item_id IS NOT NULL")
        .groupBy("item_id", warehouse_key("warehouse").alias("warehouse"), "stamp")
        .agg(F.bool_and(stock == 0).alias("out"))
        .filter("out")
        .join(exports, "stamp")
    )
    order = Window.partitionBy("item_id", "warehouse").orderBy("export")
    runs = out.withColumn("run", F.col("export") - F.row_number().over(order)).groupBy("item_id", "warehouse", "run").agg(
        F.min("stamp").alias("out_from"),
        F.max_by("next_stamp", "export").alias("out_until"),
        F.count(F.lit(1)).cast("int").alias("exports"),
        F.max("newest").alias("newest"),
    )
    days = seconds_between(F.coalesce("out_until", "newest"), "out_from") / 86400.0
    return runs.select("item_id", "warehouse", "out_from", "out_until", "exports", days.alias("days"))


def delivery_route_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance travelled between pickup and delivery of every delivered order, and the straight line.

    Routes and pings meet on courier and hour, so a courier with many orders and pings is spread over many tasks.
    """
    landed = Landed(spark, root)
    routes = delivery_durations(landed).drop("minutes")
    hour = lambda c: F.date_trunc("hour", c)
    hours = F.explode(F.sequence(hour("pickup_ts"), hour("delivered_ts"), F.expr("interval 1 hour")))
    pings = landed.valid_pings().select("courier_id", "message_id", "event_time", "lat", "lon", hour("event_time").alias("hour"))
    on_route = routes.withColumn("hour", hours).join(pings, ["courier_id", "hour"]).filter(
        F.col("event_time").between(F.col("pickup_ts"), F.col("delivered_ts"))
    )
    order = Window.partitionBy("order_id").orderBy("event_time", "message_id")
    place, time = F.struct("lat", "lon"), F.struct("event_time", "message_id")
    step = haversine_km(F.lag("lat").over(order), F.lag("lon").over(order), "lat", "lon")
    measured = on_route.withColumn("step", step).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("km"),
        F.min_by(place, time).alias("first"),
        F.max_by(place, time).alias("last"),
    )
    return routes.join(measured, "order_id", "left").select(
        "order_id", "courier_id", "pickup_ts", "delivered_ts", F.coalesce("pings", F.lit(0)).cast("long").alias("pings"),
        "km", haversine_km("first.lat", "first.lon", "last.lat", "last.lon").alias("straight_km"),
    )


def carried_orders(events: DataFrame) -> DataFrame:
    """When each courier carried each order: ``courier_id``, ``picked``, ``ended``.

    An order is carried from its first pickup to its first delivery or cancellation from then on, or else to the
    courier's last event of that order.
    """
    first = F.min(F.when(F.col("status") == "picked_up", F.col("ts")))
    ends = F.collect_set(F.when(F.col("status").isin("delivered", "cancelled"), F.col("ts")))
    orders = events.groupBy("courier_id", "order_id").agg(first.alias("picked"), ends.alias("ends"), F.max("ts").alias("last"))
    ended = F.array_min(F.filter("ends", lambda t: t >= F.col("picked")))
    return orders.filter("picked IS NOT NULL").select("courier_id", "picked", F.coalesce(ended, "last").alias("ended"))


def free_periods(carried: DataFrame) -> DataFrame:
    """Times between a courier's orders: ``courier_id``, ``free_from``, ``next_pickup``.

    The latest end so far is found within each day; only one value a day is carried on to later days, so the
    orders of a busy courier are spread over many tasks.
    """
    dated = carried.withColumn("day", F.to_date("picked"))
    earlier_days = Window.partitionBy("courier_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("courier_id", "day").agg(F.max("ended").alias("latest"))
    before_day = days.select("courier_id", "day", F.max("latest").over(earlier_days).alias("before_day"))
    earlier = Window.partitionBy("courier_id", "day").orderBy("picked", "ended").rowsBetween(Window.unboundedPreceding, -1)
    return (
        dated.withColumn("within_day", F.max("ended").over(earlier))
        .join(before_day, ["courier_id", "day"])
        .select("courier_id", F.greatest("within_day", "before_day").alias("free_from"), F.col("picked").alias("next_pickup"))
        .filter("free_from < next_pickup")
    )


def courier_idle_stretches(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which a courier was online but carried no order, between one order and the next pickup.

    Free periods and sessions meet on courier and day, so that only those close in time are compared.
    """
    landed = Landed(spark, root)
    events = landed.curated_status().filter("ts IS NOT NULL AND courier_id IS NOT NULL")
    free = free_periods(carried_orders(events))
    sessions = sessionize(landed.valid_pings()).select("courier_id", "session_start", "session_end")
    days = lambda start, end: F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day")
    both = free.select("*", days("free_from", "next_pickup")).join(
        sessions.select("*", days("session_start", "session_end")), ["courier_id", "day"]
    )
    start, end = F.greatest("free_from", "session_start"), F.least("next_pickup", "session_end")
    # An overlap of several days meets once per day; the first one counts.
    return both.withColumns({"idle_start": start, "idle_end": end}).filter(
        (F.col("idle_start") < F.col("idle_end")) & (F.to_date("idle_start") == F.col("day"))
    ).select(
        "courier_id", "idle_start", "idle_end", (seconds_between("idle_end", "idle_start") / 60.0).alias("minutes"),
        "free_from", "next_pickup",
    )
