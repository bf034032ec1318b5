"""Reports over curated status events: order progress, durations and courier activity.

Per-order work is partitioned by ``order_id``; an order has a handful of events, so no group
is large. Per-courier counts are plain group-bys with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlake.functions.status import EVENT_STAGE, event_precedence_rank
from courierlake.functions.text import warehouse_key
from courierlake.functions.time import parse_event_ts, seconds_between
from courierlake.operators.sequence import time_bucket, with_previous
from courierlake.plans.landed import Landed


def _timed_events(landed: Landed) -> DataFrame:
    return landed.curated_status().filter(F.col("ts").isNotNull())


def latest_status_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Each order's most recent status; ties in time go by delivered > cancelled > in_transit
    > picked_up > unknown, then the smallest courier."""
    return latest_status(_timed_events(Landed(spark, root)))


def latest_status(events: DataFrame) -> DataFrame:
    """The last of the given curated events per order, by the rule of :func:`latest_status_per_order`."""
    w = Window.partitionBy("order_id").orderBy(
        F.col("ts").desc(), event_precedence_rank("status").asc(), F.col("courier_id").asc_nulls_last()
    )
    best = events.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return best.select("order_id", "status", "ts", "courier_id")


def delivery_durations(landed: Landed) -> DataFrame:
    """Per order: first pickup, first delivery at or after it, the delivering courier and the
    minutes in between."""
    events = _timed_events(landed)
    pickups = events.filter(F.col("status") == "picked_up").groupBy("order_id").agg(F.min("ts").alias("pickup_ts"))
    delivered = events.filter(F.col("status") == "delivered").select("order_id", "ts", "courier_id")
    joined = delivered.join(pickups, on="order_id").filter(F.col("ts") >= F.col("pickup_ts"))
    first = joined.groupBy("order_id", "pickup_ts").agg(
        F.min(F.struct("ts", F.col("courier_id").isNull().alias("_nc"), "courier_id")).alias("_d")
    )
    return first.select(
        "order_id",
        F.col("_d.courier_id").alias("courier_id"),
        "pickup_ts",
        F.col("_d.ts").alias("delivered_ts"),
        (seconds_between("_d.ts", "pickup_ts") / 60.0).alias("minutes"),
    )


def delivery_duration(spark: SparkSession, root: str) -> DataFrame:
    """Pickup-to-delivery time of every delivered order."""
    return delivery_durations(Landed(spark, root))


def courier_shift_handover(spark: SparkSession, root: str) -> DataFrame:
    """Every change of courier between an order's pickup and delivery, with both couriers and the time.

    Parcel scans tell who holds an order, since status messages go on naming the courier who picked it up. A scan by
    another courier than the one before is a handover. Scans without an order, a time or a courier are left out.
    """
    landed = Landed(spark, root)
    scans = landed.custody_scans().select(
        "scan_id", "order_id", "scanned_at", F.upper(F.trim("courier_id")).alias("courier")
    )
    usable = scans.dropna().filter("courier <> ''").dropDuplicates(["scan_id"])
    changes = with_previous(
        usable, ["order_id"], ["scanned_at", "scan_id"], ["courier"], time_bucket("scanned_at", "day")
    ).filter("courier <> prev_courier")
    underway = delivery_durations(landed).select("order_id", "pickup_ts", "delivered_ts")
    in_order = Window.partitionBy("order_id").orderBy("scanned_at", "scan_id")
    return changes.join(underway, "order_id").filter("scanned_at > pickup_ts AND scanned_at <= delivered_ts").select(
        "order_id",
        F.row_number().over(in_order).alias("handover"),
        F.col("prev_courier").alias("from_courier"),
        F.col("courier").alias("to_courier"),
        F.col("scanned_at").alias("handover_ts"),
        "pickup_ts",
        "delivered_ts",
    )


def order_to_pickup_latency(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from order creation to the first pickup (negative values kept)."""
    landed = Landed(spark, root)
    orders = landed.curated_orders().filter(F.col("order_ts").isNotNull()).select(
        "order_id", warehouse_key("warehouse").alias("warehouse"), "order_ts"
    )
    pickups = (
        _timed_events(landed).filter(F.col("status") == "picked_up").groupBy("order_id").agg(F.min("ts").alias("pickup_ts"))
    )
    joined = orders.join(pickups, on="order_id")
    return joined.select(
        "order_id", "warehouse", "order_ts", "pickup_ts", (seconds_between("pickup_ts", "order_ts") / 60.0).alias("minutes")
    )


def on_time_delivery_rate(spark: SparkSession, root: str, limit_minutes: int = 45) -> DataFrame:
    """Share of delivered orders delivered within ``limit_minutes`` of being placed, per
    warehouse key and UTC order day."""
    landed = Landed(spark, root)
    orders = landed.curated_orders().filter(F.col("order_ts").isNotNull()).select(
        "order_id", warehouse_key("warehouse").alias("warehouse"), "order_ts"
    )
    delivered = (
        _timed_events(landed).filter(F.col("status") == "delivered").groupBy("order_id").agg(F.min("ts").alias("delivered_ts"))
    )
    joined = orders.join(delivered, on="order_id")
    on_time = seconds_between("delivered_ts", "order_ts") <= F.lit(limit_minutes * 60.0)
    agg = joined.groupBy("warehouse", F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count(F.when(on_time, 1)).alias("on_time")
    )
    return agg.withColumn("rate", F.col("on_time").cast("double") / F.col("delivered_orders"))


FUNNEL_STAGES = ("picked_up", "in_transit", "delivered", "cancelled")


def order_event_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse key: curated orders, and how many reached each delivery stage."""
    landed = Landed(spark, root)
    reached = landed.curated_status().groupBy("order_id").agg(
        *[F.max(F.when(F.col("status") == s, 1).otherwise(0)).alias(s) for s in FUNNEL_STAGES]
    )
    orders = landed.curated_orders().select("order_id", warehouse_key("warehouse").alias("warehouse"))
    joined = orders.join(reached, on="order_id", how="left")
    return joined.groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("orders"), *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in FUNNEL_STAGES]
    )


def invalid_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Events that move an order backwards: some strictly earlier event has a higher stage.

    The highest earlier stage comes from a running max over a range frame ending one
    microsecond before the event, per order.
    """
    # Repeated events are collapsed first (a partial aggregation before the shuffle), so copies
    # of one event never pile up in the window of their order.
    events = _timed_events(Landed(spark, root)).filter(F.col("status") != "unknown").select(
        "order_id", "status", "ts"
    ).distinct()
    stage = F.col("status")
    # Score orders stages and, on equal stage, puts delivered above cancelled.
    score_of = {s: st * 2 + (1 if s == "delivered" else 0) for s, st in EVENT_STAGE.items()}
    score = None
    for s, v in score_of.items():
        score = F.when(stage == s, F.lit(v)) if score is None else score.when(stage == s, F.lit(v))
    scored = events.withColumn("_score", score).withColumn("_t", F.unix_micros("ts"))
    w = Window.partitionBy("order_id").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    prior = scored.withColumn("_prior", F.max("_score").over(w))
    bad = prior.filter(F.floor(F.col("_prior") / 2) > F.floor(F.col("_score") / 2))
    status_of = None
    for s, v in score_of.items():
        cond = F.col("_prior") == v
        status_of = F.when(cond, F.lit(s)) if status_of is None else status_of.when(cond, F.lit(s))
    return bad.select("order_id", "status", "ts", status_of.alias("prior_status")).distinct()


def courier_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per courier and UTC day: events, distinct orders, deliveries and cancellations."""
    events = _timed_events(Landed(spark, root))
    return events.groupBy("courier_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.when(F.col("status") == "delivered", 1)).alias("delivered"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
    )


def courier_delivery_leaderboard(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` couriers who delivered the most distinct orders (ties by courier_id)."""
    events = Landed(spark, root).curated_status()
    per_courier = (
        events.filter((F.col("status") == "delivered") & F.col("courier_id").isNotNull())
        .select("courier_id", "order_id")
        .distinct()
        .groupBy("courier_id")
        .agg(F.count(F.lit(1)).alias("delivered_orders"))
    )
    order = [F.col("delivered_orders").desc(), F.col("courier_id").asc()]
    top = per_courier.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "courier_id", "delivered_orders")


def late_status_events(spark: SparkSession, root: str, limit_seconds: int = 900) -> DataFrame:
    """Accepted status messages published more than ``limit_seconds`` after their event time."""
    events = Landed(spark, root).accepted_status(keep_bus_columns=True).withColumn("event_ts", parse_event_ts("ts"))
    lateness = seconds_between("publish_time", "event_ts")
    late = events.filter(F.col("event_ts").isNotNull() & (lateness > F.lit(float(limit_seconds))))
    return late.select(
        "message_id", "delivery_attempt", "order_id", "status", "event_ts", "publish_time",
        F.floor(lateness).cast("bigint").alias("lateness_seconds"),
    )


def approx_delivery_time_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of pickup-to-delivery minutes per warehouse key.

    ``percentile_approx`` keeps a bounded-size sketch per group (rank error about
    1/accuracy) and merges sketches map-side, so a big warehouse is no hot task.
    """
    landed = Landed(spark, root)
    durations = delivery_durations(landed).select("order_id", "minutes")
    orders = landed.curated_orders().select("order_id", warehouse_key("warehouse").alias("warehouse"))
    joined = durations.join(orders, on="order_id")
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    agg = joined.groupBy("warehouse").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select(
        "warehouse", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def order_lifecycle_times(spark: SparkSession, root: str) -> DataFrame:
    """Per curated order: order time, first pickup, first in-transit and first delivery side by
    side, with the minutes of each stage; stages never reached stay null. One group-by per
    order over its events, then a join to the orders."""
    landed = Landed(spark, root)
    firsts = _timed_events(landed).groupBy("order_id").agg(
        *[F.min(F.when(F.col("status") == s, F.col("ts"))).alias(f"{s}_ts") for s in ("picked_up", "in_transit", "delivered")]
    )
    orders = landed.curated_orders().select("order_id", warehouse_key("warehouse").alias("warehouse"), "order_ts")
    joined = orders.join(firsts, on="order_id", how="left")
    return joined.select(
        "order_id", "warehouse", "order_ts", "picked_up_ts", "in_transit_ts", "delivered_ts",
        (seconds_between("picked_up_ts", "order_ts") / 60.0).alias("wait_minutes"),
        (seconds_between("in_transit_ts", "picked_up_ts") / 60.0).alias("handover_minutes"),
        (seconds_between("delivered_ts", "picked_up_ts") / 60.0).alias("delivery_minutes"),
    )
