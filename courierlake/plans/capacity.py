"""How many couriers and how much stock the business needs: orders underway at once, and where stock went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlake.functions.text import warehouse_key
from courierlake.functions.values import fill_stock, read_whole_number
from courierlake.plans.landed import Landed
from courierlake.plans.status_reports import delivery_durations
from courierlake.plans.table_versions import stamped_snapshots

HOUR_US = 3_600_000_000


def underway_per_hour(trips: DataFrame) -> DataFrame:
    """Peak number of trips at once and their summed minutes, per warehouse and UTC hour with any.

    ``trips`` holds ``warehouse, pickup_ts, delivered_ts``. Every trip is one change up and one down. Changes are
    added up within each hour, and only the sums of the hours are carried on, so a warehouse with most
    of the orders is still spread over many tasks, and a trip of many hours costs no more than a short one.
    """
    lasting = trips.filter("pickup_ts < delivered_ts")
    start, end = (F.struct(F.unix_micros(c).alias("us"), F.lit(n).alias("change")) for c, n in (("pickup_ts", 1), ("delivered_ts", -1)))
    changes = lasting.select("warehouse", F.inline(F.array(start, end)))
    moments = changes.groupBy("warehouse", "us").agg(F.sum("change").alias("change")).withColumn(
        "hour", F.expr(f"us - pmod(us, {HOUR_US})")
    )
    within = Window.partitionBy("warehouse", "hour").orderBy("us")
    hours = moments.withColumn("level", F.sum("change").over(within)).groupBy("warehouse", "hour").agg(
        F.sum("change").alias("change"),
        F.max("level").alias("highest"),
        F.min("us").alias("first_us"),
        F.sum(F.col("change") * (F.col("hour") + HOUR_US - F.col("us"))).alias("added_us"),
    )
    in_order = Window.partitionBy("warehouse").orderBy("hour")
    carried = hours.withColumns({
        "before": F.sum("change").over(in_order) - F.col("change"),
        "next_hour": F.lead("hour").over(in_order),
    })
    # What was underway before the hour counts, unless the first change comes with the hour's first moment.
    peak = F.col("before") + F.greatest("highest", F.when(F.col("first_us") > F.col("hour"), 0))
    busy = F.struct("hour", peak.alias("peak"), (F.col("before") * HOUR_US + F.col("added_us")).alias("us"))
    after = F.col("before") + F.col("change")
    quiet_hours = F.when(
        (after > 0) & (F.col("next_hour") > F.col("hour") + HOUR_US),
        F.sequence(F.col("hour") + HOUR_US, F.col("next_hour") - HOUR_US, F.lit(HOUR_US)),
    ).otherwise(F.array().cast("array<bigint>"))
    quiet = F.transform(quiet_hours, lambda h: F.struct(h.alias("hour"), after.alias("peak"), (after * HOUR_US).alias("us")))
    return carried.select("warehouse", F.inline(F.concat(F.array(busy), quiet))).filter("peak > 0").select(
        "warehouse",
        F.timestamp_micros("hour").alias("hour_start"),
        "peak",
        (F.col("us") / 60_000_000.0).alias("order_minutes"),
    )


def peak_orders_underway(spark: SparkSession, root: str) -> DataFrame:
    """Orders underway at once per warehouse and hour, to plan how many couriers each shift needs."""
    landed = Landed(spark, root)
    orders = landed.curated_orders().select("order_id", warehouse_key("warehouse").alias("warehouse"))
    return underway_per_hour(delivery_durations(landed).join(orders, "order_id"))


def stock_movement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each item's stock change between inventory exports, explained by the units ordered in between.

    Only exports that follow each other and both hold the item in the warehouse are compared. ``unexplained`` units
    were restocked if positive, or are missing if negative. ``guessed`` marks stock that was unreadable and so counts as 0.
    """
    landed = Landed(spark, root)
    docs = landed.stock_docs()
    exports = [(number, e["snapshot_file"], e["stamp"]) for number, e in enumerate(stamped_snapshots(docs), start=1)]
    listed = spark.createDataFrame(exports, "export int, snapshot_file string, stamp string").withColumn(
        "stamp", F.col("stamp").cast("timestamp")
    )
    key = ["item_id", "warehouse"]
    stock = (
        docs.distinct()
        .filter("item_id IS NOT NULL")
        .join(listed, "snapshot_file")
        .groupBy("item_id", warehouse_key("warehouse").alias("warehouse"), "export", "stamp")
        .agg(
            F.sum(fill_stock("stock_level")).alias("stock"),
            F.max(read_whole_number("stock_level").isNull()).alias("guessed"),
        )
    )
    in_order = Window.partitionBy(*key).orderBy("export")
    before = F.lag(F.struct("export", "stamp", "stock", "guessed")).over(in_order)
    pairs = stock.withColumn("before", before).filter("before.export = export - 1")
    # Exports up to an order's time; there is one for every landed file.
    stamps = F.array(*(F.lit(stamp).cast("timestamp") for _, _, stamp in exports)).cast("array<timestamp>")
    since = F.size(F.filter(stamps, lambda stamp: stamp <= F.col("order_ts")))
    ordered = (
        landed.curated_orders()
        .filter("status <> 'cancelled' AND quantity > 0 AND order_ts IS NOT NULL")
        .groupBy("item_id", warehouse_key("warehouse").alias("warehouse"), (since + 1).alias("export"))
        .agg(F.sum("quantity").alias("units"))
    )
    p, o = pairs.alias("p"), ordered.alias("o")
    same = (
        (F.col("p.item_id") == F.col("o.item_id"))
        & F.col("p.warehouse").eqNullSafe(F.col("o.warehouse"))
        & (F.col("p.export") == F.col("o.export"))
    )
    units = F.coalesce("o.units", F.lit(0).cast("bigint"))
    return p.join(o, same, "left").select(
        "p.item_id",
        "p.warehouse",
        F.col("p.before.stamp").alias("from_stamp"),
        F.col("p.stamp").alias("to_stamp"),
        F.col("p.before.stock").alias("opening"),
        F.col("p.stock").alias("closing"),
        units.alias("ordered_units"),
        (F.col("p.stock") - F.col("p.before.stock") + units).alias("unexplained"),
        (F.col("p.guessed") | F.col("p.before.guessed")).alias("guessed"),
    )
