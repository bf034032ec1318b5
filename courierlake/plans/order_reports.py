"""Reports over curated orders and inventory.

All of them are group-bys with partial (map-side) aggregation or joins on keys; a skewed key
(one customer or warehouse with most rows) costs one partial row per task, not one hot task.
Top-k reports use ``orderBy().limit()``, which Spark plans as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlake.functions.status import canonical_event_status, canonical_order_status
from courierlake.functions.text import is_test_status, normalize_token, warehouse_key
from courierlake.functions.time import parse_day_first_ts, parse_order_ts
from courierlake.functions.values import price_decimal, read_whole_number
from courierlake.operators.dedup import exact_copies, preview_rows
from courierlake.operators.joins import drop_known_orders
from courierlake.plans.curation import ORDER_COLUMNS
from courierlake.plans.landed import Landed
from courierlake.session import new_work_dir
from courierlake.sources.tables import stored

MONEY = "decimal(38,2)"


# Ranges that the sample's draws are counted in, as a power of two.
SAMPLE_RANGE_BITS = 12


def _money_sum(c: str) -> Column:
    return F.sum(c).cast(MONEY)


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (the window sees only k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Curated orders and their total value per canonical status."""
    orders = Landed(spark, root).curated_orders()
    return orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("total_order_value").alias("total_value")
    )


def daily_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and value per UTC order day (null order time is one group)."""
    orders = Landed(spark, root).curated_orders()
    return orders.groupBy(F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        _money_sum("total_order_value").alias("total_value"),
        F.count(F.when(F.col("status") == "delivered", 1)).alias("delivered_orders"),
    )


def order_value_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Order counts and value per warehouse key and canonical status."""
    orders = Landed(spark, root).curated_orders()
    return orders.groupBy(warehouse_key("warehouse").alias("warehouse"), "status").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("total_order_value").alias("total_value")
    )


def cancellation_rate_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Share of cancelled curated orders per warehouse key."""
    orders = Landed(spark, root).curated_orders()
    agg = orders.groupBy(warehouse_key("warehouse").alias("warehouse")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
    )
    return agg.withColumn("rate", F.col("cancelled").cast("double") / F.col("orders"))


def top_items_by_units(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` items with the most units ordered (ties by smaller item_id)."""
    orders = Landed(spark, root).curated_orders()
    per_item = (
        orders.filter(F.col("item_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("item_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"), F.count(F.lit(1)).alias("orders"))
    )
    top = _ranked(per_item, [F.col("units").desc(), F.col("item_id").asc()], k)
    return top.select("rank", "item_id", "units", "orders")


def top_customers_by_value(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the greatest delivered order value (ties by customer_ref)."""
    orders = Landed(spark, root).curated_orders()
    per_customer = (
        orders.filter((F.col("status") == "delivered") & F.col("total_order_value").isNotNull())
        .groupBy("customer_ref")
        .agg(F.count(F.lit(1)).alias("orders"), _money_sum("total_order_value").alias("total_value"))
    )
    top = _ranked(per_customer, [F.col("total_value").desc(), F.col("customer_ref").asc_nulls_last()], k)
    return top.select("rank", "customer_ref", "orders", "total_value")


def order_value_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Units and value per product category; an item's category is its smallest curated one.
    Orders without an item or without inventory form the null category."""
    landed = Landed(spark, root)
    item_category = landed.curated_inventory().filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.min("category").alias("category")
    )
    joined = landed.curated_orders().join(item_category, on="item_id", how="left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        _money_sum("total_order_value").alias("total_value"),
    )


def stockout_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Pending orders whose item is out of stock at the fulfilling warehouse."""
    landed = Landed(spark, root)
    pending = landed.curated_orders().filter(F.col("status") == "pending").select(
        "order_id", "item_id", warehouse_key("warehouse").alias("warehouse"), "quantity"
    )
    out_of_stock = landed.curated_inventory().filter(F.col("stock_alert_flag")).select(
        "item_id", warehouse_key("warehouse").alias("warehouse")
    )
    return pending.join(out_of_stock, on=["item_id", "warehouse"], how="left_semi").select(
        "order_id", "item_id", "warehouse", "quantity"
    )


def orders_without_events(spark: SparkSession, root: str) -> DataFrame:
    """Curated orders that never received a curated status event."""
    landed = Landed(spark, root)
    orders = landed.curated_orders().select("order_id", "status", "order_ts")
    return drop_known_orders(orders, landed.curated_status().select("order_id"))


def enrich_orders_with_items(spark: SparkSession, root: str) -> DataFrame:
    """Every curated order with item name, category and stock at its warehouse."""
    landed = Landed(spark, root)
    inv = landed.curated_inventory().withColumn("warehouse", warehouse_key("warehouse"))
    w = Window.partitionBy("item_id", "warehouse").orderBy(
        F.col("last_update").desc_nulls_last(), F.col("stock_level").desc_nulls_last(), F.col("name").asc_nulls_last()
    )
    best = inv.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "item_id", "warehouse", "name", "category", "stock_level", "stock_alert_flag"
    )
    orders = landed.curated_orders().select("order_id", "item_id", warehouse_key("warehouse").alias("warehouse"))
    return orders.join(best, on=["item_id", "warehouse"], how="left").select(
        "order_id", "item_id", "warehouse", "name", "category", "stock_level", "stock_alert_flag"
    )


def stratified_order_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A seeded random sample of ``fraction`` of the curated orders in every warehouse, at least one.

    Every order gets a repeatable draw from a hash of (seed, order_id), and a warehouse keeps its
    ``max(1, round(fraction * n))`` lowest draws. Counts per range of draws show in which range the last
    one lies; only the orders of that range are ranked, so no warehouse is ever sorted as a whole.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("order_id")), 1)
    orders = Landed(spark, root).curated_orders().select(
        "order_id", warehouse_key("warehouse").alias("warehouse"), "status", "total_order_value", draw.alias("_draw")
    ).withColumn("_range", F.shiftright("_draw", 63 - SAMPLE_RANGE_BITS))
    upto = Window.partitionBy("warehouse").orderBy("_range")
    ranges = orders.groupBy("warehouse", "_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "warehouse", "_range", "_rows", F.sum("_rows").over(upto).alias("_upto"),
        F.sum("_rows").over(Window.partitionBy("warehouse")).alias("_n"),
    )
    wanted = F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction)))
    # The rows still wanted when a range begins; from the range after the last one on, none are.
    left = ranges.select("warehouse", "_range", (wanted - F.col("_upto") + F.col("_rows")).alias("_left")).filter("_left > 0")
    place = F.row_number().over(Window.partitionBy("warehouse", "_range").orderBy("_draw", "order_id"))
    joined = orders.withColumnRenamed("warehouse", "_w").withColumnRenamed("_range", "_r").join(
        left, F.col("_w").eqNullSafe(F.col("warehouse")) & (F.col("_r") == F.col("_range"))
    )
    return joined.withColumn("_place", place).filter("_place <= _left").select(
        "order_id", "warehouse", "status", "total_order_value"
    )


def preview_extract_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the newest orders snapshot in order-id order."""
    _, rows = Landed(spark, root).latest_orders()
    order = [F.col("order_id").asc_nulls_last(), F.col("updated_at").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ORDER_COLUMNS if c not in ("order_id", "updated_at")
    ]
    return preview_rows(rows.select(*ORDER_COLUMNS), n, order)


def status_vocabulary_map(spark: SparkSession, root: str) -> DataFrame:
    """Every raw status spelling in orders and accepted status events, with its canonical
    value and row count. Test and null order statuses map to null (curation drops them)."""
    landed = Landed(spark, root)
    orders = landed.order_extracts().groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
    orders = orders.select(
        F.lit("order").alias("source"),
        "raw_status",
        F.when(F.col("raw_status").isNull() | is_test_status("raw_status"), F.lit(None).cast("string"))
        .otherwise(canonical_order_status("raw_status"))
        .alias("canonical"),
        "rows",
    )
    events = landed.accepted_status().groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
    events = events.select(
        F.lit("event").alias("source"), "raw_status", canonical_event_status("raw_status").alias("canonical"), "rows"
    )
    return orders.unionByName(events)


def orders_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts per landed orders snapshot file, stored as a report table beside the snapshots."""
    raw = Landed(spark, root).order_extracts().select(*ORDER_COLUMNS)
    counts = raw.groupBy("snapshot_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.count(F.when(is_test_status("status"), 1)).alias("test_rows"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("null_status"),
        F.count(F.when(parse_order_ts("order_ts").isNull(), 1)).alias("bad_order_ts"),
        F.count(F.when(price_decimal("price").isNull(), 1)).alias("bad_price"),
        F.count(F.when(F.col("quantity").isNull() | (F.col("quantity") <= 0), 1)).alias("bad_quantity"),
    )
    copies = exact_copies(raw, ["snapshot_file"])
    report = counts.join(copies, on="snapshot_file").select(
        "snapshot_file", "rows", "distinct_orders", "exact_copies", "test_rows", "null_status",
        "bad_order_ts", "bad_price", "bad_quantity",
    )
    return stored(report, new_work_dir(spark, "orders-quality"))


def inventory_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts per landed inventory snapshot file, stored as a report table beside the snapshots."""
    raw = Landed(spark, root).stock_docs()
    counts = raw.groupBy("snapshot_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_id").alias("documents"),
        F.count(F.when(F.col("item_id").isNull(), 1)).alias("missing_item_id"),
        F.count(F.when(F.col("name").isNull() | (F.trim("name") == ""), 1)).alias("missing_name"),
        F.count(F.when(F.col("stock_level").isNotNull() & read_whole_number("stock_level").isNull(), 1)).alias("bad_stock"),
        F.count(F.when(F.col("stock_level").isNull(), 1)).alias("missing_stock"),
        F.count(
            F.when(F.col("last_update").isNotNull() & parse_day_first_ts("last_update").isNull(), 1)
        ).alias("bad_last_update"),
    )
    copies = exact_copies(raw, ["snapshot_file"])
    report = counts.join(copies, on="snapshot_file").select(
        "snapshot_file", "rows", "documents", "exact_copies", "missing_item_id", "missing_name",
        "bad_stock", "missing_stock", "bad_last_update",
    )
    return stored(report, new_work_dir(spark, "inventory-quality"))


def stock_alerts_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Stock-outs and negative stock per warehouse (trimmed, lower-cased) and category."""
    inv = Landed(spark, root).curated_inventory()
    return inv.groupBy(normalize_token("warehouse").alias("warehouse"), "category").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("stock_alert_flag"), 1)).alias("alerts"),
        F.count(F.when(F.col("stock_level") < 0, 1)).alias("negative"),
    )


def stale_inventory_items(spark: SparkSession, root: str, max_age_days: int = 7) -> DataFrame:
    """Curated inventory rows not updated within ``max_age_days`` before the newest export's
    stamp, or with no readable update time."""
    landed = Landed(spark, root)
    snap, rows = landed.latest_inventory()
    from courierlake.plans.curation import curate_inventory
    from courierlake.functions.time import parse_snapshot_stamp

    inv = curate_inventory(rows).withColumn("_stamp", parse_snapshot_stamp(F.lit(snap.snapshot_file)))
    cutoff = F.col("_stamp") - F.make_interval(days=F.lit(max_age_days))
    stale = inv.filter(F.col("last_update").isNull() | (F.col("last_update") < cutoff))
    age = (F.unix_micros("_stamp") - F.unix_micros("last_update")) / F.lit(86_400_000_000.0)
    return stale.select("item_id", "warehouse", "name", "last_update", age.alias("age_days"))


def events_for_unknown_orders(spark: SparkSession, root: str) -> DataFrame:
    """Accepted status events whose order is null (``null_order``) or not a curated order
    (``not_curated``), with raw payload values, stored as a quarantine table."""
    landed = Landed(spark, root)
    events = landed.accepted_status()
    null_order = events.filter(F.col("order_id").isNull()).withColumn("reason", F.lit("null_order"))
    unknown = drop_known_orders(events.filter(F.col("order_id").isNotNull()), landed.curated_orders()).withColumn(
        "reason", F.lit("not_curated")
    )
    cols = ["order_id", "courier_id", "status", "ts", "reason"]
    return stored(null_order.select(*cols).unionByName(unknown.select(*cols)), new_work_dir(spark, "quarantine"))


def _over_curated(select_sql: str) -> str:
    from courierlake.plans.curation import CURATED_ORDERS_SQL

    return f"WITH curated AS ({CURATED_ORDERS_SQL})\n{select_sql}"


# DuckDB SQL for the order reports, over the curated orders computed in SQL as well.
ORDER_STATUS_COUNTS_SQL = _over_curated(
    "SELECT status, count(*) AS orders, CAST(sum(total_order_value) AS DECIMAL(38, 2)) AS total_value "
    "FROM curated GROUP BY status"
)
DAILY_ORDER_VALUE_SQL = _over_curated(
    "SELECT CAST(order_ts AS DATE) AS order_date, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units, "
    "CAST(sum(total_order_value) AS DECIMAL(38, 2)) AS total_value, "
    "count(*) FILTER (WHERE status = 'delivered') AS delivered_orders FROM curated GROUP BY 1"
)
ORDER_VALUE_BY_WAREHOUSE_SQL = _over_curated(
    "SELECT replace(lower(trim(warehouse, ' ')), '_', '-') AS warehouse, status, count(*) AS orders, "
    "CAST(sum(total_order_value) AS DECIMAL(38, 2)) AS total_value FROM curated GROUP BY 1, 2"
)
CANCELLATION_RATE_BY_WAREHOUSE_SQL = _over_curated(
    "SELECT replace(lower(trim(warehouse, ' ')), '_', '-') AS warehouse, count(*) AS orders, "
    "count(*) FILTER (WHERE status = 'cancelled') AS cancelled, "
    "count(*) FILTER (WHERE status = 'cancelled') / count(*) AS rate FROM curated GROUP BY 1"
)
TOP_ITEMS_BY_UNITS_SQL = _over_curated(
    "SELECT CAST(row_number() OVER (ORDER BY units DESC, item_id) AS INTEGER) AS rank, item_id, units, orders FROM ("
    " SELECT item_id, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS orders FROM curated"
    " WHERE item_id IS NOT NULL AND quantity IS NOT NULL GROUP BY item_id"
    ") ORDER BY units DESC, item_id LIMIT 20"
)

# DuckDB SQL for the defect counts per landed orders snapshot file.
ORDERS_QUALITY_REPORT_SQL = r"""
WITH copies AS (
    SELECT snapshot_file, sum(n) - count(*) AS exact_copies FROM (
        SELECT snapshot_file, count(*) AS n FROM order_extracts
        GROUP BY order_id, customer_ref, item_id, warehouse, quantity, price, status, order_ts, note, updated_at, snapshot_file
    ) GROUP BY snapshot_file
)
SELECT o.snapshot_file, count(*) AS rows, count(DISTINCT order_id) AS distinct_orders, max(c.exact_copies) AS exact_copies,
       count(*) FILTER (WHERE lower(trim(status, ' ')) = 'test') AS test_rows,
       count(*) FILTER (WHERE status IS NULL) AS null_status,
       count(*) FILTER (WHERE order_ts IS NULL
                        OR NOT regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                        OR try_cast(order_ts AS TIMESTAMPTZ) IS NULL) AS bad_order_ts,
       count(*) FILTER (WHERE try_cast(CAST(price AS VARCHAR) AS DECIMAL(10, 2)) IS NULL) AS bad_price,
       count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS bad_quantity
FROM order_extracts o JOIN copies c USING (snapshot_file)
GROUP BY o.snapshot_file
"""

# DuckDB SQL for the defect counts per landed inventory snapshot file.
INVENTORY_QUALITY_REPORT_SQL = r"""
WITH copies AS (
    SELECT snapshot_file, sum(n) - count(*) AS exact_copies FROM (
        SELECT snapshot_file, count(*) AS n FROM stock_docs
        GROUP BY _id, item_id, name, category, warehouse, stock_level, last_update, supplier, dims, tags, snapshot_file
    ) GROUP BY snapshot_file
)
SELECT s.snapshot_file, count(*) AS rows, count(DISTINCT _id) AS documents, max(c.exact_copies) AS exact_copies,
       count(*) FILTER (WHERE item_id IS NULL) AS missing_item_id,
       count(*) FILTER (WHERE name IS NULL OR trim(name, ' ') = '') AS missing_name,
       count(*) FILTER (WHERE stock_level IS NOT NULL AND NOT (
            regexp_full_match(trim(stock_level, ' '), '[+-]?\d+(\.0+)?')
            AND try_cast(regexp_extract(trim(stock_level, ' '), '^([+-]?\d+)', 1) AS INTEGER) IS NOT NULL)) AS bad_stock,
       count(*) FILTER (WHERE stock_level IS NULL) AS missing_stock,
       count(*) FILTER (WHERE last_update IS NOT NULL AND (
            NOT regexp_full_match(last_update, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}')
            OR try_strptime(last_update, '%d-%m-%Y %H:%M') IS NULL)) AS bad_last_update
FROM stock_docs s JOIN copies c USING (snapshot_file)
GROUP BY s.snapshot_file
"""

# DuckDB SQL for the hundred customers with the greatest delivered order value.
TOP_CUSTOMERS_BY_VALUE_SQL = _over_curated(
    "SELECT CAST(row_number() OVER (ORDER BY total_value DESC, customer_ref) AS INTEGER) AS rank, customer_ref, orders, total_value"
    " FROM (SELECT customer_ref, count(*) AS orders, CAST(sum(total_order_value) AS DECIMAL(38, 2)) AS total_value"
    " FROM curated WHERE status = 'delivered' AND total_order_value IS NOT NULL GROUP BY customer_ref)"
    " ORDER BY total_value DESC, customer_ref LIMIT 100"
)


def _over_curated_inventory(select_sql: str) -> str:
    from courierlake.plans.curation import CURATED_INVENTORY_SQL

    return f"WITH inventory AS ({CURATED_INVENTORY_SQL})\n{select_sql}"


# DuckDB SQL for stock-outs and negative stock per warehouse and category.
STOCK_ALERTS_BY_WAREHOUSE_SQL = _over_curated_inventory(
    "SELECT lower(trim(warehouse, ' ')) AS warehouse, category, count(*) AS items,"
    " count(*) FILTER (WHERE stock_alert_flag) AS alerts, count(*) FILTER (WHERE stock_level < 0) AS negative"
    " FROM inventory GROUP BY 1, 2"
)


def _over_both_curated(select_sql: str) -> str:
    from courierlake.plans.curation import CURATED_INVENTORY_SQL, CURATED_ORDERS_SQL

    return f"WITH curated AS ({CURATED_ORDERS_SQL}), inventory AS ({CURATED_INVENTORY_SQL})\n{select_sql}"


# DuckDB SQL for units and value per product category (an item's smallest curated category).
ORDER_VALUE_BY_CATEGORY_SQL = _over_both_curated(
    "SELECT c.category, count(*) AS orders, CAST(sum(o.quantity) AS BIGINT) AS units,"
    " CAST(sum(o.total_order_value) AS DECIMAL(38, 2)) AS total_value"
    " FROM curated o LEFT JOIN (SELECT item_id, min(category) AS category FROM inventory"
    " WHERE item_id IS NOT NULL GROUP BY item_id) c USING (item_id) GROUP BY c.category"
)

# DuckDB SQL for pending orders whose item is out of stock at the fulfilling warehouse.
STOCKOUT_OPEN_ORDERS_SQL = _over_both_curated(
    "SELECT o.order_id, o.item_id, replace(lower(trim(o.warehouse, ' ')), '_', '-') AS warehouse, o.quantity"
    " FROM curated o WHERE o.status = 'pending' AND EXISTS (SELECT 1 FROM inventory i WHERE i.stock_alert_flag"
    " AND i.item_id = o.item_id AND replace(lower(trim(i.warehouse, ' ')), '_', '-') = replace(lower(trim(o.warehouse, ' ')), '_', '-'))"
)

# DuckDB SQL attaching the best inventory row at the fulfilling warehouse to every curated order.
ENRICH_ORDERS_WITH_ITEMS_SQL = _over_both_curated(
    "SELECT o.order_id, o.item_id, replace(lower(trim(o.warehouse, ' ')), '_', '-') AS warehouse,"
    " b.name, b.category, b.stock_level, b.stock_alert_flag"
    " FROM curated o LEFT JOIN (SELECT * FROM (SELECT *, replace(lower(trim(warehouse, ' ')), '_', '-') AS wkey,"
    " row_number() OVER (PARTITION BY item_id, replace(lower(trim(warehouse, ' ')), '_', '-')"
    " ORDER BY last_update DESC NULLS LAST, stock_level DESC NULLS LAST, name ASC NULLS LAST) AS rn FROM inventory) WHERE rn = 1) b"
    " ON b.item_id = o.item_id AND b.wkey = replace(lower(trim(o.warehouse, ' ')), '_', '-')"
)
