"""The four curated tables and the refresh that rebuilds them.

* orders: one row per order from the newest extract, test orders dropped, valued and mapped;
* inventory: the newest export with tidy text, filled stock and a stock-out flag;
* status events: accepted events of known curated orders, mapped and time-parsed;
* GPS events: valid pings joined to every curated status of the same courier.

The functions here are pure ``DataFrame -> DataFrame`` transforms; reading and writing is left
to the callers (:mod:`courierlake.plans.landed` and :func:`refresh_curated_tables`).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.status import canonical_event_status, canonical_order_status
from courierlake.functions.text import title_case
from courierlake.functions.time import parse_day_first_ts, parse_event_ts, parse_order_ts
from courierlake.functions.values import fill_stock, order_value, stock_alert, valid_coordinates
from courierlake.operators.dedup import dedup_by_key, exclude_test_orders
from courierlake.operators.joins import attach_courier_status, keep_known_orders
from courierlake.sources.tables import COPIES, all_copies, row_count
from courierlake.sources.versions import VersionedTables

ORDER_COLUMNS = (
    "order_id", "customer_ref", "item_id", "warehouse", "quantity", "price",
    "status", "order_ts", "note", "updated_at", "snapshot_file",
)


def curate_orders(raw: DataFrame) -> DataFrame:
    """One row per order (latest ``updated_at``, then the other columns), then drop null and
    test statuses. The dedup runs first, so an order whose test twin wins disappears."""
    one = dedup_by_key(raw.select(*ORDER_COLUMNS), ["order_id"], [F.col("updated_at").desc_nulls_last()])
    kept = exclude_test_orders(one)
    return kept.select(
        "order_id", "customer_ref", "item_id", "warehouse", "quantity", "price",
        canonical_order_status("status").alias("status"),
        parse_order_ts("order_ts").alias("order_ts"),
        "note", "updated_at", "snapshot_file",
        order_value("quantity", "price").alias("total_order_value"),
    )


def curate_inventory(raw: DataFrame) -> DataFrame:
    """Tidy names and categories, fill stock, flag stock-outs and parse the update time.
    One output row per input row; repeats are kept."""
    stock = fill_stock("stock_level")
    return raw.select(
        "item_id",
        title_case("name").alias("name"),
        title_case("category").alias("category"),
        "warehouse",
        stock.alias("stock_level"),
        parse_day_first_ts("last_update").alias("last_update"),
        stock_alert(stock).alias("stock_alert_flag"),
    )


def curate_status_events(accepted: DataFrame, curated_orders: DataFrame) -> DataFrame:
    """Events of known curated orders, with the event status vocabulary and parsed time."""
    known = keep_known_orders(accepted.select("order_id", "courier_id", "status", "ts"), curated_orders)
    return known.select(
        "order_id", "courier_id",
        canonical_event_status("status").alias("status"),
        parse_event_ts("ts").alias("ts"),
    )


def valid_coordinate_pings(accepted_pings: DataFrame) -> DataFrame:
    """Accepted pings with valid coordinates and a parsed ``event_time`` (``ts`` dropped)."""
    return accepted_pings.filter(valid_coordinates("lat", "lon")).select(
        "courier_id", "lat", "lon", parse_event_ts("ts").alias("event_time")
    )


def curate_gps_events(accepted_pings: DataFrame, curated_status: DataFrame, counted: bool = False) -> DataFrame:
    """Valid pings, each repeated once per curated status event of its courier (time ignored),
    or once with a null status.

    A courier with thousands of events makes thousands of equal rows of every ping. With ``counted``, these
    stay one row with their number in ``_copies``, which is how the table is stored.
    """
    pings = valid_coordinate_pings(accepted_pings)
    joined = attach_courier_status(pings, curated_status.select("courier_id", "status"))
    events = joined.select("courier_id", "lat", "lon", "event_time", "status", COPIES)
    return events if counted else all_copies(events)


def _write_and_count(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` and count its rows from the written Parquet files.

    Parquet answers a count from its file footers, so the count is cheap, and it is exact even
    when failed tasks were re-run during the write (which can inflate accumulator-based counts).
    Of a counted table, only the column of counts is read.
    """
    df.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    return table.agg(row_count(table)).first()[0]


# Names under which the curated tables are published, in the order they are built.
ORDERS, INVENTORY, STATUS_EVENTS, GPS_EVENTS = CURATED_TABLES = (
    "orders_transformed", "inventory_transformed", "status_events_transformed", "gps_events_transformed",
)


def write_curated(
    spark: SparkSession, folder: str, orders: DataFrame, stock: DataFrame, status: DataFrame, pings: DataFrame
) -> dict[str, tuple[str, int]]:
    """Write the four curated tables below ``folder``; returns the path and the rows of each.

    Takes raw orders and inventory rows and accepted events. Status events read the written orders, and
    GPS events the written status events. GPS events are stored counted; :meth:`VersionedTables.read` gives all rows.
    """
    written: dict[str, tuple[str, int]] = {}

    def write(name: str, table: DataFrame) -> DataFrame:
        path = posixpath.join(folder, name)
        written[name] = path, _write_and_count(spark, table, path)
        return spark.read.parquet(path)

    curated = write(ORDERS, curate_orders(orders))
    write(INVENTORY, curate_inventory(stock))
    events = write(STATUS_EVENTS, curate_status_events(status, curated))
    write(GPS_EVENTS, curate_gps_events(pings, events, True))
    return written


def refresh_curated_tables(spark: SparkSession, landing_root: str, warehouse_root: str) -> DataFrame:
    """Rebuild the four curated tables from the newest landed data and report row counts.

    Accepted feed events are stored first and read back as the inputs of their curation. All four tables are
    published together as the next version of the warehouse (:mod:`courierlake.sources.versions`), so readers
    keep the complete old set until then, also when the refresh fails midway. Every count is taken
    from a written table. Returns ``stage, rows`` for nine stages.
    """
    from courierlake.plans.landed import Landed

    landed = Landed(spark, landing_root)
    spark = landed.spark
    warehouse = VersionedTables(spark, warehouse_root)
    folder = warehouse.new_run()
    order_snap, order_rows = landed.latest_orders()
    stock_snap, stock_rows = landed.latest_inventory()
    accepted = {}
    for feed, events in (("status", landed.accepted_status()), ("gps", landed.accepted_gps())):
        path = posixpath.join(folder, f"{feed}_accepted")
        accepted[feed] = _write_and_count(spark, events, path), spark.read.parquet(path)
    (status_rows, status), (gps_rows, pings) = accepted["status"], accepted["gps"]

    written = write_curated(spark, folder, order_rows, stock_rows, status, pings)
    warehouse.publish({name: path for name, (path, _) in written.items()}, order_snap.snapshot_file)
    counts = [
        ("orders_loaded", order_snap.rows), ("orders_curated", written[ORDERS][1]),
        ("inventory_loaded", stock_snap.rows), ("inventory_curated", written[INVENTORY][1]),
        ("status_loaded", status_rows), ("status_curated", written[STATUS_EVENTS][1]),
        ("gps_loaded", gps_rows), ("gps_valid", pings.filter(valid_coordinates("lat", "lon")).count()),
        ("gps_curated", written[GPS_EVENTS][1]),
    ]
    return spark.createDataFrame(counts, "stage string, rows bigint")


# DuckDB SQL computing the curated orders over the raw ``order_extracts`` table (session time
# zone UTC), used to check the Spark job. The price goes through text before the decimal cast,
# so it is rounded from its shortest decimal form as Spark does.
CURATED_ORDERS_SQL = r"""
WITH files AS (
    SELECT snapshot_file,
           try_strptime(regexp_extract(regexp_extract(snapshot_file, '[^/]*$'), '(\d{8}_\d{6})', 1),
                        '%Y%m%d_%H%M%S') AS stamp
    FROM (SELECT DISTINCT snapshot_file FROM order_extracts)
), newest AS (
    SELECT snapshot_file FROM files ORDER BY stamp DESC NULLS LAST, snapshot_file DESC LIMIT 1
), one_per_order AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, customer_ref ASC NULLS LAST, item_id ASC NULLS LAST,
                 warehouse ASC NULLS LAST, quantity ASC NULLS LAST, price ASC NULLS LAST,
                 status ASC NULLS LAST, order_ts ASC NULLS LAST, note ASC NULLS LAST,
                 snapshot_file ASC NULLS LAST) AS rn
    FROM order_extracts
    WHERE snapshot_file = (SELECT snapshot_file FROM newest)
)
SELECT order_id, customer_ref, item_id, warehouse, quantity, price,
       CASE WHEN lower(trim(status, ' ')) IN ('delivered', 'complete') THEN 'delivered'
            WHEN lower(trim(status, ' ')) IN ('cancelled', 'canceled') THEN 'cancelled'
            WHEN lower(trim(status, ' ')) IN ('pending', 'in progress', 'processing') THEN 'pending'
            ELSE 'unknown' END AS status,
       CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
            THEN try_cast(order_ts AS TIMESTAMPTZ) END AS order_ts,
       note, updated_at, snapshot_file,
       CAST(quantity * try_cast(CAST(price AS VARCHAR) AS DECIMAL(10, 2)) AS DECIMAL(21, 2)) AS total_order_value
FROM one_per_order
WHERE rn = 1 AND status IS NOT NULL AND lower(trim(status, ' ')) <> 'test'
"""

# DuckDB SQL for the curated inventory of the newest export. DuckDB has no initcap, so each
# space-separated word is capitalised by hand.
CURATED_INVENTORY_SQL = r"""
WITH files AS (
    SELECT snapshot_file,
           try_strptime(regexp_extract(regexp_extract(snapshot_file, '[^/]*$'), '(\d{8}_\d{6})', 1),
                        '%Y%m%d_%H%M%S') AS stamp
    FROM (SELECT DISTINCT snapshot_file FROM stock_docs)
), newest AS (
    SELECT snapshot_file FROM files ORDER BY stamp DESC NULLS LAST, snapshot_file DESC LIMIT 1
), rows AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(stock_level, ' '), '[+-]?\d+(\.0+)?')
                THEN try_cast(regexp_extract(trim(stock_level, ' '), '^([+-]?\d+)', 1) AS INTEGER) END AS stock
    FROM stock_docs WHERE snapshot_file = (SELECT snapshot_file FROM newest)
)
SELECT item_id,
       array_to_string(list_transform(string_split(trim(name, ' '), ' '),
                       lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS name,
       array_to_string(list_transform(string_split(trim(category, ' '), ' '),
                       lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS category,
       warehouse,
       coalesce(stock, 0) AS stock_level,
       CASE WHEN regexp_full_match(last_update, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}')
            THEN try_strptime(last_update, '%d-%m-%Y %H:%M') END AS last_update,
       coalesce(stock, 0) = 0 AS stock_alert_flag
FROM rows
"""
