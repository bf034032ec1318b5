"""Current-state merges and slowly changing histories over the stamped snapshots.

Snapshot recency is computed from each row's own ``snapshot_file`` (stamp, then name), so no
catalogue join is needed to order versions. Current-state tables and histories are stored, and a run reads
only what has landed since the last one. Snapshots may arrive in any order.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlake.functions.status import canonical_order_status
from courierlake.functions.text import is_test_status
from courierlake.functions.time import parse_snapshot_stamp
from courierlake.functions.values import fill_stock
from courierlake.operators.dedup import asc_all, dedup_by_key
from courierlake.sources.snapshots import choose_latest_snapshot
from courierlake.plans.curation import ORDER_COLUMNS
from courierlake.plans.landed import Landed
from courierlake.session import new_work_dir, path_exists
from courierlake.sources.tables import stored

INVENTORY_VALUE_COLUMNS = (
    "item_id", "name", "category", "warehouse", "stock_level", "last_update", "supplier", "dims", "tags",
)


def newest_first(file_col: str = "snapshot_file") -> list[Column]:
    stamp = parse_snapshot_stamp(file_col)
    return [stamp.desc_nulls_last(), F.col(file_col).desc_nulls_last()]


def merge_latest(raw: DataFrame, key: str, order: list[Column], purpose: str, merged: str | None = None) -> DataFrame:
    """The newest row of every ``key``, stored; all snapshots that are new are merged in one pass.

    The table is kept below a fresh folder together with the names of the snapshots it holds. ``merged`` is that
    folder of an earlier run: its snapshots are not read again. The order of arrival does not matter.
    """
    work, rows, seen = new_work_dir(raw.sparkSession, purpose), raw, []
    if merged is not None:
        seen = merged_snapshots(raw.sparkSession, merged)
        current = raw.sparkSession.read.schema(raw.schema).parquet(posixpath.join(merged, "table"))
        rows = current.unionByName(raw.filter(~F.col("snapshot_file").isin(seen)))
    table = stored(dedup_by_key(rows, [key], order), posixpath.join(work, "table"))
    names = [row["snapshot_file"] for row in raw.select("snapshot_file").distinct().collect()]
    save_snapshots(raw.sparkSession, {*names, *seen}, work)
    return table


def merged_snapshots(spark: SparkSession, folder: str) -> list[str]:
    """Names of the snapshots that a stored table holds."""
    names = spark.read.schema("snapshot_file string").parquet(posixpath.join(folder, "snapshots"))
    return [row["snapshot_file"] for row in names.collect()]


def save_snapshots(spark: SparkSession, names, folder: str) -> None:
    stored(spark.createDataFrame([(name,) for name in names], "snapshot_file string"), posixpath.join(folder, "snapshots"))


def merge_history(
    raw: DataFrame, start: DataFrame, merge: Callable[[DataFrame, DataFrame, Column], DataFrame], purpose: str, merged: str | None = None
) -> DataFrame:
    """Advance a stored history of validity periods by every stamped snapshot that it lacks, and return it.

    ``merge`` takes the history so far, the rows of one snapshot and its stamp; ``start`` is the empty history.
    ``merged`` is the folder of an earlier run. A snapshot that arrives late takes the history back to the
    snapshot before it, and those after it are merged again, so any order of arrival gives the same periods. They
    have to be landed still. Of snapshots with the same stamp the greatest name counts.
    """
    spark = raw.sparkSession
    work, current = new_work_dir(spark, purpose), start
    seen = merged_snapshots(spark, merged) if merged is not None else []
    landed = [row["snapshot_file"] for row in raw.select("snapshot_file").distinct().collect()]
    names = spark.createDataFrame([(name,) for name in {*landed, *seen}], "snapshot_file string")
    stamps = names.groupBy(parse_snapshot_stamp("snapshot_file").alias("stamp")).agg(F.max("snapshot_file").alias("name"))
    files = [row["name"] for row in stamps.filter("stamp IS NOT NULL").orderBy("stamp").collect()]
    # Snapshots up to the first one that the history lacks stay merged.
    done = next((i for i, name in enumerate(files) if name not in seen), len(files))
    if done:
        history = spark.read.schema(start.schema).parquet(posixpath.join(merged, "table"))
        current = history_at(history, parse_snapshot_stamp(F.lit(files[done - 1])))
    missing = set(files[done:]) - set(landed)
    if missing:
        raise ValueError(f"snapshots needed to merge a late one are gone: {sorted(missing)}")
    for i, name in enumerate(files[done:]):
        step = merge(current, raw.filter(F.col("snapshot_file") == name), parse_snapshot_stamp(F.lit(name)))
        current = stored(step, posixpath.join(work, f"step-{i}"))
    current = stored(current, posixpath.join(work, "table"))
    save_snapshots(spark, files, work)
    return current


def history_at(history: DataFrame, stamp: Column) -> DataFrame:
    """The history as it was right after the snapshot taken at ``stamp``."""
    going_on = F.col("valid_to").isNull() | (F.col("valid_to") > stamp)
    return (
        history.filter(F.col("valid_from") <= stamp)
        .withColumn("is_current", going_on)
        .withColumn("valid_to", F.when(~going_on, F.col("valid_to")))
    )


def merge_orders_latest_version(spark: SparkSession, root: str, merged: str | None = None) -> DataFrame:
    """Current state of every order over all landed orders snapshots (raw values, test rows kept): the row of the
    newest snapshot, then the latest ``updated_at``. See :func:`merge_latest` for ``merged``."""
    raw = Landed(spark, root).order_extracts().select(*ORDER_COLUMNS)
    order = [*newest_first(), F.col("updated_at").desc_nulls_last()]
    return merge_latest(raw, "order_id", order, "orders-current", merged)


def incremental_orders_since(spark: SparkSession, root: str, high_water: datetime | str = "2026-03-22 00:00:00",
                             state_path: str | None = None) -> DataFrame:
    """Orders changed strictly after the high-water mark (UTC), one newest version each, with the
    next mark (greatest ``updated_at`` kept) on every row.

    The mark of the last run is read from ``state_path``; ``high_water`` only serves the first run. The extract is
    stored before the next mark is saved, so a run that fails in between is repeated and loses nothing.
    A run without changed orders leaves the mark as it was.
    """
    landed = Landed(spark, root)
    spark = landed.spark
    work = new_work_dir(spark, "orders-increment")
    state_path = state_path or posixpath.join(work, "marks")
    mark = F.lit(high_water).cast("timestamp")
    if path_exists(spark, state_path):
        saved = spark.read.schema("next_high_water string").json(state_path).agg(F.max("next_high_water")).first()[0]
        mark = F.coalesce(F.lit(saved).cast("timestamp"), mark)
    changed = landed.order_extracts().select(*ORDER_COLUMNS).filter(F.col("updated_at") > mark)
    newest = stored(
        dedup_by_key(changed, ["order_id"], [F.col("updated_at").desc()] + newest_first()), posixpath.join(work, "orders")
    )
    # One value, as UTC text, so that no time zone is involved on the driver.
    following = newest.agg(F.date_format(F.max("updated_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    if following is not None:
        # Marks are added, never replaced: the greatest one counts, and a failed write loses none.
        spark.createDataFrame([(following,)], "next_high_water string").write.mode("append").json(state_path)
    return newest.withColumn("next_high_water", F.lit(following).cast("timestamp"))


def _numbered_snapshots(df: DataFrame) -> DataFrame:
    """Catalogue of files with a valid stamp: ``snapshot_file, stamp, idx`` (1 = oldest).

    One row per file, so the single-partition window is tiny."""
    files = df.select("snapshot_file").distinct().withColumn("stamp", parse_snapshot_stamp("snapshot_file"))
    valid = files.filter(F.col("stamp").isNotNull())
    return valid.withColumn("idx", F.row_number().over(Window.orderBy("stamp", "snapshot_file")))


def advance_history(history: DataFrame, snapshot: DataFrame, value: str, stamp: Column) -> DataFrame:
    """Merge the snapshot taken at ``stamp`` into a history of validity periods.

    Both start with the same columns: the key, which a snapshot holds once, ``value`` and what is taken over from the row
    that begins a period. An open period ends when the snapshot shows another value or lacks the key.
    Snapshots have to come in the order of their stamps; :func:`merge_history` sees to that.
    """
    key = snapshot.columns[0]
    begun = [stamp.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current")]
    new = snapshot.select(F.col(key).alias("_key"), F.struct(*snapshot.columns, *begun).alias("_new"))
    old = history.filter("is_current").select(F.col(key).alias("_key"), F.struct(*history.columns).alias("_old"))
    goes_on = F.col("_old").isNotNull() & F.col("_new").isNotNull() & F.col(f"_old.{value}").eqNullSafe(F.col(f"_new.{value}"))
    ended = F.col("_old").withField("valid_to", stamp).withField("is_current", F.lit(False))
    rows = F.when(goes_on, F.array("_old")).otherwise(
        F.array_compact(F.array(F.when(F.col("_old").isNotNull(), ended), F.col("_new")))
    )
    return history.filter("NOT is_current").unionByName(old.join(new, "_key", "full").select(F.inline(rows)))


def _stamped(raw: DataFrame) -> DataFrame:
    return raw.filter(parse_snapshot_stamp("snapshot_file").isNotNull())


PERIOD_COLUMNS = "valid_from timestamp, valid_to timestamp, is_current boolean"


def order_status_history(spark: SparkSession, root: str, merged: str | None = None) -> DataFrame:
    """Slowly changing history of each order's canonical status, advanced by one stamped snapshot at a time."""
    raw = _stamped(Landed(spark, root).order_extracts().select(*ORDER_COLUMNS))

    def merge(history: DataFrame, rows: DataFrame, stamp: Column) -> DataFrame:
        one = dedup_by_key(rows, ["order_id"], [F.col("updated_at").desc_nulls_last()])
        kept = one.filter(F.col("status").isNotNull() & ~is_test_status("status"))
        return advance_history(history, kept.select("order_id", canonical_order_status("status").alias("status")), "status", stamp)

    start = spark.createDataFrame([], f"order_id bigint, status string, {PERIOD_COLUMNS}")
    return merge_history(raw, start, merge, "order-history", merged)


def inventory_stock_history(spark: SparkSession, root: str, merged: str | None = None) -> DataFrame:
    """Slowly changing history of each document's filled stock level, advanced by one stamped export at a time."""
    raw = _stamped(Landed(spark, root).stock_docs())

    def merge(history: DataFrame, rows: DataFrame, stamp: Column) -> DataFrame:
        stock = fill_stock("stock_level")
        lowest = F.min(F.struct(stock.alias("stock"), "item_id", "warehouse"))
        docs = rows.groupBy(F.col("_id").alias("doc_id")).agg(lowest.alias("_r"))
        docs = docs.select("doc_id", "_r.item_id", "_r.warehouse", "_r.stock")
        return advance_history(history, docs, "stock", stamp)

    start = spark.createDataFrame([], f"doc_id string, item_id bigint, warehouse string, stock int, {PERIOD_COLUMNS}")
    return merge_history(raw, start, merge, "stock-history", merged)


def inventory_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Documents added, removed or changed between the two newest inventory exports."""
    raw = Landed(spark, root).stock_docs()
    # The two names are chosen first: as literals they reach the scan and skip all other exports.
    newest = [row["snapshot_file"] for row in _numbered_snapshots(raw).orderBy(F.desc("idx")).limit(2).collect()]
    side = F.when(F.col("snapshot_file") == F.lit(newest[0] if newest else None), 1).otherwise(2)
    rows = raw.filter(F.col("snapshot_file").isin(newest)).withColumn("_side", side)
    values = F.struct(*[F.col(c) for c in INVENTORY_VALUE_COLUMNS])
    per_side = rows.groupBy(F.col("_id").alias("doc_id"), "_side").agg(
        F.array_sort(F.collect_set(values)).alias("_rows")
    )
    new = per_side.filter("_side = 1").select("doc_id", F.col("_rows").alias("_new"))
    old = per_side.filter("_side = 2").select("doc_id", F.col("_rows").alias("_old"))
    both = new.join(old, on="doc_id", how="full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(~F.coalesce(F.col("_new") == F.col("_old"), F.lit(False)), F.lit("changed"))
    )
    out = both.withColumn("change_type", change).filter(F.col("change_type").isNotNull())
    return out.select(
        "doc_id", "change_type",
        F.col("_old")[0]["stock_level"].alias("old_stock_level"),
        F.col("_new")[0]["stock_level"].alias("new_stock_level"),
    )


def inventory_current_state(spark: SparkSession, root: str, merged: str | None = None) -> DataFrame:
    """One row per document from the newest stamped export holding it; documents absent from the newest export are
    marked deleted, not removed. See :func:`merge_latest` for ``merged``."""
    cols = ["item_id", "name", "category", "warehouse", "stock_level", "last_update", "supplier"]
    raw = _stamped(Landed(spark, root).stock_docs()).select(F.col("_id").alias("doc_id"), *cols, "snapshot_file")
    order = [*newest_first(), F.col("stock_level").asc_nulls_last(), *asc_all(cols)]
    latest = merge_latest(raw, "doc_id", order, "inventory-current", merged)
    newest = F.lit(choose_latest_snapshot(raw).snapshot_file)
    return latest.select("doc_id", *cols, "snapshot_file", (F.col("snapshot_file") != newest).alias("is_deleted"))


# DuckDB SQL for the current state of every order across all landed orders snapshots.
ORDERS_LATEST_VERSION_SQL = r"""
SELECT order_id, customer_ref, item_id, warehouse, quantity, price, status, order_ts, note, updated_at, snapshot_file
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY try_strptime(regexp_extract(regexp_extract(snapshot_file, '[^/]*$'), '(\d{8}_\d{6})', 1),
                              '%Y%m%d_%H%M%S') DESC NULLS LAST,
                 snapshot_file DESC, updated_at DESC NULLS LAST, customer_ref ASC NULLS LAST,
                 item_id ASC NULLS LAST, warehouse ASC NULLS LAST, quantity ASC NULLS LAST,
                 price ASC NULLS LAST, status ASC NULLS LAST, order_ts ASC NULLS LAST, note ASC NULLS LAST) AS rn
    FROM order_extracts
)
WHERE rn = 1
"""

# DuckDB SQL for orders changed after the default high-water mark, newest version each.
INCREMENTAL_ORDERS_SINCE_SQL = r"""
WITH changed AS (
    SELECT * FROM order_extracts WHERE updated_at > TIMESTAMPTZ '2026-03-22 00:00:00+00'
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC,
                 try_strptime(regexp_extract(regexp_extract(snapshot_file, '[^/]*$'), '(\d{8}_\d{6})', 1),
                              '%Y%m%d_%H%M%S') DESC NULLS LAST,
                 snapshot_file DESC, customer_ref ASC NULLS LAST, item_id ASC NULLS LAST, warehouse ASC NULLS LAST,
                 quantity ASC NULLS LAST, price ASC NULLS LAST, status ASC NULLS LAST, order_ts ASC NULLS LAST,
                 note ASC NULLS LAST) AS rn
    FROM changed
)
SELECT order_id, customer_ref, item_id, warehouse, quantity, price, status, order_ts, note, updated_at, snapshot_file,
       (SELECT max(updated_at) FROM changed) AS next_high_water
FROM ranked WHERE rn = 1
"""

# DuckDB SQL for one current row per inventory document over the stamped exports.
INVENTORY_CURRENT_STATE_SQL = r"""
WITH stamped AS (
    SELECT *, try_strptime(regexp_extract(regexp_extract(snapshot_file, '[^/]*$'), '(\d{8}_\d{6})', 1),
                           '%Y%m%d_%H%M%S') AS stamp
    FROM stock_docs
), valid AS (
    SELECT * FROM stamped WHERE stamp IS NOT NULL
), newest AS (
    SELECT snapshot_file FROM valid ORDER BY stamp DESC, snapshot_file DESC LIMIT 1
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY _id
        ORDER BY stamp DESC, snapshot_file DESC, stock_level ASC NULLS LAST, item_id ASC NULLS LAST,
                 name ASC NULLS LAST, category ASC NULLS LAST, warehouse ASC NULLS LAST,
                 last_update ASC NULLS LAST, supplier ASC NULLS LAST) AS rn
    FROM valid
)
SELECT _id AS doc_id, item_id, name, category, warehouse, stock_level, last_update, supplier, snapshot_file,
       snapshot_file <> (SELECT snapshot_file FROM newest) AS is_deleted
FROM ranked WHERE rn = 1
"""
