"""Jobs that keep state between runs: repeated, interrupted and empty runs lose and double nothing."""

import os

from pyspark.sql import functions as F

from courierlake.plans import  histories, order_reports
from courierlake.session import new_work_dir

ORDERS = "order_id long, customer_ref string, item_id long, warehouse string, quantity int, price double, status string, " \
    "order_ts string, note string, updated_at timestamp, snapshot_file string"


def orders(spark, root, rows):
    """Write an orders table of (order_id, warehouse, updated_at, snapshot_file)."""
    full = [(i, "c", 1, w, 1, 2.0, "pending", "2026-03-01 10:00:00", None, None, f) for i, w, _, f in rows]
    times = spark.createDataFrame([(i, f, t) for i, _, t, f in rows], "order_id long, snapshot_file string, t string")
    table = spark.createDataFrame(full, ORDERS).drop("updated_at").join(times, ["order_id", "snapshot_file"])
    table = table.withColumn("updated_at", F.to_timestamp("t")).select(*[c.split()[0] for c in ORDERS.split(", ")])
    table.write.mode("overwrite").parquet(os.path.join(root, "order_extracts.parquet"))
    return str(root)


FIRST, SECOND = "orders_data_20260301_000000.csv", "orders_data_20260302_000000.csv"


def test_incremental_extracts_continue_from_the_saved_mark(spark, tmp_path):
    marks = str(tmp_path / "marks")
    run = lambda: sorted(r.order_id for r in histories.incremental_orders_since(spark, root, "2026-03-01 00:00:00", marks).collect())
    root = orders(spark, tmp_path, [(1, "w", "2026-03-01 05:00:00", FIRST), (2, "w", "2026-02-01 00:00:00", FIRST)])
    assert run() == [1]
    assert run() == []
    root = orders(spark, tmp_path, [(1, "w", "2026-03-01 05:00:00", FIRST), (3, "w", "2026-03-02 01:00:00", SECOND)])
    assert run() == [3]


def test_merging_new_snapshots_equals_merging_all(spark, tmp_path, monkeypatch):
    old = [(1, "a", "2026-03-01 05:00:00", FIRST), (2, "a", "2026-03-01 05:00:00", FIRST)]
    new = [(1, "b", "2026-03-02 05:00:00", SECOND), (3, "b", "2026-03-02 05:00:00", SECOND)]
    places = []

    def kept(spark, purpose):
        places.append(new_work_dir(spark, purpose))
        return places[-1]

    monkeypatch.setattr(histories, "new_work_dir", kept)
    histories.merge_orders_latest_version(spark, orders(spark, tmp_path / "one", old))
    root = orders(spark, tmp_path / "two", old + new)
    step = histories.merge_orders_latest_version(spark, root, merged=places[0]).collect()
    again = histories.merge_orders_latest_version(spark, root, merged=places[1]).collect()
    whole = histories.merge_orders_latest_version(spark, root).collect()
    assert sorted(step) == sorted(again) == sorted(whole)
    assert {(r.order_id, r.warehouse) for r in whole} == {(1, "b"), (2, "a"), (3, "b")}


def test_histories_advance_snapshot_by_snapshot(spark, data_dir, tmp_path, monkeypatch):
    places = []

    def kept(spark, purpose):
        places.append(new_work_dir(spark, purpose))
        return places[-1]

    monkeypatch.setattr(histories, "new_work_dir", kept)
    full = os.path.join(data_dir, "sf0.001")
    for name, job in (("order_extracts", histories.order_status_history), ("stock_docs", histories.inventory_stock_history),
                      ("stock_docs", histories.inventory_current_state)):
        raw = spark.read.parquet(os.path.join(full, f"{name}.parquet"))
        early = sorted({r.snapshot_file for r in raw.select("snapshot_file").collect()})[:2]
        part = str(tmp_path / job.__name__)
        raw.filter(F.col("snapshot_file").isin(early)).write.parquet(os.path.join(part, f"{name}.parquet"))
        job(spark, part)
        step, whole = job(spark, full, merged=places[-1]).collect(), job(spark, full).collect()
        assert sorted(map(str, step)) == sorted(map(str, whole)) and whole


def test_sample_holds_the_lowest_draws_of_every_warehouse(spark, tmp_path, monkeypatch):
    sizes = {"big": 3000, "small": 7, "one": 1}
    rows = [(i * 10 + k, w, "2026-03-01 05:00:00", FIRST) for k, (w, n) in enumerate(sizes.items()) for i in range(n)]
    root = orders(spark, tmp_path, rows)
    for bits in (12, 2):
        monkeypatch.setattr(order_reports, "SAMPLE_RANGE_BITS", bits)
        sample = order_reports.stratified_order_sample(spark, root, fraction=0.1).collect()
        counts = {w: sum(r.warehouse == w for r in sample) for w in sizes}
        assert counts == {"big": 300, "small": 1, "one": 1}
        assert len({r.order_id for r in sample}) == len(sample)
