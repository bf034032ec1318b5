"""Histories and current states are the same in whatever order the snapshots land."""

import os

import pytest
from pyspark.sql import functions as F

from courierlake.plans import histories
from courierlake.session import new_work_dir

# Made-up snapshots: status per order; the last name has the stamp of the one before.
SNAPSHOTS = {
    "orders_data_20260301_010000.csv": {1: "pending", 2: "pending", 3: "pending"},
    "orders_data_20260302_010000.csv": {1: "pending", 2: "delivered", 4: "pending"},
    "orders_data_20260303_010000.csv": {1: "pending", 2: "pending", 3: "pending", 4: "pending"},
    "orders_data_20260303_010000_b.csv": {1: "cancelled", 2: "pending", 3: "pending", 4: "pending"},
}


@pytest.mark.parametrize("job", [histories.order_status_history, histories.merge_orders_latest_version])
def test_any_order_of_arrival_gives_the_same_table(spark, data_dir, tmp_path, monkeypatch, job):
    places = []

    def kept(spark, purpose):
        places.append(new_work_dir(spark, purpose))
        return places[-1]

    monkeypatch.setattr(histories, "new_work_dir", kept)
    schema = spark.read.parquet(os.path.join(data_dir, "sf0.001", "order_extracts.parquet")).schema
    rows = [(file, order, status) for file, held in SNAPSHOTS.items() for order, status in held.items()]
    table = spark.createDataFrame(rows, "snapshot_file string, order_id long, status string")
    given = set(table.columns)
    table = table.select(*(F.col(f.name) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))

    def landed(names):
        root = str(tmp_path / str(len(list(tmp_path.iterdir()))))
        table.filter(F.col("snapshot_file").isin(names)).write.parquet(f"{root}/order_extracts.parquet")
        return root

    names = list(SNAPSHOTS)
    whole = sorted(map(str, job(spark, landed(names)).collect()))
    for order in ((3, 1, 0, 2), (0, 2, 3, 1)):
        merged = None
        for count in range(1, 5):
            got = job(spark, landed([names[i] for i in order[:count]]), merged=merged)
            merged = places[-1]
        assert sorted(map(str, got.collect())) == whole
    if job is histories.order_status_history:
        assert len(whole) == 8
