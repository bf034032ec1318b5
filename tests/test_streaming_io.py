"""Landing, streaming jobs and snapshot I/O: restarts, round trips and batch equivalence."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from courierlake.plans.landed import Landed
from courierlake.sources import snapshots
from courierlake.streaming import aggregates, ingest


@pytest.fixture(scope="module")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_ingest_status_lands_every_accepted_row_once(spark, small_root):
    landing_root = tempfile.mkdtemp(prefix="landing-", dir=spark.conf.get("spark.checkpoint.dir"))
    landed = ingest.ingest_status_stream(spark, small_root, landing_root=landing_root)
    batch = Landed(spark, small_root).accepted_status()
    assert Counter(tuple(r) for r in landed.collect()) == Counter(tuple(r) for r in batch.collect())
    landing = ingest.Landing(landing_root, "status")
    rejects = ingest.read_rejects(spark, landing).count()
    assert landed.count() + rejects == Landed(spark, small_root).status_bus().count()
    batches = ingest.landed_batches(spark, landing)
    # Restart again: the checkpoint holds, nothing new lands.
    ingest.land_feed(ingest.feed_stream(spark, small_root, "status_feed"), "status", landing)
    assert ingest.landed_batches(spark, landing) == batches
    assert len({b.rsplit("_b", 1)[1] for b in batches}) == len(batches)


def test_stream_counts_equal_batch_counts(spark, small_root):
    stream = {(r.window_start, r.status): r.events for r in aggregates.status_counts_tumbling_stream(spark, small_root).collect()}
    from courierlake.functions.status import canonical_event_status
    from courierlake.functions.time import parse_event_ts

    msgs = Landed(spark, small_root).status_messages().withColumn("e", parse_event_ts("ts")).filter(F.col("e").isNotNull())
    batch = msgs.groupBy(F.window("e", "15 minutes").start.alias("w"), canonical_event_status("status").alias("s")).count()
    assert stream == {(r.w, r.s): r["count"] for r in batch.collect()}


def test_snapshot_writer_skips_empty_and_reader_binds_by_name(spark):
    root = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    empty = spark.createDataFrame([], "a int")
    assert snapshots.write_snapshot(empty, root, "orders_data").status == "skipped"
    # Columns in another order, an integer written as 5.0 and a quoted comma.
    df = spark.createDataFrame([("5.0", 'a "b", c'), ("7", "x\ny")], "stock string, name string")
    res = snapshots.write_snapshot(df, root, "inventory_data", stamp="20260101_000000")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("stock", T.IntegerType()), T.StructField("gone", T.StringType())])
    back = snapshots.read_snapshot(spark, res.path, schema).collect()
    assert sorted((r.name, r.stock, r.gone) for r in back) == sorted([('a "b", c', 5, None), ("x\ny", 7, None)])


@pytest.mark.parametrize("block_bytes", [snapshots.BLOCK_BYTES, 16])
def test_several_landed_batches_are_read_as_one_table(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(snapshots, "BLOCK_BYTES", block_bytes)
    schema = ingest.FEEDS["status"][1]
    # Events made up for the test.
    events = [(1, "CR-1", "picked\nup", "2026-03-02T10:00:00Z"), (2, None, "", None), (3, "CR-2", 'said "no"', "x")]
    paths = [
        snapshots.write_snapshot(spark.createDataFrame([row], schema), str(tmp_path), "status", suffix=f"_b{n}").path
        for n, row in enumerate(events)
    ]
    assert sorted(map(tuple, snapshots.read_snapshot(spark, paths, schema).collect())) == events


def test_latest_snapshot_path_needs_success_marker(spark):
    root = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    df = spark.createDataFrame([(1,)], "a int")
    snapshots.write_snapshot(df, root, "gps", stamp="20260101_000000")
    done = snapshots.write_snapshot(df, root, "gps", stamp="20260102_000000")
    unfinished = snapshots.write_snapshot(df, root, "gps", stamp="20260103_000000")
    os.remove(os.path.join(unfinished.path, "_SUCCESS"))
    assert snapshots.latest_snapshot_path(spark, root, "gps").endswith(os.path.basename(done.path))
    with pytest.raises(snapshots.NoSnapshotError):
        snapshots.latest_snapshot_path(spark, tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")), "orders_data")


def test_bounded_run_then_flush(spark, small_root):
    """A processing-time run stopped after a few seconds, then flushed, lands every row once."""
    landing_root = tempfile.mkdtemp(prefix="bounded-", dir=spark.conf.get("spark.checkpoint.dir"))
    landed = ingest.ingest_gps_stream(spark, small_root, landing_root=landing_root, run_seconds=4)
    batch = Landed(spark, small_root).accepted_gps()
    assert landed.count() == batch.count()
    assert Counter(r.courier_id for r in landed.collect()) == Counter(r.courier_id for r in batch.collect())


def test_read_documents_unions_keys(spark, tmp_path):
    from courierlake.sources import tables

    # Made-up documents for the test: the second lacks a key and adds another.
    docs = tmp_path / "docs"
    docs.mkdir()
    (docs / "part.json").write_text('{"_id": "a1", "name": "Milk", "dims": {"weight_kg": 1.0}}\n{"_id": "b2", "tags": ["x"]}\n')
    df = tables.read_documents(spark, str(docs))
    assert set(df.columns) == {"_id", "name", "dims", "tags"}
    rows = {r["_id"]: r for r in df.collect()}
    assert rows["b2"]["name"] is None and rows["a1"]["tags"] is None


def test_read_event_stream_from_files(spark, small_root):
    from courierlake.sources import feeds, tables

    path = tables.table_path(small_root, "status_feed")
    schema = spark.read.parquet(path).schema
    stream = feeds.read_event_stream(spark, "parquet", schema=schema, path=feeds.stream_glob(path))
    assert stream.isStreaming and stream.columns == schema.fieldNames()
