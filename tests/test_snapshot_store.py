import pytest
from courierlake.sources.snapshot_store import SnapshotStore
from courierlake.sources.snapshots import NoSnapshotError



def test_newest_snapshot_is_found_and_read_alone(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    with pytest.raises(NoSnapshotError):
        store.latest()
    old, new = "in/a_20260301_000000.csv", "in/b=1 %_20260302_000000.csv"
    rows = spark.createDataFrame([(1, old), (2, old), (3, new), (4, None), (5, "7")], "x int, snapshot_file string")
    store.add(rows.filter("x < 3"))
    assert store.latest().snapshot_file == old
    store.add(rows)
    store.add(rows)
    assert (store.latest().snapshot_file, store.latest().rows) == (new, 1)
    assert {r.snapshot_file: r.rows for r in store.catalogue().collect()} == {old: 2, new: 1, None: 1, "7": 1}
    for name, want in ((old, [1, 2]), (new, [3]), (None, [4]), ("7", [5])):
        assert sorted(r.x for r in store.read(name).filter("x > 0").collect()) == want
    with pytest.raises(NoSnapshotError):
        store.read("missing")
    plan = store.read(new)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(snapshot_file" in plan or "PartitionFilters: [isnotnull(snapshot_file" in plan
