"""Order and inventory reports compared with plain-Python versions of their rules."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import brute
from courierlake.plans import histories, order_reports


def _utc(v):
    return None if v is None else (v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v.astimezone(timezone.utc))


def _key(w):
    return None if w is None else w.strip(" ").lower().replace("_", "-")


@pytest.fixture(scope="module")
def world(data_dir):
    root = os.path.join(data_dir, "odd")
    orders = brute.curate_orders(brute.load(root, "order_extracts"))
    inventory = brute.curate_inventory(brute.load(root, "stock_docs"))
    return root, orders, inventory


def test_enrich_orders_with_items(spark, world):
    root, orders, inventory = world
    best = {}
    for r in inventory:
        k = (r["item_id"], _key(r["warehouse"]))
        rank = (r["last_update"] is None, -(r["last_update"].timestamp() if r["last_update"] else 0), -r["stock_level"],
                r["name"] is None, r["name"] or "")
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    want = {}
    for o in orders:
        # A null item or warehouse key matches nothing, as in a SQL equi-join.
        hit = best.get((o["item_id"], _key(o["warehouse"]))) if o["item_id"] is not None and o["warehouse"] is not None else None
        r = hit[1] if hit else {}
        want[o["order_id"]] = (_key(o["warehouse"]), r.get("name"), r.get("category"), r.get("stock_level"), r.get("stock_alert_flag"))
    got = {r.order_id: (r.warehouse, r.name, r.category, r.stock_level, r.stock_alert_flag)
           for r in order_reports.enrich_orders_with_items(spark, root).collect()}
    assert got == want


def test_category_value_and_stockouts(spark, world):
    root, orders, inventory = world
    cat = {}
    for r in inventory:
        if r["item_id"] is not None and r["category"] is not None:
            cat[r["item_id"]] = min(cat.get(r["item_id"], r["category"]), r["category"])
    agg = defaultdict(lambda: [0, 0])
    for o in orders:
        a = agg[cat.get(o["item_id"])]
        a[0] += 1
        a[1] += o["quantity"] or 0
    got = {r.category: (r.orders, r.units) for r in order_reports.order_value_by_category(spark, root).collect()}
    assert got == {k: tuple(v) for k, v in agg.items()}
    out = {(r["item_id"], _key(r["warehouse"])) for r in inventory if r["stock_alert_flag"]}
    want = {o["order_id"] for o in orders if o["status"] == "pending" and o["warehouse"] is not None
            and (o["item_id"], _key(o["warehouse"])) in out}
    assert {r.order_id for r in order_reports.stockout_open_orders(spark, root).collect()} == want


def test_stale_inventory(spark, world):
    root, _, inventory = world
    rows = brute.load(root, "stock_docs")
    stamp = brute.snapshot_stamp(brute.newest_snapshot(r["snapshot_file"] for r in rows))
    want = Counter((r["item_id"], r["last_update"]) for r in inventory
                   if r["last_update"] is None or r["last_update"] < stamp - timedelta(days=7))
    got = Counter((r.item_id, _utc(r.last_update)) for r in order_reports.stale_inventory_items(spark, root).collect())
    assert got == want


def test_unknown_order_events_and_vocabulary(spark, world):
    root, orders, _ = world
    known = {o["order_id"] for o in orders}
    accepted = brute.accepted(brute.load(root, "status_feed"), "status")
    want = Counter()
    for e in accepted:
        if e["order_id"] is None:
            want[(None, e["status"], "null_order")] += 1
        elif e["order_id"] not in known:
            want[(e["order_id"], e["status"], "not_curated")] += 1
    got = Counter((r.order_id, r.status, r.reason) for r in order_reports.events_for_unknown_orders(spark, root).collect())
    assert got == want
    vocab = Counter()
    for r in brute.load(root, "order_extracts"):
        vocab[("order", r["status"])] += 1
    for e in accepted:
        vocab[("event", e["status"])] += 1
    got_vocab = {(r.source, r.raw_status): (r.rows, r.canonical) for r in order_reports.status_vocabulary_map(spark, root).collect()}
    assert {k: v[0] for k, v in got_vocab.items()} == dict(vocab)
    for (source, raw), (_, canonical) in got_vocab.items():
        if source == "event":
            assert canonical == brute.event_status(raw)
        elif raw is None or raw.strip(" ").lower() == "test":
            assert canonical is None
        else:
            assert canonical == brute.order_status(raw)


def test_incremental_orders_since(spark, world):
    root = world[0]
    rows = brute.load(root, "order_extracts")
    mark = datetime(2026, 3, 22, tzinfo=timezone.utc)
    changed = [r for r in rows if r["updated_at"] is not None and brute.utc(r["updated_at"]) > mark]
    newest = {}
    for r in changed:
        stamp = brute.snapshot_stamp(r["snapshot_file"])
        rank = (-brute.utc(r["updated_at"]).timestamp(), stamp is None, -(stamp.timestamp() if stamp else 0))
        cur = newest.get(r["order_id"])
        if cur is None or rank < cur[0]:
            newest[r["order_id"]] = (rank, r)
    got = histories.incremental_orders_since(spark, root).collect()
    assert {r.order_id for r in got} == set(newest)
    for r in got:
        assert _utc(r.updated_at) == brute.utc(newest[r.order_id][1]["updated_at"])
    assert {_utc(r.next_high_water) for r in got} == {max(brute.utc(r["updated_at"]) for r in changed)}
