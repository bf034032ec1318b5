"""Reports on stock, reorders, deliveries and lost updates against plain-Python rules."""

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from courierlake.plans import  operations, status_reports
from courierlake.plans.landed import Landed
from courierlake.streaming import aggregates, compaction, ingest


def key(code):
    return None if code is None else code.strip(" ").lower().replace("_", "-")


def stamp(name):
    text = name.rsplit("/", 1)[-1]
    for i in range(len(text) - 14):
        part = text[i : i + 15]
        if part[8:9] == "_" and part[:8].isdigit() and part[9:].isdigit():
            try:
                return datetime.strptime(part, "%Y%m%d_%H%M%S")
            except ValueError:
                return None
    return None


def whole(text):
    text = (text or "").strip(" ")
    digits = text.split(".")[0]
    fine = digits.lstrip("+-").isdigit() and set(text[len(digits) :]) <= {".", "0"} and text[-1:] != "."
    return int(digits) if fine else 0


def test_stockouts(spark, table_root):
    docs = [(r, stamp(r.snapshot_file)) for r in Landed(spark, table_root).stock_docs().collect()]
    docs = [(r, s) for r, s in docs if s]
    exports_ = sorted({s for _, s in docs})
    levels = defaultdict(lambda: defaultdict(list))
    for r, s in docs:
        if r.item_id is not None:
            levels[r.item_id, key(r.warehouse)][s].append(whole(r.stock_level))
    expected = set()
    for (item, warehouse), by_export in levels.items():
        run = []
        for s in [*exports_, None]:
            if s is not None and by_export.get(s) and not any(by_export[s]):
                run.append(s)
            elif run:
                days = ((s or exports_[-1]) - run[0]).total_seconds() / 86400
                expected.add((item, warehouse, run[0], s, len(run), round(days, 6)))
                run = []
    got = operations.inventory_stockout_duration(spark, table_root).collect()
    assert {(*tuple(r)[:5], round(r.days, 6)) for r in got} == expected and len(got) == len(expected)


def test_reorders(spark, table_root):
    landed = Landed(spark, table_root)
    newest = stamp(landed.latest_orders()[0].snapshot_file)
    units, stock = defaultdict(int), {}
    for r in landed.curated_orders().collect():
        recent = r.order_ts and newest and newest - timedelta(days=28) <= r.order_ts < newest
        if recent and r.status != "cancelled" and (r.quantity or 0) > 0:
            units[r.item_id, key(r.warehouse)] += r.quantity
    for r in landed.curated_inventory().collect():
        rank = (r.last_update or datetime.min, r.stock_level)
        stock[r.item_id, key(r.warehouse)] = max(stock.get((r.item_id, key(r.warehouse)), rank), rank)
    expected = {}
    for k in {*units, *stock}:
        level = stock[k][1] if k in stock else None
        wanted = math.ceil(units.get(k, 0) * 7 / 28) - (level or 0)
        if None not in k and wanted > 0:
            expected[k] = (units.get(k, 0), level, wanted)
    got = operations.reorder_suggestions(spark, table_root).collect()
    assert {(r.item_id, r.warehouse): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_lost_updates(spark, table_root):
    landed = Landed(spark, table_root)
    newest = stamp(landed.latest_orders()[0].snapshot_file)
    rank = ["delivered", "cancelled", "in_transit", "picked_up", "unknown"]
    latest = {}
    for r in landed.curated_status().collect():
        if r.ts and (newest is None or r.ts <= newest):
            latest[r.order_id] = max(latest.get(r.order_id, (datetime.min, -9)), (r.ts, -rank.index(r.status)))
    expected = {}
    for r in landed.curated_orders().collect():
        ts, place = latest.get(r.order_id, (None, None))
        event = None if ts is None else rank[-place]
        fits = {"delivered": ["delivered"], "cancelled": ["cancelled"], "pending": ["picked_up", "in_transit", None]}
        if event not in fits.get(r.status, []):
            finding = "unclear" if "unknown" in (event, r.status) else "differs"
            expected[r.order_id] = (r.status, event, ts, r.total_order_value, finding)
    got = operations.reconcile_order_status(spark, table_root).collect()
    assert {r.order_id: tuple(r)[1:] for r in got} == expected


def test_routes(spark, table_root):
    def km(a, b):
        la, lb = math.radians(a.lat), math.radians(b.lat)
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b.lon - a.lon) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1, h)))

    pings = sorted(Landed(spark, table_root).valid_pings().collect(), key=lambda p: (p.event_time, p.message_id))
    routes = {r.order_id: r for r in status_reports.delivery_duration(spark, table_root).collect()}
    got = operations.delivery_route_distance(spark, table_root).collect()
    assert len(got) == len(routes)
    for r in got:
        own = [p for p in pings if p.courier_id == r.courier_id and r.pickup_ts <= p.event_time <= r.delivered_ts]
        assert r.pings == len(own)
        if own:
            assert r.km == pytest.approx(sum(map(km, own, own[1:])), abs=1e-6)
            assert r.straight_km == pytest.approx(km(own[0], own[-1]), abs=1e-6)
        else:
            assert r.km is None and r.straight_km is None


def test_sales_board(spark, table_root):
    landed = Landed(spark, table_root)
    first = {}
    for r in landed.curated_status().filter("status = 'delivered' AND ts IS NOT NULL").collect():
        first[r.order_id] = min(first.get(r.order_id, r.ts), r.ts)
    board = defaultdict(lambda: [0, None])
    for r in landed.curated_orders().collect():
        if r.order_id in first:
            cell = board[first[r.order_id].replace(minute=0, second=0, microsecond=0), key(r.warehouse)]
            cell[0] += 1
            if r.total_order_value is not None:
                cell[1] = (cell[1] or 0) + r.total_order_value
    got = aggregates.delivered_value_stream(spark, table_root).collect()
    assert {(r.hour_start, r.warehouse): [r.orders, r.total_value] for r in got} == dict(board)


def test_compaction_keeps_every_event(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    landing = ingest.Landing(str(tmp_path), "status")
    batch = Landed(spark, root).status_bus()
    write = ingest.batch_writer(landing, "status")
    for number in range(2):
        write(batch.filter(f"pmod(hash(message_id), 2) = {number}"), number)
        assert compaction.compact_feed(spark, landing, "status") == 1
        assert compaction.compact_feed(spark, landing, "status") == 0
    merged = compaction.read_compacted(spark, landing, "status")
    accepted = Landed(spark, root).accepted_status()
    assert merged.drop("day").exceptAll(accepted).count() == accepted.exceptAll(merged.drop("day")).count() == 0
    report = compaction.compact_landed_batches(spark, root).filter("feed = 'status'")
    assert report.agg({"rows": "sum"}).first()[0] == accepted.count()
