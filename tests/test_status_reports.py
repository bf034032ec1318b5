"""Status-event reports compared with plain-Python versions of their rules."""

import os
from collections import Counter, defaultdict
from datetime import timezone

import pytest

import brute
from courierlake.plans import status_reports


def _utc(v):
    return None if v is None else (v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v.astimezone(timezone.utc))


def _key(warehouse):
    return None if warehouse is None else warehouse.strip(" ").lower().replace("_", "-")


@pytest.fixture(scope="module")
def world(data_dir):
    root = os.path.join(data_dir, "odd")
    orders = brute.curate_orders(brute.load(root, "order_extracts"))
    events = brute.curate_status(brute.load(root, "status_feed"), orders)
    return root, orders, events


def test_latest_status_per_order(spark, world):
    root, _, events = world
    pref = {s: i for i, s in enumerate(("delivered", "cancelled", "in_transit", "picked_up", "unknown"))}
    best = {}
    for e in events:
        if e["ts"] is None:
            continue
        k = (-e["ts"].timestamp(), pref[e["status"]], e["courier_id"] is None, e["courier_id"] or "")
        if e["order_id"] not in best or k < best[e["order_id"]][0]:
            best[e["order_id"]] = (k, (e["status"], e["ts"], e["courier_id"]))
    got = {r.order_id: (r.status, _utc(r.ts), r.courier_id) for r in status_reports.latest_status_per_order(spark, root).collect()}
    assert got == {k: v for k, (_, v) in best.items()}


def _durations(events):
    by = defaultdict(list)
    for e in events:
        if e["ts"] is not None:
            by[e["order_id"]].append(e)
    out = {}
    for oid, evs in by.items():
        picks = [e["ts"] for e in evs if e["status"] == "picked_up"]
        if not picks:
            continue
        p = min(picks)
        dels = [e for e in evs if e["status"] == "delivered" and e["ts"] >= p]
        if not dels:
            continue
        d = min(e["ts"] for e in dels)
        couriers = [e["courier_id"] for e in dels if e["ts"] == d]
        c = min((x for x in couriers if x is not None), default=None)
        out[oid] = (c, p, d, (d - p).total_seconds() / 60)
    return out


def test_delivery_duration(spark, world):
    root, _, events = world
    got = {r.order_id: (r.courier_id, _utc(r.pickup_ts), _utc(r.delivered_ts), round(r.minutes, 9))
           for r in status_reports.delivery_duration(spark, root).collect()}
    want = {k: (c, p, d, round(m, 9)) for k, (c, p, d, m) in _durations(events).items()}
    assert got == want


def test_on_time_rate(spark, world):
    root, orders, events = world
    first_delivery = {}
    for e in events:
        if e["status"] == "delivered" and e["ts"] is not None:
            first_delivery[e["order_id"]] = min(first_delivery.get(e["order_id"], e["ts"]), e["ts"])
    agg = defaultdict(lambda: [0, 0])
    for o in orders:
        if o["order_ts"] is None or o["order_id"] not in first_delivery:
            continue
        k = (_key(o["warehouse"]), o["order_ts"].date())
        agg[k][0] += 1
        if (first_delivery[o["order_id"]] - o["order_ts"]).total_seconds() <= 45 * 60:
            agg[k][1] += 1
    got = {(r.warehouse, r.order_date): (r.delivered_orders, r.on_time) for r in status_reports.on_time_delivery_rate(spark, root).collect()}
    assert got == {k: tuple(v) for k, v in agg.items()}


def test_courier_daily_activity_and_leaderboard(spark, world):
    root, _, events = world
    agg = defaultdict(lambda: [0, set(), 0, 0])
    for e in events:
        if e["ts"] is None:
            continue
        a = agg[(e["courier_id"], e["ts"].date())]
        a[0] += 1
        a[1].add(e["order_id"])
        a[2] += e["status"] == "delivered"
        a[3] += e["status"] == "cancelled"
    got = {(r.courier_id, r.day): (r.events, r.orders, r.delivered, r.cancelled) for r in status_reports.courier_daily_activity(spark, root).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in agg.items()}
    delivered = defaultdict(set)
    for e in events:
        if e["status"] == "delivered" and e["courier_id"] is not None:
            delivered[e["courier_id"]].add(e["order_id"])
    ranking = sorted(((c, len(s)) for c, s in delivered.items()), key=lambda x: (-x[1], x[0]))[:20]
    got_rank = [(r.rank, r.courier_id, r.delivered_orders) for r in status_reports.courier_delivery_leaderboard(spark, root).orderBy("rank").collect()]
    assert got_rank == [(i + 1, c, n) for i, (c, n) in enumerate(ranking)]


def test_late_status_events(spark, world):
    root, _, _ = world
    want = Counter()
    for r in brute.accepted(brute.load(root, "status_feed"), "status"):
        t = brute.parse_iso(r["ts"], brute.EVENT_TS)
        if t is None:
            continue
        lag = (brute.utc(r["publish_time"]) - t).total_seconds()
        if lag > 900:
            want[(r["message_id"], r["delivery_attempt"], int(lag // 1))] += 1
    got = Counter((r.message_id, r.delivery_attempt, r.lateness_seconds) for r in status_reports.late_status_events(spark, root).collect())
    assert got == want


def test_order_lifecycle_times(spark, world):
    root, orders, events = world
    firsts = defaultdict(dict)
    for e in events:
        if e["ts"] is not None and e["status"] in ("picked_up", "in_transit", "delivered"):
            cur = firsts[e["order_id"]].get(e["status"])
            firsts[e["order_id"]][e["status"]] = e["ts"] if cur is None else min(cur, e["ts"])
    want = {o["order_id"]: tuple(firsts[o["order_id"]].get(s) for s in ("picked_up", "in_transit", "delivered")) for o in orders}
    got = {r.order_id: (_utc(r.picked_up_ts), _utc(r.in_transit_ts), _utc(r.delivered_ts))
           for r in status_reports.order_lifecycle_times(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_courier_shift_handover(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    orders = brute.curate_orders(brute.load(root, "order_extracts"))
    underway = _durations(brute.curate_status(brute.load(root, "status_feed"), orders))
    scans = defaultdict(set)
    for r in brute.load(root, "custody_scans"):
        courier = (r["courier_id"] or "").strip(" ").upper()
        if courier and r["order_id"] is not None and r["scanned_at"] is not None:
            scans[r["order_id"]].add((_utc(r["scanned_at"]), r["scan_id"], courier))
    want = set()
    for order, (_, picked_up, delivered, _) in underway.items():
        held, number = sorted(scans[order]), 0
        for (_, _, before), (at, _, courier) in zip(held, held[1:]):
            if courier != before and picked_up < at <= delivered:
                number += 1
                want.add((order, number, before, courier, at, picked_up, delivered))
    rows = status_reports.courier_shift_handover(spark, root).collect()
    assert want and len(rows) == len(want)
    assert {(*r[:4], *map(_utc, r[4:])) for r in rows} == want
