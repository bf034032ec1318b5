"""Histories and current-state streams compared with plain-Python versions of their rules."""

import os
from collections import defaultdict
from datetime import timedelta, timezone

import pytest

import brute
from courierlake.plans import histories
from courierlake.plans.landed import Landed
from courierlake.streaming import aggregates, alerts


def _utc(v):
    return None if v is None else (v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v.astimezone(timezone.utc))


@pytest.fixture(scope="module")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


VALUE_COLS = ("item_id", "name", "category", "warehouse", "stock_level", "last_update", "supplier", "dims", "tags")


def _freeze(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _freeze(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_freeze(x) for x in v)
    return v


def test_inventory_diff_matches(spark, odd_root):
    rows = brute.load(odd_root, "stock_docs")
    stamped = sorted({r["snapshot_file"] for r in rows if brute.snapshot_stamp(r["snapshot_file"])},
                     key=lambda n: (brute.snapshot_stamp(n), n))
    new_f, old_f = stamped[-1], stamped[-2]
    sides = {f: defaultdict(set) for f in (new_f, old_f)}
    for r in rows:
        if r["snapshot_file"] in sides:
            sides[r["snapshot_file"]][r["_id"]].add(tuple(_freeze(r[c]) for c in VALUE_COLS))
    want = {}
    for doc in set(sides[new_f]) | set(sides[old_f]):
        n, o = sides[new_f].get(doc), sides[old_f].get(doc)
        if o is None:
            want[doc] = "added"
        elif n is None:
            want[doc] = "removed"
        elif n != o:
            want[doc] = "changed"
    got = {r.doc_id: r.change_type for r in histories.inventory_snapshot_diff(spark, odd_root).collect()}
    assert got == want


def test_order_current_status_stream_matches(spark, odd_root):
    pref = {s: i for i, s in enumerate(("delivered", "cancelled", "in_transit", "picked_up", "unknown"))}
    msgs = {}
    for r in brute.accepted(brute.load(odd_root, "status_feed"), "status"):
        msgs.setdefault(r["message_id"], r)
    best = {}
    for r in msgs.values():
        t = brute.parse_iso(r["ts"], brute.EVENT_TS)
        if t is None or r["order_id"] is None:
            continue
        s = brute.event_status(r["status"])
        key = (-t.timestamp(), pref[s], r["courier_id"] is None, r["courier_id"] or "")
        cur = best.get(r["order_id"])
        if cur is None or key < cur[0]:
            best[r["order_id"]] = (key, (s, t, r["courier_id"]))
    want = {k: v for k, (_, v) in best.items()}
    got = {r.order_id: (r.status, _utc(r.event_ts), r.courier_id) for r in aggregates.order_current_status_stream(spark, odd_root).collect()}
    assert got == want


def test_courier_last_position_stream_matches(spark, odd_root):
    tracks = brute.tracks(brute.valid_pings(brute.load(odd_root, "gps_feed")))
    want = {}
    for courier, ps in tracks.items():
        last = max(ps, key=lambda p: (p["event_time"], p["message_id"]))
        want[courier] = (last["lat"], last["lon"], last["event_time"], last["message_id"])
    got = {r.courier_id: (r.lat, r.lon, _utc(r.event_time), r.message_id) for r in aggregates.courier_last_position_stream(spark, odd_root).collect()}
    assert got == want


def test_sla_alert_stream_matches(spark, odd_root):
    msgs = {}
    for r in brute.accepted(brute.load(odd_root, "status_feed"), "status"):
        msgs.setdefault(r["message_id"], r)
    per = defaultdict(list)
    for r in msgs.values():
        t = brute.parse_iso(r["ts"], brute.EVENT_TS)
        if t is not None and r["order_id"] is not None:
            per[r["order_id"]].append((brute.event_status(r["status"]), t))
    want = {}
    for oid, evs in per.items():
        picks = [t for s, t in evs if s == "picked_up"]
        if not picks:
            continue
        p = min(picks)
        due = p + timedelta(minutes=90)
        res = [t for s, t in evs if s in ("delivered", "cancelled")]
        if any(p <= t <= due for t in res):
            continue
        after = [t for t in res if t > due]
        want[oid] = (p, due, min(after) if after else None)
    got = {r.order_id: (_utc(r.pickup_ts), _utc(r.due_ts), _utc(r.resolved_ts)) for r in alerts.order_status_sla_alerts_stream(spark, odd_root).collect()}
    assert got == want


def test_delivered_ping_join_stream_matches(spark, odd_root):
    msgs = {}
    for r in brute.accepted(brute.load(odd_root, "status_feed"), "status"):
        msgs.setdefault(r["message_id"], r)
    tracks = brute.tracks(brute.valid_pings(brute.load(odd_root, "gps_feed")))
    want = set()
    for mid, r in msgs.items():
        t = brute.parse_iso(r["ts"], brute.EVENT_TS)
        if t is None or r["courier_id"] is None or brute.event_status(r["status"]) != "delivered":
            continue
        for p in tracks.get(r["courier_id"], []):
            if abs((p["event_time"] - t).total_seconds()) <= 120:
                want.add((mid, p["message_id"]))
    got = {(r.status_message_id, r.gps_message_id) for r in aggregates.delivered_ping_join_stream(spark, odd_root).collect()}
    assert got == want


def _runs(per_key_snapshots, n_snapshots, stamps):
    """Runs of consecutive snapshot indexes with equal value: {(key, valid_from): (value, valid_to)}."""
    out = {}
    for key, seq in per_key_snapshots.items():
        seq = sorted(seq)
        start = prev = None
        val = None
        for idx, v in seq + [(None, None)]:
            if start is not None and (idx is None or idx != prev + 1 or v != val):
                out[(key, stamps[start])] = (val, stamps[prev + 1] if prev + 1 < n_snapshots else None)
                start = None
            if idx is not None and start is None:
                start, val = idx, v
            prev = idx
    return out


def test_order_status_history_matches(spark, odd_root):
    rows = brute.load(odd_root, "order_extracts")
    files = sorted({r["snapshot_file"] for r in rows if brute.snapshot_stamp(r["snapshot_file"])},
                   key=lambda n: (brute.snapshot_stamp(n), n))
    idx = {f: i for i, f in enumerate(files)}
    stamps = [brute.snapshot_stamp(f) for f in files]
    per = defaultdict(list)
    for f in files:
        for o in brute.curate_orders([r for r in rows if r["snapshot_file"] == f]):
            per[o["order_id"]].append((idx[f], o["status"]))
    want = _runs(per, len(files), stamps)
    got = {(r.order_id, _utc(r.valid_from)): (r.status, _utc(r.valid_to)) for r in histories.order_status_history(spark, odd_root).collect()}
    assert got == want


def test_inventory_stock_history_and_current_state(spark, odd_root):
    rows = brute.load(odd_root, "stock_docs")
    files = sorted({r["snapshot_file"] for r in rows if brute.snapshot_stamp(r["snapshot_file"])},
                   key=lambda n: (brute.snapshot_stamp(n), n))
    idx = {f: i for i, f in enumerate(files)}
    stamps = [brute.snapshot_stamp(f) for f in files]
    stock = defaultdict(dict)
    for r in rows:
        if r["snapshot_file"] in idx:
            s = brute.fill_stock(r["stock_level"])
            cur = stock[r["_id"]].get(idx[r["snapshot_file"]])
            stock[r["_id"]][idx[r["snapshot_file"]]] = s if cur is None else min(cur, s)
    want = _runs({k: list(v.items()) for k, v in stock.items()}, len(files), stamps)
    got = {(r.doc_id, _utc(r.valid_from)): (r.stock, _utc(r.valid_to)) for r in histories.inventory_stock_history(spark, odd_root).collect()}
    assert got == want
    newest = files[-1]
    latest = {}
    for r in rows:
        if r["snapshot_file"] not in idx:
            continue
        k = (-idx[r["snapshot_file"]], r["stock_level"] is None, r["stock_level"] or "")
        if r["_id"] not in latest or k < latest[r["_id"]][0]:
            latest[r["_id"]] = (k, r)
    want_state = {d: (r["snapshot_file"], r["stock_level"], r["snapshot_file"] != newest) for d, (_, r) in latest.items()}
    got_state = {r.doc_id: (r.snapshot_file, r.stock_level, r.is_deleted) for r in histories.inventory_current_state(spark, odd_root).collect()}
    assert got_state == want_state
