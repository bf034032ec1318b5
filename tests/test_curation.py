"""Curation and decoding compared with the plain-Python rules in brute.py."""

from collections import Counter
from datetime import timezone

import brute
from courierlake.plans.landed import Landed
from courierlake.sources import feeds


def _utc(dt):
    return None if dt is None else (dt.replace(tzinfo=timezone.utc) if dt.tzinfo is None else dt.astimezone(timezone.utc))


def test_decode_reasons_match(spark, table_root):
    landed = Landed(spark, table_root)
    for feed, bus_name in (("status", "status_feed"), ("gps", "gps_feed")):
        bus = landed.status_bus() if feed == "status" else landed.gps_bus()
        got = Counter((r["message_id"], r["delivery_attempt"], r["reason"]) for r in feeds.decode_feed(bus, feed).collect())
        rows = brute.load(table_root, bus_name)
        want = Counter((r["message_id"], r["delivery_attempt"], brute.decode(r["data"], feed)[0]) for r in rows)
        assert got == want, feed


def test_accepted_values_match(spark, table_root):
    landed = Landed(spark, table_root)
    got = Counter(tuple(r) for r in landed.accepted_status().collect())
    want = Counter(
        tuple(e[k] for k in ("order_id", "courier_id", "status", "ts"))
        for e in brute.accepted(brute.load(table_root, "status_feed"), "status")
    )
    assert got == want
    got_gps = [r for r in landed.accepted_gps().collect()]
    want_gps = brute.accepted(brute.load(table_root, "gps_feed"), "gps")
    assert len(got_gps) == len(want_gps)
    nan_spark = sum(1 for r in got_gps if r["lat"] is not None and r["lat"] != r["lat"])
    nan_brute = sum(1 for r in want_gps if r["lat"] is not None and r["lat"] != r["lat"])
    assert nan_spark == nan_brute
