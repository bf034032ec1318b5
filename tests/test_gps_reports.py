"""Per-courier track reports compared with straightforward loops over each track."""

from collections import Counter
from datetime import timezone

import pytest
from pyspark.sql import functions as F

import brute
from courierlake.operators import sequence
from courierlake.plans import status_reports
from courierlake.plans.landed import Landed


def _utc(dt):
    return None if dt is None else (dt.replace(tzinfo=timezone.utc) if dt.tzinfo is None else dt.astimezone(timezone.utc))


@pytest.fixture(scope="module")
def odd_root(data_dir):
    import os

    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def odd_tracks(odd_root):
    return brute.tracks(brute.valid_pings(brute.load(odd_root, "gps_feed")))


def _sessions(tracks, gap=600.0):
    out = Counter()
    for courier, ps in tracks.items():
        start = prev = None
        n = 0
        for p in ps:
            t = p["event_time"]
            if prev is None or (t - prev).total_seconds() > gap:
                if start is not None:
                    out[(courier, start, prev, n)] += 1
                start, n = t, 0
            n += 1
            prev = t
        out[(courier, start, prev, n)] += 1
    return out


def test_invalid_transitions_match(spark, odd_root):
    landed = Landed(spark, odd_root)
    events = [r.asDict() for r in landed.curated_status().filter(F.col("ts").isNotNull() & (F.col("status") != "unknown")).collect()]
    score = {"picked_up": 2, "in_transit": 4, "cancelled": 6, "delivered": 7}
    names = {v: k for k, v in score.items()}
    by = {}
    for e in events:
        by.setdefault(e["order_id"], []).append(e)
    want = set()
    for oid, evs in by.items():
        for e in evs:
            prior = [score[x["status"]] for x in evs if _utc(x["ts"]) < _utc(e["ts"])]
            if prior and max(prior) // 2 > score[e["status"]] // 2:
                want.add((oid, e["status"], _utc(e["ts"]), names[max(prior)]))
    got = {(r["order_id"], r["status"], _utc(r["ts"]), r["prior_status"]) for r in status_reports.invalid_status_transitions(spark, odd_root).collect()}
    assert got == want
