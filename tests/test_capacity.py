"""Orders underway and stock movements against plain-Python loops."""

import re
from collections import defaultdict
from datetime import datetime, timedelta

import brute
from courierlake.plans import capacity
from courierlake.plans.status_reports import delivery_duration

HOUR = timedelta(hours=1)


def code(text):
    return None if text is None else text.strip(" ").lower().replace("_", "-")


def slow_peaks(trips):
    out = {}
    by_warehouse = defaultdict(list)
    for warehouse, start, end in trips:
        if start < end:
            by_warehouse[warehouse].append((start, end))
    for warehouse, spans in by_warehouse.items():
        hours = set()
        for start, end in spans:
            hour = start.replace(minute=0, second=0, microsecond=0)
            while hour < end:
                hours.add(hour)
                hour += HOUR
        for hour in hours:
            inside = [(max(s, hour), min(e, hour + HOUR)) for s, e in spans if s < hour + HOUR and e > hour]
            peak = max(sum(s <= moment < e for s, e in inside) for moment, _ in inside)
            out[warehouse, hour] = peak, round(sum((e - s).total_seconds() for s, e in inside) / 60, 6)
    return out


def peaks(rows):
    return {(r.warehouse, r.hour_start): (r.peak, round(r.order_minutes, 6)) for r in rows}


def test_trips_over_many_hours_and_at_full_hours(spark):
    at = lambda h, m=0: datetime(2026, 3, 2) + timedelta(hours=h, minutes=m)
    trips = [
        ("a", at(1), at(2)), ("a", at(2), at(3)), ("a", at(2, 30), at(9)), ("a", at(5), at(5)), ("a", at(12, 5), at(12, 6)),
        (None, at(1, 59), at(4)), (None, at(4), at(4, 1)), ("b", at(7), at(31)), ("b", at(8), at(8, 20)), ("b", at(8, 20), at(8, 40)),
    ]
    table = spark.createDataFrame(trips, "warehouse string, pickup_ts timestamp, delivered_ts timestamp")
    assert peaks(capacity.underway_per_hour(table).collect()) == slow_peaks(trips)
    assert capacity.underway_per_hour(table.limit(0)).count() == 0
