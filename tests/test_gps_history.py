"""Thinned routes against a direct recursion over each route, also when Spark cuts up long ones."""

import math
from collections import defaultdict

import pytest

from courierlake.plans import gps_history
from courierlake.plans.landed import Landed


def slow_thinning(rows):
    routes = defaultdict(list)
    for r in rows:
        routes[r.courier_id, r.event_time.date()].append(r)
    kept = set()
    for route in routes.values():
        route.sort(key=lambda r: (r.event_time, r.message_id))
        scale = math.cos(math.radians(route[0].lat))
        points = [(6371000 * math.radians(r.lon) * scale, 6371000 * math.radians(r.lat)) for r in route]

        def away(p, a, b):
            length = math.dist(a, b) ** 2
            t = 0 if not length else ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / length
            t = min(1, max(0, t))
            return math.dist(p, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))

        stretches = [(0, len(route) - 1)]
        kept |= {route[0].message_id, route[-1].message_id}
        while stretches:
            a, b = stretches.pop()
            far = max(range(a + 1, b), key=lambda i: away(points[i], points[a], points[b]), default=None)
            if far is not None and away(points[far], points[a], points[b]) > 50:
                kept.add(route[far].message_id)
                stretches += [(a, far), (far, b)]
    return kept


@pytest.mark.parametrize("stretch_pings", [gps_history.STRETCH_PINGS, 40])
def test_thinning_matches_direct_recursion(spark, table_root, tmp_path, stretch_pings):
    pings = Landed(spark, table_root).valid_pings()
    thin = gps_history.thin_routes(pings, str(tmp_path), stretch_pings=stretch_pings).collect()
    got = [r.message_id for r in thin]
    assert len(got) == len(set(got)) and set(got) == slow_thinning(pings.collect())
