"""Thinning of the GPS history: fewer pings that still show each courier's route.

A route is one courier's pings of one day. Its ends are kept, and between two kept neighbours the ping farthest from
the straight line joining them, as long as it is farther than the tolerance. Each stretch between kept
pings is thinned on its own, so that routes are cut up and worked on in parallel.
"""

from __future__ import annotations

import logging
import posixpath

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.functions.values import EARTH_RADIUS_KM
from courierlake.plans.landed import Landed
from courierlake.session import new_work_dir
from courierlake.sources.tables import stored

log = logging.getLogger(__name__)

# Pings of a stretch that one task may hold. A device that reports every second sends 86,400 a day.
STRETCH_PINGS = 200_000
PING = ("event_time", "message_id", "lat", "lon")


def squared_distance(px, py, ax, ay, bx, by, clip):
    """Squared distance of points to the segment from a to b; ``clip`` limits a share to 0..1 (0 if undefined)."""
    dx, dy = bx - ax, by - ay
    share = clip((px - ax) * dx + (py - ay) * dy, dx * dx + dy * dy)
    ex, ey = px - (ax + share * dx), py - (ay + share * dy)
    return ex * ex + ey * ey


def _clip_numbers(along, length):
    return np.clip(along / length, 0.0, 1.0) if length > 0 else 0.0


def _clip_columns(along: Column, length: Column) -> Column:
    return F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), along / length))).otherwise(0.0)


def kept_positions(x: np.ndarray, y: np.ndarray, tolerance_m: float) -> list[int]:
    """Positions of the points to keep between the first and the last, in order."""
    kept, stretches = [], [(0, len(x) - 1)]
    while stretches:
        a, b = stretches.pop()
        if b - a < 2:
            continue
        inner = slice(a + 1, b)
        distance = squared_distance(x[inner], y[inner], x[a], y[a], x[b], y[b], _clip_numbers)
        farthest = int(np.argmax(distance))
        if distance[farthest] > tolerance_m**2:
            middle = a + 1 + farthest
            kept.append(middle)
            stretches += [(a, middle), (middle, b)]
    return sorted(kept)


def _thin_stretches(stretches: DataFrame, tolerance_m: float) -> DataFrame:
    """The pings to keep inside stretches that each fit into a task."""

    @F.pandas_udf("array<int>")
    def positions(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([[p - 1 for p in kept_positions(a, b, tolerance_m)] for a, b in zip(x, y)])

    point = F.struct(*PING, "x", "y")
    whole = stretches.groupBy("courier_id", "event_date", "start", "end").agg(F.array_sort(F.collect_list(point)).alias("pings"))
    line = lambda c: F.concat(F.array(f"start.{c}"), F.col(f"pings.{c}"), F.array(f"end.{c}"))
    kept = whole.withColumn("kept", positions(line("x"), line("y")))
    return kept.select("courier_id", "event_date", F.inline(F.transform("kept", lambda p: F.get("pings", p)))).drop("x", "y")


def thin_routes(pings: DataFrame, folder: str, tolerance_m: float = 50.0, stretch_pings: int = STRETCH_PINGS) -> DataFrame:
    """The pings needed to redraw every route to within ``tolerance_m``.

    ``pings`` holds ``message_id, courier_id, event_time, lat, lon``. Stretches of more than ``stretch_pings`` pings are first
    cut by Spark, one step at a time with the steps stored below ``folder``, until they fit into a task.
    """
    route = ["courier_id", "event_date"]
    dated = pings.withColumn("event_date", F.to_date("event_time"))
    ping = F.struct(*PING)
    ends = dated.groupBy(*route).agg(F.min(ping).alias("a"), F.max(ping).alias("b"), F.count(F.lit(1)).alias("n"))
    both = F.when(F.col("n") > 1, F.array("a", "b")).otherwise(F.array("a"))
    kept = [ends.select(*route, F.inline(both))]

    # A plane on which a degree is as long as where the route begins.
    radius = EARTH_RADIUS_KM * 1000
    x = lambda lon: F.lit(radius) * F.radians(lon) * F.cos(F.radians("a.lat"))
    y = lambda lat: F.lit(radius) * F.radians(lat)
    corner = lambda p: F.struct(*(F.col(f"{p}.{c}") for c in PING), x(F.col(f"{p}.lon")).alias("x"), y(F.col(f"{p}.lat")).alias("y"))
    inner = (
        dated.join(ends.filter("n > 2"), route)
        .filter("message_id <> a.message_id AND message_id <> b.message_id")
        .select(*route, *PING, x(F.col("lon")).alias("x"), y(F.col("lat")).alias("y"), corner("a").alias("start"), corner("b").alias("end"), "n")
    )
    stretches = stored(inner, posixpath.join(folder, "stretches-0"))
    kept.append(_thin_stretches(stretches.filter(F.col("n") <= stretch_pings), tolerance_m))
    long, step = stretches.filter(F.col("n") > stretch_pings), 0
    while not long.isEmpty():
        step += 1
        distance = squared_distance(*(F.col(c) for c in ("x", "y", "start.x", "start.y", "end.x", "end.y")), _clip_columns)
        # The smallest of the negated distances; ties go to the earliest ping.
        farthest = F.min(F.struct((-distance).alias("d"), *PING, "x", "y"))
        cuts = long.groupBy(*route, F.col("start.message_id").alias("after")).agg(farthest.alias("cut"))
        cuts = stored(cuts.filter(F.col("cut.d") < -(tolerance_m**2)), posixpath.join(folder, f"cuts-{step}"))
        kept.append(cuts.select(*route, *(f"cut.{c}" for c in PING)))
        middle = F.struct(*(F.col(f"cut.{c}") for c in (*PING, "x", "y")))
        earlier = F.struct("event_time", "message_id") < F.struct("cut.event_time", "cut.message_id")
        halves = (
            long.withColumn("after", F.col("start.message_id"))
            .join(cuts, [*route, "after"])
            .filter("message_id <> cut.message_id")
            .select(
                *route, *PING, "x", "y",
                F.when(earlier, F.col("start")).otherwise(middle).alias("start"),
                F.when(earlier, middle).otherwise(F.col("end")).alias("end"),
            )
        )
        halves = stored(halves, posixpath.join(folder, f"stretches-{step}"))
        sizes = halves.groupBy(*route, F.col("start.message_id").alias("after")).agg(F.count(F.lit(1)).alias("n"))
        sized = halves.withColumn("after", F.col("start.message_id")).join(sizes, [*route, "after"]).drop("after")
        kept.append(_thin_stretches(sized.filter(F.col("n") <= stretch_pings), tolerance_m))
        long = sized.filter(F.col("n") > stretch_pings)
    table = kept[0]
    for more in kept[1:]:
        table = table.unionByName(more)
    return table.select("message_id", "courier_id", "event_date", "event_time", "lat", "lon")


def thin_gps_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the GPS history with only the pings that redraw each daily route to within fifty metres."""
    folder = new_work_dir(spark, "thin-gps")
    pings = stored(Landed(spark, root).valid_pings(), posixpath.join(folder, "pings"))
    thin = stored(thin_routes(pings, folder), target or posixpath.join(folder, "history"))
    log.info("GPS history: %s pings before, %s after", pings.count(), thin.count())
    return thin
