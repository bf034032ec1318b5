"""Ordered per-key sequences (a courier's pings, an order's events) without hot tasks.

A plain ``Window.partitionBy(key)`` sends all rows of one key to one task, so a courier that
sends a third of all pings would serialise the job. These operators partition by the key *and*
a time bucket instead. Values that must cross a bucket boundary (the previous row, the latest
non-null value so far) are carried over from a small per-(key, bucket) summary table whose size
is keys x buckets, independent of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def time_bucket(ts: Column | str, unit: str = "hour") -> Column:
    """Start of the time bucket holding ``ts`` (``unit`` as in ``date_trunc``)."""
    return F.date_trunc(unit, F.col(ts) if isinstance(ts, str) else ts)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``<prefix><c>`` for each column in ``carry``: its value in the previous row of the same
    key, rows ordered ascending by ``order`` (which must be non-null and total). The first row of
    a key gets nulls. ``bucket`` must be non-decreasing along ``order`` (a time bucket of it).
    With ``keep_bucket`` the ``_bucket`` column stays, so a following :func:`fill_forward` on the
    same keys can reuse the partitioning instead of shuffling again.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = df.withColumn("_bucket", bucket)
    part = keys + ["_bucket"]
    w = Window.partitionBy(*part).orderBy(*order)
    inner = b.withColumn("_first", F.row_number().over(w) == 1)
    for c in carry:
        inner = inner.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    # Last row of every (key, bucket), then the one of the previous non-empty bucket. Summarising
    # the windowed rows (already partitioned by key and bucket) adds no shuffle, and both
    # branches read one exchange, which Spark reuses, so the input is computed once.
    last = inner.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    last = last.select(*part, F.lag("_last").over(wb).alias("_carry"))
    joined = inner.join(last, part, "left")
    for c in carry:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"{prefix}{c}")),
        )
    dropped = ["_first", "_carry"] if keep_bucket else ["_bucket", "_first", "_carry"]
    return joined.drop(*dropped)


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    name: str,
    bucket: Column | None,
    order_key: Column,
) -> DataFrame:
    """Add column ``name``: the latest non-null ``value`` at or before each row of the key, in
    ``order``. ``order_key`` is a comparable struct equal to that order, used to find the last
    value of each bucket; ``bucket`` must be non-decreasing along ``order``.
    """
    keys = list(keys)
    # ``bucket=None`` reuses a ``_bucket`` column kept by :func:`with_previous`.
    b = df if bucket is None else df.withColumn("_bucket", bucket)
    b = b.withColumn("_v", value).withColumn("_ok", order_key)
    part = keys + ["_bucket"]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(UNBOUNDED, Window.currentRow)
    inner = b.withColumn("_within", F.last("_v", ignorenulls=True).over(w))
    # Every bucket gets a summary row (its running value at its last row, null when the bucket
    # holds no value), so each row finds its carry. The summary comes from the windowed rows,
    # which share their exchange with the join below; the input is computed once.
    last = inner.groupBy(*part).agg(F.max_by("_within", "_ok").alias("_blast"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(UNBOUNDED, -1)
    last = last.select(*part, F.last("_blast", ignorenulls=True).over(wb).alias("_carry"))
    joined = inner.join(last, part, "left")
    return joined.withColumn(name, F.coalesce(F.col("_within"), F.col("_carry"))).drop(
        "_bucket", "_v", "_ok", "_within", "_carry"
    )
