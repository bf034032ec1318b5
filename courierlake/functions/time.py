"""Timestamp parsing and formatting. All parsed times are UTC instants.

Each parser first checks the text against the exact accepted shape, then lets Spark's
``try_to_timestamp`` validate the calendar (so 30 February gives null instead of an error).
The session time zone must be UTC; :func:`courierlake.session.prepare` sets it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, a space or T, HH:mm:ss, optional fraction, optional Z or +-HH:mm.
ORDER_TS_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# ISO-8601 with a T separator; no zone means UTC.
EVENT_TS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# Inventory update time: two-digit day and month first, minutes precision.
DAY_FIRST_SHAPE = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}\z"
DAY_FIRST_PATTERN = "dd-MM-yyyy HH:mm"
# Stamp inside a landed file name, e.g. orders_data_20260308_021507.csv.
SNAPSHOT_STAMP_SHAPE = r"(\d{8}_\d{6})"
SNAPSHOT_STAMP_PATTERN = "yyyyMMdd_HHmmss"
# Rendering of event times in published messages.
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_ts(c: Column | str) -> Column:
    """Order creation time: ``yyyy-MM-dd HH:mm:ss`` or ISO with ``T``, fraction and zone; else null."""
    col = _col(c)
    return F.when(col.rlike(ORDER_TS_SHAPE), F.try_to_timestamp(col))


def parse_event_ts(c: Column | str) -> Column:
    """Event time as ISO-8601 with ``T``, optional fraction, ``Z`` or ``+-HH:mm``; else null."""
    col = _col(c)
    return F.when(col.rlike(EVENT_TS_SHAPE), F.try_to_timestamp(col))


def parse_day_first_ts(c: Column | str) -> Column:
    """Inventory time written exactly ``dd-MM-yyyy HH:mm`` with a real date; else null."""
    col = _col(c)
    return F.when(col.rlike(DAY_FIRST_SHAPE), F.try_to_timestamp(col, F.lit(DAY_FIRST_PATTERN)))


def file_name(c: Column | str) -> Column:
    """The part of a path after the last ``/``."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def parse_snapshot_stamp(c: Column | str) -> Column:
    """Stamp of a landed snapshot: the first ``yyyyMMdd_HHmmss`` in the file's own name,
    null when absent or not a real date and time."""
    stamp = F.regexp_extract(file_name(c), SNAPSHOT_STAMP_SHAPE, 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(SNAPSHOT_STAMP_PATTERN)))


def format_iso_utc(c: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` (session time zone must be UTC)."""
    return F.date_format(_col(c), ISO_UTC_PATTERN)


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since the epoch as a double, keeping microseconds."""
    return F.unix_micros(_col(c)) / F.lit(1_000_000.0)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
