"""Status vocabularies: raw spellings to canonical order and event statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courierlake.functions.text import normalize_token

# Order statuses, after trimming spaces and lower-casing: canonical value -> accepted spellings.
ORDER_STATUS_VOCABULARY = {
    "delivered": ("delivered", "complete"),
    "cancelled": ("cancelled", "canceled"),
    "pending": ("pending", "in progress", "processing"),
}

# Event statuses, after trimming spaces and lower-casing: canonical value -> accepted spellings.
EVENT_STATUS_VOCABULARY = {
    "picked_up": ("picked_up", "pickup", "collected"),
    "delivered": ("delivered", "completed"),
    "cancelled": ("cancelled", "canceled"),
    "in_transit": ("in_transit", "on_the_way", "shipped"),
}

UNKNOWN = "unknown"

# Delivery stage of each canonical event status, used to spot backward moves.
EVENT_STAGE = {"picked_up": 1, "in_transit": 2, "delivered": 3, "cancelled": 3}

# Precedence when two events of one order or courier share a timestamp: first wins.
EVENT_PRECEDENCE = ("delivered", "cancelled", "in_transit", "picked_up", "unknown")


def _map_vocabulary(c: Column | str, vocabulary: dict[str, tuple[str, ...]]) -> Column:
    token = normalize_token(c)
    expr = None
    for canonical, spellings in vocabulary.items():
        cond = token.isin(*spellings)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return expr.otherwise(F.lit(UNKNOWN))


def canonical_order_status(c: Column | str) -> Column:
    """Order vocabulary: ``complete`` is delivered, ``completed`` is not; anything else is unknown."""
    return _map_vocabulary(c, ORDER_STATUS_VOCABULARY)


def canonical_event_status(c: Column | str) -> Column:
    """Event vocabulary: ``completed`` is delivered, ``complete`` is not; null is unknown."""
    return _map_vocabulary(c, EVENT_STATUS_VOCABULARY)


def event_precedence_rank(c: Column | str) -> Column:
    """0 for the most preferred canonical status on a timestamp tie (delivered), 4 for unknown."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for rank, status in enumerate(EVENT_PRECEDENCE):
        cond = col == F.lit(status)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(len(EVENT_PRECEDENCE)))


def event_stage(c: Column | str) -> Column:
    """Delivery stage of a canonical event status; null for unknown."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for status, stage in EVENT_STAGE.items():
        cond = col == F.lit(status)
        expr = F.when(cond, F.lit(stage)) if expr is None else expr.when(cond, F.lit(stage))
    return expr
