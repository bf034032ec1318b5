"""Text clean-up expressions shared by the curation and reporting jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_token(c: Column | str) -> Column:
    """Trim spaces (only spaces; a tab stays) and lower-case, before matching a vocabulary."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def title_case(c: Column | str) -> Column:
    """Trim spaces, then upper-case the first character of every space-separated word and
    lower-case the rest (``coca-COLA zero`` gives ``Coca-cola Zero``)."""
    return F.initcap(F.trim(F.col(c) if isinstance(c, str) else c))


def warehouse_key(c: Column | str) -> Column:
    """Canonical warehouse code: trimmed, lower-cased, with ``_`` turned into ``-``.

    ``' WH_North_01 '`` and ``'wh-north-01'`` give the same key."""
    return F.translate(normalize_token(c), "_", "-")


def is_test_status(c: Column | str) -> Column:
    """True when a raw order status is the test marker (after trimming and lower-casing)."""
    return normalize_token(c) == F.lit("test")
