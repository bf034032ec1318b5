"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_all(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per key; null keys form one group.

    With ``order_by`` the first row in that order is kept, and the remaining columns break ties
    (ascending, nulls last) so the result is repeatable. ``row_number() == 1`` is planned with a
    partial group limit before the shuffle.
    """
    order = list(order_by or [])
    rest = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *asc_all(rest))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def exact_copies(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group: ``rows`` minus the number of distinct whole rows (the extra exact copies)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*group_cols).agg((F.sum("_n") - F.count(F.lit(1))).alias("exact_copies"))


def project_known_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order; drop the rest."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def exclude_test_orders(df: DataFrame, status_col: str = "status") -> DataFrame:
    """Drop orders whose status, trimmed and lower-cased, is ``test``; a null status goes too."""
    from courierlake.functions.text import is_test_status

    return df.filter(F.col(status_col).isNotNull() & ~is_test_status(status_col))


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` when given (a per-partition top-k, then a merge)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def stage_row_counts(spark, stages: dict[str, DataFrame]) -> DataFrame:
    """``stage, rows`` for named DataFrames, one count job each (use the counts of written
    tables where a stage is written anyway)."""
    return spark.createDataFrame([(name, int(df.count())) for name, df in stages.items()], "stage string, rows bigint")
