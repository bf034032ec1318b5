"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.llm.tables import staged


def connected_components(links: DataFrame, seed: int = 17) -> DataFrame:
    """Every linked node with the label of its component: columns ``node`` and ``component``.

    ``links`` has two long columns ``a`` and ``b``. Each step moves every node to its smallest
    neighbour (or itself) in an order that changes from step to step, replaces the links by links
    between those targets, and drops duplicates and loops. Connected nodes stay connected, and a
    constant share of the nodes disappears, so a chain or a star of any size needs a number of
    steps that grows with the logarithm of its size. Only aggregations and equality joins run;
    no component is ever gathered in one place. Nodes without links are not returned.
    """
    order = random.Random(seed)
    links = staged(_tidy(links.select("a", "b")), "links")
    moves = []
    while not links.isEmpty():
        salt = F.lit(order.getrandbits(63)).cast("long")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = staged(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.col("b").bitwiseXOR(salt)).alias("_nearest"))
            .select(
                "node",
                F.least("_nearest", F.col("node").bitwiseXOR(salt)).bitwiseXOR(salt).alias("target"),
            ),
            "moves",
        )
        moves.append(move)
        to_a = move.select(F.col("node").alias("a"), F.col("target").alias("_a"))
        to_b = move.select(F.col("node").alias("b"), F.col("target").alias("_b"))
        moved = links.join(to_a, "a").join(to_b, "b")
        links = staged(_tidy(moved.select(F.col("_a").alias("a"), F.col("_b").alias("b"))), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = moves[0].withColumnRenamed("target", "component")
    for move in moves[1:]:
        labels = labels.join(
            move.select(F.col("node").alias("component"), "target"), "component", "left"
        ).select("node", F.coalesce("target", "component").alias("component"))
    return labels


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first, without loops."""
    return (
        links.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
