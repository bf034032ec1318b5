"""Mix documents of several sources so that each source gets its share of the words.

Targets: the sources share a total (a multiple of all words) by weight. No source may be repeated
more than a fixed number of times; what exceeds that goes to the others by weight.

Selection: every document gets a hash-random key, which puts the documents of each source in a
random but repeatable order. A running total of words along this order, cut at the source's target,
decides what is taken. A target above the source's size takes the whole source again from its start.
The document at the cut is taken in part, so every source meets its target to the word.

The running total is distributed: keys fall into equal ranges, the totals of the ranges are summed
first, and the documents of one range are sorted on their own. A source with most of the rows is
therefore spread over as many tasks as there are ranges. All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.tables import WORD, read_table, staged, text_or_empty, words_of

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
# Ranges of random keys per source; each range of a source is sorted by one task.
KEY_RANGES = 4096


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of every source.

    ``sizes`` has ``source`` and ``source_size``. Sources are ordered by code point, null last, and take
    the weights in turn. Sharing the excess again and again ends with one common number of words
    per unit of weight, at which the sources below their limit fill the total. Sorted by the level
    at which each source reaches its limit, that number follows from two running sums.
    """
    turn = F.expr("row_number() OVER (ORDER BY source ASC NULLS LAST) - 1") % len(weights)
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_epochs))).alias("limit"),
    ).withColumn("full_at", F.col("limit") / F.col("weight"))
    before = "OVER (ORDER BY full_at, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    levels = weighted.select(
        "*",
        F.expr(f"coalesce(sum(limit) {before}, 0D)").alias("filled"),
        F.expr(f"sum(weight) OVER () - coalesce(sum(weight) {before}, 0D)").alias("open_weight"),
        (F.expr("sum(source_size) OVER ()") * F.lit(float(total_share))).alias("total"),
    ).withColumn("level", (F.col("total") - F.col("filled")) / F.col("open_weight"))
    common = F.expr("max(CASE WHEN level <= full_at THEN level END) OVER ()")
    return levels.withColumn("common", common).select(
        "source",
        "source_size",
        F.least("limit", F.coalesce(F.col("weight") * F.col("common"), "limit")).alias("target"),
    )


def running_totals(rows: DataFrame, group: str, key: str, size: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``size`` of all earlier rows of the group.

    ``key`` is a non-negative random 63-bit number that orders the rows of a group. Rows with equal
    keys are ordered by ``doc_id``, then by size.
    """
    ranged = rows.withColumn("_range", F.shiftright(key, 63 - (KEY_RANGES.bit_length() - 1)))
    sums = (
        ranged.groupBy(group, "_range")
        .agg(F.sum(size).alias("_sum"))
        .select(
            F.col(group).alias("_of"),
            F.col("_range").alias("_in"),
            F.expr(f"sum(_sum) OVER (PARTITION BY {group} ORDER BY _range) - _sum").alias("_offset"),
        )
    )
    inside = F.expr(
        f"sum({size}) OVER (PARTITION BY {group}, _range ORDER BY {key}, doc_id, {size}"
        f" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - {size}"
    )
    return (
        ranged.withColumn("_inside", inside)
        .join(sums, F.col(group).eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_in")))
        .withColumn("before", F.col("_offset") + F.col("_inside"))
        .drop("_range", "_of", "_in", "_offset", "_inside")
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """What the mix takes of every document.

    One row per document: ``doc_id``, ``size`` (words; null texts have none), ``source_size``, ``target`` (words
    wanted of its source), ``taken`` (words taken, repeats counted) and ``source``.
    Documents without a source form a source of their own. Empty documents are never taken.
    The result depends only on the rows and ``seed``; with equal ids, which of two equal rows is
    taken makes no difference.
    """
    sized = staged(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).cast("string").alias("source"),
            F.size(words_of(text_or_empty(text), WORD)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    targets = staged(
        source_targets(
            sized.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights,
            total_share,
            max_epochs,
        ).withColumnRenamed("source", "_source"),
        "source-targets",
    )
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)
    placed = running_totals(sized.withColumn("_key", key), "source", "_key", "size")
    budget = F.floor("target")
    rest = F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0)
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    partly = F.least(F.col("size"), F.greatest(F.lit(0).cast("long"), rest - F.col("before")))
    return placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + partly).cast("long").alias("taken"),
        "source",
    )


def mixed_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, columns unchanged.

    Documents are not cut: the one at a source's cut is kept whole, so a source exceeds its target by
    less than one document.
    """
    taken = (
        mix_sources(docs, doc_id, text, source)
        .filter("taken > 0")
        .groupBy(F.col("doc_id").alias("_taken_id"))
        .agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
    )
    return (
        docs.join(taken, docs[doc_id] == taken["_taken_id"])
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .select(*(docs[c] for c in docs.columns))
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a weighted mix of all sources takes of every document of the corpus."""
    return mix_sources(read_table(spark, root, "documents"))
