"""Quality rules whose cutoffs come from labelled documents with a guaranteed error rate.

Every document is measured (words, symbols, repeated lines, repeated phrases, capitals). Fixed base
rules reject texts that are too short or mostly repetition. Each further rule rejects a document
when one measure exceeds a cutoff. The cutoffs are not guessed: the labelled good documents that they
would reject are counted per stratum (language), and an exact binomial test decides whether the true
share of wrongly rejected good documents is below the allowed one.

All rules are tested together, against the whole allowed share, on a fixed ladder of cutoffs from lax
to strict. The first step that fails ends the climb, so the steps need no correction for their number,
and the error is divided only among the strata. With four languages, 88 good documents are enough.

In some languages one measure does not fit (words are not separated, or very long) and would hold all
rules back. A tenth of the error therefore goes to separate tests, in which each rule has its own part
of the allowed share. A stratum uses whichever of the two ways leads to stricter cutoffs. With
probability of at least ``1 - confidence_error`` no stratum loses more than ``false_rejection`` of its
good documents.

Everything runs as DataFrame expressions. Measuring is a projection of the scan; the only
shuffles carry one row of numbers per labelled document and a few counts per stratum.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.tables import WORD, read_table, staged, text_or_empty, words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FALSE_REJECTION = 0.05
CONFIDENCE_ERROR = 0.05
# Part of the error that goes to the tests of all rules together; the rest is for separate tests.
TOGETHER = 0.9

# Candidate cutoffs per measure, fixed before any label is seen. A document fails above the cutoff.
CUTOFF_GRID = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8, 1.0, 1.5, 2.0],
    "dup_line_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8],
    "repeat_word_share": [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45],
    "chars_per_word": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0, 50.0],
    "capital_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8],
}


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *CUTOFF_GRID, "base_failed")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus one number per measure.

    Null and empty texts have zero words. A repeated row is measured like any other.
    ``n_repeat_words`` counts words inside three-word windows that occur at least twice in the
    text: window hashes are sorted with their positions, and neighbours with equal hashes mark
    the repeated windows. Most texts have none, which a distinct count finds cheaply.
    Columns of ``docs`` that have the name of a measure are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, *MEASURES)]
    body = docs.select(*kept, text_or_empty(text).alias("_text")).select(
        *kept, "_text", words_of(F.col("_text")).alias("_words")
    )
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))
    windows = F.when(
        F.size("_words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("_words") - 3),
            lambda i: F.xxhash64(
                F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)
            ),
        ),
    )
    numbers = body.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _characters("_text", r"[#*$%&|<>]+").alias("n_symbols"),
        _characters("_text", r"\p{Lu}+").alias("_capitals"),
        lines.alias("_lines"),
        windows.alias("_windows"),
    ).select(
        *kept,
        "n_words",
        "word_chars",
        "n_symbols",
        "_capitals",
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("_sorted"),
    )
    same = lambda x, j: F.get("_sorted", j)["h"] == x["h"]
    starts = F.sort_array(
        F.transform(
            F.filter(
                "_sorted",
                lambda x, j: F.coalesce(same(x, j - 1), F.lit(False))
                | F.coalesce(same(x, j + 1), F.lit(False)),
            ),
            lambda x: x["i"],
        )
    )
    covered = F.aggregate(
        F.transform(
            "_starts", lambda p, j: F.least(F.lit(3), F.coalesce(F.get("_starts", j + 1) - p, F.lit(3)))
        ),
        F.lit(0),
        lambda total, n: total + n,
    )
    return (
        numbers.withColumn("_starts", starts)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .select(
            *kept,
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            F.try_divide("n_symbols", "n_words").alias("symbols_per_word"),
            F.try_divide("n_dup_lines", "_n_lines").alias("dup_line_share"),
            F.try_divide("n_repeat_words", "n_words").alias("repeat_word_share"),
            F.try_divide("word_chars", "n_words").alias("chars_per_word"),
            F.try_divide("_capitals", "word_chars").alias("capital_share"),
            (
                (F.col("n_words") < MIN_WORDS)
                | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
            ).alias("base_failed"),
        )
    )


def _characters(text: str, runs: str) -> Column:
    """Number of characters in runs matching a pattern."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, runs, ""))).cast("long")


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Exact P(X <= successes) of a binomial variable, summed in logarithms.

    Counts at or above the expected value can never show a rate below ``rate``; they return 1
    without summing.
    """
    odds = math.log(rate) - math.log1p(-rate)
    first = trials * math.log1p(-rate)

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((trials - i + 1) / i) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    summed = F.aggregate(
        F.when(successes >= 1, F.sequence(F.lit(1).cast("long"), successes)).otherwise(
            F.array().cast("array<bigint>")
        ),
        F.struct(first.alias("term"), first.alias("total")),
        add,
        lambda state: F.exp(state["total"]),
    )
    return F.when(successes >= trials * rate, F.lit(1.0)).otherwise(summed)


def choose_cutoffs(
    labelled: DataFrame,
    stratum: str,
    false_rejection: float = FALSE_REJECTION,
    confidence_error: float = CONFIDENCE_ERROR,
) -> DataFrame:
    """Per stratum the strictest safe cutoff of every measure, or null where none is safe.

    ``labelled`` holds the measures of known good documents. An empty table gives no rows, and
    then no rule is active.
    """
    ladder = range(max(map(len, CUTOFF_GRID.values())))
    rejected_at = lambda step: reduce(
        or_, (F.col(rule) > grid[min(step, len(grid) - 1)] for rule, grid in CUTOFF_GRID.items())
    )
    strata = staged(
        labelled.groupBy(stratum).agg(
            F.count(F.lit(1)).alias("_good"),
            *(F.count_if(rejected_at(step)).alias(f"together_{step}") for step in ladder),
            *(
                F.count_if(F.col(rule) > cut).alias(f"{rule}_{i}")
                for rule, grid in CUTOFF_GRID.items()
                for i, cut in enumerate(grid)
            ),
        ),
        "calibration-counts",
    )
    error = confidence_error / max(1, strata.count())

    def strictest(name: str, steps: range, rate: float, allowed: float) -> Column:
        """The strictest step that passes. Stricter ones reject more, so all laxer steps pass too."""
        passes = lambda step: binomial_tail(F.col(f"{name}_{step}"), F.col("_good"), rate) <= allowed
        return F.least(F.lit(None).cast("int"), *(F.when(passes(step), F.lit(step)) for step in steps))

    rules = len(CUTOFF_GRID)
    steps = strata.select(
        stratum,
        strictest("together", ladder, false_rejection, TOGETHER * error).alias("_together"),
        *(
            strictest(rule, range(len(grid)), false_rejection / rules, (1 - TOGETHER) * error / rules).alias(rule)
            for rule, grid in CUTOFF_GRID.items()
        ),
    )
    shared = {
        rule: F.when(F.col("_together").isNotNull(), F.least("_together", F.lit(len(grid) - 1)))
        for rule, grid in CUTOFF_GRID.items()
    }
    # How far a way climbs: the steps of all rules, counted from no cutoff.
    climbed = lambda at: sum(
        F.when(at[rule].isNull(), 0).otherwise(len(grid) - at[rule]) for rule, grid in CUTOFF_GRID.items()
    )
    alone = {rule: F.col(rule) for rule in CUTOFF_GRID}
    chosen = steps.withColumn("_joined", climbed(shared) >= climbed(alone))
    return chosen.select(
        stratum,
        *(
            F.get(F.array(*map(F.lit, grid)), F.when(F.col("_joined"), shared[rule]).otherwise(alone[rule])).alias(
                f"max_{rule}"
            )
            for rule, grid in CUTOFF_GRID.items()
        ),
    )


def judge(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    false_rejection: float = FALSE_REJECTION,
    confidence_error: float = CONFIDENCE_ERROR,
) -> DataFrame:
    """Measures and verdict of every document: its id, the measures, ``base_failed`` and ``kept``.

    ``labels`` names documents of known quality (``quality`` 1 is good); good documents that pass
    the base rules calibrate the cutoffs. Documents without a stratum form a stratum of their own.
    Labels that are null, or name unknown documents, are ignored. A document id that occurs in
    several rows gives one verdict per row.
    """
    measured = staged(
        measure(docs.select(F.col(doc_id), F.col(stratum).alias("_stratum"), F.col(text)), text),
        "document-measures",
    )
    good = labels.filter(F.col("quality") == 1).select(F.col("doc_id").alias(doc_id)).distinct()
    cutoffs = choose_cutoffs(
        measured.filter(~F.col("base_failed")).join(good, doc_id, "left_semi"),
        "_stratum",
        false_rejection,
        confidence_error,
    ).withColumnRenamed("_stratum", "_of")
    exceeds = F.lit(False)
    for rule in CUTOFF_GRID:
        exceeds = exceeds | F.coalesce(F.col(rule) > F.col(f"max_{rule}"), F.lit(False))
    return measured.join(cutoffs, F.col("_stratum").eqNullSafe(F.col("_of")), "left").select(
        doc_id,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~exceeds).alias("kept"),
        *CUTOFF_GRID,
    )


def good_documents(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang"
) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, columns unchanged."""
    rejected = (
        judge(docs, labels, doc_id, text, stratum)
        .filter("NOT kept")
        .select(F.col(doc_id).alias("_rejected_id"))
    )
    return docs.join(rejected, docs[doc_id].eqNullSafe(rejected["_rejected_id"]), "left_anti")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document of the corpus."""
    return judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
