import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courierlake.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c a b c",
    "a a a a a",
    "line\nline\n\n \nline ",
    "é|ü <x> ## y z",
    "w " * 3000 + "end",
    "a b c d a b c e\n" * 5,
]


def test_measures_match_direct_counting(documents):
    rows = q.measure(documents(list(enumerate(ODD_TEXTS))).withColumn("n_words", F.lit("old"))).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == measures(ODD_TEXTS[row.doc_id]), ODD_TEXTS[row.doc_id]


@pytest.mark.parametrize("trials, rate", [(40, 0.1), (900, 0.01), (3000, 0.05)])
def test_binomial_tail_is_exact(spark, trials, rate):
    rows = spark.range(0, int(trials * rate)).select(
        "id", q.binomial_tail(F.col("id"), F.lit(trials).cast("long"), rate).alias("tail")
    )
    for row in rows.collect():
        exact = math.fsum(math.comb(trials, i) * rate**i * (1 - rate) ** (trials - i) for i in range(row.id + 1))
        assert row.tail == pytest.approx(exact, rel=1e-8)


def test_cutoffs_reject_bad_documents_and_few_good_ones(spark, documents):
    clean = " ".join(f"word{i}" for i in range(60))
    noisy = " ".join(f"word{i}###" for i in range(60))
    good = [(i, clean + f" n{i}", "en") for i in range(1500)]
    bad = [(10_000 + i, noisy + f" n{i}", "en") for i in range(40)]
    few = [(20_000 + i, noisy, "de") for i in range(5)]
    labels = spark.createDataFrame([(i, 1) for i, *_ in good], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in q.judge(documents(good + bad + few), labels).collect()}
    assert all(kept[i] for i, *_ in good)
    assert not any(kept[i] for i, *_ in bad)
    # A language without enough labelled documents has no active rule.
    assert all(kept[i] for i, *_ in few)


def test_ninety_good_documents_of_a_language_are_enough(spark, documents):
    clean = " ".join(f"word{i}" for i in range(60))
    noisy = " ".join(f"word{i}###" for i in range(60))
    languages = ["de", "en", "es", "fr"]
    good = [(1000 * k + i, clean + f" n{i}", lang) for k, lang in enumerate(languages) for i in range(90)]
    bad = [(10_000 + k, noisy, lang) for k, lang in enumerate(languages)]
    labels = spark.createDataFrame([(i, 1) for i, *_ in good], "doc_id long, quality int")
    kept = {r.doc_id for r in q.judge(documents(good + bad), labels).collect() if r.kept}
    assert kept == {i for i, *_ in good}


def test_a_measure_that_does_not_fit_a_language_leaves_the_other_rules_active(spark):
    measured = spark.range(1500).select(F.lit("th").alias("lang"), *(F.lit(0.0).alias(m) for m in q.CUTOFF_GRID))
    (row,) = q.choose_cutoffs(measured.withColumn("chars_per_word", F.lit(300.0)), "lang").collect()
    assert row.max_chars_per_word is None
    assert row.max_symbols_per_word == q.CUTOFF_GRID["symbols_per_word"][0]


def test_empty_tables_and_extra_columns(spark, documents):
    labels = spark.createDataFrame([(None, 1), (7, None)], "doc_id long, quality int")
    assert q.judge(documents([]), labels).count() == 0
    docs = documents([(1, "w " * 10), (None, None)]).withColumn("kept", F.lit("x")).withColumn("n_words", F.lit(1))
    assert {(r.doc_id, r.kept) for r in q.judge(docs, labels).collect()} == {(1, False), (None, False)}
    left = q.good_documents(docs, labels)
    assert left.columns == docs.columns and left.count() == 0
