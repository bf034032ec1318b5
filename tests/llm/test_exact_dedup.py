import hashlib
import random
import re
from collections import defaultdict

import pytest

from courierlake.llm import exact_dedup as e


def evened(text):
    return re.sub("[ \t-\r]+", " ", text or "")


@pytest.mark.parametrize("max_bits", [e.MAX_BITS, 1 << 15])
def test_copies_match_direct_grouping(spark, documents, max_bits):
    rng = random.Random(5)
    rows = [(i, rng.choice(["", " ", "\n\t", "a b", "a\tb", "a  b ", "A b", "a b", "é", None])) for i in range(300)]
    rows += [(1000 + i, f"unique text {i}") for i in range(4000)] + [(9000 + i, "x " * 30_000) for i in range(3)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[evened(text)].append(i)
    got = {r.doc_id: r for r in e.copies(documents(rows), max_bits=max_bits).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        same, r = groups[evened(text)], got[i]
        digest = hashlib.sha256(evened(text).encode()).hexdigest()
        assert tuple(r) == (i, min(same), len(same), i == min(same), digest)


def test_rows_without_or_with_equal_ids(spark, documents):
    docs = documents([(None, "a"), (None, "a"), (None, "b"), (2, "b"), (7, "c"), (7, "c"), (7, "d")])
    left = e.without_copies(docs.withColumnRenamed("lang", "kept").withColumnRenamed("source", "digest"))
    assert left.columns == ["doc_id", "text", "kept", "digest", "n_chars"]
    assert sorted((r.text, r.doc_id) for r in left.collect()) == [("a", None), ("b", 2), ("c", 7), ("d", 7)]


def test_unique_rows_are_not_shuffled_and_filter_is_small(spark, documents):
    slots = spark.range(100_000).selectExpr("id AS slot").union(spark.range(50).selectExpr("id * 1000 AS slot"))
    bitmaps = e.repeat_filter(slots)
    marked = e.possibly_repeated(slots, bitmaps)
    assert marked.filter("repeated").count() == 100
    assert bitmaps.count() <= 4


def test_empty_table(spark, documents):
    assert e.copies(documents([])).count() == 0
