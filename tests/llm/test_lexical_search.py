import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from courierlake.llm import lexical_search as s

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def expected(docs, items, top):
    docs = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, length = len(docs), sum(sum(c.values()) for _, c in docs)
    holders = Counter(t for _, c in docs for t in c)
    queries = {}
    for i, t in items:
        queries.setdefault(i, set()).update(terms(t))
    result = []
    for item, words in queries.items():
        scores = []
        for i, c in docs:
            m, total = 100 - 50 + 50 * sum(c.values()) * n_docs // length, 0
            for t in words & set(c):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                total += w * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
            if total > 0:
                scores.append((-total, i))
        result += [(item, rank, i, -total) for rank, (total, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("top, at_once", [(7, 500), (50, 4)])
def test_search_matches_scoring_every_pair(spark, documents, monkeypatch, top, at_once):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(120)] + ["É", "é", "The", "the"]
    draw = lambda n: rng.choice([" ", "-", "\x00"]).join(rng.choices(words, range(len(words), 0, -1), k=n))
    docs = [(i, draw(rng.choice([1, 5, 30, 200]))) for i in range(500)] + [(2000 + i, "w90 w91 w92") for i in range(120)]
    docs += [(900, None), (901, ""), (902, "w3 " * 40_000)]
    items = [(i, draw(12)) for i in range(15)] + [(98, None), (99, "zzz"), (3, "w99 W99"), (50, "w91 w92")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = s.best_documents(documents(docs), table, top=top, at_once=at_once).collect()
    assert sorted(tuple(r) for r in got) == expected(docs, items, top)


def test_bounds_prune_similar_documents_and_lose_nothing():
    rng = np.random.default_rng(1)
    kinds = [np.unique(rng.integers(50 * (i % 8), 50 * (i % 8) + 50, 6)) for i in range(40)]
    rows = [kinds[i % 40] for i in range(2000)]
    starts = np.cumsum([0] + [len(r) for r in rows])
    values = rng.integers(10**10, 10**10 + 10**9, starts[-1])
    vectors = s.Vectors(starts, np.concatenate(rows), values, 400)
    used = np.zeros((400, 8))
    for query in range(8):
        used[50 * query : 50 * query + 9, query] = 1
    best = s.Best(8, 10)
    scored = s.search(vectors, np.arange(2000), used, best)
    dense = np.zeros((2000, 400))
    dense[vectors.rows, vectors.terms] = values
    for query in range(8):
        want = sorted(((-score, i) for i, score in enumerate(dense @ used[:, query]) if score > 0))[:10]
        got = [(-c, b) for a, b, c in zip(*best.settle()) if a == query]
        assert got == want
    assert scored < 2000 * 8 / 2


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    item = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert s.best_documents(documents([(1, "a")]), nothing).count() == 0
    assert s.best_documents(documents([]), item).count() == 0
    assert s.best_documents(documents([(1, None)]), item).count() == 0
