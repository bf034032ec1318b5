import random

import xxhash
from pyspark.sql import functions as F

from courierlake.llm import simhash_dedup as s
from courierlake.llm.components import connected_components


def slow_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    texts = [None, "", " \t", "One", "one two", "É A b\x0bc", "a b c d e f g " * 50, "x " * 40_000]
    for text in texts:
        got = s.fingerprint(None if text is None else text.encode())
        assert got % (1 << 64) == slow_fingerprint(text)


def test_groups_match_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        base = rng.choice(prints)
        prints.append(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))}))
    prints += [0, 1 << 63, 3]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    monkeypatch.setattr(s, "fingerprints", lambda *_: table)
    got = {r.doc_id: r.component_id for r in s.near_duplicates(table).collect()}
    group = list(range(len(prints)))
    for _ in prints:
        for i, p in enumerate(prints):
            for j in range(i):
                if (p ^ prints[j]).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    assert got == dict(enumerate(group))


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(700)]
    star = [(10_000, 10_001 + i) for i in range(300)]
    links = spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")
    labels = connected_components(links).collect()
    assert len({r.component for r in labels if r.node < 10_000}) == 1
    assert len({r.component for r in labels if r.node >= 10_000}) == 1
    assert len(labels) == 701 + 301


def test_copies_go_and_columns_stay(spark, documents):
    text = "some words that make a sentence long enough to matter here " * 6
    docs = documents([(5, text), (2, text), (9, text + "more"), (3, "quite another thing altogether"), (4, None), (8, "")])
    docs = docs.withColumn("component_id", F.lit("x"))
    kept = s.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {2, 3, 4} <= ids and not ids & {5, 8}
    assert s.near_duplicates(documents([])).count() == 0
