import hashlib
import random
import re

from pyspark.sql import functions as F

from courierlake.llm import phrase_index as p

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(text, items):
    words, hit, found = terms(text), set(), set()
    for item, body in items:
        own = terms(body)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def test_contamination_matches_direct_search(spark, documents):
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choice("a B c É d1 ee, f.".split()) for _ in range(n))
    items = [(i, draw(rng.choice([1, 4, 10, 12, 25]))) for i in range(12)] + [(98, None), (99, "..."), (12, "a a a")]
    rows = [(i, " ".join([draw(8), rng.choice(items)[1] or "", draw(9)])) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "A a A a a")]
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    got = p.contamination(documents(rows).withColumn("item_id", F.lit(0)), table).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for row in got:
        assert tuple(row)[1:6] == expected(texts[row.doc_id], items), texts[row.doc_id]


def test_proximity_allows_words_between(spark, documents):
    docs = documents([(1, "red green very blue"), (2, "red green blue"), (3, "red far far far green blue")])
    windows = spark.createDataFrame([(1, ["red", "green", "blue"])], "window_id long, window array<string>")
    exact = {r.doc_id for r in p.window_matches(docs, windows).collect()}
    near = {r.doc_id for r in p.window_matches(docs, windows, slack=1).collect()}
    assert exact == {2} and near == {1, 2}


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    docs = documents([(1, "a b"), (2, None)])
    assert {r.contaminated for r in p.contamination(docs, nothing).collect()} == {False}
    assert p.without_contamination(docs, nothing).columns == docs.columns
    assert p.contamination(documents([]), nothing).count() == 0
