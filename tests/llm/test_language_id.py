import random

from courierlake.llm import language_id as g

# Made-up languages: words over different letters, with some letters in common.
ALPHABETS = {"aa": "abcdeiou", "bb": "klmnoiuep", "cc": "xyzéàoie"}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choice(ALPHABETS[lang]) for _ in range(rng.randrange(2, 8))) for _ in range(words))


def test_unseen_texts_are_recognised(documents):
    rng = random.Random(6)
    rows = [(i, made_up(rng, lang, rng.randrange(3, 200)), lang) for i, lang in enumerate(list(ALPHABETS) * 150)]
    docs = documents(rows)
    net = g.fit(docs.filter("doc_id % 5 <> 1"))
    tested = g.identify(docs.filter("doc_id % 5 = 1").select("doc_id", "lang", "text"), net).collect()
    assert len(tested) == 90
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in tested)
    odd = documents([(1, None), (2, ""), (3, "123 !?"), (4, made_up(rng, "aa", 60_000)), (None, "ab")])
    got = {r.doc_id: (r.lang_pred, r.score) for r in g.identify(odd.select("doc_id", "text"), net).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] == "aa" and got[None][0] in ALPHABETS


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "words without a language"), (2, None, "aa")])
    net = g.fit(docs)
    assert net is None
    assert {r.lang_pred for r in g.identify(docs.select("doc_id", "text"), net).collect()} == {"und"}
    named_alike = docs.selectExpr("doc_id", "text", "'old' AS score", "1 AS lang_pred")
    assert {r.score for r in g.identify(named_alike, net).collect()} == {0.0}
    assert g.identify(documents([]).select("doc_id", "text"), net).count() == 0
