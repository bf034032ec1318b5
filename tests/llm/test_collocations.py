import random
import re
from collections import Counter

import pytest

from courierlake.llm import collocations as c

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_count, top):
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    result = []
    for lang, f in counts.items():
        found = []
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in phrases.items():
            cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            inside = any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in phrases.items()
            )
            if not inside:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("top", [5, 2000])
def test_collocations_match_direct_count(spark, documents, top):
    rng = random.Random(3)
    words = "red Green blue É é  x new york city in of\x00 12".split(" ")
    draw = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(n))
    rows = [(i, draw(rng.randrange(60)) + rng.choice(["New  York city", "in of 12 red"]), rng.choice(["en", "de", None])) for i in range(400)]
    rows += [(900, None, "en"), (901, "", "fr"), (902, "a b", "fr"), (903, " ,. ", None)]
    got = c.collocations(documents(rows).withColumnRenamed("source", "phrase"), top=top).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, 30, top)


def test_long_texts_are_cut_between_words(spark, documents, monkeypatch):
    text = ("one two  three four\tfive six. seven eight\nnine " * 50 + "x" * 90 + " end").encode().translate(c.BYTES)
    whole, cut = c.block_of([(text, 0)], [7], {}, 1), None
    for size in (1, 5, 17, 60, 300):
        cut = c.block_of(list(c.parts(text, size)), [7] * len(list(c.parts(text, size))), {}, 1)
        for words in range(1, 5):
            assert Counter(whole.phrases(words)[1][0].tolist()) == Counter(cut.phrases(words)[1][0].tolist())


def test_empty_table(spark, documents):
    assert c.collocations(documents([])).count() == 0
    assert c.collocations(documents([(1, None)])).count() == 0
