import random

from pyspark.sql import functions as F

from courierlake.llm import repeated_spans as r


def remove_repeats(rows, length=100):
    """Look at every string in order and mark those seen before."""
    seen, result = set(), {}
    for doc, text in sorted(rows):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if (part := body[i : i + length]) in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(part)
        kept = bytes(c for c, g in zip(body, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc] = (len(body), sum(gone), runs, kept)
    return result


def test_removal_matches_direct_search(documents):
    rng = random.Random(8)
    parts = ["".join(rng.choice("ab é") for _ in range(rng.randrange(50, 260))) for _ in range(14)]
    parts += ["a" * 240, "ab" * 130]
    rows = [(i, "".join(rng.choice(parts)[rng.randrange(30) :] for _ in range(rng.randrange(7)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "x" * 99), (903, "x" * 100), (904, "x" * 101)]
    got = r.without_repeats(documents(rows).withColumn("start", F.lit("x"))).collect()
    assert {row.doc_id: tuple(row)[1:] for row in got} == {
        d: (n, gone, runs, bytearray(kept)) for d, (n, gone, runs, kept) in remove_repeats(rows).items()
    }


def test_long_texts_are_cut_across_blocks(documents, monkeypatch):
    rng = random.Random(1)
    text = "".join(chr(97 + rng.randrange(26)) for _ in range(9000))
    monkeypatch.setattr(r, "BLOCK", 2048)
    blocks = list(r.blocks_of(text.encode(), 100))
    assert len(blocks) > 3
    covered = [at + i for at, block in blocks for i in range(len(block) - 99)]
    assert covered == list(range(len(text) - 99))


def test_empty_table(documents):
    assert r.without_repeats(documents([])).count() == 0
