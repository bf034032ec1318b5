import random

import pytest
from tokenizers import Tokenizer

from courierlake.llm import token_counts as t

ODD = [" ", "  ", "\n", " \n", "a", "aaaa", "'s", "'LL", "<|endoftext|>", "<|", "é", "１", "22", "\t", "　", "\xa0"]
ODD += ["!", "!!!", "日本", "\U0001f600", "Ab", "\x1c", "\x85", "ﬁ", "́", "The quick"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(t.vocabulary_path())


def test_counts_match_the_library(spark, documents, library):
    rng = random.Random(4)
    texts = ["".join(rng.choice(ODD) for _ in range(rng.randrange(15))) for _ in range(3000)]
    texts += [None, "", "a" * 50_000, "ab " * 9000, "word\n" * 5000]
    rows = t.count_tokens(documents(list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 1024), text[:50]


def test_forgetting_words_changes_nothing(monkeypatch):
    counter = t.TokenCounter(t.vocabulary_path())
    texts = [f"word{i} and other{i % 7} things" for i in range(300)]
    wanted = counter.count(texts)
    monkeypatch.setattr(t, "REMEMBERED_WORDS", 20)
    monkeypatch.setattr(t, "BLOCK_CHARS", 100)
    assert t.TokenCounter(t.vocabulary_path()).count(texts) == wanted


def test_pieces_rebuild_the_text():
    for text in ["", " ", "a b", " a", "a ", "a  b", "a\n b", "a \n", "a\n \nb"]:
        assert "".join(t.pieces(text)) == text


def test_empty_table(documents):
    assert t.count_tokens(documents([])).count() == 0


def test_memory_stays_small_on_indented_texts(library):
    rng = random.Random(9)
    line = lambda: "    " * rng.randrange(4) + f"value_{rng.randrange(10**9)} = call({rng.random()})  # note"
    texts = ["\n".join(line() for _ in range(60)) for _ in range(200)] + ["x" * 100_000 + str(i) for i in range(3)]
    counter = t.TokenCounter(t.vocabulary_path())
    assert counter.count(texts) == [len(library.encode(text, add_special_tokens=False).ids) for text in texts]
    assert max(map(len, counter.known)) <= t.LONG_PIECE
    assert sum(map(len, counter.known)) == counter.chars <= t.REMEMBERED_CHARS + t.BLOCK_CHARS
