"""Count the tokens of whole texts under a byte-level BPE vocabulary, many words at once.

Byte-pair encoding repeatedly joins the adjacent pair of symbols with the lowest rank. Here the
words of a batch lie side by side in one flat numpy array of symbols. Every step looks up the ranks
of all adjacent pairs, finds the lowest in each word, joins all its occurrences in all words at the
same time, and drops the words that are finished. The symbols that survive are the tokens. The
number of steps depends on the longest chain of merges, not on the number of words.

Natural text repeats its words, so each Python worker remembers the counts of words it has seen, up
to a fixed number. Texts are cut at spaces for that; a cut never changes the result, see ``pieces``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courierlake.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# What a Python worker remembers: so many words, with so many characters in all. Longer pieces of text,
# such as long runs without a space, are counted and forgotten.
REMEMBERED_WORDS = 400_000
REMEMBERED_CHARS = 8_000_000
LONG_PIECE = 60
# Characters of text worked on at once.
BLOCK_CHARS = 2_000_000

_SPACE_INSIDE_BLANKS = re.compile(r"\s (?!\S)")
_WORD_SPACE = re.compile(r" (?=\S)")
_NONE = np.int64(1) << 40


def vocabulary_path(name: str = VOCABULARY) -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """Cut a text before its spaces into pieces that can be encoded one by one.

    Byte-level vocabularies start a new word at a space after any other character, and let a
    run of blanks end one character before the next word. So every space before a word starts a piece, and
    the other blanks of a run stay with the piece before.
    """
    if not text:
        return []
    first, *rest = _WORD_SPACE.split(text) if _SPACE_INSIDE_BLANKS.search(text) else text.split(" ")
    spaced = [" " + piece for piece in rest]
    return [first, *spaced] if first else spaced


class PairRanks:
    """Rank and result of every merge, looked up for whole arrays of symbol pairs."""

    BITS = 18
    MIX = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, merges: list, vocabulary: dict[str, int]) -> None:
        while (1 << self.BITS) < 4 * len(merges):
            self.BITS += 1
        size = 1 << self.BITS
        self.keys = np.full(size, -1, np.int64)
        self.ranks = np.full(size, _NONE, np.int64)
        self.joined = np.zeros(size, np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        for rank, (key, at) in enumerate(zip((left << 32) | right, self._slot((left << 32) | right))):
            while self.keys[at] >= 0:
                at = (at + 1) % size
            self.keys[at], self.ranks[at] = key, rank
            self.joined[at] = vocabulary["".join(pairs[rank])]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * self.MIX) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The table slot of each pair; slots of unknown pairs are empty."""
        keys = (left << 32) | right
        slots = self._slot(keys)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            held = self.keys[slots[open_]]
            open_ = open_[(held != keys[open_]) & (held >= 0)]
        return slots


def merged_lengths(symbols: np.ndarray, lengths: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """Number of symbols left in each sequence after all merges.

    ``symbols`` holds the sequences one after another, ``lengths`` (all above zero) their sizes.
    """
    result = lengths.copy()
    active = np.arange(len(lengths))
    while len(active):
        starts = np.cumsum(lengths) - lengths
        slots = ranks.find(symbols[:-1], symbols[1:])
        rank = np.append(ranks.ranks[slots], _NONE)
        rank[starts + lengths - 1] = _NONE
        lowest = np.minimum.reduceat(rank, starts)
        of = np.repeat(np.arange(len(lengths)), lengths)
        at = np.flatnonzero((rank == lowest[of]) & (rank < _NONE))
        # In a run such as "aaaa" the pairs overlap: join the first, third, fifth ... of the run.
        if len(at):
            fresh = np.append(True, np.diff(at) != 1)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = ranks.joined[slots[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        lengths = lengths - np.bincount(of[at], minlength=len(lengths))
        result[active] = lengths
        going = (lowest < _NONE) & (lengths > 1)
        keep &= going[of]
        symbols, lengths, active = symbols[keep], lengths[going], active[going]
    return result


class TokenCounter:
    """Counts tokens of texts for one vocabulary file and remembers words across batches."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        vocabulary = model["model"]["vocab"]
        self.split_words = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.ranks = PairRanks(model["model"]["merges"], vocabulary)
        # Words arrive in an alphabet that writes each byte as one character.
        self.symbol = np.zeros(1 + max(ord(c) for c in vocabulary if len(c) == 1), np.int64)
        for character, number in vocabulary.items():
            if len(character) == 1:
                self.symbol[ord(character)] = number
        special = [token["content"] for token in model["added_tokens"] if token["special"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, int] = {}
        self.chars = 0

    def _learn(self, new: list[str]) -> None:
        words: dict[str, int] = {}
        parts = [[words.setdefault(w, len(words)) for w, _ in self.split_words(piece)] for piece in new]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        counts = merged_lengths(self.symbol[letters], lengths, self.ranks).tolist()
        self.known.update((piece, sum(counts[w] for w in own)) for piece, own in zip(new, parts))

    def _count_block(self, texts: list[str]) -> list[int]:
        cut, specials = [], []
        for text in texts:
            parts = self.special.split(text) if self.special.search(text) else [text]
            cut.append([piece for part in parts for piece in pieces(part)])
            specials.append(len(parts) - 1)
        new = {piece for own in cut for piece in own if piece not in self.known}
        if len(self.known) + len(new) > REMEMBERED_WORDS or self.chars > REMEMBERED_CHARS:
            self.known, self.chars = {}, 0
            new = {piece for own in cut for piece in own}
        if new:
            self._learn(list(new))
        known = self.known.__getitem__
        counts = [sum(map(known, own)) + n for own, n in zip(cut, specials)]
        for piece in new:
            if len(piece) > LONG_PIECE:
                del self.known[piece]
            else:
                self.chars += len(piece)
        return counts

    def count(self, texts: Iterator[str | None]) -> list[int]:
        """Tokens per text; null and empty texts have none."""
        counts: list[int] = []
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                counts += self._count_block(block)
                block, size = [], 0
        return counts + self._count_block(block)


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, kept for the life of the Python worker."""
    return TokenCounter(path)


def count_tokens(
    docs: DataFrame,
    vocabulary: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Special tokens are not added, but a special token written out in a text counts as one token, as
    the vocabulary's library does by default. ``vocabulary`` is the path of the tokenizer file on the
    executors; by default it lies in the folder that TOKENIZER_DIR names there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary or vocabulary_path())
        for batch in batches:
            counts = pa.array(counter.count(t.as_py() for t in batch.column(2)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), counts], ["doc_id", "n_bytes", "n_tokens"]
            )

    sized = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text).cast("string").alias("text"),
    )
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document of the corpus."""
    return count_tokens(read_table(spark, root, "documents"))
