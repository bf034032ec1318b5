"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

**Mining (partition, union, recount).** The corpus is cut into four shards, each spread over many tasks. A phrase
that occurs 30 times in all occurs at least 30/4 times in one of them, so every shard is mined
completely at that lowered support. Whatever is frequent in any shard becomes a candidate, and a last
pass counts all candidates exactly, by their whole text, over the whole corpus.

* Shards are mined by 64-bit phrase hashes, first words and pairs, then longer phrases whose pairs are all
  candidates: no phrase is more frequent than its parts. Equal hashes can only add candidates.
* Candidates travel to the tasks as one bitmap of 16 MB, whatever the size of the corpus. When it fills up,
  more phrases are counted that turn out rare; the result stays the same.
* Texts are split and hashed in numpy, a few megabytes at a time. Longer texts are cut between words, and the
  words before a cut are repeated so that no phrase is lost.

Scores, cuts and contained phrases are joins and aggregations over the frequent phrases alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.tables import read_table, staged, text_or_empty

MAX_WORDS = 4
MIN_COUNT = 30
SHARDS = 4
TOP = 2000
RANKING_PARTS = 128
BITMAP_BITS = 1 << 27
BLOCK_BYTES = 1 << 19
# Phrases that a task adds up before it passes them on.
MAX_WAITING = 600_000
MAX_PHRASES = 100_000
# Text whose phrases are added up at once.
BUCKET_BYTES = 1 << 23

# Lower-case A-Z; the characters .,;:!? and all line breaks end a piece, a tab separates words.
_BYTES = bytearray(range(256))
for _c in range(ord("A"), ord("Z") + 1):
    _BYTES[_c] = _c + 32
for _c in b".,;:!?\n\x0b\x0c\r":
    _BYTES[_c] = 10
_BYTES[9] = 32
BYTES = bytes(_BYTES)

U64 = np.uint64
# Odd multipliers of the two word hashes, with their inverses modulo 2^64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
INVERSES = tuple(pow(base, -1, 1 << 64) for base in BASES)


def parts(text: bytes, size: int = BLOCK_BYTES) -> Iterator[tuple[bytes, int]]:
    """The text in parts of about ``size`` bytes, and how many first words of each part are repeated."""
    begin, context, repeated = 0, b"", 0
    while begin == 0 or begin < len(text):
        end = begin + size
        if end < len(text):
            stops = [at for at in (text.find(b" ", end), text.find(b"\n", end)) if at >= 0]
            end = min(stops, default=len(text))
        part = context + text[begin:end]
        yield part, repeated
        if end >= len(text):
            return
        words = part.rsplit(None, MAX_WORDS - 1)
        context = part[len(words[0]) :] if len(words) == MAX_WORDS else part
        repeated, begin = len(context.split()), end


@dataclass
class Block:
    """The words of some texts: where they are, which text, piece and hash they have."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    piece: np.ndarray
    fresh: np.ndarray
    hashes: list[np.ndarray]

    def phrases(self, size: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """First word and hashes of all phrases of ``size`` words that end in a new word."""
        count = max(len(self.starts) - size + 1, 0)
        inside = (self.piece[:count] == self.piece[size - 1 :]) & self.fresh[size - 1 :]
        first = np.flatnonzero(inside)
        return first, [chained(h, first, size) for h in self.hashes]


def chained(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """One hash per phrase from the hashes of its words."""
    value = words[first]
    for step in range(1, size):
        value = mixed(value * U64(BASES[1]) + words[first + step])
    return value


def mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return value ^ (value >> U64(32))


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2^64."""
    steps = np.full(size, base, U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=U64)


def block_of(texts: list[tuple[bytes, int]], salts: list[int], tables: dict, hashes: int) -> Block:
    """Find and hash the words of prepared texts. Texts with different salts share no hash."""
    data = b"\n".join(text for text, _ in texts) + b"\n"
    chars = np.frombuffer(data, np.uint8)
    blank = (chars == 32) | (chars == 10)
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0] + [len(text) + 1 for text, _ in texts])
    owner = np.searchsorted(begins, starts, "right") - 1
    piece = np.searchsorted(np.flatnonzero(chars == 10), starts)
    fresh = np.ones(len(starts), bool)
    for at, (_, repeated) in enumerate(texts):
        if repeated:
            first = np.searchsorted(starts, begins[at])
            fresh[first : first + repeated] = False
    values = []
    salt = np.array(salts, np.int64).view(U64)[owner]
    for base, inverse in list(zip(BASES, INVERSES))[:hashes]:
        if len(tables.get(base, ())) <= len(data):
            size = max(len(data) + 1, BLOCK_BYTES * 2)
            tables[base], tables[inverse] = powers(base, size), powers(inverse, size)
        sums = np.zeros(len(data) + 1, U64)
        np.cumsum((chars.astype(U64) + U64(1)) * tables[base][: len(data)], out=sums[1:])
        word = (sums[ends] - sums[starts]) * tables[inverse][starts]
        values.append(mixed(word ^ salt))
    return Block(data, starts, ends, owner, piece, fresh, values)


def blocks(batches: Iterator[pa.RecordBatch], hashes: int = 1) -> Iterator[tuple[Block, list[str]]]:
    """Blocks of a few megabytes from batches of ``lang``, ``salt``, ``text``, with the language per text."""
    texts, langs, salts, size, tables = [], [], [], 0, {}
    for batch in batches:
        for lang, salt, text in zip(*batch.columns):
            lang, salt = lang.as_py(), salt.as_py()
            for part, repeated in parts(text.as_py().translate(BYTES)):
                texts.append((part, repeated))
                langs.append(lang)
                salts.append(salt)
                size += len(part) + 1
                if size >= BLOCK_BYTES:
                    yield block_of(texts, salts, tables, hashes), langs
                    texts, langs, salts, size = [], [], [], 0
    if texts:
        yield block_of(texts, salts, tables, hashes), langs


def known(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which keys are in the bitmap."""
    bit = keys & U64(len(bitmap) * 8 - 1)
    return (bitmap[(bit >> U64(3)).astype(np.int64)] >> (bit & U64(7)).astype(np.uint8)) & 1 == 1


def added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    return key[heads], np.add.reduceat(count, heads) if len(heads) else count


def packed(shard: int, keys: np.ndarray, counts: np.ndarray, bucket_bits: int) -> pa.RecordBatch:
    """Sorted keys and their counts as one row per range of keys."""
    buckets = (keys >> U64(64 - bucket_bits)).astype(np.int64)
    heads = np.flatnonzero(np.diff(buckets, prepend=-1))
    ranges = list(zip(heads.tolist(), np.append(heads[1:], len(keys)).tolist()))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(buckets[heads]),
            pa.array([shard] * len(ranges), pa.int32()),
            pa.array([keys[a:b].tobytes() for a, b in ranges], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in ranges], pa.binary()),
        ],
        ["bucket", "shard", "keys", "counts"],
    )


def shard_frequent(
    texts: DataFrame, bitmap, sizes: tuple[int, ...], support: int, bucket_bits: int
) -> DataFrame:
    """Hashes (``key``) of the phrases of given sizes that reach ``support`` in any shard.

    With a bitmap, only phrases whose pairs are all in it are counted. Tasks add up their counts and pass
    them on as arrays, one for each range of hashes; the ranges are then added up one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        keys, counts, waiting = [], [], 0
        for block, _ in blocks(batches):
            found = []
            if bitmap is not None:
                first, (pairs,) = block.phrases(2)
                good = np.zeros(len(block.starts), bool)
                good[first[known(pairs, bitmap.value)]] = True
            for size in sizes:
                first, (hashes,) = block.phrases(size)
                if bitmap is not None:
                    hashes = hashes[np.logical_and.reduce([good[first + step] for step in range(size - 1)])]
                found.append(hashes)
            once, hits = np.unique(np.concatenate(found), return_counts=True)
            keys.append(once)
            counts.append(hits)
            waiting += len(once)
            if waiting > MAX_WAITING:
                key, count = added_up(keys, counts)
                keys, counts, waiting = [key], [count], len(key)
                if waiting > MAX_WAITING // 2:
                    yield packed(shard, key, count, bucket_bits)
                    keys, counts, waiting = [], [], 0
        if waiting:
            yield packed(shard, *added_up(keys, counts), bucket_bits)

    def frequent(rows: pa.Table) -> pa.Table:
        shards, keep = np.asarray(rows["shard"]), []
        keys = [np.frombuffer(value, U64) for value in rows["keys"].to_pylist()]
        counts = [np.frombuffer(value, np.int64) for value in rows["counts"].to_pylist()]
        for shard in np.unique(shards):
            own = np.flatnonzero(shards == shard)
            key, hits = added_up([keys[i] for i in own], [counts[i] for i in own])
            keep.append(key[hits >= support])
        return pa.table({"key": np.unique(np.concatenate(keep)).view(np.int64)})

    ranges = texts.mapInArrow(run, "bucket long, shard int, keys binary, counts binary")
    return ranges.groupBy("bucket").applyInArrow(frequent, "key long")


def bitmap_of(keys: DataFrame):
    """A broadcast bitmap of ``BITMAP_BITS`` bits with one bit set for every key."""
    bit = F.col("key").bitwiseAND(BITMAP_BITS - 1)
    buckets = keys.groupBy(F.shiftright(bit, 15).alias("bucket")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(32767)).alias("bits")
    )
    bitmap = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for row in buckets.toLocalIterator():
        bitmap[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def count_known(texts: DataFrame, bitmap) -> DataFrame:
    """Exact counts ``lang``, ``phrase``, ``words``, ``hits`` of all phrases in the bitmap.

    One row per language with zero ``words`` counts all its words.
    """

    def rows(counts: dict) -> pa.RecordBatch:
        langs, sizes, phrases = zip(*counts)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(langs, pa.string()),
                pa.array(phrases, pa.binary()),
                pa.array(sizes, pa.int32()),
                pa.array(counts.values(), pa.int64()),
            ],
            ["lang", "phrase", "words", "hits"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for block, langs in blocks(batches, hashes=2):
            for lang, total in zip(langs, np.bincount(block.owner[block.fresh], minlength=len(langs)).tolist()):
                counts[lang, 0, b""] += total
            for size in range(1, MAX_WORDS + 1):
                first, (keys, checks) = block.phrases(size)
                keep = known(keys, bitmap.value)
                first, keys, checks = first[keep], keys[keep], checks[keep]
                order = np.argsort(keys)
                keys, checks = keys[order], checks[order]
                changes = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
                heads = np.flatnonzero(np.concatenate([[True], changes])[: len(keys)])
                at = first[order[heads]]
                hits = np.diff(heads, append=len(keys)).tolist()
                spans = zip(block.starts[at].tolist(), block.ends[at + size - 1].tolist())
                for owner, (a, b), number in zip(block.owner[at].tolist(), spans, hits):
                    phrase = block.data[a:b]
                    if b"  " in phrase:
                        phrase = b" ".join(phrase.split())
                    counts[langs[owner], size, phrase] += number
            if len(counts) > MAX_PHRASES:
                yield rows(counts)
                counts = Counter()
        if counts:
            yield rows(counts)

    counted = texts.mapInArrow(run, "lang string, phrase binary, words int, hits long")
    return counted.groupBy("lang", "words", F.col("phrase").cast("string").alias("phrase")).agg(
        F.sum("hits").alias("hits")
    )


def frequent_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT
) -> DataFrame:
    """Exact counts of all phrases of one to four words with at least ``min_count`` occurrences per language.

    Columns ``lang`` (``und`` for null), ``phrase``, ``words``, ``hits``; the row with zero ``words`` counts
    all words of the language. Phrases don't cross punctuation, line breaks or documents.
    """
    named = F.coalesce(F.col(lang), F.lit("und"))
    texts = docs.select(
        named.alias("lang"), F.xxhash64(named).alias("salt"), text_or_empty(text).cast("binary").alias("text")
    )
    support = -(-min_count // SHARDS)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = max(size // BUCKET_BYTES, 32).bit_length()
    short = staged(shard_frequent(texts, None, (1, 2), support, bucket_bits), "frequent-pairs")
    long = staged(shard_frequent(texts, bitmap_of(short), (3, 4), support, bucket_bits), "frequent-phrases")
    counted = count_known(texts, bitmap_of(short.unionByName(long)))
    return staged(counted.filter((F.col("hits") >= min_count) | (F.col("words") == 0)), "phrase-counts")


def scored(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words and more with its weakest cut: ``lang``, ``phrase``, ``words``, ``a``, ``l``, ``r``, ``score``.

    ``a``, ``l`` and ``r`` count the phrase and both sides of the cut. The score is two million times ``a`` over
    ``l + r``, rounded down, in decimals that hold any product.
    """
    def joined(start, length):
        return F.array_join(F.slice("list", start, length), " ")

    hits = phrases.filter("words > 0").select("lang", "phrase", "hits")
    cuts = (
        phrases.filter("words > 1")
        .withColumn("list", F.split("phrase", " "))
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .select(
            "lang", "phrase", "words", F.col("hits").alias("a"), "k",
            joined(F.lit(1), F.col("k")).alias("left"),
            joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"),
        )
    )
    lefts = hits.select("lang", F.col("phrase").alias("left"), F.col("hits").alias("l"))
    rights = hits.select("lang", F.col("phrase").alias("right"), F.col("hits").alias("r"))
    exact = "(2000000 * CAST(a AS DECIMAL(25, 0))) DIV (CAST(l AS DECIMAL(25, 0)) + r)"
    return (
        cuts.join(lefts, ["lang", "left"])
        .join(rights, ["lang", "right"])
        .withColumn("score", F.expr(exact))
        .groupBy("lang", "phrase", "words", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")
    )


def longest_hits(phrases: DataFrame) -> DataFrame:
    """For each phrase inside a longer one: ``lang``, ``phrase``, ``longer``, the highest count of those."""
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), size ->"
        " transform(sequence(1, words - size + 1), at -> array_join(slice(list, at, size), ' '))))"
    )
    return (
        phrases.filter("words > 2")
        .withColumn("list", F.split("phrase", " "))
        .select("lang", "hits", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("hits").alias("longer"))
    )


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP
) -> DataFrame:
    """The ``top`` collocations of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Ordered by score, then count, then the phrase's bytes. A phrase is left out when a longer phrase that
    holds it occurs at least 80% as often. ``n`` counts all words of the language. Null texts are empty,
    null languages are called ``und``, and an empty table gives no rows.
    """
    phrases = frequent_phrases(docs, text, lang, min_count)
    free = "longer IS NULL OR 100 * CAST(longer AS DECIMAL(25, 0)) < 80 * CAST(a AS DECIMAL(25, 0))"
    order = "row_number() OVER (PARTITION BY {} ORDER BY score DESC, a DESC, phrase)"
    words = phrases.filter("words = 0").select("lang", F.col("hits").alias("n"))
    return (
        scored(phrases)
        .join(longest_hits(phrases), ["lang", "phrase"], "left")
        .filter(free)
        # The best of every part of a language first, so that no task ranks a whole language.
        .withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
        .withColumn("rank", F.expr(order.format("lang, part")))
        .filter(F.col("rank") <= top)
        .withColumn("rank", F.expr(order.format("lang")))
        .filter(F.col("rank") <= top)
        .join(words, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language of the corpus."""
    return collocations(read_table(spark, root, "documents"))
