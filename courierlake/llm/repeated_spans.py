"""Remove passages that already occurred earlier in the corpus, byte by byte.

A byte goes if some string of ``length`` bytes that covers it also starts at an earlier place: in a document
with a smaller id, or earlier in the same document. That is the question a suffix array answers: sort all
suffixes, and equal strings stand next to each other. A corpus has too many suffixes to sort at once, so they
are sorted bucket by bucket, and a sparse sample of positions with precomputed ranks settles long ties.

**Cover sample.** In every string of ``length`` bytes, the position with the smallest hash of the ``GRAM`` bytes that
follow it is sampled. Equal strings choose the same position, so any two equal strings share a sampled position at
the same offset, which is what a difference cover guarantees. A periodic cover samples every fifth position; this one
about every thirtieth. The strings that chose one position form its *stretch*.

**Buckets and ranks.** A bucket holds the suffixes whose strings chose equal ``GRAM`` bytes. Buckets with one stretch
need no sorting. In the others, each stretch gets a rank (a hash of all its bytes). Equal ranks settle all suffixes
of both stretches at once: the later ones are repeats. Only suffixes of stretches that differ somewhere are sorted
one by one. They are first divided by the bytes that neighbouring suffixes have in common, which again settles most.

**Scale.** What moves through a shuffle is one short row per sampled position, and one per suffix only around the edges
of repeated passages. Every aggregation combines before it shuffles, and no bucket is ever gathered in one task, so a
passage that a third of all documents share is no obstacle. Ties are decided by two independent 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.tables import read_table, staged

LENGTH = 100
GRAM = 32
# Suffixes of a stretch that are compared as one before they are compared singly.
NEIGHBOURS = 16
# Bytes of a text hashed at once.
BLOCK_BITS = 20
BLOCK = 1 << BLOCK_BITS

_FACTOR = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    powers = np.full(BLOCK + 1, base % (1 << 64), np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.Philox(11)).integers(1, 1 << 63, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any substring of a block, from running sums."""

    def __init__(self, block: np.ndarray) -> None:
        self.sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * _UP[: len(block)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * _DOWN[start])


def stretches(block: np.ndarray, length: int = LENGTH) -> dict[str, np.ndarray]:
    """The stretches of a block: ``bucket``, ``rank``, ``start`` (of the first suffix), ``count`` (of suffixes), ``chosen``."""
    hashes = Hashes(block)
    places = np.arange(len(block) - GRAM + 1)
    grams = hashes.of(places, places + GRAM)
    # The low bits hold the place, so the smallest key tells where it is; the first one wins ties.
    keys = (grams >> np.uint64(BLOCK_BITS) << np.uint64(BLOCK_BITS)) | places.astype(np.uint64)
    width, strings = length - GRAM + 1, len(block) - length + 1
    filled = np.append(keys, np.full(-len(keys) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(filled, axis=1).reshape(-1)
    behind = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    smallest = np.minimum(behind[:strings], ahead[width - 1 : width - 1 + strings])
    chosen = (smallest & np.uint64(BLOCK - 1)).astype(np.int64)
    start = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    count = np.diff(np.append(start, strings))
    chosen = chosen[start]
    rank = _mix(hashes.of(start, start + count - 1 + length) + (chosen - start).astype(np.uint64))
    return {"bucket": grams[chosen], "rank": rank, "start": start, "count": count, "chosen": chosen}


def blocks_of(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of a text that share ``length - 1`` bytes, so every string lies in exactly one."""
    whole = np.frombuffer(text, np.uint8)
    step = BLOCK - length
    for at in range(0, max(1, len(whole) - length + 1), step):
        if len(whole) - at >= length:
            yield at, whole[at : at + step + length - 1]


def sample_positions(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of ``docs``: ``bucket``, ``rank``, ``doc_id``, ``start``, ``count``, ``again`` (seen earlier in the text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, len(batch), 1024)):
                found = []
                for doc, body in zip(part.column(0).to_pylist(), part.column(1)):
                    text = body.as_py() or b""
                    own = [(at, stretches(block, length)) for at, block in blocks_of(text, length)]
                    if not own:
                        continue
                    rank = np.concatenate([s["rank"] for _, s in own])
                    again = np.ones(len(rank), bool)
                    again[np.unique(rank, return_index=True)[1]] = False
                    start = np.concatenate([s["start"] + at for at, s in own])
                    bucket, count = (np.concatenate([s[c] for _, s in own]) for c in ("bucket", "count"))
                    found.append((bucket.view(np.int64), rank.view(np.int64), np.full(len(rank), doc), start, count, again))
                if found:
                    columns = [np.concatenate(c) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in columns], ["bucket", "rank", "doc_id", "start", "count", "again"]
                    )

    schema = "bucket long, rank long, doc_id long, start long, count long, again boolean"
    return docs.mapInArrow(run, schema)


def open_suffixes(docs: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """Suffixes left to sort, as runs of neighbours with what these have in common.

    ``ranges`` holds the open stretches of each document. Result: ``core`` (hash of the common bytes, with the offset),
    ``doc_id``, ``start`` (of the first suffix), ``ties`` (one hash per suffix; null where the same string stands earlier
    in the text).
    """
    wanted = ranges.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    texts = docs.join(wanted, "doc_id").select("doc_id", "text", "starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc, text = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                starts = np.sort(batch.column(2)[row].values.to_numpy())
                seen: set[int] = set()
                cores, firsts, ties = [], [], []
                for at, block in blocks_of(text, length):
                    own = stretches(block, length)
                    open_ = np.isin(own["start"] + at, starts)
                    if not open_.any():
                        continue
                    hashes = Hashes(block)
                    start, count, chosen = (own[c][open_] for c in ("start", "count", "chosen"))
                    suffix = np.repeat(start - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
                    offset = np.repeat(chosen, count) - suffix
                    tie = hashes.of(suffix, suffix + length).view(np.int64)
                    group = offset // NEIGHBOURS
                    owner = np.repeat(chosen, count)
                    begins = np.flatnonzero(np.append(True, (np.diff(group) != 0) | (np.diff(owner) != 0)))
                    # All strings with offsets g*N ... g*N+N-1 before the sampled position share these bytes.
                    left = owner[begins] - group[begins] * NEIGHBOURS
                    right = owner[begins] - (group[begins] + 1) * NEIGHBOURS + 1 + length
                    core = _mix(hashes.of(left, right) + group[begins].astype(np.uint64))
                    cores += core.view(np.int64).tolist()
                    firsts += (suffix[begins] + at).tolist()
                    ends = np.append(begins[1:], len(suffix))
                    values = tie.tolist()
                    for a, b in zip(begins.tolist(), ends.tolist()):
                        one = [None if t in seen else t for t in values[a:b]]
                        seen.update(values[a:b])
                        ties.append(one)
                if cores:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(cores, pa.int64()),
                            pa.array([doc] * len(cores), pa.int64()),
                            pa.array(firsts, pa.int64()),
                            pa.array(ties, pa.list_(pa.int64())),
                        ],
                        ["core", "doc_id", "start", "ties"],
                    )

    return texts.mapInArrow(run, "core long, doc_id long, start long, ties array<long>")


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges ``doc_id``, ``start``, ``end`` that together cover everything that occurred earlier.

    ``docs`` has ``doc_id`` (long) and ``text`` (binary).
    """
    positions = sample_positions(docs, length)
    shared = staged(
        positions.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket"),
        "shared-buckets",
    )
    sample = staged(positions.join(shared, "bucket"), "shared-stretches")
    ranks = staged(sample.groupBy("bucket", "rank").agg(F.min("doc_id").alias("first_id")), "stretch-ranks")
    mixed = ranks.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket", F.lit(True).alias("mixed"))
    ranked = staged(
        sample.join(ranks.join(mixed, "bucket", "left"), ["bucket", "rank"]).select(
            "doc_id",
            "start",
            "count",
            ((F.col("doc_id") > F.col("first_id")) | F.col("again")).alias("repeated"),
            F.coalesce("mixed", F.lit(False)).alias("mixed"),
        ),
        "ranked-stretches",
    )
    whole = ranked.filter("repeated").select(
        "doc_id", "start", (F.col("start") + F.col("count") - 1 + length).alias("end")
    )
    runs = staged(open_suffixes(docs, ranked.filter("mixed AND NOT repeated"), length), "open-suffixes")
    alike = staged(
        runs.groupBy("core").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("core"), "shared-cores"
    )
    suffixes = staged(
        runs.join(alike, "core").select("core", "doc_id", "start", F.posexplode("ties").alias("i", "tie")),
        "tied-suffixes",
    ).select("core", "doc_id", "tie", (F.col("start") + F.col("i")).alias("start"))
    firsts = staged(
        suffixes.filter("tie IS NOT NULL")
        .groupBy("core", "tie")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n"),
        "suffix-ranks",
    )
    later = suffixes.join(firsts, ["core", "tie"]).filter("doc_id > first_id")
    inside = runs.select("doc_id", "start", F.posexplode("ties").alias("i", "tie")).filter("tie IS NULL")
    single = later.select("doc_id", "start").unionByName(
        inside.select("doc_id", (F.col("start") + F.col("i")).alias("start"))
    )
    ranges = whole.unionByName(single.select("doc_id", "start", (F.col("start") + length).alias("end")))
    return staged(ranges, "repeated-ranges")


def cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the given ranges, the number of bytes removed, and of maximal removed runs."""
    if not len(starts):
        return text, 0, 0
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    begins = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    spans = list(zip(starts[begins].tolist(), reach[np.append(begins[1:] - 1, len(reach) - 1)].tolist()))
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    kept.append(text[at:])
    return b"".join(kept), sum(end - start for start, end in spans), len(spans)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes).

    Null texts are empty; texts shorter than ``length`` are never cut. Rows with the same id count as one document: a
    passage at the same place in both is not a repeat. Documents without an id come before all others.
    """
    source = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
    )
    ranges = (
        repeated_ranges(source, length)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                rows = []
                for body, found in zip(part.column(1), part.column(2)):
                    pairs = found.values.flatten() if found.is_valid else [pa.array([], pa.int64())] * 2
                    rows.append((len(body.as_py()), *cut(body.as_py(), *(np.asarray(p) for p in pairs))))
                sizes, kept, removed, spans = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return (
        source.join(ranges, "doc_id", "left")
        .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumn("doc_id", F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id")))
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to earlier passages, and a digest of what it keeps."""
    return without_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
