"""Near-duplicate documents by SimHash fingerprints that differ in very few bits.

A fingerprint summarises the hashed three-word shingles of a whole text in 64 bits. Fingerprints
at most two bits apart are linked, and linked documents form a group.

**Finding the links.** The fingerprint is divided into segments, and each fingerprint is filed in
an index once as it is and once for every one-bit change within each segment (its Hamming ball of
radius one per segment), the other segments unchanged. Two fingerprints within two bits always
meet: either one is a one-bit change of the other, or both are one change away from a value
between them. Each index entry holds at most 65 different fingerprints, however many documents
resemble each other. An index on the bare segment value would gather whole families of near
copies under one value and compare them pair by pair; this one never does. All members of an
entry are linked to its smallest member after their complete distance is checked.

**Scale.** Equal fingerprints are merged before indexing, so any number of exact copies costs one
entry set. The index has 65 rows of two numbers per distinct fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.components import connected_components
from courierlake.llm.tables import read_table, staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
FINGERPRINT_BITS = 64
SEGMENTS = 4
# Shingles whose bits are counted at once; bounds memory for very long texts.
BLOCK = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one UTF-8 text; null and wordless texts give zero.

    Words are separated by ASCII white space and A-Z is lower-cased. A bit is set when more than
    half of the shingle hashes have it. Texts shorter than a shingle count as one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    counts = np.zeros(FINGERPRINT_BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most two bits apart.

    ``distinct`` holds each ``fingerprint`` once. Two fingerprints within the distance are joined
    directly or through the smallest member of the index entry that they share.
    """
    width = FINGERPRINT_BITS // SEGMENTS
    ball = F.array(
        F.col("fingerprint"),
        *(
            F.col("fingerprint").bitwiseXOR(
                F.lit((1 << bit) - (1 << 64) * (bit == 63)).cast("long")
            )
            for segment in range(SEGMENTS)
            for bit in range(segment * width, (segment + 1) * width)
        ),
    )
    index = distinct.select("fingerprint", F.explode(ball).alias("entry"))
    first = F.expr("min(fingerprint) OVER (PARTITION BY entry)")
    return (
        index.select(F.col("fingerprint").alias("b"), first.alias("a"))
        .filter(F.col("a") != F.col("b"))
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
        .select("a", "b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` in hexadecimal, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the document itself
    included. Texts without words share fingerprint zero and are linked like any other. A null
    ``doc_id`` never becomes a component id unless its whole group has none.
    """
    prints = staged(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    firsts = staged(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints"
    )
    linked = connected_components(close_fingerprints(firsts.select("fingerprint")))
    members = staged(
        linked.join(firsts, linked["node"] == firsts["fingerprint"]).select(
            "fingerprint", "component", "first_id"
        ),
        "linked-fingerprints",
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("group_id"))
    groups = firsts.join(
        members.join(smallest, "component").select("fingerprint", "group_id"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose document is the first of its group, columns unchanged."""
    copies = (
        near_duplicates(docs, doc_id, text)
        .filter("doc_id <> component_id")
        .select(F.col("doc_id").alias("_copy_id"))
    )
    return docs.join(copies, docs[doc_id] == copies["_copy_id"], "left_anti")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(read_table(spark, root, "documents"))
