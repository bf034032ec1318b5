"""Write a corpus as token sequences in a fixed random order, ready for sequential reading.

The texts are encoded and joined, one end token after each, and cut into sequences of equal length;
the last one is filled up with end tokens. Texts follow each other as in the table: files by name, rows as
stored. So every token has one place, however many tasks read the table. A keyed Feistel permutation
gives every sequence its slot in the training order: its number is split in two halves that
are mixed in rounds, and results beyond the number of sequences are mixed again until they fall inside
(cycle walking). So the order is random, needs no sort key and no shuffle buffer, and can be
computed for any single slot in both directions.

Shard ``k`` holds the slots from ``k * shard_sequences`` on, in order, as raw little-endian 16-bit token
ids with a fixed stride. A reader finds slot ``s`` by arithmetic alone and resumes anywhere::

    np.memmap(shard, "<u2").reshape(-1, sequence_tokens + 1)[row, :sequence_tokens]

(The extra value per row is zero: it is the record separator of the writer.)

``shards.json`` lists the shards in order, with their file names and first slots.

The corpus is encoded twice. The first pass counts the tokens of every stretch of rows that one task reads, and a
running total over the stretches gives each its place; the second writes the sequences. That is cheaper than
keeping all tokens in between. A sequence that begins in one stretch and ends in another is joined when its shard
is written. Both passes must see the same tasks, so ``docs`` has to be a plain read of a table; the second pass stops
with an error if a stretch gives another number of tokens.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from courierlake.llm.tables import read_table, staged
from courierlake.llm.token_counts import vocabulary_path
from courierlake.session import new_work_dir

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16384
ORDER_KEY = 2024
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 6
# Rows put into one Arrow batch.
BATCH_SEQUENCES = 1024

_SEPARATOR = "\0\0"


class SlotOrder:
    """A keyed random order of ``n`` sequences, computed one by one in both directions."""

    def __init__(self, n: int, key: int = ORDER_KEY, rounds: int = ROUNDS) -> None:
        self.n = n
        self.half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
        self.mask = (np.uint64(1) << self.half) - np.uint64(1)
        self.keys = np.random.Generator(np.random.Philox(key)).integers(0, 1 << 63, rounds, np.uint64)

    def _mix(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (half + key) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(32))) & self.mask

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys:
            left, right = right, left ^ self._mix(right, key)
        return (left << self.half) | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ self._mix(left, key), left
        return (left << self.half) | right

    def _walk(self, numbers: np.ndarray, step) -> np.ndarray:
        result = step(np.asarray(numbers).astype(np.uint64))
        outside = np.flatnonzero(result >= self.n)
        while len(outside):
            result[outside] = step(result[outside])
            outside = outside[result[outside] >= self.n]
        return result.astype(np.int64)

    def slots(self, sequences: np.ndarray) -> np.ndarray:
        """The slot of each sequence number."""
        return self._walk(sequences, self._forward)

    def sequences(self, slots: np.ndarray) -> np.ndarray:
        """The sequence number in each slot."""
        return self._walk(slots, self._backward)


class TextEncoder:
    """Encodes texts to 16-bit token ids; special tokens written out in a text are plain text."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        # The id after the last one of the vocabulary is free and ends a document.
        self.end = np.array([len(ranks)], "<u2").tobytes()
        self.encoding = Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The token ids of a text, end token included, as little-endian bytes."""
        ids = array("H", self.encoding.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes() + self.end


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, kept for the life of the Python worker."""
    return TextEncoder(path)


def cut(coded: Iterable[bytes], start: int, length: int) -> Iterator[tuple[int, int, bytes]]:
    """Cut joined token ids that begin at ``start`` of the whole corpus into parts of sequences.

    Gives the number of the sequence, the part's place in it, and the ids. All but the first and last part are
    whole sequences.
    """
    rest = bytearray()
    for ids in coded:
        rest += ids
        used = 0
        while len(rest) - used >= (wanted := 2 * (length - start % length)):
            yield start // length, start % length, bytes(rest[used : used + wanted])
            used += wanted
            start += wanted // 2
        del rest[:used]
    if rest:
        yield start // length, start % length, bytes(rest)


def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, str, int, int | None, str]]:
    """Rows (file, row, document, text) with the number of their stretch: rows that follow each other in a file."""
    number, last = -1, None
    for batch in batches:
        places = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist())
        for (file, row, doc_id), text in zip(places, batch.column(3)):
            if last != (file, row - 1):
                number += 1
            last = (file, row)
            yield number, file, row, doc_id, text.as_py() or ""


def batched(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of limited length."""
    rows = iter(rows)
    while some := list(islice(rows, BATCH_SEQUENCES)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def whole_sequences(batches: Iterable[pa.RecordBatch], size: int, end: bytes) -> Iterator[pa.RecordBatch]:
    """Join the parts of each sequence, which follow each other, and fill up the last one of the corpus."""
    slot, parts = None, b""
    for batch in batches:
        done = []
        for next_slot, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if slot is not None and next_slot != slot:
                done.append(parts + end * ((size - len(parts)) // 2))
                parts = b""
            slot, parts = next_slot, parts + ids
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["tokens"])
    if slot is not None:
        yield pa.RecordBatch.from_arrays([pa.array([parts + end * ((size - len(parts)) // 2)], pa.binary())], ["tokens"])


def write_shard_list(spark: SparkSession, path: str, sequence_tokens: int, shard_sequences: int) -> None:
    """Write ``shards.json`` below ``path``: file, first slot and number of sequences of every shard."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    name = F.regexp_extract("path", "([^/]+)$", 1)
    shard = F.regexp_extract(name, r"^part-(\d+)", 1).cast("long")
    files.select(
        shard.alias("shard"),
        name.alias("file"),
        (shard * shard_sequences).alias("first_slot"),
        F.expr(f"length div {2 * sequence_tokens + len(_SEPARATOR)}").alias("sequences"),
    ).coalesce(1).sortWithinPartitions("shard").write.json(f"{path}/shards.json")


def write_training_order(
    docs: DataFrame,
    path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    vocabulary: str | None = None,
    key: int = ORDER_KEY,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Write the shards below ``path`` and return their contents, one row per sequence.

    Columns: ``slot``, ``shard``, ``shard_row``, ``n_tokens`` (without filling) and ``doc_ids``, the documents
    whose tokens the sequence holds, in order. Null and empty texts give one end token. Repeated rows are
    written as often as they occur. An empty table writes no shard and returns no row. The vocabulary
    is a file of token ranks with fewer than 65,535 tokens.
    """
    spark = docs.sparkSession
    source = docs.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).cast("string").alias("text"),
    )
    vocabulary = vocabulary or vocabulary_path(VOCABULARY)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(vocabulary), TaskContext.get().partitionId()
        schema = pa.schema(
            [("part", pa.int32()), ("stretch", pa.int32()), ("file", pa.string())]
            + [(name, pa.int64()) for name in ("row", "doc_id", "at", "n")]
        )

        def rows() -> Iterator[tuple]:
            current, at = -1, 0
            for stretch, file, row, doc, content in stretches(batches):
                if stretch != current:
                    current, at = stretch, 0
                n = len(encoder.encode(content)) // 2
                yield part, stretch, file, row, doc, at, n
                at += n

        return batched(rows(), schema)

    found = staged(
        source.mapInArrow(lengths, "part int, stretch int, file string, row long, doc_id long, at long, n long"),
        "document-tokens",
    )
    # One row per stretch: about as many as Spark has tasks for the table.
    placed = staged(
        found.groupBy("part", "stretch")
        .agg(F.min("file").alias("file"), F.min("row").alias("row"), F.sum("n").alias("size"))
        .select("part", "stretch", "size", F.expr("sum(size) OVER (ORDER BY file, row) - size").alias("start")),
        "stretch-places",
    )
    places = placed.orderBy("part", "stretch").toPandas()
    total = int(places["size"].sum())
    parts, starts, sizes = (places[name].to_numpy() for name in ("part", "start", "size"))
    order = SlotOrder(-(-total // sequence_tokens), key)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        first, last = np.searchsorted(parts, [TaskContext.get().partitionId(), TaskContext.get().partitionId() + 1])

        def rows() -> Iterator[tuple[int, int, bytes]]:
            seen = 0
            for stretch, inside in groupby(stretches(batches), key=itemgetter(0)):
                seen, written = stretch + 1, 0
                if first + stretch >= last:
                    break
                for part in cut((encoder.encode(x[4]) for x in inside), int(starts[first + stretch]), sequence_tokens):
                    written += len(part[2]) // 2
                    yield part
                if written != sizes[first + stretch]:
                    break
            else:
                if seen == last - first:
                    return
            raise RuntimeError("the rows changed between the two passes; read docs from a table")

        for batch in batched(rows(), pa.schema([("slot", pa.int64()), ("at", pa.int32()), ("tokens", pa.binary())])):
            yield batch.set_column(0, "slot", pa.array(order.slots(batch.column(0).to_numpy())))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return whole_sequences(batches, 2 * sequence_tokens, text_encoder(vocabulary).end)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(0, "slot", pa.array(order.slots(batch.column(0).to_numpy())))

    if total:
        (
            source.mapInArrow(tokens, "slot long, at int, tokens binary")
            .withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int"))
            .repartitionById(-(-order.n // shard_sequences), "shard")
            .sortWithinPartitions("slot", "at")
            .select("slot", "tokens")
            .mapInArrow(joined, "tokens binary")
            .select(F.col("tokens").cast("string").alias("value"))
            .write.option("lineSep", _SEPARATOR)
            .option("compression", "none")
            .text(path)
        )
        write_shard_list(spark, path, sequence_tokens, shard_sequences)
    # A sequence holds at most one document per token, so its list is short.
    begin = F.col("start") + F.col("at")
    contents = (
        found.select("part", "stretch", "doc_id", "at", "n")
        .join(placed.select("part", "stretch", "start"), ["part", "stretch"])
        .select("doc_id", begin.alias("begin"), (begin + F.col("n") - 1).alias("last"))
        .select(
            F.explode(F.expr(f"sequence(begin div {sequence_tokens}, last div {sequence_tokens})")).alias("number"),
            F.struct("begin", "doc_id").alias("document"),
        )
        .groupBy("number")
        .agg(F.sort_array(F.collect_list("document"))["doc_id"].alias("doc_ids"))
        .select(
            F.col("number").alias("slot"),
            F.least(F.lit(sequence_tokens), F.lit(total) - F.col("number") * sequence_tokens).cast("int").alias("n_tokens"),
            "doc_ids",
        )
    )
    return contents.mapInArrow(slots, "slot long, n_tokens int, doc_ids array<long>").select(
        "slot",
        F.floor(F.col("slot") / shard_sequences).cast("int").alias("shard"),
        (F.col("slot") % shard_sequences).cast("int").alias("shard_row"),
        "n_tokens",
        "doc_ids",
    )


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole corpus in training order; one row per sequence with its place and documents."""
    docs = read_table(spark, root, "documents")
    return write_training_order(docs, new_work_dir(spark, "training-shards"))
