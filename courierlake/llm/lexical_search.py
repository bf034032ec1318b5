"""Ranked lexical search: the best documents for each query text, by exact inner products.

Every document is a sparse vector over the terms that the queries use; the entry of a term is its weight times
how much it counts in that document, a whole number. The score of a document is the sum of its entries
at the query's terms, so the best documents are those with the greatest inner products.

**Search.** Each task reads its documents in blocks and arranges a block as a ball tree: every node has the
mean of its vectors (the centre) and the distance to the farthest one (the radius). No document
below a node can score more than the centre does, plus the radius times the length of the query vector,
cut down to the terms that occur below the node.
Nodes are visited best bound first, for all queries at once; a query leaves a subtree out when the bound is
below its fiftieth best score so far. Bounds are rounded up by more than floating-point errors can reach, and
documents in the leaves are scored in whole numbers, so the result is exact.

**Scale.** Tasks need only the query side: weights and a yes-no matrix of terms by queries. Queries are taken
500 at a time, which bounds both. A task returns at most fifty documents for each query, and ranking them
is the only shuffle of results. Whole texts are read once for every 500 queries.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.tables import read_table, staged

TOP = 50
QUERIES_AT_ONCE = 500
BLOCK_DOCUMENTS = 4096
LEAF_DOCUMENTS = 32
PART_BYTES = 1 << 22
# Whole numbers up to this size are exact as floating-point numbers.
EXACT = 1 << 53

# ASCII letters, digits and every character outside ASCII form terms; only A-Z is lower-cased.
BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def count_terms(text: bytes | None, numbers: dict[bytes, int]) -> tuple[int, dict[int, int]]:
    """How many terms a text has, and how often it has each numbered one."""
    text = (text or b"").translate(BYTES)
    size, counts, begin = 0, Counter(), 0
    while begin < len(text):
        end = text.find(b" ", begin + PART_BYTES)
        end = len(text) if end < 0 else end
        terms = text[begin:end].split()
        size += len(terms)
        counts.update(map(numbers.get, terms))
        begin = end
    counts.pop(None, None)
    return size, counts


def term_vectors(docs: DataFrame, doc_id: str, text: str, numbers) -> DataFrame:
    """``doc_id``, ``size`` (all terms), ``terms`` (numbers) and ``counts`` of every document that has a term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_terms(value.as_py(), numbers.value) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([size for size, _ in found], pa.int64()),
                    pa.array([list(counts) for _, counts in found], pa.list_(pa.int32())),
                    pa.array([list(counts.values()) for _, counts in found], pa.list_(pa.int64())),
                ],
                ["doc_id", "size", "terms", "counts"],
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    vectors = rows.mapInArrow(run, "doc_id long, size long, terms array<int>, counts array<long>")
    return vectors.filter("size > 0")


class Vectors:
    """Sparse rows of whole numbers."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.starts, self.terms, self.values, self.width = starts, terms, values.astype(np.float64), width
        self.rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        self.squares = np.bincount(self.rows, self.values**2, len(starts) - 1)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all entries of ``rows``, and for each the place of its row in ``rows``."""
        lengths = self.starts[rows + 1] - self.starts[rows]
        place = np.repeat(np.arange(len(rows)), lengths)
        shift = np.repeat(self.starts[rows] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        return np.arange(len(place)) + shift, place

    def distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Distances of ``rows`` from a point, rounded up."""
        at, place = self.entries(rows)
        products = np.bincount(place, self.values[at] * point[self.terms[at]], len(rows))
        length = point @ point
        squares = self.squares[rows] - 2 * products + length
        return np.sqrt(np.maximum(squares, 0) + 1e-12 * (self.squares[rows] + length))

    def centre(self, rows: np.ndarray) -> np.ndarray:
        at, _ = self.entries(rows)
        return np.bincount(self.terms[at], self.values[at], self.width) / len(rows)

    def dense(self, row: int) -> np.ndarray:
        return self.centre(np.array([row]))


def halves(vectors: Vectors, rows: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two parts of ``rows``: those nearer to one far-off member and those nearer to its opposite.

    Rows that can't be told apart, such as copies, are halved in order.
    """
    one = rows[np.argmax(vectors.distances(rows, centre))]
    from_one = vectors.distances(rows, vectors.dense(one))
    other = rows[np.argmax(from_one)]
    nearer = from_one <= vectors.distances(rows, vectors.dense(other))
    if min(nearer.sum(), (~nearer).sum()) * 16 < len(rows):
        lean = np.argsort(from_one, kind="stable")
        return rows[lean[: len(rows) // 2]], rows[lean[len(rows) // 2 :]]
    return rows[nearer], rows[~nearer]


class Best:
    """The best documents of each query so far. Equal scores go to the smaller id, no id last."""

    def __init__(self, queries: int, top: int):
        self.top, self.floor = top, np.full(queries, 1.0)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per document and a column per query."""
        row, column = np.nonzero(scores >= self.floor[queries])
        if len(row):
            self.found.append((queries[column], ids[row], scores[row, column]))
            self.waiting += len(row)
            if self.waiting > 2 * self.top * len(self.floor):
                self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep ``top`` documents for each query, and raise the score that others have to reach."""
        if not self.found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        query, ids, score = (np.concatenate(column) for column in zip(*self.found))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.top - 1
        self.floor[query[last]] = score[last]
        keep = rank < self.top
        self.found, self.waiting = [(query[keep], ids[keep], score[keep])], 0
        return self.found[0]


def search(vectors: Vectors, ids: np.ndarray, used: np.ndarray, best: Best) -> int:
    """Add the best documents of one block; returns how many pairs of document and query were scored.

    ``used`` tells which terms (rows) belong to which queries (columns).
    """
    scored, order = 0, 0

    def node(rows: np.ndarray, queries: np.ndarray):
        nonlocal order
        order += 1
        centre = vectors.centre(rows)
        there = np.flatnonzero(centre)
        radius = vectors.distances(rows, centre).max()
        reachable = used[np.ix_(there, queries)]
        reach = centre[there] @ reachable + radius * np.sqrt(reachable.sum(axis=0))
        bounds = reach * (1 + 1e-9) + 1
        return -bounds.max(initial=0), order, rows, centre, queries, bounds

    waiting = [node(np.arange(len(ids)), np.arange(used.shape[1]))]
    while waiting:
        _, _, rows, centre, queries, bounds = heapq.heappop(waiting)
        queries = queries[bounds >= best.floor[queries]]
        if not len(queries):
            continue
        if len(rows) > LEAF_DOCUMENTS:
            for half in halves(vectors, rows, centre):
                heapq.heappush(waiting, node(half, queries))
            continue
        at, place = vectors.entries(rows)
        there, column = np.unique(vectors.terms[at], return_inverse=True)
        exact = vectors.values[at].sum() < EXACT
        block = np.zeros((len(rows), len(there)), np.float64 if exact else object)
        block[place, column] = vectors.values[at] if exact else [int(v) for v in vectors.values[at]]
        scores = block @ used[np.ix_(there, queries)].astype(block.dtype)
        scored += scores.size
        best.add(queries, ids[rows], scores.astype(np.float64))
    best.settle()
    return scored


def document_values(batch: dict, weights: np.ndarray, documents: int, length: int) -> np.ndarray:
    """The entry of every term of every document, in whole numbers."""
    spread = np.array([50 + 50 * size * documents // length for size in batch["size"]], np.int64)
    sizes = [len(terms) for terms in batch["terms"]]
    counts = np.concatenate([np.asarray(c, np.int64) for c in batch["counts"]])
    terms = np.concatenate([np.asarray(t, np.int64) for t in batch["terms"]])
    return weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * np.repeat(spread, sizes)))


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    top: int = TOP,
    at_once: int = QUERIES_AT_ONCE,
) -> DataFrame:
    """The ``top`` documents for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Only scores above zero count; equal scores are ranked by ``doc_id``. Query rows with the same id are one
    query with the terms of all of them, each term once. Documents and queries without terms match nothing.
    Rows with the same ``doc_id`` are documents of their own; documents without an id come last among equals.
    """
    items = staged(
        queries.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("binary").alias("text")), "queries"
    )
    rounds = max(-(-items.count() // at_once), 1)
    share = F.pmod(F.xxhash64("item_id"), F.lit(rounds))
    found = [best_of_some(docs, items.filter(share == turn), doc_id, text, top) for turn in range(rounds)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    order = "row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)"
    return (
        result.withColumn("rank", F.expr(order))
        .filter(F.col("rank") <= top)
        .select("item_id", F.col("rank").cast("int"), "doc_id", "score")
    )


def best_of_some(docs: DataFrame, items: DataFrame, doc_id: str, text: str, top: int) -> DataFrame:
    """The best documents of every task for a bounded number of queries, with scores."""
    context = docs.sparkSession.sparkContext
    texts: dict = {}
    for row in items.collect():
        texts.setdefault(row["item_id"], set()).update((row["text"] or b"").translate(BYTES).split())
    names = sorted(texts, key=lambda name: (name is not None, name))
    numbers = {term: at for at, term in enumerate(sorted(set().union(*texts.values())))}
    vectors = staged(term_vectors(docs, doc_id, text, context.broadcast(numbers)), "term-vectors")
    documents, length = vectors.agg(F.count(F.lit(1)), F.sum("size")).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, holders in vectors.select(F.explode("terms")).groupBy("col").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    used = np.zeros((len(numbers), len(names)), bool)
    for at, name in enumerate(names):
        used[[numbers[term] for term in texts[name]], at] = True
    shared = context.broadcast((weights, used))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, used = shared.value
        used = used.astype(np.float64)
        best = Best(used.shape[1], top)
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                rows = batch.slice(begin, BLOCK_DOCUMENTS).to_pydict()
                starts = np.cumsum([0] + [len(terms) for terms in rows["terms"]])
                values = document_values(rows, weights, documents, length)
                terms = np.concatenate([np.asarray(t, np.int64) for t in rows["terms"]])
                ids = np.array([NO_ID if i is None else i for i in rows["doc_id"]], np.int64)
                search(Vectors(starts, terms, values, len(weights)), ids, used, best)
        query, ids, score = best.settle()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(query, pa.int32()),
                pa.array(ids, pa.int64(), mask=ids == NO_ID),
                pa.array(score.astype(np.int64), pa.int64()),
            ],
            ["number", "doc_id", "score"],
        )

    kind = items.schema["item_id"].dataType.simpleString()
    named = docs.sparkSession.createDataFrame(list(enumerate(names)), f"number int, item_id {kind}")
    found = vectors.filter(F.size("terms") > 0).mapInArrow(run, "number int, doc_id long, score long")
    return found.join(named, "number").select("item_id", "doc_id", "score")


# Stands for a missing document id, which ranks after all others.
NO_ID = np.iinfo(np.int64).max


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The fifty best documents of the corpus for every benchmark item."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
