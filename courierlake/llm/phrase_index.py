"""Find test-set passages in a training corpus with a positional inverted index.

The benchmark texts are cut into windows of ten words. The corpus is indexed by word position:
one posting (term, document, position) for every occurrence of a term that the benchmark uses; other
terms are never looked up. Postings are written in document order, so indexing shuffles nothing
and the columns compress to a few bytes per posting.

A window is searched from its rarest term. Each posting of that term proposes one place where the
window could start. The lists of the next rarest terms are then intersected at their offsets from that
place, and the few documents that remain are checked for all terms of the window. With a ``slack`` above zero each
term may stand that many words away from its exact offset, which finds proximity matches. Since the
rarest term of a window decides how many places are tried, common words cost nothing.

Everything runs as DataFrame expressions and joins. The benchmark side is written first, so Spark
knows its size when it decides whether to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.tables import ascii_lower, read_table, staged, text_or_empty, words_of

WINDOW_WORDS = 10
# Terms of a window, rarest first, whose postings are intersected before all others.
FIRST_TERMS = 3
# Letters A-Z and a-z, digits, and every character outside ASCII form words.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text: str) -> Column:
    """All terms of a text in order, capitals kept."""
    return words_of(text_or_empty(text), TERM)


def query_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """The distinct windows of all items: ``item_id``, ``window`` (its words), ``length``.

    An item with fewer words than a window is one window; an item without words has none.
    """
    words = items.select(
        F.col(item_id).cast("string").alias("item_id"), F.transform(terms_of(text), ascii_lower).alias("words")
    ).filter(F.size("words") > 0)
    last = F.greatest(F.size("words") - size, F.lit(0))
    return (
        words.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
        .select("item_id", F.slice("words", F.col("at") + 1, size).alias("window"))
        .distinct()
        .withColumn("length", F.size("window"))
    )


def index_terms(docs: DataFrame, terms: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Postings ``term_id``, ``doc_id``, ``position`` of the wanted terms in all documents."""
    occurrences = docs.select(
        F.col(doc_id).alias("doc_id"), F.posexplode(terms_of(text)).alias("position", "word")
    ).select("doc_id", "position", ascii_lower(F.col("word")).alias("term"))
    return occurrences.join(terms, "term").select("term_id", "doc_id", "position")


def window_matches(
    docs: DataFrame,
    windows: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    slack: int = 0,
) -> DataFrame:
    """Places where a window occurs: ``doc_id``, ``start`` (word position), ``length``, ``window_id``.

    ``windows`` has ``window_id`` and ``window`` (an array of at most 64 lower-case terms). Every term has to be
    found within ``slack`` words of its offset from the rarest one; zero finds exact phrases.
    """
    parts = windows.select(
        "window_id", F.size("window").alias("length"), F.posexplode("window").alias("offset", "term")
    )
    terms = staged(
        parts.select("term").distinct().select("term", F.xxhash64("term").alias("term_id")), "query-terms"
    )
    postings = staged(index_terms(docs, terms, doc_id, text), "postings")
    frequency = staged(postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("n")), "term-frequencies")
    parts = staged(
        parts.select("window_id", "length", "offset", F.xxhash64("term").alias("term_id"))
        .join(frequency, "term_id", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumn("rarity", F.expr("row_number() OVER (PARTITION BY window_id ORDER BY n, offset)")),
        "window-terms",
    )
    # A window with a term that the corpus lacks occurs nowhere. The others start from their rarest.
    anchors = staged(
        parts.filter("rarity = 1 AND n > 0").select("window_id", "length", "offset", "term_id"), "window-anchors"
    )
    places = staged(
        postings.join(anchors, "term_id")
        .select("doc_id", "window_id", "length", (F.col("position") - F.col("offset")).alias("start"))
        .filter("start >= 0" if slack == 0 else "true"),
        "candidate-places",
    )
    rare = parts.filter(F.col("rarity") <= FIRST_TERMS)
    rare_terms = staged(rare.select("term_id").distinct(), "rare-terms")
    places = staged(
        intersect(places, rare, postings.join(rare_terms, "term_id", "left_semi"), slack), "likely-places"
    )
    documents = staged(places.select("doc_id").distinct(), "likely-documents")
    return intersect(places, parts, postings.join(documents, "doc_id", "left_semi"), slack)


def intersect(places: DataFrame, parts: DataFrame, postings: DataFrame, slack: int) -> DataFrame:
    """The places at which all given terms of the window are found near their offsets."""
    wanted = parts.groupBy("window_id").agg(F.count(F.lit(1)).alias("wanted"))
    at = F.col("start") + F.col("offset")
    expected = places.join(parts.select("window_id", "offset", "term_id"), "window_id").select(
        *places.columns, "offset", "term_id", F.explode(F.sequence(at - slack, at + slack)).alias("position")
    )
    return (
        expected.join(postings, ["doc_id", "term_id", "position"])
        .groupBy(*places.columns)
        .agg(F.expr("bit_count(bit_or(shiftleft(1L, offset)))").alias("found"))
        .join(wanted, "window_id")
        .filter("found = wanted")
        .select(*places.columns)
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """How much of each document is covered by benchmark windows, and by which items.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items``, ``items_sha256`` (of the sorted item ids, joined by commas) and ``contaminated``. Null and empty
    texts have no words and no hits; items without words match nothing. Repeated items count once,
    rows with the same document id share their hits. An empty benchmark leaves every document clean.
    """
    by_item = staged(
        query_windows(items, item_id, item_text, window_words).withColumn(
            "window_id", F.xxhash64("window")
        ),
        "query-windows",
    )
    matches = staged(
        window_matches(docs, by_item.select("window_id", "window").distinct(), doc_id, text), "matches"
    )
    # Overlapping windows cover a word once: count what reaches beyond all earlier windows.
    reach = F.expr(
        "max(start + length) OVER (PARTITION BY doc_id ORDER BY start, length"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    covered = (
        matches.select("doc_id", "start", "length")
        .distinct()
        .select("doc_id", "start", "length", reach.alias("reach"))
        .groupBy("doc_id")
        .agg(
            F.sum(
                F.greatest(
                    F.lit(0),
                    F.col("start") + F.col("length") - F.greatest("start", F.coalesce("reach", "start")),
                )
            ).alias("n_hit")
        )
    )
    found = (
        matches.select("doc_id", "window_id")
        .distinct()
        .join(by_item.select("window_id", "item_id"), "window_id")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    hits = covered.join(found, "doc_id").withColumnRenamed("doc_id", "_hit_id")
    sizes = docs.select(
        F.col(doc_id).alias("doc_id"), F.size(terms_of(text)).cast("long").alias("n_words")
    )
    return sizes.join(hits, F.col("doc_id") == F.col("_hit_id"), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_contamination(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, columns unchanged."""
    hit = (
        contamination(docs, items, doc_id, text)
        .filter("contaminated")
        .select(F.col("doc_id").alias("_hit_id"))
    )
    return docs.join(hit, docs[doc_id] == hit["_hit_id"], "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in every document of the corpus."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
