"""Exact duplicates: texts that are equal after white space is evened out.

Most documents of a corpus are unique, so comparing all of them in one big grouping moves data for
nothing. Two filter passes find the few that can have a copy:

1. Every text's hash picks one slot in a filter with at least 32 slots per document. Spark counts
   the slots, adding up within each task first. A slot that is hit twice belongs to repeated texts, or to
   two texts that happen to share it.
2. The slots hit twice form a bitmap. Rows whose slot is not in the bitmap are unique and pass
   straight through; only the others are shuffled, and grouped by the SHA-256 of their whole text.

**Scale.** The bitmap is the only thing sent to all tasks. It never exceeds 256 MB (``MAX_BITS``): beyond
that size slots share bits, so a few more unique rows take the second way, with the same result.
Slot numbers are the only data that leave a task for every document. A group of any number of copies becomes
one row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.tables import read_table, staged, text_or_empty

SLOTS_PER_ROW = 32
MAX_BITS = 1 << 31
# Spark's bitmap functions keep this many bits in one value.
BUCKET_BITS = 1 << 15


def evened(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def repeat_filter(slots: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Bitmaps of the slots that occur more than once: ``bucket`` and ``bits``.

    ``slots`` has one long column ``slot``. Slots beyond ``max_bits`` are folded onto the first ones.
    """
    bit = F.col("slot").bitwiseAND(max_bits - 1)
    return (
        slots.groupBy("slot")
        .agg(F.count(F.lit(1)).alias("hits"))
        .filter("hits > 1")
        .groupBy(F.shiftright(bit, 15).alias("bucket"))
        .agg(F.bitmap_construct_agg(bit.bitwiseAND(BUCKET_BITS - 1)).alias("bits"))
    )


def possibly_repeated(rows: DataFrame, bitmaps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``rows`` with a boolean ``repeated``, false only where the row's slot occurs once."""
    bit = F.col("slot").bitwiseAND(max_bits - 1)
    inside = bit.bitwiseAND(BUCKET_BITS - 1)
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.shiftright(inside, 3) + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, inside.bitwiseAND(7).cast("int")) == 1
    return (
        rows.withColumn("bucket", F.shiftright(bit, 15))
        .join(F.broadcast(bitmaps), "bucket", "left")
        .select(*rows.columns, F.coalesce(hit, F.lit(False)).alias("repeated"))
    )


def copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: bool = False, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the smallest ``doc_id`` stays, and ``keep_id`` names it. A row without an id
    stays only if none of its group has one; of rows with the same id exactly one stays. Null
    counts as the empty text. With ``carry``, all columns of ``docs`` come along in the struct ``document``.
    """
    columns = [
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.unhex(F.sha2(evened(text_or_empty(text)), 256)).alias("digest"),
    ]
    if carry:
        columns.append(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document"))
    rows = staged(docs.select(*columns), "text-digests")
    slots = 1 << max(SLOTS_PER_ROW * rows.count() - 1, BUCKET_BITS).bit_length()
    rows = rows.withColumn("slot", F.xxhash64("digest").bitwiseAND(slots - 1))
    bitmaps = staged(repeat_filter(rows.select("slot"), max_bits), "repeat-filter")
    marked = possibly_repeated(rows, bitmaps, max_bits)
    carried = ["document"] if carry else []

    unique = marked.filter("NOT repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest", *carried,
    )
    suspects = marked.filter("repeated")
    groups = (
        suspects.groupBy("digest")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
            F.count(F.lit(1)).alias("group_size"),
        )
        .select("digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    )
    grouped = suspects.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest", *carried
    )
    return unique.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"), *carried
    )


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every group of equal texts, columns unchanged."""
    return copies(docs, doc_id, text, carry=True).filter("kept").select("document.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of the corpus are copies, and which one of each group stays."""
    return copies(read_table(spark, root, "documents"))
