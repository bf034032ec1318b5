"""Rebuild conversations from messages that quote each other.

Replies by mail or in forums repeat what they answer, marked with ``>`` once per level. This operator
separates each message's own words from its quotes, finds the message every quoted passage was first written
in, and orders the messages by who answers whom, with all quotes removed.

A passage is a run of lines of one quote level without an empty line between them. Passages are compared by a
128-bit hash of their text in lower case with single spaces, so that re-wrapped lines still match. Replies often
keep only part of what they quote, so single sentences are hashed as well: if a quoted passage is unknown, its
longest known sentence tells where it comes from.

A quote comes from the latest earlier message that wrote its text. The message that a reply answers is the latest
origin of what it quotes at the lowest level. If none of those passages is known (a message may be missing), deeper
quotes are used.

Origins are found by running over all uses of a text in the order they were sent. A text that many messages share
("Thanks.") is split by time, so that no task has to hold all of its uses.
Roots and depths come from pointer doubling: every step joins each
message with the one its pointer reaches, and a thread of any length needs a logarithmic number of steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.llm.tables import staged
from courierlake.operators.sequence import fill_forward

_MARKS = re.compile(r"\s*((?:>\s?)*)")
# The line that mail programs put before a quote, such as "On Monday, Ann wrote:".
_INTRODUCTION = re.compile(r"^\s*(On|Le|Am|El)\b.*(wrote|écrit|schrieb|escribió)\s*:\s*$")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
# Stretches of time into which the uses of one text are split.
TIME_STEPS = 1000
PASSAGES = "array<struct<passage:int,level:int,length:int,hash:binary>>"


def text_hash(text: str) -> bytes:
    """128-bit hash of a text."""
    return xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"))


def hashes(lines: list[str]) -> list[tuple[int, bytes]]:
    """Length and hash of a passage and of each of its sentences, if there are several."""
    text = " ".join(" ".join(lines).lower().split())
    sentences = _SENTENCE_END.split(text)
    return [(len(x), text_hash(x)) for x in dict.fromkeys([text, *sentences]) if x]


def parse(text: str) -> tuple[str, list[tuple[int, int, int, bytes]]]:
    """The message without its quotes, and its passages with their sentences.

    These are (number of the passage, quote level, length, hash); level 0 is the message's own text. A line that
    introduces a quote is left out only if a quote follows it.
    """
    lines: list[tuple[int, str]] = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks.group(1).count(">")
        lines.append((level, line[marks.end() :] if level else line))
    introductions, next_level = set(), 0
    for at in range(len(lines) - 1, -1, -1):
        level, body = lines[at]
        if level == 0 and next_level and _INTRODUCTION.match(body):
            introductions.add(at)
        elif level or body.strip():
            next_level = level
    lines = [line for at, line in enumerate(lines) if at not in introductions]
    found: list[tuple[int, int, int, bytes]] = []
    runs = groupby(lines, key=lambda line: (line[0], bool(line[1].strip())))
    for number, ((level, filled), run) in enumerate(runs):
        if filled:
            found += [(number, level, *x) for x in hashes([body for _, body in run])]
    return "\n".join(body for level, body in lines if level == 0).strip("\n"), found


def parsed_messages(messages: DataFrame) -> DataFrame:
    """``messages`` (``conversation``, ``sent``, ``text``) with quotes split off into ``passages``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("passage", "level", "length", "hash")
        kind = pa.list_(pa.struct([(n, pa.binary() if n == "hash" else pa.int32()) for n in names]))
        for batch in batches:
            parsed = [parse(text.as_py() or "") for text in batch.column("text")]
            found = [[dict(zip(names, x)) for x in passages] for _, passages in parsed]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            columns |= {"text": pa.array([own for own, _ in parsed], pa.string()), "passages": pa.array(found, kind)}
            yield pa.RecordBatch.from_pydict(columns)

    kept = messages.drop("text")
    schema = (
        messages.select(*kept.columns, F.col("text").cast("string"))
        .withColumn("passages", F.lit(None).cast(PASSAGES))
        .schema
    )
    return messages.select(*kept.columns, F.col("text").cast("string")).mapInArrow(run, schema)


def quote_origins(passages: DataFrame) -> DataFrame:
    """``conversation``, ``sent``, ``level`` and ``origin`` (or null) of every quoted passage."""
    uses = passages.filter("conversation IS NOT NULL AND sent IS NOT NULL")
    first, last = uses.agg(F.min("sent"), F.max("sent")).first()
    step = ((last or 0) - (first or 0)) // TIME_STEPS + 1
    keys = ["conversation", "hash", "sent"]
    written = uses.filter("level = 0").select(*keys, F.col("sent").alias("written")).distinct()
    quoted = uses.filter("level > 0").distinct()
    # Of one moment, quotes come first, so that a message never quotes itself.
    is_written = F.col("written").isNotNull()
    return (
        fill_forward(
            quoted.unionByName(written, allowMissingColumns=True),
            ["conversation", "hash"],
            [F.col("sent"), is_written],
            F.col("written"),
            "origin",
            F.floor((F.col("sent") - F.lit(first or 0)) / F.lit(step)),
            F.struct("sent", is_written.alias("is_written")),
        )
        .filter("level > 0")
        .groupBy("conversation", "sent", "level", "passage")
        .agg(F.max(F.when(F.col("origin").isNotNull(), F.struct("length", "origin")))["origin"].alias("origin"))
    )


def link_quotes(
    messages: DataFrame, conversation: str, sent: str, text: str = "text", author: str = "role"
) -> DataFrame:
    """One row per message, in reply order and without quotes.

    ``conversation`` names the mailbox, list or conversation in which quotes are looked up, ``sent`` is a whole number
    that orders its messages. Columns: ``conversation``, ``root`` (the ``sent`` of the message that began the thread),
    ``sent``, ``answers`` (the ``sent`` of the message it replies to, or null), ``depth`` (replies since the root),
    ``author``, ``text`` (own words), ``n_quotes`` and ``n_found`` (quoted passages, and those whose origin is known).

    Rows are sorted by conversation, root and ``sent``: a reply always follows what it answers. Null texts are empty
    messages. Messages without a conversation or order quote nothing and begin threads of their own. Rows that share
    both are one message sent twice: each is returned, with the same links.
    """
    parsed = staged(
        parsed_messages(
            messages.select(
                F.col(conversation).alias("conversation"),
                F.col(sent).cast("long").alias("sent"),
                F.col(author).alias("author"),
                F.col(text).alias("text"),
            )
        ),
        "parsed-messages",
    )
    links = staged(
        quote_origins(parsed.select("conversation", "sent", F.inline("passages")))
        .groupBy("conversation", "sent", "level")
        .agg(F.max("origin").alias("origin"), F.count(F.lit(1)).alias("quotes"), F.count("origin").alias("found"))
        .groupBy("conversation", "sent")
        .agg(
            F.min_by("origin", F.when(F.col("origin").isNotNull(), F.col("level"))).alias("answers"),
            F.sum("quotes").alias("n_quotes"),
            F.sum("found").alias("n_found"),
        ),
        "quote-links",
    )
    threads = thread_roots(links.filter("answers IS NOT NULL").select("conversation", "sent", "answers"))
    keys = ["conversation", "sent"]
    return (
        parsed.drop("passages")
        .join(links, keys, "left")
        .join(threads, keys, "left")
        .select(
            "conversation",
            F.coalesce("root", "sent").alias("root"),
            "sent",
            "answers",
            F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
            "author",
            "text",
            F.coalesce("n_quotes", F.lit(0)).cast("long").alias("n_quotes"),
            F.coalesce("n_found", F.lit(0)).cast("long").alias("n_found"),
        )
        .repartitionByRange("conversation", "root", "sent")
        .sortWithinPartitions("conversation", "root", "sent")
    )


def thread_roots(answers: DataFrame) -> DataFrame:
    """``root`` and ``depth`` of every message that answers another one (``conversation``, ``sent``, ``answers``)."""
    columns = ["conversation", "sent", "root", "depth"]
    moving = staged(
        answers.select("conversation", "sent", F.col("answers").alias("root"), F.lit(1).cast("long").alias("depth")),
        "thread-pointers",
    )
    arrived = moving.limit(0)
    while True:
        onward = arrived.unionByName(moving).select(
            "conversation", F.col("sent").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more")
        )
        moved = staged(moving.join(onward, ["conversation", "root"], "left"), "thread-pointers")
        # What a pointer reaches without going on is a root; only the others take another step.
        arrived = arrived.unionByName(moved.filter("next IS NULL").select(*columns))
        moving = moved.filter("next IS NOT NULL").select(
            "conversation", "sent", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth")
        )
        if moving.isEmpty():
            return arrived
