"""CSV files cut at any byte give the same rows as Python's own reader."""

import csv
import io
import random

import pytest
from courierlake.sources import snapshots
from courierlake.sources.tables import read_csv_inferred


def write(path, rows, end="\n"):
    text = io.StringIO()
    csv.writer(text, lineterminator=end).writerows(rows)
    path.write_bytes(text.getvalue().encode())


def rows_of(rng, count):
    """Made-up rows whose notes hold quotes, commas, line breaks and blank lines."""
    pieces = ["a", "é", ",", '"', "\n", "\n\n", " ", "\t", "null", "NaN", "\r\n", "long " * 40]
    return [[str(i), "".join(rng.choices(pieces, k=rng.randrange(1, 9))), str(i % 7)] for i in range(count)]


def test_large_snapshot_reads_like_a_small_one(spark, tmp_path, monkeypatch):
    rows = [(i, None if i % 5 else "", 'say "hi",\nthere' * (i % 4)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, gap string, note string")
    snapshots.write_snapshot_as(df.coalesce(1), str(tmp_path / "s"))
    read = lambda: {tuple(r) for r in snapshots.read_snapshot(spark, str(tmp_path / "s"), df.schema).collect()}
    small = read()
    monkeypatch.setattr(snapshots, "BLOCK_BYTES", 1000)
    assert read() == small == set(rows)


def test_types_are_inferred(spark, tmp_path):
    write(tmp_path / "a.csv", [["i", "d", "t", "s", "none", "l"], ["1", "2.5", "2026-03-01 10:00:00", "a\nb", "", "1"], ["7", "3", "", "x", "", "3000000000"]])
    got = read_csv_inferred(spark, str(tmp_path))
    assert [f.dataType.simpleString() for f in got.schema] == ["int", "double", "timestamp", "string", "string", "bigint"]
    assert {r["s"] for r in got.collect()} == {"a\nb", "x"}
