"""Landed snapshots: stamped full extracts of a table or a document collection.

A snapshot is named ``<prefix>_yyyyMMdd_HHmmss`` (UTC). Its recency is the stamp in the file's
own name; equal stamps go to the greater name, and names without a valid stamp rank oldest.

Landed rows may sit in one table with a ``snapshot_file`` column (as the raw tables here do), or
as files in a landing folder. Both are handled: the ranking works on a column of names.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierlake.functions.time import parse_snapshot_stamp
from courierlake.sources.csv_blocks import BLOCK_BYTES, read_csv_blocks


class NoSnapshotError(RuntimeError):
    """Raised when a dataset has no landed snapshot to choose from."""


@dataclass(frozen=True)
class Snapshot:
    snapshot_file: str
    stamp: datetime | None
    rows: int


def recency_order(stamp: Column | str = "stamp", name: Column | str = "snapshot_file") -> list[Column]:
    """Sort keys putting the newest snapshot first: stamp descending (invalid last), then name."""
    s = F.col(stamp) if isinstance(stamp, str) else stamp
    n = F.col(name) if isinstance(name, str) else name
    return [s.desc_nulls_last(), n.desc_nulls_last()]


def snapshot_catalog(df: DataFrame, file_col: str = "snapshot_file") -> DataFrame:
    """One row per distinct snapshot file: ``snapshot_file, stamp, valid, rows, recency``.

    Only the name column is scanned (column pruning); the aggregation is partial before the
    shuffle, so the shuffle carries one row per file and task.
    """
    files = df.groupBy(F.col(file_col).alias("snapshot_file")).agg(F.count(F.lit(1)).alias("rows"))
    files = files.withColumn("stamp", parse_snapshot_stamp("snapshot_file"))
    # The catalogue has one row per landed file, so this window is tiny.
    rank = Window.orderBy(*recency_order())
    return files.select(
        "snapshot_file",
        "stamp",
        F.col("stamp").isNotNull().alias("valid"),
        "rows",
        F.row_number().over(rank).alias("recency"),
    )


def choose_latest_snapshot(df: DataFrame, file_col: str = "snapshot_file") -> Snapshot:
    """The newest snapshot among the rows of ``df``; raises :class:`NoSnapshotError` when empty.

    Returns one small record to the driver (a name, a stamp, a count), so that the caller can
    filter the big table with a literal that Parquet pushes down to row groups.
    """
    files = df.groupBy(F.col(file_col).alias("snapshot_file")).agg(F.count(F.lit(1)).alias("rows"))
    files = files.withColumn("stamp", parse_snapshot_stamp("snapshot_file"))
    best = files.orderBy(*recency_order()).limit(1).collect()
    if not best:
        raise NoSnapshotError("no landed snapshot to choose from")
    row = best[0]
    return Snapshot(row["snapshot_file"], row["stamp"], int(row["rows"]))


def rows_of_snapshot(df: DataFrame, snapshot: Snapshot, file_col: str = "snapshot_file") -> DataFrame:
    """Rows of one snapshot; the equality filter reaches the Parquet scan."""
    return df.filter(F.col(file_col) == F.lit(snapshot.snapshot_file))


def utc_stamp(now: datetime | None = None) -> str:
    """``yyyyMMdd_HHmmss`` of the current UTC time."""
    return (now or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M%S")


# CSV options that make a round trip exact: quotes are escaped by doubling them, spaces are kept,
# and a field may hold newlines.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# Spark writes a null as an empty field and an empty string as "". Reading "" as this marker
# (a NUL character, which landed text does not carry) keeps the two apart; it becomes "" again.
EMPTY_MARKER = "\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "emptyValue": EMPTY_MARKER,
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


@dataclass(frozen=True)
class LandingResult:
    status: str  # "written" or "skipped"
    path: str | None
    rows: int


def write_snapshot(
    df: DataFrame,
    root: str,
    prefix: str,
    stamp: str | None = None,
    skip_empty: bool = True,
    suffix: str = "",
) -> LandingResult:
    """Land ``df`` as a stamped CSV snapshot folder ``<root>/<prefix>_<stamp><suffix>``.

    Nested values (structs, lists, maps) are written as JSON text. An empty input writes nothing
    when ``skip_empty``. Spark writes part files in parallel plus a ``_SUCCESS`` marker; the
    row count is observed during the write instead of by a second scan (the observation sits in
    the writing stage, whose task updates Spark applies once each). Errors propagate.
    """
    if skip_empty and df.isEmpty():
        return LandingResult("skipped", None, 0)
    path = posixpath.join(root, f"{prefix}_{stamp or utc_stamp()}{suffix}")
    return LandingResult("written", path, write_snapshot_as(df, path))


def write_snapshot_as(df: DataFrame, path: str) -> int:
    """Write ``df`` as the CSV snapshot folder ``path`` and return its number of rows."""
    flat = df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    from pyspark.sql.observation import Observation

    counter = Observation("landed_rows")
    observed = flat.observe(counter, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return int(counter.get["rows"])


def read_snapshot(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read a landed CSV snapshot, or several as one table, binding columns by header name rather than by position.

    Every column is read as text and converted with ``try_cast``, so a field that does not
    parse becomes null instead of failing the job. Integers written as ``5.0`` are accepted.
    A column missing from the file is a typed null. Empty strings and nulls stay distinct. Files above
    the size of a block are read by many tasks at once.
    """
    if largest_file(spark, path) > BLOCK_BYTES:
        raw = read_csv_blocks(spark, path, BLOCK_BYTES, emptyValue=EMPTY_MARKER)
    else:
        raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return typed_columns(raw, schema)


def largest_file(spark: SparkSession, path: str | Sequence[str]) -> int:
    """Bytes of the largest file at ``path``: a file, a folder of files, or several of them."""
    largest = 0
    for one in [path] if isinstance(path, str) else path:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(one)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        largest = max(largest, *(status.getLen() for status in fs.listStatus(hpath)), 0)
    return largest


def typed_columns(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` taken by name from a table of texts; what does not parse becomes null."""
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, T.StringType):
            c = F.when(c != F.lit(EMPTY_MARKER), c)
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            whole = F.regexp_extract(F.trim(c), r"^([+-]?\d+)(\.0+)?$", 1)
            cols.append(F.when(whole != "", whole.try_cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.when(c == F.lit(EMPTY_MARKER), F.lit("")).otherwise(c).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def list_snapshot_paths(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Landed snapshots of a prefix in a folder: plain ``.csv`` files, and snapshot folders that
    carry Spark's ``_SUCCESS`` marker (an unfinished write is ignored). Newest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith(prefix + "_"):
            continue
        if status.isDirectory():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(status.getPath().toString())
        elif name.endswith(".csv"):
            names.append(status.getPath().toString())
    if not names:
        return []
    ranked = spark.createDataFrame([(n,) for n in names], "snapshot_file string")
    ranked = ranked.withColumn("stamp", parse_snapshot_stamp("snapshot_file")).orderBy(*recency_order())
    return [r["snapshot_file"] for r in ranked.collect()]


def latest_snapshot_path(spark: SparkSession, root: str, prefix: str) -> str:
    """The newest complete snapshot in a landing folder; raises when there is none."""
    paths = list_snapshot_paths(spark, root, prefix)
    if not paths:
        raise NoSnapshotError(f"no complete {prefix} snapshot in {root}")
    return paths[0]
