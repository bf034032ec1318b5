"""Reading the landed raw tables and writing curated tables.

Raw tables are Parquet, one dataset per name below a root folder: ``<root>/<name>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into the Parquet scan.

A table in which rows repeat many times can be stored *counted*: equal rows share one stored row, and the column
``_copies`` says how many there are. :func:`all_copies` gives every row back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.sources.csv_blocks import read_csv_blocks, with_inferred_types

ORDER_EXTRACTS = "order_extracts"
STOCK_DOCS = "stock_docs"
STATUS_FEED = "status_feed"
GPS_FEED = "gps_feed"
CUSTODY_SCANS = "custody_scans"

COPIES = "_copies"
# Copies are generated in chunks, so that no array grows with their number.
COPIES_CHUNK = 1000


def table_path(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet", partition_by=None, **options) -> None:
    """Replace a curated table in full (a path, or a catalog table name when ``fmt='table'``)."""
    writer = df.write.mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "table":
        writer.saveAsTable(target)
    else:
        writer.format(fmt).save(target)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the table read back."""
    overwrite_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def all_copies(table: DataFrame) -> DataFrame:
    """Every row of a counted table, as often as it occurs; any other table as it is."""
    if COPIES not in table.columns:
        return table
    names = ", ".join(f"`{name}`" for name in table.columns if name != COPIES)
    return table.sparkSession.sql(f"SELECT {names} FROM {{table}} {_EACH_COPY}", table=table)


_EACH_COPY = f"""
LATERAL VIEW explode(sequence(0L, ({COPIES} - 1) DIV {COPIES_CHUNK})) AS _chunk
LATERAL VIEW explode(sequence(1L, least({COPIES_CHUNK}L, {COPIES} - _chunk * {COPIES_CHUNK}))) AS _copy
"""


def row_count(table: DataFrame) -> Column:
    """Aggregate giving the rows of a table; in a counted one, all copies count."""
    return F.coalesce(F.sum(COPIES), F.lit(0)) if COPIES in table.columns else F.count(F.lit(1))


def save_counted(counted: DataFrame, name: str, **options) -> DataFrame:
    """Save a counted table in the catalog as ``<name>_counted``, and ``name`` as a view of all its rows.

    Returns the counted table read back. A table (not a view) that already has the name ``name`` must be dropped before.
    """
    spark = counted.sparkSession
    overwrite_table(counted, f"{name}_counted", "table", **options)
    names = ", ".join(f"`{column}`" for column in counted.columns if column != COPIES)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {names} FROM {name}_counted {_EACH_COPY}")
    return spark.table(f"{name}_counted")


def read_table(spark: SparkSession, target: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a curated table back as the input of a later step."""
    if fmt == "table":
        return spark.table(target)
    return spark.read.format(fmt).options(**options).load(target)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **options,
) -> DataFrame:
    """Every row and column of a relational table, read in parallel ranges of a numeric key
    when ``partition_column`` is given (one JDBC connection per range, ``num_partitions`` in all)."""
    if partition_column is not None and num_partitions is None:
        raise ValueError("num_partitions is needed with partition_column")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def read_documents(spark: SparkSession, path: str, fmt: str = "json", schema=None, **options) -> DataFrame:
    """A whole document collection export. Columns are the union of the top-level keys;
    a missing key is null. Nested values stay structs, lists and maps."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """A CSV scan with header names and inferred column types. Fields may hold line breaks, and large
    files are read by many tasks. One extra pass infers the types; prefer a declared schema for large inputs."""
    return with_inferred_types(read_csv_blocks(spark, path, **options))
