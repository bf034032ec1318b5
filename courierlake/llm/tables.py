"""Helpers the text operators share: reading a table, word patterns, staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.session import new_work_dir, prepare

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``, with the session settings applied."""
    prepare(spark)
    # The operators write a table between their steps, so shuffle files can go after each of them.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` into the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and their sizes are known
    when Spark chooses between a broadcast and a shuffled join.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def words_of(text: Column, pattern: str = WORD) -> Column:
    """All words of a text in order, repeats included."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def ascii_lower(word: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` is much faster than ``translate`` but also changes letters such as É. A word that
    ``lower`` leaves unchanged holds no A-Z, so only the others need the exact mapping.
    """
    return F.when(F.lower(word) == word, word).otherwise(
        F.translate(word, ASCII_UPPER, ASCII_UPPER.lower())
    )
