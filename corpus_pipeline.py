"""From raw documents to training shards: the text operators in the order a corpus goes through them.

Each stage takes the documents that the stage before it kept, and is written before the next one
starts, so a lost executor or a restarted job never repeats more than one stage. All stages but the
last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlake.llm.phrase_index import without_contamination
from courierlake.llm.quality_rules import good_documents
from courierlake.llm.simhash_dedup import without_near_duplicates
from courierlake.llm.source_mixing import mixed_documents
from courierlake.llm.tables import read_table, staged
from courierlake.llm.training_order import write_training_order
from courierlake.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of every source up to its share of the words, some of them twice."""
    return mixed_documents(docs)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards in training order and return the place of every sequence."""
    return write_training_order(docs, new_work_dir(spark, "training-shards"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("training order", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns what the last one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
