"""Turns a table of raw documents into training shards.

Stages run in order, each on all that the one before it kept; every result is
written as Parquet and read back. Run it with ``run(spark, tables_dir)``, where the
folder holds ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.llm.decontamination import without_leaks
from roadlens.llm.mixing import mix_documents
from roadlens.llm.near_duplicates import without_near_duplicates
from roadlens.llm.ranking import good_documents
from roadlens.llm.sharding import shard_layout
from roadlens.sources.tables import materialize, read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that rank below the quality threshold."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reads sources by their weights, in training order; a document read again appears again."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deals the documents into shards and numbers them there."""
    return shard_layout(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
