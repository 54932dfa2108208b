"""Stable assignment of documents to shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.running import running_total
from roadlens.sources.tables import read_table

SHARDS = 40
# Bytes that a record takes in a shard besides its text.
RECORD_OVERHEAD = 16
# Records of a shard that are written together.
RECORDS_PER_FILE = 10_000


def jump_shards(key: Column, shards: int) -> Column:
    """``struct(shard, grown_shard)``: the key's shard among ``shards`` and among one more.

    Jump consistent hashing: a key starts in shard 0 and jumps ahead through
    ever larger shard numbers, each jump drawn from a pseudo-random stream that
    the key alone seeds. Its shard is the last number reached below the shard
    count, so adding a shard moves a key either nowhere or into the new shard.
    The stream is ``xxhash64(key, step)``. A null key is a key like any other.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(2.0**53)
        ahead = F.floor((at["reached"] + 1) / draw)
        return F.struct(
            F.least(ahead, F.lit(shards + 1)).cast("long").alias("reached"),
            F.when(ahead < shards, ahead).otherwise(at["shard"]).cast("int").alias("shard"),
            F.when(ahead <= shards, ahead).otherwise(at["grown_shard"]).cast("int").alias("grown_shard"),
        )

    start = F.struct(
        F.lit(0).cast("long").alias("reached"), F.lit(0).alias("shard"), F.lit(0).alias("grown_shard")
    )
    # Every jump goes at least one shard ahead, so this many steps always suffice.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)


def shard_documents(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Puts each row into a shard by its key and numbers the rows of each shard.

    Returns ``row`` (the input row as a struct, so extra columns of any name pass
    through), ``size`` (UTF-8 bytes of the text plus the record overhead),
    ``text_crc32``, ``shard``, ``grown_shard`` and ``slot``, which counts from 0
    without gaps in each shard. Null texts count as empty. Rows with equal keys
    share a shard and take separate slots. An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.col(key).alias("key"),
        (F.octet_length(body) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jump_shards(F.col(key), shards).alias("at"),
    ).select("row", "key", "size", "text_crc32", "at.shard", "at.grown_shard")
    order = [F.col("key"), F.col("text_crc32"), F.col("size")]
    return running_total(placed, "shard", F.lit(1), order, "slot").drop("key")


def shard_layout(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with their ``shard`` and ``slot``, dealt out so that each shard's records lie together in slot order.

    A shard spreads over as many partitions as its records need. These two columns
    replace any of the same name.
    """
    placed = shard_documents(docs, shards)
    columns = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    piece = F.floor(F.col("slot") / RECORDS_PER_FILE)
    dealt = placed.select(*columns, "shard", "slot").repartition("shard", piece)
    return dealt.sortWithinPartitions("shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot among 40 shards, and its shard once a 41st is appended."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "text")
    placed = shard_documents(sized)
    return placed.select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        "grown_shard",
    )
