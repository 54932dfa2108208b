"""A filter of fixed size that lets every wanted hash pass, and few others while the wanted ones are few."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# 8 MB of bits: of the hashes that are not wanted, one in 16 passes when four million are.
KEY_BITS = 1 << 26


class HashFilter:
    """One bit for every remainder of a hash; set for the wanted hashes."""

    def __init__(self, hashes: DataFrame, size: int = KEY_BITS):
        """Takes a table with a single bigint column and the number of bits, a multiple of 64.

        The bits are put together on the cluster, so at most ``size`` / 64 rows are collected.
        """
        name = hashes.columns[0]
        slots = hashes.dropna().select(F.pmod(name, F.lit(size)).cast("long").alias("slot"))
        words = (
            slots.select((F.col("slot") / 64).cast("long").alias("word"), F.expr("shiftleft(1L, CAST(slot % 64 AS INT))").alias("bit"))
            .groupBy("word")
            .agg(F.bit_or("bit").alias("bits"))
            .toPandas()
        )
        self.size, packed = size, np.zeros(size // 64, np.int64)
        packed[words.word] = words.bits
        self.bits = hashes.sparkSession.sparkContext.broadcast(packed)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each signed 64-bit hash may be wanted; for use in tasks."""
        slots = hashes % self.size
        return (self.bits.value[slots >> 6] >> (slots & 63)) & 1 == 1

    def column(self, hashes: Column) -> Column:
        """The same as a column."""

        @F.arrow_udf("boolean")
        def may_be_wanted(column: pa.Array) -> pa.Array:
            return pa.array(self.passes(column.to_numpy(zero_copy_only=False)))

        return may_be_wanted(hashes)


def without_keys(docs: DataFrame, removed: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose key is not in the one-column table ``removed``; rows without a key stay.

    Only rows that pass a filter of the removed keys are joined, so most texts stay where they are.
    """
    removed = removed.select(F.col(removed.columns[0]).cast(docs.schema[key].dataType).alias("removed_key")).dropna()
    removed = removed.distinct()
    suspected = HashFilter(removed.select(F.xxhash64("removed_key"))).column(F.xxhash64(key))
    checked = docs.where(suspected).join(removed, F.col(key) == F.col("removed_key"), "left_anti")
    return docs.where(~suspected).unionByName(checked)
