"""Running totals inside groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BUCKETS = 4096


def running_total(
    df: DataFrame,
    group: str,
    value: Column,
    order: list[Column],
    name: str,
    buckets: int = BUCKETS,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows that precede a row in its group.

    A group's rows are laid out in a fixed shuffled order: first by a hash bucket
    of ``order``, then by ``order``. Each bucket is summed by itself and shifted by
    the total of the buckets before it, so a group holding a third of all rows is
    still spread over ``buckets`` parts. The input is read twice and must not change. Rows equal in ``order`` share a bucket and
    take successive places. ``group`` must not be null. The columns of ``per_group``, a
    table with one row per group, ride along with the shifts, which saves a join.
    """
    bucket, base = f"{name}_bucket", f"{name}_base"
    df = df.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = W.partitionBy(group).orderBy(bucket).rowsBetween(W.unboundedPreceding, -1)
    shifts = (
        df.groupBy(group, bucket)
        .agg(F.sum(value).alias("total"))
        .select(group, bucket, F.coalesce(F.sum("total").over(before), F.lit(0)).alias(base))
    )
    if per_group is not None:
        shifts = shifts.join(per_group, group)
    inside = W.partitionBy(group, bucket).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (
        df.join(shifts, [group, bucket])
        .withColumn(name, F.col(base) + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop(bucket, base)
    )
