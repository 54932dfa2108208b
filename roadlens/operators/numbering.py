"""Numbering the rows of a whole table in order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.sources.tables import materialize


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``: each row's place, from 1, in the order of ``order``.

    Rows are dealt into ranges of that order; each range is numbered by itself and
    shifted by the sizes of the ranges before it. ``order`` must tell all rows apart.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.repartitionByRange(parts, *order).withColumn("range_no", F.spark_partition_id())
    ranges = materialize(ranges, "ranges")
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so this window is tiny.
    shifts = ranges.groupBy("range_no").agg(F.count(F.lit(1)).alias("n"))
    shifts = shifts.select("range_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    inside = F.row_number().over(Window.partitionBy("range_no").orderBy(*order))
    return ranges.join(shifts, "range_no").withColumn(name, F.col("shift") + inside).drop("range_no", "shift")
