"""Calendar, rolling and cyclical features of hourly series, and weekly profiles.

All windows are partitioned by ``route_id`` (the series' existing partitioning),
so none of these adds a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.expressions import TWO_PI, weekday_monday0


def calendar_columns(series: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Adds hour (0-23), dow (Monday = 0) and is_weekend (1 on Saturday and Sunday)."""
    dow = weekday_monday0(ts)
    return (
        series.withColumn("hour", F.hour(ts))
        .withColumn("dow", dow)
        .withColumn("is_weekend", (dow >= 5).cast("int"))
    )


def time_features(series: DataFrame) -> DataFrame:
    """Calendar features plus a trailing 3-point mean and 6-point sample std.

    Both trailing frames include the current point and shrink at the start of a
    series; the std of a single point is 0.
    """
    ordered = Window.partitionBy("route_id").orderBy("step")
    return calendar_columns(series).select(
        "route_id",
        "timestamp",
        "vehicle_count",
        "hour",
        "dow",
        "is_weekend",
        F.avg("vehicle_count").over(ordered.rowsBetween(-2, 0)).alias("rolling_mean_3h"),
        F.coalesce(F.stddev_samp("vehicle_count").over(ordered.rowsBetween(-5, 0)), F.lit(0.0)).alias(
            "rolling_std_6h"
        ),
    )


def cyclical_regressors(frame: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Adds the six regressors of the linear model.

    step is hours since the route's first grid time (already on the frame);
    sine and cosine of the hour of day and of the day of week; weekend flag.
    """
    hour = F.hour(ts).cast("double")
    dow = weekday_monday0(ts).cast("double")
    return (
        frame.withColumn("hour_sin", F.sin(F.lit(TWO_PI) * hour / 24.0))
        .withColumn("hour_cos", F.cos(F.lit(TWO_PI) * hour / 24.0))
        .withColumn("dow_sin", F.sin(F.lit(TWO_PI) * dow / 7.0))
        .withColumn("dow_cos", F.cos(F.lit(TWO_PI) * dow / 7.0))
        .withColumn("is_weekend", (weekday_monday0(ts) >= 5).cast("int"))
    )


def regression_features(series: DataFrame) -> DataFrame:
    return cyclical_regressors(series).select(
        "route_id", "timestamp", "step", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "is_weekend"
    )


def weekly_profile(series: DataFrame) -> DataFrame:
    """Volume profile per route, weekday (Monday = 0) and hour of day."""
    return (
        calendar_columns(series)
        .groupBy("route_id", "dow", "hour")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.avg("vehicle_count").alias("mean_volume"),
            F.stddev_samp("vehicle_count").alias("std_volume"),
        )
        .select(
            "route_id",
            F.col("dow").cast("int"),
            F.col("hour").cast("int"),
            F.col("points").cast("long"),
            "mean_volume",
            "std_volume",
        )
    )
