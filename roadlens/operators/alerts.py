"""Congestion, spike and accident-risk alerts raised from rounded forecasts.

Input: forecast rows ``route_id, timestamp, predicted_volume, congestion_level``
(rounded as published) and each route's unrounded historical mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.expressions import nz, round_half_even

CONGESTION_HIGH = 0.8
CONGESTION_MEDIUM = 0.6
SPIKE_MEDIUM_PCT = 30.0
SPIKE_HIGH_PCT = 60.0
RISK_VOLATILITY = 0.35

ALERT_COLUMNS = ["route_id", "alert_order", "alert_type", "severity", "window_start", "window_end", "message"]


def _minute(ts: str) -> F.Column:
    """The wall-clock time to the minute, as ``2024-01-05 07:00``."""
    return F.substring(F.col(ts).cast("string"), 1, 16)


def congestion_alerts(forecast: DataFrame, high: float = CONGESTION_HIGH, medium: float = CONGESTION_MEDIUM) -> DataFrame:
    """One alert per unbroken run of forecast hours with the same severity."""
    sev = F.when(F.col("congestion_level") >= high, "high").when(F.col("congestion_level") >= medium, "medium")
    ordered = Window.partitionBy("route_id").orderBy("timestamp")
    f = forecast.withColumn("severity", sev)
    f = f.withColumn(
        "new_run", (~F.col("severity").eqNullSafe(F.lag("severity").over(ordered))).cast("int")
    ).withColumn("run", F.sum("new_run").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    runs = (
        f.where(F.col("severity").isNotNull())
        .groupBy("route_id", "run", "severity")
        .agg(F.min("timestamp").alias("window_start"), F.max("timestamp").alias("window_end"))
    )
    return runs.select(
        "route_id",
        F.lit("congestion").alias("alert_type"),
        "severity",
        "window_start",
        "window_end",
        F.format_string(
            "%s: %s congestion, %s - %s", "route_id", "severity", _minute("window_start"), _minute("window_end")
        ).alias("message"),
    )


def spike_alerts(forecast: DataFrame, means: DataFrame) -> DataFrame:
    """One alert per forecast hour at least 30% above the route's historical mean."""
    f = forecast.join(means, "route_id", "inner")
    base = nz("hist_mean", 1.0)
    pct = (F.col("predicted_volume") - base) / base * 100.0
    f = f.withColumn("pct", pct).where(F.col("pct") >= SPIKE_MEDIUM_PCT)
    return f.select(
        "route_id",
        F.lit("spike").alias("alert_type"),
        F.when(F.col("pct") >= SPIKE_HIGH_PCT, "high").otherwise("medium").alias("severity"),
        F.col("timestamp").alias("window_start"),
        F.col("timestamp").alias("window_end"),
        F.format_string(
            "%s: volume +%.0f%% over mean, %s", "route_id", round_half_even("pct", 0), _minute("timestamp")
        ).alias("message"),
    )


def accident_risk_alerts(forecast: DataFrame) -> DataFrame:
    """One alert over the whole horizon when the forecast is both volatile and congested."""
    ordered = Window.partitionBy("route_id").orderBy("timestamp")
    f = forecast.withColumn("d", F.col("predicted_volume") - F.lag("predicted_volume").over(ordered))
    g = f.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.stddev_pop("d").alias("vol"),
        nz(F.avg("predicted_volume"), 1.0).alias("mean_p"),
        F.avg("congestion_level").alias("mean_c"),
        F.min("timestamp").alias("window_start"),
        F.max("timestamp").alias("window_end"),
    )
    risky = (F.col("points") > 3) & (F.col("vol") / F.col("mean_p") > RISK_VOLATILITY) & (
        F.col("mean_c") >= CONGESTION_MEDIUM
    )
    return g.where(risky).select(
        "route_id",
        F.lit("accident_risk").alias("alert_type"),
        F.lit("medium").alias("severity"),
        "window_start",
        "window_end",
        F.format_string(
            "%s: accident risk, volume varies by %.0f%% at mean congestion %.2f",
            "route_id",
            100 * F.col("vol") / F.col("mean_p"),
            "mean_c",
        ).alias("message"),
    )


def forecast_alerts(forecast: DataFrame, series: DataFrame) -> DataFrame:
    """All alerts of each route's forecast, numbered congestion, spike, then accident risk."""
    means = series.groupBy("route_id").agg(F.avg("vehicle_count").alias("hist_mean"))
    kinds = F.create_map(
        F.lit("congestion"), F.lit(0), F.lit("spike"), F.lit(1), F.lit("accident_risk"), F.lit(2)
    )
    alerts = (
        congestion_alerts(forecast).unionByName(spike_alerts(forecast, means)).unionByName(accident_risk_alerts(forecast))
    )
    order = F.row_number().over(
        Window.partitionBy("route_id").orderBy(kinds[F.col("alert_type")], F.col("window_start"))
    )
    return alerts.select(
        "route_id",
        order.cast("int").alias("alert_order"),
        "alert_type",
        "severity",
        "window_start",
        "window_end",
        "message",
    )
