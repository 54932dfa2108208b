"""Forecasts as they would have been made at past dates, scored against what was measured later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.expressions import nan_to_null

SEPARATOR = "|"


def known_by_cutoff(obs: DataFrame, cutoffs: list[str]) -> DataFrame:
    """The observations stored by each cutoff, under a route id that starts with the cutoff.

    Each cutoff's view of a route is then a route of its own, so that all dates are
    forecast in one pass. Observations stored after the last cutoff are left out.
    """
    dates = F.array(*(F.lit(c).cast("timestamp_ntz") for c in sorted(set(cutoffs))))
    by_then = F.filter(F.array_distinct(dates), lambda w: F.col("created_at") <= w)
    rows = obs.select("route_id", "timestamp", "vehicle_count", F.explode(by_then).alias("cutoff"))
    key = F.concat(F.col("cutoff").cast("string"), F.lit(SEPARATOR), F.col("route_id"))
    return rows.select(key.alias("route_id"), "timestamp", "vehicle_count")


def replay_scores(predictions: DataFrame, obs: DataFrame, z: float) -> DataFrame:
    """Error and band hits per cutoff and route of ``route_id, timestamp, model_used, predicted, sigma``.

    A forecast hour is matched when any reading of exactly that route and time has a count,
    whenever it arrived. An actual value on a bound counts as inside.
    """
    cutoff = F.substring_index("route_id", SEPARATOR, 1)
    route = F.expr(f"substring(route_id, locate('{SEPARATOR}', route_id) + 1)")
    p = predictions.select(
        cutoff.cast("timestamp_ntz").alias("cutoff"), route.alias("route_id"), "timestamp", "model_used", "predicted", "sigma"
    )
    asked = obs.join(p.select("route_id", "timestamp").distinct(), ["route_id", "timestamp"], "left_semi")
    actual = asked.groupBy("route_id", "timestamp").agg(F.avg(nan_to_null("vehicle_count")).alias("actual"))
    miss = F.col("actual") - F.col("predicted")
    lower = F.greatest(F.lit(0.0), F.col("predicted") - z * F.col("sigma"))
    inside = (F.col("actual") >= lower - 1e-6) & (miss <= z * F.col("sigma") + 1e-6)
    return p.join(actual, ["route_id", "timestamp"], "left").groupBy("cutoff", "route_id").agg(
        F.first("model_used").alias("model_used"),
        F.count("actual").alias("matched_hours"),
        F.avg(F.abs(miss)).alias("mae"),
        F.count_if(F.coalesce(inside, F.lit(False))).alias("in_band"),
    ).select("cutoff", "route_id", "model_used", "matched_hours", "mae", "in_band")
