"""Joins anomaly findings into incidents that spread over hours and compared routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.expressions import HOUR_MICROS, add_hours, hour_floor, micros_between
from roadlens.operators.components import connected_components
from roadlens.sources.tables import materialize


def _node(hour: Column, route: str) -> Column:
    """Name of a route hour; names sort by hour, then route."""
    return F.concat(hour.cast("string"), F.lit(" "), F.col(route))


def incident_hours(anomalies: DataFrame, links: DataFrame) -> DataFrame:
    """(``incident``, ``route_id``, ``hour``, ``node``, ``findings``) of every route hour with findings.

    Route hours are connected when they follow each other on one route, or lie in the
    same hour on two routes of which one lists the other for comparison. An incident is a
    maximal group of connected route hours, named by the first of them.
    """
    found = anomalies.groupBy("route_id", hour_floor("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("findings"))
    found = materialize(found.withColumn("node", _node(F.col("hour"), "route_id")), "route_hours")
    following = found.select(F.col("node").alias("a"), _node(add_hours("hour", F.lit(1)), "route_id").alias("b"))
    compared = found.join(links.select("route_id", "sibling_id").distinct(), "route_id")
    compared = compared.select(F.col("node").alias("a"), _node(F.col("hour"), "sibling_id").alias("b"))
    pairs = following.unionByName(compared).join(found.select(F.col("node").alias("b")), "b", "left_semi")
    grouped = found.join(connected_components(pairs), "node", "left")
    return grouped.select(F.coalesce("component", "node").alias("incident"), "route_id", "hour", "node", "findings")


def network_incidents(anomalies: DataFrame, links: DataFrame) -> DataFrame:
    """One row per incident (see :func:`incident_hours`). Every finding, repeated ones included, counts in exactly one."""
    return (
        incident_hours(anomalies, links)
        .groupBy("incident")
        .agg(
            F.min("hour").alias("started_at"),
            F.min_by("route_id", "node").alias("first_route"),
            F.max("hour").alias("ended_at"),
            F.count_distinct("route_id").alias("routes"),
            F.count(F.lit(1)).alias("route_hours"),
            F.sum("findings").alias("findings"),
        )
        .drop("incident")
    )


def foreseen_incidents(anomalies: DataFrame, links: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per incident, how many alerts announced it before it began, how many came later, and the lead of the first.

    An alert belongs to an incident when its window overlaps one of the incident's hours on
    the alert's route. Alerts that reruns stored again count once, from their first copy on.
    Windows are cut into hours, so both sides meet on a key of route and hour.
    """
    hours = materialize(incident_hours(anomalies, links), "incident_hours")
    incidents = hours.groupBy("incident").agg(F.min("hour").alias("started_at"), F.min_by("route_id", "node").alias("first_route"))
    same = [c for c in alerts.columns if c not in ("id", "created_at")]
    windows = alerts.where("window_start is not null and window_end is not null").groupBy(*same).agg(F.min("created_at").alias("created_at"))
    windows = materialize(windows.withColumn("alert", F.monotonically_increasing_id()), "alert_windows")
    first, last = hour_floor("window_start"), hour_floor("window_end")
    covered = windows.where(first <= last).select(
        "alert", "created_at", "route_id", F.explode(F.sequence(first, last, F.expr("interval 1 hour"))).alias("hour")
    )
    met = covered.join(hours, ["route_id", "hour"]).select("incident", "alert", "created_at").distinct()
    early = F.col("created_at") < F.col("started_at")
    return (
        incidents.join(met, "incident", "left")
        .groupBy("incident", "started_at", "first_route")
        .agg(
            F.count_if(early).alias("early_alerts"),
            F.count_if(~early).alias("late_alerts"),
            F.min(F.when(early, F.col("created_at"))).alias("first_alert"),
        )
        .select(
            "started_at",
            "first_route",
            "early_alerts",
            "late_alerts",
            (micros_between("first_alert", "started_at") / HOUR_MICROS).alias("lead_hours"),
        )
    )
