"""Shared steps of the jobs: reading stored tables and materialising the hourly series."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.scenarios import check_requests, route_baselines
from roadlens.operators.series import hourly_series
from roadlens.sources.tables import materialize, read_table, scratch_folder


def observations(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    """Stored observations, of ``routes`` only if given; that filter reaches the Parquet scan."""
    obs = read_table(spark, tables_dir, "traffic_records")
    return obs if routes is None else obs.where(F.col("route_id").isin(routes))


def with_siblings(links: DataFrame, routes: list[str] | None) -> tuple[DataFrame, list[str] | None]:
    """The comparison lists of ``routes``, and these routes with all they are compared with."""
    if routes is None:
        return links, None
    links = links.where(F.col("route_id").isin(routes))
    siblings = links.select("sibling_id").dropna().distinct().toLocalIterator()
    return links, sorted({*routes, *(row[0] for row in siblings)})


# Readings whose series one task works on, on average.
READINGS_PER_TASK = 250_000


def route_parts(obs: DataFrame, copies: int = 1) -> int:
    """Partitions by route for work on ``obs``: ``spark.sql.shuffle.partitions``, or more for a larger table.

    So the memory of one task stays the same as the table grows. Rows of a stored table are
    counted from the footers of its files. ``copies`` tells how many times each reading is used.
    """
    least = int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil(obs.count() * copies / READINGS_PER_TASK))


def stored_series(obs: DataFrame, name: str, parts: int | None = None) -> DataFrame:
    """The hourly series of ``obs`` as a table bucketed by route in the shared scratch folder.

    This both cuts lineage and records the route partitioning in the table, so
    every later per-route window, aggregate and grouped fit reads co-located
    buckets without a shuffle. The series is computed in partitions by the same hash of the
    route, so each task writes exactly one bucket file and the filled hours never move.
    """
    n = parts or int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _bucketed(hourly_series(obs, parts=n), name, n)


def bucketed_series(s: DataFrame, name: str) -> DataFrame:
    """A series that lies elsewhere as a table bucketed by route, like that of :func:`stored_series`."""
    n = route_parts(s)
    return _bucketed(s.repartition(n, "route_id"), name, n)


def _bucketed(s: DataFrame, name: str, n: int) -> DataFrame:
    spark = s.sparkSession
    table = f"roadlens_{name}_{uuid.uuid4().hex[:12]}"
    path = scratch_folder(spark, name, table)
    s.write.bucketBy(n, "route_id").sortBy("route_id", "step").option("path", path).saveAsTable(table)
    return spark.table(table)


def series(
    spark: SparkSession, tables_dir: str, materialized: bool = True, routes: list[str] | None = None
) -> DataFrame:
    """Hourly series of every modelable route (of ``routes`` only if given), read from the stored observations.

    Only the three columns the series needs are read from Parquet. Materialised,
    the series is a route-bucketed table (see :func:`stored_series`).
    """
    obs = observations(spark, tables_dir, routes).select("route_id", "timestamp", "vehicle_count")
    parts = route_parts(obs) if routes is None else None
    return stored_series(obs, "hourly_series", parts) if materialized else hourly_series(obs, parts=parts)


def what_if_inputs(
    spark: SparkSession, tables_dir: str, routes: list[str] | None = None, alternates: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The checked what-if requests (on ``routes`` only if given) and the baselines of their routes.

    The requests' routes, with ``alternates`` also those that take diverted traffic, filter the
    observations as they are read: one request costs one route's series, not the network's.
    """
    requests = read_table(spark, tables_dir, "scenario_requests")
    if routes is not None:
        requests = requests.where(F.col("route_id").isin(routes))
    wanted = requests.select("route_id")
    if alternates:
        wanted = wanted.union(requests.select(F.explode("affected_alternate_routes")))
    obs = observations(spark, tables_dir).select("route_id", "timestamp", "vehicle_count")
    obs = obs.join(wanted.dropna().distinct(), "route_id", "left_semi")
    s = stored_series(obs, "requested_series")
    return check_requests(requests, s), route_baselines(s)
