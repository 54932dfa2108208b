"""Raw observations to regular hourly series, plus data-quality views.

A route's grid is ``t0 + k hours`` from its first reading ``t0`` up to its last
reading. Readings on the grid are averaged per exact timestamp; readings off
the grid are ignored. Missing grid points are filled linearly between the
nearest observed points; before the first or after the last observed point
the nearest observed value is copied.

Plan shape: one exchange that deals the readings of each route over several tasks, an
aggregate on ``(route_id, timestamp)`` there, one exchange of the
grid points on ``route_id``, then windows and the grid expansion inside those partitions.
Every later per-route operator reuses that partitioning. The number of partitions is fixed,
since the small grid points grow to the many hours of the series only after the exchange. A route's work is
bounded by the hours its history spans, not by how many rows it has, so a
route holding a third of all rows still reduces to one short series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.expressions import HOUR_MICROS, add_hours, micros_between, nan_to_null

MIN_POINTS = 8
# A route's readings are dealt over this many tasks until only its hours are left.
ROUTE_SHARES = 16
SERIES_COLUMNS = ["route_id", "timestamp", "step", "vehicle_count", "is_imputed"]


def route_observations(obs: DataFrame, routes: list[str] | None = None) -> DataFrame:
    """Observations of the chosen routes (exact ids), with the fields the analytics use.

    The route filter and the projection reach the Parquet scan.
    """
    if routes is not None:
        obs = obs.where(F.col("route_id").isin(list(routes)))
    return obs.select("id", "timestamp", "route_id", "vehicle_count", "avg_speed", "congestion_level")


def _timestamp_points(obs: DataFrame, details: bool = False, parts: int | None = None) -> DataFrame:
    """One row per exact (route_id, timestamp) with grid position and raw-row counts.

    ``y`` is the mean of the non-NaN counts at that time (null when there are
    none). With ``details`` the raw-row problem counters are added too. ``t0``/``t_last`` are the route's first and last reading and ``n`` the
    grid size; ``on_grid`` marks timestamps a whole number of hours after ``t0``.
    """
    aggs = [F.avg(nan_to_null("vehicle_count")).alias("y"), F.count(F.lit(1)).alias("readings")]
    if details:
        late = F.col("created_at") > add_hours("timestamp", F.lit(24))
        aggs += [
            F.count_if(F.col("vehicle_count") < 0).alias("negative_rows"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
            F.count_if(F.col("source") == "manual").alias("manual_rows"),
        ]
    # A grouped aggregate joined back rather than a window: it combines
    # map-side, so a route with very many distinct times is never one task.
    span = obs.groupBy("route_id").agg(F.min("timestamp").alias("t0"), F.max("timestamp").alias("t_last"))
    obs = obs.withColumn("share", F.pmod(F.hash("timestamp"), F.lit(ROUTE_SHARES)))
    if parts:
        # Spark would merge partitions by their compressed size, so that tasks grow with the table.
        obs = obs.repartition(parts, "route_id", "share")
    points = obs.groupBy("route_id", "share", "timestamp").agg(*aggs)
    # Were the join by route alone, the windows after it would share its exchange, and all
    # times of a route with very many readings, off-grid ones too, would meet in one task.
    span = span.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(ROUTE_SHARES - 1))))
    points = points.join(span, ["route_id", "share"]).drop("share")
    off = micros_between("t0", "timestamp")
    span = micros_between("t0", "t_last")
    return (
        points.withColumn("off_micros", off)
        .withColumn("n", F.floor(span / F.lit(HOUR_MICROS)).cast("long") + 1)
        .withColumn("on_grid", (off % F.lit(HOUR_MICROS)) == 0)
    )


def _observed_grid_points(obs: DataFrame, min_points: int = MIN_POINTS, parts: int | None = None) -> DataFrame:
    """Observed grid points of modelable routes, each with the next observed point, in ``parts`` partitions by route."""
    parts = parts or int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pts = _timestamp_points(obs, parts=parts).where(
        F.col("on_grid") & F.col("y").isNotNull() & (F.col("n") >= min_points)
    )
    pts = pts.select("route_id", "t0", "n", (F.col("off_micros") / F.lit(HOUR_MICROS)).cast("long").alias("k"), "y")
    pts = pts.repartition(parts, "route_id")
    ordered = Window.partitionBy("route_id").orderBy("k")
    return pts.select(
        "route_id",
        "t0",
        "n",
        "k",
        "y",
        F.lead("k").over(ordered).alias("k_next"),
        F.lead("y").over(ordered).alias("y_next"),
        F.lag("k").over(ordered).isNull().alias("is_first"),
    )


def hourly_series(obs: DataFrame, min_points: int = MIN_POINTS, parts: int | None = None) -> DataFrame:
    """Gap-free hourly series of every route with at least ``min_points`` grid points.

    Columns: route_id, timestamp, step, vehicle_count, is_imputed. Each observed
    point expands to itself plus the missing steps up to the next observed point,
    so filling needs no second pass over the grid. The result lies in ``parts`` partitions by
    route, by default as many as ``spark.sql.shuffle.partitions``.
    """
    return _gap_free(_observed_grid_points(obs, min_points, parts)).select(*SERIES_COLUMNS)


def _gap_free(pts: DataFrame) -> DataFrame:
    """Each observed grid point with the missing hours up to the next one, and the route's ``t0``."""
    start = F.when(F.col("is_first"), F.lit(0).cast("long")).otherwise(F.col("k"))
    end = F.coalesce(F.col("k_next") - 1, F.col("n") - 1)
    grid = pts.withColumn("step", F.explode(F.sequence(start, end)))
    slope = (F.col("y_next") - F.col("y")) / (F.col("k_next") - F.col("k")).cast("double")
    value = (
        F.when(F.col("step") <= F.col("k"), F.col("y"))
        .when(F.col("k_next").isNull(), F.col("y"))
        .otherwise(slope * (F.col("step") - F.col("k")).cast("double") + F.col("y"))
    )
    return grid.select(
        "route_id",
        add_hours("t0", F.col("step")).alias("timestamp"),
        F.col("step"),
        value.alias("vehicle_count"),
        (F.col("step") != F.col("k")).alias("is_imputed"),
        "t0",
    )


def changed_hours(points: DataFrame, batch: int) -> DataFrame:
    """The hours of the series that the readings of one batch changed, with each route's ``t0``.

    ``points`` holds every reading time of the routes in the batch: ``route_id, timestamp, y``
    and the first and last batch that brought readings for it. A changed point changes the
    filled hours on both sides; a reading before all others moves the grid, so that the whole
    route changes.
    """
    earlier = F.when(F.col("first_batch") < batch, F.col("timestamp"))
    span = points.groupBy("route_id").agg(
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t_last"),
        F.min(earlier).alias("old_t0"),
        F.max(earlier).alias("old_t_last"),
    )
    off = micros_between("t0", "timestamp")
    seen = points.join(span, "route_id").where((off % HOUR_MICROS == 0) & F.col("y").isNotNull())
    seen = seen.withColumn("k", (off / HOUR_MICROS).cast("long")).withColumn("is_new", F.col("last_batch") == batch)
    ordered = Window.partitionBy("route_id").orderBy("k")
    pts = seen.select(
        "*",
        (F.floor(micros_between("t0", "t_last") / HOUR_MICROS).cast("long") + 1).alias("n"),
        F.lead("k").over(ordered).alias("k_next"),
        F.lead("y").over(ordered).alias("y_next"),
        F.lead("is_new").over(ordered).alias("next_is_new"),
        F.lag("k").over(ordered).isNull().alias("is_first"),
    )
    moved = F.col("old_t0").isNull() | (F.col("t0") < F.col("old_t0"))
    longer = F.coalesce("next_is_new", F.col("t_last") > F.col("old_t_last"))
    return _gap_free(pts.where(moved | F.col("is_new") | longer))


def series_quality(obs: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Grid size, share of missing grid points and modelability of every route.

    Short routes are reported, not dropped, so one bad route never fails a job.
    """
    pts = _timestamp_points(obs)
    q = pts.groupBy("route_id").agg(
        F.first("t0").alias("first_timestamp"),
        F.first("t_last").alias("last_timestamp"),
        F.first("n").alias("n_points"),
        F.count_if(F.col("on_grid") & F.col("y").isNotNull()).alias("observed"),
    )
    return q.select(
        "route_id",
        "first_timestamp",
        "last_timestamp",
        F.col("n_points").cast("long").alias("n_points"),
        (F.lit(1.0) - F.col("observed") / F.col("n_points")).alias("gap_ratio"),
        (F.col("n_points") >= min_points).alias("modelable"),
    )


def route_data_quality(obs: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Raw data problems per route next to its series quality, in one pass over the rows."""
    pts = _timestamp_points(obs, details=True)
    q = pts.groupBy("route_id").agg(
        F.sum("readings").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_timestamps"),
        F.sum(F.when(~F.col("on_grid"), F.col("readings")).otherwise(0)).alias("off_grid_rows"),
        F.sum("negative_rows").alias("negative_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("manual_rows").alias("manual_rows"),
        F.first("n").alias("n_points"),
        F.count_if(F.col("on_grid") & F.col("y").isNotNull()).alias("observed"),
    )
    return q.select(
        "route_id",
        F.col("raw_rows").cast("long"),
        (F.col("raw_rows") - F.col("distinct_timestamps")).cast("long").alias("repeated_rows"),
        F.col("off_grid_rows").cast("long"),
        F.col("negative_rows").cast("long"),
        F.col("late_rows").cast("long"),
        F.col("manual_rows").cast("long"),
        F.col("n_points").cast("long"),
        (F.lit(1.0) - F.col("observed") / F.col("n_points")).alias("gap_ratio"),
        (F.col("n_points") >= min_points).alias("modelable"),
    )


def series_span_check(obs: DataFrame) -> DataFrame:
    """How much of each route's hourly grid its readings cover, and its longest stretch of filled hours.

    One row per route with readings, short ones included: the grid size, the
    grid points observed, the longest run of missing grid hours (before the
    first, between two, or after the last observed point) and its share of the
    grid. A reading typed into the wrong year shows up as one gap covering
    nearly the whole grid, which tells a caller which reading to correct.
    """
    pts = _timestamp_points(obs)
    route = pts.groupBy("route_id").agg(F.first("t0").alias("t0"), F.first("t_last").alias("t_last"), F.first("n").alias("n"))
    seen = pts.where(F.col("on_grid") & F.col("y").isNotNull()).withColumn(
        "k", (F.col("off_micros") / F.lit(HOUR_MICROS)).cast("long")
    )
    inner = F.lead("k").over(Window.partitionBy("route_id").orderBy("k")) - F.col("k") - 1
    longest = seen.withColumn("inner_gap", inner).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("observed"),
        F.min("k").alias("k_first"),
        F.max("k").alias("k_last"),
        F.max("inner_gap").alias("inner_gap"),
    )
    j = route.join(longest, "route_id", "left")
    gap = F.when(
        F.col("observed").isNull(), F.col("n")
    ).otherwise(F.greatest(F.col("k_first"), F.coalesce(F.col("inner_gap"), F.lit(0)), F.col("n") - 1 - F.col("k_last")))
    return j.select(
        "route_id",
        F.col("t0").alias("first_timestamp"),
        F.col("t_last").alias("last_timestamp"),
        F.col("n").cast("long").alias("n_points"),
        F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed_points"),
        gap.cast("long").alias("longest_gap_hours"),
        (gap / F.col("n")).alias("longest_gap_share"),
    )


def series_gaps(obs: DataFrame, min_points: int = MIN_POINTS, parts: int | None = None) -> DataFrame:
    """Every run of filled hours in the hourly series, with the observed values around it.

    Runs are exactly the stretches between consecutive observed grid points, plus
    a leading run before the first and a trailing run after the last, so no
    gaps-and-islands pass over the expanded grid is needed.
    """
    pts = _observed_grid_points(obs, min_points, parts)
    k, k_next, nothing = F.col("k"), F.col("k_next"), F.lit(None).cast("double")

    def gap(first: F.Column, last: F.Column, before: F.Column, after: F.Column) -> F.Column:
        return F.struct(first.alias("g0"), last.alias("g1"), before.alias("before_value"), after.alias("after_value"))

    # Each observed point tells of the gap after it, the first one also of the gap before it.
    leading = F.when(F.col("is_first") & (k > 0), gap(F.lit(0).cast("long"), k - 1, nothing, F.col("y")))
    following = gap(k + 1, F.coalesce(k_next, "n") - 1, F.col("y"), F.col("y_next"))
    following = F.when(F.coalesce(k_next, "n") - k > 1, following)
    gaps = pts.select("route_id", "t0", F.inline(F.array_compact(F.array(leading, following))))
    return gaps.select(
        "route_id",
        add_hours("t0", F.col("g0")).alias("gap_start"),
        add_hours("t0", F.col("g1")).alias("gap_end"),
        (F.col("g1") - F.col("g0") + 1).cast("long").alias("missing_hours"),
        "before_value",
        "after_value",
    )


def repeated_readings(obs: DataFrame) -> DataFrame:
    """Route hours reported more than once and how far the repeated counts disagree."""
    y = nan_to_null("vehicle_count")
    g = obs.groupBy("route_id", "timestamp").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("vehicle_count").alias("distinct_counts"),
        F.min(y).alias("min_count"),
        F.max(y).alias("max_count"),
        F.avg(y).alias("mean_count"),
    )
    return g.where(F.col("readings") > 1).select(
        "route_id",
        "timestamp",
        F.col("readings").cast("long"),
        F.col("distinct_counts").cast("long"),
        "min_count",
        "max_count",
        "mean_count",
    )
