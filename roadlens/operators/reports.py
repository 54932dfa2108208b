"""Listings, counts and summaries over stored tables.

Listings cut to a limit per filter: Spark plans ``orderBy(...).limit(k)`` as a
top-k (``TakeOrderedAndProject``) and ``row_number() <= k`` per group as a
window group limit, so neither sorts a whole table on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.expressions import HOUR_MICROS, hour_floor, micros_between, nan_to_null, weekday_monday0
from roadlens.operators.numbering import numbered

MAX_RECORD_LIMIT = 5000
# Share of a route's capacity from which a congestion alert of each severity is right.
ALERT_LEVELS = {"high": 0.8, "medium": 0.6}


def _ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """Rows in ``order`` cut to ``limit``, with a 1-based rank."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def list_records(
    obs: DataFrame,
    route_id: str | None = None,
    start=None,
    end=None,
    limit: int = 500,
) -> DataFrame:
    """Stored observations filtered by route and inclusive time bounds, newest first."""
    if limit > MAX_RECORD_LIMIT:
        raise ValueError(f"limit must be at most {MAX_RECORD_LIMIT}")
    if route_id is not None:
        obs = obs.where(F.col("route_id") == route_id)
    if start is not None:
        obs = obs.where(F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        obs = obs.where(F.col("timestamp") <= F.lit(end).cast("timestamp_ntz"))
    out = _ranked(obs, [F.col("timestamp").desc(), F.col("id").desc()], limit)
    return out.select("rank", *[c for c in obs.columns])


def list_routes(obs: DataFrame) -> DataFrame:
    """Every distinct route id (exact text), ranked in code-point order.

    Spark compares strings by their UTF-8 bytes, which orders like code points.
    """
    routes = numbered(obs.select("route_id").distinct(), [F.col("route_id")], "position")
    return routes.select("route_id", F.col("position").cast("int"))


def list_alerts(alerts: DataFrame, route_id: str | None = None, severity: str | None = None, limit: int = 100) -> DataFrame:
    if route_id is not None:
        alerts = alerts.where(F.col("route_id") == route_id)
    if severity is not None:
        alerts = alerts.where(F.col("severity") == severity)
    out = _ranked(alerts, [F.col("created_at").desc(), F.col("id").desc()], limit)
    return out.select("rank", *alerts.columns)


def list_anomalies(anomalies: DataFrame, route_id: str | None = None, limit: int = 100) -> DataFrame:
    if route_id is not None:
        anomalies = anomalies.where(F.col("route_id") == route_id)
    out = _ranked(anomalies, [F.col("timestamp").desc(), F.col("id").desc()], limit)
    return out.select("rank", *anomalies.columns)


def scenario_history(runs: DataFrame, route_id: str | None = None, limit: int = 20) -> DataFrame:
    """Stored what-if runs, newest first (ties by larger id), with their parameters and results."""
    if route_id is not None:
        runs = runs.where(F.col("route_id") == route_id)
    out = _ranked(runs, [F.col("created_at").desc(), F.col("id").desc()], limit)
    return out.select("rank", *runs.columns)


def forecast_history(runs: DataFrame, route_id: str | None = None, limit: int = 10) -> DataFrame:
    """Each route's latest stored forecast runs, headers only."""
    if route_id is not None:
        runs = runs.where(F.col("route_id") == route_id)
    rank = F.row_number().over(Window.partitionBy("route_id").orderBy(F.col("generated_at").desc(), F.col("id").desc()))
    return (
        runs.drop("data")
        .withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= limit)
        .select(
            "route_id",
            "rank",
            "id",
            "forecast_type",
            "model_used",
            "horizon",
            "generated_at",
            "accuracy_mae",
            "accuracy_mape",
            "generated_by",
        )
    )


def recent_volume(obs: DataFrame, last: int = 72) -> DataFrame:
    """Each route's last ``last`` raw readings, numbered oldest first."""
    newest = Window.partitionBy("route_id").orderBy(F.col("timestamp").desc(), F.col("id").desc())
    tail = obs.select("route_id", "id", "timestamp", "vehicle_count").withColumn("back", F.row_number().over(newest))
    tail = tail.where(F.col("back") <= last)
    oldest = Window.partitionBy("route_id").orderBy(F.col("timestamp").asc(), F.col("id").asc())
    return tail.select(
        "route_id", F.row_number().over(oldest).cast("int").alias("position"), "id", "timestamp", "vehicle_count"
    )


def _tagged(frames: list[tuple[str, DataFrame]], extra: str | None = None) -> DataFrame:
    """One narrow union of several tables, each row tagged with its table's name."""
    parts = []
    for tag, df in frames:
        cols = [F.lit(tag).alias("tag")]
        if extra is not None:
            cols.append((F.col(extra) if extra in df.columns else F.lit(None)).cast("string").alias(extra))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_summary(obs: DataFrame, alerts: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Headline counts and the sorted route list, as one row.

    The three tables are counted in one global aggregate over a tagged union:
    partial counts and partial route sets merge map-side, so only distinct
    route ids reach the final task.
    """
    t = _tagged([("records", obs), ("alerts", alerts), ("anomalies", anomalies)], extra="route_id")
    routes = F.collect_set(F.when(F.col("tag") == "records", F.col("route_id")))
    g = t.agg(
        F.count_if(F.col("tag") == "records").alias("total_records"),
        F.count_if(F.col("tag") == "alerts").alias("active_alerts"),
        F.count_if(F.col("tag") == "anomalies").alias("recent_anomalies"),
        F.array_sort(routes).alias("routes"),
    )
    return g.select(
        F.col("total_records").cast("long"),
        F.size("routes").cast("long").alias("total_routes"),
        F.col("active_alerts").cast("long"),
        F.col("recent_anomalies").cast("long"),
        "routes",
    )


def platform_stats(
    accounts: DataFrame | None,
    obs: DataFrame,
    runs: DataFrame,
    alerts: DataFrame,
    anomalies: DataFrame,
    simulations: DataFrame,
) -> DataFrame:
    """Users, administrators and row counts of each data table, as one row (0 for an empty table)."""
    frames = [
        ("traffic_records", obs),
        ("forecasts", runs),
        ("alerts", alerts),
        ("anomalies", anomalies),
        ("simulations", simulations),
    ]
    if accounts is not None:
        frames.append(("accounts", accounts))
    t = _tagged(frames, extra="role")
    tag = F.col("tag")
    g = t.agg(
        F.count_if(tag == "accounts").alias("total_users"),
        F.count_if((tag == "accounts") & (F.col("role") == "admin")).alias("total_admins"),
        F.count_if(tag == "traffic_records").alias("total_traffic_records"),
        F.count_if(tag == "forecasts").alias("total_forecasts_generated"),
        F.count_if(tag == "alerts").alias("total_alerts"),
        F.count_if(tag == "anomalies").alias("total_anomalies"),
        F.count_if(tag == "simulations").alias("total_simulations"),
    )
    return g.select(*[F.col(c).cast("long").alias(c) for c in g.columns])


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Alerts per route, type and severity, with reruns' repeats counted once."""
    per_alert = alerts.groupBy(
        "route_id", "alert_type", "severity", "run_id", "window_start", "window_end", "message"
    ).agg(F.count(F.lit(1)).alias("copies"))
    return per_alert.groupBy("route_id", "alert_type", "severity").agg(
        F.sum("copies").cast("long").alias("alerts"),
        F.count(F.lit(1)).cast("long").alias("distinct_alerts"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_end").alias("last_window_end"),
    )


def deduplicated_alerts(alerts: DataFrame) -> DataFrame:
    """Stored alerts with the repeats of reruns folded: one row per alert, first id and insert time kept.

    Alerts are repeats when equal in route, type, severity, run, window and
    message (nulls equal); ``copies`` says how many times each was stored.
    """
    key = ["run_id", "route_id", "alert_type", "severity", "message", "window_start", "window_end"]
    g = alerts.groupBy(*key).agg(
        F.min("id").alias("id"), F.min("created_at").alias("created_at"), F.count(F.lit(1)).cast("long").alias("copies")
    )
    return g.select("id", *key, "created_at", "copies")


def anomaly_recurrence(anomalies: DataFrame) -> DataFrame:
    """How often stored findings recur per route, weekday (Monday = 0) and hour of day.

    Each route hour with findings counts once, however many methods or
    repeated stores found it; the method and type counts say which methods
    found it and whether it was a spike or a drop. Many findings in one slot
    point at a recurring event rather than a one-off incident.
    """
    a = anomalies.select(
        "route_id",
        "timestamp",
        weekday_monday0("timestamp").alias("dow"),
        F.hour("timestamp").alias("hour"),
        "method",
        "anomaly_type",
    )

    def found(c: str, value: str) -> F.Column:
        return F.max((F.col(c) == value).cast("int")).alias(value)

    per_hour = a.groupBy("route_id", "dow", "hour", "timestamp").agg(
        found("method", "zscore"),
        found("method", "isolation_forest"),
        found("anomaly_type", "spike"),
        found("anomaly_type", "drop"),
    )
    return per_hour.groupBy("route_id", "dow", "hour").agg(
        F.count(F.lit(1)).cast("long").alias("findings"),
        F.sum("zscore").cast("long").alias("zscore_findings"),
        F.sum("isolation_forest").cast("long").alias("forest_findings"),
        F.sum("spike").cast("long").alias("spike_findings"),
        F.sum("drop").cast("long").alias("drop_findings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def anomaly_daily_summary(anomalies: DataFrame) -> DataFrame:
    """Stored findings per day, method and type: rows, distinct route hours, routes and scores."""
    a = anomalies.withColumn("day", F.to_date("timestamp"))
    per_hour = a.groupBy("day", "method", "anomaly_type", "route_id", "timestamp").agg(
        F.count(F.lit(1)).alias("rows"), F.max("score").alias("max_s"), F.sum("score").alias("sum_s")
    )
    per_route = per_hour.groupBy("day", "method", "anomaly_type", "route_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("hours"),
        F.max("max_s").alias("max_s"),
        F.sum("sum_s").alias("sum_s"),
    )
    return per_route.groupBy("day", "method", "anomaly_type").agg(
        F.sum("rows").cast("long").alias("findings"),
        F.sum("hours").cast("long").alias("distinct_findings"),
        F.count(F.lit(1)).cast("long").alias("routes"),
        F.max("max_s").alias("max_score"),
        (F.sum("sum_s") / F.sum("rows")).alias("mean_score"),
    )


def approx_daily_routes(obs: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Rows per day, exact, and active routes per day, by a mergeable HLL sketch.

    The sketch merges map-side, so a day with billions of rows ships only its
    registers. At ``lg_config_k = 12`` its relative error is about 1.6%; while
    a day has few distinct routes the sketch keeps their hash coupons rather
    than registers, so small counts come out exact.
    """
    d = obs.withColumn("day", F.to_date("timestamp"))
    return d.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("route_id", lg_config_k)).cast("long").alias("routes"),
    )


def forecast_run_points(runs: DataFrame) -> DataFrame:
    """One row per stored forecast point, numbered from 1 within its run."""
    exploded = runs.select(
        F.col("id").alias("run_id"),
        "route_id",
        "model_used",
        "horizon",
        F.posexplode("data").alias("pos", "p"),
    )
    return exploded.select(
        "run_id",
        (F.col("pos") + 1).cast("int").alias("point_index"),
        "route_id",
        "model_used",
        "horizon",
        F.col("p.timestamp").alias("timestamp"),
        F.col("p.predicted_volume").alias("predicted_volume"),
        F.col("p.congestion_level").alias("congestion_level"),
        F.col("p.lower_bound").alias("lower_bound"),
        F.col("p.upper_bound").alias("upper_bound"),
    )


def forecast_bands(points: DataFrame) -> DataFrame:
    """Chart view of forecast points: band width and congestion as a whole percentage (half up)."""
    width = F.col("upper_bound") - F.col("lower_bound")
    return points.select(
        "run_id",
        "point_index",
        "timestamp",
        "predicted_volume",
        # Null when either bound is; ``greatest`` alone would skip the null.
        F.when(width.isNotNull(), F.greatest(F.lit(0.0), width)).alias("band_width"),
        F.floor(F.lit(100.0) * F.col("congestion_level") + 0.5).cast("int").alias("congestion_pct"),
    )


def forecast_realized_accuracy(points: DataFrame, runs: DataFrame, series: DataFrame) -> DataFrame:
    """How accurate stored forecasts turned out against the observed hours that arrived since."""
    actual = series.where(~F.col("is_imputed")).select("route_id", "timestamp", F.col("vehicle_count").alias("actual"))
    m = points.join(actual, ["route_id", "timestamp"], "inner")
    d = F.when(F.col("actual") == 0, F.lit(1e-6)).otherwise(F.col("actual"))
    g = m.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("matched_points"),
        F.avg(F.abs(F.col("predicted_volume") - F.col("actual"))).alias("realized_mae"),
        (F.lit(100.0) * F.avg(F.abs((F.col("actual") - F.col("predicted_volume")) / d))).alias("realized_mape"),
    )
    heads = runs.select(F.col("id").alias("run_id"), "route_id", "model_used", F.col("accuracy_mae").alias("stored_mae"))
    return g.join(heads, "run_id", "inner").select(
        "run_id", "route_id", "model_used", "matched_points", "realized_mae", "realized_mape", "stored_mae"
    )


def forecast_model_drift(points: DataFrame, runs: DataFrame, series: DataFrame) -> DataFrame:
    """Realised error of stored forecasts per route, model and month the runs were made.

    Points match observed (not filled) hours of the current series. The
    month's realised MAE and MAPE weigh every matched point equally;
    ``mae_change`` is the difference from the route and model's previous month
    with matches, so a rising value flags a model going stale on that route.
    """
    actual = series.where(~F.col("is_imputed")).select("route_id", "timestamp", F.col("vehicle_count").alias("actual"))
    heads = runs.select(
        F.col("id").alias("run_id"),
        F.make_date(F.year("generated_at"), F.month("generated_at"), F.lit(1)).alias("month"),
        F.col("accuracy_mae").alias("stored_mae"),
    )
    m = points.join(actual, ["route_id", "timestamp"], "inner").join(heads, "run_id", "inner")
    d = F.when(F.col("actual") == 0, F.lit(1e-6)).otherwise(F.col("actual"))
    per_run = m.groupBy("route_id", "model_used", "month", "run_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum(F.abs(F.col("predicted_volume") - F.col("actual"))).alias("abs_error"),
        F.sum(F.abs((F.col("actual") - F.col("predicted_volume")) / d)).alias("rel_error"),
        F.first("stored_mae").alias("stored_mae"),
    )
    g = per_run.groupBy("route_id", "model_used", "month").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.sum("points").cast("long").alias("matched_points"),
        (F.sum("abs_error") / F.sum("points")).alias("realized_mae"),
        (F.lit(100.0) * F.sum("rel_error") / F.sum("points")).alias("realized_mape"),
        F.avg("stored_mae").alias("mean_stored_mae"),
    )
    previous = F.lag("realized_mae").over(Window.partitionBy("route_id", "model_used").orderBy("month"))
    return g.withColumn("mae_change", F.col("realized_mae") - previous)


def network_congestion_outlook(forecast: DataFrame) -> DataFrame:
    """Forecast congestion across all routes, hour by hour."""
    c = F.col("congestion_level")
    return forecast.groupBy("timestamp").agg(
        F.count(F.lit(1)).cast("long").alias("routes"),
        F.count_if(c >= 0.8).cast("long").alias("high_routes"),
        F.count_if((c >= 0.6) & (c < 0.8)).cast("long").alias("medium_routes"),
        F.avg(c).alias("mean_congestion"),
        F.sum("predicted_volume").alias("total_volume"),
    )


def hourly_volume(obs: DataFrame) -> DataFrame:
    """Per exact route and clock hour: readings, mean and max count (NaN ignored).

    The same aggregate runs on a batch of observations or on a stream of them.
    """
    y = nan_to_null("vehicle_count")
    return obs.groupBy("route_id", hour_floor("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("long").alias("readings"), F.avg(y).alias("mean_volume"), F.max(y).alias("max_volume")
    )


def alert_hit_rate(alerts: DataFrame, points: DataFrame, series: DataFrame) -> DataFrame:
    """How many stored congestion alerts came true, per route and severity.

    An alert can be checked once an hour of its window was observed. It is a hit if the
    observed volume, as a share of the capacity that the forecast assumed, reached the
    alert's level in some hour. Repeats stored by reruns count once.
    """
    key = ["route_id", "severity", "run_id", "window_start", "window_end", "message"]
    alerts = alerts.where("alert_type = 'congestion'").select(*key).distinct()
    forecast = points.where("predicted_volume > 0 and congestion_level is not null").select(
        F.col("run_id").alias("run"), "timestamp", (F.col("congestion_level") / F.col("predicted_volume")).alias("level_per_vehicle")
    )
    observed = series.where(~F.col("is_imputed")).select("route_id", hour_floor("timestamp").alias("hour"), "vehicle_count")
    in_window = (F.col("run_id") == F.col("run")) & F.col("timestamp").between(F.col("window_start"), F.col("window_end"))
    reached = (
        alerts.join(forecast, in_window, "left")
        .withColumn("hour", hour_floor("timestamp"))
        .join(observed, ["route_id", "hour"], "left")
        .groupBy(*key)
        .agg(F.max(F.col("level_per_vehicle") * F.col("vehicle_count")).alias("level"))
    )
    needed = F.coalesce(*(F.when(F.col("severity") == name, F.lit(level)) for name, level in ALERT_LEVELS.items()))
    checked = needed.isNotNull() & F.col("level").isNotNull()
    counts = reached.groupBy("route_id", "severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (F.col("level") >= needed - 1e-9)).alias("hits"),
    )
    return counts.withColumn("hit_rate", F.col("hits") / F.nullif("checked", F.lit(0)))


def forecast_in_force(obs: DataFrame, runs: DataFrame) -> DataFrame:
    """Each reading beside the forecast that users saw when it was taken.

    That is the latest run of its route generated before the reading with a point in the
    reading's hour; runs generated at the same time go by the larger id. Readings that no run
    covers keep their row. Per route hour, only the last run from before the hour and the
    few generated within it can be in force, so readings meet one short list on a key of route
    and hour, and a busy route spreads over many tasks.
    """
    points = runs.select("route_id", F.col("id").alias("run_id"), "generated_at", F.posexplode("data").alias("place", "point"))
    points = (
        points.groupBy("route_id", hour_floor("point.timestamp").alias("hour"), "generated_at", "run_id")
        .agg(F.min_by("point", "place").alias("point"))
        .withColumn("run", F.struct("generated_at", "run_id", "point.predicted_volume", "point.lower_bound", "point.upper_bound"))
    )
    earlier = F.col("generated_at") < F.col("hour")
    lists = points.groupBy("route_id", "hour").agg(
        F.max_by(F.when(earlier, F.col("run")), F.when(earlier, F.struct("generated_at", "run_id"))).alias("last_before"),
        F.collect_list(F.when(~earlier, F.col("run"))).alias("within"),
    )
    lists = lists.select("route_id", "hour", F.array_compact(F.concat(F.array("last_before"), "within")).alias("runs"))
    reading = obs.select("id", "route_id", "timestamp", nan_to_null("vehicle_count").alias("volume"), hour_floor("timestamp").alias("hour"))
    seen = F.filter("runs", lambda run: run["generated_at"] < F.col("timestamp"))
    joined = reading.join(lists, ["route_id", "hour"], "left").withColumn("run", F.array_max(seen))
    predicted, lower, upper = (nan_to_null(f"run.{c}") for c in ("predicted_volume", "lower_bound", "upper_bound"))
    return joined.select(
        "id",
        "route_id",
        "timestamp",
        "run.run_id",
        (micros_between("run.generated_at", "timestamp") / HOUR_MICROS).alias("lead_hours"),
        predicted.alias("predicted_volume"),
        (F.col("volume") - predicted).alias("error"),
        # Spelled out, since a single missing bound leaves the answer open even if the other one decides it.
        F.when(F.col("volume").isNotNull() & lower.isNotNull() & upper.isNotNull(), F.col("volume").between(lower, upper)).alias("within_band"),
    )


def weather_effects(obs: DataFrame) -> DataFrame:
    """Volume and speed in each kind of weather as multiples of clear hours.

    Normal values are the means of a route's clear readings in the same weekday and hour.
    Readings are first summed by route, weekday, hour and weather, so only these sums meet
    the normal values. A ratio without readings or with a divisor not above zero is null.
    """
    hour = ["route_id", "dow", "hour"]
    kind = F.lower(F.regexp_replace("weather", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    measures = {"volume": "vehicle_count", "speed": "avg_speed"}
    keys = ["route_id", weekday_monday0("timestamp").alias("dow"), F.hour("timestamp").alias("hour"), kind.alias("weather")]
    rows = obs.select(*keys, *(F.when(F.abs(c) < float("inf"), F.col(c)).alias(m) for m, c in measures.items()))
    sums = rows.where(F.col("weather") != "").groupBy(*hour, "weather").agg(
        *(F.sum(m).alias(f"{m}_sum") for m in measures), *(F.count(m).alias(f"{m}_rows") for m in measures)
    )
    clear = sums.where(F.col("weather") == "clear")
    normal = clear.select(*hour, *(F.try_divide(f"{m}_sum", f"{m}_rows").alias(f"{m}_normal") for m in measures))
    known = {m: F.col(f"{m}_normal").isNotNull() for m in measures}
    met = sums.join(normal, hour, "left").groupBy("weather").agg(
        F.coalesce(F.sum(F.when(known["volume"], F.col("volume_rows"))), F.lit(0)).alias("readings"),
        *(F.sum(F.when(known[m], F.col(f"{m}_sum"))).alias(m) for m in measures),
        *(F.sum(F.col(f"{m}_normal") * F.col(f"{m}_rows")).alias(f"{m}_normal") for m in measures),
    )
    ratios = (F.when(F.col(f"{m}_normal") > 0, F.col(m) / F.col(f"{m}_normal")).alias(f"{m}_mult") for m in measures)
    return met.select("weather", "readings", *ratios)
