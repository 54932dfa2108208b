"""The three forecasting models as mergeable state, so new hours never need the old ones again.

Two tables hold the state. ``LEVELS`` has one row per route: where its series starts and
ends, its weighted recent level and the spread of its hourly changes. ``BUCKETS`` has one row
per route, weekday and hour: count, means and centred products of step and volume. As the
regressors of the linear model are constant within a bucket but for the step, these at most
168 rows carry all that the seasonal and the linear model need.

The state ends at a route's last observed grid hour. The copies of that value up to the last
reading are added when a forecast is made, since the next reading replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.expressions import HOUR_MICROS, add_hours, micros_between, nan_to_null, weekday_monday0
from roadlens.operators.forecasting import by_model, model_forecasts, route_fits
from roadlens.operators.series import MIN_POINTS

# Series of this many hours or more have the longest span of the recent level, 24 hours.
FULL_SPAN_HOURS = 48
DECAY = 1.0 - 2.0 / 25.0

LEVELS = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("t0", T.TimestampNTZType()),
        T.StructField("t_last", T.TimestampNTZType()),
        T.StructField("n", T.LongType()),
        T.StructField("y_last", T.DoubleType()),
        T.StructField("weighted", T.DoubleType()),
        T.StructField("weights", T.DoubleType()),
        T.StructField("changes", T.LongType()),
        T.StructField("change_mean", T.DoubleType()),
        T.StructField("change_squares", T.DoubleType()),
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("largest", T.DoubleType()),
        T.StructField("first_hours", T.ArrayType(T.DoubleType())),
    ]
)
BUCKET = ["route_id", "dow", "hour"]
BUCKETS = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("points", T.LongType()),
        T.StructField("step", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("step_step", T.DoubleType()),
        T.StructField("step_volume", T.DoubleType()),
        T.StructField("volume_volume", T.DoubleType()),
    ]
)
State = tuple[DataFrame, DataFrame]


def readings(obs: DataFrame) -> DataFrame:
    """One row per route and exact time: ``y``, the mean of its counts, null if all are NaN."""
    return obs.groupBy("route_id", "timestamp").agg(F.avg(nan_to_null("vehicle_count")).alias("y"))


def grid_step(t0: str, timestamp: str) -> F.Column:
    """Whole hours from ``t0`` to a time on its grid; null off the grid."""
    off = micros_between(t0, timestamp)
    return F.when(off % HOUR_MICROS == 0, (off / HOUR_MICROS).cast("long"))


def _filled(points: DataFrame) -> DataFrame:
    """The hours up to each observed one (``route_id, t0, step, y``), with their change from the hour before.

    A point marked ``known`` is in the state already and only bounds the gap after it.
    """
    ordered = Window.partitionBy("route_id").orderBy("step")
    p = points.select(
        "*",
        F.lag("step").over(ordered).alias("step0"),
        F.lag("y").over(ordered).alias("y0"),
        F.max("step").over(Window.partitionBy("route_id")).alias("end"),
    ).where(~F.col("known"))
    slope = F.coalesce((F.col("y") - F.col("y0")) / (F.col("step") - F.col("step0")), F.lit(0.0))
    hours = F.sequence(F.coalesce(F.col("step0") + 1, F.lit(0).cast("long")), F.col("step"))
    p = p.withColumn("slope", slope).withColumn("at", F.explode(hours))
    between = F.coalesce(F.col("y0") + F.col("slope") * (F.col("at") - F.col("step0")), F.col("y"))
    return p.select(
        "route_id",
        "t0",
        "end",
        F.col("at").alias("step"),
        F.when(F.col("at") == F.col("step"), F.col("y")).otherwise(between).alias("y"),
        F.when(F.col("at") > 0, F.col("slope")).alias("change"),
    )


def _summed(hours: DataFrame) -> State:
    """State of a stretch of hours (``route_id, t0, end, step, y, change``) by itself; ``t_last`` is left null."""
    weight = F.pow(F.lit(DECAY), (F.col("end") - F.col("step")).cast("double"))
    early = F.when(F.col("step") < FULL_SPAN_HOURS, F.struct("step", "y"))
    levels = hours.groupBy("route_id").agg(
        F.first("t0").alias("t0"),
        F.lit(None).cast("timestamp_ntz").alias("t_last"),
        (F.max("step") + 1).alias("n"),
        F.max_by("y", "step").alias("y_last"),
        F.sum(weight * F.col("y")).alias("weighted"),
        F.sum(weight).alias("weights"),
        F.count("change").alias("changes"),
        F.coalesce(F.avg("change"), F.lit(0.0)).alias("change_mean"),
        F.coalesce(F.var_pop("change") * F.count("change"), F.lit(0.0)).alias("change_squares"),
        F.sum(F.abs("y")).alias("magnitude"),
        F.max(F.abs("y")).alias("largest"),
        F.transform(F.array_sort(F.collect_list(early)), lambda e: e["y"]).alias("first_hours"),
    )
    at, step, n = add_hours("t0", "step"), F.col("step").cast("double"), F.count(F.lit(1))
    buckets = hours.groupBy("route_id", weekday_monday0(at).alias("dow"), F.hour(at).alias("hour")).agg(
        n.alias("points"),
        F.avg(step).alias("step"),
        F.avg("y").alias("volume"),
        (F.var_pop(step) * n).alias("step_step"),
        (F.covar_pop(step, "y") * n).alias("step_volume"),
        (F.var_pop("y") * n).alias("volume_volume"),
    )
    return levels, buckets


def fit_state(obs: DataFrame) -> State:
    """State of every route with an observed grid hour, short ones included, from all its observations."""
    points = readings(obs)
    span = points.groupBy("route_id").agg(F.min("timestamp").alias("t0"), F.max("timestamp").alias("t_last"))
    seen = points.join(span.drop("t_last"), "route_id").withColumn("step", grid_step("t0", "timestamp"))
    seen = seen.where(F.col("step").isNotNull() & F.col("y").isNotNull()).withColumn("known", F.lit(False))
    levels, buckets = _summed(_filled(seen))
    return with_last_reading(levels, span.select("route_id", "t_last")), buckets


def with_last_reading(levels: DataFrame, last: DataFrame) -> DataFrame:
    """``levels`` with the later of its own and the given last reading time."""
    newer = last.withColumnRenamed("t_last", "newer")
    joined = levels.join(newer, "route_id", "left").withColumn("t_last", F.greatest("t_last", "newer"))
    return joined.select(*LEVELS.names)


def merge_state(old: State, later: State) -> State:
    """State of the hours of both, those of ``later`` directly following; its routes must be in ``old``."""
    a, b = F.col, lambda c: F.coalesce(F.col(f"b.{c}"), F.lit(0))
    j = old[0].alias("a").join(later[0].alias("b"), "route_id", "left")
    n = F.coalesce("b.n", "a.n")
    fade = F.pow(F.lit(DECAY), (n - a("a.n")).cast("double"))
    changes = a("a.changes") + b("changes")
    share = F.coalesce(F.try_divide(b("changes"), changes), F.lit(0.0))
    gap = b("change_mean") - a("a.change_mean")
    levels = j.select(
        "route_id",
        "a.t0",
        "a.t_last",
        n.alias("n"),
        F.coalesce("b.y_last", "a.y_last").alias("y_last"),
        (a("a.weighted") * fade + b("weighted")).alias("weighted"),
        (a("a.weights") * fade + b("weights")).alias("weights"),
        changes.alias("changes"),
        (a("a.change_mean") + gap * share).alias("change_mean"),
        (a("a.change_squares") + b("change_squares") + gap * gap * a("a.changes") * share).alias("change_squares"),
        (a("a.magnitude") + b("magnitude")).alias("magnitude"),
        F.greatest("a.largest", "b.largest").alias("largest"),
        F.concat("a.first_hours", F.coalesce("b.first_hours", F.array().cast("array<double>"))).alias("first_hours"),
    )

    def both(c: str) -> tuple[F.Column, F.Column]:
        return F.coalesce(F.col(f"a.{c}"), F.lit(0)), F.coalesce(F.col(f"b.{c}"), F.lit(0))

    j = old[1].alias("a").join(later[1].alias("b"), BUCKET, "full")
    n_a, n_b = both("points")
    gaps = {c: both(c)[1] - both(c)[0] for c in ("step", "volume")}

    def product(u: str, v: str) -> F.Column:
        return (sum(both(f"{u}_{v}")) + gaps[u] * gaps[v] * n_a * n_b / (n_a + n_b)).alias(f"{u}_{v}")

    buckets = j.select(
        *BUCKET,
        (n_a + n_b).alias("points"),
        *((both(c)[0] + gaps[c] * n_b / (n_a + n_b)).alias(c) for c in gaps),
        product("step", "step"),
        product("step", "volume"),
        product("volume", "volume"),
    )
    return levels, buckets


def extend_state(old: State, arrived: DataFrame) -> State:
    """``old`` with readings (``route_id, timestamp, y``) that all lie after its last observed hours."""
    last = arrived.groupBy("route_id").agg(F.max("timestamp").alias("t_last"))
    ends = old[0].select("route_id", "t0", (F.col("n") - 1).alias("step"), F.col("y_last").alias("y"), F.lit(True).alias("known"))
    new = arrived.join(ends.select("route_id", "t0"), "route_id").select(
        "route_id", "t0", grid_step("t0", "timestamp").alias("step"), "y", F.lit(False).alias("known")
    )
    new = new.where(F.col("step").isNotNull() & F.col("y").isNotNull())
    return merge_state((with_last_reading(old[0], last), old[1]), _summed(_filled(new.unionByName(ends))))


def _up_to_last_reading(state: State) -> State:
    """Adds the copies of the last observed value up to each route's last reading."""
    end = F.floor(micros_between("t0", "t_last") / HOUR_MICROS).cast("long")
    open_end = state[0].withColumn("end", end).where(F.col("end") >= F.col("n"))
    copies = open_end.select(
        "route_id", "t0", "end", F.explode(F.sequence("n", "end")).alias("step"), F.col("y_last").alias("y"), F.lit(0.0).alias("change")
    )
    return merge_state(state, _summed(copies))


def _recent_level() -> F.Column:
    """The weighted recent level; series too short for the full span are weighted anew from their stored hours."""
    n = F.col("n")
    keep = 1.0 - F.lit(2.0) / (F.greatest(F.lit(3), F.floor(n / 2)) + 1.0)
    weights = F.transform("first_hours", lambda y, i: F.pow(keep, (n - 1 - i).cast("double")))
    weighted = F.zip_with("first_hours", weights, lambda y, w: y * w)

    def total(c: F.Column) -> F.Column:
        return F.aggregate(c, F.lit(0.0), lambda s, x: s + x)

    return F.when(n < FULL_SPAN_HOURS, total(weighted) / total(weights)).otherwise(F.col("weighted") / F.col("weights"))


def forecast_from_state(state: State, horizon_hours: int = 24) -> DataFrame:
    """Every model's forecast of every modelable route: ``route_id, model, timestamp, predicted, sigma``.

    Equal to fitting the models on the whole series.
    """
    levels, buckets = _up_to_last_reading(state)
    routes = levels.where(F.col("n") >= MIN_POINTS).withColumn("level", _recent_level())
    routes = routes.join(route_fits(buckets, ["route_id"]).drop("n"), "route_id")
    ahead = F.explode(F.sequence(F.col("n"), F.col("n") + horizon_hours - 1))
    targets = routes.withColumn("step", ahead).withColumn("timestamp", add_hours("t0", "step"))
    targets = targets.withColumn("hour", F.hour("timestamp")).withColumn("dow", weekday_monday0("timestamp"))
    forecasts = by_model(model_forecasts(targets, buckets, ["route_id"]), ["route_id"])
    return forecasts.select("route_id", "model", "timestamp", "predicted", "sigma")
