"""One volume model for the whole network, trained on all routes together.

Each hour is described relative to its route's usual volume, so busy and quiet routes teach
the same model, and short routes borrow what the others show: how far the mean of the same
weekday and hour, the same hour of any day, last week's value and last week's level each
carry over, and what the calendar adds. A regression with Huber loss weighs these, so single
wild counts do not bend it. Training runs on the cluster. What the hours of a route have in common
is summed up in one row per route, which the hours look up where they lie: a series stored by
route is read in place, and neither it nor the model's inputs are moved or stored again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.expressions import TWO_PI, nz, weekday_monday0
from roadlens.sources.tables import materialize

WEEK_HOURS = 168
# Regression inputs: four volumes relative to the route's usual one, then the calendar.
RELATIVE = ["same_hour_of_week", "same_hour", "last_week", "last_week_level"]
CALENDAR = ["hour_sin", "hour_cos", "weekend"]
# Relative volumes beyond this come from near-empty or broken series and are set to it.
LARGEST_RATIO = 20.0


def _look_up(hours: DataFrame, routes: DataFrame) -> DataFrame:
    """``hours`` with the columns of their route's row, found by hash so that the hours need no sorting."""
    return hours.join(routes.hint("shuffle_hash"), "route_id")


def split_last_week(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training points and held-out last week; routes of under two weeks only train."""
    s = _look_up(series, series.groupBy("route_id").agg(F.count(F.lit(1)).alias("n")))
    held = (F.col("n") >= 2 * WEEK_HOURS) & (F.col("step") >= F.col("n") - WEEK_HOURS)
    return s.where(~held).drop("n"), s.where(held).drop("n")


def _count() -> F.Column:
    return F.when(F.abs("vehicle_count") < 1e100, F.col("vehicle_count"))


def _hour_of_week(timestamp: str) -> F.Column:
    """0 to 167, with the seven days of the same hour side by side."""
    return F.hour(timestamp) * 7 + weekday_monday0(timestamp)


def _weeks_back(step: F.Column) -> F.Column:
    return F.floor((F.col("n") - 1 - step) / WEEK_HOURS).cast("int")


def _by_place(place: str, value: F.Column) -> F.Column:
    return F.map_from_entries(F.collect_list(F.struct(place, value)))


def route_profiles(history: DataFrame) -> DataFrame:
    """What the model's inputs need of each route, in one row.

    ``n`` hours with a ``usual`` volume; ``week`` and ``day`` have the sum and number of the
    volumes at each hour of the week and of the day, ``levels`` the mean of each week, the last one first.
    """
    past = history.select("route_id", "step", _count().alias("y"), _hour_of_week("timestamp").alias("place"))
    buckets = past.groupBy("route_id", "place").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("y").alias("sum"), F.count("y").alias("rows"), F.sum(F.abs("y")).alias("size")
    )
    routes = buckets.groupBy("route_id").agg(
        F.sum("hours").alias("n"),
        nz(F.try_divide(F.sum("size"), F.sum("rows")), 1.0).alias("usual"),
        _by_place("place", F.struct(F.coalesce("sum", F.lit(0.0)).alias("sum"), "rows")).alias("sums"),
    )
    none = F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("rows"))
    week = F.transform(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1)), lambda i: F.coalesce(F.try_element_at("sums", i), none))

    def total(hour: F.Column) -> F.Column:
        days = F.slice("week", hour * 7 + 1, 7)
        return F.reduce(days, none, lambda a, d: F.struct((a["sum"] + d["sum"]).alias("sum"), (a["rows"] + d["rows"]).alias("rows")))

    routes = routes.withColumn("week", week).withColumn("day", F.transform(F.sequence(F.lit(0), F.lit(23)), total))
    weekly = _look_up(past, routes.select("route_id", "n")).groupBy("route_id", _weeks_back(F.col("step")).alias("back"))
    levels = weekly.agg(F.avg("y").alias("level")).groupBy("route_id").agg(_by_place("back", F.col("level")).alias("by_week"))
    weeks = F.sequence(F.lit(0), F.array_max(F.map_keys("by_week")))
    levels = levels.select("route_id", F.transform(weeks, lambda w: F.try_element_at("by_week", w)).alias("levels"))
    return materialize(routes.drop("sums").join(levels, "route_id"), "route_profiles")


def describe(targets: DataFrame, routes: DataFrame) -> DataFrame:
    """``targets`` with their route's ``usual`` volume and the model's inputs, all taken from the profiles of a history.

    Targets are hours of the history itself, to train on, or of the week after it, each with
    ``y_before``, the volume a week earlier. A target with a ``known`` volume is left out of
    its own means. Inputs that a short history lacks fall back to a wider mean, last to the usual volume.
    """
    t = _look_up(targets, routes)
    own, own_row = F.coalesce("known", F.lit(0.0)), F.col("known").isNotNull().cast("int")
    hour = F.hour("timestamp")

    def mean_of_others(sums: str, place: F.Column) -> F.Column:
        found = F.get(sums, place)
        return F.try_divide(found["sum"] - own, found["rows"] - own_row)

    same_hour = F.coalesce(mean_of_others("day", hour), F.col("usual"))
    same_hour_of_week = F.coalesce(mean_of_others("week", _hour_of_week("timestamp")), same_hour)
    level = F.coalesce(F.get("levels", _weeks_back(F.col("step")) + 1), F.col("usual"))
    inputs = [same_hour_of_week, same_hour, F.coalesce("y_before", same_hour_of_week), level]
    angle = F.lit(TWO_PI) * hour / 24.0
    return t.select(
        *targets.columns,
        "usual",
        same_hour_of_week.alias("seasonal"),
        *(_ratio(value).alias(name) for name, value in zip(RELATIVE, inputs)),
        F.sin(angle).alias("hour_sin"),
        F.cos(angle).alias("hour_cos"),
        (weekday_monday0("timestamp") >= 5).cast("double").alias("weekend"),
    )


def _ratio(value: F.Column) -> F.Column:
    return F.greatest(F.lit(-LARGEST_RATIO), F.least(F.lit(LARGEST_RATIO), value / F.col("usual")))


def train(history: DataFrame) -> PipelineModel:
    """Fits the model on every hour of every route in ``history``, which must not be empty."""
    week_before = F.lag(_count(), WEEK_HOURS).over(Window.partitionBy("route_id").orderBy("step"))
    hours = history.select("route_id", "step", "timestamp", _count().alias("known"), week_before.alias("y_before"))
    rows = describe(hours, route_profiles(history))
    rows = rows.where(F.col("known").isNotNull()).withColumn("ratio", _ratio(F.col("known")))
    inputs = VectorAssembler(inputCols=[*RELATIVE, *CALENDAR], outputCol="inputs")
    regression = LinearRegression(featuresCol="inputs", labelCol="ratio", predictionCol="share", loss="huber", regParam=1e-4, maxIter=50)
    return Pipeline(stages=[inputs, regression]).fit(rows.select("ratio", *RELATIVE, *CALENDAR))


def predict(model: PipelineModel, history: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` (``route_id, step, timestamp``, within a week after ``history``) with ``predicted`` and ``seasonal``.

    ``seasonal`` is the plain mean of the same weekday and hour, for comparison.
    """
    routes = route_profiles(history)
    last_week = _look_up(history, routes.select("route_id", "n")).where(F.col("step") >= F.col("n") - WEEK_HOURS)
    before = last_week.select("route_id", (F.col("step") + WEEK_HOURS).alias("step"), _count().alias("y_before"))
    hours = targets.join(before, ["route_id", "step"], "left").withColumn("known", F.lit(None).cast("double"))
    rows = describe(hours, routes)
    out = model.transform(rows).withColumn("predicted", F.greatest(F.lit(0.0), F.col("share") * F.col("usual")))
    return out.select(*targets.columns, "predicted", "seasonal")


def holdout_errors(predictions: DataFrame) -> DataFrame:
    """Median and mean error of the network model and of the seasonal means, over the measured hours."""
    measured = predictions.where(~F.col("is_imputed"))
    models = F.array(*(F.struct(F.lit(m).alias("model"), F.abs(F.col(c) - F.col("actual")).alias("error")) for m, c in
                       (("network", "predicted"), ("seasonal", "seasonal"))))
    return measured.select(F.explode(models).alias("e")).groupBy("e.model").agg(
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx("e.error", 0.5, 10_000).alias("median_error"),
        F.avg("e.error").alias("mean_error"),
    )
