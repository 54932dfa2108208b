"""Per-route forecasting: three models, holdout backtest, model selection and banded forecasts.

``fold`` 0 is a route's whole series, forecast ``H`` hours ahead; ``fold`` 1 is
its series without the last ``k`` points, forecast ``k`` hours ahead to score it
against them.

The three built-in models need no series once it is summed up: its profile has at
most 168 rows per route and fold, one per weekday and hour, and holds every sum that
they use (see :func:`model_profile`), the held-out volumes included. So one scan of the
series fits and scores all of them.

A caller's model is a function ``model(data, targets) -> predictions`` over DataFrames:

* ``data``: ``route_id, fold, step, timestamp, vehicle_count, change, hour, dow, n_fold, horizon, t0``
* ``targets``: ``route_id, fold, horizon_step, step, timestamp, hour, dow``
* result: ``route_id, fold, timestamp, predicted, sigma``
"""

from __future__ import annotations

import sys

import warnings
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.session import ship_by_value
from roadlens.sources.tables import materialize
from roadlens.functions.expressions import (
    MODELS,
    TWO_PI,
    add_hours,
    nz,
    round_half_even,
    weekday_monday0,
)

ship_by_value(sys.modules[__name__])

Model = Callable[[DataFrame, DataFrame], DataFrame]

HORIZON_HOURS = {"24h": 24, "7d": 168}
FORECAST_TYPES = {"24h": "hourly_24h", "7d": "daily_7d"}
Z_90 = 1.645
KEY = ["route_id", "fold"]
PREDICTION_COLUMNS = ["route_id", "fold", "timestamp", "predicted", "sigma"]


def resolve_horizon(horizon: str) -> str:
    if horizon not in HORIZON_HOURS:
        warnings.warn(f"unknown horizon {horizon!r}; using 24h", stacklevel=2)
        return "24h"
    return horizon


def holdout_size(n: F.Column) -> F.Column:
    """k = min(12, max(3, n // 5)) points held out for the backtest."""
    return F.least(F.lit(12), F.greatest(F.lit(3), F.floor(n / 5).cast("int")))


def folds(series: DataFrame, horizon_hours: int, backtest: bool = True) -> tuple[DataFrame, DataFrame]:
    """Training data and target times of both folds of every route.

    A route is backtested only when ``n > k + 6``; its fold 1 keeps the first
    ``n - k`` points. The fold copies are produced by ``explode``, which keeps
    the series' ``route_id`` partitioning. ``change`` is the volume's change from
    the hour before, ``t0`` the route's first hour.
    """
    ordered = Window.partitionBy("route_id").orderBy("step")
    route = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    s = series.withColumn("n", F.count(F.lit(1)).over(route)).withColumn("k", holdout_size(F.col("n")))
    s = s.withColumn("change", F.col("vehicle_count") - F.lag("vehicle_count").over(ordered))
    scored = (F.col("n") > F.col("k") + 6) if backtest else F.lit(False)
    s = s.withColumn("fold", F.explode(F.when(scored, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    s = s.where((F.col("fold") == 0) | (F.col("step") < F.col("n") - F.col("k")))
    whole = F.col("fold") == 0
    data = s.select(
        "route_id",
        "fold",
        "step",
        "timestamp",
        "vehicle_count",
        "change",
        F.hour("timestamp").alias("hour"),
        weekday_monday0("timestamp").alias("dow"),
        F.when(whole, F.col("n")).otherwise(F.col("n") - F.col("k")).alias("n_fold"),
        F.when(whole, F.lit(horizon_hours)).otherwise(F.col("k")).alias("horizon"),
        add_hours("timestamp", -F.col("step")).alias("t0"),
    )
    return data, fold_targets(data.where(F.col("step") == 0))


def fold_targets(spans: DataFrame) -> DataFrame:
    """The hours to forecast, given ``route_id, fold, n_fold, horizon, t0`` of every fold."""
    targets = spans.withColumn("horizon_step", F.explode(F.sequence(F.lit(1), F.col("horizon"))))
    targets = targets.withColumn("step", F.col("n_fold") - 1 + F.col("horizon_step")).withColumn(
        "timestamp", add_hours("t0", F.col("step"))
    )
    return targets.select(
        "route_id",
        "fold",
        F.col("horizon_step").cast("int"),
        F.col("step").cast("long"),
        "timestamp",
        F.hour("timestamp").alias("hour"),
        weekday_monday0("timestamp").alias("dow"),
    )


def horizon_grid(series: DataFrame, horizon: str = "24h") -> DataFrame:
    """The future hourly timestamps each route is forecast for."""
    _, targets = folds(series, HORIZON_HOURS[resolve_horizon(horizon)], backtest=False)
    return targets.select("route_id", "horizon_step", "timestamp")


# --------------------------------------------------------------------------- models

# Spread of the volumes or of their changes, relative to the mean magnitude, that is rounding noise.
EXACT_FIT = 1e-9
# A linear fit whose residuals spread by no more than this share of the largest volume is exact:
# centred products cannot tell a smaller spread from rounding noise.
EXACT_LINEAR_FIT = 1e-6

REGRESSORS = ["x_step", "x_hsin", "x_hcos", "x_dsin", "x_dcos", "x_wknd"]


def with_regressors(df: DataFrame) -> DataFrame:
    hour = F.col("hour").cast("double")
    dow = F.col("dow").cast("double")
    return (
        df.withColumn("x_step", F.col("step").cast("double"))
        .withColumn("x_hsin", F.sin(F.lit(TWO_PI) * hour / 24.0))
        .withColumn("x_hcos", F.cos(F.lit(TWO_PI) * hour / 24.0))
        .withColumn("x_dsin", F.sin(F.lit(TWO_PI) * dow / 7.0))
        .withColumn("x_dcos", F.cos(F.lit(TWO_PI) * dow / 7.0))
        .withColumn("x_wknd", (F.col("dow") >= 5).cast("double"))
    )


PAIRS = [(i, j) for i in range(6) for j in range(i, 6)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def solve_normal_equations(cov: pd.Series, cxy: pd.Series) -> pd.Series:
    """Minimum-norm least-squares slopes from centred moments, batched over routes.

    ``pinv`` of the regressor covariance gives the minimum-norm solution on
    mean-centred regressors, which is what a rank-deficient short series needs.
    """
    if len(cov) == 0:
        return pd.Series([], dtype=object)
    upper = np.stack(cov.to_numpy())
    m = np.zeros((len(cov), 6, 6))
    for p, (i, j) in enumerate(PAIRS):
        m[:, i, j] = upper[:, p]
        m[:, j, i] = upper[:, p]
    rhs = np.stack(cxy.to_numpy())
    beta = np.einsum("bij,bj->bi", np.linalg.pinv(m, rcond=1e-12, hermitian=True), rhs)
    return pd.Series(list(beta))


def model_profile(data: DataFrame) -> DataFrame:
    """One row per route, fold, weekday and hour with all that the three models need of the series.

    As the regressors of the linear model are constant within a row but for the step, its
    centred products of step and volume are enough. ``weighted`` and ``weights`` sum up the
    recent level: span = max(3, min(24, n // 2)) and weights ``(1 - a)^(n - 1 - i)`` with
    ``a = 2 / (span + 1)``.
    """
    span = F.greatest(F.lit(3), F.least(F.lit(24), F.floor(F.col("n_fold") / 2)))
    weight = F.pow(1.0 - F.lit(2.0) / (span + 1.0), (F.col("n_fold") - 1 - F.col("step")).cast("double"))
    step, y, n = F.col("step").cast("double"), F.col("vehicle_count"), F.count(F.lit(1))
    held = F.col("step") >= F.col("n_fold") - holdout_size(F.col("n_fold"))
    return data.groupBy(*KEY, "dow", "hour").agg(
        n.alias("points"),
        F.avg(step).alias("step"),
        F.avg(y).alias("volume"),
        (F.var_pop(step) * n).alias("step_step"),
        (F.covar_pop(step, y) * n).alias("step_volume"),
        (F.var_pop(y) * n).alias("volume_volume"),
        F.sum(weight * y).alias("weighted"),
        F.sum(weight).alias("weights"),
        F.count("change").alias("changes"),
        F.coalesce(F.avg("change"), F.lit(0.0)).alias("change_mean"),
        F.coalesce(F.var_pop("change") * F.count("change"), F.lit(0.0)).alias("change_squares"),
        F.sum(F.abs(y)).alias("magnitude"),
        F.max(F.abs(y)).alias("largest"),
        F.max(y).alias("highest"),
        F.max("n_fold").alias("n_fold"),
        F.max("horizon").alias("horizon"),
        F.max("t0").alias("t0"),
        F.max(F.when(held, F.col("step"))).alias("held_step"),
        F.max(F.when(held, y)).alias("held_volume"),
    )


def held_out(profile: DataFrame) -> DataFrame:
    """The volumes that the backtest holds out, as ``route_id, timestamp, vehicle_count``.

    They span less than a day, so each weekday and hour of the whole series has one at most.
    """
    held = profile.where((F.col("fold") == 0) & F.col("held_step").isNotNull())
    return held.select("route_id", add_hours("t0", F.col("held_step")).alias("timestamp"), F.col("held_volume").alias("vehicle_count"))


def route_fits(profile: DataFrame, key: list[str], *more: F.Column) -> DataFrame:
    """Per ``key``: hours, mean and spread of the volume, the linear model and ``more`` aggregates of the profile.

    The linear model is its ``intercept``, its ``slopes`` and the spread of its ``residual``,
    the population standard deviation before forecasts are floored at zero.
    """
    values = [*REGRESSORS, "volume"]
    b = with_regressors(profile)
    group, n = Window.partitionBy(*key), F.col("points")
    b = b.select("*", *((F.sum(n * F.col(v)).over(group) / F.sum(n).over(group)).alias(f"mean_{v}") for v in values))
    within = {("x_step", "x_step"): "step_step", ("x_step", "volume"): "step_volume", ("volume", "volume"): "volume_volume"}

    def product(u: str, v: str) -> F.Column:
        across = n * (F.col(u) - F.col(f"mean_{u}")) * (F.col(v) - F.col(f"mean_{v}"))
        return F.sum(across + F.col(within[u, v]) if (u, v) in within else across) / F.sum(n)

    sums = b.groupBy(*key).agg(
        F.sum(n).alias("n"),
        F.array(*(F.first(f"mean_{v}") for v in REGRESSORS)).alias("means"),
        F.first("mean_volume").alias("mean"),
        F.array(*(product(REGRESSORS[i], REGRESSORS[j]) for i, j in PAIRS)).alias("cov"),
        F.array(*(product(v, "volume") for v in REGRESSORS)).alias("cov_volume"),
        product("volume", "volume").alias("variance"),
        *more,
    )
    fits = sums.withColumn("slopes", solve_normal_equations("cov", "cov_volume"))

    def dot(u: str, v: str) -> F.Column:
        return sum((F.col(u)[i] * F.col(v)[i] for i in range(len(REGRESSORS))), F.lit(0.0))

    return fits.select(
        "*",
        F.sqrt(F.try_divide(F.col("variance") * F.col("n"), F.col("n") - 1)).alias("sd"),
        (F.col("mean") - dot("slopes", "means")).alias("intercept"),
        F.sqrt(F.greatest(F.lit(0.0), F.col("variance") - dot("slopes", "cov_volume"))).alias("residual"),
    ).drop("means", "cov", "cov_volume", "variance")


def model_forecasts(targets: DataFrame, profile: DataFrame, key: list[str]) -> DataFrame:
    """``key``, ``timestamp`` and, per built-in model, a column of its name with ``predicted`` and ``sigma``.

    ``targets`` has the hours to forecast, each with its route's fits, ``level`` and sums of changes.

    * moving_average: the recent level, scaled by the hour's share of the mean volume. sigma is the
      sample std of successive differences, falling back to that of the values, then 1.
    * linear: least squares on trend and daily and weekly cycles, floored at zero; sigma is the
      residual spread, or 1 for an exact fit.
    * seasonal: the mean volume of the same weekday and hour, or that of the route (1 when 0) where
      there is none; sigma is their sample std from two values on, else that of the route (or 1).
    """
    hour_means = profile.groupBy(*key, "hour").agg((F.sum(F.col("points") * F.col("volume")) / F.sum("points")).alias("hour_mean"))
    same_hour = profile.select(
        *key, "dow", "hour", F.col("points").alias("hours"), "volume", F.try_divide("volume_volume", F.col("points") - 1).alias("variance")
    )
    t = with_regressors(targets).join(hour_means, [*key, "hour"], "left").join(same_hour, [*key, "dow", "hour"], "left")
    noise = EXACT_FIT * F.col("magnitude") / F.col("n")
    changes = F.sqrt(F.try_divide("change_squares", F.col("changes") - 1))
    sd = nz(F.when(F.col("sd") > noise, F.col("sd")), 1.0)
    mean = nz("mean", 1.0)
    fitted = F.col("intercept") + sum((F.col("slopes")[i] * F.col(v) for i, v in enumerate(REGRESSORS)), F.lit(0.0))
    exact = F.col("residual") <= EXACT_LINEAR_FIT * F.col("largest")
    forecasts = {
        "moving_average": (
            F.greatest(F.lit(0.0), F.col("level") * F.coalesce(F.col("hour_mean") / mean, F.lit(1.0))),
            F.when(changes > noise, changes).otherwise(sd),
        ),
        "linear": (F.greatest(F.lit(0.0), fitted), F.when(exact, 1.0).otherwise(F.col("residual"))),
        "seasonal": (F.coalesce(F.col("volume"), mean), F.coalesce(F.when(F.col("hours") >= 2, F.sqrt("variance")), sd)),
    }
    return t.select(
        *key, "timestamp", *(F.struct(p.alias("predicted"), s.alias("sigma")).alias(m) for m, (p, s) in forecasts.items())
    )


def by_model(forecasts: DataFrame, key: list[str]) -> DataFrame:
    """One row per model instead of one column: ``key``, ``timestamp``, ``predicted``, ``sigma``, ``model``."""
    each = F.array(*(F.struct(F.lit(m).alias("model"), f"{m}.predicted", f"{m}.sigma") for m in MODELS))
    return forecasts.select(*key, "timestamp", F.explode(each).alias("f")).select(
        *key, "timestamp", "f.predicted", "f.sigma", "f.model"
    )


def fold_forecasts(profile: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """All built-in models on every fold of a profile; see :func:`model_forecasts`."""
    changes, group = F.col("changes"), Window.partitionBy(*KEY)
    mean = F.try_divide(F.sum(changes * F.col("change_mean")).over(group), F.sum(changes).over(group))
    off = F.col("change_mean") - F.col("all_changes")
    fits = route_fits(
        profile.withColumn("all_changes", mean),
        KEY,
        (F.sum("weighted") / F.sum("weights")).alias("level"),
        F.sum("changes").alias("changes"),
        F.sum(F.col("change_squares") + changes * off * off).alias("change_squares"),
        F.sum("magnitude").alias("magnitude"),
        F.max("largest").alias("largest"),
    )
    if targets is None:
        targets = fold_targets(profile.select(*KEY, "n_fold", "horizon", "t0").distinct())
    return model_forecasts(targets.join(fits, KEY), profile, KEY)


def builtin_model(name: str) -> Model:
    """One built-in model by itself, in the form of a caller's model."""

    def model(data: DataFrame, targets: DataFrame) -> DataFrame:
        forecasts = fold_forecasts(materialize(model_profile(data), "model_profile"), targets)
        return forecasts.select(*KEY, "timestamp", f"{name}.predicted", f"{name}.sigma")

    return model


BUILTIN_MODELS: dict[str, Model] = {name: builtin_model(name) for name in MODELS}


def backtest_scores(held: DataFrame, predictions: DataFrame) -> DataFrame:
    """MAE and MAPE of each model on each backtested route's ``held`` points (unrounded)."""
    actual = held.select("route_id", "timestamp", F.col("vehicle_count").alias("actual"))
    scored = predictions.where(F.col("fold") == 1).join(actual, ["route_id", "timestamp"], "inner")
    denom = F.when(F.col("actual") == 0, F.lit(1e-6)).otherwise(F.col("actual"))
    return scored.groupBy("route_id", "model").agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
        (F.lit(100.0) * F.avg(F.abs((F.col("actual") - F.col("predicted")) / denom))).alias("mape"),
    )


def select_models(
    routes: DataFrame, scores: DataFrame, model: str = "auto", names: tuple[str, ...] = MODELS
) -> DataFrame:
    """Model used per route of ``routes``, whether it was backtested, and its MAE and MAPE.

    ``auto`` takes the lowest unrounded MAE; exact ties go to the earlier name
    in ``names`` (moving_average, linear, seasonal, then registered models). A
    route without scores gets seasonal. A named model is used everywhere; an
    unknown name falls back to linear.
    """
    routes = routes.select("route_id").distinct()
    if model != "auto" and model not in names:
        warnings.warn(f"unknown model {model!r}; using linear", stacklevel=2)
        model = "linear"
    prio = F.create_map(*[x for i, nm in enumerate(names) for x in (F.lit(nm), F.lit(i))])
    finite = scores.withColumn(
        "mae_key", F.when(F.isnan("mae") | F.col("mae").isNull(), F.lit(float("inf"))).otherwise(F.col("mae"))
    )
    if model == "auto":
        best = finite.groupBy("route_id").agg(
            F.min_by(F.struct("model", "mae", "mape"), F.struct(F.col("mae_key"), prio[F.col("model")])).alias("b")
        )
        chosen = best.select("route_id", F.col("b.model").alias("m"), F.col("b.mae").alias("s_mae"), F.col("b.mape").alias("s_mape"))
        default = F.lit("seasonal")
    else:
        chosen = finite.where(F.col("model") == model).select(
            "route_id", F.col("model").alias("m"), F.col("mae").alias("s_mae"), F.col("mape").alias("s_mape")
        )
        default = F.lit(model)
    scored = scores.select("route_id").distinct().withColumn("backtested", F.lit(True))
    out = routes.join(scored, "route_id", "left").join(chosen, "route_id", "left")
    backtested = F.coalesce(F.col("backtested"), F.lit(False))
    return out.select(
        "route_id",
        F.coalesce(F.col("m"), default).alias("model_used"),
        backtested.alias("backtested"),
        F.when(backtested, F.coalesce("s_mae", F.lit(0.0))).otherwise(F.lit(0.0)).alias("mae"),
        F.when(backtested, F.coalesce("s_mape", F.lit(0.0))).otherwise(F.lit(0.0)).alias("mape"),
    )


class ForecastRun:
    """Everything one forecasting pass computes, kept as lazy DataFrames.

    ``profile`` sums up both folds of every route, ``predictions`` has every model's output
    on them, ``scores`` the backtest, ``selection`` the chosen model per route.
    """

    def __init__(
        self,
        series: DataFrame,
        horizon: str = "24h",
        model: str = "auto",
        models: dict[str, Model] | None = None,
    ):
        self.series = series
        self.horizon = resolve_horizon(horizon)
        callers = models or {}
        # A caller's model may take the name, and so the place, of a built-in one.
        self.names = tuple(dict.fromkeys([*MODELS, *callers]))
        data, targets = folds(series, HORIZON_HOURS[self.horizon])
        self.profile = materialize(model_profile(data), "model_profile")
        found = by_model(fold_forecasts(self.profile), KEY).where(~F.col("model").isin(*callers))
        for name, fn in callers.items():
            found = found.unionByName(fn(data, targets).select(*PREDICTION_COLUMNS).withColumn("model", F.lit(name)))
        # Predictions are small (routes x (horizon + holdout) x models) and feed both
        # the backtest and the final pick, so they are computed once.
        self.predictions = materialize(found, "predictions")
        self.scores = backtest_scores(held_out(self.profile), self.predictions)
        self.selection = select_models(self.profile, self.scores, model, self.names)

    def model_predictions(self, name: str) -> DataFrame:
        """Unrounded full-series forecast of one model: route_id, timestamp, predicted, sigma."""
        return self.predictions.where((F.col("fold") == 0) & (F.col("model") == name)).select(
            "route_id", "timestamp", "predicted", "sigma"
        )

    def forecast(self) -> DataFrame:
        """The selected model's forecast with bands, congestion and rounded accuracy.

        Where a caller's model was selected but returned nothing for a route, that
        route gets the seasonal forecast, without accuracy figures.
        """
        full = self.predictions.where(F.col("fold") == 0).drop("fold")
        offered = full.groupBy("route_id").agg(F.collect_set("model").alias("offered"))
        answered = F.array_contains("offered", F.col("model_used"))
        selection = self.selection.join(offered, "route_id").select(
            "route_id",
            F.when(answered, F.col("model_used")).otherwise("seasonal").alias("model"),
            (answered & F.col("backtested")).alias("backtested"),
            *(F.when(answered, F.col(c)).otherwise(0.0).alias(c) for c in ("mae", "mape")),
        )
        chosen = full.join(selection, ["route_id", "model"], "inner")
        stats = self.profile.where(F.col("fold") == 0).groupBy("route_id").agg(F.max("highest").alias("series_max"))
        chosen = chosen.join(stats, "route_id", "inner")
        horizon_max = F.max("predicted").over(Window.partitionBy("route_id"))
        cap = F.when(F.col("series_max") > 0, F.col("series_max")).otherwise(nz(horizon_max, 1.0))
        p = F.col("predicted")
        return chosen.select(
            "route_id",
            "timestamp",
            round_half_even(p, 1).alias("predicted_volume"),
            round_half_even(F.greatest(F.lit(0.0), p - Z_90 * F.col("sigma")), 1).alias("lower_bound"),
            round_half_even(p + Z_90 * F.col("sigma"), 1).alias("upper_bound"),
            round_half_even(F.least(F.lit(1.5), F.greatest(F.lit(0.0), p / cap)), 3).alias("congestion_level"),
            F.col("model").alias("model_used"),
            "backtested",
            round_half_even("mae", 2).alias("accuracy_mae"),
            round_half_even("mape", 2).alias("accuracy_mape"),
        )


def model_leaderboard(run: ForecastRun) -> DataFrame:
    """Per model: routes scored, routes won and mean backtest error across the network."""
    spark = run.series.sparkSession
    models = spark.createDataFrame([(n,) for n in run.names], "model string")
    scored = run.scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("routes_scored"), F.avg("mae").alias("mean_mae"), F.avg("mape").alias("mean_mape")
    )
    won = (
        run.selection.where(F.col("backtested"))
        .groupBy(F.col("model_used").alias("model"))
        .agg(F.count(F.lit(1)).alias("routes_won"))
    )
    return models.join(scored, "model", "left").join(won, "model", "left").select(
        "model",
        F.coalesce("routes_scored", F.lit(0)).cast("long").alias("routes_scored"),
        F.coalesce("routes_won", F.lit(0)).cast("long").alias("routes_won"),
        "mean_mae",
        "mean_mape",
    )
