"""Jobs over a tables folder: each reads the stored tables it needs and returns a DataFrame.

Every job takes ``(spark, tables_dir)``; tables are ``<tables_dir>/<name>.parquet``.
Jobs that also store results take an optional ``store_dir`` and otherwise use a
fresh workspace under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.expressions import nz
from roadlens.operators import anomalies as anomaly_ops
from roadlens.operators import features as feature_ops
from roadlens.operators import forecasting as fc
from roadlens.operators import incidents as incident_ops
from roadlens.operators import ingest as ingest_ops
from roadlens.operators import profiles as profile_ops
from roadlens.operators import replay
from roadlens.operators import reports as report_ops
from roadlens.operators import scenarios as scenario_ops
from roadlens.operators import series as series_ops
from roadlens.plans.common import observations, route_parts, series, what_if_inputs, with_siblings
from roadlens.sources.tables import read_table

# ----------------------------------------------------------------- series and data quality


def route_observations(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    return series_ops.route_observations(observations(spark, tables_dir), routes)


def series_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = observations(spark, tables_dir).select("route_id", "timestamp", "vehicle_count", "created_at", "source")
    return series_ops.series_quality(obs)


def route_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = observations(spark, tables_dir).select("route_id", "timestamp", "vehicle_count", "created_at", "source")
    return series_ops.route_data_quality(obs)


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = observations(spark, tables_dir).select("route_id", "timestamp", "vehicle_count")
    return series_ops.series_gaps(obs, parts=route_parts(obs))


def series_span_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = observations(spark, tables_dir).select("route_id", "timestamp", "vehicle_count")
    return series_ops.series_span_check(obs)


def repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_ops.repeated_readings(observations(spark, tables_dir))


# ----------------------------------------------------------------- features and profiles


def time_features(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    return feature_ops.time_features(series(spark, tables_dir, materialized=False, routes=routes))


def regression_features(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    return feature_ops.regression_features(series(spark, tables_dir, materialized=False, routes=routes))


def weekly_profile(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    return feature_ops.weekly_profile(series(spark, tables_dir, materialized=False, routes=routes))


def peak_hours(spark: SparkSession, tables_dir: str, top_n: int = 5, routes: list[str] | None = None) -> DataFrame:
    return profile_ops.peak_hours(series(spark, tables_dir, materialized=False, routes=routes), top_n)


def quiet_travel_windows(
    spark: SparkSession, tables_dir: str, top_n: int = 3, routes: list[str] | None = None
) -> DataFrame:
    return profile_ops.quiet_travel_windows(series(spark, tables_dir, materialized=False, routes=routes), top_n)


def travel_advice(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    return profile_ops.travel_advice(series(spark, tables_dir, routes=routes))


def load_balancing(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    links, compared = with_siblings(read_table(spark, tables_dir, "route_links"), routes)
    balance = profile_ops.load_balancing(series(spark, tables_dir, materialized=False, routes=compared), links)
    return balance if routes is None else balance.where(F.col("route_id").isin(routes))


def route_recommendations(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    links, compared = with_siblings(read_table(spark, tables_dir, "route_links"), routes)
    advice = profile_ops.route_recommendations(series(spark, tables_dir, routes=compared), links)
    return advice if routes is None else advice.where(F.col("route_id").isin(routes))


def route_volume_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.route_volume_ranking(series(spark, tables_dir))


def route_link_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = read_table(spark, tables_dir, "route_links")
    obs = observations(spark, tables_dir).select("route_id")
    return profile_ops.route_link_check(links, obs, series(spark, tables_dir, materialized=False))


def sibling_load_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = series(spark, tables_dir)
    obs = observations(spark, tables_dir).select("route_id")
    status = profile_ops.route_link_check(read_table(spark, tables_dir, "route_links"), obs, s)
    return profile_ops.sibling_load_timeline(status, s)


# ----------------------------------------------------------------- anomalies


def network_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_ops.network_incidents(
        read_table(spark, tables_dir, "anomaly_records"), read_table(spark, tables_dir, "route_links")
    )


def foreseen_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (read_table(spark, tables_dir, name) for name in ("anomaly_records", "route_links", "route_alerts"))
    return incident_ops.foreseen_incidents(*tables)


def zscore_anomalies(
    spark: SparkSession, tables_dir: str, threshold: float = 2.75, routes: list[str] | None = None
) -> DataFrame:
    return anomaly_ops.zscore_anomalies(series(spark, tables_dir, routes=routes), threshold)


def isolation_forest_anomalies(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    return anomaly_ops.isolation_forest_anomalies(series(spark, tables_dir, materialized=False, routes=routes))


# ----------------------------------------------------------------- forecasting


def forecast_horizon_grid(
    spark: SparkSession, tables_dir: str, horizon: str = "24h", routes: list[str] | None = None
) -> DataFrame:
    return fc.horizon_grid(series(spark, tables_dir, materialized=False, routes=routes), horizon)


def _single_model(
    spark: SparkSession, tables_dir: str, name: str, horizon_hours: int, routes: list[str] | None
) -> DataFrame:
    data, targets = fc.folds(series(spark, tables_dir, routes=routes), horizon_hours, backtest=False)
    return fc.BUILTIN_MODELS[name](data, targets).select("route_id", "timestamp", "predicted", "sigma")


def moving_average_forecast(
    spark: SparkSession, tables_dir: str, horizon_hours: int = 24, routes: list[str] | None = None
) -> DataFrame:
    return _single_model(spark, tables_dir, "moving_average", horizon_hours, routes)


def linear_trend_forecast(
    spark: SparkSession, tables_dir: str, horizon_hours: int = 24, routes: list[str] | None = None
) -> DataFrame:
    return _single_model(spark, tables_dir, "linear", horizon_hours, routes)


def seasonal_profile_forecast(
    spark: SparkSession, tables_dir: str, horizon_hours: int = 24, routes: list[str] | None = None
) -> DataFrame:
    return _single_model(spark, tables_dir, "seasonal", horizon_hours, routes)


def forecast_run(
    spark: SparkSession, tables_dir: str, horizon: str = "24h", model: str = "auto", models=None, routes: list[str] | None = None
) -> fc.ForecastRun:
    return fc.ForecastRun(series(spark, tables_dir, routes=routes), horizon=horizon, model=model, models=models)


def same_hour_last_week_model(data: DataFrame, targets: DataFrame) -> DataFrame:
    """Example of a caller's model: the value 168 hours earlier, else the last value.

    sigma is the sample std of week-over-week differences, falling back to the
    std of the values, then 1. Written with DataFrame operations, so it competes
    in the backtest and selection exactly like the built-in models.
    """
    key = ["route_id", "fold"]
    week = 168
    past = data.select(*key, F.col("step").alias("past_step"), F.col("vehicle_count").alias("past_y"))
    last = data.where(F.col("step") == F.col("n_fold") - 1).select(*key, F.col("vehicle_count").alias("last_y"))
    weekly = F.col("vehicle_count") - F.lag("vehicle_count", week).over(Window.partitionBy(*key).orderBy("step"))
    spread = (
        data.withColumn("d_week", weekly)
        .groupBy(*key)
        .agg(F.stddev_samp("vehicle_count").alias("sd_y"), F.stddev_samp("d_week").alias("sd_w"))
    )
    t = targets.withColumn("past_step", F.col("step") - week)
    t = t.join(past, [*key, "past_step"], "left").join(last, key, "inner").join(spread, key, "inner")
    return t.select(
        *key,
        "timestamp",
        F.coalesce("past_y", "last_y").alias("predicted"),
        nz(F.col("sd_w"), F.col("sd_y"), 1.0).alias("sigma"),
    )


def custom_model_forecast(
    spark: SparkSession, tables_dir: str, horizon: str = "24h", routes: list[str] | None = None
) -> DataFrame:
    """24-hour forecast where a caller-registered model competes with the built-in ones."""
    models = {"same_hour_last_week": same_hour_last_week_model}
    run = forecast_run(spark, tables_dir, horizon=horizon, models=models, routes=routes)
    return run.forecast()


def model_backtest_scores(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    return forecast_run(spark, tables_dir, routes=routes).scores


def model_selection(
    spark: SparkSession, tables_dir: str, model: str = "auto", routes: list[str] | None = None
) -> DataFrame:
    return forecast_run(spark, tables_dir, model=model, routes=routes).selection


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.model_leaderboard(forecast_run(spark, tables_dir))


def forecast_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = read_table(spark, tables_dir, "forecast_runs")
    return report_ops.forecast_model_drift(
        report_ops.forecast_run_points(runs), runs, series(spark, tables_dir, materialized=False)
    )


def network_congestion_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.network_congestion_outlook(forecast_run(spark, tables_dir).forecast())


# ----------------------------------------------------------------- uploads


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_ops.classify_lines(read_table(spark, tables_dir, "upload_lines"))


def upload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_ops.upload_rejects(_classified(spark, tables_dir))


def upload_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_ops.upload_report(_classified(spark, tables_dir))


def uploader_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_ops.uploader_quality(_classified(spark, tables_dir))


# ----------------------------------------------------------------- what-if


def scenario_request_check(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    checked, _ = what_if_inputs(spark, tables_dir, routes)
    return checked.select(
        "request_id", "valid", "reason", "intensity", "duration_hours", "volume_mult", "capacity_mult", "reroute_share"
    )


def route_baselines(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    return scenario_ops.route_baselines(series(spark, tables_dir, materialized=False, routes=routes))


def delay_curve_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The what-if delay curve fitted to each route's measured speeds."""
    obs = observations(spark, tables_dir).select("route_id", "vehicle_count", "avg_speed")
    return scenario_ops.delay_curve(obs, route_baselines(spark, tables_dir))


def approx_route_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenario_ops.route_baselines(series(spark, tables_dir, materialized=False), approximate=True)


def scenario_impact(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    return scenario_ops.scenario_impact(*what_if_inputs(spark, tables_dir, routes))


def diverted_load(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    return scenario_ops.diverted_load(*what_if_inputs(spark, tables_dir, routes))


def detour_congestion(spark: SparkSession, tables_dir: str, routes: list[str] | None = None) -> DataFrame:
    return scenario_ops.detour_congestion(*what_if_inputs(spark, tables_dir, routes, alternates=True))


def scenario_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenario_ops.scenario_catalog(read_table(spark, tables_dir, "simulation_runs"))


def capacity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = series(spark, tables_dir)
    return scenario_ops.capacity_profile(feature_ops.weekly_profile(s), scenario_ops.route_baselines(s))


def scenario_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenario_ops.scenario_sweep(scenario_ops.route_baselines(series(spark, tables_dir, materialized=False)))


# ----------------------------------------------------------------- listings and summaries


def list_records(
    spark: SparkSession, tables_dir: str, route_id=None, start=None, end=None, limit: int = 500
) -> DataFrame:
    return report_ops.list_records(observations(spark, tables_dir), route_id, start, end, limit)


def list_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.list_routes(observations(spark, tables_dir))


def list_alerts(spark: SparkSession, tables_dir: str, route_id=None, severity=None, limit: int = 100) -> DataFrame:
    return report_ops.list_alerts(read_table(spark, tables_dir, "route_alerts"), route_id, severity, limit)


def list_anomalies(spark: SparkSession, tables_dir: str, route_id=None, limit: int = 100) -> DataFrame:
    return report_ops.list_anomalies(read_table(spark, tables_dir, "anomaly_records"), route_id, limit)


def forecast_history(spark: SparkSession, tables_dir: str, route_id=None, limit: int = 10) -> DataFrame:
    return report_ops.forecast_history(read_table(spark, tables_dir, "forecast_runs"), route_id, limit)


def scenario_history(spark: SparkSession, tables_dir: str, route_id=None, limit: int = 20) -> DataFrame:
    return report_ops.scenario_history(read_table(spark, tables_dir, "simulation_runs"), route_id, limit)


def recent_volume(spark: SparkSession, tables_dir: str, last: int = 72) -> DataFrame:
    return report_ops.recent_volume(observations(spark, tables_dir), last)


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.dashboard_summary(
        observations(spark, tables_dir),
        read_table(spark, tables_dir, "route_alerts"),
        read_table(spark, tables_dir, "anomaly_records"),
    )


def platform_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.platform_stats(
        read_table(spark, tables_dir, "accounts"),
        observations(spark, tables_dir),
        read_table(spark, tables_dir, "forecast_runs"),
        read_table(spark, tables_dir, "route_alerts"),
        read_table(spark, tables_dir, "anomaly_records"),
        read_table(spark, tables_dir, "simulation_runs"),
    )


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.alert_summary(read_table(spark, tables_dir, "route_alerts"))


def alert_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    alerts = read_table(spark, tables_dir, "route_alerts")
    return report_ops.alert_hit_rate(alerts, forecast_run_points(spark, tables_dir), series(spark, tables_dir, materialized=False))


def deduplicated_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.deduplicated_alerts(read_table(spark, tables_dir, "route_alerts"))


def anomaly_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.anomaly_recurrence(read_table(spark, tables_dir, "anomaly_records"))


def anomaly_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.anomaly_daily_summary(read_table(spark, tables_dir, "anomaly_records"))


def approx_daily_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.approx_daily_routes(observations(spark, tables_dir))


def forecast_run_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.forecast_run_points(read_table(spark, tables_dir, "forecast_runs"))


def forecast_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.forecast_in_force(observations(spark, tables_dir), read_table(spark, tables_dir, "forecast_runs"))


def forecast_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.forecast_bands(forecast_run_points(spark, tables_dir))


def forecast_realized_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = read_table(spark, tables_dir, "forecast_runs")
    return report_ops.forecast_realized_accuracy(
        report_ops.forecast_run_points(runs), runs, series(spark, tables_dir, materialized=False)
    )


def weather_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_ops.weather_effects(observations(spark, tables_dir))


MONTH_STARTS = tuple(f"2024-{month:02}-01 00:00:00" for month in range(2, 13))


def forecast_replay(spark: SparkSession, tables_dir: str, cutoffs: tuple[str, ...] = MONTH_STARTS) -> DataFrame:
    """The 24-hour forecast of every route as of each cutoff, scored against the readings that followed."""
    obs = observations(spark, tables_dir).select("route_id", "timestamp", "vehicle_count", "created_at")
    parts = route_parts(obs, copies=len(set(cutoffs)))
    # The past series together are many times the observations, so they are summed up as they are built and never stored.
    run = fc.ForecastRun(series_ops.hourly_series(replay.known_by_cutoff(obs, list(cutoffs)), parts=parts))
    chosen = run.selection.select("route_id", "model_used", F.col("model_used").alias("model"))
    predictions = run.predictions.where(F.col("fold") == 0).join(chosen, ["route_id", "model"])
    return replay.replay_scores(predictions, obs, fc.Z_90)
