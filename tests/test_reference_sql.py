"""Each job against its reference SQL, run by DuckDB over the same sf0.01 tables."""

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from roadlens.operators.reference import reference_sql
from roadlens.plans import jobs, pipelines
from roadlens.streaming import jobs as streaming

# query name -> (job, key columns used to align rows)
CASES = {
    "hourly_series": (pipelines.hourly_series_table, ["route_id", "timestamp"]),
    "series_quality": (jobs.series_quality, ["route_id"]),
    "route_data_quality": (jobs.route_data_quality, ["route_id"]),
    "series_gaps": (jobs.series_gaps, ["route_id", "gap_start"]),
    "series_span_check": (jobs.series_span_check, ["route_id"]),
    "repeated_readings": (jobs.repeated_readings, ["route_id", "timestamp"]),
    "time_features": (jobs.time_features, ["route_id", "timestamp"]),
    "regression_features": (jobs.regression_features, ["route_id", "timestamp"]),
    "weekly_profile": (jobs.weekly_profile, ["route_id", "dow", "hour"]),
    "peak_hours": (jobs.peak_hours, ["route_id", "rank"]),
    "quiet_travel_windows": (jobs.quiet_travel_windows, ["route_id", "rank"]),
    "zscore_anomalies": (jobs.zscore_anomalies, ["route_id", "timestamp"]),
    "route_baselines": (jobs.route_baselines, ["route_id"]),
    "capacity_profile": (jobs.capacity_profile, ["route_id", "dow", "hour"]),
    "scenario_request_check": (jobs.scenario_request_check, ["request_id"]),
    "scenario_impact": (jobs.scenario_impact, ["request_id"]),
    "diverted_load": (jobs.diverted_load, ["request_id", "position"]),
    "scenario_sweep": (jobs.scenario_sweep, ["route_id", "scenario_type", "intensity"]),
    "detour_congestion": (jobs.detour_congestion, ["request_id", "alternate_id"]),
    "scenario_catalog": (jobs.scenario_catalog, ["scenario_type"]),
    "sibling_load_timeline": (jobs.sibling_load_timeline, ["route_id", "sibling_id", "hour_start"]),
    "alert_hit_rate": (jobs.alert_hit_rate, ["route_id", "severity"]),
    "delay_curve_calibration": (jobs.delay_curve_calibration, ["route_id"]),
    "forecast_in_force": (jobs.forecast_in_force, ["id"]),
    "load_balancing": (jobs.load_balancing, ["route_id"]),
    "route_link_check": (jobs.route_link_check, ["route_id", "position", "sibling_id", "status"]),
    "route_volume_ranking": (jobs.route_volume_ranking, ["route_id"]),
    "forecast_horizon_grid": (jobs.forecast_horizon_grid, ["route_id", "horizon_step"]),
    "seasonal_profile_forecast": (jobs.seasonal_profile_forecast, ["route_id", "timestamp"]),
    "moving_average_forecast": (jobs.moving_average_forecast, ["route_id", "timestamp"]),
    "list_routes": (jobs.list_routes, ["route_id"]),
    "list_records": (jobs.list_records, ["id"]),
    "list_alerts": (jobs.list_alerts, ["id"]),
    "list_anomalies": (jobs.list_anomalies, ["id"]),
    "recent_volume": (jobs.recent_volume, ["route_id", "position"]),
    "forecast_history": (jobs.forecast_history, ["id"]),
    "scenario_history": (jobs.scenario_history, ["id"]),
    "dashboard_summary": (jobs.dashboard_summary, []),
    "platform_stats": (jobs.platform_stats, []),
    "alert_summary": (jobs.alert_summary, ["route_id", "alert_type", "severity"]),
    "deduplicated_alerts": (jobs.deduplicated_alerts, ["id"]),
    "anomaly_daily_summary": (jobs.anomaly_daily_summary, ["day", "method", "anomaly_type"]),
    "anomaly_recurrence": (jobs.anomaly_recurrence, ["route_id", "dow", "hour"]),
    "forecast_run_points": (jobs.forecast_run_points, ["run_id", "point_index"]),
    "forecast_bands": (jobs.forecast_bands, ["run_id", "point_index"]),
    "route_observations": (jobs.route_observations, ["id"]),
    "upload_rejects": (jobs.upload_rejects, ["upload_id", "line_no"]),
    "upload_ingest_report": (jobs.upload_ingest_report, ["upload_id"]),
    "uploader_quality": (jobs.uploader_quality, ["uploaded_by"]),
    "upload_ingest": (pipelines.upload_ingest, ["upload_id", "line_no"]),
    "stream_upload_ingest": (streaming.stream_upload_ingest, ["upload_id", "line_no"]),
    "manual_record_append": (pipelines.manual_record_append, ["upload_id", "line_no"]),
    "observation_compaction": (pipelines.observation_compaction, ["id"]),
    "hourly_series_refresh": (pipelines.hourly_series_refresh, ["route_id", "timestamp"]),
    "stream_hourly_series": (streaming.stream_hourly_series, ["route_id", "timestamp"]),
    "weather_effects": (jobs.weather_effects, ["weather"]),
    "stream_hourly_volume": (streaming.stream_hourly_volume, ["route_id", "hour_start"]),
    "stream_ingest_monitor": (streaming.stream_ingest_monitor, ["day", "source"]),
    "forecast_realized_accuracy": (jobs.forecast_realized_accuracy, ["run_id"]),
    "forecast_model_drift": (jobs.forecast_model_drift, ["route_id", "model_used", "month"]),
}


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if isinstance(value, dict):
        return tuple(_normal(v) for v in value.values())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_normal(v) for v in value)
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    if value is None or value is pd.NA or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating,)):
        return float(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    return value


def _rows(df: pd.DataFrame, columns, keys):
    df = df[columns]
    records = [tuple(_normal(v) for v in row) for row in df.itertuples(index=False, name=None)]
    idx = [columns.index(k) for k in keys] or list(range(len(columns)))
    return sorted(records, key=lambda r: tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in (r[i] for i in idx)))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck, name):
    job, keys = CASES[name]
    got = job(spark, sf001).toPandas()
    want = duck.execute(reference_sql(name)).fetchdf()
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    assert len(got) > 0, "an empty result would match trivially"
    ours, theirs = _rows(got, columns, keys), _rows(want, columns, keys)
    assert len(ours) == len(theirs)
    bad = [(x, y) for x, y in zip(ours, theirs) if not all(_same(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
