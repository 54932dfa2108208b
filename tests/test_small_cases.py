"""Small hand-built cases with answers worked out from the formulas.

Series start on Monday 2024-01-01 00:00 unless stated otherwise.
"""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadlens.operators import alerts, anomalies, forecasting, scenarios, series

T0 = datetime(2024, 1, 1)
OBS_SCHEMA = "route_id string, timestamp timestamp_ntz, vehicle_count double"


def obs(spark, rows):
    return spark.createDataFrame(rows, OBS_SCHEMA)


def ramp(spark, route, values, start=T0):
    return obs(spark, [(route, start + timedelta(hours=i), float(v)) for i, v in enumerate(values)])


def by_key(rows, key):
    return {r[key]: r for r in rows}


# --------------------------------------------------------------------------- series


def test_gaps_and_off_grid_readings(spark):
    readings = [
        ("R", T0, 10.0),
        ("R", T0, 30.0),
        ("R", T0 + timedelta(hours=3), 50.0),
        ("R", T0 + timedelta(hours=4, minutes=30), 999.0),
        ("R", T0 + timedelta(hours=6), 80.0),
        ("R", T0 + timedelta(hours=7, minutes=30), 500.0),
    ]
    s = series.hourly_series(obs(spark, readings)).orderBy("step").collect()
    assert [r.vehicle_count for r in s] == [20, 30, 40, 50, 60, 70, 80, 80]
    assert [r.is_imputed for r in s] == [False, True, True, False, True, True, False, True]
    q = series.series_quality(obs(spark, readings)).collect()[0]
    assert q.n_points == 8 and q.gap_ratio == pytest.approx(0.625) and q.modelable
    short = series.hourly_series(obs(spark, readings[:-1]))
    assert short.count() == 0


def test_series_fills_edges_and_ignores_nan(spark):
    nan = float("nan")
    readings = [
        ("E", T0, nan),
        ("E", T0 + timedelta(hours=2), 5.0),
        ("E", T0 + timedelta(hours=4), 9.0),
        ("E", T0 + timedelta(hours=9), nan),
    ]
    s = series.hourly_series(obs(spark, readings)).orderBy("step").collect()
    assert [r.vehicle_count for r in s] == [5, 5, 5, 7, 9, 9, 9, 9, 9, 9]
    gaps = series.series_gaps(obs(spark, readings)).orderBy("gap_start").collect()
    assert [(g.missing_hours, g.before_value, g.after_value) for g in gaps] == [(2, None, 5.0), (1, 5.0, 9.0), (5, 9.0, None)]


def test_a_mistyped_year_stretches_the_route_but_drops_nothing(spark):
    rows = [("Y", T0 + timedelta(hours=i), 10.0 + i) for i in range(10)] + [("Y", T0 - timedelta(days=365), 5.0)]
    assert series.hourly_series(obs(spark, rows)).count() == 365 * 24 + 10


def test_hours_across_a_clock_change_in_another_zone(spark):
    start = datetime(2024, 3, 9, 20)
    rows = [("Z", start + timedelta(hours=i), 1.0 + i) for i in range(24)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [r.step for r in series.hourly_series(obs(spark, rows)).orderBy("timestamp").collect()]
        times = series.hourly_series(obs(spark, rows)).select("timestamp").distinct().count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == list(range(24)) and times == 24


def test_span_check_shows_the_gap_a_mistyped_year_leaves(spark):
    nan = float("nan")
    rows = [("Y", T0 + timedelta(hours=i), 10.0 + i) for i in range(10)] + [("Y", T0 - timedelta(days=365), 5.0)]
    rows += [("N", T0, nan), ("N", T0 + timedelta(hours=3), nan)]
    rows += [("E", T0 + timedelta(hours=h), 1.0) for h in (0, 1, 4, 5)] + [("E", T0 + timedelta(hours=7, minutes=30), 2.0)]
    got = {r.route_id: r for r in series.series_span_check(obs(spark, rows)).collect()}
    y = got["Y"]
    assert (y.n_points, y.observed_points, y.longest_gap_hours) == (365 * 24 + 10, 11, 365 * 24 - 1)
    assert y.longest_gap_share == pytest.approx((365 * 24 - 1) / (365 * 24 + 10))
    assert (got["N"].n_points, got["N"].observed_points, got["N"].longest_gap_hours) == (4, 0, 4)
    assert (got["E"].n_points, got["E"].observed_points, got["E"].longest_gap_hours) == (8, 4, 2)


def test_series_is_independent_of_other_routes(spark):
    a = ramp(spark, "A", range(10, 90, 10))
    b = ramp(spark, "B", [1, 2, 3, 4, 5, 6, 7, 8, 9])
    alone = sorted(series.hourly_series(a).collect())
    together = sorted(r for r in series.hourly_series(a.unionByName(b)).collect() if r.route_id == "A")
    assert alone == together


# --------------------------------------------------------------------------- forecasting


def _one_step(spark, values, model):
    s = series.hourly_series(ramp(spark, "R", values))
    run = forecasting.ForecastRun(s, horizon="24h", model=model)
    return run, run.forecast().orderBy("timestamp").collect()


def test_eight_point_ramp_models(spark):
    values = list(range(10, 90, 10))
    _, ma = _one_step(spark, values, "moving_average")
    assert (ma[0].predicted_volume, ma[0].lower_bound, ma[0].upper_bound, ma[0].congestion_level) == (66.4, 26.1, 106.7, 0.83)
    _, seasonal = _one_step(spark, values, "seasonal")
    assert (seasonal[0].predicted_volume, seasonal[0].lower_bound, seasonal[0].upper_bound, seasonal[0].congestion_level) == (
        45.0,
        4.7,
        85.3,
        0.562,
    )
    _, linear = _one_step(spark, values, "linear")
    assert linear[0].predicted_volume == 90.0 and linear[0].congestion_level == 1.125
    run, auto = _one_step(spark, values, "auto")
    assert auto[0].model_used == "seasonal" and not auto[0].backtested
    assert auto[0].accuracy_mae == 0.0 and auto[0].accuracy_mape == 0.0
    assert len(auto) == 24


def test_ten_point_ramp_backtest(spark):
    s = series.hourly_series(ramp(spark, "R", range(10, 110, 10)))
    run = forecasting.ForecastRun(s)
    scores = by_key(run.scores.collect(), "model")
    assert scores["moving_average"].mae == pytest.approx(29.45, abs=0.005)
    assert scores["linear"].mae == pytest.approx(0.0, abs=1e-6)
    assert scores["seasonal"].mae == pytest.approx(50.0)
    assert scores["seasonal"].mape == pytest.approx(55.19, abs=0.005)
    sel = run.selection.collect()[0]
    assert sel.model_used == "linear" and sel.backtested


def test_unknown_model_name_falls_back_to_linear(spark):
    s = series.hourly_series(ramp(spark, "R", range(10, 110, 10)))
    with pytest.warns(UserWarning):
        run = forecasting.ForecastRun(s, model="prophet")
    assert run.selection.collect()[0].model_used == "linear"


def test_horizon_grid(spark):
    s = series.hourly_series(ramp(spark, "R", range(10, 90, 10)))
    grid = forecasting.horizon_grid(s, "7d").orderBy("horizon_step").collect()
    assert len(grid) == 168
    assert grid[0].timestamp == T0 + timedelta(hours=8)
    assert grid[-1].timestamp == T0 + timedelta(hours=7 + 168)
    with pytest.warns(UserWarning):
        assert forecasting.horizon_grid(s, "peak").count() == 24


# --------------------------------------------------------------------------- alerts


def test_alert_thresholds(spark):
    volumes = [50, 60, 79, 80, 95, 60, 20, 85]
    forecast = spark.createDataFrame(
        [("R", T0 + timedelta(hours=i), float(v), v / 100.0) for i, v in enumerate(volumes)],
        "route_id string, timestamp timestamp_ntz, predicted_volume double, congestion_level double",
    )
    hist = ramp(spark, "R", [50] * 8).withColumn("step", F.lit(0))
    rows = alerts.forecast_alerts(forecast, hist).orderBy("alert_order").collect()
    got = [(r.alert_type, r.severity, r.window_start.hour, r.window_end.hour) for r in rows]
    assert got == [
        ("congestion", "medium", 1, 2),
        ("congestion", "high", 3, 4),
        ("congestion", "medium", 5, 5),
        ("congestion", "high", 7, 7),
        ("spike", "medium", 2, 2),
        ("spike", "high", 3, 3),
        ("spike", "high", 4, 4),
        ("spike", "high", 7, 7),
        ("accident_risk", "medium", 0, 7),
    ]
    assert all("R" in r.message for r in rows)


# --------------------------------------------------------------------------- anomalies


def _flat_weeks(spark, weeks, outlier_at=100):
    values = [100.0] * (weeks * 168)
    values[outlier_at] = 200.0
    return series.hourly_series(ramp(spark, "R", values))


def test_zscore_needs_ten_weeks(spark):
    found = anomalies.zscore_anomalies(_flat_weeks(spark, 10)).collect()
    assert len(found) == 1
    f = found[0]
    assert (f.anomaly_type, f.expected_value, f.score, f.method) == ("spike", 110.0, 2.846, "zscore")
    assert anomalies.zscore_anomalies(_flat_weeks(spark, 9)).count() == 0


def test_isolation_forest_short_and_planted(spark):
    assert anomalies.isolation_forest_anomalies(series.hourly_series(ramp(spark, "R", range(19)))).count() == 0
    # A daily cycle with one reading far above every other value of the route.
    values = [200 + 100 * ((h % 24) in (7, 8, 17, 18)) + (h * 7) % 13 for h in range(24 * 21)]
    values[250] = 3 * max(values)
    s = series.hourly_series(ramp(spark, "P", values))
    found = anomalies.isolation_forest_anomalies(s).collect()
    n = len(values)
    assert len(found) <= -(-n * 5 // 100)
    assert any(r.timestamp == T0 + timedelta(hours=250) and r.anomaly_type == "spike" for r in found)
    again = anomalies.isolation_forest_anomalies(s.repartition(3)).collect()
    assert sorted(found) == sorted(again)


def test_isolation_forest_flags_spikes_anywhere_and_ignores_other_routes(spark):
    # Daily cycles with one reading 2.5 times every other value: at the start,
    # in the middle and at the end of three routes of different lengths.
    rows, planted = [], {}
    for route, hours, at in (("A", 24 * 9, 0), ("B", 24 * 30, 333), ("C", 24 * 14 + 5, 24 * 14 + 4)):
        values = [150 + 90 * ((h % 24) in range(7, 10)) + (h * 11) % 17 for h in range(hours)]
        values[at] = 2.5 * max(values)
        rows += [(route, T0 + timedelta(hours=h), float(v)) for h, v in enumerate(values)]
        planted[route] = T0 + timedelta(hours=at)
    s = series.hourly_series(obs(spark, rows))
    found = anomalies.isolation_forest_anomalies(s).collect()
    for route, ts in planted.items():
        assert any(r.route_id == route and r.timestamp == ts for r in found), route
    alone = anomalies.isolation_forest_anomalies(s.where(F.col("route_id") == "B")).collect()
    assert sorted(alone) == sorted(r for r in found if r.route_id == "B")


def test_merge_keeps_higher_score_and_zscore_on_tie(spark):
    s = _flat_weeks(spark, 10)
    merged = anomalies.detect_anomalies(s)
    hit = merged.where(F.col("timestamp") == T0 + timedelta(hours=100)).collect()
    assert len(hit) == 1 and hit[0].method == "zscore"
    assert merged.groupBy("route_id", "timestamp").count().where("count > 1").count() == 0


# --------------------------------------------------------------------------- profiles


def test_hour_label_wraps_midnight(spark):
    from roadlens.functions.expressions import hour_label

    assert spark.range(1).select(hour_label(F.lit(23))).first()[0] == "23:00 - 00:00"


def _constant_routes(spark):
    levels = {"A": 100, "B": 90, "C": 50, "D": 200}
    frames = [ramp(spark, k, [v] * 8) for k, v in levels.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return series.hourly_series(out)


# --------------------------------------------------------------------------- what-if


@pytest.mark.parametrize(
    "scenario, intensity, projected, impact, delay, change, per_alt",
    [
        ("road_closure", 1.0, 45.0, 185.7, 17.7, 115.8, 13.5),
        ("rain", 1.0, 41.4, 22.7, 0.3, 2.2, 2.1),
        ("event", 1.0, 65.2, 61.1, 1.5, 10.1, 8.2),
        ("load_increase", 1.0, 56.2, 25.0, 0.4, 2.5, 4.2),
        ("road_closure", 2.0, 45.0, 1900.0, 43102.7, 282281.4, 20.2),
        ("event", 0.0, 45.0, 0.0, 0.0, 0.0, 0.0),
    ],
)
def test_what_if_on_ramp(spark, scenario, intensity, projected, impact, delay, change, per_alt):
    s = series.hourly_series(ramp(spark, "R", range(10, 90, 10)))
    base = scenarios.route_baselines(s).collect()[0]
    assert base.baseline_volume == 45.0 and base.capacity == pytest.approx(76.5)
    req = spark.createDataFrame(
        [(1, "R", scenario, intensity, 3, ["A", "B"])],
        "request_id bigint, route_id string, scenario_type string, intensity double, duration_hours int, affected_alternate_routes array<string>",
    )
    checked = scenarios.check_requests(req, s)
    row = scenarios.what_if(checked, scenarios.route_baselines(s)).collect()[0]
    assert (row.projected_volume, row.congestion_impact_pct, row.delay_minutes, row.travel_time_change_pct) == (
        projected,
        impact,
        delay,
        change,
    )
    assert [a.additional_volume for a in row.affected_routes] == [per_alt, per_alt]
    diverted = scenarios.diverted_load(checked, scenarios.route_baselines(s)).orderBy("position").collect()
    assert [(d.position, d.route_id, d.additional_volume) for d in diverted] == [(0, "A", per_alt), (1, "B", per_alt)]


def test_request_checks_in_order(spark):
    s = series.hourly_series(ramp(spark, "R", range(10, 90, 10)))
    req = spark.createDataFrame(
        [
            (1, "R", "rain", None, None, None),
            (2, "R", "rain", 6.0, 100, None),
            (3, "R", "rain", 1.0, 0, None),
            (4, "R", "Rain", 1.0, 3, None),
            (5, "R", None, 1.0, 3, None),
            (6, "R ", "rain", 1.0, 3, None),
        ],
        "request_id bigint, route_id string, scenario_type string, intensity double, duration_hours int, affected_alternate_routes array<string>",
    )
    rows = by_key(scenarios.check_requests(req, s).collect(), "request_id")
    assert rows[1].valid and rows[1].intensity == 1.0 and rows[1].duration_hours == 3 and rows[1].reroute_share == 0.1
    assert [rows[i].reason for i in range(2, 7)] == [
        "intensity_out_of_range",
        "duration_out_of_range",
        "unknown_scenario",
        "unknown_scenario",
        "unknown_route",
    ]
    assert rows[2].volume_mult is None


# --------------------------------------------------------------------------- approximate counts


def test_approx_daily_routes_exact_when_small_and_close_when_large(spark):
    from roadlens.operators import reports

    rows = []
    for day, k in enumerate([1, 2, 7, 40, 99, 150, 2000]):
        t = datetime(2024, 1, 1 + day, 6)
        rows += [(f"RT{day:02d}-{i:05d}", t + timedelta(minutes=i % 50), float(i)) for i in range(k)]
        rows += [(f"RT{day:02d}-{i:05d}", t, 1.0) for i in range(0, k, 3)]
    got = {r.day.day: r for r in reports.approx_daily_routes(obs(spark, rows)).collect()}
    for day, k in enumerate([1, 2, 7, 40, 99, 150, 2000]):
        r = got[1 + day]
        assert r.records == k + len(range(0, k, 3))
        if k < 100:
            assert r.routes == k
        else:
            assert abs(r.routes - k) <= 0.05 * k


def test_anomaly_recurrence_counts_each_route_hour_once(spark):
    from roadlens.operators import reports

    schema = "route_id string, timestamp timestamp_ntz, method string, anomaly_type string"
    monday_8 = T0 + timedelta(hours=8)
    rows = [
        ("R", monday_8, "zscore", "spike"),
        ("R", monday_8, "isolation_forest", "spike"),
        ("R", monday_8, "zscore", "spike"),
        ("R", monday_8 + timedelta(days=7), "isolation_forest", "drop"),
        ("R", monday_8 + timedelta(days=1), "zscore", "sensor_error"),
    ]
    got = {(r.dow, r.hour): r for r in reports.anomaly_recurrence(spark.createDataFrame(rows, schema)).collect()}
    m = got[(0, 8)]
    assert (m.findings, m.zscore_findings, m.forest_findings, m.spike_findings, m.drop_findings) == (2, 1, 2, 1, 1)
    assert (m.first_seen, m.last_seen) == (monday_8, monday_8 + timedelta(days=7))
    t = got[(1, 8)]
    assert (t.findings, t.spike_findings, t.drop_findings) == (1, 0, 0)


def test_band_width_is_null_when_a_bound_is(spark):
    from roadlens.operators.reports import forecast_bands

    schema = "run_id int, point_index int, timestamp timestamp_ntz, predicted_volume double, congestion_level double, lower_bound double, upper_bound double"
    rows = [(1, 1, T0, 5.0, 0.5, 1.0, 4.0), (1, 2, T0, 5.0, 0.5, None, 4.0), (1, 3, T0, 5.0, 0.5, 6.0, 4.0)]
    assert [r.band_width for r in forecast_bands(spark.createDataFrame(rows, schema)).collect()] == [3.0, None, 0.0]


def test_overflowing_counts_and_trailing_line_breaks_are_rejected(spark):
    from roadlens.operators.ingest import parse_number, parse_time

    rows = spark.createDataFrame([("1e999", "2024-01-05 07:00\n"), ("-1e999", "2024-01-05T07:00:00\n"), ("1e3", "2024-01-05 07:00")], "n string, t string")
    found = rows.select(parse_number(F.col("n")), parse_time(F.col("t"))).collect()
    assert [tuple(r) for r in found] == [(None, None), (None, None), (1000.0, datetime(2024, 1, 5, 7))]
