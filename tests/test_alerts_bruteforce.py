"""Alerts of the stored-table forecasts against a plain Python version, route by route."""

import numpy as np
import pytest

from roadlens.operators import alerts, forecasting
from roadlens.plans.common import series


def _plain_alerts(points, mean):
    """(alert_type, severity, window_start, window_end) in numbering order for one route."""
    points = sorted(points, key=lambda p: p.timestamp)
    out = []
    run = None
    for p in points:
        c = p.congestion_level
        sev = "high" if c >= 0.8 else "medium" if c >= 0.6 else None
        if run and run[0] == sev:
            run[2] = p.timestamp
        else:
            if run and run[0]:
                out.append(("congestion", run[0], run[1], run[2]))
            run = [sev, p.timestamp, p.timestamp]
    if run and run[0]:
        out.append(("congestion", run[0], run[1], run[2]))
    b = mean if mean != 0 else 1.0
    for p in points:
        pct = 100 * (p.predicted_volume - b) / b
        if pct >= 30:
            out.append(("spike", "high" if pct >= 60 else "medium", p.timestamp, p.timestamp))
    vol = np.array([p.predicted_volume for p in points])
    cong = np.array([p.congestion_level for p in points])
    if len(vol) > 3:
        m = vol.mean() if vol.mean() != 0 else 1.0
        if np.diff(vol).std() / m > 0.35 and cong.mean() >= 0.6:
            out.append(("accident_risk", "medium", points[0].timestamp, points[-1].timestamp))
    return out


@pytest.mark.parametrize("horizon", ["24h", "7d"])
def test_alerts_match_plain_version(spark, sf001, horizon):
    s = series(spark, sf001)
    forecast = forecasting.ForecastRun(s, horizon=horizon).forecast().cache()
    got = alerts.forecast_alerts(forecast, s).collect()
    means = {r.route_id: r.m for r in s.groupBy("route_id").agg({"vehicle_count": "avg"}).withColumnRenamed("avg(vehicle_count)", "m").collect()}
    by_route = {}
    for p in forecast.collect():
        by_route.setdefault(p.route_id, []).append(p)
    expected = {r: _plain_alerts(pts, means[r]) for r, pts in by_route.items()}
    mine = {}
    for a in sorted(got, key=lambda a: (a.route_id, a.alert_order)):
        mine.setdefault(a.route_id, []).append((a.alert_type, a.severity, a.window_start, a.window_end))
        assert a.route_id in a.message
    assert {r: v for r, v in expected.items() if v} == mine
    assert sum(len(v) for v in mine.values()) > 0
    orders = {}
    for a in got:
        orders.setdefault(a.route_id, []).append(a.alert_order)
    assert all(sorted(o) == list(range(1, len(o) + 1)) for o in orders.values())
    forecast.unpersist()
