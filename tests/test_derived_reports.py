"""Reports built from other results, checked against plain Python over those results."""

import math

import pytest

from roadlens.operators import forecasting, reports
from roadlens.plans.common import series
from roadlens.sources.tables import read_table


@pytest.fixture(scope="module")
def hourly(spark, sf001):
    return series(spark, sf001)


def test_outlook_and_leaderboard_from_their_inputs(hourly):
    run = forecasting.ForecastRun(hourly, horizon="24h")
    forecast = run.forecast().cache()
    points = forecast.collect()
    outlook = {o.timestamp: o for o in reports.network_congestion_outlook(forecast).collect()}
    by_time = {}
    for p in points:
        by_time.setdefault(p.timestamp, []).append(p)
    assert set(outlook) == set(by_time)
    for ts, ps in by_time.items():
        o = outlook[ts]
        levels = [p.congestion_level for p in ps]
        assert o.routes == len(ps)
        assert o.high_routes == sum(c >= 0.8 for c in levels)
        assert o.medium_routes == sum(0.6 <= c < 0.8 for c in levels)
        assert o.mean_congestion == pytest.approx(sum(levels) / len(levels), rel=1e-12)
        assert o.total_volume == pytest.approx(sum(p.predicted_volume for p in ps), rel=1e-12)

    scores = run.scores.collect()
    selection = run.selection.collect()
    board = {b.model: b for b in forecasting.model_leaderboard(run).collect()}
    assert set(board) == set(forecasting.MODELS)
    for model in forecasting.MODELS:
        mine = [s for s in scores if s.model == model]
        b = board[model]
        assert b.routes_scored == len(mine)
        assert b.routes_won == sum(1 for s in selection if s.backtested and s.model_used == model)
        if mine:
            assert b.mean_mae == pytest.approx(math.fsum(s.mae for s in mine) / len(mine), rel=1e-9)
            assert b.mean_mape == pytest.approx(math.fsum(s.mape for s in mine) / len(mine), rel=1e-9)
        else:
            assert b.mean_mae is None and b.mean_mape is None
    forecast.unpersist()
