"""The three models and the backtest against a plain NumPy and pandas version, route by route.

Series are built in the test: a long route with trend and cycles, a route of
eight points (its regressors are collinear), and a route with repeated,
off-grid and NaN readings and gaps.
"""

from datetime import datetime, timedelta

import numpy as np
import pytest

from roadlens.operators import forecasting, series

T0 = datetime(2024, 3, 4, 5)
H = 24


def _observations(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(300):
        t = T0 + timedelta(hours=i)
        y = 200 + 0.3 * i + 80 * np.sin(2 * np.pi * t.hour / 24) + 20 * (t.weekday() >= 5) + rng.normal(0, 9)
        rows.append(("LONG", t, float(y)))
    rows += [("SHORT", T0 + timedelta(hours=i), float(v)) for i, v in enumerate([5, 9, 4, 12, 7, 0, 3, 15])]
    odd = [(0, 40.0), (0, 60.0), (1, float("nan")), (3, 55.0), (3, 55.0), (9, 20.0), (14, 0.0), (20, 70.0), (31, 35.0)]
    rows += [("ODD", T0 + timedelta(hours=h), v) for h, v in odd]
    rows.append(("ODD", T0 + timedelta(hours=5, minutes=30), 999.0))
    return spark.createDataFrame(rows, "route_id string, timestamp timestamp_ntz, vehicle_count double")


def spread(values, above=0.0):
    """Sample standard deviation; None if undefined or not above the bound."""
    if len(values) < 2:
        return None
    centre = sum(values) / len(values)
    found = (sum((v - centre) ** 2 for v in values) / (len(values) - 1)) ** 0.5
    return found if found > above else None


def next_hours(times, h):
    return [times.iloc[-1] + timedelta(hours=j + 1) for j in range(h)]


def regressors(step, t):
    day, week = 2 * np.pi * t.hour / 24, 2 * np.pi * t.weekday() / 7
    return [step, np.sin(day), np.cos(day), np.sin(week), np.cos(week), float(t.weekday() > 4)]


def least_squares(frame, h):
    """Shortest coefficients among those of least squared error, on centred regressors."""
    times, y = frame["timestamp"], frame["vehicle_count"].to_numpy()
    ahead = next_hours(times, h)
    known = np.array([regressors(i, t) for i, t in enumerate(times)])
    wanted = np.array([regressors(len(y) + i, t) for i, t in enumerate(ahead)])
    slopes = np.linalg.pinv(known - known.mean(0)) @ (y - y.mean())
    left = y - y.mean() - (known - known.mean(0)) @ slopes
    volume = y.mean() + (wanted - known.mean(0)) @ slopes
    return ahead, volume.clip(0), [np.sqrt(np.mean(left**2)) or 1.0] * h


def weighted_level(frame, h):
    """Weights fall by the same factor per hour back; the result scales with the hour's share of the mean."""
    times, y = frame["timestamp"], list(frame["vehicle_count"])
    factor = 1 - 2 / (min(24, max(3, len(y) // 2)) + 1)
    weights = [factor**age for age in reversed(range(len(y)))]
    level = sum(w * v for w, v in zip(weights, y)) / sum(weights)
    mean = sum(y) / len(y) or 1.0
    volume = []
    for t in next_hours(times, h):
        same = [v for u, v in zip(times, y) if u.hour == t.hour]
        volume.append(max(0.0, level * (sum(same) / len(same) / mean if same else 1)))
    steps = [b - a for a, b in zip(y, y[1:])]
    noise = 1e-9 * sum(map(abs, y)) / len(y)
    return next_hours(times, h), volume, [spread(steps, noise) or spread(y) or 1.0] * h


def week_slots(frame, h):
    """The mean of the same hour in earlier weeks, or of the route where there is none."""
    times, y = frame["timestamp"], list(frame["vehicle_count"])
    volume, sigma = [], []
    for t in next_hours(times, h):
        same = [v for u, v in zip(times, y) if (u.weekday(), u.hour) == (t.weekday(), t.hour)]
        volume.append(sum(same) / len(same) if same else sum(y) / len(y) or 1.0)
        sigma.append((spread(same) or 0.0) if len(same) > 1 else spread(y) or 1.0)
    return next_hours(times, h), volume, sigma


REFERENCES = {"linear": least_squares, "moving_average": weighted_level, "seasonal": week_slots}


@pytest.fixture(scope="module")
def hourly(spark):
    s = series.hourly_series(_observations(spark))
    frames = {r: f.sort_values("step").reset_index(drop=True) for r, f in s.toPandas().groupby("route_id")}
    return s, frames


@pytest.mark.parametrize("model", sorted(REFERENCES))
def test_model_matches_plain_version(hourly, model):
    s, frames = hourly
    data, targets = forecasting.folds(s, H, backtest=False)
    got = forecasting.BUILTIN_MODELS[model](data, targets).toPandas()
    assert set(got["route_id"]) == set(frames) == {"LONG", "SHORT", "ODD"}
    for route, frame in frames.items():
        ts, pred, sigma = REFERENCES[model](frame, H)
        mine = got[got["route_id"] == route].sort_values("timestamp")
        assert list(mine["timestamp"]) == list(ts)
        assert mine["predicted"].to_numpy() == pytest.approx(pred, rel=1e-7, abs=1e-7), route
        if not (model == "linear" and route == "SHORT"):
            assert mine["sigma"].to_numpy() == pytest.approx(sigma, rel=1e-7, abs=1e-7), route


def test_backtest_matches_plain_version(hourly):
    s, frames = hourly
    run = forecasting.ForecastRun(s, horizon="24h")
    got = run.scores.toPandas().set_index(["route_id", "model"])
    expected = {}
    for route, frame in frames.items():
        n = len(frame)
        k = min(12, max(3, n // 5))
        if n <= k + 6:
            continue
        train, actual = frame.iloc[: n - k], frame["vehicle_count"].to_numpy()[n - k :]
        for model, ref in REFERENCES.items():
            pred = np.array(ref(train, k)[1])
            denom = np.where(actual == 0, 1e-6, actual)
            expected[(route, model)] = (np.abs(pred - actual).mean(), 100 * np.abs((actual - pred) / denom).mean())
    assert set(got.index) == set(expected)
    for key, (mae, mape) in expected.items():
        assert got.loc[key, "mae"] == pytest.approx(mae, rel=1e-7, abs=1e-7), key
        assert got.loc[key, "mape"] == pytest.approx(mape, rel=1e-7, abs=1e-7), key
    chosen = run.selection.toPandas().set_index("route_id")
    for route in frames:
        scores = {m: v for (r, m), v in expected.items() if r == route}
        if scores:
            best = min(forecasting.MODELS, key=lambda m: (scores[m][0], forecasting.MODELS.index(m)))
            assert chosen.loc[route, "model_used"] == best
        else:
            assert chosen.loc[route, "model_used"] == "seasonal" and not chosen.loc[route, "backtested"]


def test_a_straight_line_takes_its_spread_from_the_volumes(spark):
    rows = [("LINE", T0 + timedelta(hours=h), v) for h, v in ((0, 10.1), (29, 77.7))]
    s = series.hourly_series(spark.createDataFrame(rows, "route_id string, timestamp timestamp_ntz, vehicle_count double"))
    data, targets = forecasting.folds(s, H, backtest=False)
    sigma = forecasting.BUILTIN_MODELS["moving_average"](data, targets).first().sigma
    assert sigma == pytest.approx(67.6 / 29 * (30 * 31 / 12) ** 0.5)
