"""Forecasts from stored model state against models fitted on the whole series. All readings are made up or derived."""

import math
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadlens.operators import forecasting, model_state, series
from roadlens.plans import jobs, pipelines
from roadlens.sources.stores import Store

T0 = datetime(2024, 3, 4, 5)
SCHEMA = "route_id string, timestamp timestamp_ntz, vehicle_count double"


def _full_fits(hourly):
    run = forecasting.ForecastRun(hourly)
    return {(m, r.route_id, r.timestamp): (r.predicted, r.sigma) for m in run.names for r in run.model_predictions(m).collect()}


def _from_state(forecast):
    return {(r.model, r.route_id, r.timestamp): (r.predicted, r.sigma) for r in forecast.collect()}


def _assert_same(got, want):
    assert want and got.keys() == want.keys()
    bad = {k: (got[k], want[k]) for k in want if not all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) for a, b in zip(got[k], want[k]))}
    assert not bad, f"{len(bad)} of {len(want)}: {list(bad.items())[:4]}"


@pytest.mark.parametrize("cutoff", ["2024-07-01 00:00:00", "2024-12-20 00:00:00"])
def test_refreshed_state_forecasts_like_the_whole_series(spark, data_dir, cutoff):
    tables = os.path.join(data_dir, "sf0.001")
    _assert_same(_from_state(pipelines.model_state_refresh(spark, tables, cutoff)), _full_fits(jobs.series(spark, tables)))


def test_only_changed_routes_are_written_and_only_reshaped_ones_read_again(spark, tmp_path):
    def hours(route, start, end, shift=0.0):
        return [(route, T0 + timedelta(hours=i), 100 + shift + 30 * math.sin(i / 4) + i % 7) for i in range(start, end)]

    nan = float("nan")
    first = hours("GROWS", 0, 200) + hours("LATE", 0, 90) + hours("STILL", 0, 60) + hours("SHORT", 0, 5) + hours("OFF", 0, 70)
    first += [("FLAT", T0 + timedelta(hours=i), 7.0) for i in range(30)] + [("SILENT", T0, nan)]
    second = hours("GROWS", 205, 240) + hours("LATE", 40, 42, 50.0) + hours("LATE", 95, 99) + hours("SHORT", 7, 30) + hours("NEW", 0, 20)
    second += [("OFF", T0 + timedelta(hours=75, minutes=20), 3.0), ("GROWS", T0 + timedelta(hours=3, minutes=5), 9.0)]
    second += [("FLAT", T0 + timedelta(hours=40), 7.0), ("SILENT", T0 + timedelta(hours=9), 5.0), ("GROWS", T0 + timedelta(hours=244), nan)]
    old, new = spark.createDataFrame(first, SCHEMA), spark.createDataFrame(second, SCHEMA)
    store = Store(spark, str(tmp_path / "store"))
    levels, buckets = model_state.fit_state(old)
    store.write_batch({"model_levels": levels, "model_buckets": buckets}, label="models:first")

    # Extended routes do without their old readings.
    reread = F.col("route_id").isin("LATE", "NEW", "SILENT")
    pipelines.refresh_models(store, old.unionByName(new).where(reread), new, "second")
    want = _full_fits(series.hourly_series(old.unionByName(new)))
    _assert_same(_from_state(model_state.forecast_from_state(pipelines.current_models(store))), want)

    written = store.committed("model_levels", model_state.LEVELS).groupBy("route_id").count()
    assert {r.route_id: r["count"] for r in written.collect()} == {
        "GROWS": 2, "LATE": 2, "SHORT": 2, "OFF": 2, "FLAT": 2, "STILL": 1, "NEW": 1, "SILENT": 1
    }
    commits = store.commits().count()
    pipelines.refresh_models(store, old.unionByName(new), new, "second")
    assert store.commits().count() == commits
