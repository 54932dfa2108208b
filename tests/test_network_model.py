"""The network-wide volume model: held-out accuracy, reuse of the saved model, and odd series made up for the test."""

import math
import os
from datetime import datetime, timedelta
from statistics import median

from pyspark.ml import PipelineModel

from roadlens.operators import network_model
from roadlens.plans import jobs, pipelines
from roadlens.sources.stores import Store


def test_held_out_week_is_predicted_well_and_the_saved_model_repeats_it(spark, sf001, tmp_path):
    folder = str(tmp_path / "store")
    got = pipelines.network_volume_model(spark, sf001, folder)
    assert got.columns == ["route_id", "timestamp", "actual", "is_imputed", "predicted"]
    rows = {(r.route_id, r.timestamp): r for r in got.collect()}
    series = jobs.series(spark, sf001)
    by_route = {}
    for r in series.orderBy("step").collect():
        by_route.setdefault(r.route_id, []).append(r)
    held = {(p.route_id, p.timestamp): p for points in by_route.values() if len(points) >= 336 for p in points[-168:]}
    assert rows.keys() == held.keys()
    assert all(r.predicted >= 0 and math.isfinite(r.predicted) and r.actual == held[k].vehicle_count for k, r in rows.items())
    means = {route: sum(p.vehicle_count for p in points[:-168]) / len(points[:-168]) for route, points in by_route.items() if len(points) >= 336}
    measured = [r for r in rows.values() if not r.is_imputed]
    ours = median(abs(r.predicted - r.actual) for r in measured)
    assert len(measured) >= 1000 and ours <= 0.6 * median(abs(means[r.route_id] - r.actual) for r in measured)

    errors = {r.model: r for r in Store(spark, folder).read("network_model_errors", pipelines.NETWORK_MODEL_ERRORS).collect()}
    assert errors.keys() == {"network", "seasonal"} and math.isclose(errors["network"].median_error, ours, rel_tol=0.01)
    assert errors["network"].median_error <= 1.05 * errors["seasonal"].median_error
    history, week = network_model.split_last_week(series)
    again = network_model.predict(PipelineModel.load(errors["network"].path), history, week.select("route_id", "step", "timestamp"))
    assert all(math.isclose(r.predicted, rows[r.route_id, r.timestamp].predicted, rel_tol=1e-9, abs_tol=1e-9) for r in again.collect())


def test_odd_series_get_finite_predictions(spark):
    t0 = datetime(2024, 3, 4, 5)
    values = {"ZERO": lambda i: 0.0, "BELOW": lambda i: -5.0, "HUGE": lambda i: 1e300 if i == 400 else 50.0 + i % 24, "WAVE": lambda i: 100.0 + 60 * math.sin(i * math.pi / 12)}
    rows = [(r, t0 + timedelta(hours=i), i, float(f(i)), False) for r, f in values.items() for i in range(336 + 168)]
    rows += [("SHORT", t0 + timedelta(hours=i), i, 3.0 * i, False) for i in range(9)]
    series = spark.createDataFrame(rows, "route_id string, timestamp timestamp_ntz, step long, vehicle_count double, is_imputed boolean")
    history, week = network_model.split_last_week(series)
    got = network_model.predict(network_model.train(history), history, week).collect()
    assert len(got) == 4 * 168 and all(math.isfinite(r.predicted) and r.predicted >= 0 for r in got)
    assert median(abs(r.predicted - r.vehicle_count) for r in got if r.route_id == "WAVE") < 6
