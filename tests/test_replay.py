"""Replayed forecasts against a forecast made from only the rows known at one date."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from roadlens.operators import forecasting, series
from roadlens.plans import jobs
from roadlens.sources import tables as tb


def test_replay_equals_a_forecast_from_the_rows_known_then(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    early, late = "2024-02-01 00:00:00", "2024-09-01 00:00:00"
    got = jobs.forecast_replay(spark, tables, (late, early, late))
    assert got.columns == ["cutoff", "route_id", "model_used", "matched_hours", "mae", "in_band"]
    rows = {(str(r.cutoff), r.route_id): r for r in got.collect()}
    obs = tb.read_table(spark, tables, "traffic_records")
    counts = defaultdict(list)
    for r in obs.collect():
        if not math.isnan(r.vehicle_count):
            counts[r.route_id, r.timestamp].append(r.vehicle_count)
    seen = 0
    for cutoff in (early, late):
        run = forecasting.ForecastRun(series.hourly_series(obs.where(F.col("created_at") <= F.lit(cutoff).cast("timestamp_ntz"))))
        used = {r.route_id: r.model_used for r in run.selection.collect()}
        assert {route for c, route in rows if c == cutoff} == used.keys()
        points = defaultdict(list)
        for r in run.predictions.where("fold = 0").collect():
            if used[r.route_id] == r.model and (r.route_id, r.timestamp) in counts:
                values = counts[r.route_id, r.timestamp]
                points[r.route_id].append((sum(values) / len(values), r.predicted, 1.645 * r.sigma))
        for route, model in used.items():
            row, met = rows[cutoff, route], points[route]
            seen += len(met)
            assert (row.model_used, row.matched_hours) == (model, len(met))
            assert row.in_band == sum(max(0, p - band) - 1e-6 <= y <= p + band + 1e-6 for y, p, band in met)
            assert math.isclose(row.mae, sum(abs(y - p) for y, p, _ in met) / len(met), rel_tol=1e-9) if met else row.mae is None
    assert seen > 0
