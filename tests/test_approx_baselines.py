"""The approximate capacity stays inside the rank band allowed around the 95th percentile."""

import math

from roadlens.plans import jobs
from roadlens.plans.common import series


def test_approx_capacity_within_rank_band(spark, sf001):
    s = series(spark, sf001, materialized=False).toPandas()
    got = jobs.approx_route_baselines(spark, sf001).toPandas().set_index("route_id")
    assert len(got) == s["route_id"].nunique() > 0
    for route, frame in s.groupby("route_id"):
        y = sorted(frame["vehicle_count"])
        n = len(y)
        v = sum(y) / n
        lo = max(y[math.floor(0.94 * (n - 1))], 1.05 * v, 1.0)
        hi = max(y[math.ceil(0.96 * (n - 1))], 1.05 * v, 1.0)
        row = got.loc[route]
        assert abs(row["baseline_volume"] - v) <= 1e-9 * max(1.0, abs(v))
        assert lo - 1e-9 <= row["capacity"] <= hi + 1e-9, route
