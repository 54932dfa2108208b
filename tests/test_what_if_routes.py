"""What-if jobs on chosen routes give the rows of the network-wide jobs, and only those."""

import os

import pytest

from roadlens.plans import jobs


@pytest.mark.parametrize("job", [jobs.scenario_impact, jobs.detour_congestion])
def test_chosen_routes_have_the_rows_of_the_whole_network(spark, data_dir, job):
    tables = os.path.join(data_dir, "sf0.001")
    everything = job(spark, tables).collect()
    route = next(r.route_id for r in jobs.scenario_impact(spark, tables).collect())
    requests = {r.request_id for r in jobs.scenario_request_check(spark, tables, routes=[route]).collect()}
    chosen = job(spark, tables, routes=[route]).collect()
    assert requests and sorted(map(str, chosen)) == sorted(str(r) for r in everything if r.request_id in requests)
