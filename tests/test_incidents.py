"""Incidents against a plain walk through connected route hours."""

from collections import defaultdict
from datetime import datetime, timedelta

from roadlens.operators.incidents import network_incidents
from roadlens.plans import jobs
from roadlens.sources.tables import read_table


def walked(findings, links):
    """Incident rows by visiting every route hour from its neighbours."""
    count, siblings = defaultdict(int), defaultdict(set)
    for route, time in findings:
        count[time.replace(minute=0, second=0, microsecond=0), route] += 1
    for a, b in links:
        siblings[a].add(b)
        siblings[b].add(a)
    left, rows = set(count), []
    while left:
        group, waiting = [], [left.pop()]
        while waiting:
            hour, route = waiting.pop()
            group.append((hour, route))
            near = {(hour + timedelta(hours=h), route) for h in (-1, 1)} | {(hour, s) for s in siblings[route]}
            waiting += near & left
            left -= near
        start, first = min(group)
        rows.append((start, first, max(group)[0], len({r for _, r in group}), len(group), sum(count[g] for g in group)))
    return sorted(rows)


def test_chains_over_hours_and_routes_form_one_incident(spark):
    t = datetime(2024, 3, 1, 23, 30)
    hour = timedelta(hours=1)
    findings = [("A", t), ("A", t), ("A", t + hour), ("B", t + hour), ("C", t), ("C", t + 5 * hour), ("A", t + 9 * hour)]
    links = [("B", "A"), ("A", "A"), ("A", None), ("C", "X")]
    got = network_incidents(
        spark.createDataFrame(findings, "route_id string, timestamp timestamp_ntz"),
        spark.createDataFrame(links, "route_id string, sibling_id string"),
    )
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == walked(findings, links)
    assert rows[0] == (t.replace(minute=0), "A", (t + hour).replace(minute=0), 2, 3, 4)


def test_stored_findings_match_the_walk(spark, sf001):
    findings = read_table(spark, sf001, "anomaly_records").select("route_id", "timestamp").collect()
    links = read_table(spark, sf001, "route_links").select("route_id", "sibling_id").collect()
    got = sorted(tuple(r) for r in jobs.network_incidents(spark, sf001).collect())
    assert got == walked(findings, links)
