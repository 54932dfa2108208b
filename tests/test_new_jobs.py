"""Withdrawn uploads, reports on chosen routes, anomalies of arriving readings and foreseen incidents. All readings are made up or derived."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadlens.operators.incidents import foreseen_incidents, incident_hours
from roadlens.plans import jobs, pipelines
from roadlens.sources import tables as tb
from roadlens.sources.stores import Store
from roadlens.streaming import jobs as streaming

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_withdrawn_uploads_leave_no_trace(spark, tiny, tmp_path):
    lines = tb.read_table(spark, tiny, "upload_lines")
    base = tb.read_table(spark, tiny, "traffic_records")
    gone = [r.upload_id for r in pipelines.latest_uploads(lines).collect()]
    assert len(gone) == lines.select("uploaded_by").distinct().count()

    without = Store(spark, str(tmp_path / "without"), {"traffic_records": base})
    pipelines.ingest_uploads(without, lines.where(~F.col("upload_id").isin(gone)))
    want = _rows(pipelines.update_series(without))

    folder = str(tmp_path / "store")
    got = pipelines.upload_withdrawal(spark, tiny, store_dir=folder)
    assert got.columns == ["route_id", "timestamp", "step", "vehicle_count", "is_imputed"] and _rows(got) == want
    store = Store(spark, folder, {"traffic_records": base})
    left = store.read("traffic_records", tb.TRAFFIC_RECORDS)
    # Compared as text, since NaN speeds do not equal themselves.
    assert repr(_rows(left.drop("id"))) == repr(_rows(without.read("traffic_records", tb.TRAFFIC_RECORDS).drop("id")))
    # Only routes that lost records were written again.
    (last,) = store.commits().where("label = 'withdrawal'").collect()
    lost = {r.route_id for r in pipelines.ingest_ops.clean_rows(pipelines.ingest_ops.classify_lines(lines)).where(F.col("upload_id").isin(gone)).collect()}
    written = store.committed("hourly_series", tb.HOURLY_SERIES).where(F.col("batch_id") == last.batch_id)
    assert {r.route_id for r in written.select("route_id").distinct().collect()} <= lost

    # Once more, with unknown and repeated ids: nothing changes, and the uploads do not come back.
    commits = store.commits().count()
    again = spark.createDataFrame([(i,) for i in [*gone, *gone, -5]], "upload_id bigint")
    assert _rows(pipelines.withdraw_uploads(store, again)) == want and store.commits().count() == commits
    pipelines.ingest_uploads(store, lines)
    assert store.read("traffic_records", tb.TRAFFIC_RECORDS).count() == left.count()
    compact = pipelines.compact_observations(store.read("traffic_records", tb.TRAFFIC_RECORDS), str(tmp_path / "compact"))
    assert compact.count() == left.count()


def test_report_on_chosen_routes_equals_the_network_jobs(spark, tiny, tmp_path):
    series = jobs.series(spark, tiny)
    short = jobs.series_quality(spark, tiny).where("not modelable").select("route_id").limit(1).collect()
    known = [r.route_id for r in series.select("route_id").distinct().orderBy("route_id").limit(3).collect()]
    asked = [*known, known[0], "no such route", known[0].lower() + " ", *(r.route_id for r in short)]
    folder = str(tmp_path / "store")
    report = {r.route_id: r for r in pipelines.chosen_routes_report(spark, tiny, asked, folder).collect()}
    assert set(report) == set(asked)
    assert all(report[r].status == "ok" for r in known) and report["no such route"].status == "unknown"
    assert all(report[r.route_id].status == "too_short" for r in short)
    assert all(tuple(r)[2:] == (None,) * 7 for r in report.values() if r.status != "ok")

    ours = F.col("route_id").isin(known)
    points, found, alerts = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in pipelines.route_forecast_24h(spark, tiny).where(ours).orderBy("timestamp").collect():
        points[r.route_id, r.model_used].append((r.timestamp, r.predicted_volume, r.congestion_level, r.lower_bound, r.upper_bound))
    for r in pipelines.anomaly_detect_save(spark, tiny).where(ours).orderBy("timestamp").collect():
        found[r.route_id].append((r.timestamp, r.anomaly_type, r.score, r.observed_value, r.expected_value, r.method))
    for r in pipelines.forecast_alerts(spark, tiny).where(ours).orderBy("alert_order").collect():
        alerts[r.route_id].append((r.alert_type, r.severity, r.window_start, r.window_end))
    shifts = {r.route_id: (r.from_route, r.to_route) for r in jobs.load_balancing(spark, tiny).where(ours).collect()}
    for route in known:
        r = report[route]
        assert list(map(tuple, r.forecast)) == points[route, r.model_used]
        assert list(map(tuple, r.anomalies)) == found[route] and list(map(tuple, r.alerts)) == alerts[route]
        assert len(r.travel_windows) == 3 and (r.shift_from, r.shift_to) == shifts[route]

    store = Store(spark, folder)
    runs = store.read("forecast_runs", pipelines.STORED_RUNS)
    assert sorted(r.route_id for r in runs.collect()) == known
    assert {r.route_id for r in store.read("anomaly_records", tb.ANOMALY_RECORDS).collect()} <= set(known)


def test_anomaly_watch_is_the_same_in_any_batches_and_after_restarts(spark, tiny, tmp_path):
    cutoff = "2024-07-01 00:00:00"
    records = tb.read_table(spark, tiny, "traffic_records")
    want = _rows(streaming.stream_anomaly_watch(spark, tiny, cutoff, work_dir=str(tmp_path / "whole")))
    profile, spreads = defaultdict(list), defaultdict(list)
    before = records.where(F.col("created_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    for r in jobs.series_ops.hourly_series(before).collect():
        profile[r.route_id, r.timestamp.weekday(), r.timestamp.hour].append(r.vehicle_count)
        spreads[r.route_id].append(r.vehicle_count)

    def deviation(values):
        mean = sum(values) / len(values)
        return (sum((v - mean) ** 2 for v in values) / (len(values) - 1)) ** 0.5 if len(values) > 1 else 0

    expected = set()
    for r in records.where(F.col("created_at") > F.lit(cutoff).cast("timestamp_ntz")).collect():
        values = profile.get((r.route_id, r.timestamp.weekday(), r.timestamp.hour))
        if values and r.vehicle_count == r.vehicle_count:
            sd = next((s for s in (deviation(values), deviation(spreads[r.route_id])) if s >= 1e-9), 1)
            if abs(r.vehicle_count - sum(values) / len(values)) / sd >= 2.75:
                expected.add(r.id)
    assert {r[0] for r in want} == expected and want

    source, work = str(tmp_path / "source"), str(tmp_path / "parts")
    normal = streaming.frozen_normal_volumes(Store(spark, work), before)
    for part in (2, 0, 1):
        records.where(F.col("id") % 3 == part).repartition(2).write.parquet(os.path.join(source, f"part{part}"))
        # Each call restarts the stream where the last one stopped, with the volumes fixed at first.
        normal = streaming.frozen_normal_volumes(Store(spark, work), records)
        streaming.anomaly_watch_stream(spark, source + "/*", normal, work + "/out", work + "/checkpoint", cutoff, files_per_batch=1)
    got = _rows(streaming.anomaly_watch_view(spark, work + "/out"))
    assert [r[:4] for r in got] == [r[:4] for r in want]


def test_alerts_foresee_incidents(spark, tiny):
    t = datetime(2024, 3, 1, 10)
    findings = [("A", t + timedelta(minutes=20)), ("A", t + HOUR), ("B", t), ("C", t + 9 * HOUR)]
    alerts = [
        (1, "A", "spike", t + HOUR, t + 2 * HOUR, t - 5 * HOUR),
        (2, "A", "spike", t + HOUR, t + 2 * HOUR, t - 6 * HOUR),
        (3, "B", "spike", t - 3 * HOUR, t, t),
        (4, "B", "spike", t - 3 * HOUR, t - timedelta(seconds=1), t - 9 * HOUR),
        (5, "A", "spike", None, t + 2 * HOUR, t - 7 * HOUR),
        (6, "A", "congestion", t + 2 * HOUR, t, t - 9 * HOUR),
    ]
    got = foreseen_incidents(
        spark.createDataFrame(findings, "route_id string, timestamp timestamp_ntz"),
        spark.createDataFrame([("A", "B")], "route_id string, sibling_id string"),
        spark.createDataFrame(
            alerts, "id int, route_id string, alert_type string, window_start timestamp_ntz, window_end timestamp_ntz, created_at timestamp_ntz"
        ),
    )
    assert _rows(got) == [(t, "A", 1, 1, 6.0), (t + 9 * HOUR, "C", 0, 0, None)]

    tables = {n: tb.read_table(spark, tiny, n) for n in ("anomaly_records", "route_links", "route_alerts")}
    hours = defaultdict(list)
    for r in incident_hours(tables["anomaly_records"], tables["route_links"]).collect():
        hours[r.incident].append((r.hour, r.route_id))
    distinct = {}
    for a in tables["route_alerts"].collect():
        key = (a.run_id, a.route_id, a.alert_type, a.severity, a.message, a.window_start, a.window_end)
        distinct[key] = min(a.created_at, distinct.get(key, a.created_at))
    expected = []
    for group in hours.values():
        start, first = min(group)
        met = [
            made
            for (_, route, *_, opens, closes), made in distinct.items()
            if opens and closes and any(route == r and opens < h + HOUR and closes >= h for h, r in group)
        ]
        early = [made for made in met if made < start]
        expected.append((start, first, len(early), len(met) - len(early), (start - min(early)) / HOUR if early else None))
    assert _rows(jobs.foreseen_incidents(spark, tiny)) == sorted(expected, key=repr)
