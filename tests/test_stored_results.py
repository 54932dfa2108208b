"""What jobs store: one run, a second run, later appends and refreshes."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadlens.operators import forecasting, ingest
from roadlens.operators.numbering import numbered
from roadlens.plans import jobs, pipelines
from roadlens.sources import tables as tb
from roadlens.sources.stores import Store

T0 = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _readings(spark, counts):
    rows = [(r, T0 + timedelta(hours=h), float(v)) for r, values in counts.items() for h, v in enumerate(values)]
    return spark.createDataFrame(rows, "route_id string, timestamp timestamp_ntz, vehicle_count double")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_series_build_twice_keeps_one_row_per_hour(spark, tiny, tmp_path):
    first = _rows(pipelines.hourly_series_table(spark, tiny, str(tmp_path)))
    assert _rows(pipelines.hourly_series_table(spark, tiny, str(tmp_path))) == first


def test_refresh_writes_touched_routes_only(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    before = _readings(spark, {"A": range(10), "B": range(20, 30)})
    late = spark.createDataFrame([("B", T0 + timedelta(hours=11), 50.0)], before.schema)
    everything = before.unionByName(late)
    pipelines.build_series(store, before)
    got = _rows(pipelines.refresh_series(store, everything, late, "v1"))
    assert got == _rows(pipelines.hourly_series(everything))
    stored = store.committed("hourly_series", tb.HOURLY_SERIES).groupBy("route_id").agg(F.countDistinct("batch_id"))
    assert dict(stored.collect()) == {"A": 1, "B": 2}
    commits = store.commits().count()
    assert _rows(pipelines.refresh_series(store, everything, late, "v1")) == got
    assert store.commits().count() == commits


def test_ids_stay_unique_and_come_from_the_commit_log(spark, tiny, tmp_path, monkeypatch):
    base = tb.read_table(spark, tiny, "traffic_records")
    store = Store(spark, str(tmp_path), {"traffic_records": base})
    lines = tb.read_table(spark, tiny, "upload_lines")
    some = F.col("upload_id") % 2 == 0
    pipelines.ingest_uploads(store, lines.where(some))
    with monkeypatch.context() as m:
        reads = []
        read = Store.read
        m.setattr(Store, "read", lambda self, table, schema: reads.append(table) or read(self, table, schema))
        again = pipelines.ingest_uploads(store, lines)
        assert "traffic_records" not in reads
    want = ingest.clean_rows(ingest.classify_lines(lines))
    assert _rows(again.select(want.columns)) == _rows(want)
    added = store.committed("traffic_records", tb.TRAFFIC_RECORDS)
    assert added.count() == added.select("id").distinct().count() == want.count()
    assert added.agg(F.min("id")).first()[0] > base.agg(F.max("id")).first()[0]


def test_findings_are_stored_once(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    found = spark.createDataFrame(
        [("A", T0, "spike", 3.5, 90.0, 40.0, "zscore"), ("A", T0, "spike", 0.9, 90.0, 40.0, "isolation_forest")],
        "route_id string, timestamp timestamp_ntz, anomaly_type string, score double,"
        " observed_value double, expected_value double, method string",
    )
    assert {r.stored for r in pipelines.save_anomalies(store, found).collect()} == {False}
    changed = found.withColumn("score", F.col("score") + 1)
    second = pipelines.save_anomalies(store, changed).collect()
    assert {(r.stored, r.score) for r in second} == {(True, 3.5), (True, 0.9)}
    assert store.read("anomaly_records", tb.ANOMALY_RECORDS).count() == 2


def test_what_if_runs_are_appended(spark, tiny, tmp_path):
    results = pipelines.scenario_what_if_run(spark, tiny, str(tmp_path))
    pipelines.scenario_what_if_run(spark, tiny, str(tmp_path))
    runs = Store(spark, str(tmp_path)).read("simulation_runs", tb.SIMULATION_RUNS)
    assert runs.count() == 2 * results.count() == runs.select("id").distinct().count()
    volumes = runs.select("route_id", "scenario_type", "results.projected_volume").distinct()
    assert _rows(volumes) == _rows(results.select("route_id", "scenario_type", "projected_volume").distinct())


def test_forecast_of_chosen_routes_stores_runs_with_their_alerts(spark, tiny, tmp_path):
    chosen = [r.route_id for r in jobs.list_routes(spark, tiny).where("position <= 3").collect()]
    some = pipelines.route_forecast_24h(spark, tiny, str(tmp_path), routes=chosen)
    every = pipelines.route_forecast_24h(spark, tiny).where(F.col("route_id").isin(chosen))
    assert _rows(some) == _rows(every)
    store = Store(spark, str(tmp_path))
    runs = store.read("forecast_runs", tb.FORECAST_RUNS)
    assert runs.select(F.explode("data")).count() == some.count()
    alerts = store.read("route_alerts", tb.ROUTE_ALERTS)
    assert alerts.join(runs, alerts.run_id == runs.id, "left_anti").isEmpty()


def test_chosen_routes_reach_the_scan_and_keep_their_siblings(spark, tiny, capsys):
    links = tb.read_table(spark, tiny, "route_links").where("route_id != sibling_id")
    chosen = [links.agg(F.min("route_id")).first()[0]]
    jobs.peak_hours(spark, tiny, routes=chosen).explain("formatted")
    scan = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert chosen[0] in scan
    every = jobs.load_balancing(spark, tiny).where(F.col("route_id").isin(chosen))
    assert _rows(jobs.load_balancing(spark, tiny, routes=chosen)) == _rows(every)


def test_a_model_without_answers_gives_way_to_the_seasonal_one(spark):
    series = pipelines.hourly_series(_readings(spark, {"A": range(30), "B": range(30)}))

    def only_a(data, targets):
        return forecasting.BUILTIN_MODELS["seasonal"](data, targets).where("route_id = 'A'")

    run = forecasting.ForecastRun(series, model="only_a", models={"only_a": only_a})
    used = run.forecast().groupBy("route_id", "model_used", "backtested").count()
    assert _rows(used) == [("A", "only_a", True, 24), ("B", "seasonal", False, 24)]


def test_folder_of_files(spark, tmp_path):
    """Made-up uploads: two good files with columns in another order, and three refused ones."""
    files = {
        "a.csv": "Route ID, Timestamp ,vehicle count\nA,2024-01-01 00:00:00,5\nA,2024-01-01 01:00:00,x\n",
        "b 2%.txt": "timestamp,note,route_id,vehicle_count\n2024-01-01 00:00:00,\"a, b\",B,7\n",
        "c.csv": "timestamp,route_id\n2024-01-01 00:00:00,C\n",
        "d.csv": "timestamp,route_id,vehicle_count\n",
        "e.csv": "",
    }
    folder = tmp_path / "in"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text)
    for _ in range(2):
        clean, refused = pipelines.ingest_files(spark, str(folder), str(tmp_path / "store"))
        assert _rows(clean.select("route_id", "vehicle_count", "line_no")) == [("A", 5.0, 1), ("B", 7.0, 1)]
        assert dict(refused.collect()) == {
            "c.csv": "missing required columns: vehicle_count",
            "d.csv": "no data lines",
            "e.csv": "empty file",
        }
    assert Store(spark, str(tmp_path / "store")).read("traffic_records", tb.TRAFFIC_RECORDS).count() == 2


def test_numbering_and_release_of_scratch(spark):
    placed = numbered(spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")), [F.col("v").desc()], "place")
    assert placed.where("place != 1000 - v").isEmpty() and placed.count() == 1000
    folder = tb.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
    assert os.path.exists(folder)
    tb.release_scratch(spark)
    assert not os.path.exists(folder)
