"""Routes with far more readings or hours than others."""

import tracemalloc

import numpy as np

from pyspark.sql import functions as F

from roadlens.operators import anomalies, forecasting, ingest, network_model
from roadlens.operators.anomalies import isolation_scores
from roadlens.operators.series import hourly_series, series_gaps
from roadlens.plans import common


def test_readings_of_a_busy_route_are_split_over_tasks(spark):
    readings = spark.sql(
        """select if(id % 9 = 0, concat('R', id % 7), 'BUSY') route_id, double(id) vehicle_count,
        timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id) timestamp from range(20000)"""
    )
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        series = hourly_series(readings)
        plan = series._jdf.queryExecution().executedPlan().toString()
        steps = sorted(r.step for r in series.collect() if r.route_id == "BUSY")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert steps == list(range((20000 - 2) // 60 + 1))
    # Only grid points meet by route; the join before them deals each route over several tasks.
    before_windows = plan[plan.index("Window") : plan.index("SortMergeJoin")]
    assert "Exchange hashpartitioning(route_id" in before_windows
    assert "share" in plan[plan.index("SortMergeJoin") :].splitlines()[0]


def test_forest_memory_does_not_grow_with_trees_times_hours():
    x = np.random.default_rng(3).normal(size=(150_000, 6))
    x[77] = 40.0
    tracemalloc.start()
    scores = isolation_scores(x, trees=60)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.argmax() == 77
    assert peak < x.shape[0] * 60 * 8 / 2


def _hours(spark, hours=500, routes=5):
    return spark.range(hours * routes).select(
        F.concat(F.lit("R"), F.col("id") % routes).alias("route_id"),
        F.expr(f"timestamp_ntz'2024-01-01' + make_dt_interval(0, id div {routes})").alias("timestamp"),
        (F.col("id") % 97).cast("double").alias("vehicle_count"),
    )


def test_small_tasks_of_a_series_are_not_merged(spark):
    readings = _hours(spark)
    for found in (hourly_series(readings, parts=24), series_gaps(readings.where("vehicle_count > 9"), parts=24)):
        assert found.rdd.getNumPartitions() == 24


def test_larger_tables_have_more_partitions(spark, monkeypatch):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert common.route_parts(_hours(spark)) == least
    monkeypatch.setattr(common, "READINGS_PER_TASK", 100)
    assert common.route_parts(_hours(spark)) == 25 and common.route_parts(_hours(spark), copies=3) == 75


def test_network_model_reads_a_stored_series_in_place(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = common.stored_series(_hours(spark), "series")
        history, week = network_model.split_last_week(stored)
        hours = history.withColumn("known", F.col("vehicle_count")).withColumn("y_before", F.lit(1.0))
        plan = network_model.describe(hours, network_model.route_profiles(history))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Only the table with one row per route is exchanged.
    assert plan.count("Exchange") == 1 and "SortMergeJoin" not in plan


def test_backtest_volumes_come_from_the_profile(spark):
    series = hourly_series(_hours(spark))
    run = forecasting.ForecastRun(series)
    held = {(r.route_id, r.timestamp, r.vehicle_count) for r in forecasting.held_out(run.profile).collect()}
    assert held == {(r.route_id, r.timestamp, r.vehicle_count) for r in series.where("step >= 500 - 12").collect()}


def test_equal_hours_are_equally_isolated_wherever_they_lie():
    x = np.random.default_rng(4).normal(size=(512 * 4 + 1, 6))
    x[:40] = x[-1]
    scores = isolation_scores(x)
    assert len(set(scores[:40]) | {scores[-1]}) == 1


def test_packed_values_compare_with_cuts_as_plain_values_do():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=400), rng.integers(0, 24, 400), rng.random(400), rng.random(400), rng.random(400)])
    x[3, 0] = np.nan
    feature = rng.integers(0, 5, 9000)
    cut = x[rng.integers(4, 400, 9000), feature]
    packed = anomalies._packed(x, feature, cut)
    not_below = np.logical_and.reduce([((rows[:, None] - cuts) & guards) == guards for rows, cuts, guards in packed])
    assert np.array_equal(not_below, x[:, feature] >= cut)


def test_scores_neither_move_nor_sort_a_stored_series(spark):
    plan = anomalies.zscore_anomalies(common.stored_series(_hours(spark), "series"))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Exchange hashpartitioning" not in plan and "Window" not in plan


def test_small_tasks_of_upload_lines_are_not_merged(spark):
    fields = (f"string(null) {c}" for c in ("timestamp", "route_id", "vehicle_count", "avg_speed", "congestion_level", "location", "weather"))
    lines = spark.range(100).selectExpr("id % 3 upload_id", "'a.csv' file_name", "int(id) line_no", *fields)
    assert ingest.classify_lines(lines, parts=24).rdd.getNumPartitions() == 24


def test_a_series_from_elsewhere_is_stored_by_route(spark):
    stored = common.bucketed_series(hourly_series(_hours(spark)), "series")
    plan = forecasting.ForecastRun(stored).series.groupBy("route_id").count()._jdf.queryExecution().executedPlan().toString()
    assert stored.count() == 2500 and "Exchange" not in plan
