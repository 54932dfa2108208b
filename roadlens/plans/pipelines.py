"""Jobs that store what they compute: series tables, forecast runs and alerts, anomaly
findings, ingested uploads, manual entries, what-if runs and the compacted layout.

Each takes ``(spark, tables_dir)`` plus an optional ``store_dir``: the store its
appends go to (see :mod:`roadlens.sources.stores`). Tables already in
``tables_dir`` are the store's read-only base, so lookups see both. Without a
``store_dir`` a fresh workspace under the shared checkpoint folder is used.
Every result is materialised before anything is appended, so the rows a job
returns never change because of its own writes.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators import alerts as alert_ops
from roadlens.operators import anomalies as anomaly_ops
from roadlens.operators import forecasting as fc
from roadlens.operators import ingest as ingest_ops
from roadlens.operators import model_state as state_ops
from roadlens.operators import network_model
from roadlens.operators import profiles as profile_ops
from roadlens.operators import scenarios as scenario_ops
from roadlens.operators.series import SERIES_COLUMNS, hourly_series
from roadlens.plans.common import bucketed_series, materialize, observations, route_parts, series, stored_series, what_if_inputs
from roadlens.sources import tables as tb
from roadlens.sources.stores import Store, with_new_ids
from roadlens.sources.uploads import read_upload_folder


def _store(spark: SparkSession, tables_dir: str, store_dir: str | None, job: str, base_tables: list[str]) -> Store:
    root = store_dir or tb.new_workspace(spark, job)
    bases = {name: tb.read_table(spark, tables_dir, name) for name in base_tables}
    return Store(spark, root, bases)


def positive_hash(*cols) -> F.Column:
    """A deterministic non-negative 64-bit id from key columns."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


# ----------------------------------------------------------------- hourly series table


FULL_BUILD = "series:full"
REFRESHED_ROUTES = T.StructType([T.StructField("route_id", T.StringType())])


def build_series(store: Store, obs: DataFrame) -> DataFrame:
    """Stores every route's series anew and returns the stored rows."""
    store.write_batch({"hourly_series": hourly_series(obs, parts=route_parts(obs))}, label=FULL_BUILD)
    return current_series(store)


def hourly_series_table(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, routes: list[str] | None = None
) -> DataFrame:
    """Builds the hourly series of every route (or of ``routes``) and stores it as a table; returns the stored rows."""
    store = _store(spark, tables_dir, store_dir, "hourly_series", [])
    return build_series(store, observations(spark, tables_dir, routes).select("route_id", "timestamp", "vehicle_count"))


def _last_build(store: Store):
    """The commit of the latest full build of the series, or None."""
    return store.commits().where(F.col("label") == FULL_BUILD).orderBy(F.col("committed_at").desc()).first()


def _commits_after(store: Store, commit) -> DataFrame:
    return store.commits().where(F.col("committed_at") > F.lit(str(commit["committed_at"])).cast("timestamp_ntz"))


def refresh_series(store: Store, all_obs: DataFrame, new_obs: DataFrame, version: str) -> DataFrame:
    """Merges newly arrived observations into the stored series table.

    Every route with a new row is rebuilt from all its rows; only these routes are
    written, and from the commit on they replace their older rows. Readers see
    either the old or the new series. A version already merged is not merged again.
    """
    label = f"series:{version}"
    if _commits_after(store, _last_build(store)).where(F.col("label") == label).isEmpty():
        touched = materialize(new_obs.select("route_id").distinct(), "touched_routes")
        rebuilt = hourly_series(all_obs.join(touched, "route_id", "left_semi"))
        store.write_batch({"hourly_series": rebuilt, "refreshed_routes": touched}, label=label)
    return current_series(store)


def current_series(store: Store) -> DataFrame:
    """Each route's rows from its latest refresh, or from the latest full build if none followed."""
    rows = store.committed("hourly_series", tb.HOURLY_SERIES)
    build = _last_build(store)
    if build is None:
        return rows.select(*SERIES_COLUMNS)
    later = _commits_after(store, build).select("batch_id", "committed_at")
    refreshed = store.committed("refreshed_routes", REFRESHED_ROUTES).join(later, "batch_id")
    latest = refreshed.groupBy("route_id").agg(F.max_by("batch_id", "committed_at").alias("latest"))
    is_latest = F.col("batch_id") == F.coalesce("latest", F.lit(build["batch_id"]))
    return rows.join(latest, "route_id", "left").where(is_latest).select(*SERIES_COLUMNS)


def update_series(store: Store) -> DataFrame:
    """Brings the stored series up to date with the observations stored since it was last written."""
    obs = store.read("traffic_records", tb.TRAFFIC_RECORDS).select("route_id", "timestamp", "vehicle_count")
    if _last_build(store) is None:
        return build_series(store, obs)
    newest_first = store.commits().orderBy(F.col("committed_at").desc())
    written = newest_first.where(F.array_contains("tables", "hourly_series")).first()
    additions = _commits_after(store, written).where(F.array_contains("tables", "traffic_records"))
    if additions.isEmpty():
        return current_series(store)
    arrived = store.committed("traffic_records", tb.TRAFFIC_RECORDS).join(additions.select("batch_id"), "batch_id", "left_semi")
    return refresh_series(store, obs, arrived, version=newest_first.first()["batch_id"])


def hourly_series_refresh(
    spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01 00:00:00", store_dir: str | None = None
) -> DataFrame:
    """Series built from rows stored up to ``cutoff``, then refreshed with the rows that arrived after.

    A store that already holds a series is only refreshed.
    """
    store = _store(spark, tables_dir, store_dir, "hourly_series_refresh", [])
    obs = observations(spark, tables_dir).select("route_id", "timestamp", "vehicle_count", "created_at")
    w = F.lit(cutoff).cast("timestamp_ntz")
    if _last_build(store) is None:
        build_series(store, obs.where(F.col("created_at") <= w).drop("created_at"))
    after = obs.where(F.col("created_at") > w)
    return refresh_series(store, obs.drop("created_at"), after.drop("created_at"), version=cutoff)


# ----------------------------------------------------------------- stored model state


def _routes_last_batch(store: Store, commits: DataFrame) -> DataFrame:
    """The batch holding each route's current model state, as ``route_id, batch_id``."""
    dated = store.committed("model_levels", state_ops.LEVELS).join(commits.select("batch_id", "committed_at"), "batch_id")
    return dated.groupBy("route_id").agg(F.max_by("batch_id", "committed_at").alias("batch_id"))


def current_models(store: Store) -> state_ops.State:
    """The latest stored model state of every route."""
    latest = _routes_last_batch(store, store.commits())
    levels = store.committed("model_levels", state_ops.LEVELS).join(latest, ["route_id", "batch_id"], "left_semi")
    buckets = store.committed("model_buckets", state_ops.BUCKETS).join(latest, ["route_id", "batch_id"], "left_semi")
    return levels.select(*state_ops.LEVELS.names), buckets.select(*state_ops.BUCKETS.names)


def refresh_models(store: Store, all_obs: DataFrame, new_obs: DataFrame, version: str) -> None:
    """Merges newly arrived observations into the stored model state.

    Readings after a route's last observed hour extend its state. Where a reading adds to,
    fills or precedes older hours, and for new routes, the state is fitted anew from
    ``all_obs``, which is read for these routes only. Other routes keep their stored rows,
    and a version merged before is not merged again.
    """
    label = f"models:{version}"
    if not store.commits().where(F.col("label") == label).isEmpty():
        return
    old = current_models(store)
    arrived = materialize(state_ops.readings(new_obs), "arrived_readings")
    step = state_ops.grid_step("t0", "timestamp")
    changes_old = F.col("t0").isNull() | (F.col("timestamp") < F.col("t0")) | (F.col("y").isNotNull() & (step < F.col("n")))
    known = arrived.join(old[0].select("route_id", "t0", "n"), "route_id", "left")
    touched = known.groupBy("route_id").agg(F.bool_or(F.coalesce(changes_old, F.lit(False))).alias("anew"))
    touched = materialize(touched, "touched_routes")
    anew, extended = touched.where("anew"), touched.where("NOT anew")
    fitted = state_ops.fit_state(all_obs.join(anew, "route_id", "left_semi"))
    kept = tuple(part.join(extended, "route_id", "left_semi") for part in old)
    longer = state_ops.extend_state(kept, arrived.join(extended, "route_id", "left_semi"))
    levels, buckets = (a.unionByName(b) for a, b in zip(fitted, longer))
    store.write_batch({"model_levels": levels, "model_buckets": buckets}, label=label)


def model_state_refresh(
    spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01 00:00:00", store_dir: str | None = None
) -> DataFrame:
    """Stores the models' state as of ``cutoff``, merges the later observations and forecasts the next 24 hours from it.

    A store that already holds model state is only refreshed.
    """
    store = _store(spark, tables_dir, store_dir, "model_state_refresh", [])
    obs = observations(spark, tables_dir).select("route_id", "timestamp", "vehicle_count", "created_at")
    w = F.lit(cutoff).cast("timestamp_ntz")
    if store.commits().where(F.array_contains("tables", "model_levels")).isEmpty():
        levels, buckets = state_ops.fit_state(obs.where(F.col("created_at") <= w))
        store.write_batch({"model_levels": levels, "model_buckets": buckets}, label="models:first")
    refresh_models(store, obs, obs.where(F.col("created_at") > w), version=cutoff)
    return state_ops.forecast_from_state(current_models(store))


# ----------------------------------------------------------------- network-wide volume model

NETWORK_MODEL_ERRORS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("points", T.LongType()),
        T.StructField("median_error", T.DoubleType()),
        T.StructField("mean_error", T.DoubleType()),
    ]
)


def network_volume_model(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Trains one model on all routes and returns its predictions of each route's held-out last week.

    The model is saved in the store. Its folder and its error beside that of the seasonal
    means are rows of the store's table ``network_model_errors``.
    """
    store = _store(spark, tables_dir, store_dir, "network_volume_model", [])
    history, held = network_model.split_last_week(series(spark, tables_dir))
    output = ["route_id", "timestamp", "actual", "is_imputed", "predicted"]
    targets = held.withColumnRenamed("vehicle_count", "actual")
    if history.isEmpty():
        return targets.withColumn("predicted", F.lit(0.0)).select(*output)
    model = network_model.train(history)
    path = os.path.join(store.root, "models", uuid.uuid4().hex)
    model.save(path)
    predictions = materialize(network_model.predict(model, history, targets), "network_predictions")
    errors = network_model.holdout_errors(predictions).withColumn("path", F.lit(path))
    store.write_batch({"network_model_errors": errors.select(*NETWORK_MODEL_ERRORS.names)}, label="network_model")
    return predictions.select(*output)


# ----------------------------------------------------------------- anomalies


def save_anomalies(store: Store, found: DataFrame, created_at: str | None = None) -> DataFrame:
    """Looks each finding up by (route, time, method) and appends only the new ones.

    A finding already stored is returned as the stored row with the smallest id
    (old type, score and values), flagged ``stored``; new findings are appended
    under new ids. Saving the same findings twice appends nothing the second time.
    """
    key = ["route_id", "timestamp", "method"]
    found = materialize(found, "found_anomalies")
    stored = store.read("anomaly_records", tb.ANOMALY_RECORDS).join(found.select(*key), key, "left_semi")
    first = stored.groupBy(*key).agg(
        F.min_by(F.struct("anomaly_type", "score", "observed_value", "expected_value"), F.col("id")).alias("old")
    )
    j = found.join(first, key, "left")
    is_stored = F.col("old").isNotNull()
    result = materialize(
        j.select(
            "route_id",
            "timestamp",
            F.when(is_stored, F.col("old.anomaly_type")).otherwise(F.col("anomaly_type")).alias("anomaly_type"),
            F.when(is_stored, F.col("old.score")).otherwise(F.col("score")).alias("score"),
            F.when(is_stored, F.col("old.observed_value")).otherwise(F.col("observed_value")).alias("observed_value"),
            F.when(is_stored, F.col("old.expected_value")).otherwise(F.col("expected_value")).alias("expected_value"),
            "method",
            is_stored.alias("stored"),
        )
    )
    new = result.where(~F.col("stored")).drop("stored")
    first_id = store.next_id("anomaly_records", tb.ANOMALY_RECORDS)
    stamp = F.lit(created_at).cast("timestamp_ntz") if created_at else F.localtimestamp()
    rows = with_new_ids(new, first_id).withColumn("created_at", stamp)
    store.write_batch({"anomaly_records": rows.select(*[f.name for f in tb.ANOMALY_RECORDS.fields])}, label="anomalies", numbered="anomaly_records")
    return result


def anomaly_detect_save(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, routes: list[str] | None = None
) -> DataFrame:
    """Detects anomalies on every route (or on ``routes``) with both methods and stores the new findings."""
    store = _store(spark, tables_dir, store_dir, "anomaly_detect_save", ["anomaly_records"])
    found = anomaly_ops.detect_anomalies(series(spark, tables_dir, routes=routes))
    return save_anomalies(store, found)


# ----------------------------------------------------------------- forecast runs and alerts

# Runs as this library stores them: the run table's columns plus whether the model was backtested.
STORED_RUNS = T.StructType(list(tb.FORECAST_RUNS.fields) + [T.StructField("backtested", T.BooleanType())])

FORECAST_OUTPUT = [
    "route_id",
    "timestamp",
    "predicted_volume",
    "lower_bound",
    "upper_bound",
    "congestion_level",
    "model_used",
    "backtested",
    "accuracy_mae",
    "accuracy_mape",
]


def run_records(forecast: DataFrame, horizon: str) -> DataFrame:
    """One stored-run row per route: type, model, accuracy and the points ordered by time."""
    point = F.struct("timestamp", "predicted_volume", "congestion_level", "lower_bound", "upper_bound")
    return forecast.groupBy("route_id").agg(
        F.lit(fc.FORECAST_TYPES[horizon]).alias("forecast_type"),
        F.first("model_used").alias("model_used"),
        F.lit(horizon).alias("horizon"),
        F.first("accuracy_mae").alias("accuracy_mae"),
        F.first("accuracy_mape").alias("accuracy_mape"),
        F.array_sort(F.collect_list(point)).alias("data"),
        F.first("backtested").alias("backtested"),
    )


def store_forecast_batch(
    store: Store,
    forecast: DataFrame,
    alerts: DataFrame,
    horizon: str,
    batch: str,
    generated_by: int | None = None,
) -> None:
    """Stores runs and their alerts under one commit, so both become visible together.

    Run ids are a hash of (batch, route), so a retried batch writes the same ids.
    """
    runs = run_records(forecast, horizon)
    run_id = positive_hash(F.lit(batch), F.col("route_id"))
    now = F.localtimestamp()
    runs = runs.select(
        run_id.alias("id"),
        "route_id",
        "forecast_type",
        "model_used",
        "horizon",
        now.alias("generated_at"),
        "accuracy_mae",
        "accuracy_mape",
        "data",
        F.lit(generated_by).cast("long").alias("generated_by"),
        "backtested",
    )
    stored_alerts = alerts.select(
        positive_hash(F.lit(batch), F.col("route_id"), F.col("alert_order")).alias("id"),
        run_id.alias("run_id"),
        "route_id",
        "alert_type",
        "severity",
        "message",
        "window_start",
        "window_end",
        now.alias("created_at"),
    )
    store.write_batch({"forecast_runs": runs, "route_alerts": stored_alerts}, label=f"forecast:{batch}")


def stored_batch_routes(store: Store, batch: str) -> DataFrame:
    """Routes that already have a committed run of forecast batch ``batch``."""
    mine = store.commits().where(F.col("label") == f"forecast:{batch}").select("batch_id")
    runs = store.committed("forecast_runs", STORED_RUNS)
    return runs.join(mine, "batch_id", "left_semi").select("route_id").distinct()


def forecast_batch(
    spark: SparkSession,
    s: DataFrame,
    store: Store,
    horizon: str = "24h",
    model: str = "auto",
    batch: str | None = None,
    chunks: int = 1,
    models=None,
) -> str:
    """Forecasts every route not yet stored by ``batch`` and stores runs and alerts.

    Routes are split into ``chunks`` by a hash of their id; each chunk is
    committed on its own, so a restart with the same batch id forecasts only the
    routes without a stored run. A new batch in one chunk reads ``s`` where it lies.
    """
    if batch is None and chunks == 1:
        batch, parts = uuid.uuid4().hex, [s]
    else:
        batch = batch or uuid.uuid4().hex
        todo = s.join(stored_batch_routes(store, batch), "route_id", "left_anti")
        todo = materialize(todo.withColumn("chunk", F.pmod(F.xxhash64("route_id"), F.lit(chunks))))
        parts = [todo.where(F.col("chunk") == chunk).drop("chunk") for chunk in range(chunks)]
    for part in parts:
        run = fc.ForecastRun(part, horizon=horizon, model=model, models=models)
        forecast = materialize(run.forecast())
        alerts = alert_ops.forecast_alerts(forecast, part)
        store_forecast_batch(store, forecast, alerts, run.horizon, batch)
    return batch


def batch_points(store: Store, batch: str) -> DataFrame:
    """The stored points of one forecast batch, one row per route and hour."""
    mine = store.commits().where(F.col("label") == f"forecast:{batch}").select("batch_id")
    runs = store.committed("forecast_runs", STORED_RUNS).join(mine, "batch_id", "left_semi")
    cols = ["route_id", "model_used", "backtested", "accuracy_mae", "accuracy_mape"]
    return runs.select(*cols, F.explode("data").alias("p")).select(
        "route_id",
        "p.timestamp",
        "p.predicted_volume",
        "p.lower_bound",
        "p.upper_bound",
        "p.congestion_level",
        "model_used",
        "backtested",
        "accuracy_mae",
        "accuracy_mape",
    )


def route_forecast(
    spark: SparkSession,
    tables_dir: str,
    horizon: str = "24h",
    model: str = "auto",
    store_dir: str | None = None,
    generated_by: int | None = None,
    routes: list[str] | None = None,
) -> DataFrame:
    """Forecasts every route (or ``routes``) with the selected model and stores one run per route with its alerts."""
    store = _store(spark, tables_dir, store_dir, f"route_forecast_{horizon}", [])
    run = fc.ForecastRun(series(spark, tables_dir, routes=routes), horizon=horizon, model=model)
    forecast = materialize(run.forecast())
    alerts = alert_ops.forecast_alerts(forecast, run.series)
    store_forecast_batch(store, forecast, alerts, run.horizon, uuid.uuid4().hex, generated_by)
    return forecast.select(*FORECAST_OUTPUT)


def route_forecast_24h(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, routes: list[str] | None = None
) -> DataFrame:
    return route_forecast(spark, tables_dir, "24h", store_dir=store_dir, routes=routes)


def route_forecast_7d(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, routes: list[str] | None = None
) -> DataFrame:
    return route_forecast(spark, tables_dir, "7d", store_dir=store_dir, routes=routes)


def forecast_alerts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Alerts of each route's 24-hour forecast, appended with their run id (a rerun appends again)."""
    store = _store(spark, tables_dir, store_dir, "forecast_alerts", [])
    run = fc.ForecastRun(series(spark, tables_dir), horizon="24h")
    forecast = materialize(run.forecast())
    alerts = materialize(alert_ops.forecast_alerts(forecast, run.series))
    store_forecast_batch(store, forecast, alerts, "24h", uuid.uuid4().hex)
    return alerts


def forecast_run_records(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each route's 24-hour forecast shaped as its stored run record, appended to the run table."""
    store = _store(spark, tables_dir, store_dir, "forecast_run_records", [])
    run = fc.ForecastRun(series(spark, tables_dir), horizon="24h")
    forecast = materialize(run.forecast())
    store_forecast_batch(store, forecast, alert_ops.forecast_alerts(forecast, run.series), "24h", uuid.uuid4().hex)
    return run_records(forecast, "24h").select(
        "route_id", "forecast_type", "model_used", "horizon", "accuracy_mae", "accuracy_mape", "data"
    )


def resume_forecast(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str,
    batch: str,
    chunks: int = 8,
) -> DataFrame:
    """Runs (or resumes) a network-wide 24-hour forecast batch and returns its stored points."""
    store = _store(spark, tables_dir, store_dir, "route_forecast_resume", [])
    forecast_batch(spark, series(spark, tables_dir), store, "24h", batch=batch, chunks=chunks)
    return batch_points(store, batch)


# ----------------------------------------------------------------- uploads and manual entries


UPLOAD_IDS = T.StructType([T.StructField("upload_id", T.LongType())])


def ingest_uploads(store: Store, lines: DataFrame) -> DataFrame:
    """Cleans upload lines and appends each upload not yet ingested, all or nothing.

    Kept rows (under new ids), quarantined lines and the upload's report row are
    committed together; uploads with a committed report are left out before any
    parsing, so a rerun adds no upload twice and reads only what is new. Returns
    the clean rows of every upload in ``lines``, those stored earlier included.
    """
    seen = store.read("upload_reports", UPLOAD_IDS).select(F.col("upload_id").alias("seen_id"))
    fresh = lines.join(seen, F.col("upload_id").eqNullSafe(F.col("seen_id")), "left_anti")
    classified = materialize(ingest_ops.classify_lines(fresh, parts=route_parts(lines)), "classified_lines")
    new_clean = materialize(ingest_ops.clean_rows(classified), "clean_lines")
    first_id = store.next_id("traffic_records", tb.TRAFFIC_RECORDS)
    numbered = materialize(with_new_ids(new_clean, first_id), "new_records")
    store.write_batch(
        {
            "traffic_records": numbered.select(*[f.name for f in tb.TRAFFIC_RECORDS.fields]),
            "ingested_lines": numbered,
            "upload_rejects": ingest_ops.upload_rejects(classified),
            "upload_reports": ingest_ops.upload_report(classified),
        },
        label="uploads",
        numbered="traffic_records",
    )
    asked = lines.select(F.col("upload_id").alias("asked_id")).distinct()
    stored = store.read("ingested_lines", new_clean.schema)
    return stored.join(asked, F.col("upload_id").eqNullSafe(F.col("asked_id")), "left_semi")


def upload_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Cleans every stored upload and appends the valid rows to the observation table."""
    store = _store(spark, tables_dir, store_dir, "upload_ingest", ["traffic_records"])
    return ingest_uploads(store, tb.read_table(spark, tables_dir, "upload_lines"))


UPLOADED_RECORDS = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("id", T.LongType()), T.StructField("route_id", T.StringType())]
)


def latest_uploads(lines: DataFrame) -> DataFrame:
    """``upload_id`` of the last upload of every account; of uploads at the same time, the one with the larger id."""
    newest = F.max(F.struct("uploaded_at", "upload_id"))
    return lines.groupBy("uploaded_by").agg(newest.alias("newest")).select("newest.upload_id")


def withdraw_uploads(store: Store, upload_ids: DataFrame) -> DataFrame:
    """Deletes the records that the given uploads added, and returns the hourly series without them.

    The deletion and the new series of the routes that lost records become visible with
    one commit; other routes are not touched. Unknown ids, and uploads withdrawn before,
    change nothing. A withdrawn upload counts as taken in, so it does not come back when
    its files are read again.
    """
    update_series(store)
    added = store.read("ingested_lines", UPLOADED_RECORDS)
    lost = materialize(added.join(upload_ids.select("upload_id").distinct(), "upload_id", "left_semi"), "withdrawn_records")
    if not lost.isEmpty():
        ids, touched = lost.select("id"), lost.select("route_id").distinct()
        obs = store.read("traffic_records", tb.TRAFFIC_RECORDS).select("id", "route_id", "timestamp", "vehicle_count")
        left = obs.join(touched, "route_id", "left_semi").join(ids, "id", "left_anti")
        store.write_batch(
            {
                "deleted_traffic_records": ids,
                "deleted_ingested_lines": ids,
                "hourly_series": hourly_series(left.drop("id")),
                "refreshed_routes": touched,
            },
            label="withdrawal",
        )
    return current_series(store)


def upload_withdrawal(
    spark: SparkSession, tables_dir: str, upload_ids: list[int] | None = None, store_dir: str | None = None
) -> DataFrame:
    """Takes all uploads in, withdraws ``upload_ids`` (by default each account's latest), and returns the series left."""
    store = _store(spark, tables_dir, store_dir, "upload_withdrawal", ["traffic_records"])
    lines = tb.read_table(spark, tables_dir, "upload_lines")
    ingest_uploads(store, lines)
    chosen = latest_uploads(lines) if upload_ids is None else spark.createDataFrame([(i,) for i in upload_ids], UPLOAD_IDS)
    return withdraw_uploads(store, chosen)


def ingest_files(
    spark: SparkSession, folder: str, store_dir: str, uploaded_by: int | None = None, tables_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Takes all CSV files of ``folder`` through cleaning into the store, on top of the tables of ``tables_dir``.

    Returns the clean rows, and ``file_name, reason`` of the files refused whole. Files
    taken in earlier are not parsed again.
    """
    lines, refused = read_upload_folder(spark, folder, uploaded_by)
    bases = {"traffic_records": tb.read_table(spark, tables_dir, "traffic_records")} if tables_dir else {}
    return ingest_uploads(Store(spark, store_dir, bases), lines), refused


def manual_record_append(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Appends typed entries as manual observations, without any cleaning, under new ids."""
    store = _store(spark, tables_dir, store_dir, "manual_record_append", ["traffic_records"])
    entries = materialize(ingest_ops.manual_entries(tb.read_table(spark, tables_dir, "upload_lines")))
    first_id = store.next_id("traffic_records", tb.TRAFFIC_RECORDS)
    rows = with_new_ids(entries, first_id).select(*[f.name for f in tb.TRAFFIC_RECORDS.fields])
    store.write_batch({"traffic_records": rows}, label="manual", numbered="traffic_records")
    return entries


# ----------------------------------------------------------------- chosen routes


def chosen_routes_report(
    spark: SparkSession, tables_dir: str, route_ids: list[str] | None = None, store_dir: str | None = None
) -> DataFrame:
    """Forecast, alerts, anomalies and recommendations of the requested routes, or why a route has none.

    Without ``route_ids``, every route of the stored what-if requests counts as requested. A
    table of the requested routes, and of those they are compared with, filters the
    observations as they are read, so nothing is computed or stored for other routes. Each
    route's values equal those of the jobs for the whole network. ``status`` is ``unknown`` for
    routes without a reading, ``too_short`` for those without an hourly series, else ``ok``.
    """
    store = _store(spark, tables_dir, store_dir, "chosen_routes_report", ["anomaly_records"])
    if route_ids is None:
        requested = tb.read_table(spark, tables_dir, "scenario_requests").select("route_id").dropna()
    else:
        requested = spark.createDataFrame([(r,) for r in route_ids], REFRESHED_ROUTES)
    requested = materialize(requested.distinct(), "requested_routes")
    links = tb.read_table(spark, tables_dir, "route_links").join(requested, "route_id", "left_semi")
    compared = requested.union(links.select("sibling_id").dropna()).distinct()
    obs = observations(spark, tables_dir).select("route_id", "timestamp", "vehicle_count")
    compared_obs = obs.join(compared, "route_id", "left_semi")
    all_series = stored_series(compared_obs, "compared_series", route_parts(compared_obs))
    # The few requested routes are looked up in a hash table, so that the series is neither moved nor sorted.
    s = all_series.join(requested.hint("shuffle_hash"), "route_id", "left_semi")

    run = fc.ForecastRun(s, horizon="24h")
    forecast = materialize(run.forecast(), "forecast")
    alerts = materialize(alert_ops.forecast_alerts(forecast, s), "alerts")
    store_forecast_batch(store, forecast, alerts, "24h", uuid.uuid4().hex)
    found = save_anomalies(store, anomaly_ops.detect_anomalies(s))

    def listed(rows: DataFrame, name: str, order: str, *columns: str) -> DataFrame:
        """The rows of each route as one array, in order."""
        ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("place"), F.struct(*columns).alias("row"))))
        return rows.groupBy("route_id").agg(F.transform(ordered, lambda r: r["row"]).alias(name))

    known = obs.join(requested, "route_id", "left_semi").select("route_id").distinct().withColumn("known", F.lit(True))
    balance = profile_ops.load_balancing(all_series, links).where("imbalanced")
    report = (
        requested.join(known, "route_id", "left")
        .join(run_records(forecast, "24h").select("route_id", "model_used", F.col("data").alias("forecast")), "route_id", "left")
        .join(listed(alerts, "alerts", "alert_order", "alert_type", "severity", "window_start", "window_end"), "route_id", "left")
        .join(
            listed(found, "anomalies", "timestamp", "timestamp", "anomaly_type", "score", "observed_value", "expected_value", "method"),
            "route_id",
            "left",
        )
        .join(
            listed(profile_ops.quiet_travel_windows(s), "travel_windows", "rank", "hour", "label", "avg_volume", "savings_pct"),
            "route_id",
            "left",
        )
        .join(balance.select("route_id", F.col("from_route").alias("shift_from"), F.col("to_route").alias("shift_to")), "route_id", "left")
    )
    status = F.when(F.col("known").isNull(), "unknown").when(F.col("forecast").isNull(), "too_short").otherwise("ok")

    def or_empty(name: str) -> F.Column:
        nothing = F.array().cast(report.schema[name].dataType)
        return F.when(F.col("forecast").isNotNull(), F.coalesce(name, nothing)).alias(name)

    return report.select(
        "route_id",
        status.alias("status"),
        "model_used",
        "forecast",
        or_empty("alerts"),
        or_empty("anomalies"),
        "travel_windows",
        "shift_from",
        "shift_to",
    )


# ----------------------------------------------------------------- what-if runs


def scenario_what_if_run(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    user_id: int | None = None,
    routes: list[str] | None = None,
) -> DataFrame:
    """Evaluates every what-if request, on ``routes`` only if given; stores valid runs and reports invalid ones with their reason."""
    store = _store(spark, tables_dir, store_dir, "scenario_what_if_run", ["simulation_runs"])
    checked, baselines = what_if_inputs(spark, tables_dir, routes)
    checked = materialize(checked)
    results = materialize(scenario_ops.what_if(checked, baselines))
    first_id = store.next_id("simulation_runs", tb.SIMULATION_RUNS)
    params = F.struct("route_id", "scenario_type", "intensity", "duration_hours", "affected_alternate_routes")
    res = F.struct(
        "congestion_impact_pct",
        "delay_minutes",
        "travel_time_change_pct",
        "baseline_volume",
        "projected_volume",
        "affected_routes",
        "narrative",
    )
    runs = with_new_ids(results, first_id).select(
        "id",
        F.lit(user_id).cast("long").alias("user_id"),
        "route_id",
        "scenario_type",
        params.alias("params"),
        res.alias("results"),
        F.localtimestamp().alias("created_at"),
    )
    invalid = checked.where(~F.col("valid")).select("request_id", "route_id", "scenario_type", "reason")
    store.write_batch({"simulation_runs": runs, "rejected_requests": invalid}, label="what_if", numbered="simulation_runs")
    return results.select(
        "request_id",
        "route_id",
        "scenario_type",
        "baseline_volume",
        "projected_volume",
        "congestion_impact_pct",
        "delay_minutes",
        "travel_time_change_pct",
        "affected_routes",
        "narrative",
    )


# ----------------------------------------------------------------- layout


def compact_observations(obs: DataFrame, target_dir: str, partitions: int | None = None) -> DataFrame:
    """Rewrites observations partitioned by month, each month's files sorted by route and time.

    Rows are range-partitioned on (month, route, time), so a month is spread
    over several tasks whose files cover disjoint route ranges. The new layout
    is written to a fresh version folder and recorded in ``_versions`` only
    after it is complete; readers follow the latest recorded version.
    """
    spark = obs.sparkSession
    version = uuid.uuid4().hex
    month = F.make_date(F.year("timestamp"), F.month("timestamp"), F.lit(1))
    out = obs.withColumn("month", month)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = out.repartitionByRange(n, "month", "route_id", "timestamp").sortWithinPartitions(
        "month", "route_id", "timestamp"
    )
    path = os.path.join(target_dir, f"v={version}")
    out.write.mode("error").partitionBy("month").parquet(path)
    spark.createDataFrame([(version,)], "version string").withColumn("written_at", F.localtimestamp()).write.mode(
        "append"
    ).parquet(os.path.join(target_dir, "_versions"))
    return read_compacted(spark, target_dir)


def read_compacted(spark: SparkSession, target_dir: str) -> DataFrame:
    latest = spark.read.parquet(os.path.join(target_dir, "_versions")).orderBy(F.col("written_at").desc()).first()
    schema = T.StructType(list(tb.TRAFFIC_RECORDS.fields) + [T.StructField("month", T.DateType())])
    return spark.read.schema(schema).parquet(os.path.join(target_dir, f"v={latest['version']}"))


def observation_compaction(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    target = target_dir or tb.new_workspace(spark, "observation_compaction")
    return compact_observations(observations(spark, tables_dir), target)


# ----------------------------------------------------------------- nightly refresh


def nightly_route_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingests new uploads, refreshes the series, then forecasts, alerts, detects anomalies and
    recommends for every route. Returns one summary row per route."""
    store = _store(spark, tables_dir, store_dir, "nightly_route_refresh", ["traffic_records", "anomaly_records"])
    ingest_uploads(store, tb.read_table(spark, tables_dir, "upload_lines"))
    s = bucketed_series(update_series(store), "hourly_series")
    batch = forecast_batch(spark, s, store, "24h")
    points = batch_points(store, batch)
    found = save_anomalies(store, anomaly_ops.detect_anomalies(s))
    recs = profile_ops.route_recommendations(s, tb.read_table(spark, tables_dir, "route_links"))
    mine = store.commits().where(F.col("label") == f"forecast:{batch}").select("batch_id")
    alerts = store.committed("route_alerts", tb.ROUTE_ALERTS).join(mine, "batch_id", "left_semi")
    per_alert = alerts.groupBy("route_id").agg(F.count(F.lit(1)).cast("long").alias("alerts"))
    per_found = found.groupBy("route_id").agg(
        F.count(F.lit(1)).cast("long").alias("anomalies"), F.count_if(~F.col("stored")).cast("long").alias("new_anomalies")
    )
    per_forecast = points.groupBy("route_id").agg(
        F.first("model_used").alias("model_used"),
        F.max("predicted_volume").alias("peak_predicted_volume"),
        F.max("congestion_level").alias("peak_congestion"),
    )
    points_per_route = s.groupBy("route_id").agg(F.count(F.lit(1)).cast("long").alias("n_points"))
    return (
        points_per_route.join(per_forecast, "route_id", "left")
        .join(per_alert, "route_id", "left")
        .join(per_found, "route_id", "left")
        .join(recs.select("route_id", "shift_from", "shift_to", F.size("recommendations").alias("advice_lines")), "route_id", "left")
        .select(
            "route_id",
            "n_points",
            "model_used",
            "peak_predicted_volume",
            "peak_congestion",
            F.coalesce("alerts", F.lit(0).cast("long")).alias("alerts"),
            F.coalesce("anomalies", F.lit(0).cast("long")).alias("anomalies"),
            F.coalesce("new_anomalies", F.lit(0).cast("long")).alias("new_anomalies"),
            "advice_lines",
            "shift_from",
            "shift_to",
        )
    )
