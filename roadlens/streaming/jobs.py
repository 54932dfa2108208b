"""Structured Streaming jobs over arriving observation and upload files.

Aggregates run in ``update`` mode and every micro-batch writes its changed
groups to ``<output>/batch_id=<n>/`` with ``foreachBatch``; a re-executed
batch overwrites its own folder, so the sink is idempotent. The current view
is the latest row per key across batches. Restarting from the checkpoint
resumes after the last committed batch, so no row is counted twice.

No watermark is set: late rows must still update their group, so state is
kept for every group seen. That state is one row per group (route-hour or
day-source-route), not per observation.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.expressions import add_hours, nan_to_null
from roadlens.operators.anomalies import normal_volumes, unusual_readings
from roadlens.operators.reports import hourly_volume
from roadlens.operators.series import MIN_POINTS, SERIES_COLUMNS, changed_hours, hourly_series
from roadlens.plans.pipelines import ingest_uploads
from roadlens.sources import tables as tb
from roadlens.sources.stores import Store


def _log_sink(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output_dir, f"batch_id={batch_id}"))

    return write


def _latest(spark: SparkSession, output_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Latest row per key across all batches of an update log."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        log = spark.read.schema(full).parquet(output_dir)
        log.schema
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return last.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(df: DataFrame, mode: str, sink, checkpoint_dir: str, available_now: bool = True):
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


HOURLY_VOLUME = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("readings", T.LongType()),
        T.StructField("mean_volume", T.DoubleType()),
        T.StructField("max_volume", T.DoubleType()),
    ]
)


def hourly_volume_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Per exact route and clock hour: readings, mean and max count (NaN ignored), kept current."""
    obs = _stream(spark, source, tb.TRAFFIC_RECORDS, files_per_batch)
    return _run(hourly_volume(obs), "update", _log_sink(output_dir), checkpoint_dir, available_now)


def hourly_volume_view(spark: SparkSession, output_dir: str) -> DataFrame:
    return _latest(spark, output_dir, HOURLY_VOLUME, ["route_id", "hour_start"])


INGEST_MONITOR_STATE = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("late_records", T.LongType()),
        T.StructField("negative_counts", T.LongType()),
    ]
)


def ingest_monitor_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Arrivals per day of ``created_at``, source and route, kept current.

    Distinct routes per day are not a streaming aggregate, so state is kept
    one level finer (per route) and the view counts routes when read.
    """
    obs = _stream(spark, source, tb.TRAFFIC_RECORDS, files_per_batch)
    late = F.col("created_at") > add_hours("timestamp", F.lit(24))
    agg = obs.groupBy(F.to_date("created_at").alias("day"), "source", "route_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_records"),
        F.count_if(F.col("vehicle_count") < 0).alias("negative_counts"),
    )
    return _run(agg, "update", _log_sink(output_dir), checkpoint_dir, available_now)


def ingest_monitor_view(spark: SparkSession, output_dir: str) -> DataFrame:
    per_route = _latest(spark, output_dir, INGEST_MONITOR_STATE, ["day", "source", "route_id"])
    return per_route.groupBy("day", "source").agg(
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).cast("long").alias("routes"),
        F.sum("late_records").cast("long").alias("late_records"),
        F.sum("negative_counts").cast("long").alias("negative_counts"),
    )


def upload_ingest_stream(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Ingests upload files as they arrive, each upload cleaned on its own, exactly once.

    Each micro-batch runs the batch ingest into the store; uploads already
    committed there are skipped, so a batch replayed after a failure appends
    nothing twice.
    """
    lines = _stream(spark, source, tb.UPLOAD_LINES, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_uploads(store, batch)

    return _run(lines, "append", write, checkpoint_dir, available_now)


READING_ANOMALIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("observed_value", T.DoubleType()),
        T.StructField("expected_value", T.DoubleType()),
    ]
)

NORMAL_VOLUMES = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("mean_volume", T.DoubleType()),
        T.StructField("sd", T.DoubleType()),
    ]
)


def frozen_normal_volumes(store: Store, obs: DataFrame) -> DataFrame:
    """The normal volumes stored before, or else those of ``obs``, stored for all later runs."""
    if store.committed("normal_volumes", NORMAL_VOLUMES).isEmpty():
        store.write_batch({"normal_volumes": normal_volumes(hourly_series(obs))}, label="normal_volumes")
    return store.read("normal_volumes", NORMAL_VOLUMES)


def anomaly_watch_stream(
    spark: SparkSession,
    source: str,
    normal: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    after: str | None = None,
    threshold: float = 2.75,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Compares arriving readings with fixed normal volumes and writes each anomaly once.

    No state is kept, so the findings do not depend on batches or on the order of
    arrival. With ``after``, readings stored up to that time are passed over.
    """
    obs = _stream(spark, source, tb.TRAFFIC_RECORDS, files_per_batch)
    if after:
        obs = obs.where(F.col("created_at") > F.lit(after).cast("timestamp_ntz"))
    return _run(unusual_readings(obs, normal, threshold), "append", _log_sink(output_dir), checkpoint_dir, available_now)


def anomaly_watch_view(spark: SparkSession, output_dir: str) -> DataFrame:
    return _latest(spark, output_dir, READING_ANOMALIES, ["id"])


READING_TIMES = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
LIVE_SERIES = T.StructType([*tb.HOURLY_SERIES.fields, T.StructField("t0", T.TimestampNTZType())])


def hourly_series_stream(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Keeps every route's gap-free hourly series current while readings arrive, however late.

    The stream's state is the mean count per route and exact time. Each micro-batch logs the
    times it changed under ``times`` and then writes only the hours of the series that follow
    from them under ``series``. A repeated batch overwrites its own folders in both logs.
    """
    times, series = (os.path.join(output_dir, part) for part in ("times", "series"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # A stream's batches run in a session of their own.
        session = batch.sparkSession
        _log_sink(times)(batch, batch_id)
        log = session.read.schema(READING_TIMES).parquet(times).where(F.col("batch_id") <= batch_id)
        touched = log.where(F.col("batch_id") == batch_id).select("route_id").distinct()
        points = log.join(touched, "route_id", "left_semi").groupBy("route_id", "timestamp").agg(
            F.max_by("y", "batch_id").alias("y"), F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")
        )
        _log_sink(series)(changed_hours(points, batch_id), batch_id)

    obs = _stream(spark, source, tb.TRAFFIC_RECORDS, files_per_batch)
    means = obs.groupBy("route_id", "timestamp").agg(F.avg(nan_to_null("vehicle_count")).alias("y"))
    return _run(means, "update", write, checkpoint_dir, available_now)


def hourly_series_view(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current series of every route with enough grid points; hours of a grid since moved are left out."""
    rows = _latest(spark, os.path.join(output_dir, "series"), LIVE_SERIES, ["route_id", "t0", "timestamp"])
    grids = rows.groupBy("route_id", "t0").agg(F.count(F.lit(1)).alias("n"))
    current = grids.groupBy("route_id").agg(F.min("t0").alias("t0"), F.min_by("n", "t0").alias("n")).where(F.col("n") >= MIN_POINTS)
    return rows.join(current, ["route_id", "t0"], "left_semi").select(*SERIES_COLUMNS)


def _table_stream_source(tables_dir: str, name: str) -> str:
    """A path the file source can watch for one table: its folder, or its single file by glob."""
    return tb.table_path(tables_dir, name) + "*"


def stream_hourly_volume(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Reads the observation table as a stream and returns the per-route hourly aggregates."""
    work = work_dir or tb.new_workspace(spark, "stream_hourly_volume")
    out = os.path.join(work, "hourly_volume")
    hourly_volume_stream(spark, _table_stream_source(tables_dir, "traffic_records"), out, os.path.join(work, "_checkpoint"))
    return hourly_volume_view(spark, out)


def stream_ingest_monitor(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or tb.new_workspace(spark, "stream_ingest_monitor")
    out = os.path.join(work, "ingest_monitor")
    ingest_monitor_stream(spark, _table_stream_source(tables_dir, "traffic_records"), out, os.path.join(work, "_checkpoint"))
    return ingest_monitor_view(spark, out)


def stream_hourly_series(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Reads the observation table as a stream and returns the hourly series it has kept current."""
    work = work_dir or tb.new_workspace(spark, "stream_hourly_series")
    out = os.path.join(work, "hourly_series")
    hourly_series_stream(spark, _table_stream_source(tables_dir, "traffic_records"), out, os.path.join(work, "_checkpoint"))
    return hourly_series_view(spark, out)


def stream_anomaly_watch(
    spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01 00:00:00", threshold: float = 2.75, work_dir: str | None = None
) -> DataFrame:
    """Learns normal volumes from readings stored up to ``cutoff``, then watches the later ones as a stream."""
    work = work_dir or tb.new_workspace(spark, "stream_anomaly_watch")
    before = tb.read_table(spark, tables_dir, "traffic_records").where(F.col("created_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    normal = frozen_normal_volumes(Store(spark, os.path.join(work, "store")), before.select("route_id", "timestamp", "vehicle_count"))
    out, source = os.path.join(work, "anomalies"), _table_stream_source(tables_dir, "traffic_records")
    anomaly_watch_stream(spark, source, normal, out, os.path.join(work, "_checkpoint"), cutoff, threshold)
    return anomaly_watch_view(spark, out)


def stream_upload_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streams the upload lines through the ingest and returns the rows it stored, with their line keys."""
    work = work_dir or tb.new_workspace(spark, "stream_upload_ingest")
    store = Store(spark, os.path.join(work, "store"), {"traffic_records": tb.read_table(spark, tables_dir, "traffic_records")})
    upload_ingest_stream(spark, _table_stream_source(tables_dir, "upload_lines"), store, os.path.join(work, "_checkpoint"))
    return ingested_lines(store)


INGESTED_LINES = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [f for f in tb.TRAFFIC_RECORDS.fields if f.name != "id"]
)


def ingested_lines(store: Store) -> DataFrame:
    return store.read("ingested_lines", INGESTED_LINES)
