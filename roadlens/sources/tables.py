"""Table locations, declared schemas and readers.

Every stored table is Parquet with a declared schema; nothing is inferred.
A *tables folder* holds one ``<name>.parquet`` file or folder per table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRAFFIC_RECORDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("vehicle_count", T.DoubleType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("congestion_level", T.DoubleType()),
        T.StructField("weather", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("uploaded_by", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

UPLOAD_FIELDS = ("timestamp", "route_id", "vehicle_count", "avg_speed", "congestion_level", "location", "weather")

UPLOAD_LINES = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_by", T.LongType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(f, T.StringType()) for f in UPLOAD_FIELDS]
)

HOURLY_SERIES = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("step", T.LongType()),
        T.StructField("vehicle_count", T.DoubleType()),
        T.StructField("is_imputed", T.BooleanType()),
    ]
)

FORECAST_POINT = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("predicted_volume", T.DoubleType()),
        T.StructField("congestion_level", T.DoubleType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
    ]
)

FORECAST_RUNS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("forecast_type", T.StringType()),
        T.StructField("model_used", T.StringType()),
        T.StructField("horizon", T.StringType()),
        T.StructField("generated_at", T.TimestampNTZType()),
        T.StructField("accuracy_mae", T.DoubleType()),
        T.StructField("accuracy_mape", T.DoubleType()),
        T.StructField("data", T.ArrayType(FORECAST_POINT)),
        T.StructField("generated_by", T.LongType()),
    ]
)

ROUTE_ALERTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ANOMALY_RECORDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("observed_value", T.DoubleType()),
        T.StructField("expected_value", T.DoubleType()),
        T.StructField("method", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ROUTE_LINKS = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("sibling_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

SCENARIO_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("scenario_type", T.StringType()),
        T.StructField("intensity", T.DoubleType()),
        T.StructField("duration_hours", T.IntegerType()),
        T.StructField("affected_alternate_routes", T.ArrayType(T.StringType())),
    ]
)

AFFECTED_ROUTE = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("additional_volume", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)

SIMULATION_RUNS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("scenario_type", T.StringType()),
        T.StructField(
            "params",
            T.StructType(
                [
                    T.StructField("route_id", T.StringType()),
                    T.StructField("scenario_type", T.StringType()),
                    T.StructField("intensity", T.DoubleType()),
                    T.StructField("duration_hours", T.IntegerType()),
                    T.StructField("affected_alternate_routes", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField(
            "results",
            T.StructType(
                [
                    T.StructField("congestion_impact_pct", T.DoubleType()),
                    T.StructField("delay_minutes", T.DoubleType()),
                    T.StructField("travel_time_change_pct", T.DoubleType()),
                    T.StructField("baseline_volume", T.DoubleType()),
                    T.StructField("projected_volume", T.DoubleType()),
                    T.StructField("affected_routes", T.ArrayType(AFFECTED_ROUTE)),
                    T.StructField("narrative", T.StringType()),
                ]
            ),
        ),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "traffic_records": TRAFFIC_RECORDS,
    "upload_lines": UPLOAD_LINES,
    "forecast_runs": FORECAST_RUNS,
    "route_alerts": ROUTE_ALERTS,
    "anomaly_records": ANOMALY_RECORDS,
    "route_links": ROUTE_LINKS,
    "scenario_requests": SCENARIO_REQUESTS,
    "simulation_runs": SIMULATION_RUNS,
    "accounts": ACCOUNTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (column order of the schema)."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def shared_scratch(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job workspaces live there, never on a machine-local disk.
    """
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared scratch folder."""
    return os.path.join(shared_scratch(spark), "roadlens", f"{job}-{uuid.uuid4().hex}")


# What this process wrote to scratch: folders, and the catalog tables on top of some of them.
_scratch_folders: list[str] = []
_scratch_tables: list[str] = []


def scratch_folder(spark: SparkSession, name: str, table: str | None = None) -> str:
    """A fresh folder for an intermediate result, remembered for :func:`release_scratch`."""
    path = new_workspace(spark, name)
    _scratch_folders.append(path)
    if table:
        _scratch_tables.append(table)
    return path


def release_scratch(spark: SparkSession) -> None:
    """Drops the intermediate results that this process wrote.

    Results returned earlier may still read them, so save or collect those first.
    Stores and checkpoints of streams are kept.
    """
    while _scratch_tables:
        spark.sql(f"DROP TABLE IF EXISTS `{_scratch_tables.pop()}`")
    jvm = spark.sparkContext._jvm
    while _scratch_folders:
        path = jvm.org.apache.hadoop.fs.Path(_scratch_folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet in the shared scratch folder and reading it back.

    Used where one result feeds several branches (models, folds, reports), so
    the work behind it runs once and survives executor loss. Unlike an eager
    ``checkpoint()`` on an unpersisted plan, the plan is computed only once.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
