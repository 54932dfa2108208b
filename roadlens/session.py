"""Spark session settings the library expects."""

from __future__ import annotations

import types

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings every roadlens job relies on: wall-clock times are TIMESTAMP_NTZ and
# hour-of-day arithmetic must not depend on the machine's zone; adaptive
# execution coalesces small shuffles and splits skewed join partitions.
# Streaming aggregates keep one state row per route-hour for as long as late
# rows may arrive, so their state lives in RocksDB on local disk rather than in
# executor memory.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "roadlens", **extra: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_by_value(module: types.ModuleType) -> None:
    """Send a module's functions to Python workers inside the task, not by import.

    The few operators that run Python on executors (grouped model fits) then
    work on a cluster where this package is only installed on the driver.
    """
    cloudpickle.register_pickle_by_value(module)
