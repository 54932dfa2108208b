"""Streaming jobs against the batch answer, across micro-batches and restarts."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roadlens.operators import ingest
from roadlens.operators.series import hourly_series
from roadlens.sources import tables as tb
from roadlens.sources.stores import Store
from roadlens.streaming import jobs as streaming

T0 = datetime(2024, 5, 6, 8)


def _records(spark, rows):
    full = [
        (i, ts, route, None, count, None, None, None, "upload", 1, created)
        for i, (route, ts, count, created) in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(full, tb.TRAFFIC_RECORDS)


def _batch_hourly(obs):
    y = F.when(~F.isnan("vehicle_count"), F.col("vehicle_count"))
    hour = F.make_timestamp_ntz(F.year("timestamp"), F.month("timestamp"), F.dayofmonth("timestamp"), F.hour("timestamp"), F.lit(0), F.lit(0))
    return obs.groupBy("route_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(y).alias("mean_volume"), F.max(y).alias("max_volume")
    )


def test_hourly_volume_resumes_and_takes_late_rows(spark, tmp_path):
    src, out, ckpt = (os.path.join(str(tmp_path), d) for d in ("src", "out", "ckpt"))
    first = [
        ("A", T0, 10.0, T0),
        ("A", T0 + timedelta(minutes=15), 30.0, T0),
        ("A", T0 + timedelta(hours=1), float("nan"), T0),
        (" A", T0, 5.0, T0),
        ("B", T0 + timedelta(hours=2), 7.0, T0),
    ]
    second = [("B", T0 + timedelta(hours=2, minutes=45), 9.0, T0 + timedelta(days=1)), ("B", T0 + timedelta(hours=3), 1.0, T0)]
    late = [("A", T0 + timedelta(minutes=50), 50.0, T0 + timedelta(days=20))]
    _records(spark, first).write.parquet(os.path.join(src, "part1"))
    _records(spark, second).write.parquet(os.path.join(src, "part2"))
    streaming.hourly_volume_stream(spark, os.path.join(src, "*"), out, ckpt, files_per_batch=1)
    seen = _records(spark, first + second)
    assert sorted(streaming.hourly_volume_view(spark, out).collect()) == sorted(_batch_hourly(seen).collect())

    # A restart from the same checkpoint reads only the new file; the late row updates its old hour.
    _records(spark, late).write.parquet(os.path.join(src, "part3"))
    streaming.hourly_volume_stream(spark, os.path.join(src, "*"), out, ckpt, files_per_batch=1)
    view = streaming.hourly_volume_view(spark, out)
    assert sorted(view.collect()) == sorted(_batch_hourly(_records(spark, first + second + late)).collect())
    hour = view.where((F.col("route_id") == "A") & (F.col("hour_start") == T0)).first()
    assert (hour.readings, hour.mean_volume, hour.max_volume) == (3, 30.0, 50.0)


def test_upload_stream_equals_batch_ingest_across_restarts(spark, tmp_path, data_dir):
    lines = tb.read_table(spark, os.path.join(data_dir, "sf0.001"), "upload_lines")
    ids = sorted(r.upload_id for r in lines.select("upload_id").distinct().collect())
    cut = ids[len(ids) // 2]
    src, ckpt = os.path.join(str(tmp_path), "src"), os.path.join(str(tmp_path), "ckpt")
    store = Store(spark, os.path.join(str(tmp_path), "store"))
    lines.where(F.col("upload_id") < cut).write.parquet(os.path.join(src, "part1"))
    streaming.upload_ingest_stream(spark, os.path.join(src, "*"), store, ckpt, files_per_batch=1)
    lines.where(F.col("upload_id") >= cut).write.parquet(os.path.join(src, "part2"))
    streaming.upload_ingest_stream(spark, os.path.join(src, "*"), store, ckpt, files_per_batch=1)
    # A replay of everything into the same store adds nothing: each upload is committed once.
    streaming.upload_ingest_stream(spark, os.path.join(src, "*"), store, os.path.join(str(tmp_path), "ckpt2"))

    cols = [c for c in streaming.INGESTED_LINES.fieldNames() if c != "created_at"]
    got = streaming.ingested_lines(store).select(*cols)
    want = ingest.clean_rows(ingest.classify_lines(lines)).select(*cols)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    reports = store.read("upload_reports", ingest.upload_report(ingest.classify_lines(lines)).schema)
    assert reports.count() == len(ids) == reports.select("upload_id").distinct().count()
    stored = store.read("traffic_records", tb.TRAFFIC_RECORDS)
    assert stored.count() == want.count() == stored.select("id").distinct().count()


def test_live_series_fills_gaps_and_takes_late_rows_in_any_split(spark, tmp_path):
    """Made-up readings: gaps filled later, corrections, an earlier start on another minute, and a silent route."""

    def at(route, hours, count, minutes=0):
        return (route, T0 + timedelta(hours=hours, minutes=minutes), count, T0)

    batches = [
        [at("A", h, 10.0 + h) for h in (2, 3, 9)] + [at("B", h, 5.0 * h) for h in range(9)] + [at("N", 0, float("nan"))],
        [at("A", 14, 40.0), at("A", 9, 29.0), at("B", 4, float("nan")), at("B", 12, 1.0, minutes=20), at("S", 0, 1.0), at("S", 5, 2.0)],
        [at("A", 6, 0.0), at("B", 20, 7.0), at("N", 9, float("nan")), at("A", 14, 44.0), at("S", 2, 9.0)],
        [at("B", -3, 8.0, minutes=20), at("A", 0, 3.0), at("N", 4, 6.0)],
    ]

    def series(name, parts):
        src, out, ckpt = (os.path.join(str(tmp_path), name, d) for d in ("src", "out", "ckpt"))
        for i, rows in enumerate(parts):
            _records(spark, rows).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
            # Every start goes on from the checkpoint of the one before.
            streaming.hourly_series_stream(spark, os.path.join(src, "*"), out, ckpt, files_per_batch=1)
            want = hourly_series(_records(spark, sum(parts[: i + 1], [])))
            assert sorted(streaming.hourly_series_view(spark, out).collect()) == sorted(want.collect())
        return out

    series("in_order", batches)
    series("backwards", batches[::-1])
