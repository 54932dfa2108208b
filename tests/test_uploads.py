"""Upload cleaning on a small dirty file with a worked answer."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadlens.operators import ingest
from roadlens.sources.uploads import UploadError, read_upload_csv

# Made-up upload for the test: padded header, bad times, routes and counts,
# a blank line of commas and a repeated (time, route) pair.
DIRTY = """ Timestamp ,Route ID,Vehicle Count,avg_speed,congestion_level
2024-01-01 00:00:00,A,200,30,
2024-01-01 01:00:00, A ,50,fast,
,,,,
not-a-date,A,10,,
2024-01-01 02:00:00,,10,,
2024-01-01 02:00:00,NaN,10,,
2024-01-01 03:00:00,A,-1,,
2024-01-01 04:00:00,A,many,,
2024-01-01 00:00:00,A,100,40,
2024-01-01 00:00:00,B,0,,
2024-01-01 01:00:00,B,0,,72
"""


def _write(tmp_path, name, text):
    path = os.path.join(tmp_path, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_dirty_upload(spark, tmp_path):
    lines = read_upload_csv(spark, _write(str(tmp_path), "dirty.csv", DIRTY), upload_id=7, uploaded_by=3, uploaded_at="2024-02-01 00:00:00")
    assert lines.count() == 11
    classified = ingest.classify_lines(lines)
    clean = ingest.clean_rows(classified).orderBy("route_id", "timestamp").collect()
    got = [(r.route_id, r.timestamp.hour, r.vehicle_count, r.avg_speed, r.congestion_level) for r in clean]
    assert got == [
        ("A", 0, 100.0, 40.0, 0.5),
        ("A", 1, 50.0, None, 0.25),
        ("B", 0, 0.0, None, 0.0),
        ("B", 1, 0.0, None, 72.0),
    ]
    assert all(r.source == "upload" and r.uploaded_by == 3 for r in clean)
    report = ingest.upload_report(classified).collect()[0]
    assert (report.status, report.rows_received, report.rows_inserted, report.rows_skipped) == ("ok", 11, 4, 7)
    assert (
        report.skipped_empty,
        report.skipped_bad_time,
        report.skipped_bad_route,
        report.skipped_bad_count,
        report.skipped_duplicate,
    ) == (1, 1, 2, 2, 1)
    assert report.routes == ["A", "B"] and report.congestion_derived
    rejects = {r.line_no: r.reason for r in ingest.upload_rejects(classified).collect()}
    assert rejects == {3: "empty", 4: "bad_time", 5: "bad_route", 6: "bad_route", 7: "bad_count", 8: "bad_count", 1: "duplicate"}


def test_missing_column_and_empty_files_fail(spark, tmp_path):
    with pytest.raises(UploadError, match="vehicle_count"):
        read_upload_csv(spark, _write(str(tmp_path), "a.csv", "timestamp,route_id\n2024-01-01 00:00:00,A\n"), 1)
    with pytest.raises(UploadError):
        read_upload_csv(spark, _write(str(tmp_path), "b.csv", "timestamp,route_id,vehicle_count\n"), 1)
    with pytest.raises(UploadError):
        read_upload_csv(spark, _write(str(tmp_path), "c.xlsx", "timestamp,route_id,vehicle_count\n"), 1)


def test_parsing_rules(spark):
    df = spark.createDataFrame(
        [("2024-02-30 10:00:00", " 12 "), ("2024-01-05T07:00:00", "1e3"), ("2024-01-05 07:00", "1,204"), ("2024-01-05T07:00", "inf"), ("2024/01/05 07:00", "12d"), ("2024-03-10 02:30:00", "-0")],
        "t string, n string",
    )
    rows = df.select(ingest.parse_time(F.col("t")).alias("t"), ingest.parse_number(F.col("n")).alias("n")).collect()
    assert [r.t for r in rows] == [None, datetime(2024, 1, 5, 7), datetime(2024, 1, 5, 7), None, None, datetime(2024, 3, 10, 2, 30)]
    assert [r.n for r in rows] == [12.0, 1000.0, None, None, None, 0.0]


def test_manual_entries_keep_everything(spark):
    lines = spark.createDataFrame(
        [
            (1, "x.json", 5, datetime(2024, 1, 2), 1, "2024-01-01 00:00:00", " a ", "-5", "fast", None, "NA", "rain"),
            (1, "x.json", 5, datetime(2024, 1, 2), 2, "2024-01-01 00:00:00", " a ", "7", "30", "0.5", "Gate", None),
            (1, "x.json", 5, datetime(2024, 1, 2), 3, "2024-01-01 00:00:00", "NULL", "7", None, None, None, None),
        ],
        "upload_id bigint, file_name string, uploaded_by bigint, uploaded_at timestamp_ntz, line_no int, timestamp string, route_id string, vehicle_count string, avg_speed string, congestion_level string, location string, weather string",
    )
    rows = ingest.manual_entries(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.route_id, r.vehicle_count, r.avg_speed, r.congestion_level, r.location) for r in rows] == [
        (1, " a ", -5.0, None, None, None),
        (2, " a ", 7.0, 30.0, 0.5, "Gate"),
    ]
    assert all(r.source == "manual" for r in rows)
