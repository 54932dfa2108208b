"""Cleaning of uploaded traffic count files, one line per row.

Rules apply in order and a rejected line counts against the first it fails:

1. ``bad_extension``: the file name does not end in ``.csv`` or ``.txt`` (any case)
2. ``empty``: all seven fields missing
3. ``bad_time``: not a real time in one of the accepted layouts
4. ``bad_route``: route id missing, empty or ``nan`` after trimming white space
5. ``bad_count``: count not a number, or negative
6. ``duplicate``: a later line of the same upload has the same time and route

One ``when`` chain assigns the reason, so clean rows, rejects and the per-upload
report all come from the same pass. Every rule is a built-in expression or a
window or aggregate on keys that a large file spreads across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.sources.tables import UPLOAD_FIELDS

# Text values read as "no value", as pandas' CSV reader does by default for these spellings.
MISSING_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a"]

# Optional sign, digits with an optional fraction, optional exponent; blanks around allowed.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

# Accepted time layouts: 2024-01-31 17:05:00, 2024-01-31T17:05:00 and 2024-01-31 17:05.
TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2})(:([0-9]{2}))?\z"
TIME_PATTERN_NO_T_SHORT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"

ALLOWED_EXTENSIONS = (".csv", ".txt")

REASONS = ["bad_extension", "empty", "bad_time", "bad_route", "bad_count", "duplicate"]

CLEAN_COLUMNS = [
    "upload_id",
    "line_no",
    "timestamp",
    "route_id",
    "location",
    "vehicle_count",
    "avg_speed",
    "congestion_level",
    "weather",
    "source",
    "uploaded_by",
    "created_at",
]


def is_missing(c: Column) -> Column:
    return c.isNull() | (c == "") | c.isin(MISSING_TOKENS)


def parse_number(c: Column) -> Column:
    """The value as a double when it follows the number grammar, else null (infinity included)."""
    value = F.when(c.rlike(NUMBER_PATTERN), F.trim(c).cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_time(c: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a real time in an accepted layout, else null.

    Parts are taken by pattern and assembled without any time zone, so a time
    that falls in a daylight-saving gap somewhere is still read as written.
    """
    ok = c.rlike(TIME_PATTERN) & ~c.rlike(TIME_PATTERN_NO_T_SHORT)

    def part(i: int) -> Column:
        return F.regexp_extract(c, TIME_PATTERN, i).cast("int")

    seconds = F.when(F.regexp_extract(c, TIME_PATTERN, 7) == "", F.lit(0)).otherwise(part(7))
    return F.when(
        ok & (seconds <= 59),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), seconds.cast("decimal(16,6)")),
    )


def strip_blank(c: Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def has_allowed_extension(file_name: Column) -> Column:
    lower = F.lower(file_name)
    return lower.endswith(ALLOWED_EXTENSIONS[0]) | lower.endswith(ALLOWED_EXTENSIONS[1])


def classify_lines(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Every upload line with its parsed fields and the first rule it fails (null when kept).

    A line is a duplicate when a later line of its upload passing the first
    four rules has the same time and route. Lines are parsed once and shuffled
    on (upload, route, time), a key that is never hot, and the duplicate check
    is a window on that key; rejected lines, whose time or route is unknown,
    each get a key of their own. ``parts`` fixes the number of partitions; otherwise Spark
    merges them by their compressed size, so that those of a large table take much memory.
    """
    all_missing = None
    for f in UPLOAD_FIELDS:
        m = is_missing(F.col(f))
        all_missing = m if all_missing is None else (all_missing & m)
    rid = strip_blank(F.col("route_id"))
    df = lines.select(
        "*",
        parse_time(F.col("timestamp")).alias("t"),
        rid.alias("rid"),
        parse_number(F.col("vehicle_count")).alias("y"),
        parse_number(F.col("avg_speed")).alias("speed"),
        parse_number(F.col("congestion_level")).alias("level"),
        has_allowed_extension(F.col("file_name")).alias("ext_ok"),
        all_missing.alias("is_empty"),
    )
    bad_route = is_missing(F.col("rid")) | (F.lower(F.col("rid")) == "nan")
    early = (
        F.when(~F.col("ext_ok"), "bad_extension")
        .when(F.col("is_empty"), "empty")
        .when(F.col("t").isNull(), "bad_time")
        .when(bad_route, "bad_route")
        .when(F.col("y").isNull() | (F.col("y") < 0), "bad_count")
    )
    df = df.withColumn("early_reason", early)
    passing = F.col("early_reason").isNull()
    spread = F.when(passing, F.lit(0)).otherwise(F.col("line_no"))
    df = df.withColumn("spread", spread)
    key = ["upload_id", "rid", "t", "spread"]
    last = F.max(F.when(passing, F.col("line_no"))).over(Window.partitionBy(*key))
    df = (df.repartition(parts, *key) if parts else df.repartition(*key)).withColumn("last_line", last)
    reason = F.when(F.col("early_reason").isNotNull(), F.col("early_reason")).when(
        F.col("line_no") < F.col("last_line"), "duplicate"
    )
    return df.withColumn("reason", reason).drop("last_line", "spread")


def clean_rows(classified: DataFrame) -> DataFrame:
    """Kept lines, typed, with missing congestion derived from the route's largest count.

    That count is the largest among the upload's lines of the route passing
    the first four rules (later duplicates included). It comes from a grouped
    aggregate, combined map-side, joined back by (upload, route), so one
    upload or route holding most of the lines never lands whole in one task.
    Pass ``classified`` materialised, so the lines are not parsed twice.
    """
    route_max = (
        classified.where(F.col("early_reason").isNull())
        .groupBy("upload_id", "rid")
        .agg(F.max("y").alias("route_max"))
    )
    derived = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("y") / F.coalesce(F.nullif(F.col("route_max"), F.lit(0.0)), F.lit(1.0))))
    kept = classified.where(F.col("reason").isNull()).join(route_max, ["upload_id", "rid"], "left")
    return kept.select(
        "upload_id",
        "line_no",
        F.col("t").alias("timestamp"),
        F.col("rid").alias("route_id"),
        F.when(~is_missing(F.col("location")), F.col("location")).alias("location"),
        F.col("y").alias("vehicle_count"),
        F.col("speed").alias("avg_speed"),
        F.coalesce(F.col("level"), derived).alias("congestion_level"),
        F.when(~is_missing(F.col("weather")), F.col("weather")).alias("weather"),
        F.lit("upload").alias("source"),
        "uploaded_by",
        F.col("uploaded_at").alias("created_at"),
    )


def upload_rejects(classified: DataFrame) -> DataFrame:
    """Every rejected line with the first rule it fails."""
    return classified.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason")


def upload_report(classified: DataFrame) -> DataFrame:
    """One summary row per upload: lines received, inserted and skipped per rule, routes touched."""
    r = F.col("reason")
    g = classified.groupBy("upload_id").agg(
        F.first("file_name").alias("file_name"),
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(r.isNull()).alias("kept"),
        F.bool_or(~F.col("ext_ok")).alias("bad_ext"),
        *[F.count_if(r == name).alias(f"skipped_{name}") for name in ["empty", "bad_time", "bad_route", "bad_count", "duplicate"]],
        F.array_sort(F.collect_set(F.when(r.isNull(), F.col("rid")))).alias("kept_routes"),
        F.bool_or(F.col("early_reason").isNull() & F.col("level").isNull()).alias("derived"),
    )
    ok = ~F.col("bad_ext") & (F.col("kept") > 0)
    status = F.when(F.col("bad_ext"), "bad_extension").when(F.col("kept") == 0, "no_valid_rows").otherwise("ok")
    zero = F.lit(0).cast("long")
    skipped = ["empty", "bad_time", "bad_route", "bad_count", "duplicate"]
    return g.select(
        "upload_id",
        "file_name",
        status.alias("status"),
        F.col("rows_received").cast("long"),
        F.when(ok, F.col("kept")).otherwise(zero).cast("long").alias("rows_inserted"),
        F.when(ok, F.col("rows_received") - F.col("kept")).otherwise(F.col("rows_received")).cast("long").alias("rows_skipped"),
        *[F.when(F.col("bad_ext"), zero).otherwise(F.col(f"skipped_{s}")).cast("long").alias(f"skipped_{s}") for s in skipped],
        F.when(ok, F.col("kept_routes")).otherwise(F.array().cast("array<string>")).alias("routes"),
        F.when(ok, F.coalesce(F.col("derived"), F.lit(False))).otherwise(F.lit(False)).alias("congestion_derived"),
    )


def uploader_quality(classified: DataFrame) -> DataFrame:
    """Per uploading account: uploads, lines, lines kept and lines rejected by each rule.

    ``reject_share`` is the share of the account's lines rejected, so accounts
    that keep sending malformed files stand out.
    """
    r = F.col("reason")
    g = classified.groupBy("uploaded_by").agg(
        F.count_distinct("upload_id").cast("long").alias("uploads"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(r.isNull()).cast("long").alias("kept"),
        *[F.count_if(r == name).cast("long").alias(f"rejected_{name}") for name in REASONS],
    )
    return g.withColumn("reject_share", (F.col("lines") - F.col("kept")) / F.col("lines"))


def manual_entries(lines: DataFrame) -> DataFrame:
    """Typed entries taken as manual input: parsed but never cleaned.

    A line qualifies when its time, route id and count are present and parse.
    The route id keeps its blanks and case, negative and zero counts stay,
    repeated entries all stay and congestion is not derived.
    """
    t = parse_time(F.col("timestamp"))
    y = parse_number(F.col("vehicle_count"))
    ok = t.isNotNull() & ~is_missing(F.col("route_id")) & y.isNotNull()
    return lines.where(ok).select(
        "upload_id",
        "line_no",
        t.alias("timestamp"),
        "route_id",
        F.when(~is_missing(F.col("location")), F.col("location")).alias("location"),
        y.alias("vehicle_count"),
        parse_number(F.col("avg_speed")).alias("avg_speed"),
        parse_number(F.col("congestion_level")).alias("congestion_level"),
        F.when(~is_missing(F.col("weather")), F.col("weather")).alias("weather"),
        F.lit("manual").alias("source"),
        "uploaded_by",
        F.col("uploaded_at").alias("created_at"),
    )
